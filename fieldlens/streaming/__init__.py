"""Structured Streaming jobs that process all available input and resume from their checkpoints."""
