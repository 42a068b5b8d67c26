"""Profiles that span several tables."""
