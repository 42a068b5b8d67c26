"""Cup football jobs: database loading, reports, statistics and attendance models."""
