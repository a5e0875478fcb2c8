"""Structured Streaming jobs: request intake, live rules and decisions,
incremental screening and live status counts."""
