"""Structured Streaming jobs: change-feed replication."""
