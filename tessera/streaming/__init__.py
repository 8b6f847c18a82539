"""Structured Streaming jobs: continuous file-state maintenance and submission ingest."""
