"""Structured Streaming jobs: live sales snapshot and streaming order ingest."""
