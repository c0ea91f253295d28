"""Structured Streaming jobs: export quarantine and the rolling rate store."""
