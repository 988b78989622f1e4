"""Structured Streaming jobs: ingest, continuous merges and live monitors."""
