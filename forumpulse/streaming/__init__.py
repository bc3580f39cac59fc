"""Structured Streaming jobs: feed ingest, the indexers and the live dashboard panels."""
