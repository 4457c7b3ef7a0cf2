"""Incremental jobs: Structured Streaming over landed rows and batch upserts."""
