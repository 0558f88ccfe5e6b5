"""Incremental ingest: batch upserts and a Structured Streaming job over meter deliveries."""
