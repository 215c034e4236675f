"""Structured Streaming: the ingest of the event topic into typed tables,
the bounded backfill, and running aggregates over the stream."""
