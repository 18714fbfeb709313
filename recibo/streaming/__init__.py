"""Structured Streaming ingest with checkpoints and replay-safe writes."""
