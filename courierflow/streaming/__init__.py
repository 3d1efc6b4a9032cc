"""Structured Streaming jobs: de-duplicating delivery ingest and windowed market load."""
