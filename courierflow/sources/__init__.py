"""Readers, typed ingest and sinks for the delivery tables."""
