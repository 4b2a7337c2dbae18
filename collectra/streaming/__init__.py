"""Structured Streaming drivers: daily promise ownership and payment ingest."""
