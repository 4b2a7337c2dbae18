"""Typed readers, seeds and ingest jobs for the source and configuration tables."""
