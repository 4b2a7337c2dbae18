"""Outputs: atomically published ownership batches, commission cycles and the error log."""
