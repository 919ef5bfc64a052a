"""Batch sinks and catalog table operations for Parquet lake tables."""
