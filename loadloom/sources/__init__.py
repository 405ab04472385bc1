"""Readers for landed CSV, JSON and Parquet files, and synthetic data generators."""
