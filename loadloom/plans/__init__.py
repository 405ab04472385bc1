"""Batch jobs and reports, one module per subject area.

Functions taking ``(spark, data_dir)`` run on the Parquet datasets in that directory. Each matching
``_sql`` module holds the DuckDB reference queries that the tests compare results against.
"""
