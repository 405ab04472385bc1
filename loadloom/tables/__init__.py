"""Storage for job outputs: versioned Parquet tables, catalog tables and views."""
