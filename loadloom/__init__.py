"""Load files, transform tables and track their changes with PySpark."""
