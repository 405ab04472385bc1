"""Column expressions, and functions that SQL can call by name."""
