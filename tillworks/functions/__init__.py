"""Column expressions that depend only on the values of a single row."""
