"""Data profiling and quality audits for the source tables."""
