"""Build the retail tables from master data and order lines."""
