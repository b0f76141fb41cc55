"""Warehouse loads and incremental updates from landing files."""
