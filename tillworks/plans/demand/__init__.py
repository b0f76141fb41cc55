"""Demand estimation and reproducible sampling of products and customers."""
