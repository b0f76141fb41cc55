"""Retail data jobs on Spark: pricing, loading, inventory, reports, audits and cart-size models."""

__version__ = "0.1.0"
