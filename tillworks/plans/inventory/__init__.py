"""Restocking, stock expiry and allocation of stock to orders."""
