"""Backfills that replay historical data through the streaming jobs."""
