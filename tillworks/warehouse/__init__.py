"""Idempotent procedures that update stored tables. Each can be rerun after an interruption without duplicating rows."""
