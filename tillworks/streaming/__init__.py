"""Structured Streaming jobs that update tables as orders arrive. Late data is never dropped.

Per-key state is kept in Spark's state store, so the cost of a micro-batch scales with its input.
Append-only results use Spark's file sink. When a batch updates existing rows or multiple tables,
each write is labelled with the batch ID, so a replay performs only the uncommitted writes.
"""
