"""Array expressions for timelines, which hold at most a few entries per calendar day."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 32


def scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return every intermediate state of a fold: ``initial``, then the state after each item.

    Spark copies an array on every append, so states are accumulated in small chunks first.
    """

    def append_state(states: Column, item: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), item)))

    def append_chunk(states: Column, chunk_start: Column) -> Column:
        chunk = F.aggregate(
            F.slice(items, chunk_start, _SCAN_CHUNK_SIZE),
            F.slice(states, -1, 1),
            append_state,
        )
        return F.concat(states, F.slice(chunk, 2, _SCAN_CHUNK_SIZE))

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
    )
    return F.aggregate(chunk_starts, F.array(initial), append_chunk)


def count_up_to(sorted_array: Column, limit: Column, max_size: int) -> Column:
    """Count the elements <= ``limit`` by binary search in an ascending array of at most ``max_size`` elements."""
    strides = F.lit(
        [2**power for power in reversed(range(max(max_size, 1).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= limit, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def array_literal(values: list, element_type: str) -> Column:
    """Build a constant array as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")
