"""Detection of hot keys, which have too many rows for a single task.

Detection is based on a sample. This affects only how rows are partitioned, never the query
results.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sizes import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Any key outside the 1,000 most frequent accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Without a minimum count, any key that appears in a small sample would look hot.
MIN_SAMPLE_COUNT = 4


class HotKeys(NamedTuple):
    """Hot key ``hashes``; ``complete`` is false if the list is capped at the most frequent keys."""

    key_hash: Column
    hashes: list[int]
    complete: bool

    def test(self) -> Column:
        """Return a predicate matching rows with one of the detected hot keys."""
        return self.key_hash.isin(self.hashes)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the values of ``keys``, including null, that would each fill over half of an average shuffle partition."""
    # Cast so that the same key hashes identically in another table that stores it in a narrower type.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    sample = rows.sample(SAMPLE_FRACTION, seed=0).select(key_hash.alias("key_hash"))
    counts = sample.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    top_counts = dict(counts.limit(MAX_HOT_KEYS + 1).collect())
    sample_size = top_counts.pop(None, 0)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashes = [
        value
        for value, count in top_counts.items()
        if 2 * num_partitions * count > sample_size and count >= MIN_SAMPLE_COUNT
    ]
    return HotKeys(key_hash, hashes, len(hashes) < MAX_HOT_KEYS)
