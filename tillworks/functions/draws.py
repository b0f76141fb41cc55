"""Deterministic pseudorandom values derived from a row's key.

``rand()`` depends on partitioning, so a task retry or reordered input would produce different
values. Hashing the key with a seed and a salt that names the use case gives reproducible results
that are independent across salts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_int64(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer. Sorting by it randomises the row order."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(salt: str, *key_cols: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_int64(salt, *key_cols, seed=seed), 11) / float(
        2**53
    )


def random_choice(
    choices: Sequence[Any], salt: str, *key_cols: Column | str, seed: int = SEED
) -> Column:
    """Select one of ``choices`` with equal probability."""
    index = F.pmod(random_int64(salt, *key_cols, seed=seed), F.lit(len(choices))).cast(
        "int"
    )
    return F.get(F.lit(list(choices)), index)


def md5_to_int(text: Column, hex_digits: int) -> Column:
    """Convert the leading hex digits of an MD5 hash to an integer, for sampling that other systems must reproduce."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("long")
