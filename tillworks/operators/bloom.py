"""Pre-filter rows against a key set that is too large to broadcast.

The keys are encoded in a split-block Bloom filter (Putze et al., 2007) using two bytes per key. Each key
hashes to one block of eight 64-bit words and sets one bit per word. The filter is a table with one row per
block, built by an aggregation and probed by a broadcast join, so both steps stay in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sizes import coalesce_for_write
from tillworks.workspace import stage

# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Maximum size of a single broadcast: a 64 MB filter, enough for 33 million keys.
MAX_BLOCKS = 1 << 20
# Beyond this many scans, a full shuffle is cheaper.
MAX_SCANS = 8

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Keep rows whose ``join_keys`` occur in ``keys_df``, plus a few false positives, without shuffling ``df``.

    A filter larger than ``max_blocks`` is broadcast in chunks, scanning ``df`` once per chunk. If that
    would take more than ``MAX_SCANS`` scans, ``df`` is returned unfiltered.
    """
    key_hash = _key_hash(df, keys_df, join_keys)
    hashes = stage(keys_df.select(key_hash.alias("hash")))
    n_blocks = hashes.count() // KEYS_PER_BLOCK + 1
    if n_blocks > MAX_SCANS * max_blocks:
        return df
    blocks = _build_bloom_filter(hashes, n_blocks)
    bits_set = [
        F.getbit(word, bit) == 1
        for word, bit in zip(_WORD_COLUMNS, _bit_positions(key_hash))
    ]
    might_contain = reduce(
        and_, bits_set, _block(key_hash, n_blocks) == F.col("_block")
    )
    if n_blocks <= max_blocks:
        return df.join(F.broadcast(blocks), might_contain, "left_semi")

    blocks = stage(blocks)
    chunk_starts = range(0, n_blocks, max_blocks)
    chunks = [
        blocks.filter(F.col("_block").between(start, start + max_blocks - 1))
        for start in chunk_starts
    ]
    matches = [
        stage(
            coalesce_for_write(df.join(F.broadcast(chunk), might_contain, "left_semi"))
        )
        for chunk in chunks
    ]
    return reduce(DataFrame.union, matches)


def _key_hash(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash the join keys, casting each to a common type so that equal keys hash identically on both sides."""
    common_schema = df.select(*join_keys).union(keys_df.select(*join_keys)).schema
    return F.xxhash64(
        *[
            F.col(key).cast(field.dataType)
            for key, field in zip(join_keys, common_schema)
        ]
    )


def _block(key_hash: Column, n_blocks: int) -> Column:
    return F.pmod(key_hash, F.lit(n_blocks))


def _bit_positions(key_hash: Column) -> list[Column]:
    """Return a key's bit position in each word of its block."""
    return [
        F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    ]


def _build_bloom_filter(hashes: DataFrame, n_blocks: int) -> DataFrame:
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in _bit_positions(F.col("hash"))
    ]
    by_block = hashes.groupBy(_block(F.col("hash"), n_blocks).alias("_block"))
    return by_block.agg(
        *[F.bit_or(mask).alias(word) for word, mask in zip(_WORD_COLUMNS, masks)]
    )
