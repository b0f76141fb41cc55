"""Corpus-wide word n-gram statistics, used to find each document's n-grams that also occur elsewhere.

One row per n-gram would shuffle many times the corpus size. Instead, the words are staged once,
compressed, in blocks of documents. Each block pre-aggregates its n-grams and sends them to hash
buckets as packed arrays, so an n-gram found on a third of all pages costs one entry per block.
A bucket replies only for the n-grams that turn out to be repeated.

A large corpus has more buckets than a block has n-grams, which would degrade to one row per n-gram.
Its blocks therefore send to relays. Each relay aggregates a subset of blocks for a range of buckets,
forwards the result and routes the replies back. This limits fan-out to the square root of the bucket count.

Within a bucket, an n-gram is identified by a 32-bit hash. Collisions can make a unique n-gram look
repeated, so false positives are possible but false negatives are not. The results are only
candidates: callers must verify them against the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import (
    SLICE_BYTES,
    ddl_to_arrow_schema,
    select_id_and_text,
    slice_batches,
)
from tillworks.llm.words import SpacedWords, normalise_whitespace
from tillworks.session import borrowed_settings
from tillworks.sizes import coalesce_for_write, estimate_input_splits, target_task_count
from tillworks.workspace import short_lived_stages, stage

BUCKET_ENTRIES = 1_500_000
MAX_BLOCK_BYTES = 32 << 20
# Blocks write directly to at most this many buckets. Relays affect only routing, never the results.
MAX_DIRECT_BUCKETS = 16_384

# Each bucket is aggregated in this many sub-buckets, each small enough to fit in the CPU cache.
_SHARES = 8
_PASS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default buffer sizes assume rows much smaller than documents.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "parquet.block.size": str(8 << 20),
    # Staged data is full texts and hashes, which don't benefit from dictionary encoding.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.enable.dictionary": "false",
}
_MESSAGE_SCHEMA = "block long, bucket int, keys binary, values binary"

NgramLookup = Callable[[np.ndarray], np.ndarray]


class Question(NamedTuple):
    """An aggregation that computes one value of ``dtype`` for each n-gram in a corpus.

    ``ask`` maps words to n-gram hashes and a value for each. ``combine`` reduces the runs of values
    starting at the given indices. ``matters`` returns a mask of the aggregated values to send back.
    """

    dtype: type
    ask: Callable[[SpacedWords], tuple[np.ndarray, np.ndarray]]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    matters: Callable[[np.ndarray], np.ndarray]


def _choose_block_bytes(docs: DataFrame) -> int:
    """Scale the block size with the corpus, so messages hold more than a few entries as the bucket count grows."""
    return min(max(2048 * estimate_input_splits(docs), SLICE_BYTES), MAX_BLOCK_BYTES)


@contextmanager
def passes(docs: DataFrame) -> Iterator[None]:
    """Configure a multi-pass job on ``docs``: clean up shuffle files after each pass and staged tables on exit."""
    settings = {
        **_PASS_SETTINGS,
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_choose_block_bytes(docs)),
    }
    with borrowed_settings(docs.sparkSession, settings), short_lived_stages():
        yield


def materialize_pass(rows: DataFrame) -> DataFrame:
    """Stage the result of a pass in the shared folder."""
    return stage(coalesce_for_write(rows))


def stage_words(docs: DataFrame, *, fold_case: bool = False) -> DataFrame:
    """Stage whitespace-normalised texts as ``block, row, doc_id, text_hash, n_words, words``; ``row`` is unique."""
    ddl = (
        "block long, row long, doc_id long, text_hash long, n_words long, words binary"
    )
    schema = ddl_to_arrow_schema(ddl)
    block_bytes = _choose_block_bytes(docs)

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches, "text", block_bytes):
            words = normalise_whitespace(
                pc.ascii_lower(rows["text"]) if fold_case else rows["text"]
            )
            block = pa.repeat(rows["row"][0], len(rows))
            counts = np.diff(SpacedWords.of(words).offsets)
            yield pa.record_batch(
                [block, rows["row"], rows["doc_id"], rows["text_hash"], counts, words],
                schema,
            )

    rows = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
    )
    return stage(rows.mapInArrow(encode_blocks, ddl))


def map_with_ngram_stats(
    corpus: DataFrame,
    question: Question,
    func: Callable[[pa.Table, NgramLookup], pa.Table],
    output_ddl: str,
) -> DataFrame:
    """Run the query ``question`` over the whole staged corpus, then apply ``func`` to each block.

    ``func`` receives the block's rows and a lookup function from n-gram hashes to their corpus-wide
    values. The lookup returns 0 for values filtered out by ``question.matters``.
    """
    n_words = corpus.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(n_words // BUCKET_ENTRIES + 1, target_task_count(corpus))
    span = 1 if buckets <= MAX_DIRECT_BUCKETS else math.isqrt(buckets - 1) + 1
    message_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)
    output_schema = ddl_to_arrow_schema(output_ddl)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for start, end in pairwise(
                np.append(ragged.run_starts(blocks), len(blocks))
            ):
                hashes, values = question.ask(SpacedWords.of(batch["words"][start:end]))
                yield pa.record_batch(
                    _pack_messages(
                        blocks[start], _keys(hashes, buckets), values, question, span
                    ),
                    message_schema,
                )

    def process_block(rows: pa.Table, messages: pa.Table) -> pa.Table:
        key_index, values = _build_lookup_index(messages, question, span)
        return func(
            rows, lambda hashes: values[key_index.get_indexer(_keys(hashes, buckets))]
        ).cast(output_schema)

    requests = corpus.select("block", "words").mapInArrow(
        emit_requests, _MESSAGE_SCHEMA
    )
    tasks = target_task_count(corpus)
    replies = (
        _answered(requests, question, tasks)
        if span == 1
        else _relayed(requests, question, tasks, span)
    )
    return (
        corpus.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(process_block, output_ddl)
    )


def _answered(asked: DataFrame, question: Question, tasks: int) -> DataFrame:
    """Aggregate single-bucket messages across senders and reply with the values that pass ``question.matters``."""
    message_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)

    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        keys, offsets = ragged.from_binary(messages["keys"], np.uint32)
        values, _ = ragged.from_binary(messages["values"], question.dtype)
        merged = np.empty_like(values)
        sub_buckets = keys.astype(np.uint8) % _SHARES
        for sub_bucket in range(_SHARES):
            indices = np.flatnonzero(sub_buckets == sub_bucket)
            sorted_entries = np.sort(keys[indices].astype(np.int64) << 32 | indices)
            order = sorted_entries & 0xFFFFFFFF
            run_starts = ragged.run_starts(sorted_entries >> 32)
            merged[order] = np.repeat(
                question.combine(values[order], run_starts),
                np.diff(run_starts, append=len(order)),
            )
        return pa.table(
            _build_replies(messages, keys, merged, offsets, question.matters(merged)),
            message_schema,
        )

    # Hash partitioning would cause skew, giving some tasks several times as many buckets as others.
    return materialize_pass(
        asked.repartitionById(tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, _MESSAGE_SCHEMA)
    )


def _relayed(asked: DataFrame, question: Question, tasks: int, span: int) -> DataFrame:
    """Like ``_answered``, but for messages addressed to ranges of ``span`` buckets.

    Each range has ``span`` relays, so a relay handles about as much data as one bucket.
    """
    message_schema = ddl_to_arrow_schema(_MESSAGE_SCHEMA)

    def forward_requests(messages: pa.Table) -> pa.Table:
        keys, values, _ = _unpack_messages(messages, question, span)
        return pa.table(
            _pack_messages(messages["relay"][0].as_py(), keys, values, question, 1),
            message_schema,
        )

    def route_replies(messages: pa.Table, replies: pa.Table) -> pa.Table:
        keys, _, offsets = _unpack_messages(messages, question, span)
        key_index, values = _build_lookup_index(replies, question, 1)
        indices = key_index.get_indexer(keys)
        return pa.table(
            _build_replies(messages, keys, values[indices], offsets, indices >= 0),
            message_schema,
        )

    asked = stage(asked.withColumn("relay", F.pmod(F.xxhash64("block"), F.lit(span))))
    by_relay = asked.groupBy("relay", "bucket")
    replies = _answered(
        by_relay.applyInArrow(forward_requests, _MESSAGE_SCHEMA), question, tasks
    )
    replies = replies.withColumn("range", F.expr(f"int(bucket div {span})")).groupBy(
        "block", "range"
    )
    return materialize_pass(
        by_relay.cogroup(replies).applyInArrow(route_replies, _MESSAGE_SCHEMA)
    )


def _pack_messages(
    sender: int, keys: np.ndarray, values: np.ndarray, question: Question, span: int
) -> list:
    """Aggregate values by key and return message columns, with one message per range of ``span`` buckets."""
    order = np.argsort(keys)
    run_starts = ragged.run_starts(keys[order])
    keys, values = keys[order[run_starts]], question.combine(values[order], run_starts)
    # A single-bucket message doesn't need to repeat the bucket id in every key.
    destinations, keys = (
        (keys >> 32, keys.astype(np.uint32))
        if span == 1
        else ((keys >> 32) // span, keys)
    )
    message_starts = ragged.run_starts(destinations)
    packed = [
        ragged.to_binary(x, np.append(message_starts, len(keys)))
        for x in (keys, values)
    ]
    return [np.full(len(message_starts), sender), destinations[message_starts], *packed]


def _unpack_messages(
    messages: pa.Table, question: Question, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the full 64-bit keys, the values and the per-message offsets of ``messages``."""
    keys, offsets = ragged.from_binary(
        messages["keys"], np.uint32 if span == 1 else np.int64
    )
    if span == 1:
        keys = (
            np.repeat(messages["bucket"].to_numpy().astype(np.int64), np.diff(offsets))
            << 32
            | keys
        )
    return keys, ragged.from_binary(messages["values"], question.dtype)[0], offsets


def _build_replies(
    messages: pa.Table,
    keys: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    selection: np.ndarray,
) -> list:
    """Return reply columns with only the keys and values in the ``selection`` mask. Empty replies are dropped."""
    selection = np.flatnonzero(selection)
    offsets = np.searchsorted(selection, offsets)
    packed = [ragged.to_binary(x[selection], offsets) for x in (keys, values)]
    return [
        column.filter(np.diff(offsets) > 0)
        for column in (messages["block"], messages["bucket"], *packed)
    ]


def _build_lookup_index(
    messages: pa.Table, question: Question, span: int
) -> tuple[pd.Index, np.ndarray]:
    """Return an index of the distinct keys in ``messages`` and their values, with a trailing 0 for missing keys."""
    keys, values, _ = _unpack_messages(messages, question, span)
    # A block split across two batches may have requested the same key twice.
    is_first = ~pd.Index(keys).duplicated()
    return pd.Index(keys[is_first]), np.pad(values[is_first], (0, 1))


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket id in the high half and the hash's low 32 bits in the low half."""
    bucket = (hashes >> 32) * np.uint64(buckets) >> 32
    return (bucket << 32 | hashes & 0xFFFFFFFF).view(np.int64)
