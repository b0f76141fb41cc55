"""Tests for exact deduplication against historical documents, using a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from importlib.resources import files
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, run_sql, stop_before_writing
from tillworks.llm import exact_dedup, jobs, perfect_hash
from tillworks.llm.exact_dedup import DigestIndex, drop_duplicates, find_duplicates

HISTORY = [(100 + n, f"text {n % 40}") for n in range(60)] + [
    (50, " "),
    (51, EDGE_CASE_ROWS[-2][1]),
    (None, "no id"),
]
INCOMING_ROWS = (
    [(200 + n, f"text\t \n{n % 55}") for n in range(70)]
    + EDGE_CASE_ROWS
    + HISTORY[:3] * 2
)
INCOMING_ROWS += [
    (9, "text 1"),
    (10, " text 1"),
    (11, "Text 1"),
    (12, "text\u00a01"),
    (13, "no id"),
    *[(None, "alone")] * 2,
]


def _normalise_whitespace(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def _expected_duplicates(rows, history):
    canonical_ids, ids_by_text = {}, defaultdict(list)
    for doc_id, text in sorted(row for row in history if row[0] is not None):
        canonical_ids.setdefault(_normalise_whitespace(text), doc_id)
    for doc_id, text in rows:
        ids_by_text[_normalise_whitespace(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = canonical_ids.get(
            text, min((doc_id for doc_id in ids if doc_id is not None), default=None)
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), doc_id == keep_id and doc_id not in ids[
                :i
            ], text in canonical_ids


@pytest.mark.parametrize("size", [0, 1, 64, 20_000])
def test_hash_is_perfect_minimal_and_compact(size):
    keys = np.zeros((2 * size, 4), np.uint64)
    keys[np.arange(2 * size), np.arange(2 * size) % 4] = np.arange(2 * size) // 4 + 1
    hash_function = perfect_hash.build(keys[:size])
    assert sorted(hash_function.slots(keys[:size])) == list(range(size))
    assert set(hash_function.slots(keys[size:])) <= {perfect_hash.NO_SLOT, *range(size)}
    assert 64 * len(hash_function.bits) <= 3.5 * size + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build(np.ones((2, 4), np.uint64))


def test_finds_duplicates_against_history_and_within_batch(strained, tmp_path):
    history = documents(strained, HISTORY)
    DigestIndex(strained, str(tmp_path)).add(history, shard_digests=4)
    incoming_df = with_colliding_columns(documents(strained, INCOMING_ROWS))
    result_df = find_duplicates(
        incoming_df, DigestIndex(strained, str(tmp_path)), history
    )
    assert_rows_equal(
        result_df.drop("digest"), _expected_duplicates(INCOMING_ROWS, HISTORY)
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    def colliding_digest(text):
        return F.unhex(F.sha2((F.crc32(text) % 5).cast("string"), 256))

    history = [(1, "text 7"), (2, "text 7")]
    with mock.patch.object(exact_dedup, "digest_of", colliding_digest):
        index = DigestIndex(spark, str(tmp_path)).add(documents(spark, history))
        result_df = find_duplicates(
            documents(spark, INCOMING_ROWS), index, documents(spark, history)
        )
    assert_rows_equal(
        result_df.drop("digest"), _expected_duplicates(INCOMING_ROWS, history)
    )


def test_index_append_preserves_canonical_ids_and_stale_entries_drop_no_rows(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path)).add(
        documents(spark, [(5, "a"), (6, "b"), (7, "c")])
    )
    index.add(documents(spark, [(1, "a"), (8, "d")]))
    assert_rows_equal(
        index.slots(),
        [
            (hashlib.sha256(text.encode()).digest(), n)
            for n, text in enumerate("abcd", 5)
        ],
    )

    history = documents(spark, [(5, "a"), (6, "rewritten"), (8, "d")])
    docs = with_colliding_columns(
        documents(spark, [*enumerate("abcde", 20), (24, "e")])
    )
    assert_rows_equal(
        drop_duplicates(docs, index, history),
        [
            (21, "b", *COLLIDING_COLUMNS),
            (22, "c", *COLLIDING_COLUMNS),
            (24, "e", *COLLIDING_COLUMNS),
        ],
    )


def test_small_appends_skip_main_tier_and_interrupted_merge_preserves_canonical_ids(
    spark, tmp_path
):
    def lookup_canonical_ids():
        query_df = spark.range(45).select(
            "id",
            exact_dedup.digest_of(F.format_string("text %d", "id")).alias("digest"),
        )
        return (
            DigestIndex(spark, str(tmp_path))
            .look_up(query_df)
            .select("id", "winner")
            .dropna()
        )

    def add_documents(id_offset, text_numbers):
        index.add(
            documents(spark, [(id_offset + n, f"text {n}") for n in text_numbers]),
            shard_digests=8,
        )

    index = DigestIndex(spark, str(tmp_path))
    add_documents(500, range(32))
    add_documents(300, range(31, 34))
    expected = [(n, 500 + n) for n in range(32)] + [(32, 332), (33, 333)]
    assert (index.main.size(), index.recent.size(), index.main.shards.superseded()) == (
        (5, 32),
        (1, 3),
        [],
    )
    assert_rows_equal(lookup_canonical_ids(), expected)

    with stop_before_writing("recent"):
        add_documents(100, range(30, 40))
    expected += [(n, 100 + n) for n in range(34, 40)]
    assert_rows_equal(lookup_canonical_ids(), expected)
    add_documents(100, range(30, 40))
    assert (index.main.size(), index.recent.size()) == ((6, 40), (0, 0))
    assert_rows_equal(lookup_canonical_ids(), expected)


def test_empty_table_has_no_duplicates(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.exact_duplicates(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected_dtypes, expected = run_sql(
        sample_dir, files("tillworks.llm").joinpath("exact_duplicates.sql").read_text()
    )
    result_df = jobs.exact_duplicates(spark, sample_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected)
