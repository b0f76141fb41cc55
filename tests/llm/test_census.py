"""The two routes of a census against plain counting, and the session settings that its passes borrow."""

from __future__ import annotations

from collections import Counter
from contextlib import ExitStack
from contextvars import copy_context
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_rows_equal
from tillworks.llm import census, ragged, substring_dedup

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (100 + n, f"{generate_text(100 + n, 30)} {generate_text(n % 7, 20)}")
        for n in range(60)
    ],
]


def _patch_small_buckets(direct: int):
    return mock.patch.multiple(census, BUCKET_ENTRIES=350, MAX_DIRECT_BUCKETS=direct)


def _count_repeated_words(docs):
    """For each word of each document, how often the corpus has it; 0 if only once."""

    def ask(words):
        hashes = words.hashes()
        return hashes * np.uint64(0x9E3779B97F4A7C15), np.ones(len(hashes), np.int64)

    def use(rows, count_of):
        words = census.SpacedWords.of(rows["words"])
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "counts": ragged.to_lists(count_of(ask(words)[0]), words.offsets),
            }
        )

    question = census.Question(
        np.int64,
        ask,
        lambda n, runs: ragged.sums(n, np.append(runs, len(n))),
        lambda n: n > 1,
    )
    with census.passes(docs):
        return census.map_with_ngram_stats(
            census.stage_words(docs), question, use, "doc_id long, counts array<long>"
        ).collect()


@pytest.mark.parametrize("direct, most_parcels", [(1000, 96), (10, 10)])
def test_both_routes_count_exactly_and_relays_keep_parcels_few(
    spark, direct, most_parcels
):
    counts = Counter(word for _, text in ROWS for word in split_words(text))
    sent = []
    expected = [
        (doc_id, [counts[word] * (counts[word] > 1) for word in split_words(text)])
        for doc_id, text in ROWS
    ]

    def counting(route):
        def counted(asked, *rest):
            sent.append(asked.groupBy("block").count().agg(F.max("count")).first()[0])
            return route(asked, *rest)

        return mock.patch.object(census, route.__name__, counted)

    with _patch_small_buckets(direct), counting(census._answered), counting(
        census._relayed
    ):
        assert_rows_equal(_count_repeated_words(documents(spark, ROWS, 6)), expected)
    assert sent[0] == most_parcels


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_relays_with_nothing_to_pass_on(spark, rows):
    with _patch_small_buckets(0):
        assert_rows_equal(
            _count_repeated_words(documents(spark, rows)),
            [(doc_id, []) for doc_id, _ in rows],
        )


def test_relays_do_not_change_which_passages_are_removed(spark):
    docs = documents(spark, ROWS, 4)
    expected = substring_dedup.remove_repeated_substrings(docs).collect()
    assert sum(row.n_removed for row in expected) > 1000
    with _patch_small_buckets(10):
        assert_rows_equal(substring_dedup.remove_repeated_substrings(docs), expected)


def test_overlapping_passes_keep_their_settings_until_the_last_one_ends(spark):
    session = spark.newSession()
    session.conf.set("parquet.block.size", "1000000")
    before = session.conf.getAll
    docs = documents(session, [(1, "one")])
    # Two jobs in threads of their own, of which the one that began first also ends first.
    jobs = [(copy_context(), ExitStack()) for _ in range(2)]
    for context, stack in jobs:
        context.run(stack.enter_context, census.passes(docs))
    during = session.conf.getAll
    for context, stack in jobs:
        assert session.conf.getAll == during != before
        context.run(stack.close)
    assert session.conf.getAll == before
