"""Tests for substring deduplication against a reference implementation that indexes every 13-gram."""

from __future__ import annotations

import hashlib
import os
import random
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    HASH32_COLLISION_PAIR,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    force_word_hash_collisions,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_records
from tillworks.llm import jobs, substring_dedup, suffix_trees


def _reference_substring_dedup(rows):
    word_lists = [split_words(text) for _, text in rows]
    min_doc_ids = {}
    for (doc_id, _), words in zip(rows, word_lists):
        for pos in range(len(words) - 12 if doc_id is not None else 0):
            ngram = tuple(words[pos : pos + 13])
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for (doc_id, _), words in zip(rows, word_lists):
        starts = range(len(words) - 12 if doc_id is not None else 0)
        removed = {
            pos + n
            for pos in starts
            if min_doc_ids[tuple(words[pos : pos + 13])] < doc_id
            for n in range(13)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def _encode_words(words):
    return "".join(f"{word} " for word in words).encode()


def _make_overlapping_docs():
    """Yield documents that concatenate overlapping slices of a few sources, one with only two distinct words."""
    rng = random.Random(2)
    sources = [
        split_words(generate_text(50, 90)),
        split_words(generate_text(51, 30)),
        rng.choices("ab", k=200),
        ["la"] * 40,
    ]
    for doc_id in rng.sample(range(100, 400), 200):
        words = list(sources[1]) if doc_id % 3 == 0 else []
        for source in rng.choices(sources, k=rng.randint(1, 3)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([1, 12, 13, 14, 40])]
        yield doc_id, " ".join(words)


def test_dedup_matches_reference_with_default_and_small_subtrees(strained):
    rows = [
        *EDGE_CASE_ROWS,
        (9, generate_text(1, 60)),
        (10, generate_text(3, 40)),
        (2**62 + 1, generate_text(4, 30_000)),
        *_make_overlapping_docs(),
    ]
    docs = with_colliding_columns(documents(strained, rows, 6))
    for group_words in (substring_dedup.GROUP_WORDS, 600):
        actual = substring_dedup.remove_repeated_substrings(
            docs, group_words=group_words
        ).collect()
        assert_rows_equal(
            [
                (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
                for r in actual
            ],
            _reference_substring_dedup(rows),
        )
        assert all(
            (row.doc_id, row.text) in rows for row in actual if not row.n_removed
        )


def test_hash_collisions_do_not_cause_false_matches(spark):
    template = "Thank you for shopping with us, order {} has been sent out today."
    docs = documents(
        spark,
        enumerate(
            map(template.format, [*HASH32_COLLISION_PAIR, HASH32_COLLISION_PAIR[0]])
        ),
    )
    expected = [(0, 0), (1, 0), (2, 13)]
    assert_rows_equal(
        substring_dedup.remove_repeated_substrings(docs).select("doc_id", "n_removed"),
        expected,
    )
    with force_word_hash_collisions(1):
        assert_rows_equal(
            substring_dedup.remove_repeated_substrings(docs).select(
                "doc_id", "n_removed"
            ),
            expected,
        )


def test_job_reports_sha256_of_remaining_words(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in _reference_substring_dedup(rows)
    ]
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        reference_sql = (
            files("tillworks.llm").joinpath("repeated_passages.sql").read_text("utf-8")
        )
        assert_rows_equal(conn.execute(reference_sql).fetchall(), expected)


def test_subtree_finds_longest_match_in_earlier_document_per_suffix():
    rng = random.Random(1)
    suffixes = sorted(rng.choices([1, 2], k=rng.randint(1, 9)) for _ in range(200))
    doc_ids = np.array([rng.randrange(30) for _ in suffixes])
    tree = suffix_trees.build_subtree(pa.array(map(_encode_words, suffixes)), doc_ids)
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other]))
                for other, other_id in zip(suffixes, doc_ids)
                if other_id < doc_id
            ),
            default=0,
        )
        for suffix, doc_id in zip(suffixes, doc_ids)
    ]
    assert tree.earlier_repeats()[:200].tolist() == expected


def test_extends_prefixes_only_for_oversized_suffix_groups(spark):
    suffixes = [[7] * 20 + [n, n] if n % 2 else [n] * 22 for n in range(100, 500)]
    rows = [(_encode_words(suffix), n, 22) for n, suffix in enumerate(suffixes)]
    trunk = suffix_trees.plan_trunk(
        spark.createDataFrame(rows, "suffix binary, first_doc long, weight long"),
        500,
        13,
    )
    assert (trunk.depth, len(trunk.prefixes), set(trunk.first_docs)) == (20, 20, {1})


def test_empty_input(spark):
    assert (
        substring_dedup.remove_repeated_substrings(documents(spark, [])).collect() == []
    )
