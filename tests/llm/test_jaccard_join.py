"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from importlib.resources import files
from itertools import combinations
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    HASH32_COLLISION_PAIR,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    force_word_hash_collisions,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_records, run_sql
from tillworks.llm import census, jaccard_join, jobs
from tillworks.llm.components import connected_components
from tillworks.llm.prefix_signatures import signatures


def _shingles(text):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def _meets_threshold(a, b):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= 75 * (len(a) + len(b) - overlap)


def _brute_force_groups(rows):
    shingle_sets = [_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if _meets_threshold(shingle_sets[a], shingle_sets[b]):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in groups
    ]
    return [
        (row[0], len(shingles), group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def _make_near_threshold_docs():
    """Generate documents related by successive small edits, plus short texts that share a passage."""
    rng, texts = random.Random(5), []
    for seed_offset, length in enumerate([3, 6, 9, 20, 45, 130, 300]):
        versions = [split_words(generate_text(100 + seed_offset, length))]
        for _ in range(25):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 1 + length // 25)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = [rng.choice("abc")]
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(200 + i, i % 23)} {generate_text(7, 44)}" for i in range(90)
    ]
    return list(enumerate(rng.sample(texts, len(texts)), 100))


def test_groups_match_brute_force(strained):
    rows = [
        *EDGE_CASE_ROWS,
        *_make_near_threshold_docs(),
        (30, "ONE"),
        (31, "a b c d e f g"),
        (32, "a b c d e f g h"),
    ]
    rows += [
        (doc_id, f"Invoice {number}")
        for doc_id, number in enumerate(HASH32_COLLISION_PAIR, 40)
    ]
    expected = _brute_force_groups(rows)
    assert (32, 4, 31) in expected and 30 < len(
        {group_id for *_, group_id in expected}
    ) < 200
    docs = with_colliding_columns(documents(strained, rows, 5))
    assert_rows_equal(
        jaccard_join.near_duplicate_groups(docs, class_limits=(2, 8)), expected
    )


def test_groups_are_exact_despite_hash_collisions(spark):
    rows = _make_near_threshold_docs()[:120]
    with force_word_hash_collisions(2):
        assert_rows_equal(
            jaccard_join.near_duplicate_groups(documents(spark, rows)),
            _brute_force_groups(rows),
        )


def make_templated_pages(count):
    """Yield pages from a 200-word template with 20 three-valued slots. Any two pages overlap by about half."""
    rng = random.Random(6)
    template = split_words(generate_text(9, 200))
    for doc_id in range(count):
        yield doc_id, " ".join(
            rng.choice("abc") if pos % 10 == 5 else word
            for pos, word in enumerate(template)
        )


def test_prunes_candidate_pairs_for_templated_pages(spark):
    rows = list(make_templated_pages(1000))
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(candidates, *args):
        candidates = census.materialize_pass(candidates)
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    with mock.patch.object(jaccard_join, "_verified", count_and_verify):
        assert_rows_equal(
            jaccard_join.near_duplicate_groups(documents(spark, rows)),
            _brute_force_groups(rows),
        )
    assert sum(candidate_counts) < 1000 * 999 / 2 / 10


def test_reference_sql_produces_same_groups(spark, sample_dir):
    reference_sql = (
        files("tillworks.llm").joinpath("near_duplicates.sql").read_text("utf-8")
    )
    rows = [*EDGE_CASE_ROWS, *_make_near_threshold_docs()]
    with duckdb.connect() as conn:
        conn.register("documents", pa.table(list(zip(*rows)), ["doc_id", "text"]))
        assert_rows_equal(
            conn.execute(reference_sql).fetchall(), _brute_force_groups(rows)
        )
    assert_rows_equal(
        jobs.near_duplicates(spark, sample_dir), run_sql(sample_dir, reference_sql)[1]
    )


def test_similar_pairs_and_link_counts_match_brute_force(strained):
    rows = [
        *EDGE_CASE_ROWS,
        *_make_near_threshold_docs(),
        (31, "a b c d e f g"),
        (None, "a b c d e f g h"),
    ]
    shingle_sets = [(doc_id, _shingles(text)) for doc_id, text in rows]
    docs = with_colliding_columns(documents(strained, rows, 5))
    members, pairs = (
        df.collect() for df in jaccard_join.similar_pairs(docs, class_limits=(2, 8))
    )

    expected_counts = [
        (doc_id, len(a), sum(_meets_threshold(a, b) for _, b in shingle_sets) - bool(a))
        for doc_id, a in shingle_sets
    ]
    assert_rows_equal(
        [(row.doc_id, row.n_shingles, row.n_links) for row in members], expected_counts
    )
    assert all((row.set_id is None) == (row.n_shingles == 0) for row in members)

    min_ids = {
        a: min({doc_id for doc_id, b in shingle_sets if b == a} - {None}, default=None)
        for _, a in shingle_sets
    }
    edges = [(a, b) for a, b in combinations(min_ids, 2) if _meets_threshold(a, b)]
    expected = [
        (
            *sorted([min_ids[a], min_ids[b]], key=str),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in edges
    ]
    assert (31, None, 3, 0.75) in expected and len(expected) > 500
    assert_rows_equal(
        [
            (*sorted([row.doc_a, row.doc_b], key=str), row.n_shared, row.similarity)
            for row in pairs
        ],
        expected,
    )
    endpoints = {
        endpoint
        for row in pairs
        for endpoint in [(row.doc_a, row.set_a), (row.doc_b, row.set_b)]
    }
    assert endpoints <= {(row.doc_id, row.set_id) for row in members}


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(
        jobs.near_duplicates(spark, sample_dir), _brute_force_groups(rows)
    )


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_sets_at_similarity_threshold_share_signature(percent):
    rng = np.random.default_rng(percent)
    for _ in range(600):
        n_shared = int(rng.integers(1, 90))
        n_unshared = n_shared * 100 // percent - n_shared
        tokens = np.unique(rng.integers(0, 2**64, n_shared + n_unshared, np.uint64))
        frequencies = rng.choice(rng.choice([2, 5, 6, 20, 21], 3), len(tokens))
        side = rng.permutation(
            [0] * n_shared + [*rng.choice(rng.choice([1, 2], 2), n_unshared)]
        )
        if rng.random() < 0.5:
            frequencies[side > 0] = frequencies.min()
        a, b = (
            dict(
                zip(
                    *signatures(
                        tokens[side != n], frequencies[side != n], percent, (3, 9)
                    )
                )
            )
            for n in (1, 2)
        )
        assert max(min(a[key], b[key]) for key in a.keys() & b.keys()) >= n_shared


def test_indexes_rare_tokens_individually_and_frequent_tokens_in_combinations():
    tokens = np.unique(np.random.default_rng(0).integers(0, 2**63, 100, np.uint64))
    keys, _ = signatures(
        tokens, np.array([0] * 5 + [2] * 5 + [500] * 90), 75, (32, 1024)
    )
    assert (
        set(keys) & set(tokens.view(np.int64)) == set(tokens[5:10].view(np.int64))
        and len(keys) > 20
    )


def test_connected_components_contracts_graph_to_fit_one_task(spark):
    edges_df = (
        spark.range(300).filter("id % 100 < 99").selectExpr("id AS a", "id + 1 AS b")
    )
    labels = dict(connected_components(edges_df, task_edges=100).collect())
    assert sorted(labels) == list(range(300))
    assert (
        all(label // 100 == node // 100 for node, label in labels.items())
        and len(set(labels.values())) == 3
    )


def test_empty_input(spark):
    assert jaccard_join.near_duplicate_groups(documents(spark, [])).collect() == []
    assert [
        df.collect() for df in jaccard_join.similar_pairs(documents(spark, []))
    ] == [[], []]
