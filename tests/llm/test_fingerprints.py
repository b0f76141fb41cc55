"""Tests that the fingerprint collision rate matches the generalised Jaccard similarity."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal
from tillworks.llm import fingerprints

NUM_TRIALS = 40


def _generalised_jaccard(*texts):
    a, b = (Counter(pairwise(split_words(text))) for text in texts)
    return (a & b).total() / (a | b).total()


def _make_text_pairs(trial):
    """Return text pairs that differ in their terms, their term weights, or both."""
    x, y, z = (
        " ".join(f"{letter}{trial}_{n}" for n in range(12)) + " " for letter in "xyz"
    )
    return [
        (x + y, x + z),
        (x * 2, x * 7),
        (x * 9 + y, x + y * 9),
        (x * 30 + y, x * 27 + z),
        (x, y),
    ]


def test_collision_rate_matches_generalised_jaccard(spark):
    texts = [
        text
        for trial in range(NUM_TRIALS)
        for pair in _make_text_pairs(trial)
        for text in pair
    ]
    rows = (
        fingerprints.fingerprint(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    samples = np.array([row.fingerprint for row in rows]).reshape(
        NUM_TRIALS, -1, 2, fingerprints.NUM_SAMPLES
    )
    for rate, pair in zip(
        (samples[:, :, 0] == samples[:, :, 1]).mean(axis=(0, 2)),
        _make_text_pairs(0),
        strict=True,
    ):
        expected = _generalised_jaccard(*pair)
        assert abs(rate - expected) <= 3.5 * math.sqrt(
            expected * (1 - expected) / (NUM_TRIALS * fingerprints.NUM_SAMPLES)
        )


def test_samples_match_reference_sampler_with_same_random_bits(spark):
    texts = [text for pair in _make_text_pairs(0) for text in pair]
    bags = [Counter(pairwise(split_words(text))) for text in texts]
    terms_df = spark.createDataFrame(
        sorted({term for bag in bags for term in bag}), "a string, b string"
    )
    hash_cols = [
        F.xxhash64(F.lit(sample), F.xxhash64(F.xxhash64("a"), F.xxhash64("b")))
        for sample in range(16)
    ]
    hashes_by_term = {
        (a, b): hashes
        for a, b, *hashes in terms_df.select("a", "b", *hash_cols).collect()
    }

    def sample_gamma(bits):
        midpoint = bits % 2**14 + 0.5
        return -math.log(midpoint / 2**14 * (midpoint * (math.sqrt(5) - 1) / 2 % 1))

    def draw_sample(term, weight, sample):
        bits = hashes_by_term[term][sample] % 2**64
        r = sample_gamma(bits)
        c = sample_gamma(bits >> 14)
        beta = (bits >> 32) / 2**32
        t = math.floor(math.log(weight) / r + beta)
        return c / math.exp(r * (t - beta + 1)), term, t

    expected = [
        (n, *min(draw_sample(*entry, n) for entry in bag.items())[1:])
        for bag in bags
        for n in range(16)
    ]
    rows = (
        fingerprints.fingerprint(documents(spark, enumerate(texts)), samples=16)
        .orderBy("doc_id")
        .collect()
    )
    actual = [value for row in rows for value in row.fingerprint]
    # Fingerprint values map one-to-one to the reference sampler's (term, t) pairs.
    assert (
        len(set(zip(actual, expected)))
        == len(set(actual))
        == len(set(expected))
        < 0.7 * len(expected)
    )


def test_small_edit_to_text_without_spaces_keeps_fingerprint_similar(spark):
    texts = [
        "".join(map(chr, np.random.default_rng(seed).integers(0x4E00, 0x5600, 5000)))
        for seed in (0, 1)
    ]
    rows = enumerate([texts[0], texts[0][:-1] + "😀", texts[1]])
    result_df = fingerprints.fingerprint(documents(spark, rows)).orderBy("doc_id")
    samples = np.array([row.fingerprint for row in result_df.collect()])
    assert (
        np.mean(samples[0] == samples[1]) > 0.9
        and np.mean(samples[0] == samples[2]) == 0
    )


def test_edge_case_fingerprints_depend_only_on_words(spark):
    rows = [*EDGE_CASE_ROWS, (9, " " + generate_text(1, 60).replace(" ", "\t "))]
    docs = with_colliding_columns(documents(spark, rows)).withColumn(
        "digest", F.md5(F.coalesce("text", F.lit("")))
    )
    result_df = fingerprints.fingerprint(docs)
    actual = result_df.select(
        "digest", fingerprints.fingerprint_to_hex(F.col("fingerprint")), "row"
    ).collect()
    assert [(len(hex_value), row) for _, hex_value, row in actual] == [
        (8 * fingerprints.NUM_SAMPLES, "row")
    ] * len(rows)
    words_by_digest = {
        hashlib.md5((text or "").encode()).hexdigest(): tuple(split_words(text))
        for _, text in rows
    }
    pairs = {(words_by_digest[digest], hex_value) for digest, hex_value, _ in actual}
    assert len(pairs) == len(dict(pairs)) == len({hex_value for _, hex_value in pairs})
    assert not any(
        keyword in result_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_preserves_non_orderable_columns(spark):
    docs = spark.range(0, 3, numPartitions=1).selectExpr(
        "'a b c' AS text", "map('k', 1) AS tags", "parse_json(string(id % 2)) AS meta"
    )
    result_df = fingerprints.fingerprint(docs).selectExpr(
        "tags.k", "int(meta)", "size(fingerprint)"
    )
    assert_rows_equal(
        result_df, [(1, meta, fingerprints.NUM_SAMPLES) for meta in (0, 1, 0)]
    )


def test_heavily_duplicated_row_is_spread_across_partitions(strained):
    result_df = fingerprints.fingerprint(
        strained.range(0, 3000, numPartitions=30).selectExpr("'a b c' AS text")
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "fingerprint").count().collect()
    )
    assert len({tuple(row.fingerprint) for row in partition_counts}) == 1
    assert (
        sum(row["count"] for row in partition_counts) == 3000
        and max(row["count"] for row in partition_counts) < 2000
    )


def test_similarity_is_fraction_of_matching_samples(spark):
    assert (
        spark.range(1)
        .select(fingerprints.similarity(F.lit([1, 2, 3, 4]), F.lit([1, 3, 2, 4])))
        .first()[0]
        == 0.5
    )


def test_empty_input(spark):
    assert fingerprints.fingerprint(documents(spark, [])).collect() == []
