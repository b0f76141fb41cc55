"""Tests for spelling variant grouping against a brute-force reference. The words and misspellings are synthetic."""

from __future__ import annotations

import random
from importlib.resources import files
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns
from tests.support import assert_rows_equal, run_sql
from tillworks.llm import bit_slices, jobs, ragged, spelling_variants
from tillworks.llm.spelling_variants import (
    group_variants,
    extract_words,
    build_vocabulary,
)
from tillworks.session import borrowed_settings
from tillworks.sources.inputs import create_parameter_table


def _is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    prefix_len = next(
        (pos for pos, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return (
        a != b
        and len(longer) - len(shorter) <= 1
        and longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]
    )


def by_hand(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected spelling groups by comparing every pair of words in the vocabulary."""
    neighbours = {
        word: [other for other in counts if _is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def _create_words_df(spark, rows):
    return create_parameter_table(
        spark, rows, StructType.fromDDL("word string, n long")
    )


def _make_dense_vocabulary() -> dict[str, int]:
    rng = random.Random(8)
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("aé😀", repeat=length)
    ]
    words = (
        rng.sample(words, 600)
        + [f"head{chr(0x4E00 + n)}" for n in range(150)]
        + ["head", "a\x00"]
    )
    return {word: rng.choice([1, 2, 10, 20, 100, 200, 1000, 10_000]) for word in words}


def _find_neighbours_in_block(words: list[str]) -> tuple[list[int], list[int]]:
    lengths = np.array([len(word) for word in words])
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    widths = np.full(len(words), lengths.max())
    result = bit_slices.find_one_edit_neighbours(
        code_points,
        ragged.offsets_from_counts(lengths),
        widths,
        lengths == widths,
        np.array([0, len(words)]),
    )
    return tuple(values.tolist() for values in result)


@pytest.mark.parametrize("strip_words", [0, 2000, 1 << 18])
def test_neighbours_are_independent_of_strip_size(strip_words):
    words = [
        "".join(letters)
        for length in (7, 8)
        for letters in product("ab", repeat=length)
    ]
    words = random.Random(4).sample(words, 200)
    neighbours = [
        [
            i
            for i, b in enumerate(words)
            if _is_one_edit_apart(a, b) and max(len(a), len(b)) == 8
        ]
        for a in words
    ]
    with mock.patch.object(bit_slices, "_STRIP_WORDS", strip_words):
        assert _find_neighbours_in_block(words) == (
            [*map(len, neighbours)],
            [min(indices, default=len(words)) for indices in neighbours],
        )


def test_million_character_words_need_few_iterations():
    word = "".join(random.Random(1).choices("acgt", k=1_000_000))
    words = [
        word,
        word[:700_000] + "x" + word[700_001:],
        word[:77] + word[78:],
        "x" + word[1:-1] + "x",
    ]
    with mock.patch.object(
        bit_slices, "_bitsets", wraps=bit_slices._bitsets
    ) as bitsets_spy:
        assert _find_neighbours_in_block(words) == ([2, 1, 1, 0], [1, 0, 0, 4])
    assert bitsets_spy.call_count < 50


def test_dense_vocabulary_matches_brute_force_with_large_blocks(spark):
    counts = _make_dense_vocabulary() | {
        "x" * 3000: 50,
        "x" * 2999: 5,
        "x" * 1500 + "y" + "x" * 1499: 2,
    }
    # Blocks span several machine words and Arrow batches.
    with borrowed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_rows_equal(
            group_variants(_create_words_df(spark, counts.items())), by_hand(counts)
        )


def test_splitting_oversized_blocks_preserves_all_pairs(strained):
    counts = _make_dense_vocabulary()
    assert_rows_equal(
        group_variants(_create_words_df(strained, counts.items()), block_words=6),
        by_hand(counts),
    )


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words_df = spark.range(20_000).selectExpr(
        "concat('international', lpad(id, 5, '0')) AS word", "1L AS n"
    )
    block_sizes_df = (
        spelling_variants._build_block_entries(words_df, 300).groupBy("block").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 300


def test_resolves_roots_merges_duplicates_and_skips_invalid_rows(spark):
    rows = [
        ("colours", 1000),
        ("colour", 60),
        ("colour", 40),
        ("color", 10),
        ("colr", 1),
        ("colo", 2),
    ]
    rows += [
        ("tie", 1),
        ("tip", 10),
        ("tin", 10),
        (None, 5),
        ("", 5),
        ("colon", None),
        ("colors", 0),
    ]
    result_df = group_variants(
        with_colliding_columns(_create_words_df(spark, rows))
    ).filter("word NOT IN ('tin', 'tip')")
    expected = [
        ("colours", None, "colours", 1000, 1, None),
        ("colour", "colours", "colours", 100, 2, 1000),
        ("color", "colour", "colours", 10, 3, 100),
        ("colr", "color", "colours", 1, 2, 10),
        ("colo", None, "colo", 2, 2, None),
        ("tie", "tin", "tin", 1, 2, 10),
    ]
    assert_rows_equal(result_df, expected)


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    rows = [
        *EDGE_CASE_ROWS[:5],
        (None, "ÄRGERNIS, Ärgernis; ärgernis2ärgernis short"),
        (8, "x" * 20_000),
        (8, "x" * 20_000),
    ]
    vocabulary_df = build_vocabulary(
        extract_words(with_colliding_columns(documents(spark, rows)))
    )
    assert_rows_equal(
        vocabulary_df, [("Ärgernis", 2), ("ärgernis", 2), ("x" * 20_000, 2)]
    )
    assert (
        group_variants(build_vocabulary(extract_words(documents(spark, [])))).collect()
        == []
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected_dtypes, expected = run_sql(
        sample_dir, files("tillworks.llm").joinpath("spelling_groups.sql").read_text()
    )
    result_df = jobs.spelling_groups(spark, sample_dir)
    assert result_df.dtypes == expected_dtypes
    assert_rows_equal(result_df, expected)
