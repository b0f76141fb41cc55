"""Test the Bloom filter anti join used to insert new rows when neither side can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_shuffle_row_counts
from tillworks.operators import bloom
from tillworks.operators.joins import anti_join
from tillworks.warehouse.merges import find_skipped_rows

STORED, ARRIVING, RESENT = 400_000, 20_000, 500


def _ids(spark, start, end):
    return spark.range(start, end).select(F.concat(F.lit("LN_"), "id").alias("key"))


@pytest.fixture
def sides(strained):
    return _ids(strained, 0, STORED), _ids(
        strained, STORED - RESENT, STORED - RESENT + ARRIVING
    )


def test_anti_join_is_exact_and_shuffles_only_candidate_matches(strained, sides):
    existing_df, incoming_df = sides
    new_df = anti_join(incoming_df, existing_df, ["key"])
    assert_rows_equal(new_df, _ids(strained, STORED, STORED - RESENT + ARRIVING))
    incoming_count, existing_count, filter_count = get_shuffle_row_counts(new_df)
    assert (
        RESENT <= existing_count < RESENT + STORED / 400
        and filter_count < incoming_count == ARRIVING
    )


def test_oversized_bloom_filter_is_broadcast_in_slices_or_skipped(sides):
    existing_df, incoming_df = sides
    expected_df = bloom.apply_bloom_filter(existing_df, incoming_df, ["key"])
    assert_rows_equal(
        bloom.apply_bloom_filter(existing_df, incoming_df, ["key"], max_blocks=250),
        expected_df,
    )
    assert (
        bloom.apply_bloom_filter(existing_df, incoming_df, ["key"], max_blocks=10)
        is existing_df
    )


def test_anti_join_handles_composite_keys_nulls_and_mismatched_types(strained):
    existing_df = strained.sql(
        "VALUES (1L, 'a'), (1L, 'a'), (2L, NULL), (4294967297L, 'b') AS t(number, name)"
    )
    incoming_df = strained.sql(
        "VALUES (1, 'a'), (1, 'b'), (2, NULL) AS t(number, name)"
    )
    assert_rows_equal(
        anti_join(incoming_df, existing_df, ["number", "name"]), [(1, "b"), (2, None)]
    )
    assert_rows_equal(
        anti_join(incoming_df.limit(0), existing_df, ["number", "name"]), []
    )


def test_find_skipped_rows_reports_differing_columns(spark):
    existing_df = spark.sql(
        "VALUES (1, 'a', 5), (1, 'a', 5), (2, NULL, 6), (3, 'c', 7) AS t(key, name, units)"
    )
    incoming_df = spark.sql(
        "VALUES (1, 'a', 5), (2, 'b', NULL), (4, 'd', 8) AS t(key, name, units)"
    )
    skipped_df = find_skipped_rows(incoming_df, existing_df, ["key"])
    assert_rows_equal(
        skipped_df.select("key", "differs_in"), [(1, []), (2, ["name", "units"])]
    )
