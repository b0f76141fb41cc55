"""Tests that the skew-handling operators return exact results and distribute work across tasks."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillworks import workspace
from tillworks.operators.audits import repeated_values
from tillworks.operators.fifo import allocate_stock
from tillworks.operators.groups import deduplicate_by_key
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import anti_join, flag_orphans, lookup_join
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.operators.pricing import priced_lines
from tillworks.operators.sales import get_top_customers
from tillworks.sources.inputs import read_table, read_tables

NUM_ROWS = 6000


def _skewed_key(row_id: int) -> int | None:
    """Return a row's key, such that half of the rows share one hot key and a quarter have a null key."""
    return (0, 0, None, row_id % 97)[row_id % 4]


@pytest.fixture
def facts(strained):
    key = F.get(
        F.array(F.lit(0), F.lit(0), F.lit(None), F.col("id") % 97),
        (F.col("id") % 4).cast("int"),
    )
    return strained.range(0, NUM_ROWS, 1, 24).select(key.alias("key"), "id")


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


@pytest.mark.parametrize("only_hot_groups", [False, True])
def test_running_totals_continue_across_range_partitions(facts, only_hot_groups):
    hot_keys = find_hot_keys(facts, ["key"]) if only_hot_groups else None
    totals, expected = Counter(), []
    for row_id in range(NUM_ROWS):
        totals[_skewed_key(row_id)] += row_id % 7 - 2
        expected.append((_skewed_key(row_id), row_id, totals[_skewed_key(row_id)]))
    assert_rows_equal(
        with_running_total(
            facts,
            F.col("id") % 7 - 2,
            "total",
            order_by=["id"],
            within=["key"],
            hot=hot_keys,
        ),
        expected,
    )


def test_global_row_number_is_contiguous_and_avoids_single_partition(facts):
    numbered_df = with_row_number(
        facts.select(F.col("id").cast("string")), "position", order_by=["id"]
    )
    assert_rows_equal(
        numbered_df,
        [
            (row_id, position)
            for position, row_id in enumerate(sorted(map(str, range(NUM_ROWS))), 1)
        ],
    )
    assert _max_partition_size(numbered_df) < NUM_ROWS / 2
    assert with_row_number(facts.limit(0), "position", order_by=["id"]).count() == 0


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(strained, facts, how):
    dimension_df = strained.range(100).select(
        (F.col("id") % 50).cast("int").alias("key"), F.col("id").alias("value")
    )
    assert_rows_equal(
        lookup_join(facts, dimension_df, "key", how),
        facts.join(dimension_df, "key", how),
    )


def test_lookup_join_distributes_hot_key_across_partitions(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    facts_df = session.range(0, NUM_ROWS, 1, 16).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    dimension_df = session.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert _max_partition_size(facts_df.join(dimension_df, "key")) >= NUM_ROWS / 2
    assert (
        _max_partition_size(lookup_join(facts_df, dimension_df, "key")) < NUM_ROWS / 5
    )


def test_anti_join_broadcasts_small_left_side(spark):
    unmatched_df = anti_join(spark.range(-2, 3), spark.range(3_000_000), ["id"])
    assert_rows_equal(unmatched_df, [(-2,), (-1,)])
    assert "LeftSemi, BuildRight" in _get_executed_plan(unmatched_df)


def test_flag_orphans_avoids_shuffling_facts_with_large_parent_table(spark):
    facts_df = spark.range(-2, 3).select(F.nullif("id", F.lit(2)).alias("id"))
    flagged_df = flag_orphans(facts_df, spark.range(3_000_000), "id")
    assert_rows_equal(
        flagged_df, [(-2, True), (-1, True), (0, False), (1, False), (None, False)]
    )
    assert "hashpartitioning" not in _get_executed_plan(flagged_df)


def test_window_group_limits_apply_before_shuffle(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "order_lines")
    for df in (
        deduplicate_by_key(lines_df, "line_order_id"),
        get_top_customers(lines_df),
    ):
        assert re.search(r"WindowGroupLimit .*Partial", _get_executed_plan(df))


def _get_shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", _get_executed_plan(df))


def test_pricing_deduplicates_lines_within_customer_join_shuffle(strained, sample_dir):
    input_dfs = read_tables(
        strained, sample_dir, "order_lines", "products", "shoppers", "calendar_events"
    )
    assert not any(
        "line_order_id" in keys for keys in _get_shuffle_keys(priced_lines(*input_dfs))
    )


def test_full_row_comparison_is_limited_to_duplicate_keys(spark, sample_dir):
    plan = _get_executed_plan(
        repeated_values(
            "order_lines",
            read_table(spark, sample_dir, "order_lines"),
            ["line_order_id"],
        )
    )
    assert (
        "hashpartitioning" not in plan.partition("BroadcastHashJoin")[2]
        and "BroadcastHashJoin" in plan
    )


def test_stock_allocation_filters_excess_demand_before_sort(strained, sample_dir):
    plan = _get_executed_plan(
        allocate_stock(
            *read_tables(strained, sample_dir, "order_lines", "stock_batches")
        )
    )
    assert re.search(
        r"Filter .*demand_to#\d+L < quantity", plan.partition("Exchange")[2]
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.resolve_output_folder(spark, None).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


def test_short_lived_stages_deletes_only_files_staged_in_context(spark):
    def create_staged_file():
        return Path(urlparse(workspace.stage(spark.range(3)).inputFiles()[0]).path)

    retained_path = create_staged_file()
    with workspace.short_lived_stages():
        temporary_paths = [
            create_staged_file(),
            *workspace.run_concurrently(
                spark, {"in a thread": create_staged_file}
            ).values(),
        ]
    assert retained_path.exists() and not any(path.exists() for path in temporary_paths)


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
