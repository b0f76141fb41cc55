"""Tests that memory-intensive stages scale task count with input size, regardless of the session's partition count."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from unittest import mock

import pytest

from tests.support import (
    assert_rows_equal,
    ingest_lines,
    line,
    get_shuffle_row_counts,
    get_stage_metrics,
    write_tables,
)
from tillworks.operators import (
    customers,
    demand,
    groups,
    orders,
    profiling,
    replay,
    restocking,
)
from tillworks.operators.groups import deduplicate_order_lines
from tillworks.plans.streams.jobs import (
    stream_inventory_late_orders,
    stream_threshold_reorder,
)
from tillworks.sources.constraints import TableConstraints
from tillworks.sources.inputs import read_table, read_tables
from tillworks.sources.stored import Table
from tillworks.streaming.closing import PeriodFinalizer
from tillworks.streaming.sales import LinePricer
from tillworks.warehouse.running import IncrementalWarehouse
from tillworks.warehouse.tables import WarehouseLayout, Warehouse, validate_unique_keys

PARTITIONS, PRODUCTS = 2, 40


@pytest.fixture(scope="module")
def cramped(spark):
    """Create a session with too few shuffle partitions and tiny file splits, so small tables behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    return session


def _write_shop_tables(output_dir, num_lines: int = 1200) -> str:
    sales = [
        line(
            n,
            f"PR_{n % PRODUCTS}",
            f"2024-01-{n % 3 + 1:02d}",
            order_id=f"OR_{n // 6}",
            customer_id=f"CU_{n // 60}",
        )
        for n in range(num_lines)
    ]
    return write_tables(
        output_dir,
        order_lines=sales + sales[:10],
        products=[
            {"product_id": f"PR_{n}", "category": "Tea", "shelf_life": 9}
            for n in range(PRODUCTS)
        ],
        shoppers=[(f"CU_{n}",) for n in range(num_lines // 60)],
        restock_schedule=[(f"PR_{n}", date(2024, 1, 1), 100) for n in range(PRODUCTS)],
        stock_batches=[],
        vendor_offers=[],
        calendar_events=[],
    )


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_partitions_scale_with_input_size(cramped, tmp_path):
    partition_counts = {}
    for num_lines in (1200, 6000):
        deduplicated = deduplicate_order_lines(
            read_table(
                cramped,
                _write_shop_tables(tmp_path / str(num_lines), num_lines),
                "order_lines",
            ),
            "quantity",
        )
        assert deduplicated.count() == num_lines
        partition_counts[num_lines] = deduplicated.rdd.getNumPartitions()
    assert partition_counts[6000] > 3 * partition_counts[1200] > 3 * PARTITIONS


def test_reorder_stream_does_not_coalesce_sorts_into_write_tasks(cramped, tmp_path):
    plans, original_write = [], Table._write

    def capture_plan_and_write(self, df, *args):
        plans.append(_get_executed_plan(df))
        return original_write(self, df, *args)

    with mock.patch.object(Table, "_write", capture_plan_and_write):
        requests = stream_threshold_reorder(cramped, _write_shop_tables(tmp_path))
    assert_rows_equal(requests.groupBy("order_qty").count(), [(24, 2 * PRODUCTS)])
    assert plans and not any("Coalesce " in plan for plan in plans)


def test_text_profile_partitions_scale_with_input_size(cramped, tmp_path):
    lines = read_table(cramped, _write_shop_tables(tmp_path), "order_lines").select(
        "line_order_id"
    )
    sc = cramped.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "text-profile")
    try:
        profile = profiling.text_profile({"lines": lines}).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows_equal(profile, [("lines", "line_order_id", 1210, 1200, 10, "LN_0", 2)])
    tracker = sc.statusTracker()
    stage_ids = [
        n
        for job_id in tracker.getJobIdsForGroup("text-profile")
        for n in tracker.getJobInfo(job_id).stageIds
    ]
    assert tracker.getStageInfo(min(stage_ids)).numTasks > PARTITIONS
    assert cramped.conf.get("spark.sql.files.maxPartitionBytes") == "32k"


def test_daily_demand_partitions_scale_with_input_size(cramped, tmp_path):
    daily = demand.daily_demand(
        *read_tables(
            cramped, _write_shop_tables(tmp_path), "order_lines", "calendar_events"
        )
    )
    assert_rows_equal(daily.groupBy("units").count(), [(10, 3 * PRODUCTS)])
    assert daily.rdd.getNumPartitions() > PARTITIONS


def _aggregates_or_sorts_in_scan(df) -> bool:
    """Return whether the plan aggregates or sorts order lines in the same stage as their file scan."""
    nodes = _get_executed_plan(df).splitlines()
    for index, node in enumerate(nodes):
        if "FileScan" in node and "line_order_id" in node.partition("Batched")[0]:
            ancestor = next(
                node
                for node in reversed(nodes[:index])
                if not re.search("- (Project|Filter) ", node)
            )
            if re.search("Aggregate|Sort ", ancestor):
                return True
    return False


def test_basket_limits_do_not_aggregate_or_sort_in_scan_stage(cramped, tmp_path):
    limited = orders.apply_basket_limits(
        *read_tables(cramped, _write_shop_tables(tmp_path), "order_lines", "products"),
        70,
        4,
    )
    assert not _aggregates_or_sorts_in_scan(limited)
    assert_rows_equal(
        limited.groupBy("reason").count(), [(None, 800), ("category", 400)]
    )


def test_replay_partitions_scale_with_input_size(cramped, tmp_path):
    tables = read_tables(
        cramped,
        _write_shop_tables(tmp_path),
        "order_lines",
        "restock_schedule",
        "products",
    )
    ledger = replay.replay_history(*tables).ledger
    assert_rows_equal(
        replay.get_closing_inventory(ledger).groupBy("on_hand_qty").count(),
        [(70, PRODUCTS)],
    )
    assert (
        ledger.rdd.getNumPartitions() > PARTITIONS
        and not _aggregates_or_sorts_in_scan(ledger)
    )


def _capture_last_write(table_name: str, job: Callable[[], object]):
    """Run ``job`` and return the last DataFrame it wrote to ``table_name``, without evaluating it again."""
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        job()
    return [
        call.args[1]
        for call in write_spy.call_args_list
        if call.args[0].path.endswith(table_name)
    ][-1]


def test_incremental_warehouse_initial_load_does_not_aggregate_or_sort_in_scan_stage(
    cramped, tmp_path
):
    lines, *static_tables = read_tables(
        cramped,
        _write_shop_tables(tmp_path),
        "order_lines",
        "restock_schedule",
        "products",
    )
    warehouse = IncrementalWarehouse(cramped, f"{tmp_path}/running", *static_tables)
    assert not _aggregates_or_sorts_in_scan(
        _capture_last_write(warehouse.loader.orders.path, lambda: warehouse.open(lines))
    )
    assert warehouse.loader.orders.read().count() == 1200


@pytest.mark.parametrize("line_id", ["LN_{}", "{}-unnumbered"])
def test_incremental_warehouse_shuffles_history_once_without_skew(
    cramped, tmp_path, line_id
):
    sales = [
        {**line(n, "PR_1", "2024-01-01", 0), "line_order_id": line_id.format(n)}
        for n in range(1200)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=sales + sales[:10],
        restock_schedule=[],
        products=[("PR_1",)],
    )
    lines, *static_tables = read_tables(
        cramped, data_dir, "order_lines", "restock_schedule", "products"
    )
    warehouse = IncrementalWarehouse(cramped, f"{tmp_path}/running", *static_tables)
    shuffle_counts = [
        stage.shuffleWriteRecords()
        for stage in get_stage_metrics(cramped, lambda: warehouse.open(lines))
    ]
    assert [num_rows for num_rows in shuffle_counts if num_rows >= 1200] == [1210]
    rows_per_file = (
        warehouse.loader.orders.read()
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    row_counts = [num_rows for _, num_rows in rows_per_file.collect()]
    assert (
        sum(row_counts) == 1200
        and len(row_counts) > PARTITIONS
        and max(row_counts) < 2 * 1200 / len(row_counts)
    )


def test_incremental_warehouse_initial_load_drops_only_exact_duplicates(
    cramped, tmp_path
):
    sales = [
        line(1, "PR_1", "2024-01-01"),
        line(1, "PR_1", "2024-01-01", 2),
        line(2**23, None, "2024-01-02"),
    ]
    sales += [{**sale, "line_order_id": None} for sale in sales]
    for case_name, history in {"odd": 2 * sales, "empty": []}.items():
        data_dir = write_tables(
            tmp_path / case_name,
            order_lines=history,
            restock_schedule=[],
            products=[("PR_1",)],
        )
        lines, *static_tables = read_tables(
            cramped, data_dir, "order_lines", "restock_schedule", "products"
        )
        warehouse = IncrementalWarehouse(cramped, f"{data_dir}/running", *static_tables)
        warehouse.open(lines)
        assert_rows_equal(
            warehouse.loader.orders.read().select(*lines.columns), lines.distinct()
        )


def test_purchase_patterns_aggregate_visits_before_reshuffling(cramped, tmp_path):
    patterns = customers.purchase_patterns(
        *read_tables(cramped, _write_shop_tables(tmp_path), "shoppers", "order_lines")
    )
    assert not _aggregates_or_sorts_in_scan(patterns)
    assert [
        (row.orders, row.visit_days, row.quantity) for row in patterns.collect()
    ] == [(10, 3, 60)] * 20
    assert max(get_shuffle_row_counts(patterns)) <= 1210


def test_warehouse_deduplicates_keys_without_sorting_in_scan_stage(cramped, tmp_path):
    lines = read_table(cramped, _write_shop_tables(tmp_path), "order_lines")
    layout = WarehouseLayout(
        (("lines",),),
        {"lines": lines.schema},
        {"lines": TableConstraints("line_order_id")},
    )
    warehouse = Warehouse(cramped, f"{tmp_path}/warehouse", layout)
    assert not _aggregates_or_sorts_in_scan(
        _capture_last_write(
            "warehouse/lines", lambda: warehouse.load({"lines": lines}, "first")
        )
    )
    assert warehouse.tables["lines"].read().count() == 1200


def _max_shuffle_partitions(plan: str, key: str) -> int:
    """Return the largest partition count among the plan's shuffles on ``key``."""
    return max(
        map(int, re.findall(rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", plan))
    )


def test_late_order_deduction_partitions_scale_with_input_size(cramped, tmp_path):
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        totals = stream_inventory_late_orders(cramped, _write_shop_tables(tmp_path))
    assert_rows_equal(totals.groupBy("sold", "on_hand").count(), [(30, 70, PRODUCTS)])
    stock = next(
        call.args[1]
        for call in write_spy.call_args_list
        if call.args[0].path.endswith("/stock")
    )
    assert _max_shuffle_partitions(_get_executed_plan(stock), "product_id") > PARTITIONS


def test_period_reconciliation_partitions_scale_with_input_size(cramped, tmp_path):
    lines, products = read_tables(
        cramped, _write_shop_tables(tmp_path), "order_lines", "products"
    )
    job = PeriodFinalizer(cramped, f"{tmp_path}/landing", f"{tmp_path}/job", products)
    ingest_lines(job, lines)
    assert_rows_equal(
        job.reconciled().selectExpr("sum(lines)", "sum(late_lines)"), [(1210, 0)]
    )
    assert (
        _max_shuffle_partitions(_get_executed_plan(job.reconciled()), "product_id")
        > PARTITIONS
    )


def test_stream_static_shuffle_join_partitions_scale_with_input_size(cramped, tmp_path):
    session = cramped.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines, *static_tables = read_tables(
        session,
        _write_shop_tables(tmp_path),
        "order_lines",
        "products",
        "shoppers",
        "calendar_events",
    )
    job = LinePricer(session, f"{tmp_path}/landing", f"{tmp_path}/job", *static_tables)
    plan = ingest_lines(job, lines)._jsq.explainInternal(False)
    assert (
        job.read().count() == 1200
        and _max_shuffle_partitions(plan, "product_id") > PARTITIONS
    )


def test_scheduled_delivery_partitions_scale_with_schedule_size(cramped, tmp_path):
    tables = read_tables(
        cramped, _write_shop_tables(tmp_path), "restock_schedule", "products"
    )
    deliveries = restocking.get_scheduled_deliveries(*tables)
    assert_rows_equal(deliveries.groupBy("units").count(), [(100, PRODUCTS)])
    assert deliveries.rdd.getNumPartitions() > PARTITIONS


@pytest.mark.parametrize("listed, shuffled", [(10, 20), (9, 1210)])
def test_warehouse_shuffles_only_duplicates_when_within_duplicate_key_limit(
    cramped, tmp_path, listed, shuffled
):
    lines = read_table(cramped, _write_shop_tables(tmp_path), "order_lines")
    layout = WarehouseLayout(
        (("lines",),),
        {"lines": lines.schema},
        {"lines": TableConstraints("line_order_id")},
    )
    warehouse = Warehouse(cramped, f"{tmp_path}/warehouse", layout)
    with mock.patch.object(groups, "MAX_REPEATS", listed):
        deduplicated = _capture_last_write(
            "warehouse/lines", lambda: warehouse.load({"lines": lines}, "first")
        )
    assert sorted(row.line_order_id for row in deduplicated.collect()) == sorted(
        f"LN_{n}" for n in range(1200)
    )
    assert max(get_shuffle_row_counts(deduplicated)) == shuffled


def test_hash_collisions_are_not_rejected_as_duplicate_keys(cramped, tmp_path):
    lines, products = read_tables(
        cramped, _write_shop_tables(tmp_path), "order_lines", "products"
    )
    constraints = {
        "lines": TableConstraints("line_order_id"),
        "products": TableConstraints("product_id"),
    }
    with mock.patch.object(
        groups.F, "xxhash64", side_effect=lambda *key: groups.F.length(key[0])
    ) as weak_hash:
        with pytest.raises(ValueError, match="repeated in lines$"):
            validate_unique_keys({"lines": lines, "products": products}, constraints)
    assert weak_hash.call_count == 2
