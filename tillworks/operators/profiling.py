"""Column profiling for arbitrary tables. Each profile scans a table once and reads only the columns it needs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, StringType

from tillworks.functions.amounts import null_to_zero
from tillworks.functions.dates import month_start, order_date
from tillworks.operators.distributions import (
    QUARTILES,
    summary_stats,
    build_frequency_table,
    is_finite,
)
from tillworks.operators.joins import lookup_join, union_all
from tillworks.operators.ordering import with_running_total
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import INT, STRING, get_columns_of_type, make_schema
from tillworks.workspace import stage_in_small_tasks

COLUMN_KEY = ["table_name", "column_name"]
# LongType is excluded because bigint columns hold IDs here, not measures.
MEASURE_TYPES = (IntegerType, DecimalType, DoubleType)
# 2 ** 14 registers give distinct counts a relative error of about 0.8%.
HLL_PRECISION_BITS = 14


def row_counts(**groups: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per ``table_name``, with one count column for each group of tables passed by keyword."""
    tagged_dfs = [
        df.select(F.lit(table).alias("table_name"), F.lit(group).alias("group"))
        for group, tables in groups.items()
        for table, df in tables.items()
    ]
    placeholder_rows = {(table, None) for tables in groups.values() for table in tables}
    placeholder_df = create_parameter_table(
        tagged_dfs[0].sparkSession,
        sorted(placeholder_rows),
        make_schema(table_name=STRING, group=STRING),
    )
    return (
        union_all([*tagged_dfs, placeholder_df])
        .groupBy("table_name")
        .agg(*[F.count_if(F.col("group") == group).alias(group) for group in groups])
    )


def aggregate_per_column(
    table: str,
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], list[Column]],
) -> DataFrame:
    """Evaluate ``build_aggregates`` for all ``columns`` in a single aggregation, returning one row per column."""
    results = [
        F.struct(F.lit(name).alias("column_name"), *build_aggregates(name))
        for name in columns
    ]
    return df.agg(F.array(*results).alias("results")).select(
        F.lit(table).alias("table_name"), F.inline_outer("results")
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame], types: Sequence[type[DataType]], target_type: str
) -> tuple[DataFrame, DataFrame]:
    """Unpivot columns of the given ``types`` into a column lookup and values, keyed by a compact ``column_id``."""
    columns = [
        (table, name)
        for table, df in tables.items()
        for name in get_columns_of_type(df.schema, *types)
    ]
    unpivoted_dfs = []
    for table, df in tables.items():
        value_structs = [
            F.struct(
                F.lit(column_id).alias("column_id"),
                F.col(name).cast(target_type).alias("value"),
            )
            for column_id, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        if value_structs:
            unpivoted_dfs.append(df.select(F.inline(F.array(*value_structs))))
    column_lookup = create_parameter_table(
        unpivoted_dfs[0].sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        make_schema(column_id=INT, table_name=STRING, column_name=STRING),
    )
    return column_lookup, union_all(unpivoted_dfs)


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each numeric column's finite values."""
    column_lookup, values = _unpivot_columns(tables, MEASURE_TYPES, "double")
    stats = summary_stats(
        build_frequency_table(values.filter(is_finite(F.col("value"))), ["column_id"]),
        ["column_id"],
    )
    return column_lookup.join(stats, "column_id", "left").select(
        *COLUMN_KEY,
        null_to_zero("n").alias("value_count"),
        "mean",
        "std",
        F.col("low").alias("min_value"),
        *QUARTILES,
        F.col("high").alias("max_value"),
    )


def text_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the non-null count, distinct count and mode (smallest value on ties) of each string column."""
    column_lookup, values = _unpivot_columns(tables, [StringType], "string")
    counts = values.dropna().groupBy("column_id", "value").count()
    stats = counts.groupBy("column_id").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return column_lookup.join(stage_in_small_tasks(stats), "column_id", "left").select(
        *COLUMN_KEY,
        null_to_zero("value_count"),
        null_to_zero("distinct_count"),
        (null_to_zero("value_count") - null_to_zero("distinct_count")).alias(
            "duplicate_gap"
        ),
        "top_value",
        null_to_zero("top_count"),
    )


def null_profile(
    tables: Mapping[str, DataFrame], required: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count nulls in each column and flag ``required`` columns that contain any."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        def build_aggregates(name: str) -> list[Column]:
            return [
                F.lit(df.columns.index(name) + 1).alias("column_no"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
                F.lit(name in required.get(table, ())).alias("required"),
            ]

        return aggregate_per_column(table, df, df.columns, build_aggregates)

    column_stats = union_all(profile_table(table, df) for table, df in tables.items())
    return column_stats.withColumn(
        "violated", F.col("required") & (F.col("null_count") > 0)
    )


def longest_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each string column's longest value, measured in code points. Ties go to the smallest value."""

    def build_aggregates(name: str) -> list[Column]:
        sort_key = F.struct(-F.length(name), F.col(name).alias("value"))
        longest = F.min(F.when(F.col(name).isNotNull(), sort_key))["value"]
        return [F.length(longest).alias("max_length"), longest.alias("longest_value")]

    string_columns = {
        table: get_columns_of_type(df.schema, StringType)
        for table, df in tables.items()
    }
    return union_all(
        aggregate_per_column(table, tables[table], names, build_aggregates)
        for table, names in string_columns.items()
        if names
    )


def _explode_scopes(*extra_scopes: Column) -> Column:
    return F.explode(
        F.array(F.lit("all"), F.concat(F.lit("store:"), "store_id"), *extra_scopes)
    ).alias("scope")


def nearest_rank_quartiles(
    order_lines: DataFrame, columns: Sequence[str] = ("quantity", "final_price")
) -> DataFrame:
    """Compute quartiles per store and overall using the nearest-rank method.

    Ranks per-store frequency tables instead of raw rows. The overall quartiles reuse the same counts.
    """
    numeric_values = order_lines.select(
        "store_id", *[F.col(name).cast("double") for name in columns]
    )
    store_counts = build_frequency_table(
        numeric_values.unpivot("store_id", columns, "column_name", "value"),
        ["store_id", "column_name"],
    )
    keys = ["scope", "column_name"]
    scoped_counts = store_counts.select(
        _explode_scopes(), "column_name", "value", "weight"
    ).filter(F.col("scope").isNotNull())
    counts = scoped_counts.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    ranked = with_running_total(
        counts, F.col("weight"), "rank", order_by=["value"], within=keys
    )
    quartiles = [
        F.min(F.when(F.col("rank") >= q * F.col("value_count"), F.col("value"))).alias(
            name
        )
        for name, q in QUARTILES.items()
    ]
    totals = scoped_counts.groupBy(*keys).agg(F.sum("weight").alias("value_count"))
    return (
        lookup_join(ranked, totals, keys, "inner", keys_from=scoped_counts)
        .groupBy(*keys, "value_count")
        .agg(
            F.min("value").alias("min_value"),
            *quartiles,
            F.max("value").alias("max_value"),
        )
    )


def approx_distinct_counts(order_lines: DataFrame) -> DataFrame:
    """Estimate distinct customers, orders and products per store, per month and overall.

    HyperLogLog sketches are built once per store and month, then merged for each rollup.
    """
    id_columns = {
        "customers": "customer_id",
        "orders": "order_id",
        "products": "product_id",
    }

    def build_sketch(column: str) -> Column:
        # Hash first so that empty IDs are counted; the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION_BITS
        )

    sketches = order_lines.groupBy(
        "store_id", month_start(order_date()).alias("month")
    ).agg(
        F.count("*").alias("lines"),
        *[build_sketch(column).alias(name) for name, column in id_columns.items()],
    )
    return (
        sketches.select(
            _explode_scopes(
                F.format_string("month:%04d-%02d", F.year("month"), F.month("month"))
            ),
            "lines",
            *id_columns,
        )
        .filter(F.col("scope").isNotNull())
        .groupBy("scope")
        .agg(
            F.sum("lines").alias("lines"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ],
        )
    )
