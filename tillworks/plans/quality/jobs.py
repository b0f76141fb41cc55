"""Jobs that profile the source tables and audit them against the warehouse constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.labels import map_label
from tillworks.models.exploration import on_normal_days
from tillworks.operators import audits, profiling
from tillworks.operators.distributions import (
    density_curves,
    build_frequency_table,
    histogram,
    series,
)
from tillworks.operators.joins import union_all
from tillworks.operators.ranges import DISCOUNT_RATE_COLUMNS
from tillworks.sources.constraints import SOURCE_CONSTRAINTS
from tillworks.sources.inputs import read_tables_by_name, read_table, read_tables
from tillworks.workspace import run_concurrently

# Non-key columns that should also be unique.
CONTACT_COLUMNS = {"shoppers": ("phone_number", "email", "address")}
HISTOGRAM_BINS = {
    "order_lines": {"quantity": 15, "final_price": 15},
    "shoppers": {"age": 15},
    "employees": {"age": 15},
    "products": {"markup": 30},
}


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column: count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.numeric_profile(
        read_tables_by_name(spark, data_dir, SOURCE_CONSTRAINTS)
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column: count, distinct count, duplicates and the most frequent value."""
    return profiling.text_profile(
        read_tables_by_name(spark, data_dir, SOURCE_CONSTRAINTS)
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and flag required columns that contain any."""
    required_columns = {
        name: constraints.required for name, constraints in SOURCE_CONSTRAINTS.items()
    }
    return profiling.null_profile(
        read_tables_by_name(spark, data_dir, SOURCE_CONSTRAINTS), required_columns
    )


def profile_longest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest value in every string column, for sizing the warehouse columns."""
    return profiling.longest_values(
        read_tables_by_name(spark, data_dir, SOURCE_CONSTRAINTS)
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of quantities, prices, ages and markups."""
    series_df = union_all(
        series(
            read_table(spark, data_dir, table),
            {f"{table}.{name}": F.col(name) for name in columns},
        )
        for table, columns in HISTOGRAM_BINS.items()
    )
    bins = {
        f"{table}.{name}": count
        for table, columns in HISTOGRAM_BINS.items()
        for name, count in columns.items()
    }
    return histogram(
        build_frequency_table(series_df, ["series"]),
        ["series"],
        map_label("series", bins),
    )


def value_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for cart size, income and discount rates."""
    visits, products = read_tables(spark, data_dir, "cart_visits", "products")
    visit_metrics = {
        "cart_size": F.col("cart_size"),
        "income": F.col("income"),
        "cart_size_discount": on_normal_days(
            F.when(F.col("discount_flag") == 1, F.col("cart_size"))
        ),
        "cart_size_no_discount": on_normal_days(
            F.when(F.col("discount_flag") == 0, F.col("cart_size"))
        ),
    }
    series_df = union_all(
        [
            series(visits, visit_metrics),
            series(products, {name: F.col(name) for name in DISCOUNT_RATE_COLUMNS}),
        ]
    )
    return density_curves(build_frequency_table(series_df, ["series"]), ["series"])


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of price and quantity per store and overall, without sorting the order lines."""
    return profiling.nearest_rank_quartiles(read_table(spark, data_dir, "order_lines"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, order and product counts per store, per month and overall."""
    return profiling.approx_distinct_counts(read_table(spark, data_dir, "order_lines"))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, customer contact details and discount dates."""
    promotions = read_table(spark, data_dir, "calendar_events").filter(
        F.col("kind") == "discount"
    )
    checks = {
        "calendar_events": partial(
            audits.repeated_values, "calendar_events", promotions, ["event_date"]
        )
    }
    for name in (
        name for name, constraints in SOURCE_CONSTRAINTS.items() if constraints.key
    ):
        unique_columns = [SOURCE_CONSTRAINTS[name].key, *CONTACT_COLUMNS.get(name, ())]
        checks[name] = partial(
            audits.repeated_values,
            name,
            read_table(spark, data_dir, name),
            unique_columns,
        )
    return union_all(run_concurrently(spark, checks).values())


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing store, product, customer or cashier."""
    table_names = [
        name
        for name, constraints in SOURCE_CONSTRAINTS.items()
        if constraints.key or constraints.links
    ]
    return audits.find_foreign_key_violations(
        read_tables_by_name(spark, data_dir, table_names)
    )


def audit_text_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed the maximum length of their warehouse column."""
    tables = read_tables_by_name(
        spark,
        data_dir,
        [
            name
            for name, constraints in SOURCE_CONSTRAINTS.items()
            if constraints.widths
        ],
    )
    return union_all(
        audits.find_overlong_values(name, df, SOURCE_CONSTRAINTS[name])
        for name, df in tables.items()
    )


def audit_decimal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would be rounded or rejected when cast to their warehouse decimal type."""
    tables = read_tables_by_name(
        spark,
        data_dir,
        [
            name
            for name, constraints in SOURCE_CONSTRAINTS.items()
            if constraints.decimals
        ],
    )
    return union_all(
        audits.find_decimal_violations(name, df, SOURCE_CONSTRAINTS[name])
        for name, df in tables.items()
    )
