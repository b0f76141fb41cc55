"""Product assortment and discount coverage reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import explode_sections
from tillworks.operators.joins import lookup_join
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import STRING, make_schema

DISCOUNT_RATE_COLUMNS = ("normal_day_discount", "holiday_discount")


def summarize_assortment(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Count stores, products and distinct product names per store, per category, per region and overall."""
    store_regions = stores.select("store_id", "region")
    labels = {
        "all": F.lit("all"),
        "store": F.col("store_id"),
        **{name: F.col(name) for name in ("category", "region")},
    }
    product_rows = lookup_join(
        products.select("store_id", "category", "product_name"),
        store_regions,
        "store_id",
    ).select(
        explode_sections(labels),
        "store_id",
        "product_name",
        F.lit(True).alias("is_product"),
    )
    # Include stores without products in the region counts, and emit the total even if there are no products.
    store_rows = store_regions.select(
        explode_sections({"region": F.col("region")}), "store_id"
    )
    total_row = create_parameter_table(
        products.sparkSession,
        [("all", "all")],
        make_schema(section=STRING, label=STRING),
    )
    return (
        product_rows.unionByName(store_rows, allowMissingColumns=True)
        .unionByName(total_row, allowMissingColumns=True)
        .filter(F.col("label").isNotNull())
        .groupBy("section", "label")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count("is_product").alias("products"),
            F.count_distinct("product_name").alias("product_names"),
        )
    )


def _high_precision_mean(column: str) -> Column:
    """Compute the mean as a double, because Spark's decimal ``avg`` adds only four digits of scale."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column)).alias(
        f"mean_{column}"
    )


def summarize_discount_coverage(products: DataFrame) -> DataFrame:
    """Summarize products with and without each discount. Any rate other than 0, even null, counts as discounted."""
    return (
        products.unpivot("markup", list(DISCOUNT_RATE_COLUMNS), "rate_name", "rate")
        .groupBy("rate_name", (~F.col("rate").eqNullSafe(0)).alias("discounted"))
        .agg(
            F.count("*").alias("products"),
            F.count_if(F.col("rate").isNull()).alias("null_rates"),
            _high_precision_mean("rate"),
            _high_precision_mean("markup"),
        )
    )
