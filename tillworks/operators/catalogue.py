"""Product catalogue: store assortments, stock codes and variant ratings."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import clamp, round_to_cents
from tillworks.functions.labels import map_label
from tillworks.functions.text import make_id, shelf_life_days, stock_code
from tillworks.operators.joins import lookup_join, ensure_size_estimate, spread
from tillworks.operators.ordering import with_row_number
from tillworks.sources.schemas import RATE

# Number of lowest-priority goods excluded from each subcategory, by store size.
EXCLUDED_GOODS_BY_SIZE = {"Large": 1, "Medium": 3, "Small": 4}
RATING_TOLERANCE = Decimal("0.3")
_RATING_TYPE = "decimal(3,2)"


def flatten(catalogue: DataFrame) -> DataFrame:
    """Flatten the nested catalogue to one row per product and variant, using 'N/A' for products without variants."""
    default_variants = F.array(
        F.struct(F.lit("N/A").alias("name"), F.lit(1).cast(RATE).alias("multiplier"))
    )
    variants = F.when(F.size("variants") > 0, F.col("variants")).otherwise(
        default_variants
    )
    return (
        catalogue.select("*", F.posexplode("goods").alias("good_no", "good"))
        .select("*", F.posexplode(variants).alias("variant_no", "variant"))
        .select(
            "entry_no",
            "good_no",
            "variant_no",
            (F.size("goods") - 1 - F.col("good_no")).alias("goods_after"),
            "category",
            "subcategory",
            F.col("good.name").alias("product_name"),
            F.col("variant.name").alias("variant"),
            round_to_cents(F.col("good.cost") * F.col("variant.multiplier")).alias(
                "cost_price"
            ),
            shelf_life_days(F.col("shelf_life_text")).alias("shelf_life"),
        )
    )


def assortment(
    stores: DataFrame,
    catalogue: DataFrame,
    excluded_by_size: Mapping[str, int] = EXCLUDED_GOODS_BY_SIZE,
) -> DataFrame:
    """Build each store's product list. Stores of unknown size get the smallest assortment.

    Stores of the same size share an assortment, so items are numbered once per size and then joined to the stores.
    """
    assortments = (
        flatten(catalogue)
        .withColumn(
            "left_out", F.explode(F.lit(sorted(set(excluded_by_size.values()))))
        )
        .filter(F.col("goods_after") >= F.col("left_out"))
    )
    assortments = with_row_number(
        assortments,
        "item_no",
        order_by=["entry_no", "good_no", "variant_no"],
        within=["left_out"],
    )
    store_exclusions = stores.select(
        "store_id",
        map_label("store_size", excluded_by_size, max(excluded_by_size.values())).alias(
            "left_out"
        ),
    )
    return lookup_join(
        spread(store_exclusions, "store_id"),
        ensure_size_estimate(assortments),
        "left_out",
        "inner",
        keys_from=store_exclusions,
    ).select(
        make_id("PR", F.col("store_id"), F.format_string("%04d", "item_no")).alias(
            "product_id"
        ),
        "store_id",
        "category",
        "subcategory",
        "product_name",
        "variant",
        "cost_price",
        "shelf_life",
    )


def assign_stock_codes(products: DataFrame) -> DataFrame:
    """Assign a unique ``code`` to each subcategory. When base codes collide, all but the first get a numeric suffix."""
    subcategories = (
        products.filter(F.col("subcategory").isNotNull())
        .groupBy("subcategory")
        .agg(F.min("product_id").alias("first_product"))
        .withColumn("base_code", stock_code("subcategory"))
    )
    ranked = with_row_number(
        subcategories, "rank", order_by=["first_product"], within=["base_code"]
    )
    suffix = F.when(F.col("rank") > 1, F.col("rank").cast("string")).otherwise("")
    return ranked.withColumn("code", F.concat("base_code", suffix)).drop("rank")


def balance_ratings(
    products: DataFrame, tolerance: Decimal = RATING_TOLERANCE
) -> DataFrame:
    """Clamp ratings to within ``tolerance`` of a product's first variant; adjust the last to offset the net drift."""
    variants = products.filter(F.col("rating").between(1, 5)).select(
        "product_id",
        F.struct("store_id", "category", "subcategory", "product_name").alias("family"),
        F.col("rating").try_cast(_RATING_TYPE).alias("rating"),
    )
    # Ratings have two decimal places, so a product family of any size has at most 401 distinct values.
    rating_counts = variants.groupBy("family", "rating").agg(
        F.count("*").alias("variants"),
        F.min("product_id").alias("first"),
        F.max("product_id").alias("last"),
    )
    family_stats = rating_counts.groupBy("family").agg(
        F.sum("variants").alias("variants"),
        F.min_by("rating", "first").alias("base_rating"),
        F.max("last").alias("last"),
        F.collect_list(F.struct("rating", "variants")).alias("levels"),
    )

    def clamp_deviation(rating: Column) -> Column:
        return clamp(rating - F.col("base_rating"), F.lit(-tolerance), F.lit(tolerance))

    total_deviation = F.aggregate(
        "levels",
        F.lit(0).cast("decimal(28,2)"),
        lambda acc, x: (acc + x["variants"] * clamp_deviation(x["rating"])).cast(
            "decimal(28,2)"
        ),
    )
    clamped_rating = F.col("base_rating") + clamp_deviation(F.col("rating"))
    last_variant_rating = clamp(clamped_rating - F.col("drift"), F.lit(0), F.lit(5))
    return lookup_join(
        variants,
        family_stats.withColumn("drift", total_deviation).drop("levels"),
        "family",
        "inner",
    ).select(
        "product_id",
        "variants",
        "base_rating",
        F.when(F.col("product_id") == F.col("last"), last_variant_rating)
        .otherwise(clamped_rating)
        .cast(_RATING_TYPE)
        .alias("balanced_rating"),
    )
