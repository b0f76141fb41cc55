"""Deterministic product sampling and customer assignment for orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import integer_divide
from tillworks.functions.draws import md5_to_int
from tillworks.functions.labels import map_label
from tillworks.operators.joins import lookup_join, ensure_size_estimate
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.sizes import fits_broadcast
from tillworks.workspace import stage

# The levels of a store's assortment, and the exponents that skew the weights at the last three levels.
ASSORTMENT_HIERARCHY = (
    "store_id",
    "category",
    "subcategory",
    "product_name",
    "variant",
)
SKEW = {"subcategory": 1.5, "product_name": 4.5, "variant": 3.5}

# Number of times a customer of each type appears in the assignment pool.
POOL_ENTRIES_BY_CUSTOMER_TYPE = {
    "Recurring": 12,
    "Non-Recurring": 3,
    "One Time Customer": 1,
}


def sample_weighted(
    draws: DataFrame,
    candidates: DataFrame,
    sample_value: Column,
    *,
    within: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Join each draw to one candidate in its group, sampled in proportion to its positive integer ``weight``.

    Candidates cover consecutive cumulative weight ranges, sorted by ``order_by``. A draw selects the
    range containing ``sample_value`` modulo the total weight. The range join uses about one bucket per
    candidate, so a draw is compared with about two candidates instead of its whole group. Adds the
    selected candidate's ``probability``. Draws without candidates are kept with nulls.
    """
    cumulative_weights = stage(
        with_running_total(
            candidates, F.col("weight"), "_upto", order_by=order_by, within=within
        )
    )
    totals = cumulative_weights.groupBy(*within).agg(
        F.max("_upto").alias("_total"), F.count("*").alias("_candidates")
    )
    bucket_width = integer_divide(F.col("_total"), F.col("_candidates")) + 1
    range_start = F.col("_upto") - F.col("weight")
    range_end = F.col("_upto") - 1
    bucketed_candidates = ensure_size_estimate(
        lookup_join(cumulative_weights, totals, within, "inner")
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(
                    integer_divide(range_start, bucket_width),
                    integer_divide(range_end, bucket_width),
                )
            ),
        )
        .drop("_total", "_candidates")
    )
    bucketed_draws = (
        # Stage the draws if broadcasting is not possible, since each lookup then rescans them for hot keys.
        lookup_join(
            draws if fits_broadcast(bucketed_candidates) else stage(draws),
            totals,
            within,
        )
        .withColumn("_ticket", F.pmod(sample_value, F.col("_total")))
        .withColumn("_bucket", integer_divide(F.col("_ticket"), bucket_width))
    )
    return (
        lookup_join(bucketed_draws, bucketed_candidates, [*within, "_bucket"])
        .filter(
            F.col("_ticket").isNull() | F.col("_ticket").between(range_start, range_end)
        )
        .withColumn("probability", F.col("weight") / F.col("_total"))
        .drop("weight", "_upto", "_total", "_candidates", "_ticket", "_bucket")
    )


def sample_product_per_order(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sample one product per order from its store's assortment, weighted by order line count."""
    product_weights = order_lines.groupBy("product_id").agg(
        F.count("*").alias("weight")
    )
    candidates = (
        products.select("store_id", "product_id")
        .dropna()
        .join(product_weights, "product_id")
    )
    orders = (
        order_lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("store_id").alias("store_id"))
    )
    sampled = sample_weighted(
        orders,
        candidates,
        md5_to_int(F.col("order_id"), 15),
        within=["store_id"],
        order_by=["product_id"],
    )
    return sampled.select("order_id", "store_id", "product_id", "probability")


def compute_assortment_probabilities(
    products: DataFrame, skew: Mapping[str, float] = SKEW
) -> DataFrame:
    """Compute skewed probabilities for each subcategory, product and variant, conditional on its parent.

    ``path_prob`` is the product of the three and sums to 1 per store and category.
    """

    def compute_weight(depth: int) -> Column:
        uniform_value = (
            md5_to_int(F.concat_ws("|", *ASSORTMENT_HIERARCHY[:depth]), 8) + 1
        ) / 2**32
        return F.pow(uniform_value, skew[ASSORTMENT_HIERARCHY[depth - 1]])

    paths = products.select(*ASSORTMENT_HIERARCHY).dropna()
    leaves = nodes = paths.distinct()
    probabilities = {}
    for depth, name in (
        (5, "variant_prob"),
        (4, "product_prob"),
        (3, "subcategory_prob"),
    ):
        parent_keys = ASSORTMENT_HIERARCHY[: depth - 1]
        nodes = nodes.groupBy(*parent_keys).agg(
            F.sum(compute_weight(depth)).alias(f"total_{depth}")
        )
        leaves = lookup_join(leaves, nodes, parent_keys, "inner", keys_from=paths)
        probabilities[name] = compute_weight(depth) / F.col(f"total_{depth}")
    return leaves.select(
        *ASSORTMENT_HIERARCHY,
        *[probabilities[name].alias(name) for name in reversed(probabilities)],
    ).withColumn(
        "path_prob",
        F.col("subcategory_prob") * F.col("product_prob") * F.col("variant_prob"),
    )


def assign_customers_round_robin(
    shoppers: DataFrame,
    order_lines: DataFrame,
    entries_by_type: Mapping[str, int] = POOL_ENTRIES_BY_CUSTOMER_TYPE,
) -> DataFrame:
    """Assign customers from a weighted pool to chronologically sorted orders, round-robin.

    The pool lists every customer's first entry, then all second entries, and so on.
    """
    customers = shoppers.select(
        "customer_id", map_label("recurring", entries_by_type, 0).alias("entries")
    ).filter("entries > 0")
    pool = customers.select(
        "customer_id", F.explode(F.sequence(F.lit(1), "entries")).alias("copy_no")
    )
    pool = with_row_number(pool, "place", order_by=["copy_no", "customer_id"])
    pool_size = customers.agg(F.sum("entries")).scalar()
    order_starts = (
        order_lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("order_datetime").alias("start"))
    )
    orders = (
        with_row_number(order_starts, "rank", order_by=["start", "order_id"])
        .select("order_id", (F.col("rank") - 1).alias("order_no"))
        .withColumn("place", F.col("order_no") % pool_size + 1)
    )
    return lookup_join(orders, pool, "place").drop("place")
