"""Market basket analysis: mine association rules and use them to recommend new products to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import integer_divide
from tillworks.operators.groups import first_per_key
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import repartition_by_keys, lookup_join
from tillworks.sizes import get_shuffle_partitions
from tillworks.workspace import stage

MIN_BASKETS = 5
MIN_CONFIDENCE_PERCENT = 10
MIN_LIFT = 2
RECOMMENDATIONS_PER_CUSTOMER = 10
# Baskets with more products than this are bulk orders. Affects the pair-counting strategy, not the results.
BULK_ORDER_THRESHOLD = 100
# Products in more baskets than this are salted: their pairs are counted per shard, then summed.
LANE_BASKETS = 100_000

# Estimated co-occurring products or recommendations per purchased product. Only affects the partition count.
_FAN_OUT = 6
# Estimated size of a basket array entry, with counts, relative to the stored item. Only affects the partition count.
_BASKET_GROWTH = 4
_PAIR_COLUMNS = ["product_id", "suggested"]


def get_purchases(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return order, customer and product IDs for lines with an order ID, a known product and a positive quantity."""
    purchases = order_lines.filter(
        (F.col("quantity") > 0) & F.col("order_id").isNotNull()
    )
    purchases = purchases.select("order_id", "customer_id", "product_id")
    return lookup_join(
        purchases, products.select("product_id"), "product_id", "left_semi"
    )


def mine_association_rules(
    purchases: DataFrame, bulk_threshold: int = BULK_ORDER_THRESHOLD
) -> DataFrame:
    """Return ``product_id`` -> ``suggested`` rules with their support count (``baskets``) and ``confidence``.

    Each rule has a confidence of at least ``MIN_CONFIDENCE_PERCENT``, a support count of at least
    ``MIN_BASKETS`` and a lift of at least ``MIN_LIFT``.
    """
    items = stage(
        repartition_by_keys(
            purchases.select("order_id", "product_id"), "order_id", "product_id"
        ).distinct()
    )
    total_baskets, counts, bulk_orders = _compute_basket_counts(items, bulk_threshold)
    min_support = F.greatest(
        integer_divide(F.col("own") * MIN_CONFIDENCE_PERCENT + 99, 100),
        F.lit(MIN_BASKETS),
    )
    # Prune products that are too rare or too common (e.g. carrier bags) to appear on either side of a rule.
    counts = stage(
        counts.filter(
            F.col("own").between(MIN_BASKETS, total_baskets // MIN_LIFT)
        ).withColumn("needed", min_support)
    )
    pairs = _find_frequent_pairs(items, counts, bulk_orders)
    consequent_counts = counts.select(
        F.col("product_id").alias("suggested"), F.col("own").alias("other")
    )
    pair_support, antecedent_support = (
        F.col(name).cast("decimal(19)") for name in ("baskets", "own")
    )
    meets_min_lift = (
        pair_support * total_baskets >= antecedent_support * F.col("other") * MIN_LIFT
    )
    return (
        lookup_join(stage(pairs), consequent_counts, "suggested", "inner")
        .filter(meets_min_lift)
        .select(
            *_PAIR_COLUMNS,
            "baskets",
            (F.col("baskets") / F.col("own")).alias("confidence"),
        )
    )


def _compute_basket_counts(
    items: DataFrame, bulk_threshold: int
) -> tuple[int, DataFrame, DataFrame]:
    """Compute the basket count, each product's support count (``own``) and the bulk order IDs in one pass."""
    item_counts = items.groupingSets(
        [["order_id"], ["product_id"]], "order_id", "product_id"
    ).agg(
        (F.grouping("product_id") == 1).alias("is_order"), F.count("*").alias("items")
    )
    # Regular orders only need to be counted, so null out their IDs to aggregate them into one row.
    bulk_order_id = F.when(F.col("items") > bulk_threshold, F.col("order_id")).alias(
        "order_id"
    )
    grouped = item_counts.groupBy("is_order", bulk_order_id, "product_id")
    totals = stage(
        grouped.agg(F.count("*").alias("orders"), F.sum("items").alias("own"))
    )
    orders = totals.filter(F.col("is_order"))
    products = totals.filter(~F.col("is_order"))
    (total_baskets,) = orders.agg(F.sum("orders")).first()
    return (
        total_baskets or 0,
        products.select("product_id", "own"),
        stage(orders.select("order_id").dropna()),
    )


def _find_frequent_pairs(
    items: DataFrame, counts: DataFrame, bulk_orders: DataFrame
) -> DataFrame:
    """Return the pairs whose support count (``baskets``) meets the minimum for their antecedent (``needed``).

    A bulk order could produce millions of pairs. If a product is in fewer than ``needed`` bulk orders, each of
    its frequent pairs must also occur in a regular basket, so bulk orders are only checked for those candidates.
    """
    # Stage the bulk order items once so that later steps on them do not rescan regular baskets.
    bulk_items = stage(lookup_join(items, bulk_orders, "order_id", "left_semi"))
    regular_items = lookup_join(
        items, bulk_orders, "order_id", "left_anti", keys_from=bulk_items
    )
    regular_items = lookup_join(
        regular_items, counts, "product_id", "inner", keys_from=items
    )
    bulk_items = stage(lookup_join(bulk_items, counts, "product_id", "inner"))
    infrequent_in_bulk = bulk_items.groupBy("product_id", "needed").agg(
        F.count("*").alias("unasked")
    )
    infrequent_in_bulk = stage(
        infrequent_in_bulk.filter(F.col("unasked") < F.col("needed")).drop("needed")
    )
    candidates = stage(
        _candidates(
            _build_candidate_lists(items, regular_items, bulk_items, infrequent_in_bulk)
        )
    )
    bulk_item_keys = bulk_items.select("order_id", "product_id")
    bulk_candidates = lookup_join(
        bulk_item_keys, candidates.filter(F.col("unasked") > 0), "product_id", "inner"
    )
    bulk_matches = bulk_candidates.join(
        bulk_item_keys.toDF("order_id", "suggested"),
        ["order_id", "suggested"],
        "left_semi",
    )
    return (
        candidates.unionByName(
            bulk_matches.withColumn("baskets", F.lit(1)).drop("order_id")
        )
        .groupBy(*_PAIR_COLUMNS, "own", "needed")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= F.col("needed"))
    )


def _build_candidate_lists(
    items: DataFrame,
    regular_items: DataFrame,
    bulk_items: DataFrame,
    infrequent_in_bulk: DataFrame,
) -> DataFrame:
    """List each basket item's co-occurring products (``partners``) whose support meets the item's ``needed`` count.

    Bulk orders generate no lists for the products in ``infrequent_in_bulk``.
    """
    item_struct = F.struct("product_id", "own", "needed")
    regular_items = repartition_by_keys(
        regular_items, "order_id", growth=_BASKET_GROWTH
    )
    regular_items = regular_items.groupBy("order_id").agg(
        F.collect_list(item_struct).alias("basket")
    )
    regular_items = regular_items.select("order_id", "basket", F.inline("basket"))

    frequent_in_bulk = lookup_join(
        bulk_items, infrequent_in_bulk, "product_id", "left_anti"
    )
    singleton_baskets = bulk_items.select(
        "order_id", F.array(item_struct).alias("basket")
    )
    frequent_in_bulk = lookup_join(
        frequent_in_bulk, singleton_baskets, "order_id", "inner", keys_from=bulk_items
    )

    consequents = F.filter(
        "basket",
        lambda other: (other["product_id"] != F.col("product_id"))
        & (other["own"] >= F.col("needed")),
    )
    salt = F.pmod(
        F.xxhash64("order_id"), integer_divide(F.col("own"), LANE_BASKETS) + 1
    )
    candidate_lists = regular_items.unionByName(frequent_in_bulk).select(
        "product_id",
        "own",
        "needed",
        salt.alias("lane"),
        consequents["product_id"].alias("partners"),
    )
    candidate_lists = lookup_join(
        candidate_lists.filter(F.size("partners") > 0),
        infrequent_in_bulk,
        "product_id",
        keys_from=items,
    )
    return candidate_lists.fillna({"unasked": 0})


def _candidates(candidate_lists: DataFrame) -> DataFrame:
    """Return the pairs that may reach minimum support. Lists are exploded after the shuffle, in the counting task."""
    group_keys = [*_PAIR_COLUMNS, "own", "needed", "unasked"]
    can_reach_min_support = F.col("baskets") + F.col("unasked") >= F.col("needed")
    return (
        repartition_by_keys(candidate_lists, "product_id", "lane", growth=_FAN_OUT // 2)
        .withColumn("suggested", F.explode_outer("partners"))
        .groupBy(*group_keys, "lane")
        .agg(F.count("*").alias("baskets"))
        .filter(can_reach_min_support | (F.col("own") >= LANE_BASKETS))
        .groupBy(*group_keys)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(can_reach_min_support)
    )


def recommend_products(
    purchases: DataFrame,
    rules: DataFrame,
    shoppers: DataFrame,
    top_n: int = RECOMMENDATIONS_PER_CUSTOMER,
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products by confidence, with the antecedent in ``because_of``."""
    purchase_key = ["customer_id", "product_id"]
    distinct_purchases = stage(
        repartition_by_keys(
            purchases.select(*purchase_key).dropna(), *purchase_key
        ).distinct()
    )
    hot_keys = find_hot_keys(distinct_purchases, ["customer_id"])
    customers = shoppers.select("customer_id")
    matched_purchases = lookup_join(
        distinct_purchases,
        customers,
        "customer_id",
        "left_semi",
        keys_from=distinct_purchases.filter(hot_keys.test()),
    )
    candidates = lookup_join(
        matched_purchases,
        _with_self_rules(rules),
        "product_id",
        "inner",
        keys_from=distinct_purchases,
    ).select(
        "customer_id",
        F.col("suggested").alias("product_id"),
        "confidence",
        "because_of",
    )
    partition_keys = ["customer_id"]
    if hot_keys.hashes:
        salt = F.pmod(
            F.xxhash64("product_id"),
            F.lit(get_shuffle_partitions(distinct_purchases.sparkSession)),
        )
        candidates = candidates.withColumn(
            "lane", F.when(hot_keys.test(), salt).otherwise(0)
        )
        partition_keys.append("lane")
    # Shuffle the full candidate set once. After that, only the top N rows per salted key are shuffled.
    candidates = repartition_by_keys(candidates, *partition_keys, growth=_FAN_OUT // 2)
    recommendations = first_per_key(
        candidates,
        [*partition_keys, "product_id"],
        [-F.col("confidence"), "because_of"],
    )
    recommendations = _select_top_n(
        recommendations.filter(F.col("because_of").isNotNull()), top_n, *partition_keys
    )
    return _select_top_n(recommendations, top_n, "customer_id").select(
        "customer_id", "pick_rank", "product_id", "confidence", "because_of"
    )


def _with_self_rules(rules: DataFrame) -> DataFrame:
    """Add ``because_of`` to ``rules`` and append a self-rule with a null ``because_of`` for each suggested product.

    Self-rules outrank all other rules, so they mark the products that a customer has already purchased.
    """
    self_rules = rules.select("suggested").distinct()
    self_rules = self_rules.withColumns(
        {"product_id": F.col("suggested"), "confidence": F.lit(float("inf"))}
    )
    mined_rules = rules.select(
        *_PAIR_COLUMNS, "confidence", F.col("product_id").alias("because_of")
    )
    return mined_rules.unionByName(self_rules, allowMissingColumns=True)


def _select_top_n(candidates: DataFrame, count: int, *within: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*within).orderBy(F.desc("confidence"), "product_id")
    )
    return candidates.withColumn("pick_rank", rank).filter(F.col("pick_rank") <= count)
