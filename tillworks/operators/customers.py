"""Customer demographics, purchase behaviour and login generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import charged_total, sum_money, null_to_zero
from tillworks.functions.dates import order_date
from tillworks.functions.labels import explode_sections
from tillworks.functions.text import parse_address
from tillworks.operators.distributions import build_frequency_table
from tillworks.operators.groups import with_share
from tillworks.operators.joins import repartition_by_keys, union_all
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import DOUBLE, INT, STRING, TOTAL, make_schema
from tillworks.workspace import stage

DEFAULT_MAIL_DOMAIN = "post.example"

# Age bands (inclusive bounds) and the chain's planned share for each.
AGE_BANDS = ((18, 22), (23, 30), (31, 40), (41, 50), (51, 60), (61, 70))
PLANNED_AGE_SHARES = {
    "shoppers": (0.22, 0.20, 0.14, 0.16, 0.12, 0.14),
    "employees": (0.25, 0.30, 0.20, 0.10, 0.10, 0.05),
}


def who_ordered(shoppers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the shoppers with at least one order line."""
    return shoppers.join(
        order_lines.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def customer_breakdown(shoppers: DataFrame) -> DataFrame:
    """Compute customer counts and shares by gender, customer type, membership, neighbourhood and region."""
    neighbourhood, region = parse_address("address")
    dimensions = {name: F.col(name) for name in ("gender", "recurring", "membership")}
    counts = (
        shoppers.select(
            explode_sections(
                {**dimensions, "neighbourhood": neighbourhood, "region": region}
            )
        )
        .filter(F.col("label").isNotNull())
        .groupBy("section", "label")
        .agg(F.count("*").alias("customers"))
    )
    return with_share(counts, "customers", "share", within=["section"])


def membership_shares(shoppers: DataFrame) -> DataFrame:
    """Compute non-member and member shares per customer type. A share is null if no customers match."""

    def compute_share(membership: int) -> Column:
        return F.sum(F.when(F.col("membership") == membership, 1)) / F.count("*")

    return (
        shoppers.dropna(subset=["recurring", "membership"])
        .groupBy("recurring")
        .agg(
            F.count("*").alias("customers"),
            compute_share(0).alias("no_membership"),
            compute_share(1).alias("has_membership"),
        )
    )


def age_profile(
    populations: Mapping[str, DataFrame],
    planned_shares: Mapping[str, Sequence[float]] = PLANNED_AGE_SHARES,
) -> DataFrame:
    """Compute the planned and actual share of each age, splitting each band's share evenly across its ages.

    Each population's planned shares are normalised to sum to 1, so they are comparable with the actual shares.
    """
    people = union_all(
        df.select(F.lit(name).alias("population"), "age")
        for name, df in populations.items()
    )
    bands = create_parameter_table(
        people.sparkSession,
        [
            (name, min_age, max_age, share / sum(planned_shares[name]))
            for name in populations
            for (min_age, max_age), share in zip(
                AGE_BANDS, planned_shares[name], strict=True
            )
        ],
        make_schema(population=STRING, youngest=INT, oldest=INT, share=DOUBLE),
    )
    planned_by_age = bands.select(
        "population",
        F.explode(F.sequence("youngest", "oldest")).alias("age"),
        (F.col("share") / (F.col("oldest") - F.col("youngest") + 1)).alias(
            "planned_share"
        ),
    )
    counts = people.groupBy("population", "age").agg(F.count("*").alias("people"))
    ages = planned_by_age.join(counts, ["population", "age"], "left").fillna(
        {"people": 0}
    )
    return with_share(ages, "people", "actual_share", within=["population"])


def generate_login_emails(shoppers: DataFrame) -> DataFrame:
    """Generate a login email from each shopper's name and phone digits. Duplicates after the first get a suffix."""
    name = F.replace(F.lower("name"), F.lit(" "))
    domain = F.when(
        F.col("email").contains("@"), F.lower(F.substring_index("email", "@", -1))
    )
    logins = shoppers.select(
        "customer_id",
        F.concat_ws("", name, F.regexp_replace("phone_number", "[^0-9]", "")).alias(
            "local"
        ),
        domain.otherwise(DEFAULT_MAIL_DOMAIN).alias("domain"),
    )
    suffix_no = F.col("rank") - 1
    suffix = F.when(
        suffix_no > 0, F.concat(F.lit("_"), suffix_no.cast("string"))
    ).otherwise("")
    return with_row_number(
        logins, "rank", order_by=["customer_id"], within=["local", "domain"]
    ).select(
        "customer_id",
        F.concat("local", suffix, F.lit("@"), "domain").alias("login_email"),
        suffix_no.alias("suffix_no"),
    )


def purchase_patterns(shoppers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Summarise each shopper's purchase frequency, spend and main store, including shoppers with no purchases."""
    visit_keys = ["customer_id", "order_id", "store_id", "day"]
    lines = order_lines.filter(F.col("customer_id").isNotNull()).withColumn(
        "day", order_date()
    )
    # Partition by visit so that lines are deduplicated and partially aggregated before the next shuffle.
    lines = repartition_by_keys(
        lines.select("line_order_id", *visit_keys, "quantity", "final_price"),
        *visit_keys,
    ).distinct()
    # Aggregate by (customer, order), (customer, day) and (customer, store) in a single pass.
    subtotals = lines.groupingSets(
        [
            ("customer_id", "order_id"),
            ("customer_id", "day"),
            ("customer_id", "store_id"),
        ],
        "customer_id",
        "order_id",
        "day",
        "store_id",
    ).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(charged_total()).alias("spent"),
    )
    is_daily_subtotal = F.col("day").isNotNull()
    store_sort_key = F.when(
        F.col("store_id").isNotNull(), F.struct(-F.col("lines"), "store_id")
    )
    patterns = subtotals.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.count("day").alias("visit_days"),
        F.sum(F.when(is_daily_subtotal, F.col("units"))).alias("quantity"),
        sum_money(F.when(is_daily_subtotal, F.col("spent"))).alias("spend"),
        F.max("day").alias("last_visit"),
        F.try_divide(F.datediff(F.max("day"), F.min("day")), F.count("day") - 1).alias(
            "mean_gap_days"
        ),
        F.min_by("store_id", store_sort_key).alias("main_store"),
    )
    return shoppers.join(patterns, "customer_id", "left").select(
        "customer_id",
        "recurring",
        "membership",
        null_to_zero("orders"),
        null_to_zero("visit_days"),
        null_to_zero("quantity"),
        null_to_zero("spend").cast(TOTAL).alias("spend"),
        "last_visit",
        "mean_gap_days",
        "main_store",
    )


def compute_rfm_segments(patterns: DataFrame, n_quantiles: int = 5) -> DataFrame:
    """Score each buyer in ``purchase_patterns`` from 1 to ``n_quantiles`` for recency, frequency and spend.

    A score is ``1 + floor(n_quantiles * p)``, where ``p`` is the fraction of buyers with a strictly lower value.
    The segment is the three scores concatenated, or 'inactive' for shoppers with no purchases.
    """
    measures = {
        "recency_score": F.unix_date("last_visit"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("spend"),
    }
    has_purchased = F.col("last_visit").isNotNull()
    measure_cols = [
        F.when(has_purchased, value.cast(TOTAL)).alias(name)
        for name, value in measures.items()
    ]
    rfm_values = stage(patterns.select("customer_id", *measure_cols))
    counts = build_frequency_table(
        rfm_values.unpivot([], list(measures), "measure", "value"), ["measure"]
    )
    ranked = with_running_total(
        counts, F.col("weight"), "rank", order_by=["value"], within=["measure"]
    )
    n_buyers = rfm_values.agg(F.count("recency_score")).first()[0]
    # Collect only the lower bound of each score, which avoids joining buyers to the ranking.
    quantile_conditions = [
        (F.col("rank") - F.col("weight")) * n_quantiles >= i * n_buyers
        for i in range(1, n_quantiles)
    ]
    lower_bounds = F.array(
        *[F.min(F.when(condition, F.col("value"))) for condition in quantile_conditions]
    )
    thresholds = dict(
        ranked.groupBy("measure").agg(F.array_compact(lower_bounds)).collect()
    )

    def compute_score(name: str) -> Column:
        thresholds_met = [
            (F.col(name) >= F.lit(threshold)).cast("int")
            for threshold in thresholds.get(name, ())
        ]
        return sum(thresholds_met, F.when(F.col(name).isNotNull(), 1)).alias(name)

    scored = rfm_values.select("customer_id", *map(compute_score, measures))
    scored = scored.withColumn(
        "segment", F.coalesce(F.concat(*measures), F.lit("inactive"))
    )
    # Safe to broadcast: one row per combination of scores.
    segment_sizes = F.broadcast(
        scored.groupBy("segment").agg(F.count("*").alias("segment_size"))
    )
    return scored.join(segment_sizes, "segment").select(*scored.columns, "segment_size")
