"""Generate staff positions per store and summarize the current workforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import map_label, explode_sections
from tillworks.functions.text import make_id
from tillworks.operators.distributions import is_finite
from tillworks.operators.groups import with_share
from tillworks.operators.joins import lookup_join, ensure_size_estimate, spread
from tillworks.operators.ordering import with_running_total

# Positions per role in a large store, by department, and the reduction applied to smaller stores.
POSITIONS_PER_ROLE = {
    "Checkout": 8,
    "Stockroom": 4,
    "Upkeep": 4,
    "Service Desk": 3,
    "Safety": 3,
}
DEFAULT_POSITIONS_PER_ROLE = 2
POSITION_REDUCTION_BY_STORE_SIZE = {"Medium": 1, "Small": 2}


def _valid_hourly_rate() -> Column:
    return F.when(is_finite(F.col("hourly_rate")), F.col("hourly_rate"))


def summarize_roles(
    employees: DataFrame, positions_per_role: Mapping[str, int] = POSITIONS_PER_ROLE
) -> DataFrame:
    """Return each current role with its minimum ``hourly_rate`` and large-store position count, ``base_posts``."""
    return (
        employees.dropna(subset=["department", "role"])
        .groupBy("department", "role")
        .agg(F.min(_valid_hourly_rate()).alias("hourly_rate"))
        .withColumn(
            "base_posts",
            map_label("department", positions_per_role, DEFAULT_POSITIONS_PER_ROLE),
        )
    )


def posts(
    stores: DataFrame,
    roles: DataFrame,
    reduction_by_size: Mapping[str, int] = POSITION_REDUCTION_BY_STORE_SIZE,
) -> DataFrame:
    """Generate one numbered row per position in each store, with at least one position per role.

    Stores of the same size have identical positions, so these are numbered once per size and joined to the stores.
    """
    roles_by_size = roles.withColumn(
        "saved", F.explode(F.lit(sorted({0, *reduction_by_size.values()})))
    ).withColumn("posts", F.greatest(F.col("base_posts") - F.col("saved"), F.lit(1)))
    roles_by_size = with_running_total(
        roles_by_size,
        F.col("posts"),
        "last_post",
        order_by=["department", "role"],
        within=["saved"],
    )
    store_reductions = stores.select(
        "store_id", map_label("store_size", reduction_by_size, 0).alias("saved")
    )
    return (
        lookup_join(
            spread(store_reductions, "store_id"),
            ensure_size_estimate(roles_by_size),
            "saved",
            "inner",
            keys_from=store_reductions,
        )
        .withColumn(
            "post_no",
            F.explode(F.sequence(F.col("last_post") - F.col("posts") + 1, "last_post")),
        )
        .select(
            make_id("EM", F.col("store_id"), F.col("post_no")).alias("emp_id"),
            "store_id",
            F.col("post_no").cast("int"),
            "department",
            "role",
            "hourly_rate",
        )
    )


def summarize_staff(employees: DataFrame) -> DataFrame:
    """Compute headcount, share and mean hourly rate by store, department, role and gender."""
    labels = explode_sections(
        {name: F.col(name) for name in ("store_id", "department", "role", "gender")}
    )
    counts = (
        employees.select(labels, _valid_hourly_rate().alias("rate"))
        .filter(F.col("label").isNotNull())
        .groupBy("section", "label")
        .agg(F.count("*").alias("employees"), F.avg("rate").alias("mean_hourly_rate"))
    )
    shares = with_share(counts, "employees", "share", within=["section"])
    return shares.select("section", "label", "employees", "share", "mean_hourly_rate")
