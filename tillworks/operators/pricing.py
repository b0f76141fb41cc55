"""Pricing rules, price calculations and margin reports. All monetary amounts are exact decimals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_money, round_to_cents
from tillworks.functions.dates import TRADING_YEAR, month_start, order_date, within_year
from tillworks.functions.draws import SEED, random_choice
from tillworks.operators.calendar import with_calendar
from tillworks.operators.groups import last_per_key
from tillworks.operators.joins import lookup_join, ensure_size_estimate
from tillworks.operators.orders import MAX_LINE_QUANTITY
from tillworks.sources.schemas import PRICE, RATE, TOTAL


def _parse_decimals(*values: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, values))


# Chain-wide pricing policy.
MARKUP_UPLIFT = Decimal("1.15")
NORMAL_DAY_RATES = _parse_decimals("0.05", "0.10", "0.15", "0.20")
HOLIDAY_RATES = _parse_decimals("0.20", "0.30", "0.40")
MEMBER_DISCOUNT = Decimal("0.15")
STACKED_MEMBER_DISCOUNT = Decimal("0.20")
WHAT_IF_MEMBER_DISCOUNTS = _parse_decimals("0.05", "0.10", "0.15", "0.20")
SHELF_MARKUP = Decimal("0.25")
PRICE_ENDINGS = _parse_decimals("0.29", "0.49", "0.99")


def price_rules(
    products: DataFrame, catalogue: DataFrame, seed: int = SEED
) -> DataFrame:
    """Derive each product's markup from its subcategory and pick a random rate for each eligible discount."""
    rules = catalogue.select(
        "subcategory",
        "entry_no",
        "markup_factor",
        "normal_day_eligible",
        "holiday_eligible",
    )

    def sample_discount_rate(discount_type: str, rates: Sequence[Decimal]) -> Column:
        rate = F.when(
            F.col(f"{discount_type}_eligible"),
            random_choice(rates, discount_type, "product_id", seed=seed),
        ).otherwise(0)
        return rate.cast(RATE).alias(f"{discount_type}_discount")

    latest_rules = last_per_key(rules, ["subcategory"], ["entry_no"])
    return (
        lookup_join(
            products.select("product_id", "subcategory"), latest_rules, "subcategory"
        )
        .fillna(False, ["normal_day_eligible", "holiday_eligible"])
        .select(
            "product_id",
            (F.coalesce("markup_factor", F.lit(1)) * F.lit(MARKUP_UPLIFT))
            .cast(PRICE)
            .alias("markup"),
            "normal_day_eligible",
            "holiday_eligible",
            sample_discount_rate("normal_day", NORMAL_DAY_RATES),
            sample_discount_rate("holiday", HOLIDAY_RATES),
        )
    )


def shelf_prices(
    products: DataFrame,
    markup: Decimal = SHELF_MARKUP,
    endings: Sequence[Decimal] = PRICE_ENDINGS,
) -> DataFrame:
    """For each product and price ending, round the marked-up cost up to the nearest price with that ending."""
    return (
        products.filter(F.col("cost_price").isNotNull())
        .select(
            "product_id",
            F.explode(F.lit(list(endings)).cast("array<decimal(3,2)>")).alias("ending"),
            (F.col("cost_price") * F.lit(1 + markup))
            .cast("decimal(18,4)")
            .alias("marked_up"),
        )
        .withColumn(
            "shelf_price",
            round_to_cents(
                F.ceil(F.col("marked_up") - F.col("ending")) + F.col("ending")
            ),
        )
    )


def selling_price() -> Column:
    """Return the product's price before discounts."""
    return round_to_cents(F.col("cost_price") * (1 + F.col("markup"))).alias(
        "selling_price"
    )


def day_discount_rate() -> Column:
    """Return the product's discount rate for the line's ``day_type``, or 0 if none applies."""
    rate = F.when(F.col("day_type") == "holiday", F.col("holiday_discount")).when(
        F.col("day_type") == "discount", F.col("normal_day_discount")
    )
    return F.coalesce(rate, F.lit(0).cast(RATE))


def _with_price_inputs(
    lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    events: DataFrame,
    keys_from: DataFrame | None,
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``cost_price``, ``markup``, ``membership`` and the day's ``discount`` to each line.

    Batch input is deduplicated, and lines with unknown products are dropped.
    """
    rate_columns = "markup", "normal_day_discount", "holiday_discount"
    rules = products.select("product_id", "cost_price", *rate_columns, *product_columns)
    members = ensure_size_estimate(
        shoppers.filter(F.col("membership") != 0).select("customer_id", "membership")
    )
    # Streaming deduplication is stateful, so streams are deduplicated upstream.
    dedup_key = None if lines.isStreaming else "line_order_id"
    lines = lookup_join(
        lines, members, "customer_id", keys_from=keys_from, once_per=dedup_key
    )
    lines = lookup_join(lines, rules, "product_id", "inner", keys_from=keys_from)
    return with_calendar(lines, events, "order_date").withColumns(
        {
            "discount": day_discount_rate(),
            "membership": F.coalesce("membership", F.lit(0)),
        }
    )


def _unit_price(discount: Column, member_discount: Decimal) -> Column:
    """Return the unit price after promotional and member discounts.

    A promotion reduces only the markup, so on its own it never takes the price below cost.
    The member discount applies to the whole price.
    """
    list_price = F.col("cost_price") * (1 + F.col("markup") * (1 - discount))
    member_price = list_price * F.lit(1 - member_discount)
    return F.when(F.col("membership") == 1, round_to_cents(member_price)).otherwise(
        round_to_cents(list_price)
    )


def priced_lines(
    order_lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    events: DataFrame,
    *,
    year: int = TRADING_YEAR,
    member_discount: Decimal = MEMBER_DISCOUNT,
    keep: Sequence[str] = (),
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply the pricing rules to the deduplicated order lines for ``year``.

    Drops lines with an unknown product or a quantity over the limit. Adds ``unit_price``,
    ``line_total`` and their inputs. ``keep`` and ``product_columns`` list extra columns to pass
    through from ``order_lines`` and ``products``, respectively.
    """
    in_scope = order_lines.filter(
        within_year(F.col("order_datetime"), year)
        & (F.col("quantity") <= MAX_LINE_QUANTITY)
    )
    order_date_col = order_date().alias("order_date")
    lines = in_scope.select(
        "line_order_id", order_date_col, "product_id", "customer_id", "quantity", *keep
    )
    return (
        _with_price_inputs(
            lines, products, shoppers, events, order_lines, product_columns
        )
        .withColumn("unit_price", _unit_price(F.col("discount"), member_discount))
        .withColumn("line_total", (F.col("quantity") * F.col("unit_price")).cast(TOTAL))
    )


def apply_stacked_discounts(
    order_lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    events: DataFrame,
    member_discount: Decimal = STACKED_MEMBER_DISCOUNT,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply the simpler point-of-sale rule: discount the full price by the sum of the day and member rates."""
    lines = order_lines.select(
        "line_order_id", order_date().alias("order_date"), "product_id", "customer_id"
    )
    return (
        _with_price_inputs(lines, products, shoppers, events, keys_from)
        .select(
            "line_order_id",
            "order_date",
            selling_price(),
            round_to_cents(
                F.col("discount") + F.col("membership") * F.lit(member_discount)
            ).alias("applied_discount"),
        )
        .withColumn(
            "discounted_price",
            (F.col("selling_price") * (1 - F.col("applied_discount"))).cast(TOTAL),
        )
    )


def store_margins(
    order_lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    events: DataFrame,
    stores: DataFrame,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """Compute sales at rule-based prices, cost and margin per store and month.

    ``till_gap`` is the amount actually charged minus the rule-based amount.
    """
    store_lines = order_lines.filter(F.col("store_id").isNotNull())
    priceable_products = products.dropna(subset=["cost_price", "markup"])
    lines = priced_lines(
        store_lines,
        priceable_products,
        shoppers,
        events,
        year=year,
        keep=["store_id", "order_id", "final_price"],
    )
    monthly_totals = lines.groupBy(
        "store_id", month_start(F.col("order_date")).alias("month_start")
    ).agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        sum_money("line_total").alias("rule_sales"),
        sum_money(F.col("quantity") * F.col("cost_price")).alias("cost"),
        sum_money(
            F.col("quantity") * (F.col("final_price") - F.col("unit_price"))
        ).alias("till_gap"),
    )
    margin = (F.col("rule_sales") - F.col("cost")).cast(TOTAL)
    return monthly_totals.join(
        stores.select("store_id", "region"), "store_id", "left"
    ).select(
        "store_id",
        "month_start",
        "region",
        "lines",
        "orders",
        "quantity",
        "rule_sales",
        "cost",
        margin.alias("margin"),
        F.try_divide(margin.cast("double"), F.col("rule_sales").cast("double")).alias(
            "margin_rate"
        ),
        "till_gap",
    )


def price_scenarios(
    order_lines: DataFrame,
    products: DataFrame,
    shoppers: DataFrame,
    events: DataFrame,
    year: int = TRADING_YEAR,
    member_discounts: Sequence[Decimal] = WHAT_IF_MEMBER_DISCOUNTS,
) -> DataFrame:
    """Compute annual sales and margin for each member discount, with and without promotions.

    Lines are pre-aggregated by their price inputs, so adding a scenario needs no extra scan.
    """
    lines = priced_lines(
        order_lines,
        products.dropna(subset=["cost_price", "markup"]),
        shoppers,
        events,
        year=year,
    )
    aggregated_lines = lines.groupBy(
        "cost_price", "markup", "discount", "membership"
    ).agg(F.sum("quantity").alias("units"))

    def sum_sales(member_discount: Decimal, with_promotions: bool) -> Column:
        return sum_money(
            F.col("units")
            * _unit_price(
                F.col("discount") if with_promotions else F.lit(0), member_discount
            )
        )

    scenarios = [
        (rate, with_promotions)
        for rate in member_discounts
        for with_promotions in (True, False)
    ]
    outcomes = [
        F.struct(
            F.lit(rate).cast("decimal(3,2)").alias("member_discount"),
            F.lit(with_promotions).alias("promotions"),
            sum_sales(rate, with_promotions).alias("total_sales"),
        )
        for rate, with_promotions in scenarios
    ]
    totals = aggregated_lines.agg(
        F.array(*outcomes).alias("outcomes"),
        sum_money(F.col("units") * F.col("cost_price")).alias("cost"),
        sum_sales(MEMBER_DISCOUNT, True).alias("current_sales"),
    )
    return totals.select(F.inline_outer("outcomes"), "cost", "current_sales").select(
        "member_discount",
        "promotions",
        "total_sales",
        (F.col("total_sales") - F.col("cost")).cast(TOTAL).alias("margin"),
        (F.col("total_sales") - F.col("current_sales"))
        .cast(TOTAL)
        .alias("sales_change"),
    )
