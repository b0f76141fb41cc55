"""Jobs that derive the retail tables from master data and order lines."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import TRADING_YEAR, order_date
from tillworks.operators import (
    calendar,
    catalogue,
    customers,
    orders,
    pricing,
    restocking,
    sales,
    staffing,
    vendors,
)
from tillworks.operators.profiling import row_counts
from tillworks.sources.exports import CsvExport
from tillworks.sources.inputs import read_table, read_tables
from tillworks.sources.schemas import BUILT_TABLE_SCHEMAS, ORDER_LINES_BY_DATE_SCHEMA
from tillworks.sources.stored import Table
from tillworks.workspace import resolve_output_folder, run_concurrently

PRICING_INPUTS = ("order_lines", "products", "shoppers", "calendar_events")
BUILD_INPUTS = (*PRICING_INPUTS, "stores", "employees", "master_catalogue")


def _table(spark: SparkSession, folder: str, name: str, **table_options: str) -> Table:
    return Table(spark, f"{folder}/{name}", BUILT_TABLE_SCHEMAS[name], **table_options)


def _replace(name: str, rows: DataFrame, out_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    return (
        _table(spark, resolve_output_folder(spark, out_dir), name).replace(rows).read()
    )


def _get_restock_dates(plan: DataFrame) -> DataFrame:
    return plan.select("restock_date").distinct().orderBy("restock_date")


def build_all_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """Build all thirteen retail tables, write them as CSV, and return row counts from the written files."""
    folder = resolve_output_folder(spark, out_dir)
    lines, products, shoppers, events, stores, employees, master_catalogue = (
        read_tables(spark, data_dir, *BUILD_INPUTS)
    )
    tables = {
        name: CsvExport(spark, folder, name, schema)
        for name, schema in BUILT_TABLE_SCHEMAS.items()
    }
    base_builders = {
        "orders": lambda: pricing.priced_lines(
            lines, products, shoppers, events, year=year
        ),
        "inventory_lookup": lambda: restocking.build_restock_plan(lines, products),
        "vendor_prices": lambda: vendors.build_price_list(products),
        "assortment": lambda: catalogue.assortment(stores, master_catalogue),
        "staffing": lambda: staffing.posts(stores, staffing.summarize_roles(employees)),
        "customers": lambda: customers.who_ordered(shoppers, lines),
        "markup_discount": lambda: pricing.price_rules(products, master_catalogue),
        "stores": lambda: stores.drop("category"),
        "holiday_lookup": lambda: calendar.holiday_lookup(events),
        "holiday_restock": lambda: calendar.holiday_restock_dates(events),
        "discount_dates": lambda: calendar.discount_dates(events),
    }
    dependent_builders = {
        "holiday_dates": lambda: tables["holiday_lookup"].read(),
        "restock_dates": lambda: _get_restock_dates(tables["inventory_lookup"].read()),
    }

    def build_table(name: str, builder: Callable[[], DataFrame]) -> None:
        tables[name].publish(builder())

    for builders in (base_builders, dependent_builders):
        run_concurrently(
            spark,
            {
                name: partial(build_table, name, builder)
                for name, builder in builders.items()
            },
        )
    return row_counts(row_count={name: table.read() for name, table in tables.items()})


def product_assortment_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested catalogue into a product assortment per store, limited by store size."""
    stores, master_catalogue = read_tables(
        spark, data_dir, "stores", "master_catalogue"
    )
    return _replace(
        "assortment", catalogue.assortment(stores, master_catalogue), out_dir
    )


def staffing_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive each store's staff positions from current employee roles and store size."""
    stores, employees = read_tables(spark, data_dir, "stores", "employees")
    return _replace(
        "staffing", staffing.posts(stores, staffing.summarize_roles(employees)), out_dir
    )


def markup_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each product a markup and discount rates using the catalogue rules for its subcategory."""
    products, master_catalogue = read_tables(
        spark, data_dir, "products", "master_catalogue"
    )
    return _replace(
        "markup_discount", pricing.price_rules(products, master_catalogue), out_dir
    )


def vendor_price_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign one vendor per subcategory and list its price for each product."""
    return _replace(
        "vendor_prices",
        vendors.build_price_list(read_table(spark, data_dir, "products")),
        out_dir,
    )


def order_line_pricing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """Apply pricing rules to the year's order lines, overwrite their date partitions, and return the table."""
    priced_lines = pricing.priced_lines(
        *read_tables(spark, data_dir, *PRICING_INPUTS), year=year
    )
    table = _table(
        spark,
        resolve_output_folder(spark, out_dir),
        "orders",
        partition_by="order_date",
    )
    return table.replace_partitions(priced_lines).read()


def active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer table as CSV, then overwrite it with the customers who have at least one order."""
    shoppers, lines = read_tables(spark, data_dir, "shoppers", "order_lines")
    table = CsvExport(
        spark,
        resolve_output_folder(spark, out_dir),
        "customers",
        BUILT_TABLE_SCHEMAS["customers"],
    ).publish(shoppers)
    return table.publish(customers.who_ordered(table.read(), lines)).read()


def restock_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan each product's deliveries from its sales, and write the plan and its distinct restock dates."""
    folder = resolve_output_folder(spark, out_dir)
    lines, products = read_tables(spark, data_dir, "order_lines", "products")
    plan = _replace(
        "inventory_lookup", restocking.build_restock_plan(lines, products), folder
    )
    _replace("restock_dates", _get_restock_dates(plan), folder)
    return plan


def _write_holiday_tables(events: DataFrame, folder: str) -> DataFrame:
    holiday_dates = calendar.holiday_lookup(events)
    restock_dates = calendar.holiday_restock_dates(events)
    outputs = {
        "holiday_lookup": holiday_dates,
        "holiday_dates": holiday_dates,
        "holiday_restock": restock_dates,
    }
    run_concurrently(
        events.sparkSession,
        {name: partial(_replace, name, df, folder) for name, df in outputs.items()},
    )
    return holiday_dates


def holiday_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand holidays into a daily lookup, and write it along with the holiday and holiday restock dates."""
    return _write_holiday_tables(
        read_table(spark, data_dir, "calendar_events"),
        resolve_output_folder(spark, out_dir),
    )


def extend_holiday_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_year: int = 2026,
    last_year: int = 2030,
) -> DataFrame:
    """Extend holidays to the given years, write the calendar and holiday tables, and return the holiday dates."""
    folder = resolve_output_folder(spark, out_dir)
    events = read_table(spark, data_dir, "calendar_events")
    extended_events = events.unionByName(
        calendar.extrapolate_holidays(events, first_year, last_year)
    )
    holiday_dates = _write_holiday_tables(
        Table(spark, f"{folder}/calendar_events").replace(extended_events).read(),
        folder,
    )
    return holiday_dates.withColumn(
        "is_new", F.col("event_no") > events.agg(F.max("event_no")).scalar()
    )


def discount_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """List promotion periods that do not overlap a holiday, sample fifteen, and write their dates."""
    periods = calendar.promotion_periods(
        read_table(spark, data_dir, "calendar_events"), year
    )
    Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/drawn_discount_dates"
    ).replace(calendar.promotion_dates(periods))
    return periods


def export_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export order lines as CSV partitioned by date, and return control totals from the written files."""
    table = CsvExport(
        spark,
        resolve_output_folder(spark, out_dir),
        "order_lines",
        ORDER_LINES_BY_DATE_SCHEMA,
        "order_date",
    )
    table.publish(
        read_table(spark, data_dir, "order_lines").withColumn(
            "order_date", order_date()
        )
    )
    return sales.compute_daily_control_totals(table.read())


def subcategory_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique short stock code to each subcategory."""
    return catalogue.assign_stock_codes(read_table(spark, data_dir, "products")).drop(
        "first_product"
    )


def renumber_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new consecutive IDs to all orders and order lines in chronological order."""
    return orders.reassign_ids(read_table(spark, data_dir, "order_lines"))


def unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a login email for each customer, resolving collisions with numeric suffixes."""
    return customers.generate_login_emails(read_table(spark, data_dir, "shoppers"))


def variant_rating_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink variant ratings towards the product's base rating, keeping their mean equal to that rating."""
    return catalogue.balance_ratings(read_table(spark, data_dir, "products"))


def price_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each product's marked-up cost to shelf prices ending in .29, .49 and .99."""
    return pricing.shelf_prices(read_table(spark, data_dir, "products"))


def basket_category_cap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply basket limits, write all lines flagged as accepted or rejected, and return the rejected lines."""
    flagged_lines = orders.apply_basket_limits(
        *read_tables(spark, data_dir, "order_lines", "products")
    )
    table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/limited_baskets")
    table.replace(flagged_lines.withColumn("stays", F.col("reason").isNull()))
    return (
        table.read()
        .filter(~F.col("stays"))
        .select("line_order_id", "order_id", "category", "reason", "occurrence")
    )
