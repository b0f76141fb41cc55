"""Jobs that load the warehouse and update it incrementally from CSV files in the landing zone."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_money
from tillworks.functions.dates import order_date
from tillworks.operators import records, sales
from tillworks.operators.groups import deduplicate_order_lines
from tillworks.operators.joins import anti_join
from tillworks.operators.profiling import row_counts
from tillworks.operators.records import CUSTOMER_FILES, MARKUP_FILES, ORDER_FILES
from tillworks.plans.build import jobs as build
from tillworks.sources import folders
from tillworks.sources.exports import CsvExport
from tillworks.sources.inputs import (
    read_tables_by_name,
    read_table,
    read_tables,
    resolve_table_path,
)
from tillworks.sources.landing import get_landing_path, read_landing
from tillworks.sources.schemas import (
    BUILT_TABLE_SCHEMAS,
    ORDER_LINES_SCHEMA,
    ORDER_LINES_BY_DATE_SCHEMA,
    PRICE_RULES_SCHEMA,
    SHOPPERS_SCHEMA,
    STRING,
    extend_schema,
)
from tillworks.sources.stored import Table
from tillworks.warehouse import files
from tillworks.warehouse.catalog import Catalog
from tillworks.warehouse.merges import insert_missing, find_skipped_rows
from tillworks.warehouse.running import IncrementalWarehouse
from tillworks.warehouse.tables import (
    DATE_COLUMN,
    BUILT_LAYOUT,
    WAREHOUSE_TABLES,
    Warehouse,
    delete_with_dependents,
    get_dependent_tables,
    get_partition_column,
    validate_unique_keys,
    with_order_dates,
)
from tillworks.workspace import resolve_output_folder, stage


def _read_landed_orders(
    spark: SparkSession, data_dir: str, products: DataFrame | None = None
) -> DataFrame:
    """Read the landed order files and return the first valid record per order line ID."""
    products = read_table(spark, data_dir, "products") if products is None else products
    parsed_records = records.parse_records(
        read_landing(spark, data_dir), ORDER_FILES, products
    )
    return records.get_first_valid_records(
        stage(parsed_records.drop("line_text")), ORDER_FILES
    )


def _load_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> files.OrderLoader:
    loader = files.OrderLoader(spark, resolve_output_folder(spark, out_dir))
    return loader.load(
        read_landing(spark, data_dir), read_table(spark, data_dir, "products")
    )


def _parse_and_quarantine(
    raw_lines: DataFrame,
    file_spec: records.FileSpec,
    quarantine_path: str,
    products: DataFrame | None = None,
) -> DataFrame:
    """Parse the files matching ``file_spec``, quarantine invalid records, and return both valid and invalid ones."""
    parsed_records = stage(records.parse_records(raw_lines, file_spec, products))
    files.Quarantine(raw_lines.sparkSession, quarantine_path).update(
        records.filter_landing_lines(raw_lines, file_spec),
        records.invalid(parsed_records),
    )
    return parsed_records


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the seven typed warehouse tables in dependency order and return a row count reconciliation.

    A restart with the same ``load_id`` skips completed tables. The ID defaults to a fingerprint
    of the source files.
    """
    sources = read_tables_by_name(spark, data_dir, WAREHOUSE_TABLES)
    warehouse = Warehouse(spark, f"{resolve_output_folder(spark, out_dir)}/warehouse")
    load_id = load_id or folders.fingerprint(
        spark, [resolve_table_path(spark, data_dir, name) for name in sources]
    )
    return warehouse.load(with_order_dates(sources), load_id)


def _open_catalog(spark: SparkSession, folder: str, database: str | None) -> Catalog:
    return Catalog(
        spark,
        f"{folder}/catalog",
        database or f"retail_{hashlib.sha256(folder.encode()).hexdigest()[:12]}",
    )


def catalog_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse, publish it as bucketed SQL tables, insert the landed order lines, and return row counts.

    The default ``database`` name includes a hash of the output path, so warehouses in one session do not collide.
    """
    folder = resolve_output_folder(spark, out_dir)
    sources = read_tables_by_name(spark, data_dir, WAREHOUSE_TABLES)
    load_id = folders.fingerprint(
        spark, [resolve_table_path(spark, data_dir, name) for name in sources]
    )
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    catalog = _open_catalog(spark, folder, database)
    warehouse.load(with_order_dates(sources), load_id)
    catalog.publish(
        {name: table.read() for name, table in warehouse.tables.items()}, load_id
    )
    landed_lines = _read_landed_orders(spark, data_dir, catalog.table("products"))
    catalog.insert_lines(landed_lines.withColumn(DATE_COLUMN, order_date()))
    return row_counts(
        table_rows={name: catalog.table(name) for name in WAREHOUSE_TABLES}
    )


def product_profitability(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Report profitability per product, using the bucketed tables to avoid shuffling order lines.

    Reads the output of ``catalog_warehouse`` from ``out_dir``, running that job first if the output is missing.
    """
    folder = resolve_output_folder(spark, out_dir)
    catalog = _open_catalog(spark, folder, database)
    if catalog.definitions.exists():
        catalog.attach()
    else:
        catalog_warehouse(spark, data_dir, folder, database)
    return sales.compute_product_profitability(catalog.table("sales"))


def load_built_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Build the retail tables as CSV, then load them and the products table, enforcing the declared constraints.

    A restart with the same ``load_id`` skips completed tables. The ID defaults to a fingerprint
    of the source files.
    """
    folder = resolve_output_folder(spark, out_dir)
    build.build_all_tables(spark, data_dir, folder)
    sources = {
        name: CsvExport(spark, folder, name, schema).read()
        for name, schema in BUILT_TABLE_SCHEMAS.items()
    }
    sources["products"] = read_table(spark, data_dir, "products")
    load_id = load_id or folders.fingerprint(
        spark,
        [resolve_table_path(spark, data_dir, name) for name in build.BUILD_INPUTS],
    )
    validate_unique_keys(sources, BUILT_LAYOUT.rules)
    return (
        Warehouse(spark, f"{folder}/built_warehouse", BUILT_LAYOUT)
        .load(sources, load_id)
        .drop("rows_duplicate")
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str = "Low",
) -> DataFrame:
    """Delete the stores in a popularity category and cascade the delete to all dependent rows.

    Modifies the warehouse in ``out_dir``. Missing tables are initialised from their sources.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/warehouse"
    table_names = [
        name
        for dependency_level in get_dependent_tables("stores")
        for name in dependency_level
    ]
    sources = with_order_dates(read_tables_by_name(spark, data_dir, table_names))
    targets = {
        name: Table(
            spark, f"{folder}/{name}", partition_by=get_partition_column(df.schema)
        )
        for name, df in sources.items()
    }
    # Set the schema explicitly: an empty date-partitioned table has no files to infer it from.
    targets["order_lines"].schema = ORDER_LINES_BY_DATE_SCHEMA
    tables_before = {
        name: targets[name].read(default=df) for name, df in sources.items()
    }
    delete_with_dependents(
        tables_before, targets, "stores", F.col("category") == category
    )
    counts = row_counts(
        rows_before=tables_before,
        rows_after={name: table.read() for name, table in targets.items()},
    )
    deleted_count = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        "table_name", "rows_before", deleted_count.alias("rows_deleted"), "rows_after"
    )


def load_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and validate the landed order files, and load the deduplicated order lines."""
    return _load_orders(spark, data_dir, out_dir).orders.read()


def load_order_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the order files and return each rejected line with its source location, reason and raw text."""
    return _load_orders(spark, data_dir, out_dir).quarantine.read()


def load_orders_update_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Insert landed order lines into the incremental warehouse, applying due restocks and deducting stock.

    A new warehouse is initialised from the final state of the inventory replay. Reruns with the same
    ``load_id`` are idempotent and return the same report. The ID defaults to a fingerprint of the
    landed files and the products table.
    """
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    warehouse = IncrementalWarehouse(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/running_warehouse",
        schedule,
        products,
    )
    input_paths = [
        get_landing_path(spark, data_dir, ORDER_FILES.folder),
        resolve_table_path(spark, data_dir, "products"),
    ]
    load_id = load_id or folders.fingerprint(spark, input_paths)
    warehouse.open(lines)
    warehouse.load(read_landing(spark, data_dir), load_id)
    return warehouse.movements(load_id)


def load_batch_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = files.BATCH_SIZE,
) -> DataFrame:
    """Stage each order file in batches, stopping at its first batch with an error, and report progress per file."""
    staging_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/staged_orders"
    )
    products = read_table(spark, data_dir, "products")
    return files.stage_until_first_error(
        staging_table, read_landing(spark, data_dir), products, batch_size
    )


def load_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted load: append and return the landed lines numbered above the high-water mark."""
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/resumed_orders",
        ORDER_LINES_SCHEMA,
    )
    table.replace(read_table(spark, data_dir, "order_lines"), "initial")
    return files.resume_load(table, _read_landed_orders(spark, data_dir)).select(
        "line_order_id",
        "line_number",
        "load_position",
        "resume_mark",
        "order_datetime",
        "quantity",
        "final_price",
    )


def merge_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert landed order lines missing from the order table, and return daily totals for the merged table."""
    schema = extend_schema(ORDER_LINES_BY_DATE_SCHEMA, file_name=STRING)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/merged_orders",
        schema,
        partition_by="order_date",
    )
    existing_lines = read_table(spark, data_dir, "order_lines")
    new_lines = anti_join(
        _read_landed_orders(spark, data_dir),
        table.read(default=existing_lines),
        ["line_order_id"],
    )
    initial_lines = existing_lines.distinct().withColumns(
        {"order_date": order_date(), "file_name": F.lit(None).cast(STRING)}
    )
    table.replace(initial_lines, "initial").append(
        new_lines.withColumn("order_date", order_date())
    )
    return (
        table.read()
        .groupBy("order_date")
        .agg(
            F.count("*").alias("lines"),
            F.count("file_name").alias("inserted_lines"),
            F.sum("quantity").alias("quantity"),
            sum_money("final_price").alias("revenue"),
        )
    )


def resent_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed lines that a merge skips because their ID already exists, along with the columns that differ."""
    existing_lines = read_table(spark, data_dir, "order_lines")
    skipped_lines = find_skipped_rows(
        _read_landed_orders(spark, data_dir), existing_lines, ["line_order_id"]
    )
    return skipped_lines.select("line_order_id", "file_name", "line_no", "differs_in")


def merge_customer_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the landed files, leaving existing customers unchanged."""
    folder = resolve_output_folder(spark, out_dir)
    parsed_records = _parse_and_quarantine(
        read_landing(spark, data_dir), CUSTOMER_FILES, f"{folder}/customer_quarantine"
    )
    table = Table(
        spark,
        f"{folder}/merged_customers",
        extend_schema(SHOPPERS_SCHEMA, origin=STRING),
    )
    table.replace(
        read_table(spark, data_dir, "shoppers").withColumn("origin", F.lit("existing")),
        "initial",
    )
    landed_customers = records.get_first_valid_records(
        parsed_records, CUSTOMER_FILES
    ).withColumn("origin", F.lit("inserted"))
    return insert_missing(table, landed_customers, ["customer_id"]).read()


def upsert_markup_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed markup files into the price rules table, using the latest valid record per product."""
    folder = resolve_output_folder(spark, out_dir)
    products = read_table(spark, data_dir, "products")
    parsed_records = _parse_and_quarantine(
        read_landing(spark, data_dir),
        MARKUP_FILES,
        f"{folder}/markup_quarantine",
        products,
    )
    table = Table(
        spark,
        f"{folder}/price_rules",
        extend_schema(PRICE_RULES_SCHEMA, source_file=STRING),
    )
    return files.upsert_price_rules(
        table, products, records.get_latest_valid_records(parsed_records, MARKUP_FILES)
    ).read()


def product_month_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly sales summary per product and update it incrementally from the landed order files."""
    lines = read_table(spark, data_dir, "order_lines")
    summary = files.MonthlySummary(spark, resolve_output_folder(spark, out_dir))
    summary.build(
        deduplicate_order_lines(
            lines, "product_id", "order_datetime", "quantity", "final_price"
        )
    )
    summary.add(_read_landed_orders(spark, data_dir), lines)
    return summary.table.read()
