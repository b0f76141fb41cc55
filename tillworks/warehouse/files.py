"""Load order, customer and markup files from the landing zone into stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.amounts import null_to_zero, integer_divide
from tillworks.functions.text import id_number
from tillworks.operators import records, sales
from tillworks.operators.groups import first_per_key
from tillworks.operators.joins import (
    anti_join,
    lookup_join,
    prefilter_by_keys,
    union_all,
)
from tillworks.operators.ordering import with_row_number
from tillworks.operators.records import ORDER_FILES, LINE_POSITION_COLUMNS
from tillworks.sources.schemas import (
    LONG,
    ORDER_LINES_SCHEMA,
    PRICE_RULES_SCHEMA,
    STRING,
    extend_schema,
    make_schema,
)
from tillworks.sources.stored import MAX_PARTS, Table
from tillworks.warehouse.merges import (
    merge_aggregates,
    insert_missing,
    read_affected_partitions,
)
from tillworks.workspace import stage

BATCH_SIZE = 50_000
# Loaded orders are partitioned by ID block, so a load scans only some partitions for existing IDs.
IDS_PER_BLOCK, ID_BLOCKS = 1 << 22, 4096

LOADED_ORDERS_SCHEMA = extend_schema(ORDER_LINES_SCHEMA, file_name=STRING, line_no=LONG)
QUARANTINE_SCHEMA = make_schema(
    file_name=STRING, line_no=LONG, reason=STRING, line_text=STRING
)


class Quarantine:
    """Rejected lines from the latest delivery of each file, stored in the ``lines`` table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, *, sole_writer: bool = False):
        self.lines = Table(spark, path, QUARANTINE_SCHEMA, sole_writer=sole_writer)
        self.files = Table(
            spark,
            f"{path}_files",
            make_schema(file_name=STRING),
            sole_writer=sole_writer,
        )

    def read(self) -> DataFrame:
        """Return the file name, line number, reason and raw text of every rejected line."""
        return self.lines.read()

    def update(self, landing_lines: DataFrame, rejected_lines: DataFrame) -> None:
        """Replace the entries for the files in ``landing_lines`` with ``rejected_lines``. Only resent files force a rewrite."""
        file_names = stage(landing_lines.select("file_name").distinct())
        has_resent_files = (
            self.files.exists()
            and not self.files.read()
            .join(file_names, "file_name", "left_semi")
            .isEmpty()
        )
        # Record file names first, so a retry after a failure treats these files as resent.
        insert_missing(self.files, file_names, ["file_name"]).compact(MAX_PARTS)
        if has_resent_files:
            self.lines.replace(
                lookup_join(
                    self.read(), file_names, "file_name", "left_anti"
                ).unionByName(rejected_lines)
            )
        else:
            self.lines.append(rejected_lines)


def _id_block() -> Column:
    """Return a line's ID block. IDs are assigned in order of sale, so one load spans few blocks."""
    return F.pmod(
        integer_divide(F.coalesce(id_number("line_order_id"), F.lit(0)), IDS_PER_BLOCK),
        F.lit(ID_BLOCKS),
    )


class OrderLoader:
    """Loads order files into ``folder`` and quarantines invalid and duplicate lines."""

    def __init__(self, spark: SparkSession, folder: str, *, sole_writer: bool = False):
        table_options = {
            "partition_by": "id_block",
            "partition_value": _id_block(),
            "sole_writer": sole_writer,
        }
        self.orders = Table(
            spark, f"{folder}/loaded_orders", LOADED_ORDERS_SCHEMA, **table_options
        )
        self.quarantine = Quarantine(
            spark, f"{folder}/order_quarantine", sole_writer=sole_writer
        )

    def load(
        self, landing_lines: DataFrame, products: DataFrame, label: str | None = None
    ) -> OrderLoader:
        """Load the first valid line for each ID not already loaded, and quarantine the rest.

        A resent file replaces its quarantine entries. Its previously loaded rows are retained.
        """
        label = label or uuid.uuid4().hex
        parsed_lines = stage(
            records.parse_records(landing_lines, ORDER_FILES, products)
        )
        existing_lines = self.orders.read_partitions([])
        if self.orders.exists():
            existing_lines = prefilter_by_keys(
                read_affected_partitions(self.orders, parsed_lines),
                parsed_lines,
                ["line_order_id"],
            )
        self.orders.append(
            records.get_first_valid_records(parsed_lines, ORDER_FILES).join(
                existing_lines, "line_order_id", "left_anti"
            ),
            label,
        )
        rejected_lines = records.refused(
            parsed_lines,
            existing_lines.unionByName(self.orders.written(label)),
            ORDER_FILES,
        )
        self.quarantine.update(
            records.filter_landing_lines(landing_lines, ORDER_FILES), rejected_lines
        )
        return self

    def outcome_per_file(self) -> DataFrame:
        """Count the loaded, rejected and duplicate lines per file."""
        files = self.quarantine.files.read()
        lines = self.quarantine.read().unionByName(
            self.orders.read().select(*LINE_POSITION_COLUMNS), allowMissingColumns=True
        )
        return (
            lines.unionByName(files, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("line_no").alias("data_lines"),
                (F.count("line_no") - F.count("reason")).alias("rows_loaded"),
                F.count_if(F.col("reason") != records.DUPLICATE).alias("rows_rejected"),
                F.count_if(F.col("reason") == records.DUPLICATE).alias(
                    "rows_duplicate"
                ),
            )
        )


def stage_until_first_error(
    staging_table: Table,
    landing_lines: DataFrame,
    products: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Stage the batches before each order file's first failed batch, and return a per-file report.

    All lines are validated before any is written, so a rolled-back batch is never visible, and
    validation runs in parallel across files and across the batches of one large file.
    """
    parsed_lines = stage(
        records.parse_records(landing_lines, ORDER_FILES, products).drop("line_text")
    )
    batched_lines = records.assign_batch_numbers(parsed_lines, batch_size)
    first_errors = stage(records.find_first_errors(batched_lines, ORDER_FILES))
    is_before_error = F.col("failed_batch").isNull() | (
        F.col("batch_no") < F.col("failed_batch")
    )
    committed_lines = lookup_join(
        batched_lines, first_errors, "file_name", keys_from=parsed_lines
    ).filter(is_before_error)
    staging_table.replace(
        committed_lines.select(*LOADED_ORDERS_SCHEMA.names, "batch_no")
    )

    landing_by_file = records.filter_landing_lines(landing_lines, ORDER_FILES).groupBy(
        "file_name"
    )
    staged_by_file = staging_table.read().groupBy("file_name")
    return (
        landing_by_file.agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
        .join(
            staged_by_file.agg(
                F.count("*").alias("rows"), F.max("batch_no").alias("batches")
            ),
            "file_name",
            "left",
        )
        .join(first_errors, "file_name", "left")
        .select(
            "file_name",
            "data_lines",
            null_to_zero("rows").alias("rows_committed"),
            null_to_zero("batches").alias("batches_committed"),
            "first_bad_line",
            F.when(F.col("first_bad_line").isNull(), "complete")
            .otherwise("stopped")
            .alias("status"),
        )
    )


def resume_load(orders: Table, incoming_lines: DataFrame) -> DataFrame:
    """Append the ``incoming_lines`` above the ID high-water mark of ``orders``, and return them in load order."""
    (high_water_mark,) = (
        orders.read()
        .agg(F.coalesce(F.max(id_number("line_order_id")), F.lit(0)))
        .first()
    )
    new_lines = incoming_lines.withColumn(
        "line_number", id_number("line_order_id")
    ).filter(F.col("line_number") > high_water_mark)
    new_lines = with_row_number(
        new_lines, "load_position", order_by=["line_number", "line_order_id"]
    )
    orders.append(new_lines)
    return new_lines.withColumn("resume_mark", F.lit(high_water_mark).cast("long"))


def upsert_price_rules(table: Table, products: DataFrame, changes: DataFrame) -> Table:
    """Upsert one row per product, preferring ``changes`` (including nulls), then stored rates, then product defaults."""
    candidates = [
        changes.select(
            *PRICE_RULES_SCHEMA.names, F.col("file_name").alias("source_file")
        ),
        table.read(),
        products.select(
            *PRICE_RULES_SCHEMA.names, F.lit(None).cast(STRING).alias("source_file")
        ),
    ]
    ranked_df = union_all(
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(candidates)
    )
    return table.replace(first_per_key(ranked_df, ["product_id"], ["rank"]))


class MonthlySummary:
    """Sales per product and month in ``folder``, with a journal of the lines added since the initial build."""

    _MEASURES = {
        "lines": F.sum,
        "quantity": F.sum,
        "line_total": F.sum,
        "last_order": F.max,
    }

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark, f"{folder}/product_month_summary", partition_by="month_start"
        )
        self.journal = Table(
            spark, f"{folder}/product_month_journal", ORDER_LINES_SCHEMA
        )

    def build(self, lines: DataFrame) -> None:
        """Build the summary from deduplicated ``lines``, unless it has already been built."""
        self.table.replace(sales.aggregate_by_product_and_month(lines), "initial")

    def add(self, incoming_lines: DataFrame, initial_lines: DataFrame) -> None:
        """Merge the ``incoming_lines`` that are in neither ``initial_lines`` nor the journal into the summary.

        New lines are journaled first, and every journal entry is then applied exactly once, so the
        next call recovers from a failure between the two steps.
        """
        new_lines = anti_join(incoming_lines, initial_lines, ["line_order_id"])
        insert_missing(
            self.journal,
            new_lines,
            ["line_order_id"],
            f"update_{len(self.journal.labels()) + 1}",
        )
        applied_labels = self.table.labels()
        for label in self.journal.labels():
            if label not in applied_labels:
                merge_aggregates(
                    self.table,
                    sales.aggregate_by_product_and_month(self.journal.written(label)),
                    self._MEASURES,
                    label,
                )
