"""Typed warehouse tables in the session catalog, bucketed so that orders join products without a shuffle.

Order lines and products are both bucketed by ``product_id`` and the salt column ``part``. Nearly every
product has only salt 0. A skewed product, such as the carrier bag, has its lines spread over several
salts, which hash to different buckets, and its product row is replicated once per salt.

Order lines are also partitioned by ``month`` of sale, so month filters benefit from partition pruning.

Views with the original table names hide the salt, and the ``sales`` view is the join. No metastore server
is needed: table definitions are stored next to the data, and ``attach`` registers them in a new session.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import month_start, order_date
from tillworks.operators.joins import anti_join, repartition_by_keys
from tillworks.sizes import estimate_input_splits
from tillworks.sources.constraints import SOURCE_CONSTRAINTS, TableConstraints
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import INT, STRING, make_schema
from tillworks.sources.stored import Table
from tillworks.workspace import run_concurrently

BUCKET_KEY = ("product_id", "part")
MONTH_COLUMN = "month"
# Spark's own limit.
MAX_BUCKETS = 100_000
# Each salted key is limited to 1 / SALTS_PER_BUCKET of an average bucket.
SALTS_PER_BUCKET = 8

_LINES = "order_lines_by_product"
_PRODUCTS = "products_by_product"
_SPLIT = "split_products"
_TABLE_DEFINITIONS_SCHEMA = make_schema(
    name=STRING, columns=STRING, buckets=INT, location=STRING
)
_VIEW_QUERIES = {
    "order_lines": "SELECT * EXCEPT (part, month) FROM {lines}",
    "products": "SELECT * EXCEPT (part) FROM {products} WHERE part = 0",
    "sales": """
        SELECT /*+ SHUFFLE_HASH(p) */ l.* EXCEPT (part), p.* EXCEPT (product_id, store_id, part)
        FROM {lines} l JOIN {products} p ON l.product_id = p.product_id AND l.part = p.part
    """,
}


class Catalog:
    """The tables in ``folder``, registered in the session under ``database``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and '_', unlike {database!r}"
            )
        self.spark = spark
        self.folder = folder
        self.database = database
        self.definitions = Table(
            spark, f"{folder}/definitions", _TABLE_DEFINITIONS_SCHEMA
        )

    def table(self, name: str) -> DataFrame:
        """Return the table or view ``database.name``."""
        return self.spark.table(self._named(name))

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        load_id: str,
        num_buckets: int | None = None,
    ) -> Catalog:
        """Overwrite the catalog with ``tables``, unless ``load_id`` is already the current load, and attach it.

        ``tables`` must include ``order_lines`` and ``products``, with one row per product. The default is one
        bucket per read task. Files go to a new directory and become visible only once all are written.
        """
        if self.definitions.labels()[-1:] == [load_id]:
            return self.attach()
        self._create_database()
        return self._define(self._write_all(tables, num_buckets), load_id)

    def reorganise(self, num_buckets: int | None = None) -> Catalog:
        """Re-salt the order lines for the current skew and compact them to one file per month and bucket.

        Only order lines and products are rewritten. Rows and ``load_id`` are preserved, and the change is atomic.
        """
        new_definitions = self._write_all(
            {name: self.table(name) for name in ("order_lines", "products")},
            num_buckets,
        )
        unchanged_definitions = (
            self.definitions.read()
            .filter(~F.col("name").isin(_LINES, _PRODUCTS, _SPLIT))
            .collect()
        )
        return self._define([*map(tuple, unchanged_definitions), *new_definitions])

    def _define(self, definitions: list[tuple], load_id: str | None = None) -> Catalog:
        definitions_df = create_parameter_table(
            self.spark, definitions, _TABLE_DEFINITIONS_SCHEMA
        ).coalesce(1)
        if load_id is None:
            self.definitions.replace(definitions_df)
        else:
            self.definitions.reset(definitions_df, load_id)
        return self.attach()

    def _write_all(
        self, tables: Mapping[str, DataFrame], num_buckets: int | None
    ) -> list[tuple]:
        """Write the tables to a new directory and return their definitions."""
        root = f"{self.folder}/tables-{uuid.uuid4().hex}"
        unbucketed_tables = dict(tables)
        lines = unbucketed_tables.pop("order_lines")
        products = unbucketed_tables.pop("products")
        num_tasks = max(
            estimate_input_splits(lines),
            estimate_input_splits(products),
            self.spark.sparkContext.defaultParallelism,
        )
        num_buckets = num_buckets or min(num_tasks, MAX_BUCKETS)

        definitions = [
            self._write(
                root,
                _SPLIT,
                _find_skewed_products(lines, num_buckets),
                TableConstraints(),
            )
        ]
        salt_counts = self.spark.read.parquet(f"{root}/{_SPLIT}")
        writes = {
            name: partial(self._write, root, name, df, SOURCE_CONSTRAINTS[name])
            for name, df in unbucketed_tables.items()
        }
        writes[_LINES] = partial(
            self._write,
            root,
            _LINES,
            _salt_order_lines(lines, salt_counts),
            SOURCE_CONSTRAINTS["order_lines"],
            num_buckets,
        )
        writes[_PRODUCTS] = partial(
            self._write,
            root,
            _PRODUCTS,
            _replicate_products_per_salt(products, salt_counts),
            SOURCE_CONSTRAINTS["products"],
            num_buckets,
        )
        return [*definitions, *run_concurrently(self.spark, writes).values()]

    def attach(self) -> Catalog:
        """Register the published tables and their views in this session without reading or changing data files."""
        if not self.definitions.exists():
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        self._create_database()
        bucket_columns = ", ".join(BUCKET_KEY)
        for (
            name,
            column_ddl,
            num_buckets,
            location,
        ) in self.definitions.read().collect():
            self._forget(name)
            bucket_clause = (
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {num_buckets} BUCKETS"
                if num_buckets
                else ""
            )
            partition_clause = (
                f"PARTITIONED BY ({MONTH_COLUMN})" if name == _LINES else ""
            )
            storage_clause = f"USING parquet {partition_clause} {bucket_clause} LOCATION {_quote_sql_string(location)}"
            self.spark.sql(
                f"CREATE TABLE {self._named(name)} ({column_ddl}) {storage_clause}"
            )
        self.spark.catalog.recoverPartitions(self._named(_LINES))
        self._measure_lines()
        for name, query in _VIEW_QUERIES.items():
            query = query.format(
                lines=self._named(_LINES), products=self._named(_PRODUCTS)
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._named(name)} AS {query}")
        return self

    def insert_lines(self, lines: DataFrame) -> Catalog:
        """Insert the ``lines`` missing from the bucketed order table. IDs must be unique. Safe to rerun.

        Every insert adds a file to each affected month and bucket, and reuses the published salt counts.
        ``reorganise`` compacts the files and recomputes the salt counts.
        """
        # An interrupted insert may have written a new month's files without registering the partition.
        self.spark.catalog.recoverPartitions(self._named(_LINES))
        existing_lines = self.table(_LINES)
        new_lines = _salt_order_lines(
            anti_join(lines, existing_lines, ["line_order_id"]), self.table(_SPLIT)
        )
        _repartition_by_month_and_bucket(new_lines, self._buckets()).select(
            *existing_lines.columns
        ).write.insertInto(self._named(_LINES))
        self._measure_lines()
        return self

    def bucket_sizes(self) -> DataFrame:
        """Count the order ``lines`` per ``bucket``. Run ``reorganise`` when the counts become skewed."""
        return (
            self.table(_LINES)
            .groupBy(_bucket(self._buckets()).alias("bucket"))
            .agg(F.count("*").alias("lines"))
        )

    def _measure_lines(self) -> None:
        """Compute size statistics. Without them, Spark treats a partitioned table as arbitrarily large."""
        self.spark.sql(f"ANALYZE TABLE {self._named(_LINES)} COMPUTE STATISTICS NOSCAN")

    def _buckets(self) -> int:
        return self.definitions.read().filter(F.col("name") == _LINES).first().buckets

    def _named(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.folder + '/database')}"
        )

    def _forget(self, name: str) -> None:
        """Drop an external table's definition. Raise for a managed table, as dropping it would delete its files."""
        if self.spark.catalog.tableExists(self._named(name)):
            if self.spark.catalog.getTable(self._named(name)).tableType != "EXTERNAL":
                raise ValueError(f"{self.database} already has a {name} of its own")
            self.spark.sql(f"DROP TABLE {self._named(name)}")

    def _write(
        self,
        root: str,
        name: str,
        df: DataFrame,
        rules: TableConstraints,
        num_buckets: int | None = None,
    ) -> tuple:
        """Write one table's files and return its definition."""
        location = f"{root}/{name}"
        if num_buckets is None:
            df.write.parquet(location)
        else:
            # Spark writes buckets only through the catalog. A temporary name leaves the live table untouched.
            temp_table = f"draft_{uuid.uuid4().hex}"
            repartitioned_df = (
                _repartition_by_month_and_bucket(df, num_buckets)
                if name == _LINES
                else df.repartition(num_buckets, *BUCKET_KEY)
            )
            writer = repartitioned_df.write.bucketBy(num_buckets, *BUCKET_KEY).sortBy(
                *BUCKET_KEY
            )
            writer = writer.partitionBy(MONTH_COLUMN) if name == _LINES else writer
            writer.saveAsTable(self._named(temp_table), format="parquet", path=location)
            self._forget(temp_table)
        return name, _to_column_ddl(df.schema, rules), num_buckets, location


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash(*BUCKET_KEY), F.lit(num_buckets))


def _repartition_by_month_and_bucket(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition by month as well as bucket, since a whole bucket is too large to sort in memory."""
    return repartition_by_keys(
        lines.withColumn("_bucket", _bucket(num_buckets)), MONTH_COLUMN, "_bucket"
    ).drop("_bucket")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_column_ddl(schema: StructType, rules: TableConstraints) -> str:
    """Build the column DDL, including the varchar lengths that Spark then enforces on every insert."""
    varchar_types = {name: f"varchar({width})" for name, width in rules.widths.items()}
    return ", ".join(
        f"`{field.name}` {varchar_types.get(field.name, field.dataType.simpleString())}"
        for field in schema
    )


def _find_skewed_products(lines: DataFrame, num_buckets: int) -> DataFrame:
    """Return the salt count (``parts``) per skewed product ID, including null: at most ``SALTS_PER_BUCKET`` rows per bucket."""
    rows_per_salt = lines.count() // (num_buckets * SALTS_PER_BUCKET) + 1
    salt_counts = lines.groupBy("product_id").agg(
        F.ceil(F.count("*") / rows_per_salt).cast("int").alias("parts")
    )
    return salt_counts.filter(F.col("parts") > 1).repartition(1)


def _with_salt_counts(df: DataFrame, salt_counts: DataFrame) -> DataFrame:
    lookup_df = F.broadcast(salt_counts.withColumnRenamed("product_id", "_split"))
    return df.join(
        lookup_df, F.col("product_id").eqNullSafe(F.col("_split")), "left"
    ).fillna({"parts": 1})


def _salt_order_lines(lines: DataFrame, salt_counts: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64("line_order_id"), F.col("parts")).cast("int")
    return _with_salt_counts(lines, salt_counts).select(
        *lines.columns,
        salt.alias("part"),
        month_start(order_date()).alias(MONTH_COLUMN),
    )


def _replicate_products_per_salt(
    products: DataFrame, salt_counts: DataFrame
) -> DataFrame:
    salt = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return _with_salt_counts(products, salt_counts).select(
        *products.columns, salt.alias("part")
    )
