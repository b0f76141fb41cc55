"""Write tables to a SQL database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_to_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    batch_size: int = 50_000,
    max_connections: int = 8,
) -> None:
    """Insert ``df`` in batches, using at most ``max_connections`` concurrent connections.

    Each connection commits its partition in one transaction and rolls back on error. The JDBC driver
    JAR must be on Spark's classpath. Pass credentials in ``properties``.
    """
    options = {
        **(properties or {}),
        "batchsize": str(batch_size),
        "numPartitions": str(max_connections),
    }
    df.write.jdbc(url, table, mode="append", properties=options)
