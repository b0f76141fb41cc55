"""Filter out the rows an operator has rejected, shuffling as few full rows as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import named
from tillworks.operators.groups import deduplicate_by_key
from tillworks.operators.joins import lookup_join
from tillworks.sizes import coalesce_for_write, fits_broadcast
from tillworks.workspace import stage


def select_retained_rows(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` that has any true ``stays`` value in ``keep_flags``.

    ``keep_flags`` must contain ``key, stays`` for every input row. Only rejected or duplicate keys are
    joined, using a broadcast join if they are few enough.
    """
    flagged_keys = keep_flags.groupBy("key").agg(
        F.bool_or("stays").alias("stays"), F.count("*").alias("rows")
    )
    flagged_keys = stage(
        coalesce_for_write(
            flagged_keys.filter(~F.col("stays") | (F.col("rows") > 1)).drop("rows")
        )
    )
    rows = docs.select(
        key.alias("key"), F.struct(*map(named, docs.columns)).alias("row")
    )
    result = lookup_join(rows, flagged_keys, "key", "left_anti")
    if not flagged_keys.filter("stays").isEmpty():
        result = result.union(
            deduplicate_by_key(
                lookup_join(
                    rows, stage(flagged_keys.filter("stays")), "key", "left_semi"
                ),
                "key",
            )
        )
    return (
        result
        if fits_broadcast(flagged_keys)
        else coalesce_for_write(result, like=docs)
    ).select("row.*")
