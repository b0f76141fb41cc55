"""Apply NumPy functions to text in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm import ragged

SLICE_BYTES = 2 << 20


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema such as ``"doc_id long, text string"``."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, the only columns that operators read."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding about ``slice_bytes`` bytes of ``column``. Rows are never split."""
    for batch in batches:
        byte_offsets = ragged.offsets_from_counts(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            np.append(ragged.run_starts(byte_offsets // slice_bytes), len(batch))
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``result_ddl`` columns, computed by applying ``func`` to each batch of texts.

    Other columns pass through unless their name collides with a result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    reserved_names = {"text", *result_schema.names}
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in reserved_names
    ]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", slice_bytes):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(batch["text"]), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *results],
                [*batch.schema.names[1:], *result_schema.names],
            )

    # Spark can't pass a column with a dot in its name to Python, so alias passthrough columns by position.
    aliased_cols = [
        named(name).alias(f"_{index}") for index, name in enumerate(passthrough_cols)
    ]
    df = docs.select(F.col("text").cast("string").alias("text"), *aliased_cols)
    return df.mapInArrow(
        map_batches, StructType([*df.schema.fields[1:], *result_schema])
    ).toDF(*passthrough_cols, *result_schema.names)


def rewrite_texts(docs: DataFrame, func: Callable[[pa.Array], Sequence]) -> DataFrame:
    """Rewrite ``text`` by applying ``func`` to each batch, preserving all columns and their order."""
    return map_texts(docs, lambda texts: [func(texts)], "text string").select(
        *map(named, docs.columns)
    )
