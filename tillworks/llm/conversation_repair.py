"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Turns are kept, assigned another role or deleted, and empty turns are inserted, so that the roles follow
``turn_grammar``. Processing uses chunks bounded by turn count and byte size. Most conversations fit in one
chunk and need a single shuffle. Longer ones are sorted across all tasks and ``viterbi`` stitches their
chunks together, so there is no length limit. Only one byte per turn is passed to Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.functions.arrays import array_literal
from tillworks.llm import turn_grammar, viterbi
from tillworks.llm.batches import slice_batches
from tillworks.llm.turn_grammar import (
    DELETE,
    DOOMED,
    END,
    ROLE_INITIALS,
    INSERT,
    VALID_ROLE_PAIRS,
    TRUNCATED,
    EditCosts,
)
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordering import with_row_number
from tillworks.sizes import coalesce_for_write, target_task_count
from tillworks.workspace import materialize, stage

CHUNK_TURNS = 256
CHUNK_BYTES = 2 << 20
FAULTS = ("blank", "duplicate", "truncated")
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
# Range partitioning samples the sort keys, so keep them small by using the text's prefix and hash.
_SORT_COLUMNS = ("turn", "role", "opening", "text_hash")
_PREFIX_CHARS = 64


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    chunk_turns: int = CHUNK_TURNS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute the minimum-cost repair of a ``conv_id, turn, role, text`` table, with one output row per chunk.

    Each row has ``conv_id``, an ascending ``chunk`` id, a ``whole`` flag for single-chunk conversations,
    the chunk's ``REPORT_METRICS``, and its ``steps``. Each step holds an ``edit`` and the resulting ``turn``,
    ``role`` and ``text``. Cost ties are broken by the alphabetical order of the edits' initials.

    A turn has at most one fault: blank, duplicate (same role and text as an earlier turn) or truncated
    (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns are always deleted. ``gaps`` counts
    missing turn numbers and is null if it overflows a long. ``illegal`` counts invalid role transitions.

    Turns are ordered by number, nulls first, then by role, the text's first 64 characters and its hash.
    A null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates. Texts are checked in full, regardless of length. Other columns are
    ignored, and empty input gives an empty result.

    A chunk holds at most ``chunk_turns`` turns and, unless it is a single turn, at most ``chunk_bytes`` of
    roles and texts. Both limits affect only how the work is partitioned, never the repair.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    rows = turns.select(
        F.struct("conv_id").alias("conv"), F.col("turn").cast("long"), role, text
    )
    rows = rows.withColumns(
        {
            "opening": F.left("text", F.lit(_PREFIX_CHARS)),
            "text_hash": F.xxhash64("text"),
        }
    )
    sizes = rows.groupBy("conv").agg(
        F.count("*").alias("turns"), F.sum(_bytes()).alias("bytes")
    )
    long_convs = sizes.where(
        (F.col("turns") > chunk_turns) | (F.col("bytes") > chunk_bytes)
    )
    long_convs = stage(coalesce_for_write(long_convs.select("conv")))
    trellis = turn_grammar.build_trellis(costs)

    short_conv_turns = lookup_join(rows, long_convs, "conv", "left_anti")
    short_conv_turns = short_conv_turns.withColumns(
        {"chunk": F.lit(0).cast("long"), "seen": F.lit(False)}
    )
    single_chunk_cols = {
        "whole": F.lit(True),
        "next": F.lit(None).cast("struct<turn long, role string>"),
        "entry": F.lit(0),
    }
    chunks = _group_turns_by_chunk(short_conv_turns).withColumns(
        {**single_chunk_cols, "ending": viterbi.speculative_costs(trellis)}
    )
    if not long_convs.isEmpty():
        long_conv_chunks = _resolve_chunk_boundaries(
            _assign_chunks(
                lookup_join(rows, long_convs, "conv", "left_semi"),
                chunk_turns,
                chunk_bytes,
            ),
            trellis,
        )
        chunks = chunks.unionByName(long_conv_chunks.withColumn("whole", F.lit(False)))
    return _apply_repairs(
        chunks.withColumn("symbols", _encode_symbols()).withColumn(
            "cells", viterbi.path(trellis)
        ),
        costs,
    )


def get_repaired_turns(chunks: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into turns: the sort key ``conv_id, chunk, place`` and the step fields."""
    return chunks.select(
        "conv_id", "chunk", F.posexplode(_retained_steps()).alias("place", "step")
    ).select("conv_id", "chunk", "place", "step.*")


def build_repair_report(chunks: DataFrame) -> DataFrame:
    """Return the ``REPORT_METRICS``, the ``audit`` trail and ``repaired_sha256`` for each repaired conversation.

    ``repaired_sha256`` is the digest of the turns formatted as ``role:text`` and joined with newlines.
    Hashing is sequential, so the chunks of a long conversation are streamed through it in order.
    """
    lines = F.transform(
        _retained_steps(), lambda step: F.concat(step["role"], F.lit(":"), step["text"])
    )
    audit = F.array_join("steps.edit", "").alias("audit")
    chunk_reports = chunks.select(
        "conv_id",
        *REPORT_METRICS,
        audit,
        F.array_join(lines, "\n").alias("lines"),
        "chunk",
        "whole",
    )
    digest = F.sha2("lines", 256).alias("repaired_sha256")
    complete_reports = chunk_reports.where("whole").select(
        "conv_id", *REPORT_METRICS, "audit", digest
    )
    schema = to_arrow_schema(complete_reports.schema)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in slice_batches(batches, "lines")
            for row in batch.to_pylist()
        )
        merged = (
            _merge_chunk_reports(conv_id, group)
            for conv_id, group in groupby(sorted_rows, lambda row: row["conv_id"])
        )
        while output_rows := list(islice(merged, 100)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    partial_reports = (
        chunk_reports.where(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "chunk")
    )
    return complete_reports.union(
        partial_reports.mapInArrow(merge_partition, complete_reports.schema)
    )


def _retained_steps() -> Column:
    return F.filter("steps", lambda step: step["edit"] != DELETE)


def _merge_chunk_reports(conv_id: object, reports: Iterable[dict]) -> dict:
    metrics, audits, digest, separator = (
        dict.fromkeys(REPORT_METRICS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for report in reports:
        metrics = {
            name: total + (2**63 if report[name] is None else report[name])
            for name, total in metrics.items()
        }
        audits.append(report["audit"])
        if report["lines"]:
            digest.update((separator + report["lines"]).encode())
            separator = "\n"
    metrics = {
        name: total if total < 2**63 else None for name, total in metrics.items()
    }
    return {
        "conv_id": conv_id,
        **metrics,
        "audit": "".join(audits),
        "repaired_sha256": digest.hexdigest(),
    }


def _bytes() -> Column:
    return F.octet_length("role").cast("long") + F.octet_length("text")


def _assign_chunks(rows: DataFrame, chunk_turns: int, chunk_bytes: int) -> DataFrame:
    """Assign a ``chunk`` to each turn of long conversations; ``seen`` flags duplicates of turns in earlier chunks."""
    # Salt with the source partition id so that heavily duplicated rows are also spread across partitions.
    partitioned = rows.withColumn("source", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        target_task_count(rows), "conv", *_SORT_COLUMNS, "source"
    )
    content_key = F.struct("conv", "role", F.unhex(F.sha2("text", 256)).alias("digest"))
    metadata_cols = {
        "place": F.monotonically_increasing_id(),
        "bytes": _bytes(),
        "content": content_key,
    }
    sorted_turns, metadata = _stored(
        partitioned.sortWithinPartitions("conv", *_SORT_COLUMNS).withColumns(
            metadata_cols
        ),
        *metadata_cols,
    )

    # A chunk is a run of consecutive positions. Runs over the byte limit are split based on their largest turn.
    offset_in_run = F.col("place") % chunk_turns
    run_start = (F.col("place") - offset_in_run).alias("run")
    run_sizes = metadata.groupBy(run_start).agg(
        F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest")
    )
    max_turns = F.greatest(F.floor(chunk_bytes / F.col("largest")), F.lit(1)).alias(
        "fitting"
    )
    oversized_runs = stage(
        coalesce_for_write(
            run_sizes.where(F.col("bytes") > chunk_bytes).select("run", max_turns)
        )
    )
    chunk_id = F.col("place") - offset_in_run % F.coalesce(
        "fitting", F.lit(chunk_turns)
    )
    sorted_turns, metadata = (
        df.withColumn("run", run_start)
        .join(oversized_runs, "run", "left")
        .withColumn("chunk", chunk_id)
        for df in (sorted_turns, metadata)
    )

    chunk_ranges = metadata.groupBy("content").agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last")
    )
    cross_chunk_duplicates = stage(
        coalesce_for_write(chunk_ranges.where(F.col("first") < F.col("last")))
    )
    seen = F.coalesce(F.col("first") < F.col("chunk"), F.lit(False))
    return lookup_join(
        sorted_turns, cross_chunk_duplicates, "content", keys_from=metadata
    ).withColumn("seen", seen)


def _stored(df: DataFrame, *metadata_cols: str) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return it with a staged projection of ``metadata_cols`` that is cheap to scan.

    Texts are kept out of Parquet because Spark reads it thousands of rows at a time, regardless of row size.
    """
    materialized = materialize(df)
    return materialized, stage(materialized.select(*metadata_cols))


def _group_turns_by_chunk(rows: DataFrame) -> DataFrame:
    """Return one row per chunk, with its sorted turns and their ``faults``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1)).alias(
        "last_char"
    )
    turns = F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, "text", last_char, "seen"))
    )

    def detect_fault(turn: Column, index: Column) -> Column:
        earlier_turns = F.slice("turns", 1, index)
        is_duplicate = F.exists(
            earlier_turns,
            lambda other: (other["text"] == turn["text"])
            & (other["role"] == turn["role"]),
        )
        conditions = (
            turn["last_char"] == "",
            turn["seen"] | is_duplicate,
            ~turn["last_char"].isin(*".!?"),
        )
        return F.coalesce(*map(F.when, conditions, FAULTS))

    return (
        rows.groupBy("conv", "chunk")
        .agg(turns.alias("turns"))
        .select(
            "conv",
            "chunk",
            F.arrays_zip(
                F.col("turns.turn").alias("turn"), F.col("turns.role").alias("role")
            ).alias("heads"),
            F.col("turns.text").alias("texts"),
            F.transform("turns", detect_fault).alias("faults"),
        )
    )


def _encode_symbols() -> Column:
    def encode_turn(header: Column, fault: Column) -> Column:
        role_code = F.array_position(
            F.lit(list(ROLE_INITIALS)), F.left(header["role"], F.lit(1))
        )
        return (
            F.when(fault.isNull(), role_code)
            .when(fault == "truncated", role_code + TRUNCATED)
            .otherwise(DOOMED)
        )

    symbols = F.zip_with("heads", "faults", encode_turn)
    return (
        F.when(F.col("next").isNull(), F.array_append(symbols, END))
        .otherwise(symbols)
        .cast("array<tinyint>")
    )


def _resolve_chunk_boundaries(rows: DataFrame, trellis: viterbi.Trellis) -> DataFrame:
    """Return the chunks of long conversations with their ``next`` turn (if any), ``ending`` and ``entry``."""
    chunks, metadata = _stored(
        coalesce_for_write(_group_turns_by_chunk(rows)),
        "conv",
        "chunk",
        "heads",
        "faults",
    )
    numbered = with_row_number(metadata, "number", order_by=["conv", "chunk"])
    numbered = stage(
        coalesce_for_write(
            numbered.withColumn("position", F.col("number") - 1), like=metadata
        )
    )
    next_turns = numbered.select("conv", F.col("position") - 1, F.col("heads")[0]).toDF(
        "conv", "position", "next"
    )
    numbered = numbered.join(next_turns, ["conv", "position"], "left")
    numbered = stage(
        coalesce_for_write(
            numbered.select(
                "conv", "chunk", "position", "next", _encode_symbols().alias("symbols")
            )
        )
    )
    boundaries = (
        numbered.drop("symbols")
        .join(viterbi.stitch_chunks(numbered, trellis), "position")
        .drop("position")
    )
    return chunks.join(stage(coalesce_for_write(boundaries)), ["conv", "chunk"], "left")


def _apply_repairs(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    transitions = [
        transition and transition._asdict() for transition in turn_grammar.moves(costs)
    ]
    transitions = array_literal(
        transitions,
        "struct<edits: array<struct<edit: string, role: string>>, cost: long>",
    )

    def build_steps(cell: Column, index: Column) -> Column:
        def build_step(edit: Column) -> Column:
            header = F.get("heads", index)
            is_insert = edit["edit"] == INSERT
            return F.struct(
                edit["edit"].alias("edit"),
                F.when(~is_insert, header["turn"]).alias("turn"),
                F.coalesce(edit["role"], header["role"]).alias("role"),
                F.when(is_insert, "").otherwise(F.get("texts", index)).alias("text"),
            )

        return F.transform(transitions[cell]["edits"], build_step)

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), F.try_add)

    def count_missing_turns(header: Column, next_header: Column) -> Column:
        return F.when(
            next_header["turn"] > header["turn"],
            F.try_subtract(next_header["turn"] - 1, header["turn"]),
        ).otherwise(0)

    def flag_invalid_pair(header: Column, next_header: Column) -> Column:
        role_pair = F.concat(
            F.left(header["role"], F.lit(1)), F.left(next_header["role"], F.lit(1))
        )
        return F.when(~role_pair.isin(*VALID_ROLE_PAIRS), 1).otherwise(0)

    def count_faults(name: str) -> Column:
        return (
            F.size(F.filter("faults", lambda fault: fault == name))
            .cast("long")
            .alias(name)
        )

    next_headers = F.concat(F.slice("heads", 2, F.size("heads")), F.array("next"))
    return chunks.select(
        "conv.conv_id",
        "chunk",
        "whole",
        sum_array(F.zip_with("heads", next_headers, count_missing_turns)).alias("gaps"),
        *map(count_faults, FAULTS),
        sum_array(F.zip_with("heads", next_headers, flag_invalid_pair)).alias(
            "illegal"
        ),
        sum_array(F.transform("cells", lambda cell: transitions[cell]["cost"])).alias(
            "cost"
        ),
        F.flatten(F.transform("cells", build_steps)).alias("steps"),
    )
