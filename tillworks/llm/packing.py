"""Best-fit sequence packing that minimises padding and only splits documents longer than a sequence.

Pieces are randomly partitioned into shards of a few thousand, each a representative sample of lengths
that is packed independently. Each shard has several islands, which evolve packings in separate tasks
(see ``genetic``). After each epoch, a shuffle migrates each island's best packing to the next in the ring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import ddl_to_arrow_schema, select_id_and_text, map_texts
from tillworks.llm.genetic import Island
from tillworks.llm.tokenizing import ENCODE_BYTES, checksums, broadcast_library_encoder
from tillworks.operators.groups import deduplicate_by_key
from tillworks.operators.joins import lookup_join
from tillworks.sizes import target_task_count
from tillworks.workspace import stage

SEQUENCE_TOKENS = 2048

_PACKING_SCHEMA = "shard long, island long, n_bins long, sizes binary, bins binary"
_PLACEMENT_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings. ``births`` is the number of offspring per island per epoch."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    births: int = 20
    seed: int = 0


def plan_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Build a packing plan that assigns all tokens to sequences, with one row per document piece.

    The plan has the columns of ``split_into_pieces``, plus ``sequence_id`` and ``offset`` from ``assign_sequences``.
    Null or empty texts become the single token ``end_id``. Duplicate rows and rows with a null id are packed
    normally. Other columns are ignored, and empty input returns an empty plan.
    """
    return assign_sequences(
        split_into_pieces(docs, tokenizer_path, end_id=end_id, capacity=capacity),
        capacity,
        search,
    )


def build_sequences(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Build unpadded sequences (``sequence_id, ids, doc_ids, lengths``) from ``docs`` and their ``plan_sequences`` plan.

    ``doc_ids`` and ``lengths`` describe each sequence's pieces in order, for building an attention mask.
    """
    join_key = F.struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    tokens = split_into_pieces(
        docs, tokenizer_path, end_id=end_id, capacity=capacity, with_ids=True
    ).select(join_key, "ids")
    joined = lookup_join(
        plan.select("sequence_id", "offset", join_key),
        deduplicate_by_key(tokens, "key"),
        "key",
        "inner",
    )
    # collect_list is bounded here: each group holds at most one sequence of tokens.
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "key.doc_id", "key.length", "ids"))
    ).alias("parts")
    return (
        joined.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. Only a document's first piece can be shorter than
    ``capacity``. Planning doesn't need the token ``ids``, so they are only included if ``with_ids`` is set.
    """
    piece_schema = "piece int, start long, length long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    field_names = ddl_to_arrow_schema(piece_schema).names
    encoder = broadcast_library_encoder(docs.sparkSession, tokenizer_path)

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encoder.get().encode(texts, end_id)
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_offsets = ragged.offsets_from_counts(n_pieces)
        piece_idx = ragged.concat_ranges(0, n_pieces)
        doc_idx = ragged.parent_indices(doc_offsets)
        start = np.maximum(
            n_tokens[doc_idx] - (n_pieces[doc_idx] - piece_idx) * capacity, 0
        )
        boundaries = np.append(offsets[doc_idx] + start, len(ids))
        fields = [
            piece_idx.astype(np.int32),
            start,
            np.diff(boundaries),
            checksums(ids, boundaries),
        ]
        fields += [ragged.to_lists(ids, boundaries)] if with_ids else []
        return [
            ragged.to_lists(
                pa.StructArray.from_arrays(fields, field_names), doc_offsets
            )
        ]

    output_schema = f"pieces array<struct<{piece_schema}>>"
    return map_texts(
        select_id_and_text(docs), split_batch, output_schema, ENCODE_BYTES
    ).select("doc_id", F.inline("pieces"))


def assign_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    No shard uses more sequences than best-fit decreasing would. Pieces of equal length are
    interchangeable, so their placement depends on the input partitioning.
    """
    pieces = stage(pieces.withColumn("key", F.monotonically_increasing_id()))
    n_shards = max(round(pieces.count() / search.shard_pieces), 1)
    pieces = pieces.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)))
    packing_schema = ddl_to_arrow_schema(_PACKING_SCHEMA)
    placement_schema = ddl_to_arrow_schema(_PLACEMENT_SCHEMA)
    n_partitions = min(target_task_count(pieces), n_shards * search.islands)

    def evolve_islands(df: DataFrame, epoch: int) -> DataFrame:
        def evolve_island(island: pa.Table) -> pa.Table:
            return _run_epoch(island, epoch, capacity, search).cast(packing_schema)

        # Repartition explicitly: Spark would size these tasks by their small input rather than their compute cost.
        return (
            df.repartition(n_partitions, "shard", "island")
            .groupBy("shard", "island")
            .applyInArrow(evolve_island, _PACKING_SCHEMA)
        )

    def place_shard_pieces(shard: pa.Table, packings: pa.Table) -> pa.Table:
        return (
            _place_pieces(shard, packings, n_shards)
            .select(placement_schema.names)
            .cast(placement_schema)
        )

    island_ids = F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1)))
    packings = (
        pieces.groupBy("shard", "length").count().withColumn("island", island_ids)
    )
    for epoch in range(search.epochs):
        packings = evolve_islands(packings, epoch)
    return (
        pieces.groupBy("shard")
        .cogroup(packings.drop("sizes").groupBy("shard"))
        .applyInArrow(place_shard_pieces, _PLACEMENT_SCHEMA)
    )


def _decode_int_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return (
        ragged.from_binary(column, np.int32)[0]
        .reshape(len(column), -1)
        .astype(np.int64)
    )


def _run_epoch(
    rows: pa.Table, epoch: int, capacity: int, search: SearchConfig
) -> pa.Table:
    """Evolve one island and return its population, plus a copy of its best packing keyed to the next island."""
    shard_id = rows["shard"][0].as_py()
    island_id = rows["island"][0].as_py()
    rng = np.random.default_rng([search.seed, shard_id, island_id, epoch])
    # Sort the rows first so that task retries produce the same packings.
    if epoch == 0:
        rows = rows.sort_by([("length", "descending")])
        island = Island(
            np.repeat(rows["length"].to_numpy(), rows["count"].to_numpy()),
            capacity,
            rng,
        )
        population = island.founders(search.population)
    else:
        island = Island(_decode_int_matrix(rows["sizes"])[0], capacity, rng)
        population = list(_decode_int_matrix(rows.sort_by("bins")["bins"]))
    population = island.evolve(population, search.population, search.births)
    keyed_packings = [
        *((island_id, packing) for packing in population),
        ((island_id + 1) % search.islands, population[0]),
    ]
    sizes = island.sizes.astype(np.int32).tobytes()
    return pa.Table.from_pylist(
        [
            dict(
                shard=shard_id,
                island=target_id,
                n_bins=packing.max() + 1,
                sizes=sizes,
                bins=packing.astype(np.int32).tobytes(),
            )
            for target_id, packing in keyed_packings
        ]
    )


def _place_pieces(pieces: pa.Table, packings: pa.Table, n_shards: int) -> pa.Table:
    """Assign a shard's pieces to sequences using the best packing across its islands."""
    bins = _decode_int_matrix(
        packings.sort_by([("n_bins", "ascending"), ("bins", "ascending")])["bins"]
    )[0]
    order = np.argsort(bins, kind="stable")
    pieces = pieces.sort_by([("length", "descending"), ("key", "ascending")]).take(
        order
    )
    bins = bins[order]
    token_offsets = ragged.offsets_from_counts(pieces["length"].to_numpy())[:-1]
    pieces = pieces.append_column(
        "sequence_id", pa.array(bins * n_shards + pieces["shard"].to_numpy())
    )
    return pieces.append_column(
        "offset", pa.array(token_offsets - token_offsets[ragged.run_starts(bins)][bins])
    )
