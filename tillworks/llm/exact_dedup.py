"""Exact deduplication against historical documents, using a minimal perfect hash over their distinct digests.

The history is indexed once, in shards. Each slot in a shard holds a full SHA-256 digest and its
``winner``, the id of the canonical document to retain. New documents are grouped by digest, so a million
copies need one lookup, and each digest hashes to a single candidate slot. Documents whose digest isn't
in that slot are not in the history and are deduplicated among themselves.

A digest match alone never removes a document. The texts of candidate duplicates and their canonical
documents are fetched and compared byte by byte; no other texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.llm import perfect_hash, ragged
from tillworks.llm.batches import ddl_to_arrow_schema, select_id_and_text, slice_batches
from tillworks.llm.perfect_hash import NO_SLOT, PerfectHash
from tillworks.llm.survivors import select_retained_rows
from tillworks.operators.joins import lookup_join, prefilter_by_keys
from tillworks.sizes import coalesce_for_write
from tillworks.sources.stored import Table
from tillworks.workspace import stage

DIGESTS_PER_SHARD = 16_384
RECENT_TIER_FRACTION = 1 / 8

_DIGEST_WORDS = 4
_SHARD_SCHEMA = "shard long, n_shards long, n_slots long, bits binary, levels binary, digests binary, winners binary"
_SLOT_SCHEMA = "digest binary, winner long"


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks into one space. Null becomes an empty string."""
    return F.coalesce(
        F.regexp_replace(text, r"[\t-\r][ \t-\r]*| [ \t-\r]+", " "), F.lit("")
    )


def digest_of(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


class DigestIndex:
    """An index of the distinct texts in a history, stored in ``folder`` at just over 40 bytes per text.

    A perfect hash can't be extended, only rebuilt. New entries therefore go to a small ``recent`` tier,
    and adding them doesn't scan or rewrite the ``main`` tier until they exceed a fraction of its size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.main, self.recent = (
            _Tier(spark, f"{folder}/{name}") for name in ("main", "recent")
        )

    def add(
        self,
        docs: DataFrame,
        shard_digests: int = DIGESTS_PER_SHARD,
        recent_fraction: float = RECENT_TIER_FRACTION,
    ) -> DigestIndex:
        """Add the texts of ``docs`` to the index. Existing texts keep their canonical id; new ones use their smallest.

        The tiers are compacted once the recent tier exceeds ``recent_fraction`` of the main tier, without
        rereading earlier texts. Rows with a null id can't be looked up and are skipped. The operation is
        idempotent and empty input changes nothing, so an interrupted call is safe to retry.
        """
        new_entries = (
            _with_digest(docs)
            .filter(F.col("doc_id").isNotNull())
            .select("digest", F.col("doc_id").alias("winner"))
        )
        slots = stage(
            coalesce_for_write(_merge_tiers(self.recent.slots(), new_entries))
        )
        _, n_main_slots = self.main.size()
        if slots.count() <= recent_fraction * n_main_slots:
            self.recent.replace(slots, shard_digests)
            return self
        if n_main_slots:
            slots = stage(coalesce_for_write(_merge_tiers(self.main.slots(), slots)))
        self.main.replace(slots, shard_digests)
        # A failure here leaves entries in both tiers, which is safe because the main tier takes precedence.
        self.recent.clear()
        return self

    def slots(self) -> DataFrame:
        """Return every indexed ``digest`` with its ``winner``."""
        return _merge_tiers(self.main.slots(), self.recent.slots())

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add each digest's ``winner`` to ``rows``, or null if it isn't indexed. ``rows`` must be unique by ``digest``."""
        return self.recent.fill_winners(
            self.main.fill_winners(rows.withColumn("winner", F.lit(None).cast("long")))
        )


class _Tier:
    """One index tier, split into shards of roughly equal size, each with its own perfect hash."""

    def __init__(self, spark: SparkSession, folder: str):
        self.shards = Table(spark, folder, StructType.fromDDL(_SHARD_SCHEMA))

    def size(self) -> tuple[int, int]:
        """Return the tier's shard and slot counts, which are stored on every shard."""
        return self.shards.read().select("n_shards", "n_slots").first() or (0, 0)

    def clear(self) -> None:
        if self.shards.exists():
            self.shards.replace(self.shards.read().limit(0))

    def replace(self, slots: DataFrame, shard_digests: int) -> None:
        n_slots = slots.count()
        schema = ddl_to_arrow_schema(_SHARD_SCHEMA)
        n_shards = n_slots // shard_digests + 1

        def build_shard(entries: pa.Table) -> pa.Table:
            digests = _digests_to_uint64(entries["digest"])
            hash_function = perfect_hash.build(digests)
            slot_order = np.argsort(hash_function.slots(digests))
            arrays = (
                *hash_function,
                digests[slot_order],
                entries["winner"].to_numpy()[slot_order],
            )
            packed = [[array.tobytes()] for array in arrays]
            return pa.table(
                [entries["shard"][:1], [n_shards], [n_slots], *packed], schema
            )

        by_shard = slots.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        self.shards.replace(
            coalesce_for_write(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA))
        )

    def slots(self) -> DataFrame:
        """Return the ``digest`` and ``winner`` of every slot."""

        def unpack_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shards in slice_batches(batches, "digests"):
                digest_words, _ = ragged.from_binary(shards["digests"], np.uint64)
                canonical_ids, _ = ragged.from_binary(shards["winners"], np.int64)
                digests = ragged.to_binary(
                    digest_words, _DIGEST_WORDS * np.arange(len(canonical_ids) + 1)
                )
                yield pa.record_batch([digests, canonical_ids], ["digest", "winner"])

        return (
            self.shards.read()
            .select("digests", "winners")
            .mapInArrow(unpack_shards, _SLOT_SCHEMA)
        )

    def fill_winners(self, rows: DataFrame) -> DataFrame:
        """Fill each null ``winner`` in ``rows`` by looking up its ``digest`` in this tier."""
        n_shards, _ = self.size()
        if not n_shards:
            return rows

        def probe_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            canonical_ids = queries["winner"]
            if len(shard) and len(queries):
                bits, _ = ragged.from_binary(shard["bits"], np.uint64)
                levels, _ = ragged.from_binary(shard["levels"], np.int64)
                digests = _digests_to_uint64(queries["digest"])
                slots = PerfectHash(bits, levels).slots(digests)
                is_unmatched = (slots == NO_SLOT) | (
                    _digests_to_uint64(shard["digests"])[slots] != digests
                ).any(axis=1)
                matched_ids = pa.array(
                    ragged.from_binary(shard["winners"], np.int64)[0][slots],
                    mask=is_unmatched,
                )
                canonical_ids = pc.coalesce(canonical_ids, matched_ids)
            return queries.drop_columns(["shard", "winner"]).append_column(
                "winner", canonical_ids
            )

        by_shard = rows.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        return by_shard.cogroup(self.shards.read().groupBy("shard")).applyInArrow(
            probe_shard, rows.schema
        )


def find_duplicates(
    docs: DataFrame, index: DigestIndex, history: DataFrame
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest, in_history`` for every row of ``docs``.

    Texts are compared after ``normalise_whitespace``. ``history`` holds the documents in ``index``.
    ``keep_id`` is the canonical id from ``history`` if there is one, otherwise the smallest id among the
    ``group_size`` matching rows of ``docs``. ``docs`` may include the history. A canonical document that
    was changed or deleted after indexing causes no removals.

    Null text is treated as empty, and texts are hashed and compared in full, regardless of length. Only
    one of several identical rows is ``kept``. Rows with an id take precedence over rows without; if no
    row in a group has one, ``keep_id`` is null. Other columns are ignored, and either input may be empty.
    """
    fingerprints = stage(
        _with_digest(docs).select(
            "doc_id", "digest", F.monotonically_increasing_id().alias("row")
        )
    )
    groups = stage(
        coalesce_for_write(index.look_up(_aggregate_groups(fingerprints, ["digest"])))
    )
    in_history = F.col("winner").isNotNull()
    candidate_groups = groups.filter(
        (F.col("group_size") > 1)
        | in_history & ~F.col("winner").eqNullSafe(F.col("first_id"))
    )
    candidate_groups = stage(candidate_groups.select("digest", "winner"))

    candidate_docs = _fetch_texts_by_id(
        docs,
        stage(
            coalesce_for_write(
                lookup_join(
                    fingerprints, candidate_groups, "digest", "left_semi"
                ).select("doc_id")
            )
        ),
    )
    canonical_ids = candidate_groups.filter(in_history).withColumnRenamed(
        "winner", "doc_id"
    )
    canonical_docs = _fetch_texts_by_id(history, canonical_ids).join(
        canonical_ids, ["digest", "doc_id"], "left_semi"
    )
    canonical_docs = canonical_docs.withColumnRenamed("doc_id", "winner")
    collisions = stage(
        coalesce_for_write(
            _find_digest_collisions(candidate_groups, candidate_docs, canonical_docs)
        )
    )
    if collisions.isEmpty():
        return coalesce_for_write(_flag_duplicates(fingerprints, groups, ["digest"]))

    exact_keys = ["digest", "text"]
    collision_rows = stage(
        lookup_join(candidate_docs, collisions, "digest", "left_semi").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    exact_groups = _aggregate_groups(collision_rows, exact_keys).join(
        canonical_docs.distinct(), exact_keys, "left"
    )
    verified = _flag_duplicates(
        fingerprints, groups.join(collisions, "digest", "left_anti"), ["digest"]
    )
    return verified.union(_flag_duplicates(collision_rows, exact_groups, exact_keys))


def drop_duplicates(
    docs: DataFrame, index: DigestIndex, history: DataFrame
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as ``kept``, preserving all columns regardless of their names."""
    key = F.struct(
        F.col("doc_id").cast("long"),
        digest_of(normalise_whitespace(F.col("text").cast("string"))).alias("digest"),
    )
    keep_flags = (
        find_duplicates(docs, index, history)
        .select(F.struct("doc_id", "digest"), "kept")
        .toDF("key", "stays")
    )
    return select_retained_rows(
        docs, key.cast("struct<doc_id long, digest binary>"), keep_flags
    )


def _merge_tiers(*tiers: DataFrame) -> DataFrame:
    """Return each ``digest`` with its smallest ``winner`` from the first tier that contains it."""
    columns = [f"winner_{i}" for i in range(len(tiers))]
    tiers = [
        slots.withColumnRenamed("winner", name) for slots, name in zip(tiers, columns)
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tiers)
    return combined.groupBy("digest").agg(
        F.coalesce(*map(F.min, columns)).alias("winner")
    )


def _shard_id(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards))


def _digests_to_uint64(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return ragged.from_binary(digests, np.uint64)[0].reshape(-1, _DIGEST_WORDS)


def _with_digest(docs: DataFrame) -> DataFrame:
    return (
        select_id_and_text(docs)
        .withColumn("text", normalise_whitespace("text"))
        .withColumn("digest", digest_of("text"))
    )


def _fetch_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the id, text and digest of documents matching ``ids`` (null-safe). May include false positives."""
    docs, ids = (
        df.withColumn("locator", F.xxhash64("doc_id"))
        for df in (select_id_and_text(docs), ids)
    )
    return _with_digest(prefilter_by_keys(docs, ids, ["locator"]))


def _aggregate_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")
    )


def _find_digest_collisions(
    candidate_groups: DataFrame, candidate_docs: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Return the digests whose candidate texts differ from each other or don't match their canonical document.

    Partial aggregation means each task shuffles a given text only once.
    """
    texts = candidate_docs.select(
        "digest", "text", F.lit(True).alias("copy")
    ).unionByName(canonical_docs, allowMissingColumns=True)
    variants = texts.groupBy("digest", "text").agg(
        F.bool_or("copy").alias("copy"), F.max("winner").alias("match")
    )
    digest_stats = variants.filter("copy").groupBy("digest")
    digest_stats = digest_stats.agg(
        F.count("*").alias("variants"), F.max("match").alias("match")
    )
    has_mismatch = (F.col("variants") > 1) | ~F.col("match").eqNullSafe(F.col("winner"))
    return (
        candidate_groups.join(digest_stats, "digest")
        .filter(has_mismatch)
        .select("digest")
    )


def _flag_duplicates(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    rows = rows.withColumn("same", F.struct("doc_id", *keys))
    identical_rows = rows.groupBy("same").agg(
        F.min("row").alias("first_row"), F.count("*").alias("rows")
    )
    identical_rows = stage(coalesce_for_write(identical_rows.filter(F.col("rows") > 1)))
    keep_id = F.coalesce("winner", "first_id")
    is_retained = F.col("doc_id").eqNullSafe(keep_id) & (
        F.col("row") == F.coalesce("first_row", "row")
    )
    return lookup_join(
        lookup_join(rows, identical_rows, "same"), groups, keys, "inner", keys_from=rows
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        is_retained.alias("kept"),
        "digest",
        F.col("winner").isNotNull().alias("in_history"),
    )
