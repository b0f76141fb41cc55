"""Find near-duplicate pairs and groups with an exact Jaccard similarity self-join on word shingles.

Shingle frequencies are computed over the whole corpus, each distinct set is indexed by the token
combinations of its prefix (``prefix_signatures``), and sets that share a signature are verified in full.
Hashes are only used to generate and prune candidates. Sizes and overlaps are computed from the actual words.

Identical sets are indexed once, so large groups of exact duplicates are never expanded into pairs. To find
groups, the sets sharing a signature are first compared with a single pivot, and later only with sets in
other components. ``similar_pairs`` instead lists every matching pair of distinct sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import census, ragged, shingles
from tillworks.llm.census import materialize_pass
from tillworks.llm.components import connected_components, relabel
from tillworks.llm.prefix_signatures import min_overlap, signatures
from tillworks.llm.shingles import BITMAP_WORDS, ShingleSets
from tillworks.llm.survivors import select_retained_rows
from tillworks.llm.words import SpacedWords
from tillworks.operators.groups import deduplicate_by_key
from tillworks.operators.joins import lookup_join, spread, union_all
from tillworks.sizes import coalesce_for_write, target_task_count
from tillworks.workspace import materialize

CLASS_LIMITS = (32, 1024)
TILE_SHINGLES = 1_000_000
# Pivot rounds stop once at most this many comparisons remain per index entry.
_MAX_CANDIDATES_PER_ENTRY = 2

_PROFILE_SCHEMA = (
    "row long, doc_id long, text_hash long, n_shingles long, digest binary,"
    "words binary, bitmap array<long>, signatures array<long>, overlaps array<int>"
)
_LINK_SCHEMA = "a long, b long, n_shared long, similarity double"


class SimilarityJoinResult(NamedTuple):
    """Similarity join output. Documents with identical sets form an equivalence class, identified by ``set_id``.

    ``members`` has ``doc_id, n_shingles, set_id, n_links`` for every input row; ``n_links`` counts the other
    rows it matches, including those in its own class. ``pairs`` has one row per matching pair of classes:
    ``set_a, set_b``, their minimum ids ``doc_a, doc_b``, the shared shingle count ``n_shared`` and ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents match if their sets of ``width``-word shingles, after ASCII lowercasing, are at least
    ``percent`` similar. Shingles whose document frequency exceeds the first of ``class_limits`` are indexed
    in pairs, and above the second in triples; this affects performance but not the result.

    A text under ``width`` words is one shingle. Null or blank texts have no shingles and match nothing.
    Duplicate rows match each other. Rows with a null id are matched but never supply the component id,
    which is null if the component has no ids at all. Texts are never truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    groups = _assign_components(docs, width, percent, class_limits)
    return groups.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    Rows with the same id and text are deduplicated; other ties on id are broken by text hash.
    """
    groups = _assign_components(docs, width, percent, class_limits)
    sort_key = _doc_sort_key(F.col("doc_id"), F.col("text_hash"))
    keep_flags = groups.select(
        sort_key.alias("key"), (sort_key == F.col("first")).alias("stays")
    )
    return select_retained_rows(
        docs,
        _doc_sort_key(
            F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string"))
        ),
        keep_flags,
    )


def similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> SimilarityJoinResult:
    """Return all matching pairs underlying ``near_duplicate_groups``, with their similarity.

    Cost scales with the output, which is quadratic in the size of a group of similar but non-identical texts.
    Use ``near_duplicate_groups`` if only the groups are needed; edge cases are handled the same way. A text
    without words has a null ``set_id``, and a class with only null ids has a null ``doc_a`` or ``doc_b``.
    """
    with census.passes(docs):
        singletons, indexed, sets = _build_index(docs, width, percent, class_limits)
        entries = materialize_pass(
            _with_pivots(_build_index_entries(sets), percent, connected=False).drop(
                "other", "members"
            )
        )
        joined = _join_candidates(entries, F.lit(True), sets, percent)
        candidates = _candidates(
            joined.filter(F.col("set_id") < F.col("other.set_id")), percent
        )
        edges = materialize_pass(
            _verified(candidates, sets, width, percent)
        ).withColumnsRenamed({"a": "set_a", "b": "set_b"})

        classes = materialize_pass(
            indexed.groupBy("set_id").agg(
                F.min("doc_id").alias("doc"), F.count("*").alias("rows")
            )
        )
        for side in "ab":
            edges = materialize_pass(
                lookup_join(
                    edges,
                    classes.toDF(f"set_{side}", f"doc_{side}", f"rows_{side}"),
                    f"set_{side}",
                )
            )
        intra_class_counts = classes.select("set_id", F.col("rows") - 1)
        partial_counts = [
            intra_class_counts,
            edges.select("set_a", "rows_b"),
            edges.select("set_b", "rows_a"),
        ]
        counts = union_all(df.toDF("set_id", "rows") for df in partial_counts).groupBy(
            "set_id"
        )
        rows = union_all(
            df.select("doc_id", "n_shingles", "set_id") for df in (indexed, singletons)
        )
        members = lookup_join(
            rows, counts.agg(F.sum("rows").alias("n_links")), "set_id"
        ).fillna({"n_links": 0})
        return SimilarityJoinResult(
            materialize(coalesce_for_write(members.select(*rows.columns, "n_links"))),
            materialize(
                edges.select(
                    "set_a", "set_b", "doc_a", "doc_b", "n_shared", "similarity"
                )
            ),
        )


def _doc_sort_key(doc_id: Column, text_hash: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def _build_index(
    docs: DataFrame, width: int, percent: int, class_limits: Sequence[int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return unmatchable rows, matchable rows and the distinct sets of the latter, all keyed by ``set_id``."""
    if not 50 <= percent <= 100:
        raise ValueError(
            f"Prefixes filter well from 50 to 100 percent similarity, not at {percent}"
        )
    corpus = census.stage_words(docs, fold_case=True)
    profile_batch = partial(
        _build_profiles, width=width, percent=percent, class_limits=class_limits
    )
    profiles = materialize_pass(
        census.map_with_ngram_stats(
            corpus, _doc_frequency_query(width), profile_batch, _PROFILE_SCHEMA
        )
    )
    profiles = profiles.withColumn(
        "own", _doc_sort_key(F.col("doc_id"), F.col("text_hash"))
    )
    can_match = F.size("overlaps") > 0
    doc_cols = ["doc_id", "text_hash", "n_shingles", "own"]
    sets = deduplicate_by_key(
        profiles.filter(can_match).drop("doc_id", "text_hash", "own"), "digest"
    )
    sets = materialize_pass(sets.withColumnRenamed("row", "set_id"))
    indexed = lookup_join(
        profiles.filter(can_match).select(*doc_cols, "digest"),
        sets.select("digest", "set_id"),
        "digest",
    )
    singletons = profiles.filter(~can_match).select(
        *doc_cols, F.when(F.col("n_shingles") > 0, F.col("row")).alias("set_id")
    )
    return singletons, materialize_pass(indexed.drop("digest")), sets


def _assign_components(
    docs: DataFrame, width: int, percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Return each row's ``doc_id, text_hash, n_shingles`` and ``first``, the minimum sort key in its component."""
    with census.passes(docs):
        singletons, indexed, distinct_sets = _build_index(
            docs, width, percent, class_limits
        )
        labels = _find_components(distinct_sets, width, percent)

        sets = (
            indexed.groupBy("set_id")
            .agg(F.min("own").alias("own"))
            .withColumn("label", F.col("set_id"))
        )
        sets = materialize_pass(relabel(sets, "label", labels))
        representatives = lookup_join(
            sets, sets.groupBy("label").agg(F.min("own").alias("first")), "label"
        )
        assigned = lookup_join(
            indexed, representatives.select("set_id", "first"), "set_id"
        )
        rows = assigned.unionByName(singletons.withColumn("first", F.col("own")))
        return materialize(
            coalesce_for_write(
                rows.select("doc_id", "text_hash", "n_shingles", "first")
            )
        )


def _doc_frequency_query(width: int) -> census.Question:
    """Build a query for the document frequency of each shingle that occurs in more than one document."""

    def emit_counts(words: SpacedWords) -> tuple[np.ndarray, np.ndarray]:
        hashes = shingles.distinct_shingle_hashes(words, width)
        return hashes, np.ones(len(hashes), np.uint32)

    def sum_counts(counts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
        return np.minimum(
            ragged.sums(counts, np.append(run_starts, len(counts))), 2**32 - 1
        ).astype(np.uint32)

    return census.Question(
        np.uint32, emit_counts, sum_counts, lambda counts: counts > 1
    )


def _build_profiles(
    rows: pa.Table,
    frequency_of: census.NgramLookup,
    width: int,
    percent: int,
    class_limits: Sequence[int],
) -> pa.Table:
    """Profile each row's set. Only rows with a prefix shingle found in another document get signatures and keep their words."""
    sets = ShingleSets(SpacedWords.of(rows["words"]), width)
    hashes, offsets = sets.hashes(), sets.offsets
    frequencies = frequency_of(hashes)
    sizes = np.diff(offsets)
    can_match = (sizes > 0) & (
        ragged.sums(frequencies > 0, offsets) >= min_overlap(sizes, percent)
    )
    row_profiles = [np.empty((4, 0), np.int64)]
    signature_counts = np.zeros(len(rows), np.int64)
    for row in np.flatnonzero(can_match):
        indices = offsets[row] + np.argsort(hashes[offsets[row] : offsets[row + 1]])
        keys, overlaps = signatures(
            hashes[indices], frequencies[indices], percent, class_limits
        )
        row_profiles.append((indices, shingles.bitmap(hashes[indices]), keys, overlaps))
        signature_counts[row] = len(keys)
    sorted_indices, bitmaps, keys, overlaps = map(np.concatenate, zip(*row_profiles))
    return pa.table(
        {
            **{name: rows[name] for name in ("row", "doc_id", "text_hash")},
            "n_shingles": sizes,
            "digest": pa.array(
                sets.digests(
                    sorted_indices, ragged.offsets_from_counts(sizes * can_match)
                ),
                mask=~can_match,
            ),
            "words": pc.if_else(can_match, rows["words"], None),
            "bitmap": ragged.to_lists(
                bitmaps, ragged.offsets_from_counts(BITMAP_WORDS * can_match)
            ),
            "signatures": ragged.to_lists(
                keys, ragged.offsets_from_counts(signature_counts)
            ),
            "overlaps": ragged.to_lists(
                overlaps, ragged.offsets_from_counts(signature_counts)
            ),
        }
    )


def _build_index_entries(sets: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per set and signature. Each set starts in its own component."""
    return sets.select(
        "set_id",
        F.col("n_shingles").alias("size"),
        F.col("set_id").alias("label"),
        F.inline(F.arrays_zip("signatures", "overlaps")).alias("signature", "overlap"),
    )


def _find_components(sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Return component labels (``node, label``) for the sets that match at least one other set."""
    entries = _build_index_entries(sets)
    edges = []
    prev_pending = math.inf
    while True:
        entries = materialize_pass(
            _with_pivots(entries, percent, connected=bool(edges))
        )
        is_unconnected = F.col("label") != F.col("other.label")
        n_entries, n_pending = entries.agg(
            F.count("*"), F.sum(F.when(is_unconnected, F.col("members")))
        ).first()
        # In the final round, sets outside the pivot's component are compared with all sets sharing their signature.
        is_final_round = (
            bool(edges)
            and not _MAX_CANDIDATES_PER_ENTRY * n_entries
            < (n_pending or 0)
            <= prev_pending / 2
        )
        pairs = (
            _join_candidates(entries, is_unconnected, sets, percent)
            if is_final_round
            else entries
        )
        edges.append(
            materialize_pass(
                _verified(_candidates(pairs, percent), sets, width, percent)
            )
        )
        labels = connected_components(union_all(edges))
        if is_final_round:
            return labels
        remaining = entries.filter(F.col("set_id") != F.col("other.set_id")).filter(
            F.col("members") > 2
        )
        entries = relabel(
            remaining.drop("other", "members").withColumn("label", F.col("set_id")),
            "label",
            labels,
        )
        prev_pending = n_pending or 0


def _entry_struct() -> Column:
    return F.struct("set_id", "size", "overlap", "label")


def _join_candidates(
    entries: DataFrame, is_probe: Column, sets: DataFrame, percent: int
) -> DataFrame:
    """Join entries to probe entries (as ``other``) on signature, pruning pairs whose bitmaps differ too much.

    Templated pages share most signatures without being similar, so their pairs are filtered within the join.
    """
    probe_signatures = materialize_pass(
        entries.filter(is_probe).select("signature").distinct()
    )
    entries = lookup_join(entries, probe_signatures, "signature", "left_semi")
    bitmap_cols = [f"bits_{i}" for i in range(BITMAP_WORDS)]
    bitmaps = materialize_pass(
        sets.select(
            "set_id",
            *[F.col("bitmap")[i].alias(name) for i, name in enumerate(bitmap_cols)],
        )
    )
    with_bitmaps = entries.join(bitmaps, "set_id")
    other_bitmap_cols = [F.col(name).alias(f"other_{name}") for name in bitmap_cols]
    probes = materialize_pass(
        with_bitmaps.filter(is_probe).select(
            "signature", _entry_struct().alias("other"), *other_bitmap_cols
        )
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in bitmap_cols
    )
    sizes = F.col("size"), F.col("other.size")
    joined = lookup_join(
        spread(with_bitmaps.drop("other"), "set_id"),
        probes,
        "signature",
        "inner",
        keys_from=entries,
    )
    return joined.filter(
        _meets_threshold(
            F.shiftright(sum(sizes) - hamming_distance, 1), *sizes, percent
        )
    )


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return overlap.cast("long") * (100 + percent) >= (size + other_size) * percent


def _with_pivots(entries: DataFrame, percent: int, connected: bool) -> DataFrame:
    """Return the index entries that could still merge two components, with their signature's pivot as ``other``.

    The pivot is the set in the signature's largest component with the most slack against the threshold.
    """
    slack = F.col("overlap").cast("long") * (100 + percent) - F.col("size") * percent
    if connected:
        components = entries.groupBy("signature", "label").agg(
            F.count("*").alias("members"),
            F.min("size").alias("size"),
            F.max(F.struct(slack, _entry_struct())).alias("best"),
        )
    else:
        components = entries.select(
            "signature",
            F.lit(1).alias("members"),
            "size",
            F.struct(slack, _entry_struct()).alias("best"),
        )
    pivots = components.groupBy("signature").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("members"),
        F.min("size").alias("smallest"),
        F.max(F.struct("members", "best"))["best"]["col2"].alias("other"),
    )
    joined = lookup_join(
        entries, pivots.filter(F.col("components") > 1), "signature", "inner"
    )
    can_match = _meets_threshold(
        F.col("overlap"), F.col("size"), F.col("smallest"), percent
    )
    return joined.filter(can_match).drop("components", "smallest")


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs ``a, b`` from different components that pass the size and positional filters."""
    can_match = _meets_threshold(
        F.least("overlap", "other.overlap"), F.col("size"), F.col("other.size"), percent
    )
    return (
        pairs.filter((F.col("label") != F.col("other.label")) & can_match)
        .select(
            F.least("set_id", "other.set_id").alias("a"),
            F.greatest("set_id", "other.set_id").alias("b"),
            (F.col("size") + F.col("other.size")).alias("shingles"),
        )
        .distinct()
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact ``n_shared`` and ``similarity``.

    Pairs are hash-partitioned into a square grid of tiles with bounded work. A set is shuffled once per tile
    that needs it rather than once per pair, and a set with many candidates is spread over a whole row of tiles.
    """
    candidates = materialize_pass(candidates)
    total_shingles = candidates.agg(F.sum("shingles")).first()[0] or 0
    grid_size = (
        math.isqrt(max(total_shingles // TILE_SHINGLES, target_task_count(sets))) + 1
    )
    tile_row, tile_col = (F.pmod(F.xxhash64(side), F.lit(grid_size)) for side in "ab")
    pairs = candidates.select("a", "b", (tile_row * grid_size + tile_col).alias("tile"))
    tile_sets = pairs.select(
        F.col("tile").alias("place"), F.explode(F.array("a", "b")).alias("set_id")
    ).distinct()
    tile_sets = tile_sets.join(sets.select("set_id", "words"), "set_id")

    def verify_tile(tile: pa.Table, members: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(SpacedWords.of(members["words"]), width)
        a, b = (pc.index_in(tile[side], members["set_id"]).to_numpy() for side in "ab")
        n_shared = shingle_sets.shared(a, b)
        sizes = np.diff(shingle_sets.offsets)
        union_size = sizes[a] + sizes[b] - n_shared
        scored = pa.table(
            {
                "a": tile["a"],
                "b": tile["b"],
                "n_shared": n_shared,
                "similarity": n_shared / union_size,
            }
        )
        return scored.filter(100 * n_shared >= percent * union_size)

    return (
        pairs.groupBy("tile")
        .cogroup(tile_sets.groupBy("place"))
        .applyInArrow(verify_tile, _LINK_SCHEMA)
    )
