"""A distributed suffix tree: a small trunk shared by all tasks, and subtrees that each fit in memory.

Following Mansour et al., "ERA" (VLDB 2011), a prefix is extended one word at a time while too many
suffixes start with it. Prefixes over the weight limit form the trunk, and a suffix's first prefix beyond
the trunk is its subtree's partition key. Suffixes are texts normalised by ``words.normalise_whitespace``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import slice_batches
from tillworks.llm.words import SpacedWords, hash_spans, salt_hashes

NO_DOCUMENT = np.iinfo(np.int64).max
_SAMPLES_PER_SUBTREE = 32
# Initial depth for computing prefix weights, and its growth factor while the deepest prefixes still exceed the limit.
_FIRST_REACH, _DEEPENING = 4, 8
_PREFIX_COLUMNS = ["hash", "parent", "word", "depth"]


class Trunk(NamedTuple):
    """The ``prefixes`` over the weight limit (see ``compute_prefixes``), their minimum document ids and maximum depth."""

    prefixes: pa.Table
    first_docs: np.ndarray
    depth: int

    def descend(self, suffixes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashes, trunk node indices (or -1) and offsets for each suffix's prefixes, up to ``depth + 1`` words.

        Nodes are looked up by hash, but only match if every word on the path from the root matches the suffix.
        """
        prefixes, offsets = compute_prefixes(suffixes, self.depth + 1)
        nodes = pc.index_in(prefixes["hash"], ragged.whole(self.prefixes["hash"]))
        candidates = self.prefixes.take(nodes)
        is_match = pc.and_(
            pc.equal(prefixes["parent"], candidates["parent"]),
            pc.equal(prefixes["word"], candidates["word"]),
        )
        cumulative_misses = ragged.offsets_from_counts(
            ~is_match.fill_null(False).to_numpy()
        )
        on_trunk = cumulative_misses[1:] == np.repeat(
            cumulative_misses[offsets[:-1]], np.diff(offsets)
        )
        return (
            prefixes["hash"].to_numpy(),
            np.where(on_trunk, nodes.fill_null(-1).to_numpy(), -1),
            offsets,
        )


def compute_prefixes(suffixes: pa.Array, max_depth: int) -> tuple[pa.Table, np.ndarray]:
    """Return each suffix's prefixes of 1 to ``max_depth`` words, and the per-suffix offsets.

    Each row holds the prefix's ``hash``, its ``parent`` hash, its last ``word`` and its ``depth``.
    """
    words = SpacedWords.of(suffixes)
    counts = np.minimum(np.diff(words.offsets), max_depth)
    word_indices = ragged.concat_ranges(words.offsets[:-1], counts)
    depths = ragged.concat_ranges(1, counts)
    word_hashes = salt_hashes(
        hash_spans(words.data, words.starts[word_indices], words.ends[word_indices]),
        depths,
    ).view(np.int64)
    cumulative_hashes = ragged.offsets_from_counts(word_hashes)
    offsets = ragged.offsets_from_counts(counts)
    hashes = cumulative_hashes[1:] - np.repeat(cumulative_hashes[offsets[:-1]], counts)
    return (
        pa.table(
            [hashes, hashes - word_hashes, words.as_array().take(word_indices), depths],
            _PREFIX_COLUMNS,
        ),
        offsets,
    )


def plan_trunk(leaves: DataFrame, max_weight: int, min_depth: int) -> Trunk:
    """Build the trunk from prefixes whose ``leaves`` (``suffix, first_doc, weight``) exceed ``max_weight`` in total.

    Weights are estimated from a sample, which only affects partitioning. Each trunk level has at most
    total weight / ``max_weight`` nodes, roughly the number of tasks. Minimum document ids are computed
    over all leaves, but only if some node reaches ``min_depth`` and is therefore a repeat itself.
    """
    interval = max(max_weight // _SAMPLES_PER_SUBTREE, 1)
    sample = leaves.filter(
        F.pmod(F.xxhash64("suffix", "first_doc"), F.lit(interval)) < F.col("weight")
    )
    sample = sample.select(
        "suffix", F.greatest("weight", F.lit(interval)).alias("weight")
    )
    prefixes, _ = compute_prefixes(pa.array([], pa.binary()), 0)
    trunk = Trunk(prefixes, np.empty(0, np.int64), 0)
    depth = 0
    while trunk.depth == depth:
        depth = max(depth * _DEEPENING, _FIRST_REACH)
        weights = (
            _descendant_prefix_weights(trunk, sample, depth)
            .groupBy(*_PREFIX_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
        )
        oversized = (
            weights.filter(F.col("weight") > max_weight).drop("weight").toArrow()
        )
        prefixes = pa.concat_tables(
            [prefixes, oversized.cast(prefixes.schema)]
        ).combine_chunks()
        trunk = Trunk(
            prefixes,
            np.full(len(prefixes), NO_DOCUMENT),
            pc.max(oversized["depth"]).as_py() or trunk.depth,
        )
    return trunk if trunk.depth < min_depth else _with_first_docs(trunk, leaves)


def _descendant_prefix_weights(
    trunk: Trunk, leaves: DataFrame, max_depth: int
) -> DataFrame:
    """Return partial weight sums for prefixes that extend the trunk's deepest nodes, up to ``max_depth`` words."""

    def aggregate_weights(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "suffix"):
            _, nodes, offsets = trunk.descend(batch["suffix"])
            batch = batch.filter(ragged.sums(nodes >= 0, offsets) == trunk.depth)
            prefixes, offsets = compute_prefixes(batch["suffix"], max_depth)
            weighted_prefixes = prefixes.append_column(
                "weight", batch["weight"].take(ragged.parent_indices(offsets))
            )
            descendants = weighted_prefixes.filter(pc.field("depth") > trunk.depth)
            partial_sums = descendants.group_by(
                _PREFIX_COLUMNS, use_threads=False
            ).aggregate([("weight", "sum")])
            yield from partial_sums.rename_columns(
                descendants.column_names
            ).to_batches()

    return leaves.mapInArrow(
        aggregate_weights,
        "hash long, parent long, word binary, depth long, weight long",
    )


def _with_first_docs(trunk: Trunk, leaves: DataFrame) -> Trunk:
    def find_first_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_docs = trunk.first_docs.copy()
        for batch in slice_batches(batches, "suffix"):
            _, nodes, offsets = trunk.descend(batch["suffix"])
            doc_ids = np.repeat(batch["first_doc"].to_numpy(), np.diff(offsets))
            np.minimum.at(first_docs, nodes[nodes >= 0], doc_ids[nodes >= 0])
        visited_nodes = np.flatnonzero(first_docs < NO_DOCUMENT)
        yield pa.record_batch(
            [visited_nodes, first_docs[visited_nodes]], ["node", "first_doc"]
        )

    partition_mins = leaves.select("suffix", "first_doc").mapInArrow(
        find_first_docs, "node long, first_doc long"
    )
    global_mins = (
        partition_mins.groupBy("node")
        .agg(F.min("first_doc").alias("first_doc"))
        .toArrow()
    )
    first_docs = trunk.first_docs.copy()
    first_docs[global_mins["node"].to_numpy()] = global_mins["first_doc"].to_numpy()
    return trunk._replace(first_docs=first_docs)


class Subtree(NamedTuple):
    """A compact trie stored as parallel arrays indexed by node. Leaves come first, in input order, then the root."""

    parents: np.ndarray
    depths: np.ndarray
    first_docs: np.ndarray

    def earlier_repeats(self) -> np.ndarray:
        """Return the depth of each node's deepest ancestor that contains an earlier document, or 0 if there is none.

        That ancestor is the longest repeat that the node's first document shares with an earlier one.
        """
        parent_has_earlier_doc = self.first_docs[self.parents] < self.first_docs
        ancestors = np.where(
            parent_has_earlier_doc, np.arange(len(parent_has_earlier_doc)), self.parents
        )
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return self.depths[self.parents[ancestors]]


def build_subtree(suffixes: pa.Array, first_docs: np.ndarray) -> Subtree:
    """Build the tree of sorted ``suffixes`` in a single pass over their longest common prefix (LCP) array."""
    words = SpacedWords.of(suffixes)
    symbols = words.ids()
    offsets = words.offsets
    root = len(first_docs)
    parents = [root] * (root + 1)
    depths = [*np.diff(offsets).tolist(), 0]
    min_doc_ids = [*first_docs.tolist(), NO_DOCUMENT]
    stack = [root]

    def attach(child: int, parent: int) -> int:
        parents[child] = parent
        min_doc_ids[parent] = min(min_doc_ids[parent], min_doc_ids[child])
        return parent

    for node, lcp in enumerate([*_common_prefix_lengths(symbols, offsets).tolist(), 0]):
        while depths[stack[-1]] > lcp:
            node = attach(node, stack.pop())
        if depths[stack[-1]] < lcp:
            stack.append(len(parents))
            parents.append(root)
            depths.append(lcp)
            min_doc_ids.append(NO_DOCUMENT)
        attach(node, stack[-1])
    return Subtree(np.array(parents), np.array(depths), np.array(min_doc_ids))


def _common_prefix_lengths(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length for each pair of adjacent symbol lists."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    differs = (
        symbols[ragged.concat_ranges(offsets[:-2], min_lengths)]
        != symbols[ragged.concat_ranges(offsets[1:-1], min_lengths)]
    )
    starts = ragged.offsets_from_counts(min_lengths)[:-1]
    mismatches = np.flatnonzero(np.append(differs, True))
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts, min_lengths
    )
