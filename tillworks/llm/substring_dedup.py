"""Remove substrings that already occur in an earlier document, using prefix-partitioned suffix trees.

A maximal repeat cannot be extended to the left or right. In a suffix tree it is an internal node whose
suffixes are preceded by different words. Most suffixes cannot start one, so a corpus-wide n-gram pass
(``census``) first selects those whose leading n-gram is repeated and not always preceded by the same word.
Each candidate is truncated where its text stops being repeated or is covered by the next candidate. A
duplicated book therefore produces one suffix rather than one per word.

Candidates are partitioned by variable-length prefix (``suffix_trees``), and each task builds its own
subtrees. Sufficiently deep internal nodes with an earlier document below them are the spans to remove.
The trees store the actual words, so a hash collision never causes a removal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.llm import census, ragged
from tillworks.llm.batches import select_id_and_text, named, slice_batches
from tillworks.llm.census import materialize_pass
from tillworks.llm.suffix_trees import NO_DOCUMENT, Trunk, build_subtree, plan_trunk
from tillworks.llm.words import SpacedWords, find_words, build_ngrams, mix64
from tillworks.operators.joins import lookup_join
from tillworks.sizes import coalesce_for_write, target_task_count
from tillworks.workspace import materialize

MIN_WORDS = 13
GROUP_WORDS = 4_000_000
_MIN_GROUP_WORDS = 10_000

# The value stored per n-gram is the hash of the preceding word, with the lowest bit set if the n-gram is repeated.
# The hash is _NO_WORD at the start of a text, or if the n-gram is preceded by different words.
_NO_WORD, _REPEATED = np.uint64(0), np.uint64(1)

_LEAF_SCHEMA = "suffix binary, first_doc long, doc_ids array<long>, text_hashes array<long>, starts array<long>"


def remove_repeated_substrings(
    docs: DataFrame, *, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed`` for every row, with repeated substrings removed from ``text``.

    A word is removed if it is part of a run of at least ``min_words`` words that also occurs in a document with
    a smaller id. Matching always uses the original input. Whitespace after a removed word is also removed; all
    other formatting is preserved. Each task holds about ``group_words`` words of suffixes at a time.

    A null text stays null and has no words. Repeats within a document are kept. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching and left unchanged.
    Long texts are not truncated. Other columns are ignored, and empty input produces an empty result.
    """
    deduplicated = _remove_spans(select_id_and_text(docs), min_words, group_words)
    return deduplicated.select("rest.doc_id", "text", "n_words", "n_removed")


def deduplicate_substrings(
    docs: DataFrame, *, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_substrings``, preserving all rows and columns of ``docs``."""
    columns = [
        F.col("text") if name == "text" else F.col("rest")[name].alias(name)
        for name in docs.columns
    ]
    return _remove_spans(docs, min_words, group_words).select(*columns)


def find_repeated_spans(
    docs: DataFrame, *, min_words: int = MIN_WORDS, group_words: int = GROUP_WORDS
) -> DataFrame:
    """Return the spans ``remove_repeated_substrings`` removes: ``doc_id, text_hash, starts, ends`` per affected text.

    Spans are zero-based, end-exclusive word ranges and may overlap. ``text_hash`` is the ``xxhash64`` of the text.
    """
    with census.passes(docs):
        corpus = census.stage_words(docs.filter(F.col("doc_id").isNotNull()))
        extract_suffixes = partial(_extract_candidate_suffixes, min_words=min_words)
        leaves = census.map_with_ngram_stats(
            corpus, _left_context_query(min_words), extract_suffixes, _LEAF_SCHEMA
        )
        # Weight is measured in 4-byte words; each occurrence takes three longs.
        leaves = materialize_pass(
            leaves.withColumn(
                "weight", (F.length("suffix") / 4 + 6 * F.size("starts")).cast("long")
            )
        )

        total_weight = leaves.agg(F.sum("weight")).first()[0] or 0
        group_words = min(
            group_words,
            max(total_weight // target_task_count(corpus), _MIN_GROUP_WORDS),
        )
        trunk = plan_trunk(leaves, group_words // 2, min_words)
        assign_groups = partial(
            _assign_subtree_groups, trunk=trunk, groups=total_weight // group_words + 1
        )
        assigned_leaves = leaves.drop("weight").mapInArrow(
            assign_groups, f"{_LEAF_SCHEMA}, in_trunk long, group long"
        )

        def find_repeats(group: pa.Table) -> pa.Table:
            return _find_longest_repeats(group, min_words)

        spans = assigned_leaves.groupBy("group").applyInArrow(
            find_repeats, "doc_id long, text_hash long, start long, end long"
        )
        spans_by_text = spans.groupBy("doc_id", "text_hash").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        starts = F.col("spans.start").alias("starts")
        ends = F.col("spans.end").alias("ends")
        return materialize(
            coalesce_for_write(
                spans_by_text.select("doc_id", "text_hash", starts, ends)
            )
        )


def _left_context_query(min_words: int) -> census.Question:
    """Build a query that finds repeated n-grams and, if it is always the same, the word preceding each."""

    def extract_contexts(words: SpacedWords) -> tuple[np.ndarray, np.ndarray]:
        prev_hashes = np.pad(words.hashes(), (1, 0))
        ngrams = build_ngrams(prev_hashes[1:], words.offsets, min_words)
        prev_hashes[words.offsets] = _NO_WORD
        return ngrams.hashes, prev_hashes[ngrams.starts] & ~_REPEATED

    def merge_contexts(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
        offsets = np.append(run_starts, len(values))
        counts = np.diff(offsets)
        merged = values[run_starts]
        merged[
            ragged.sums(values ^ np.repeat(merged, counts) > _REPEATED, offsets) > 0
        ] = _NO_WORD
        return merged | (counts > 1)

    return census.Question(
        np.uint64, extract_contexts, merge_contexts, lambda values: values & _REPEATED
    )


def _extract_candidate_suffixes(
    rows: pa.Table, context_of: census.NgramLookup, min_words: int
) -> pa.Table:
    """Return the distinct suffixes in a block that can start a maximal repeat, with their occurrences."""
    words = SpacedWords.of(rows["words"])
    ngrams = build_ngrams(words.hashes(), words.offsets, min_words)
    offsets = words.offsets
    contexts = np.zeros(len(words.starts) + 1, np.uint64)
    contexts[ngrams.starts] = context_of(ngrams.hashes)
    is_repeated = contexts > 0
    follows_repeat = np.roll(is_repeated, 1)
    is_start = is_repeated & ((contexts == _NO_WORD | _REPEATED) | ~follows_repeat)
    starts = np.flatnonzero(is_start)
    stops = np.flatnonzero(follows_repeat & (is_start | ~is_repeated))
    lengths = stops - starts + min_words - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    occurrences = pa.table(
        {
            "suffix": words.joined(
                ragged.concat_ranges(starts, lengths),
                ragged.offsets_from_counts(lengths),
            ),
            "doc_id": rows["doc_id"].take(row_indices),
            "text_hash": rows["text_hash"].take(row_indices),
            "start": starts - offsets[row_indices],
        }
    )
    aggregations = [
        ("doc_id", "min"),
        ("doc_id", "list"),
        ("text_hash", "list"),
        ("start", "list"),
    ]
    leaves = occurrences.group_by("suffix", use_threads=False).aggregate(aggregations)
    return leaves.rename_columns(
        ["suffix", "first_doc", "doc_ids", "text_hashes", "starts"]
    )


def _assign_subtree_groups(
    batches: Iterable[pa.RecordBatch], trunk: Trunk, groups: int
) -> Iterator[pa.RecordBatch]:
    """Add each leaf's ``in_trunk`` (the trunk depth it shares with an earlier document) and subtree ``group``."""
    trunk_first_docs = np.append(trunk.first_docs, NO_DOCUMENT)
    for batch in slice_batches(batches, "suffix"):
        hashes, nodes, offsets = trunk.descend(batch["suffix"])
        first_docs = batch["first_doc"].to_numpy()
        counts = np.diff(offsets)
        shared_depths = ragged.sums(
            trunk_first_docs[nodes] < np.repeat(first_docs, counts), offsets
        )
        depths = ragged.sums(nodes >= 0, offsets)
        # Suffixes that end inside the trunk are too common to belong to a subtree, so distribute them evenly by document.
        subtree_keys = np.where(
            depths < counts,
            hashes[offsets[:-1] + np.minimum(depths, counts - 1)],
            first_docs,
        )
        group_ids = (mix64(subtree_keys) % np.uint64(groups)).view(np.int64)
        yield batch.append_column("in_trunk", pa.array(shared_depths)).append_column(
            "group", pa.array(group_ids)
        )


def _find_longest_repeats(leaves: pa.Table, min_words: int) -> pa.Table:
    """Return the longest match in an earlier document for each occurrence in a group of subtrees.

    Matches shorter than ``min_words`` are dropped.
    """
    leaves = leaves.sort_by("suffix")
    tree = build_subtree(leaves["suffix"], leaves["first_doc"].to_numpy())
    shared_depths = np.maximum(
        tree.earlier_repeats()[: len(leaves)], leaves["in_trunk"].to_numpy()
    )
    doc_ids, offsets = ragged.from_lists(leaves["doc_ids"])
    text_hashes = ragged.from_lists(leaves["text_hashes"])[0]
    starts = ragged.from_lists(leaves["starts"])[0]
    leaf_indices = ragged.parent_indices(offsets)
    lengths = np.where(
        doc_ids > tree.first_docs[leaf_indices],
        tree.depths[leaf_indices],
        shared_depths[leaf_indices],
    )
    spans = pa.table(
        {
            "doc_id": doc_ids,
            "text_hash": text_hashes,
            "start": starts,
            "end": starts + lengths,
        }
    )
    return spans.filter(lengths >= min_words)


def _remove_spans(docs: DataFrame, min_words: int, group_words: int) -> DataFrame:
    """Remove repeated spans and return ``rest, text, n_words, n_removed``; ``rest`` is a struct of the other columns."""
    text = F.col("text").cast("string")
    other_columns = F.struct(*[named(name) for name in docs.columns if name != "text"])
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text,
        other_columns.alias("rest"),
    )
    spans = find_repeated_spans(docs, min_words=min_words, group_words=group_words)
    rows_with_spans = lookup_join(rows, spans, ["doc_id", "text_hash"]).select(
        "rest", "text", "starts", "ends"
    )
    schema = StructType(
        [
            rows.schema["rest"],
            *StructType.fromDDL("text string, n_words long, n_removed long"),
        ]
    )
    return coalesce_for_write(rows_with_spans, like=docs).mapInArrow(
        _remove_spans_in_batches, schema
    )


def _remove_spans_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = find_words(batch["text"])
        (starts, offsets), (ends, _) = ragged.from_lists(
            batch["starts"]
        ), ragged.from_lists(batch["ends"])
        first_word = words.offsets[ragged.parent_indices(offsets)]
        starts, ends = ragged.merge_spans(first_word + starts, first_word + ends)
        offsets = np.searchsorted(starts, words.offsets)

        text_end = words.text_bounds[ragged.parent_indices(offsets) + 1]
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(np.append(words.starts, len(words.data))[ends], text_end)
        segment_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(words.data),
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        texts = ragged.to_binary(
            retained_bytes,
            words.text_bounds
            - ragged.offsets_from_counts(byte_ends - byte_starts)[offsets],
        )
        texts = pc.if_else(batch["text"].is_valid(), texts.view(pa.string()), None)
        counts = [np.diff(words.offsets), ragged.sums(ends - starts, offsets)]
        yield pa.record_batch(
            [batch["rest"], texts, *counts], ["rest", "text", "n_words", "n_removed"]
        )
