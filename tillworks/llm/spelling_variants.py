"""Group rare spelling variants under a frequent word at edit distance 1.

Two such words are identical except at the edit position, which allows blocking. Each word is assigned to
one block per half, keyed on the characters outside that half, and oversized blocks are split recursively
until all are small. ``bit_slices`` then searches each block. It computes every word's neighbour count and
best neighbour directly from bitsets, so word pairs are never materialised.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import select_id_and_text
from tillworks.llm.bit_slices import find_one_edit_neighbours
from tillworks.operators.joins import lookup_join, spread, union_all
from tillworks.sizes import coalesce_for_write
from tillworks.workspace import stage

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 7, 2
MIN_FREQUENCY_RATIO = 10
BLOCK_WORDS = 1024


def extract_words(
    docs: DataFrame, *, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Null and empty texts yield no rows, long texts are not truncated, and duplicate rows are processed again.
    Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}"), 0)
    words = select_id_and_text(docs).select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def build_vocabulary(
    words: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(
        (F.length("word") >= min_length) & (F.col("n") >= min_count)
    )


def group_variants(
    words: DataFrame,
    *,
    ratio: int = MIN_FREQUENCY_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for a table of ``word`` and its count ``n``.

    ``n_near`` counts the neighbours that differ by one inserted, deleted or substituted code point. The most
    frequent neighbour (lexicographically smallest on a tie) becomes the word's ``form`` if its count ``form_n``
    is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of forms.

    Rows with a null or empty word, or without a positive count, are dropped, and the counts of duplicate
    words are summed. Words may be of any length and script. Other columns are ignored, and empty input
    produces an empty result. ``block_words`` only affects partitioning, never the result.
    """
    if ratio < 2:
        raise ValueError(f"At a ratio of {ratio}, two words could be each other's form")
    valid_words = words.select("word", F.col("n").cast("long")).filter(
        (F.col("word") != "") & (F.col("n") > 0)
    )
    words = stage(
        coalesce_for_write(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
    )

    entries = _build_block_entries(words, block_words).select(
        "block",
        "word",
        "n",
        F.substring("word", F.col("low") + 1, F.col("high") - F.col("low")).alias(
            "window"
        ),
        (F.col("high") - F.col("low")).alias("width"),
        (F.length("word") == F.col("size")).alias("is_longer"),
    )
    sorted_entries = spread(entries, "block").sortWithinPartitions(
        "block", F.desc("n"), "word"
    )
    matches = sorted_entries.mapInArrow(
        _find_near_matches, "word string, n_near long, form string, form_n long"
    )
    meets_ratio = F.col("best.form_n") >= F.try_multiply("n", F.lit(ratio))
    rank_key = F.when(
        F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form", "form_n")
    )
    word_forms = (
        words.unionByName(matches, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"),
            F.min(rank_key).alias("best"),
        )
        .withColumn("best", F.when(meets_ratio, F.col("best")))
        .select("word", "n", "n_near", "best.form", "best.form_n")
    )
    word_forms = stage(coalesce_for_write(word_forms))
    root = F.coalesce("root", "word").alias("root")
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _build_block_entries(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to blocks whose windows ``[low, high)`` cover every edit position exactly once.

    ``size`` is the length of the longer word in a pair, so each word is indexed under its length and length + 1.
    A single-character window cannot be split, but its block size is bounded by the alphabet size.
    """
    size = F.explode(F.array(F.length("word"), F.length("word") + 1))
    entries = words.withColumn("size", size).withColumns(
        {"low": F.lit(0), "high": F.col("size")}
    )
    completed = []
    midpoint = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = F.array(F.array("low", midpoint), F.array(midpoint, "high"))
    affixes = F.left("word", "low"), F.right("word", F.col("size") - F.col("high"))
    while True:
        entries = entries.select("word", "n", "size", F.explode(halves).alias("half"))
        entries = entries.withColumns(
            {"low": F.col("half")[0], "high": F.col("half")[1]}
        ).drop("half")
        entries = entries.filter("low < high").withColumn(
            "block", F.concat_ws(":", "size", "low", "high", *affixes)
        )
        block_sizes = entries.filter("high - low > 1").groupBy("block").count()
        oversized_blocks = stage(
            coalesce_for_write(
                block_sizes.filter(F.col("count") > block_words).select("block")
            )
        )
        if oversized_blocks.isEmpty():
            return union_all([*completed, entries])
        completed.append(lookup_join(entries, oversized_blocks, "block", "left_anti"))
        entries = stage(
            coalesce_for_write(
                lookup_join(entries, oversized_blocks, "block", "left_semi")
            )
        )


def _find_near_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour of each entry that has any neighbours in its block.

    The input must be sorted by block, then by descending count, then by word.
    """
    for entries, offsets in _align_batches_to_blocks(batches):
        sizes = np.diff(offsets)
        entries = entries.filter(np.repeat(sizes > 1, sizes))
        offsets = ragged.offsets_from_counts(sizes[sizes > 1])
        text = ragged.from_binary(entries["window"])[0].tobytes().decode()
        counts, best_indices = find_one_edit_neighbours(
            np.frombuffer(text.encode("utf-32-le"), "<u4"),
            ragged.offsets_from_counts(pc.utf8_length(entries["window"]).to_numpy()),
            entries["width"].to_numpy(),
            entries["is_longer"].to_numpy(zero_copy_only=False),
            offsets,
        )
        best_matches = entries.take(best_indices[counts > 0])
        columns = [
            entries["word"].filter(counts > 0),
            counts[counts > 0],
            best_matches["word"],
            best_matches["n"],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "form", "form_n"])


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no block spans two batches, yielding each batch with its block offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        block_ends = pc.run_end_encode(rows["block"]).run_ends.to_numpy()
        offsets = np.append(0, block_ends[:-1])
        pending = [rows.slice(offsets[-1])]
        yield rows.slice(0, offsets[-1]), offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return ``word, root`` for words that have a form, using pointer jumping.

    Each iteration doubles the number of hops. Counts grow geometrically along a chain, so chains are short.
    """
    roots = word_forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_roots = lookup_join(roots, roots.toDF("root", "further"), "root")
        next_roots = stage(
            coalesce_for_write(
                next_roots.select(
                    "word", F.coalesce("further", "root").alias("root"), "further"
                )
            )
        )
        roots = next_roots.drop("further")
        if next_roots.filter(F.col("further").isNotNull()).isEmpty():
            return roots
