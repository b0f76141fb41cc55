"""Tests for sequence packing: tokenizer consistency, plan validity and search quality versus best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_records
from tillworks.llm import jobs, packing
from tillworks.llm.genetic import Island, min_bins_lower_bound


def assert_valid_plan(plan, rows, tokenizer, capacity=2048):
    """Assert that ``plan`` contains exactly the tokens of ``rows`` and return the fraction of capacity used."""
    expected = []
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(tokenizer, [text for _, text in rows])
    ):
        token_ids = np.array([*token_ids, 0], "<u4")
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert_rows_equal([row[:5] for row in plan], expected)
    sequence_lengths = Counter()
    for row in sorted(plan, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths.total() / capacity / len(sequence_lengths)


def test_packs_each_token_once_across_shards_with_edge_cases(spark, byte_tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        (9, " a" * 127),
        (10, " a" * 128),
        *[(n, generate_text(n, n % 70)) for n in range(100, 500)],
    ]
    docs = with_colliding_columns(documents(spark, rows))
    plan = packing.plan_sequences(
        docs,
        byte_tokenizer,
        end_id=0,
        capacity=128,
        search=packing.SearchConfig(shard_pieces=300),
    )
    pieces = plan.collect()
    assert assert_valid_plan(pieces, rows, byte_tokenizer, 128) > 0.97

    sequences = packing.build_sequences(
        docs, plan, byte_tokenizer, end_id=0, capacity=128
    ).collect()
    token_ids = {row.sequence_id: np.array(row.ids, "<u4") for row in sequences}
    assert all(
        sum(row.lengths) == len(row.ids) and len(row.doc_ids) == len(row.lengths)
        for row in sequences
    )
    assert all(
        zlib.crc32(token_ids[p.sequence_id][p.offset : p.offset + p.length])
        == p.ids_crc32
        for p in pieces
    )


def test_job_achieves_high_packing_efficiency(spark, sample_dir, byte_tokenizer):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    assert (
        assert_valid_plan(
            jobs.packed_sequences(spark, sample_dir).collect(), rows, byte_tokenizer
        )
        > 0.98
    )


def _make_triplet_sizes(n_bins):
    """Generate size triplets that exactly fill bins of capacity 1,000, a hard case for greedy heuristics."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_genetic_search_outperforms_best_fit_decreasing():
    island = Island(_make_triplet_sizes(40), 1000, np.random.default_rng(1))
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 200)[0]
    assert np.bincount(best, island.sizes).max() <= 1000
    assert island.cost(best)[0] <= 42 < island.cost(initial_population[0])[0] - 2


def test_best_packing_migrates_to_next_island():
    lengths, counts = np.unique(_make_triplet_sizes(20), return_counts=True)
    table = pa.table(
        {
            "shard": [0] * len(counts),
            "island": [2] * len(counts),
            "length": lengths,
            "count": counts,
        }
    )
    *population, migrant = packing._run_epoch(
        table, 0, 1000, packing.SearchConfig(islands=3)
    ).to_pylist()
    assert {row["island"] for row in population} == {2} and migrant == {
        **population[0],
        "island": 0,
    }


def test_lower_bound_never_exceeds_optimum():
    rng = np.random.default_rng(3)
    for sizes in rng.integers(1, 12, (60, 5)):
        packings = product(*map(range, range(1, 6)))
        optimum = min(
            len(set(bins)) for bins in packings if np.bincount(bins, sizes).max() <= 11
        )
        assert -(-sizes.sum() // 11) <= min_bins_lower_bound(sizes, 11) <= optimum


def test_sequence_count_matches_exhaustive_search(spark, byte_tokenizer):
    # Best-fit decreasing needs four sequences for these lengths.
    lengths = [10, 9, 8, 7, 6, 6, 5, 5, 4]
    rows = [(doc_id, " the" * (length - 1)) for doc_id, length in enumerate(lengths)]
    optimum = min(
        len(set(bins))
        for bins in product(range(3), repeat=9)
        if np.bincount(bins, lengths).max() <= 20
    )
    plan = packing.plan_sequences(
        documents(spark, rows), byte_tokenizer, end_id=0, capacity=20
    ).collect()
    assert_valid_plan(plan, rows, byte_tokenizer, capacity=20)
    assert len({piece.sequence_id for piece in plan}) == optimum


def test_empty_input(spark, byte_tokenizer):
    assert (
        packing.plan_sequences(documents(spark, []), byte_tokenizer, end_id=0).collect()
        == []
    )
