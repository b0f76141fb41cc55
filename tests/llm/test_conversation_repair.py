"""Tests for conversation repair against a reference search over edits. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm import plain_repair
from tests.support import assert_rows_equal
from tillworks.llm import turn_grammar, viterbi
from tillworks.llm.conversation_repair import (
    repair_conversations,
    get_repaired_turns,
    build_repair_report,
)
from tillworks.llm.turn_grammar import END, EditCosts
from tillworks.sources.inputs import create_parameter_table

TRELLIS = turn_grammar.build_trellis(EditCosts())
USER, ASSISTANT = 2, 3


def _create_turns_df(spark, rows):
    schema = StructType.fromDDL("conv_id long, turn long, role string, text string")
    return create_parameter_table(spark, rows, schema).repartition(3)


def _expected_reports(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return [
        (conv_id, *plain_repair.build_report(turns))
        for conv_id, turns in conversations.items()
    ]


def test_short_conversations_get_min_cost_repair_with_audit_tie_break(spark):
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["Turn {}.", "Turn {}"]),
        ("user", " "),
    ]
    patterns = [
        pattern
        for length in (1, 2, 3, 4)
        for pattern in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, text) in enumerate(pattern)
    ]
    assert_rows_equal(
        build_repair_report(repair_conversations(_create_turns_df(spark, rows))),
        _expected_reports(rows),
    )


def test_chunks_respect_byte_limit_with_long_turns(strained):
    rng, max_bytes = random.Random(6), 5000
    sizes = [3, 3, 40, 600, 1200]
    roles = ["user", "assistant", "system"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "é" * rng.choice(sizes) + rng.choice([".", "!", "", str(turn)]),
        )
        for conv_id, length in enumerate([2, 30, 120])
        for turn in range(length)
    ] + [(3, 0, "user", "x" * 4 * max_bytes), (3, 1, "assistant", "Yes.")]
    chunks = repair_conversations(
        _create_turns_df(strained, rows), chunk_bytes=max_bytes
    )
    assert_rows_equal(build_repair_report(chunks), _expected_reports(rows))
    for chunk in chunks.collect():
        texts = [step.text for step in chunk.steps if step.edit != "I"]
        assert len(texts) == 1 or len("".join(texts).encode()) <= max_bytes


def test_edge_case_rows_match_reference_with_small_chunks(strained):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "User", "unknown", "", None]
    texts = [
        f"Turn {n}{suffix}" for n in range(9) for suffix in (".", "?\n", "!", "", ". ")
    ] + [None, "", " \t\x0b"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 30)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(60)]
        for _ in range(rng.randint(1, 24))
    ]
    rows += rows[:40] + [(7, 31, "user", "long " * 100_000 + ".")] * 2
    # The first edits of conversation 100 depend on the parity of its length, so its chunks never converge.
    rows += [(100, turn, "user", f"Turn {turn}.") for turn in range(31)] + [
        (101, None, "user", "Same.")
    ] * 20
    colliding_columns = {
        name: F.lit(name)
        for name in ("conv", "chunk", "seen", "count", "symbols", "opening")
    }
    assert_rows_equal(
        build_repair_report(
            repair_conversations(
                _create_turns_df(strained, rows).withColumns(colliding_columns),
                chunk_turns=3,
            )
        ),
        _expected_reports(rows),
    )


@pytest.mark.parametrize(
    "symbols, converges",
    [([USER, ASSISTANT, USER, USER, ASSISTANT] * 20, True), ([0] * 99, False)],
)
def test_stitched_chunks_match_sequential_viterbi_path(spark, symbols, converges):
    symbols = np.array([*symbols, END])
    offsets = np.array([0, len(symbols)])
    expected = TRELLIS.trace(
        symbols,
        offsets,
        TRELLIS.run_back(symbols, offsets, np.zeros((1, 4)))[1],
        np.zeros(1),
    )[1]
    rows = [
        (position, symbols[10 * position :][:10].tolist())
        for position in range(-(-len(symbols) // 10))
    ]
    chunks = create_parameter_table(
        spark, rows, StructType.fromDDL("position long, symbols array<tinyint>")
    )
    with mock.patch.object(
        viterbi, "_carried", wraps=viterbi._carried
    ) as propagation_spy:
        boundaries = viterbi.stitch_chunks(chunks, TRELLIS, run_chunks=4)
    paths = (
        chunks.join(boundaries, "position")
        .orderBy("position")
        .select(viterbi.path(TRELLIS))
        .collect()
    )
    assert [cell for (cells,) in paths for cell in cells] == expected.tolist()
    # Propagating entry states takes two levels of runs. Costs need two more only if the fix-up passes don't converge.
    assert propagation_spy.call_count == (2 if converges else 4)


def test_fix_up_stops_early_when_cost_vectors_become_parallel():
    # 99 is not a valid symbol, so the fix-up would fail if it reached the chunk's first turn.
    symbols = np.array([99, *[USER, ASSISTANT] * 4])
    start_costs = np.array([[0.0, 1, 2, 3]])
    updated_costs = TRELLIS.fix_up(
        symbols,
        np.array([0, 9]),
        np.zeros((1, 4)),
        np.array([[7.0, 9, 5, 7]]),
        start_costs,
    )
    assert updated_costs.tolist() == start_costs.tolist()


def test_repair_respects_edit_costs(spark):
    turns = _create_turns_df(
        spark,
        [
            (1, 0, "user", "Hello?"),
            (1, 1, "user", "Anyone?"),
            (1, 5, "assistant", "Yes"),
        ],
    )

    def collect_repaired_turns(costs):
        return [
            row[3:]
            for row in get_repaired_turns(repair_conversations(turns, costs))
            .orderBy("chunk", "place")
            .collect()
        ]

    first = ("K", 0, "user", "Hello?")
    second = ("K", 1, "user", "Anyone?")
    last = ("K", 5, "assistant", "Yes")
    assert collect_repaired_turns(EditCosts()) == [
        first,
        ("I", None, "assistant", ""),
        second,
        last,
    ]
    assert collect_repaired_turns(EditCosts(insert=4)) == [second, last]
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)


def test_handles_empty_input_and_gap_count_overflow(spark):
    assert (
        build_repair_report(repair_conversations(_create_turns_df(spark, []))).collect()
        == []
    )
    overflow_df = _create_turns_df(
        spark, [(1, -(2**63), "user", "Hello?"), (1, 2**63 - 1, "assistant", "Yes.")]
    )
    assert_rows_equal(
        build_repair_report(repair_conversations(overflow_df)).select("gaps", "audit"),
        [(None, "KK")],
    )
