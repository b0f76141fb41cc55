"""Parallel Viterbi decoding over a sequence of chunks, using rank convergence (Maleki et al., PPoPP 2014).

Costs propagate backwards, so each chunk depends on the cost vector at the start of the next. All chunks
first run in parallel from a speculative vector. A fix-up pass then reruns each from its neighbour's actual
vector, but only until the new vectors differ from the old ones by a constant, after which every choice is
the same. The stitched vectors then determine the moves as the minimum-cost path is traced forwards.

Some segments never converge, for example when the parity of their length matters. Further passes would
advance only one chunk each, so such sequences fall back to the chunks' full min-plus matrices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import integer_divide
from tillworks.llm import ragged
from tillworks.sizes import coalesce_for_write
from tillworks.workspace import stage

FIX_UP_PASSES = 3
# Maximum number of chunk matrices that one task multiplies.
RUN_CHUNKS = 4096

_COST_VECTOR_TYPE = "array<double>"


class Trellis(NamedTuple):
    """Move costs and target states, indexed by symbol, state and move. Disallowed moves have infinite cost.

    Paths start in state 0. Ties go to the path with the lowest move index at the first difference.
    Methods are vectorised over chunks, which are passed as flattened ``symbols`` and their ``offsets``.
    """

    costs: np.ndarray
    targets: np.ndarray

    @property
    def n_states(self) -> int:
        """The number of states, which is also the length of a cost vector."""
        return self.costs.shape[1]

    def run_back(
        self, symbols: np.ndarray, offsets: np.ndarray, end_costs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass, returning each chunk's start cost vector and the best move per symbol and state."""
        vectors = end_costs.copy()
        choices = np.empty((len(symbols), self.n_states), np.int8)
        for chunks, step in _iter_steps(offsets):
            indices = offsets[chunks + 1] - 1 - step
            totals = self._totals(symbols[indices], vectors[chunks])
            vectors[chunks], choices[indices] = totals.min(axis=2), totals.argmin(
                axis=2
            )
        return vectors, choices

    def fix_up(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        assumed: np.ndarray,
        actual: np.ndarray,
        start_costs: np.ndarray,
    ) -> np.ndarray:
        """Return ``start_costs``, computed from the ``assumed`` end costs, corrected for the ``actual`` ones."""
        start_costs, chunks, indices = (
            start_costs.copy(),
            np.arange(len(start_costs)),
            offsets[1:],
        )
        while len(chunks):
            unconverged, at_start = (
                _normalise_costs(assumed) != _normalise_costs(actual)
            ).any(axis=1), indices == offsets[chunks]
            start_costs[chunks[at_start]] = _normalise_costs(actual[at_start])
            chunks, indices, assumed, actual = (
                values[unconverged & ~at_start]
                for values in (chunks, indices - 1, assumed, actual)
            )
            assumed, actual = (
                self._totals(symbols[indices], vectors).min(axis=2)
                for vectors in (assumed, actual)
            )
        return start_costs

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        choices: np.ndarray,
        entry_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Trace each chunk forwards, returning its exit state and the flat ``costs`` index chosen at each symbol."""
        states = entry_states.astype(np.int64)
        cells = np.empty(len(symbols), np.int32)
        for chunks, step in _iter_steps(offsets):
            indices = offsets[chunks] + step
            cell = symbols[indices], states[chunks], choices[indices, states[chunks]]
            cells[indices], states[chunks] = (
                np.ravel_multi_index(cell, self.costs.shape),
                self.targets[cell],
            )
        return states, cells

    def _totals(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return (
            self.costs[symbols]
            + vectors[np.arange(len(vectors))[:, None, None], self.targets[symbols]]
        )


def speculative_costs(trellis: Trellis) -> Column:
    """Return the cost vector initially assumed at the end of a chunk: zero for every state."""
    return F.array_repeat(F.lit(0.0), trellis.n_states)


def path(trellis: Trellis) -> Column:
    """Decode a chunk's ``symbols``, ``ending`` vector and ``entry`` state into a flat trellis index per symbol."""

    def decode(
        symbols: np.ndarray,
        offsets: np.ndarray,
        end_costs: np.ndarray,
        entry_states: np.ndarray,
    ) -> pa.Array:
        _, choices = trellis.run_back(symbols, offsets, end_costs)
        return ragged.to_lists(
            trellis.trace(symbols, offsets, choices, entry_states[:, 0])[1], offsets
        )

    return _apply_per_chunk(decode, "array<int>", "ending", F.array("entry"))


def stitch_chunks(
    df: DataFrame,
    trellis: Trellis,
    fix_up_passes: int = FIX_UP_PASSES,
    run_chunks: int = RUN_CHUNKS,
) -> DataFrame:
    """Compute ``position, ending, entry`` for ``path`` from chunks with a zero-based ``position`` and ``symbols``."""
    size, n_states = df.count(), trellis.n_states
    unit_vectors = np.where(np.eye(n_states), 0, np.inf)

    def compute_start_costs(
        symbols: np.ndarray, offsets: np.ndarray, end_costs: np.ndarray
    ) -> pa.Array:
        return _rows(_normalise_costs(trellis.run_back(symbols, offsets, end_costs)[0]))

    def compute_cost_matrix(symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        columns = [
            trellis.run_back(symbols, offsets, np.tile(unit, (len(offsets) - 1, 1)))[0]
            for unit in unit_vectors
        ]
        return _rows(np.stack(columns, axis=2))

    def compute_exit_matrix(
        symbols: np.ndarray, offsets: np.ndarray, end_costs: np.ndarray
    ) -> pa.Array:
        _, choices = trellis.run_back(symbols, offsets, end_costs)
        exit_states = [
            trellis.trace(symbols, offsets, choices, np.full(len(end_costs), state))[0]
            for state in range(n_states)
        ]
        return _rows(np.stack([unit_vectors[states] for states in exit_states], axis=2))

    chunks = df.select(
        "position", "symbols", speculative_costs(trellis).alias("ending")
    )
    chunks = stage(
        coalesce_for_write(chunks).withColumn(
            "opening",
            _apply_per_chunk(compute_start_costs, _COST_VECTOR_TYPE, "ending"),
        )
    )
    corrected_costs = _apply_per_chunk(
        lambda *args: _rows(trellis.fix_up(*args)),
        _COST_VECTOR_TYPE,
        "ending",
        "actual",
        "opening",
    )
    for _ in range(fix_up_passes):
        next_costs = chunks.select(F.col("position") - 1, "opening").toDF(
            "position", "actual"
        )
        joined = coalesce_for_write(
            chunks.join(next_costs, "position", "left")
        ).withColumn("actual", F.coalesce("actual", "ending"))
        updated = joined.withColumns(
            {
                "former": F.col("opening"),
                "opening": corrected_costs,
                "ending": F.col("actual"),
            }
        )
        chunks = stage(updated.drop("actual"))
        if chunks.filter(F.col("opening") != F.col("former")).isEmpty():
            break
    else:
        reversed_position = (size - 1 - F.col("position")).alias("position")
        links = chunks.select(
            reversed_position,
            _apply_per_chunk(compute_cost_matrix, _COST_VECTOR_TYPE).alias("matrix"),
        )
        end_costs = _carried(links, np.zeros(n_states), size, run_chunks)
        end_costs = end_costs.select(reversed_position, F.col("vector").alias("ending"))
        chunks = stage(
            coalesce_for_write(
                chunks.select("position", "symbols").join(end_costs, "position")
            )
        )

    links = chunks.select(
        "position",
        _apply_per_chunk(compute_exit_matrix, _COST_VECTOR_TYPE, "ending").alias(
            "matrix"
        ),
    )
    entry_state = (F.array_position("vector", 0.0) - 1).cast("int").alias("entry")
    with_entry_vectors = chunks.join(
        _carried(links, unit_vectors[0], size, run_chunks), "position"
    )
    return stage(
        coalesce_for_write(with_entry_vectors.select("position", "ending", entry_state))
    )


def _carried(
    links: DataFrame, start: np.ndarray, size: int, run_chunks: int
) -> DataFrame:
    """Compute the ``vector`` at each ``position`` by applying every preceding ``matrix`` to ``start``.

    This is an exclusive min-plus prefix scan: runs of matrices are multiplied recursively until one run
    remains, then the vectors are propagated back down.
    """
    n_states = len(start)

    def get_sorted_matrices(run: pa.Table) -> np.ndarray:
        return ragged.from_lists(run.sort_by("position")["matrix"])[0].reshape(
            -1, n_states, n_states
        )

    def min_plus_multiply(acc: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return (matrix[:, :, None] + acc).min(axis=1)

    def reduce_run(run: pa.Table) -> pa.Table:
        return pa.table(
            {
                "position": run["run"][:1],
                "matrix": _rows(
                    reduce(min_plus_multiply, get_sorted_matrices(run))[None]
                ),
            }
        )

    def scan_run(run: pa.Table) -> pa.Table:
        vectors = accumulate(
            get_sorted_matrices(run)[:-1],
            min_plus_multiply,
            initial=np.array(run["vector"][0].as_py())[:, None],
        )
        return pa.table(
            {
                "position": np.sort(run["position"]),
                "vector": _rows(np.array(list(vectors))),
            }
        )

    runs = links.withColumn("run", integer_divide(F.col("position"), run_chunks))
    if size <= run_chunks:
        runs = runs.withColumn("vector", F.lit(start.tolist()))
    else:
        runs = stage(runs)
        products = runs.groupBy("run").applyInArrow(
            reduce_run, f"position long, matrix {_COST_VECTOR_TYPE}"
        )
        runs = runs.join(
            _carried(products, start, -(-size // run_chunks), run_chunks).toDF(
                "run", "vector"
            ),
            "run",
        )
    return runs.groupBy("run").applyInArrow(
        scan_run, f"position long, vector {_COST_VECTOR_TYPE}"
    )


def _iter_steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(chunks, step)`` for each step, where ``chunks`` indexes the chunks longer than ``step``."""
    lengths = np.diff(offsets)
    chunks, step = np.flatnonzero(lengths), 0
    while len(chunks):
        yield chunks, step
        step += 1
        chunks = chunks[lengths[chunks] > step]


def _normalise_costs(vectors: np.ndarray) -> np.ndarray:
    """Subtract each vector's minimum so that vectors differing only by a constant compare equal."""
    return vectors - vectors.min(axis=1, keepdims=True)


def _rows(values: np.ndarray) -> pa.Array:
    return ragged.to_lists(values.ravel(), np.arange(len(values) + 1) * values[0].size)


def _apply_per_chunk(
    func: Callable[..., pa.Array], return_type: str, *vectors: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to each batch's symbols, offsets and any extra fixed-length array columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        extra_args = [
            ragged.from_lists(column)[0].reshape(len(column), -1)
            for column in columns[1:]
        ]
        return func(*ragged.from_lists(columns[0]), *extra_args)

    return F.arrow_udf(apply, return_type)("symbols", *vectors)
