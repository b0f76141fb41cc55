"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.workspace import stage

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, label`` for each node in ``edges`` (columns ``a`` and ``b``, no self-loops).

    Each component is labelled with one of its nodes. Every iteration merges each node into the
    neighbour with the lowest random rank, which roughly halves a chain and collapses a clique to one
    node. Whatever the input size, iteration stops once at most ``task_edges`` edges remain, and a
    single task solves the remaining graph.
    """
    contractions = []
    edges = stage(edges.select("a", "b"))
    while edges.count() > task_edges:
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", F.explode(F.array("a", "b")).alias("near")
        )
        rank = F.xxhash64("near", F.lit(len(contractions)))
        contractions.append(
            stage(neighbours.groupBy("node").agg(F.min_by("near", rank).alias("label")))
        )
        contracted = relabel(
            relabel(edges, "a", contractions[-1]), "b", contractions[-1]
        ).filter(F.col("a") != F.col("b"))
        edges = stage(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    labels = stage(edges.coalesce(1).mapInArrow(_finish, "node long, label long"))
    for contraction in reversed(contractions):
        labels = stage(relabel(contraction, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    return (
        lookup_join(df, label_lookup, column)
        .withColumn(column, F.coalesce("_label", column))
        .select(*df.columns)
    )


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch([nodes, nodes[parent]], ["node", "label"])
