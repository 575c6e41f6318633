"""Distributed connected components for graphs of any size and shape."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.operators.joins import salted_join
from breedlens.runtime import materialize, ship_package

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000

Materializer = Callable[[DataFrame], DataFrame]


def compute_star_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "parent": nodes[root[non_roots]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        yield from compute_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()


def connected_components(
    edges: DataFrame,
    materializer: Materializer = materialize,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, as ``parent``.

    Alternates two steps, following Kiveris et al., "Connected Components in MapReduce and Beyond".
    Each bounded-size partition is contracted to stars; then every edge is redirected to its
    grandparent (pointer jumping). Edges are partitioned by child, so the centre of a huge star does
    not become a hot key. A graph with fewer than ``edges_per_task`` edges needs one contraction.
    ``materializer`` writes each intermediate result to shared storage.
    """
    ship_package(edges.sparkSession)
    edges = materializer(edges)
    while True:
        n_tasks = edges.count() // edges_per_task + 1
        if n_tasks == 1:
            # A single contraction is final only if it sees every edge, so don't partition by key.
            return materializer(
                edges.repartition(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
            )
        stars = materializer(
            edges.repartition(n_tasks, "node").mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        parents = stars.groupBy(F.col("node").alias("parent")).agg(
            F.min(stars["parent"]).alias("above")
        )
        with_grandparents = materializer(
            salted_join(stars, parents, "parent", "left").distinct()
        )
        ancestor_counts = with_grandparents.groupBy("node").agg(
            (F.count("*") + F.count("above")).alias("n_ways")
        )
        edges = with_grandparents.select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        if ancestor_counts.agg(F.max("n_ways")).first()[0] in (None, 1):
            return edges
