"""Distributed random forest training and inference on feature vectors.

Tree size scales with the training set, so no single process holds the whole forest. Large nodes
are split using histograms aggregated across all partitions. The rows of each smaller node are
shuffled into one group, which builds the rest of that subtree. Both paths produce the same splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.draws import draw
from breedlens.imaging.chunks import to_list_array, prepare_network_input
from breedlens.models.forest_table import PIECES, ForestTable, unpack, whole_trees
from breedlens.models.reduction import sum_over_partitions
from breedlens.models.trees import (
    BINS,
    Grower,
    bin_edges,
    bootstrap,
    descend,
    leaves,
    rows_in,
)
from breedlens.runtime import (
    default_settings,
    create_local_dataframe,
    materialize,
    scratch_tables,
    ship_package,
)
from breedlens.schemas import N_CLASSES, SEED, InputError

ROWS_PER_GROUP = 250_000
ROWS_PER_CELL = 100_000
NODES_PER_CELL = 2_000_000

# As in Spark ML, bin edges are estimated from a sample of this size, then applied to all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
_TREES_PER_PASS = 40
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
# Votes are fixed-point integers, so their sum doesn't depend on the order of the trees.
_VOTES_PER_TREE = 2**44

# For each tree, its upper nodes and a mask of those with too many rows for a single group.
_PartialTrees = dict[Grower, tuple[np.ndarray, np.ndarray]]


def _row_dtype(n_features: int, *extra_fields: tuple[str, str]) -> np.dtype:
    return np.dtype([("bins", "u1", (n_features,)), ("label", "<u2"), *extra_fields])


def _bin_features(df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Quantize each feature to a one-byte bin index and pack the rows into binary blocks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = np.empty(len(batch), _row_dtype(len(edges), ("seed", "<i8")))
            block["bins"] = np.transpose(
                [*map(np.searchsorted, edges, prepare_network_input(batch).T)]
            )
            block["label"], block["seed"] = (
                batch["label"].to_numpy(),
                batch["seed"].to_numpy(),
            )
            yield pa.record_batch({"rows": [block.tobytes()]})

    return df.mapInArrow(pack_batches, "rows binary")


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], tops: _PartialTrees
) -> Iterator[tuple[Grower, np.ndarray, np.ndarray]]:
    """Yield the grower, bootstrap sample and leaf indices for each block and partial tree."""
    for packed in (packed for batch in batches for packed in batch["rows"]):
        for grower, (nodes, _) in tops.items():
            block = np.frombuffer(
                packed.as_buffer(), _row_dtype(grower.width, ("seed", "<i8"))
            )
            weights = bootstrap(block["seed"], grower.tree)
            row_indices = np.flatnonzero(weights)
            sample = np.empty(
                len(row_indices), _row_dtype(grower.width, ("weight", "u1"))
            )
            sample["bins"] = bins = block["bins"][row_indices]
            sample["label"], sample["weight"] = (
                block["label"][row_indices],
                weights[row_indices],
            )
            yield grower, sample, descend(nodes, bins)


def _compute_histograms(
    tops: _PartialTrees, batches: Iterator[pa.RecordBatch] = ()
) -> dict[Grower, np.ndarray]:
    """Count the samples in each tree's masked nodes by (candidate feature, label, bin, node)."""
    features = {g: g.features(nodes[mask]) for g, (nodes, mask) in tops.items()}
    histograms = {
        g: np.zeros((g.n_tried, g.n_classes, BINS, tops[g][1].sum())) for g in tops
    }
    for grower, sample, leaf_indices in _route_to_leaves(batches, tops):
        active_rows = rows_in(tops[grower][1], np.arange(len(sample)), leaf_indices)
        histograms[grower] += list(
            grower.histograms(features[grower], sample, *active_rows)
        )
    return histograms


def _compute_flat_histograms(
    tops: _PartialTrees, batches: Iterator[pa.RecordBatch] = ()
) -> np.ndarray:
    return np.concatenate(list(_compute_histograms(tops, batches).values()), axis=None)


def _split_large_nodes(
    blocks: DataFrame, n_rows: int, growers: Sequence[Grower]
) -> _PartialTrees:
    """Grow the trees one level per scan until every leaf fits in a group or can't be split."""
    tops = {
        grower: (
            leaves([1], np.zeros((1, grower.n_classes))),
            np.array([n_rows > ROWS_PER_GROUP]),
        )
        for grower in growers
    }
    pending, n_partitions = tops, blocks.rdd.getNumPartitions()
    while pending := {
        grower: tree for grower, tree in pending.items() if tree[1].any()
    }:
        histogram_fn = partial(_compute_flat_histograms, pending)
        flat_histograms = sum_over_partitions(
            blocks, n_partitions, histogram_fn, histogram_fn()
        )
        for grower, empty in _compute_histograms(pending).items():
            counts, flat_histograms = np.split(flat_histograms, [empty.size])
            nodes, split_mask = pending[grower]
            parents = nodes[split_mask]
            children = grower.split(
                parents, grower.features(parents), counts.reshape(empty.shape)
            )
            nodes[split_mask] = parents
            nodes = np.append(nodes, children)
            is_large = children["counts"].sum(axis=1) > ROWS_PER_GROUP
            tops[grower] = nodes, np.append(tops[grower][1], is_large)
            pending[grower] = nodes, np.pad(
                is_large & grower.can_split(children), (len(split_mask), 0)
            )
    return tops


def _grow_subtrees(
    blocks: DataFrame, n_rows: int, tops: _PartialTrees, edges: np.ndarray
) -> DataFrame:
    """Grow a subtree from each small leaf and return them with the large nodes as ``PIECES`` rows."""
    spark = blocks.sparkSession
    growers = {grower.tree: grower for grower in tops}

    def split_rows_by_leaf(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grower, sample, leaf_indices in _route_to_leaves(batches, tops):
            nodes, is_large = tops[grower]
            order = leaf_indices.argsort(kind="stable")
            unique_leaves, starts = np.unique(leaf_indices[order], return_index=True)
            records = [
                {
                    "tree": grower.tree,
                    "root": int(nodes["id"][leaf_idx]),
                    "rows": rows.tobytes(),
                }
                for leaf_idx, rows in zip(
                    unique_leaves, np.split(sample.take(order), starts[1:])
                )
                if not is_large[leaf_idx]
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    def serialize_nodes(tree: int, nodes: np.ndarray) -> dict:
        nodes["threshold"] = edges[nodes["feature"], nodes["threshold"].astype(np.intp)]
        return {"tree": tree, "n_nodes": len(nodes), "nodes": nodes.tobytes()}

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        root = group["root"][0].as_py()
        rows = unpack(group["rows"], _row_dtype(len(edges), ("weight", "u1")))
        return pa.Table.from_pylist(
            [serialize_nodes(tree, growers[tree].branch(root, rows))]
        )

    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, n_rows * len(tops) // ROWS_PER_GROUP
    )
    leaf_rows = blocks.mapInArrow(
        split_rows_by_leaf, "tree bigint, root bigint, rows binary"
    )
    groups = leaf_rows.repartition(n_partitions, "tree", "root").groupBy("tree", "root")
    large_nodes = [
        serialize_nodes(grower.tree, nodes[is_large])
        for grower, (nodes, is_large) in tops.items()
    ]
    return groups.applyInArrow(grow_subtree, PIECES).union(
        create_local_dataframe(spark, large_nodes, PIECES).coalesce(1)
    )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters.

    By default, trees are fully grown on all rows. For faster experiments, set ``max_train_rows``
    to train on a seeded, uniform sample of at most that size.
    """

    trees: int = 200
    max_depth: int = 20
    max_train_rows: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or not 0 <= self.max_depth <= 30:
            raise InputError(
                "a forest needs at least one tree and a depth from 0 to 30"
            )

    def fit(
        self,
        train: DataFrame,
        key: Sequence[str],
        n_classes: int = N_CLASSES,
        persist: Callable[[DataFrame], DataFrame] = materialize,
    ) -> ForestTable:
        """Train the forest, seeding sampling by row ``key`` so data layout doesn't affect it.

        ``persist`` stores the trees from each pass; the result is a view over the stored data.
        """
        spark = train.sparkSession
        ship_package(spark)
        df = train.select(
            draw(self.seed, "forest", *key).alias("seed"), "label", "features"
        )
        if self.max_train_rows is not None:
            df = df.orderBy(*df.columns).limit(self.max_train_rows)
        valid_label_count = F.count_if(F.col("label").between(0, n_classes - 1))
        n_rows, n_valid = df.agg(F.count("*"), valid_label_count).first()
        if not n_rows or n_valid < n_rows:
            raise InputError(
                f"a forest needs train rows, all labelled from 0 to {n_classes - 1}"
            )
        binning_sample = df.filter(
            F.col("seed") % ceil(n_rows / _BIN_EDGE_SAMPLE_ROWS) == 0
        )
        vectors = (
            binning_sample.select("features").toArrow().combine_chunks().to_batches()[0]
        )
        edges = np.array(
            [bin_edges(column) for column in prepare_network_input(vectors).T]
        )

        features_per_split = ceil(sqrt(len(edges))) if self.trees > 1 else len(edges)
        growers = [
            Grower(
                tree,
                self.seed,
                self.max_depth,
                len(edges),
                features_per_split,
                n_classes,
            )
            for tree in range(self.trees)
        ]
        n_cores = spark.sparkContext.defaultParallelism
        pass_results = []
        n_partitions = max(
            min(n_cores, ceil(n_rows / _BIN_EDGE_SAMPLE_ROWS)), n_rows // ROWS_PER_GROUP
        )
        with scratch_tables(spark) as scratch, default_settings(
            spark, _SHUFFLE_CLEANUP_CONF
        ):
            blocks = scratch(_bin_features(df.repartition(n_partitions, "seed"), edges))
            for start in range(0, self.trees, _TREES_PER_PASS):
                tops = _split_large_nodes(
                    blocks, n_rows, growers[start : start + _TREES_PER_PASS]
                )
                pass_results.append(
                    persist(_grow_subtrees(blocks, n_rows, tops, edges))
                )
        subtrees = reduce(DataFrame.union, pass_results)
        n_nodes = subtrees.agg(F.sum("n_nodes")).first()[0]
        settings = {
            "numTrees": self.trees,
            "maxDepth": self.max_depth,
            "seed": self.seed,
        }
        return ForestTable(subtrees, n_nodes, len(edges), n_classes, settings)


def predict_forest_probabilities(
    df: DataFrame, model: ForestTable | RandomForestClassificationModel
) -> DataFrame:
    """Replace ``features`` with ``probs``, the leaf class probabilities averaged over all trees.

    Each block of rows is cogrouped with each block of trees, which bounds memory use per task.
    """
    passthrough_cols = df.drop("features").columns
    if isinstance(model, RandomForestClassificationModel):
        scored = model.transform(df.withColumn("features", array_to_vector("features")))
        return scored.select(
            *passthrough_cols, vector_to_array("probability").alias("probs")
        )

    ship_package(df.sparkSession)
    n_classes = model.n_classes
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(ceil(df.count() / ROWS_PER_CELL), 1)
    n_tree_blocks = ceil(max(model.n_nodes / NODES_PER_CELL, n_cores / n_row_blocks))
    n_tree_blocks = min(n_tree_blocks, model.settings["numTrees"])

    def compute_votes(rows: pa.Table, trees: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        features = prepare_network_input(
            rows.select(["features"]).combine_chunks().to_batches()[0]
        )
        votes = np.zeros((len(rows), n_classes), np.int64)
        for nodes in whole_trees(trees, n_classes):
            node_probs = nodes["counts"] / np.maximum(
                nodes["counts"].sum(axis=1, keepdims=True), 1
            )
            votes += np.int64(np.rint(node_probs * _VOTES_PER_TREE)).take(
                descend(nodes, features), 0
            )
        return rows.select([*passthrough_cols, "_row"]).append_column(
            "_votes", to_list_array(votes)
        )

    indexed = df.withColumn("_row", F.monotonically_increasing_id())
    row_block = F.pmod(F.hash("_row"), n_row_blocks)
    tree_block = F.col("tree").cast("int") % n_tree_blocks
    n_cells = n_row_blocks * n_tree_blocks
    row_cell_ids = F.sequence(
        row_block * n_tree_blocks, (row_block + 1) * n_tree_blocks - 1
    )
    tree_cell_ids = F.sequence(tree_block, F.lit(n_cells - 1), F.lit(n_tree_blocks))
    row_groups, tree_groups = (
        side.withColumn("_cell", F.explode(cell_ids))
        .repartition(n_cells, "_cell")
        .groupBy("_cell")
        for side, cell_ids in ((indexed, row_cell_ids), (model.pieces, tree_cell_ids))
    )
    schema = indexed.select(*passthrough_cols, "_row").schema.toNullable().toDDL()
    votes = row_groups.cogroup(tree_groups).applyInArrow(
        compute_votes, f"{schema}, _votes array<bigint>"
    )
    totals = [F.sum(F.col("_votes")[label]) for label in range(n_classes)]
    probs = (
        F.coalesce(F.try_divide(total, sum(totals)), F.lit(1 / n_classes))
        for total in totals
    )
    return (
        votes.groupBy(*passthrough_cols, "_row")
        .agg(F.array(*probs).alias("probs"))
        .drop("_row")
    )
