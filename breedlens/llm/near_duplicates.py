"""Near-duplicate document clustering with locality-sensitive hashing (LSH).

Exact duplicates are first collapsed into one node. Nodes whose sketches match in a band share a
bucket, and any two nodes in a bucket end up either connected or compared on their full shingle
sets. Candidate pairs are never materialized as rows: texts are partitioned into tiles of bounded
size, and each tile emits at most one edge per text.

1. Compare each node with a few of its neighbours. This takes linear time and connects almost all
   members of a near-duplicate cluster, regardless of its size.
2. Prune skewed buckets, caused by texts that share a template without being near duplicates.
   Counting the shingles found in no other cluster shows, in linear time, which texts can't match.
3. Where a bucket still spans several clusters, compare the nodes outside the main cluster with
   all others. Members of the main cluster are not compared with each other again.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.llm.batches import with_arrow_columns
from breedlens.llm.columns import (
    document_key,
    fingerprint,
    unique_column_name,
    null_to_empty,
)
from breedlens.llm.components import (
    EDGE_SCHEMA,
    Materializer,
    connected_components,
    compute_star_edges,
)
from breedlens.llm.sketches import (
    SimilarityConfig,
    shingle_hashes,
    find_similar_pairs,
    sketch_bands,
)
from breedlens.operators.joins import lookup_join, salted_join
from breedlens.runtime import materialize, scratch_tables, shuffle_partitions

BLOCK_SHINGLES = 500_000

# Added to a text's shingle count to get its weight. This also bounds the rows per block.
_PER_TEXT_OVERHEAD = 500
_SMALL_BLOCKS_PER_BLOCK = 16
_MIN_OUTER_BLOCKS = 3
# Above this many blocks, counting shingles shuffles fewer bytes than sending texts to their tiles.
_SKEW_THRESHOLD_BLOCKS = 4
# Label for nodes that aren't connected but don't need to be compared with each other.
_ISOLATED_LABEL = -1


def _block_id(n_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_blocks)


def _tile_id(offset: Column) -> Column:
    """Assign consecutive ids to a leader's tiles so that they go to different tasks."""
    return (F.shiftright(F.xxhash64("leader"), 1) + offset).alias("tile")


def _get_bucket_members(nodes: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the members of buckets with ``n_nodes`` > 1, with the minimum node as ``leader``."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
    )
    # Both sides come directly from a shuffle, so adaptive query execution splits skewed buckets.
    return materializer(node_buckets.join(materializer(shared_buckets), "bucket"))


def _build_neighbour_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Group nodes by leader into small tiles, placing each node in two so that the tiles overlap.

    Most neighbours in a skewed bucket are dissimilar, so its nodes are also tiled with their
    smallest bucket.
    """
    is_skewed = (
        F.col("largest_bucket") * F.col("weight")
        > _SKEW_THRESHOLD_BLOCKS * block_shingles
    )
    leaders = F.array(
        "leader", F.when(is_skewed, F.col("nearest")).otherwise(F.col("leader"))
    )
    node_leaders = candidates.select(
        "node", "weight", F.explode(F.array_distinct(leaders)).alias("leader")
    )
    small_block_size = block_shingles / _SMALL_BLOCKS_PER_BLOCK
    tile_counts = node_leaders.groupBy("leader").agg(
        F.ceil(2 * F.sum("weight") / small_block_size).alias("n_tiles")
    )
    tile_offsets = F.array_distinct(
        F.array(*(_block_id(F.col("n_tiles"), seed) for seed in (0, 1)))
    )
    return (
        salted_join(node_leaders.drop("weight"), tile_counts, "leader", "inner")
        .withColumn("seat", F.explode(tile_offsets))
        .select("node", _tile_id(F.col("seat")))
    )


def _find_unresolved_pools(
    members: DataFrame,
    candidates: DataFrame,
    clusters: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Return the nodes of multi-cluster buckets, pooled by the minimum ``leader`` in the bucket.

    Pooling avoids repeated comparisons of nodes that match in several bands.
    """
    labelled_nodes = candidates.join(clusters, "node", "left").select(
        "node", "leader", "weight", F.coalesce("parent", "node").alias("label")
    )
    labelled_members = materializer(
        members.select("bucket", "node").join(labelled_nodes, "node")
    )
    unresolved_buckets = (
        labelled_members.groupBy("bucket")
        .agg(
            F.min("leader").alias("leader"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .filter("mixed")
    )
    pool_members = salted_join(
        labelled_members.drop("leader"), unresolved_buckets, "bucket", "inner"
    )
    return materializer(
        pool_members.select("leader", "node", "label", "weight").distinct()
    )


def _compute_pool_weights(pools: DataFrame) -> DataFrame:
    """Return each pool's ``main`` cluster label and the weight ``inside`` and ``outside`` it."""
    return (
        pools.groupBy("leader", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("main"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
    )


def _count_private_shingles(
    texts: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Count each node's shingles found in no other cluster as ``n_private``, omitting zeros."""
    hash_fn = partial(shingle_hashes, similarity)
    schema = "shingles array<bigint>"
    shingle_sets = materializer(
        with_arrow_columns(texts, hash_fn, schema, F.col("text")).drop("text")
    )
    node_shingles = shingle_sets.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("mixed")
    )
    private_shingles = lookup_join(
        node_shingles,
        materializer(shingle_flags.filter("mixed").select("shingle")),
        "shingle",
        "anti",
    )
    return private_shingles.groupBy("node").agg(F.count("*").alias("n_private"))


def _prune_skewed_pools(
    pools: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    materializer: Materializer,
) -> DataFrame:
    """Prune comparisons in skewed ``pools`` that can't reach the similarity threshold.

    For texts in different clusters, private shingles count towards the union but never the
    intersection. A node is dropped if its own private shingles keep it below the threshold. It is
    labelled isolated if twice that count would: in any pair of such nodes, one has at least as many
    as the other, so they can't match. Hash collisions reduce the number of private shingles, so
    they only add comparisons.
    """
    is_skewed = F.col("outside") > _SKEW_THRESHOLD_BLOCKS * block_shingles
    skewed_leaders = materializer(
        _compute_pool_weights(pools).filter(is_skewed).select("leader")
    )
    if skewed_leaders.isEmpty():
        return pools
    skewed_pools = lookup_join(pools, skewed_leaders, "leader", "semi")
    texts = (
        skewed_pools.select("node", "label")
        .distinct()
        .join(candidates.select("node", "text"), "node")
    )
    pools_with_counts = skewed_pools.join(
        _count_private_shingles(texts, similarity, materializer), "node", "left"
    )

    n_shingles = F.col("weight") - _PER_TEXT_OVERHEAD
    n_private = F.coalesce("n_private", F.lit(0))

    def is_below_threshold(union_size: Column) -> Column:
        return 100 * (n_shingles - n_private) < similarity.percent * union_size

    label = F.when(
        is_below_threshold(n_shingles + n_private), _ISOLATED_LABEL
    ).otherwise(F.col("label"))
    pruned_pools = pools_with_counts.filter(~is_below_threshold(n_shingles)).withColumn(
        "label", label
    )
    unskewed_pools = lookup_join(pools, skewed_leaders, "leader", "anti")
    return materializer(unskewed_pools.unionByName(pruned_pools.select(*pools.columns)))


def _build_exhaustive_tiles(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair each node outside a pool's main cluster with the rest of the pool.

    Nodes outside the main cluster fill the pool's first blocks, and the main cluster fills the
    rest. Each tile is a pair of blocks.
    """
    outer_weight = F.col("outside")
    small_block_size = F.lit(block_shingles / _SMALL_BLOCKS_PER_BLOCK)
    capacity = F.least(
        F.greatest(outer_weight / _MIN_OUTER_BLOCKS, small_block_size),
        F.lit(block_shingles),
    )
    layouts = (
        _compute_pool_weights(pools)
        .filter(outer_weight > 0)
        .select(
            "leader",
            "main",
            F.ceil(outer_weight / capacity).alias("n_outer"),
            F.ceil(F.col("inside") / capacity).alias("n_main"),
        )
    )
    is_main = F.col("label") == F.col("main")
    n_outer = F.col("n_outer")
    n_main = F.col("n_main")
    block = F.when(is_main, n_outer + _block_id(n_main)).otherwise(_block_id(n_outer))
    n_paired_blocks = F.when(is_main, n_outer).otherwise(n_outer + n_main)
    tile = _tile_id(F.greatest(block, "met") * n_outer + F.least(block, "met"))
    return (
        salted_join(pools, layouts, "leader", "inner")
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select("node", tile)
    )


def _verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        left, right = find_similar_pairs(similarity, tile["text"].combine_chunks())
        return compute_star_edges(nodes[left], nodes[right])

    n_partitions = shuffle_partitions(tiles.sparkSession)
    return (
        tiles.join(candidates.select("node", "text"), "node")
        .withColumn("task", F.pmod("tile", n_partitions).cast("int"))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "tile")
        .applyInArrow(compute_tile_edges, EDGE_SCHEMA)
    )


def _cluster_nodes(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    materializer: Materializer,
) -> DataFrame:
    members = _get_bucket_members(nodes, materializer)
    weight = (F.col("n_shingles") + _PER_TEXT_OVERHEAD).alias("weight")
    candidates = materializer(
        members.groupBy("node")
        .agg(
            F.min("leader").alias("leader"),
            F.min_by("leader", "n_nodes").alias("nearest"),
            F.max("n_nodes").alias("largest_bucket"),
        )
        .join(nodes.select("node", "content", weight), "node")
        .join(texts.dropDuplicates(["content"]), "content")
        .drop("content")
    )
    neighbour_tiles = _build_neighbour_tiles(candidates, block_shingles)
    clusters = connected_components(
        _verify_candidate_pairs(neighbour_tiles, candidates, similarity), materializer
    )
    pools = _find_unresolved_pools(members, candidates, clusters, materializer)
    pools = _prune_skewed_pools(
        pools, candidates, similarity, block_shingles, materializer
    )
    exhaustive_tiles = _build_exhaustive_tiles(pools, block_shingles)
    edges = clusters.union(
        _verify_candidate_pairs(exhaustive_tiles, candidates, similarity)
    )
    return connected_components(edges, materializer)


def _find_cluster_representatives(
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    materializer: Materializer,
) -> DataFrame:
    sketch_fn = partial(sketch_bands, similarity)
    schema = "n_shingles bigint, bands array<bigint>"
    sketches = materializer(
        with_arrow_columns(texts, sketch_fn, schema, F.col("text")).drop("text")
    )
    sketches = sketches.withColumn(
        "document", document_key(F.col("id"), F.col("content"))
    )
    nodes = materializer(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("content", "n_shingles")
        .agg(F.min("document").alias("document"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = _cluster_nodes(
        nodes, texts.drop("id"), similarity, block_shingles, materializer
    )
    labelled_nodes = materializer(
        nodes.join(clusters, "node", "left").select(
            "content", "document", F.coalesce("parent", "node").alias("label")
        )
    )
    representatives = labelled_nodes.groupBy("label").agg(
        F.min("document").alias("first")
    )
    representative_lookup = salted_join(
        labelled_nodes.drop("document"), representatives, "label", "inner"
    ).drop("label")
    sketches = sketches.select("document", "content", "n_shingles")
    return salted_join(sketches, representative_lookup, "content", "left").select(
        "document", "n_shingles", F.coalesce("first", "document").alias("first")
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    key: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and cluster representative (``first``)."""
    texts = docs.select(
        F.col(key).alias("id"),
        null_to_empty(text).alias("text"),
        fingerprint(null_to_empty(text)).alias("content"),
    )
    with scratch_tables(docs.sparkSession) as materializer:
        return materialize(
            _find_cluster_representatives(
                texts, similarity, block_shingles, materializer
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    There is one output row per input row. ``component_id`` is the smallest key in the row's
    connected component, and ``kept`` is true if that is the row's own key. Words are split on ASCII
    whitespace, with A-Z lower-cased; a text shorter than one shingle counts as a single shingle.
    ``block_shingles`` limits how much a task compares at once and does not affect the result.

    Null texts and texts without words match nothing, and long texts are not truncated. A row with
    a null key is clustered normally, but ``component_id`` is null only if every member's key is.
    Rows that share a key are separate documents, and duplicate rows get identical results. Other
    columns are ignored, and empty input gives empty output.
    """
    doc_id = F.col("document.id")
    representative_id = F.col("first.id")
    return _cluster_documents(docs, similarity, key, text, block_shingles).select(
        doc_id.alias(key),
        "n_shingles",
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with the columns of ``docs``.

    The row with the smallest key is kept, with ties broken by a hash of the text. Rows with the
    same key and text are deduplicated.
    """
    doc_key_col = unique_column_name(docs, "document")
    duplicate_keys = (
        _cluster_documents(docs, similarity, key, text, block_shingles)
        .filter(F.col("document") != F.col("first"))
        .select(F.col("document").alias(doc_key_col))
    )
    keyed_docs = docs.withColumn(
        doc_key_col, document_key(F.col(key), fingerprint(null_to_empty(text)))
    )
    return (
        keyed_docs.dropDuplicates([doc_key_col])
        .join(duplicate_keys.distinct(), doc_key_col, "anti")
        .drop(doc_key_col)
    )
