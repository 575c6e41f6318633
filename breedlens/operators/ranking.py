"""Exact row numbering for groups too large for one task, and top-N selection per group.

A window over a whole class or split would sort it in a single task. Instead, rows are bucketed by
sort order, numbered within each bucket, and offset by the cumulative size of preceding buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from breedlens.functions.draws import DRAW_BITS, draw
from breedlens.runtime import create_local_dataframe, materialize, shuffle_partitions

_SMALL_BUCKET_LIMIT = 2**16


def assign_shuffled_positions(
    df: DataFrame,
    key_cols: Sequence[str],
    seed: int,
    group_cols: Sequence[str],
    group_stats_fn: Callable[[DataFrame], DataFrame] | None = None,
    n_groups: int | None = None,
) -> DataFrame:
    """Add a zero-based ``pos`` per group, in a pseudorandom order determined by seed and key.

    ``group_stats_fn`` can derive extra columns from the group sizes (``group_cols`` and ``n_rows``).
    These are attached to the bucket offsets, which avoids joining the rows on the group key alone.
    If ``n_groups`` is known and implies few buckets, their sizes are summed without a shuffle.
    """
    bucket_bits = (8 * shuffle_partitions(df.sparkSession)).bit_length()
    bucketed_df = df.withColumn(
        "_draw",
        draw(seed, f"order within {' '.join(group_cols)}", *group_cols, *key_cols),
    )
    bucketed_df = bucketed_df.withColumn(
        "_bucket", F.shiftright("_draw", DRAW_BITS - bucket_bits)
    )

    # Struct equality is null-safe for its fields, so the joins retain groups with a null key.
    group_key = F.struct(*group_cols)
    bucket_key = F.struct(*group_cols, "_bucket")
    bucket_sizes = bucketed_df.groupBy(*group_cols, "_bucket").agg(
        F.count("*").alias("_rows")
    )
    if n_groups is not None and n_groups << bucket_bits <= _SMALL_BUCKET_LIMIT:
        bucket_sizes = bucket_sizes.coalesce(1)
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    ) - F.col("_rows")
    offsets = bucket_sizes.select(
        group_key.alias("_group"),
        bucket_key.alias("_cell"),
        rows_before.alias("_offset"),
    )
    if group_stats_fn:
        group_stats = group_stats_fn(
            bucket_sizes.groupBy(*group_cols).agg(F.sum("_rows").alias("n_rows"))
        )
        offsets = offsets.join(
            group_stats.withColumn("_group", group_key).drop(*group_cols), "_group"
        )

    bucket_row_number = F.row_number().over(
        Window.partitionBy("_cell").orderBy("_draw", *key_cols)
    )
    return (
        bucketed_df.withColumn("_cell", bucket_key)
        .withColumn("pos", bucket_row_number)
        .join(offsets, "_cell")
        .withColumn("pos", F.col("_offset") + F.col("pos") - 1)
        .drop("_draw", "_bucket", "_cell", "_group", "_offset")
    )


def assign_sorted_positions(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``pos`` per group by ascending ``order_cols``. Suits a few large groups."""
    # Range boundaries vary between evaluations, so materialize the sorted rows once.
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_bucket": F.spark_partition_id(), "pos": F.monotonically_increasing_id()}
        )
    )
    # After this sort, the number of (group, partition) pairs is at most partitions plus groups.
    bucket_key = F.struct(*group_cols, "_bucket").alias("_cell")
    bucket_stats = sorted_df.groupBy(bucket_key).agg(
        F.min("pos").alias("_offset"), F.count("*").alias("n")
    )
    rows_before, offsets = Counter(), []
    for bucket, min_pos, size in sorted(bucket_stats.collect(), key=lambda row: row[1]):
        offsets.append(
            {"_cell": bucket.asDict(), "_offset": rows_before[bucket[:-1]] - min_pos}
        )
        rows_before[bucket[:-1]] += size
    schema = bucket_stats.drop("n").schema.toDDL()
    return (
        sorted_df.select("*", bucket_key)
        .join(
            F.broadcast(create_local_dataframe(df.sparkSession, offsets, schema)),
            "_cell",
        )
        .withColumn("pos", F.col("pos") + F.col("_offset"))
        .drop("_bucket", "_cell", "_offset")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a one-based rank in ``place``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles at most
    ``limit`` rows per partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(df, group_cols, order_cols, 1).drop("place")
