"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows.

Adaptive query execution (AQE) alone is not enough. It splits a hot key only if both sides come
directly from a shuffle, and it detects skew by compressed size, which is small for duplicate rows.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from breedlens.functions.numbers import ceil_div
from breedlens.runtime import shuffle_partitions

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_TASK = 20_000
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 4096
_FILTER_WORDS = 2**23
_FILTER_BITS_PER_KEY = 4


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row. Assumes a flat schema."""
    size = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


def fits_broadcast(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Scan a flat DataFrame and return whether its estimated size is at most ``limit`` bytes."""
    return (rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0) <= limit


def salt_column(rows: DataFrame, n_salts: Column) -> Column:
    """Return a salt in the range [0, ``n_salts``) for each row.

    The hash includes the partition ID, which spreads duplicates and is stable across task retries.
    """
    return F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), n_salts)


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling it. May keep false positives.

    Key sets too large to broadcast are reduced to a blocked Bloom filter of at most 2^29 bits,
    with each key's bits in one word. The false positive rate is under 2% for 50 million keys.
    """
    if fits_broadcast(keys_df.select(key)):
        return rows.join(F.broadcast(keys_df.select(key)), key, "semi")
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    word_idx = (F.shiftrightunsigned(key_hash, 32) % _FILTER_WORDS).alias("_word")
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63)
        for n in range(_FILTER_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = keys_df.groupBy(word_idx).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_idx).join(F.broadcast(bloom_filter), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(mask) == mask).select(*rows.columns)


def _broadcast_hot_keys(keys: DataFrame, n_tasks: Column, key: str) -> DataFrame:
    """Broadcast the hottest keys that need more than one task, up to ``_MAX_SALTED_KEYS``."""
    return F.broadcast(
        keys.filter(n_tasks > 1).orderBy(n_tasks.desc(), key).limit(_MAX_SALTED_KEYS)
    )


def _assign_salt(rows: DataFrame, salt_col: str, n_salts_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, salt_column(rows, F.coalesce(n_salts_col, F.lit(1)))
    )


def _replicate_per_salt(rows: DataFrame, salt_col: str, n_salts_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.coalesce(n_salts_col, F.lit(1)) - 1))
    )


def _salts_per_key(
    rows: DataFrame, key: str, rows_per_salt: int, n_salts_col: str
) -> DataFrame:
    n_salts = F.least(ceil_div(F.count("*"), rows_per_salt), F.lit(_MAX_SALTS))
    return rows.groupBy(key).agg(n_salts.alias(n_salts_col))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    rows_per_task: int = ROWS_PER_TASK,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, spreading the hot keys of ``left`` across tasks.

    Rows with a hot key are salted, and the matching ``right`` rows are replicated for each salt.
    All other keys join as usual, so the limits on keys and salts never affect the result.
    If given, ``census`` is used to count keys: a cheaper DataFrame with similar key counts.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join can't be salted")
    salt_counts = _salts_per_key(
        left if census is None else census, key, rows_per_task, "_salts"
    )
    hot_keys = _broadcast_hot_keys(salt_counts, F.col("_salts"), key)
    salted = _assign_salt(left.join(hot_keys, key, "left"), "_salt", "_salts")
    replicated = _replicate_per_salt(
        right.join(hot_keys, key, "left"), "_salt", "_salts"
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt", "_salts")


def grid_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Run an inner join that partitions each hot key into grid cells of ``pairs_per_task`` pairs.

    ``left`` rows are replicated along a grid row and ``right`` rows along a grid column, so each
    pair matches exactly once.
    """
    rows_per_salt = isqrt(pairs_per_task)
    grid_shapes = _salts_per_key(left, key, rows_per_salt, "_n_rows").join(
        _salts_per_key(right, key, rows_per_salt, "_n_columns"), key
    )
    hot_keys = _broadcast_hot_keys(
        grid_shapes, F.col("_n_rows") * F.col("_n_columns"), key
    )
    row_axis = ("_row", "_n_rows")
    col_axis = ("_column", "_n_columns")
    salted_left = _replicate_per_salt(
        _assign_salt(left.join(hot_keys, key, "left"), *row_axis), *col_axis
    )
    salted_right = _replicate_per_salt(
        _assign_salt(right.join(hot_keys, key, "left"), *col_axis), *row_axis
    )
    # The inputs are small relative to the output, so AQE would coalesce them into one partition.
    join_keys = [key, "_row", "_column"]
    n_partitions = shuffle_partitions(left.sparkSession)
    return (
        salted_left.repartition(n_partitions, *join_keys)
        .join(salted_right, join_keys)
        .drop(*row_axis, *col_axis)
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    limit: int = BROADCAST_BYTES,
    census: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` fits in ``limit`` bytes, otherwise a salted join."""
    if fits_broadcast(lookup_df, limit):
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how, census=census)


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_chunk: int = ROWS_PER_TASK
) -> DataFrame:
    """Run an inner join on a key that has duplicates on both sides.

    Duplicate rows are collapsed to a count before the join, then expanded again in chunks spread
    across the cluster, so no single task has to emit the full cross product of a hot key.
    """
    matches = grid_join(
        left.groupBy(*left.columns).agg(F.count("*").alias("_left")),
        right.groupBy(*right.columns).agg(F.count("*").alias("_right")),
        key,
        rows_per_chunk,
    )
    columns = matches.drop("_left", "_right").columns
    remaining_counts = F.sequence(
        F.col("_left") * F.col("_right"), F.lit(1), F.lit(-rows_per_chunk)
    )
    copy_indices = F.sequence(F.lit(1), F.least("_due", F.lit(rows_per_chunk)))
    return (
        matches.select(*columns, F.explode(remaining_counts).alias("_due"))
        .repartition(shuffle_partitions(left.sparkSession), *columns, "_due")
        .withColumn("_copy", F.explode(copy_indices))
        .select(*columns)
    )
