"""Create, load and summarize train, validation and test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.draws import uniform
from breedlens.functions.numbers import ceil_div, floor_div, widen_count
from breedlens.operators.labels import label_as_string, map_lookup
from breedlens.operators.ranking import (
    assign_shuffled_positions,
    assign_sorted_positions,
)
from breedlens.operators.weights import with_balanced_weight
from breedlens.runtime import materialize
from breedlens.schemas import N_CLASSES, PATH, SEED, SPLITS, InputError

FEW_CLASSES = 10_000


@dataclass(frozen=True)
class SplitRatios:
    """Split sizes as percentages. The train row count is rounded down first, then val."""

    train: int = 70
    val: int = 15
    test: int = 15

    def __post_init__(self) -> None:
        shares = (self.train, self.val, self.test)
        if min(shares) < 0 or sum(shares) != 100 or self.train == 100:
            raise InputError(
                f"shares must add up to 100 and hold some rows out, not {shares}"
            )

    def of_the_rest(self) -> dict[str, tuple[int, int]]:
        """Return the train fraction of all rows and the val fraction of the remaining rows."""
        return {"n_train": (self.train, 100), "n_val": (self.val, self.val + self.test)}


def _allocate_local(
    class_counts: list[int], numerator: int, denominator: int
) -> list[int]:
    """Allocate a fraction of all rows to classes by largest remainder, breaking ties by index."""
    total = sum(class_counts)
    target_count = total * numerator // denominator
    allocations = [divmod(target_count * count, total or 1) for count in class_counts]
    remainder_order = sorted(
        range(len(class_counts)), key=lambda index: -allocations[index][1]
    )
    round_up_indices = set(
        remainder_order[: target_count - sum(quota for quota, _ in allocations)]
    )
    return [
        quota + (index in round_up_indices)
        for index, (quota, _) in enumerate(allocations)
    ]


def _compute_quotas_local(
    class_counts: list[int], shares: SplitRatios
) -> dict[str, list[int]]:
    quotas = {}
    for quota_col, fraction in (shares.of_the_rest() | {"n_test": (1, 1)}).items():
        quotas[quota_col] = _allocate_local(class_counts, *fraction)
        class_counts = [
            count - quota for count, quota in zip(class_counts, quotas[quota_col])
        ]
    return quotas


def _allocate_distributed(
    class_counts: DataFrame,
    label: str,
    quota_col: str,
    numerator: int,
    denominator: int,
) -> DataFrame:
    """Allocate by largest remainder in Spark, moving each quota from ``n_rows`` to ``quota_col``."""
    total = class_counts.agg(F.sum("n_rows")).first()[0]
    target_count = total * numerator // denominator
    scaled_count = widen_count(F.lit(target_count)) * widen_count(F.col("n_rows"))
    allocations = class_counts.withColumns(
        {quota_col: floor_div(scaled_count, total), "_turn": -(scaled_count % total)}
    )
    n_unallocated = target_count - allocations.agg(F.sum(quota_col)).first()[0]
    return (
        assign_sorted_positions(allocations, ["_turn", label])
        .withColumn(
            quota_col, F.col(quota_col) + (F.col("pos") < n_unallocated).cast("bigint")
        )
        .withColumn("n_rows", F.col("n_rows") - F.col(quota_col))
        .drop("_turn", "pos")
    )


def split_quotas(
    class_counts: DataFrame, label: str = "label", shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Divide each class's ``n_rows`` into ``n_train``, ``n_val`` and ``n_test``.

    Quotas are computed on the driver for up to ``FEW_CLASSES`` classes, and in Spark beyond that.
    """
    local_counts = (
        class_counts.select(label, "n_rows")
        .orderBy(label)
        .limit(FEW_CLASSES + 1)
        .toArrow()
    )
    if len(local_counts) > FEW_CLASSES:
        remaining = materialize(class_counts)
        for quota_col, fraction in shares.of_the_rest().items():
            remaining = _allocate_distributed(remaining, label, quota_col, *fraction)
        return remaining.select(
            label, "n_train", "n_val", F.col("n_rows").alias("n_test")
        )

    quotas = local_counts.select([label])
    for quota_col, values in _compute_quotas_local(
        local_counts["n_rows"].to_pylist(), shares
    ).items():
        quotas = quotas.append_column(quota_col, pa.array(values, pa.int64()))
    return class_counts.sparkSession.createDataFrame(quotas)


def _split_for_position(
    place: Column, train: Column | int, val: Column | int
) -> Column:
    return (
        F.when(place < train, "train")
        .when(place < train + val, "val")
        .otherwise("test")
    )


def assign_splits(
    rows: DataFrame,
    key: Sequence[str],
    label: str = "label",
    shares: SplitRatios = SplitRatios(),
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split`` with exact class sizes. Rows are shuffled once, in even buckets."""
    positioned_df = assign_shuffled_positions(
        rows,
        key,
        seed,
        [label],
        lambda class_counts: split_quotas(class_counts, label, shares),
    )
    split = _split_for_position(F.col("pos"), F.col("n_train"), F.col("n_val"))
    return positioned_df.select(*rows.drop("split").columns, split.alias("split"))


def assign_splits_from_counts(
    rows: DataFrame,
    key: Sequence[str],
    class_counts: Mapping[int, int],
    shares: SplitRatios,
    seed: int,
) -> DataFrame:
    """Like ``assign_splits``, but use known row counts per ``label`` to avoid recounting."""
    labels = sorted(class_counts)
    quotas = _compute_quotas_local([class_counts[label] for label in labels], shares)
    train, val = (
        map_lookup(F.col("label"), dict(zip(labels, quotas[quota_col])), "bigint")
        for quota_col in ("n_train", "n_val")
    )
    split = _split_for_position(F.col("pos"), train, val).alias("split")
    positioned_df = assign_shuffled_positions(
        rows, key, seed, ["label"], n_groups=len(labels)
    )
    return positioned_df.select(*rows.drop("split").columns, split)


def assign_stable_splits(
    rows: DataFrame,
    key: str = PATH,
    shares: SplitRatios = SplitRatios(),
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing the key. Sizes are approximate, but a row's split never changes."""
    percent = 100 * uniform(seed, "split", key)
    return rows.withColumn(
        "split", _split_for_position(percent, shares.train, shares.val)
    )


def plan_splits(
    images: DataFrame, class_map: DataFrame, shares: SplitRatios = SplitRatios()
) -> DataFrame:
    """Return the per-class sizes that ``assign_splits`` would produce, with training weights."""
    class_counts = images.groupBy("label").agg(F.count("*").alias("n_rows"))
    quotas = with_balanced_weight(
        split_quotas(class_counts, "label", shares), "n_train"
    )
    return class_map.join(quotas, "label", "left").fillna(
        0, ["n_train", "n_val", "n_test"]
    )


def select_split(images: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, without deduplication."""
    if split not in SPLITS:
        raise InputError(f"the split must be one of {', '.join(SPLITS)}, not {split!r}")
    return images.filter(F.col("split") == split).select(
        PATH, "breed", "label", label_as_string()
    )


def labelled_rows(
    images: DataFrame, splits: Sequence[str] = SPLITS, n_classes: int | None = None
) -> DataFrame:
    """Return the distinct (path, label, split) rows in ``splits``.

    If ``n_classes`` is given, keep only labels within the model's range.
    """
    rows = images.filter(F.col("split").isin(*splits))
    if n_classes is not None:
        rows = rows.filter(F.col("label").between(0, n_classes - 1))
    return rows.select(PATH, "label", "split").distinct()


def count_splits(images: DataFrame, batch_sizes: Sequence[int] = (16, 32)) -> DataFrame:
    """Count each split's rows, distinct paths and steps per epoch. A partial batch is one step."""
    counts = images.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.count_distinct(PATH).alias("n_paths")
    )
    row_share = F.col("n_rows") / images.select(F.count("*")).scalar()
    steps = {f"steps_{size}": ceil_div(F.col("n_rows"), size) for size in batch_sizes}
    return counts.withColumns({"row_share": row_share, **steps})


def count_classes(images: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Cross-tabulate splits and labels: one row per split and one count column per label."""
    label = F.col("label")
    return images.groupBy("split").agg(
        *(
            F.count_if(label == index).alias(f"label_{index}")
            for index in range(n_classes)
        )
    )
