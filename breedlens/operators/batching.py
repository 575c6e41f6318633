"""Mini-batch assignment: reshuffled each epoch for training, sorted by path for evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import floor_div
from breedlens.operators.ranking import (
    assign_shuffled_positions,
    assign_sorted_positions,
)
from breedlens.operators.splits import labelled_rows
from breedlens.operators.weights import filter_train_rows
from breedlens.schemas import BATCH_SIZE, HELD_OUT_SPLITS, PATH, SEED


def expand_training_epochs(images: DataFrame, epochs: int = 10) -> DataFrame:
    """Return one row per distinct training path and epoch. Epochs start at 1."""
    if epochs < 1:
        raise ValueError("there must be at least one epoch")
    paths = filter_train_rows(images).select(PATH).distinct()
    return paths.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))


def shuffle_into_batches(
    df: DataFrame,
    key_cols: Sequence[str] = (PATH,),
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``pos`` and ``batch_no``, reshuffling the full dataset for each ``epoch``."""
    indexed = assign_shuffled_positions(df, key_cols, seed, ["epoch"])
    return indexed.withColumn("batch_no", floor_div(F.col("pos"), batch_size))


def aggregate_batches(
    df: DataFrame, group_cols: Sequence[str], **array_cols: str
) -> DataFrame:
    """Return one row per batch, collecting each of ``array_cols`` into an array in ``pos`` order."""
    members = F.sort_array(F.collect_list(F.struct("pos", *array_cols.values())))
    batches = df.groupBy(*group_cols, "batch_no").agg(members.alias("members"))
    return batches.select(
        *group_cols,
        "batch_no",
        F.size("members").alias("n_rows"),
        *(
            F.col(f"members.{column}").alias(name)
            for name, column in array_cols.items()
        ),
    )


def build_holdout_batches(images: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch the val and test images in path order, with aligned path and label arrays."""
    indexed = assign_sorted_positions(
        labelled_rows(images, HELD_OUT_SPLITS), [PATH, "label"], ["split"]
    )
    indexed = indexed.withColumn("batch_no", floor_div(F.col("pos"), batch_size))
    return aggregate_batches(indexed, ["split"], paths=PATH, labels="label")
