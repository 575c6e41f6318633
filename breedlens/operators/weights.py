"""Balanced class weights: every class contributes equally to the loss, regardless of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.operators.joins import lookup_join
from breedlens.schemas import N_CLASSES


def filter_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "train")


def with_balanced_weight(class_counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``weight`` = N / (k * ``count_col``), for N total rows across k non-empty classes."""
    totals = F.struct(
        F.sum(count_col).alias("rows"),
        F.count_if(F.col(count_col) > 0).alias("classes"),
    )
    weight = F.try_divide(F.col("_all.rows"), F.col("_all.classes") * F.col(count_col))
    with_totals = class_counts.withColumn("_all", class_counts.agg(totals).scalar())
    return with_totals.select(*class_counts.columns, weight.alias("weight"))


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and weight of each label in the train split, keyed by label value."""
    class_counts = (
        filter_train_rows(df).groupBy("label").agg(F.count("*").alias("n_rows"))
    )
    return with_balanced_weight(class_counts, "n_rows")


def model_class_weights(df: DataFrame, n_classes: int = N_CLASSES) -> dict[int, float]:
    """Collect the weights of labels in the model's output range (at most ``n_classes`` entries)."""
    weights = compute_class_weights(df).filter(F.col("label").between(0, n_classes - 1))
    return dict(sorted(weights.select("label", "weight").collect()))


def with_sample_weights(df: DataFrame) -> DataFrame:
    """Return the train rows with their class ``weight`` added."""
    weights = compute_class_weights(df).drop("n_rows")
    return lookup_join(filter_train_rows(df), weights, "label", "inner").select(
        *df.columns, "weight"
    )
