"""Classification metrics over pairs of true ``label`` and ``predicted`` label, for any grouping.

All metrics are derived from counts that are partially aggregated before the shuffle, so large
groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import safe_divide
from breedlens.operators.labels import ClassMap, map_lookup
from breedlens.schemas import N_CLASSES

MIN_PROBABILITY = 1e-7
_COUNT_TYPES = ("true", "predicted", "hits")


def _precision_recall_f1(
    n_true: Column, n_predicted: Column, n_correct: Column
) -> dict[str, Column]:
    return {
        "precision": safe_divide(n_correct, n_predicted),
        "recall": safe_divide(n_correct, n_true),
        "f1": safe_divide(2 * n_correct, n_true + n_predicted),
    }


def confusion_cells(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix in long format, omitting empty cells."""
    return pairs.groupBy(*group_cols, "label", "predicted").agg(
        F.count("*").alias("n_pairs")
    )


def confusion_rows(class_map: ClassMap) -> Column:
    """Aggregate the full confusion matrix: one struct per true breed, one count per prediction."""

    def build_row(breed: str, label: int) -> Column:
        cells = (
            F.count_if(
                (F.col("label") == label) & (F.col("predicted") == predicted)
            ).alias("as_" + "_".join(name.lower().split()))
            for name, predicted in class_map.labels.items()
        )
        return F.struct(F.lit(breed).alias("true_breed"), *cells)

    return F.array(
        *(build_row(breed, label) for breed, label in class_map.labels.items())
    )


def class_metrics(pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each observed true or predicted label."""
    n_pairs = F.col("n_pairs")
    zero = F.lit(0).cast("bigint")
    n_correct = F.when(F.col("label") == F.col("predicted"), n_pairs).otherwise(zero)

    def build_count_struct(label_col: str, *counts: Column) -> Column:
        fields = (
            count.alias(name)
            for count, name in zip(counts, ("true", "predicted", "hits"))
        )
        return F.struct(F.col(label_col).alias("label"), *fields)

    count_structs = F.array(
        build_count_struct("label", n_pairs, zero, n_correct),
        build_count_struct("predicted", zero, n_pairs, zero),
    )
    counts = (
        confusion_cells(pairs, group_cols)
        .select(*group_cols, F.inline(count_structs))
        .groupBy(*group_cols, "label")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in ("true", "predicted", "hits"))
        )
    )
    metrics = _precision_recall_f1(
        F.col("n_true"), F.col("n_predicted"), F.col("n_hits")
    )
    return counts.withColumns(
        {f"class_{name}": value for name, value in metrics.items()}
    )


def metric_count_columns(n_classes: int) -> list[str]:
    per_class_cols = (
        f"n_{count_type}_{index}"
        for index in range(n_classes)
        for count_type in _COUNT_TYPES
    )
    return ["n_pairs", "n_hits", *per_class_cols]


def aggregate_metric_counts(
    pairs: DataFrame,
    group_cols: Sequence[str] = (),
    n_classes: int = N_CLASSES,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate the counts used by ``overall_metrics``. They are additive across batches."""
    label = F.col("label")
    predicted = F.col("predicted")
    conditions = [F.lit(True), label == predicted]
    for index in range(n_classes):
        conditions += [
            label == index,
            predicted == index,
            (label == index) & (predicted == index),
        ]
    counts = (
        F.count_if(condition).alias(name)
        for condition, name in zip(conditions, metric_count_columns(n_classes))
    )
    return pairs.groupBy(*group_cols).agg(*counts, *extra_aggs)


def with_overall_metrics(counts: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    totals = {"accuracy": F.col("n_hits")}
    for index in range(n_classes):
        n_true, n_predicted, n_correct = (
            F.col(f"n_{count_type}_{index}") for count_type in _COUNT_TYPES
        )
        for name, value in _precision_recall_f1(n_true, n_predicted, n_correct).items():
            totals[f"weighted_{name}"] = (
                totals.get(f"weighted_{name}", 0) + n_true * value
            )
    # Support-weighted recall equals accuracy; reuse its count to avoid floating-point error.
    totals["weighted_recall"] = F.col("n_hits")
    means = {
        name: safe_divide(total, F.col("n_pairs")) for name, total in totals.items()
    }
    return counts.withColumns(means)


def overall_metrics(
    pairs: DataFrame,
    group_cols: Sequence[str] = (),
    n_classes: int = N_CLASSES,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    Runs as a single aggregation that also includes ``extra_aggs``. A true label outside the model's
    classes has no correct predictions and only contributes to ``n_pairs``.
    """
    metrics = with_overall_metrics(
        aggregate_metric_counts(pairs, group_cols, n_classes, *extra_aggs), n_classes
    )
    return metrics.drop(*metric_count_columns(n_classes)[2:])


def cross_entropy(
    pairs: DataFrame, class_weights: Mapping[int, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean cross-entropy loss, unweighted and class-weighted. Weights default to 1."""
    label = F.col("label")
    probability = F.get("probs", label).cast("double")
    clamped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    weight = F.coalesce(map_lookup(label, class_weights, "double"), F.lit(1.0))
    return (
        pairs.filter(probability.isNotNull())
        .withColumn("_loss", -F.log(clamped))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("_loss").alias("loss"),
            F.avg(F.col("_loss") * weight).alias("weighted_loss"),
        )
    )
