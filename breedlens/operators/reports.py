"""Reports on finished training runs, built from their stored scores and the images table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from breedlens.functions.numbers import format_decimal, floor_div
from breedlens.operators.history import stopping_points
from breedlens.operators.joins import prefilter_by_keys
from breedlens.operators.labels import ClassMap
from breedlens.operators.metrics import confusion_rows, overall_metrics
from breedlens.operators.ranking import first_per_group
from breedlens.operators.scores import MODEL_KEY, PASS_KEY, join_scores_with_truth
from breedlens.schemas import HELD_OUT_SPLITS, N_CLASSES, PATH

_EPOCH_KEY = (*MODEL_KEY, "epoch")


def _pairs_for_splits(
    scores: DataFrame, images: DataFrame, n_classes: int, *splits: str
) -> DataFrame:
    return join_scores_with_truth(
        scores, images.filter(F.col("split").isin(*splits)), n_classes
    )


def _test_pairs(scores: DataFrame, images: DataFrame, n_classes: int) -> DataFrame:
    """Join scores to test labels, filtering before the shuffle as few scores are for test images."""
    test_scores = prefilter_by_keys(
        scores, images.filter(F.col("split") == "test"), PATH
    )
    return _pairs_for_splits(test_scores, images, n_classes, "test")


def _val_metrics(scores: DataFrame, images: DataFrame, n_classes: int) -> DataFrame:
    return overall_metrics(
        _pairs_for_splits(scores, images, n_classes, "val"), _EPOCH_KEY, n_classes
    )


def _last_epoch(epochs: DataFrame) -> DataFrame:
    return first_per_group(epochs, MODEL_KEY, [F.desc("epoch")])


def final_confusion_matrices(
    scores: DataFrame, images: DataFrame, class_map: ClassMap
) -> DataFrame:
    """Return each model's test confusion ``matrix`` for the last epoch at which it was tested."""
    pairs_by_epoch = _test_pairs(scores, images, len(class_map)).groupBy(*_EPOCH_KEY)
    return _last_epoch(pairs_by_epoch.agg(confusion_rows(class_map).alias("matrix")))


def rank_models(
    scores: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Rank the models in each run by their latest validation accuracy."""
    final_metrics = _last_epoch(_val_metrics(scores, images, n_classes))
    rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("accuracy"), "model")
    )
    return final_metrics.select(
        *_EPOCH_KEY, "n_pairs", "accuracy", "weighted_f1", rank.alias("place")
    )


def build_summary_lines(
    scores: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Format val and test accuracy for each model's last epoch, using 0 if there are no pairs."""
    expected_evals = (
        scores.groupBy(*MODEL_KEY)
        .agg(F.max("epoch").alias("epoch"))
        .withColumn("split", F.explode(F.lit(list(HELD_OUT_SPLITS))))
    )
    metrics = overall_metrics(
        _pairs_for_splits(scores, images, n_classes, *HELD_OUT_SPLITS),
        PASS_KEY,
        n_classes,
    )
    final_metrics = expected_evals.join(metrics, list(PASS_KEY), "left").fillna(
        0, ["n_pairs", "n_hits", "accuracy"]
    )

    # Round half up to basis points using integer counts; a double could round ties the wrong way.
    denominator = F.greatest("n_pairs", F.lit(1))
    basis_points = floor_div(20_000 * F.col("n_hits") + denominator, 2 * denominator)
    formatted_values = format_decimal(basis_points, 4), format_decimal(basis_points, 2)
    line = F.format_string(
        "%s - %s accuracy: %s (%s%%)", "model", "split", *formatted_values
    )
    return final_metrics.select(
        *MODEL_KEY, "split", "epoch", "n_pairs", "accuracy", line.alias("report_line")
    )


def restoring_gains(
    metrics_log: DataFrame,
    scores: DataFrame,
    images: DataFrame,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Compare validation accuracy at early stopping's restored (best) epoch and its stop epoch."""
    stopping_epochs = (
        stopping_points(metrics_log)
        .filter(F.col("best_epoch").isNotNull())
        .join(scores.select(*MODEL_KEY).distinct(), list(MODEL_KEY))
    )
    val_metrics = _val_metrics(scores, images, n_classes)
    epoch_cols = {"restored_accuracy": "best_epoch", "stop_accuracy": "stop_epoch"}
    accuracies = (
        F.max(F.when(F.col("epoch") == F.col(epoch_col), F.col("accuracy"))).alias(name)
        for name, epoch_col in epoch_cols.items()
    )
    epoch_metrics = stopping_epochs.join(val_metrics, list(MODEL_KEY), "left")
    return epoch_metrics.groupBy(*MODEL_KEY, *epoch_cols.values()).agg(*accuracies)


def build_test_metric_entries(
    scores: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Build metrics log entries with the accuracy and weighted F1 of every test evaluation."""
    logged_at = F.max("scored_at").alias("logged_at")
    test_metrics = overall_metrics(
        _test_pairs(scores, images, n_classes), PASS_KEY, n_classes, logged_at
    )
    return test_metrics.withColumnsRenamed(
        {"split": "stage", "weighted_f1": "f1"}
    ).unpivot(
        ["run_id", "logged_at", "model", "stage", "epoch"],
        ["accuracy", "f1"],
        "metric",
        "metric_value",
    )
