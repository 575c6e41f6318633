"""Derive predictions from stored model scores and join them to the ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import argmax, is_valid_vector
from breedlens.operators.joins import lookup_join
from breedlens.operators.labels import ClassMap
from breedlens.schemas import N_CLASSES, PATH

MODEL_KEY = ("run_id", "model")
PASS_KEY = ("run_id", "model", "epoch", "split")


def with_prediction(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``predicted`` and ``confidence`` from ``probs``. Both are null for an invalid vector."""
    probs = F.col("probs")
    is_valid = is_valid_vector(probs, n_classes)
    return df.withColumns(
        {
            "predicted": F.when(is_valid, argmax(probs)),
            "confidence": F.when(is_valid, F.array_max(probs)),
        }
    )


def with_breed(
    df: DataFrame, class_map: ClassMap, n_classes: int | None = None
) -> DataFrame:
    """Apply ``with_prediction`` and add the breed name as ``predicted_label``."""
    predictions = with_prediction(df, n_classes or len(class_map))
    return predictions.withColumn(
        "predicted_label", class_map.breed_of(F.col("predicted"))
    )


def deduplicate_scores(scores: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Return distinct valid scores with their ``predicted`` label, for batch or streaming input.

    Duplicate deliveries of a score are dropped; rescoring an image counts as a new score.
    """
    # Grouping by scalar columns uses codegen; grouping by a float array does not.
    prob_cols = {f"_p{label}": F.get("probs", label) for label in range(n_classes)}
    return (
        scores.filter(is_valid_vector(F.col("probs"), n_classes))
        .withColumns(prob_cols)
        .select(*MODEL_KEY, "epoch", PATH, "scored_at", *prob_cols)
        .distinct()
        .withColumn("probs", F.array(*prob_cols))
        .withColumn("predicted", argmax(F.col("probs")))
        .drop(*prob_cols)
    )


def get_ground_truth(images: DataFrame) -> DataFrame:
    return images.distinct().select(PATH, "split", "label")


def join_scores_with_truth(
    scores: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Join distinct valid scores to the distinct rows of the images table by path.

    Duplicates are dropped before the first shuffle, and the join for a hot key is spread across
    several tasks.
    """
    distinct_scores = deduplicate_scores(scores, n_classes)
    return lookup_join(
        distinct_scores, get_ground_truth(images), PATH, "inner", census=scores
    )


def count_unmatched_scores(
    scores: DataFrame, images: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return one row counting all scores, invalid scores and valid scores without ground truth."""
    is_valid = is_valid_vector(F.col("probs"), n_classes)
    path_counts = scores.groupBy(PATH).agg(
        F.count("*").alias("n"), F.count_if(is_valid).alias("sound")
    )
    known_paths = images.select(PATH, F.lit(True).alias("known")).distinct()
    totals = path_counts.join(known_paths, PATH, "left").agg(
        F.sum("n").alias("scores"),
        F.sum(F.col("n") - F.col("sound")).alias("damaged"),
        F.sum(F.when(F.col("known").isNull(), F.col("sound"))).alias("without_truth"),
    )
    return totals.fillna(0)


def confidence_quantiles(scores: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles of confidence, with a rank error of 0.05%."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        F.array_max("probs"), list(quantiles.values()), 2000
    )
    return (
        scores.filter(is_valid_vector(F.col("probs"), n_classes))
        .groupBy("model", "epoch")
        .agg(
            F.count("*").alias("n_scores"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_images_per_run(scores: DataFrame) -> DataFrame:
    """Count each run's scores and estimate its distinct images, with a standard error of 0.8%.

    The theta sketch keeps the 2^14 smallest hashes. It is exact up to that many images, and is
    unaffected by duplicates or row order.
    """
    # Hash first so that empty paths are counted; the sketch skips empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64(PATH), 14)
    return scores.groupBy("run_id").agg(
        F.count("*").alias("n_scores"),
        F.theta_sketch_estimate(sketch).alias("approx_images"),
    )
