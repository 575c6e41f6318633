"""Compare predictions for new images with hand-labelled ground truth, by normalized path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import nan_to_null
from breedlens.operators.joins import many_to_many_join, salted_join
from breedlens.operators.keys import (
    count_path_references,
    union_by_name,
    with_normalized_paths,
)
from breedlens.operators.labels import ClassMap
from breedlens.operators.metrics import class_metrics
from breedlens.operators.ranking import first_per_group, top_per_group
from breedlens.schemas import PATH, require_columns

PANEL_SIZE = 12
ERROR_FLAGS = ("missing", "repeated", "fileless")


def clean_predictions(predictions: DataFrame) -> DataFrame:
    require_columns(predictions, "the predictions table", PATH, "predicted_label")
    return with_normalized_paths(predictions)


def clean_truth(ground_truth: DataFrame) -> DataFrame:
    require_columns(ground_truth, "the truth sheet", PATH, "breed")
    return with_normalized_paths(ground_truth).select(
        PATH, F.col("breed").alias("real_breed")
    )


def is_correct() -> Column:
    return (F.col("predicted_label") == F.col("real_breed")).alias("correct")


def latest_per_path(predictions: DataFrame) -> DataFrame:
    """Keep the latest row per path.

    Ties are broken by highest confidence (treating NaN as null), then by ascending label.
    """
    df = predictions.withColumn("confidence", nan_to_null(F.col("confidence")))
    order_cols = [
        F.desc("scored_at"),
        F.desc_nulls_last("confidence"),
        "predicted_label",
    ]
    return first_per_group(df, [PATH], order_cols)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    return latest_per_path(clean_predictions(predictions))


def join_predictions_with_truth(
    predictions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Join every prediction to every ground truth entry for the same image."""
    cleaned_predictions = clean_predictions(predictions).select(
        PATH, "predicted_label", "confidence"
    )
    return many_to_many_join(
        cleaned_predictions, clean_truth(ground_truth), PATH
    ).select("*", is_correct())


def compute_coverage(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Report whether each image has a prediction, a ground truth entry or both."""
    counts = count_path_references(
        n_predictions=clean_predictions(predictions), n_truths=clean_truth(ground_truth)
    )
    status = (
        F.when(F.col("n_truths") == 0, "prediction_only")
        .when(F.col("n_predictions") == 0, "truth_only")
        .otherwise("both")
    )
    return counts.withColumn("status", status)


def get_unambiguous_truth(ground_truth: DataFrame, class_map: ClassMap) -> DataFrame:
    """Return the ``real_breed`` of each image labelled with exactly one known breed."""
    return (
        clean_truth(ground_truth)
        .filter(F.col("real_breed").isin(*class_map.labels))
        .groupBy(PATH)
        .agg(
            F.min("real_breed").alias("real_breed"), F.max("real_breed").alias("_other")
        )
        .filter(F.col("real_breed") == F.col("_other"))
        .drop("_other")
    )


def compute_breed_metrics(
    predictions: DataFrame, ground_truth: DataFrame, class_map_df: DataFrame
) -> DataFrame:
    """Compute per-breed precision, recall and F1 for latest predictions with unambiguous labels."""
    class_map = ClassMap.from_table(class_map_df)
    unambiguous_truth = get_unambiguous_truth(
        ground_truth, class_map
    ).withColumnRenamed("real_breed", "label")
    pairs = get_latest_predictions(predictions).join(unambiguous_truth, PATH)
    metrics = class_metrics(pairs.withColumnRenamed("predicted_label", "predicted"))
    breed_metrics = metrics.withColumnRenamed("label", "breed")
    return class_map_df.select("breed").join(breed_metrics, "breed", "left").fillna(0)


def get_least_confident(predictions: DataFrame, limit: int = PANEL_SIZE) -> DataFrame:
    """Return each breed's least confident latest predictions, ignoring null or NaN confidence."""
    valid_predictions = predictions.filter(nan_to_null(F.col("confidence")).isNotNull())
    ranked = top_per_group(
        get_latest_predictions(valid_predictions),
        ["predicted_label"],
        ["confidence", PATH],
        limit,
    )
    return ranked.select("predicted_label", "place", PATH, "confidence")


def validate_review_entries(
    review_lists: DataFrame,
    predictions: DataFrame,
    ground_truth: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Return one row per review list and path, with ``ERROR_FLAGS`` and predicted and true breed.

    Matches are counted rather than joined, so duplicates on both sides cause no join fan-out.
    """
    require_columns(review_lists, "the review lists", "list_id", "pos", PATH)
    present = F.lit(True)
    path_references = union_by_name(
        [
            clean_predictions(predictions).select(
                PATH, "predicted_label", present.alias("_scored")
            ),
            clean_truth(ground_truth).withColumn("_known", present),
            files.select(F.col("file_path").alias(PATH), present.alias("_stored")),
        ]
    )
    path_summary = path_references.groupBy(PATH).agg(
        (F.count("_scored") * F.count("_known")).alias("n_matches"),
        *(
            F.max(name).alias(name)
            for name in ("_stored", "predicted_label", "real_breed")
        ),
    )
    entries = (
        with_normalized_paths(review_lists)
        .groupBy("list_id", PATH)
        .agg(F.min("pos").alias("pos"), F.count("*").alias("n_listed"))
    )
    error_flags = {
        "missing": F.col("n_matches") == 0,
        "repeated": (F.col("n_matches") > 1) | (F.col("n_listed") > 1),
        "fileless": F.col("_stored").isNull(),
    }
    joined = salted_join(entries, path_summary, PATH, "left").fillna(0, ["n_matches"])
    return joined.withColumns(error_flags).drop("_stored")


def _has_error() -> Column:
    return F.greatest(*ERROR_FLAGS)


def filter_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return one row per entry that failed validation, regardless of the length of its list."""
    return entries.filter(_has_error()).select("list_id", PATH, *ERROR_FLAGS)


def summarize_list_validation(entries: DataFrame) -> DataFrame:
    """Return one row per list, with invalid paths by error type. Valid paths are only counted."""
    paths_by_error = (
        F.sort_array(F.collect_list(F.when(F.col(flag), F.col(PATH)))).alias(
            f"{flag}_paths"
        )
        for flag in ERROR_FLAGS
    )
    return entries.groupBy("list_id").agg(
        F.sum("n_listed").alias("n_expected"),
        F.sum("n_matches").alias("n_found"),
        *paths_by_error,
        F.every(~_has_error()).alias("passes"),
    )


def build_comparison(entries: DataFrame) -> DataFrame:
    """Return the predicted breed, true breed and a caption for entries in lists with no errors."""
    invalid_lists = filter_invalid_entries(entries).select("list_id").distinct()
    title = F.format_string(
        "Predicted: %s\nReal: %s",
        "predicted_label",
        F.coalesce("real_breed", F.lit("")),
    )
    comparison = entries.select("list_id", "pos", PATH, "predicted_label", "real_breed")
    return salted_join(comparison, invalid_lists, "list_id", "anti").withColumn(
        "title", title
    )
