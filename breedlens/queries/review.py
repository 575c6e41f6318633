"""Queries that compare stored predictions for new images with manually labelled ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breedlens.operators import figures, review
from breedlens.plans.comparison import compare_with_truth
from breedlens.queries.paths import CLEAN_TABLES_SQL
from breedlens.sources.inputs import read_table, read_tables
from breedlens.sources.workspace import create_isolated_run

_PREDICTIONS_AND_TRUTH = ("stored_predictions", "real_breeds")
_REVIEW_TABLES = ("review_lists", *_PREDICTIONS_AND_TRUTH, "image_files")

# CTEs: matches (predictions joined to ground truth) and verdicts (review list validation results).
REVIEW_SQL = f"""{CLEAN_TABLES_SQL},
matches AS (SELECT p.*, breed AS real_breed, predicted_label = breed AS correct
            FROM clean_stored_predictions p JOIN clean_real_breeds USING (image_file_path)),
entries AS (
    SELECT list_id, image_file_path AS path, count(*) AS listed,
           (SELECT count(*) FROM matches m WHERE m.image_file_path = l.image_file_path) AS found,
           image_file_path IN (SELECT file_path FROM image_files) AS on_file
    FROM clean_review_lists l GROUP BY list_id, image_file_path),
verdicts AS (
    SELECT list_id, sum(listed)::BIGINT AS n_expected, sum(found)::BIGINT AS n_found,
           coalesce(list(path ORDER BY path) FILTER (found = 0), []) AS missing_paths,
           coalesce(list(path ORDER BY path) FILTER (found > 1 OR listed > 1), [])
               AS repeated_paths,
           coalesce(list(path ORDER BY path) FILTER (NOT on_file), []) AS fileless_paths,
           len(missing_paths) + len(repeated_paths) + len(fileless_paths) = 0 AS passes
    FROM entries GROUP BY list_id)"""

# Deduplicates to the latest prediction per path, breaking ties by highest confidence, then label.
LATEST_ROW_SQL = """
QUALIFY row_number() OVER (PARTITION BY image_file_path ORDER BY scored_at DESC,
    CASE WHEN NOT isnan(confidence) THEN confidence END DESC NULLS LAST, predicted_label) = 1"""


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and true breeds, in list order, for each valid review list."""
    with create_isolated_run(spark) as run:
        return compare_with_truth(run, *read_tables(spark, data_dir, *_REVIEW_TABLES))


COMPARE_PREDICTIONS_SQL = f"""
WITH {REVIEW_SQL}
SELECT list_id, pos, image_file_path, predicted_label, real_breed,
       concat('Predicted: ', predicted_label, chr(10), 'Real: ', real_breed) AS title
FROM clean_review_lists JOIN verdicts USING (list_id) JOIN matches USING (image_file_path)
WHERE passes"""


def review_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each valid review list as SVG pages of 12 captioned images."""
    files_df = read_table(spark, data_dir, "image_files")
    return figures.draw_panels(compare_predictions(spark, data_dir), files_df)


def review_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each review list, reporting unmatched paths, duplicates and missing files."""
    entries_df = review.validate_review_entries(
        *read_tables(spark, data_dir, *_REVIEW_TABLES)
    )
    return review.summarize_list_validation(entries_df)


REVIEW_LIST_CHECK_SQL = f"WITH {REVIEW_SQL} SELECT * FROM verdicts"


def predictions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all stored predictions to the ground truth on normalized path."""
    return review.join_predictions_with_truth(
        *read_tables(spark, data_dir, *_PREDICTIONS_AND_TRUTH)
    )


PREDICTIONS_WITH_TRUTH_SQL = f"""
WITH {REVIEW_SQL}
SELECT image_file_path, predicted_label, confidence, real_breed, correct FROM matches"""


def prediction_truth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each image has a prediction, a ground-truth label or both."""
    return review.compute_coverage(
        *read_tables(spark, data_dir, *_PREDICTIONS_AND_TRUTH)
    )


PREDICTION_TRUTH_COVERAGE_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT image_file_path, coalesce(p.n, 0) AS n_predictions, coalesce(t.n, 0) AS n_truths,
       CASE WHEN t.n IS NULL THEN 'prediction_only' WHEN p.n IS NULL THEN 'truth_only'
            ELSE 'both' END AS status
FROM (SELECT image_file_path, count(*) AS n FROM clean_stored_predictions GROUP BY ALL) p
FULL JOIN (SELECT image_file_path, count(*) AS n FROM clean_real_breeds GROUP BY ALL) t
    USING (image_file_path)"""


def prediction_quality_by_breed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-breed precision, recall and F1 of the latest predictions for new images."""
    return review.compute_breed_metrics(
        *read_tables(spark, data_dir, *_PREDICTIONS_AND_TRUTH, "class_map")
    )


PREDICTION_QUALITY_BY_BREED_SQL = f"""
WITH {CLEAN_TABLES_SQL},
judged AS (
    SELECT predicted_label, truth FROM (SELECT * FROM clean_stored_predictions {LATEST_ROW_SQL})
    JOIN (SELECT image_file_path, min(breed) AS truth
          FROM clean_real_breeds JOIN class_map USING (breed)
          GROUP BY image_file_path HAVING count(DISTINCT breed) = 1) USING (image_file_path))
SELECT breed, count(*) FILTER (truth = breed) AS n_true,
       count(*) FILTER (predicted_label = breed) AS n_predicted,
       count(*) FILTER (predicted_label = truth) AS n_hits,
       n_hits / greatest(n_predicted, 1) AS class_precision,
       n_hits / greatest(n_true, 1) AS class_recall,
       2 * n_hits / greatest(n_true + n_predicted, 1) AS class_f1
FROM class_map LEFT JOIN judged ON breed IN (truth, predicted_label) GROUP BY breed"""


def least_confident_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 least confident predictions per breed, enough to fill a review panel."""
    return review.get_least_confident(read_table(spark, data_dir, "stored_predictions"))


LEAST_CONFIDENT_PREDICTIONS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT predicted_label, row_number() OVER (PARTITION BY predicted_label
                                           ORDER BY confidence, image_file_path)::INT AS place,
       image_file_path, confidence
FROM (SELECT * FROM clean_stored_predictions WHERE NOT isnan(confidence) {LATEST_ROW_SQL})
QUALIFY place <= 12"""
