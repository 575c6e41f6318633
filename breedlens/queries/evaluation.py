"""Evaluation queries that compare stored model scores with the ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.operators import figures, metrics, reports, scores
from breedlens.operators.scores import MODEL_KEY, PASS_KEY
from breedlens.operators.weights import model_class_weights
from breedlens.plans.evaluation import align_scores, append_test_metrics
from breedlens.queries.history import EARLY_STOP_SQL
from breedlens.queries.training_data import CLASS_WEIGHTS_SQL
from breedlens.schemas import PATH
from breedlens.sources.inputs import read_classes, read_table, read_tables
from breedlens.sources.workspace import Workspace, create_isolated_run

# CTE decoded: adds predicted and confidence to each score row, both null for an invalid vector.
DECODED_SQL = """
decoded AS (
    SELECT *, CASE WHEN len(probs) = 4 AND len(list_filter(probs, lambda p: isfinite(p))) = 4
                   THEN list_max(probs) END AS confidence,
           CASE confidence WHEN probs[1] THEN 0 WHEN probs[2] THEN 1
                           WHEN probs[3] THEN 2 WHEN probs[4] THEN 3 END AS predicted
    FROM model_scores)"""

# CTEs: pairs (scores joined to ground truth), per_class (metrics by class) and passes (overall
# metrics for each evaluation pass).
PAIRS_SQL = f"""{DECODED_SQL},
pairs AS (SELECT * FROM (SELECT DISTINCT * FROM decoded WHERE predicted IS NOT NULL)
          JOIN (SELECT DISTINCT * FROM dataset_splits) USING (image_file_path)),
per_class AS (
    SELECT run_id, model, epoch, split, class AS label,
           count(*) FILTER (pairs.label = class) AS n_true,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (predicted = class AND pairs.label = class) AS n_hits,
           n_hits / greatest(n_predicted, 1) AS class_precision,
           n_hits / greatest(n_true, 1) AS class_recall,
           2 * n_hits / (n_true + n_predicted) AS class_f1
    FROM pairs, unnest(list_distinct([pairs.label, predicted])) AS classes(class)
    GROUP BY run_id, model, epoch, split, class),
passes AS (
    SELECT run_id, model, epoch, split, sum(n_true)::BIGINT AS n_pairs,
           sum(n_hits) / n_pairs AS accuracy,
           sum(n_true * class_precision) / n_pairs AS weighted_precision,
           sum(n_true * class_recall) / n_pairs AS weighted_recall,
           sum(n_true * class_f1) / n_pairs AS weighted_f1
    FROM per_class GROUP BY run_id, model, epoch, split)"""


def _read_scores_and_images(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "model_scores", "dataset_splits")


def _read_scores_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.join_scores_with_truth(*_read_scores_and_images(spark, data_dir))


def decode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored probability vector into a predicted label, breed name and confidence."""
    scores_df = read_table(spark, data_dir, "model_scores")
    decoded_df = scores.with_breed(scores_df, read_classes(spark, data_dir))
    return decoded_df.select(
        *MODEL_KEY, "epoch", PATH, "predicted", "predicted_label", "confidence"
    )


DECODE_SCORES_SQL = f"""
WITH {DECODED_SQL}
SELECT run_id, model, epoch, image_file_path, predicted, breed AS predicted_label, confidence
FROM decoded LEFT JOIN class_map ON label = predicted"""


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored scores to their ground truth on image path, never on row position."""
    with create_isolated_run(spark) as run:
        aligned_df = align_scores(run, *_read_scores_and_images(spark, data_dir))
    return aligned_df.select(
        *MODEL_KEY, "epoch", PATH, "scored_at", "split", "label", "predicted", "correct"
    )


ALIGN_PREDICTIONS_SQL = f"""
WITH {PAIRS_SQL}
SELECT run_id, model, epoch, image_file_path, scored_at, split, label, predicted,
       predicted = label AS correct
FROM pairs"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per run and evaluation pass."""
    return metrics.overall_metrics(
        _read_scores_with_truth(spark, data_dir), PASS_KEY
    ).drop("n_hits")


WEIGHTED_METRICS_SQL = f"WITH {PAIRS_SQL} SELECT * FROM passes"


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class and pass to find underperforming classes."""
    return metrics.class_metrics(_read_scores_with_truth(spark, data_dir), PASS_KEY)


PER_CLASS_METRICS_SQL = f"WITH {PAIRS_SQL} SELECT * FROM per_class"


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the confusion matrix of each evaluation pass in long format."""
    with create_isolated_run(spark) as run:
        return run.publish(
            "confusion",
            metrics.confusion_cells(_read_scores_with_truth(spark, data_dir), PASS_KEY),
        )


CONFUSION_MATRIX_SQL = f"""
WITH {PAIRS_SQL}
SELECT run_id, model, epoch, split, label, predicted, count(*) AS n_pairs FROM pairs GROUP BY ALL"""


def final_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's final test confusion matrix, zero-filled and labelled by breed."""
    classes = read_classes(spark, data_dir)
    matrices_df = reports.final_confusion_matrices(
        *_read_scores_and_images(spark, data_dir), classes
    )
    return matrices_df.select(*MODEL_KEY, "epoch", F.inline("matrix"))


FINAL_CONFUSION_TABLE_SQL = f"""
WITH {PAIRS_SQL},
final AS (SELECT * FROM pairs WHERE split = 'test'
          QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, model))
SELECT run_id, model, epoch, c.breed AS true_breed,
       count(*) FILTER (f.label = c.label AND predicted = 0) AS as_dalmatian,
       count(*) FILTER (f.label = c.label AND predicted = 1) AS as_golden_retriever,
       count(*) FILTER (f.label = c.label AND predicted = 2) AS as_pug,
       count(*) FILTER (f.label = c.label AND predicted = 3) AS as_rottweiler
FROM final f, class_map c GROUP BY run_id, model, epoch, c.breed"""


def confusion_heat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each model's final test confusion matrix as an SVG heat map."""
    classes = read_classes(spark, data_dir)
    matrices_df = reports.final_confusion_matrices(
        *_read_scores_and_images(spark, data_dir), classes
    )
    return figures.draw_heat_maps(matrices_df)


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-weighted cross-entropy per pass from stored probabilities."""
    weights = model_class_weights(read_table(spark, data_dir, "dataset_splits"))
    return metrics.cross_entropy(
        _read_scores_with_truth(spark, data_dir), weights, PASS_KEY
    )


CROSS_ENTROPY_LOSS_SQL = f"""
WITH {PAIRS_SQL},
losses AS (SELECT *, -ln(least(greatest(probs[label + 1]::DOUBLE, 1e-7), 1 - 1e-7)) AS own
           FROM pairs WHERE label BETWEEN 0 AND 3)
SELECT run_id, model, epoch, split, count(*) AS n_pairs, avg(own) AS loss,
       sum(own * coalesce(weight, 1)) / count(*) AS weighted_loss
FROM losses LEFT JOIN ({CLASS_WEIGHTS_SQL}) USING (label) GROUP BY ALL"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models in each run by final validation accuracy."""
    return reports.rank_models(*_read_scores_and_images(spark, data_dir))


MODEL_COMPARISON_SQL = f"""
WITH {PAIRS_SQL}
SELECT run_id, model, epoch, n_pairs, accuracy, weighted_f1,
       row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, model)::INT AS place
FROM (SELECT * FROM passes WHERE split = 'val'
      QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id, model))"""


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each model's final validation and test accuracy as readable summary lines."""
    return reports.build_summary_lines(*_read_scores_and_images(spark, data_dir))


EVALUATION_REPORT_SQL = f"""
WITH {PAIRS_SQL},
due AS (SELECT run_id, model, max(epoch) AS epoch, unnest(['val', 'test']) AS split
        FROM model_scores GROUP BY run_id, model),
counts AS (
    SELECT run_id, model, split, epoch, count(label) AS n_pairs, greatest(n_pairs, 1) AS n,
           count(*) FILTER (label = predicted) AS hits,
           10000 * hits // n + (2 * (10000 * hits % n) >= n)::INT AS units
    FROM due LEFT JOIN pairs USING (run_id, model, epoch, split)
    GROUP BY run_id, model, split, epoch)
SELECT run_id, model, split, epoch, n_pairs, hits / n AS accuracy,
       printf('%s - %s accuracy: %.4f (%.2f%%)', model, split, units / 10000, units / 100)
           AS report_line
FROM counts"""


def restored_epoch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation accuracy at the restored best epoch and at the stopping epoch."""
    metrics_df = read_table(spark, data_dir, "run_metrics")
    return reports.restoring_gains(
        metrics_df, *_read_scores_and_images(spark, data_dir)
    )


RESTORED_EPOCH_ACCURACY_SQL = f"""
WITH {PAIRS_SQL}
SELECT run_id, model, best_epoch, stop_epoch,
       (SELECT accuracy FROM passes p WHERE p.run_id = s.run_id AND p.model = s.model
        AND split = 'val' AND epoch = best_epoch) AS restored_accuracy,
       (SELECT accuracy FROM passes p WHERE p.run_id = s.run_id AND p.model = s.model
        AND split = 'val' AND epoch = stop_epoch) AS stop_accuracy
FROM ({EARLY_STOP_SQL}) s SEMI JOIN model_scores USING (run_id, model)
WHERE best_epoch IS NOT NULL"""


def run_metrics_append(
    spark: SparkSession, data_dir: str, attempts: int = 2
) -> DataFrame:
    """Idempotently append test metrics to a copy of the metrics log and return the new rows."""
    metrics_log = Workspace.fresh(spark).metrics
    existing_df = read_table(spark, data_dir, "run_metrics")
    metrics_log.replace(existing_df)
    for _ in range(attempts):
        append_test_metrics(metrics_log, *_read_scores_and_images(spark, data_dir))
    is_test_stage = F.col("stage") == "test"
    return (
        metrics_log.read()
        .filter(is_test_stage)
        .exceptAll(existing_df.filter(is_test_stage))
    )


RUN_METRICS_APPEND_SQL = f"""
WITH {PAIRS_SQL}
SELECT * FROM (
    SELECT run_id, logged_at, model, split AS stage, epoch, unnest(['accuracy', 'f1']) AS metric,
           unnest([accuracy, weighted_f1]) AS metric_value
    FROM passes JOIN (SELECT run_id, model, epoch, split, max(scored_at) AS logged_at
                      FROM pairs GROUP BY ALL) USING (run_id, model, epoch, split)
    WHERE split = 'test')
ANTI JOIN run_metrics USING (run_id, model, stage, epoch, metric)"""


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles per model and epoch across all runs."""
    return scores.confidence_quantiles(read_table(spark, data_dir, "model_scores"))


def approx_images_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of images scored in each run."""
    return scores.approx_images_per_run(read_table(spark, data_dir, "model_scores"))
