"""Queries on the training metrics log: learning curves, checkpoints, early stopping, best runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breedlens.operators import history
from breedlens.sources.inputs import read_table

# CTEs: counted (the latest non-null value per run, model, epoch, stage and metric) and accuracies
# (the finite validation accuracies among them).
_COUNTED_SQL = """
counted AS (
    SELECT * FROM run_metrics
    WHERE model IS NOT NULL AND epoch IS NOT NULL AND metric_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, model, epoch, stage, metric
                               ORDER BY logged_at DESC, metric_value DESC) = 1),
accuracies AS (SELECT run_id, model, epoch, metric_value AS val_accuracy FROM counted
               WHERE stage = 'val' AND metric = 'accuracy' AND isfinite(metric_value))"""


def _read_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_metrics")


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curve for each run and model."""
    return history.learning_curves(_read_metrics_log(spark, data_dir))


EPOCH_HISTORY_SQL = f"""
WITH {_COUNTED_SQL}
SELECT run_id, model, epoch,
       any_value(metric_value) FILTER (stage = 'train' AND metric = 'loss') AS loss,
       any_value(metric_value) FILTER (stage = 'val' AND metric = 'loss') AS val_loss,
       any_value(metric_value) FILTER (stage = 'val' AND metric = 'accuracy') AS val_accuracy,
       any_value(metric_value) FILTER (stage = 'val' AND metric = 'f1') AS val_f1
FROM counted GROUP BY run_id, model, epoch
HAVING coalesce(loss, val_loss, val_accuracy, val_f1) IS NOT NULL"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best checkpoint epoch: the first with the highest validation accuracy."""
    return history.best_epochs(_read_metrics_log(spark, data_dir))


BEST_EPOCH_SQL = f"""
WITH {_COUNTED_SQL}
SELECT run_id, model, count(*) AS n_epochs,
       first(epoch ORDER BY val_accuracy DESC, epoch) FILTER (val_accuracy > 0) AS best_epoch,
       greatest(max(val_accuracy), 0) AS best_accuracy,
       last(val_accuracy ORDER BY epoch) AS last_accuracy
FROM accuracies GROUP BY run_id, model"""


def checkpoint_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epochs where a new best validation accuracy triggered a checkpoint."""
    return history.record_epochs(_read_metrics_log(spark, data_dir))


CHECKPOINT_SAVES_SQL = f"""
WITH {_COUNTED_SQL}
SELECT * FROM (
    SELECT *, (SELECT greatest(max(b.val_accuracy), 0) FROM accuracies b
               WHERE b.run_id = a.run_id AND b.model = a.model AND b.epoch < a.epoch)
                  AS previous_best
    FROM accuracies a)
WHERE val_accuracy > previous_best"""


def early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stopping and restored epochs, with a patience of 5 on validation loss."""
    return history.stopping_points(_read_metrics_log(spark, data_dir))


EARLY_STOP_SQL = f"""
WITH {_COUNTED_SQL},
losses AS (SELECT run_id, model, epoch, metric_value AS loss FROM counted
           WHERE stage = 'val' AND metric = 'loss'),
judged AS (
    SELECT *, isfinite(loss) AND NOT EXISTS (
        SELECT 1 FROM losses b WHERE b.run_id = a.run_id AND b.model = a.model
            AND b.epoch < a.epoch AND isfinite(b.loss) AND b.loss <= a.loss) AS improves
    FROM losses a),
stops AS (
    SELECT run_id, model, coalesce(min(epoch) FILTER (idle = 5), max(epoch)) AS stop_epoch,
           max(idle) = 5 AS stopped_early
    FROM (SELECT *, sum((NOT improves)::INT)
              OVER (PARTITION BY run_id, model ORDER BY epoch ROWS 4 PRECEDING) AS idle FROM judged)
    GROUP BY run_id, model)
SELECT run_id, model, stop_epoch, stopped_early,
       max(epoch) FILTER (improves AND epoch <= stop_epoch) AS best_epoch,
       min(loss) FILTER (improves AND epoch <= stop_epoch) AS best_val_loss
FROM stops JOIN judged USING (run_id, model) GROUP BY run_id, model, stop_epoch, stopped_early"""


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 runs for each model as deployment candidates."""
    return history.rank_runs(_read_metrics_log(spark, data_dir))


BEST_RUNS_SQL = f"""
SELECT model, row_number() OVER (PARTITION BY model
                                 ORDER BY best_accuracy DESC, best_epoch, run_id)::INT AS place,
       run_id, best_epoch, best_accuracy
FROM ({BEST_EPOCH_SQL}) WHERE best_accuracy > 0 QUALIFY place <= 10"""
