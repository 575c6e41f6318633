"""Training job that also builds reports from its stored scores and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.models.network import Network
from breedlens.models.training import Schedule
from breedlens.operators import history, reports
from breedlens.operators.figures import draw_heat_maps
from breedlens.operators.labels import ClassMap
from breedlens.operators.metrics import confusion_rows, cross_entropy, overall_metrics
from breedlens.operators.scores import PASS_KEY, join_scores_with_truth
from breedlens.plans.picture_training import (
    BASE_TUNING,
    PictureData,
    train_transfer_classifier,
)
from breedlens.schemas import HELD_OUT_SPLITS, PATH
from breedlens.sources.workspace import Run

_EPOCH_SCORES_SCHEMA = (
    "epoch int, image_file_path string, label int, split string, probs array<float>, "
    "loss double, accuracy double, weighted_f1 double, restored boolean"
)


def _read_attempt_log(run: Run) -> DataFrame:
    """Read the run's log, excluding entries from earlier attempts with the same run id."""
    return run.log().filter(F.col("logged_at") >= F.lit(run.started_at))


def _read_run_scores(run: Run) -> DataFrame:
    is_current_attempt = (F.col("run_id") == run.run_id) & (
        F.col("scored_at") == F.lit(run.started_at)
    )
    return run.workspace.scores.read().filter(is_current_attempt)


def _report_test_metrics(run: Run, test_scores: DataFrame, classes: ClassMap) -> None:
    """Log the metrics of the single test pass and plot its confusion matrix."""
    losses = cross_entropy(test_scores, {}, PASS_KEY).drop("n_pairs")
    matrix = confusion_rows(classes).alias("matrix")
    pass_metrics = overall_metrics(test_scores, PASS_KEY, len(classes), matrix)
    if row := pass_metrics.join(losses, list(PASS_KEY)).first():
        metrics = {"loss": row.loss, "accuracy": row.accuracy, "f1": row.weighted_f1}
        run.record("test", row.model, row.epoch, **metrics)
    run.publish("test_heat_map", draw_heat_maps(pass_metrics))


def _get_logged_eval_metrics(log: DataFrame) -> DataFrame:
    """Return the loss, accuracy and F1 of each val or test pass (at most two rows per epoch)."""
    return (
        log.filter(F.col("stage").isin(*HELD_OUT_SPLITS) & F.col("epoch").isNotNull())
        .groupBy("epoch", F.col("stage").alias("split"))
        .pivot("metric", ["loss", "accuracy", "f1"])
        .agg(F.max("metric_value"))
        .withColumnRenamed("f1", "weighted_f1")
    )


def train_and_report(
    run: Run,
    data: PictureData,
    pretrained: Network,
    schedule: Schedule = BASE_TUNING,
    tuned_layers: int = 5,
) -> DataFrame:
    """Train a classifier, fine-tuning the last layers of its base, and publish the run's reports.

    The model is saved under the run id only; ``plans.promotion`` decides whether to promote it.
    The run's ``epoch_history``, ``model_comparison``, ``restored_epoch_accuracy`` and
    ``test_heat_map`` tables are built from scores and metrics read back from the workspace.

    Returns the ``scored_epochs`` table, built from the same data: val scores for every epoch and
    test scores for the ``restored`` epoch, each with the logged metrics of its pass. It is empty if
    there is no training data, or no validation data to select an epoch with.
    """
    truth = train_transfer_classifier(
        run, data, pretrained, schedule, tuned_layers, make_default=False
    ).select(PATH, "label", "split")
    log = _read_attempt_log(run)
    eval_inputs = (_read_run_scores(run), truth, data.n_classes)
    run.publish("epoch_history", history.learning_curves(log))
    run.publish("model_comparison", reports.rank_models(*eval_inputs))
    fit_summary = run.publish(
        "restored_epoch_accuracy", reports.restoring_gains(log, *eval_inputs)
    ).first()

    is_restored = F.col("epoch") == F.lit(fit_summary and fit_summary.best_epoch)
    scores = join_scores_with_truth(*eval_inputs).withColumn("restored", is_restored)
    scores = run.stash(scores.filter((F.col("split") == "val") | F.col("restored")))
    _report_test_metrics(run, scores.filter(F.col("split") == "test"), data.classes)

    table = run.table("scored_epochs", _EPOCH_SCORES_SCHEMA)
    table.replace(
        scores.join(
            F.broadcast(_get_logged_eval_metrics(_read_attempt_log(run))),
            ["epoch", "split"],
        )
    )
    return table.read()
