"""Streaming monitors for training runs: running metrics, hourly score counts and early stopping."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breedlens.operators.history import PATIENCE, curve_entries, stopping_points
from breedlens.operators.joins import prefilter_by_keys, lookup_join
from breedlens.operators.labels import ClassMap
from breedlens.operators.metrics import (
    aggregate_metric_counts,
    metric_count_columns,
    with_overall_metrics,
)
from breedlens.operators.ranking import first_per_group
from breedlens.operators.scores import (
    MODEL_KEY,
    PASS_KEY,
    deduplicate_scores,
    get_ground_truth,
    with_breed,
)
from breedlens.schemas import METRICS_SCHEMA, N_CLASSES, PATH
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Workspace
from breedlens.streaming.runner import MicroBatch, cached, start_stream

_LOSS_BUCKETS = 1024


def _merge_by_latest_batch(
    key_columns: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: first_per_group(df, key_columns, [F.desc("batch")])


def _upsert(batch: MicroBatch, table: Table, df: DataFrame) -> None:
    batch.add_to(table, df.withColumn("batch", F.lit(batch.number)))


def running_metrics(workspace: Workspace, n_classes: int = N_CLASSES) -> Table:
    """Return the table of running accuracy, weighted F1 and raw counts per evaluation pass."""
    count_columns = metric_count_columns(n_classes)

    def merge_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*PASS_KEY).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return with_overall_metrics(totals, n_classes)

    schema = (
        "run_id bigint, model string, epoch int, split string, accuracy double, "
        f"weighted_f1 double, {', '.join(f'{name} bigint' for name in count_columns)}"
    )
    return workspace.table("running_metrics", schema, merge_counts)


def start_running_metrics(
    scores: DataFrame,
    images: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
    n_classes: int = N_CLASSES,
) -> StreamingQuery:
    """Update ``running_metrics`` after each batch, deduplicating scores across all batches.

    Each batch joins only the images it references. Skewed paths are detected and salted per batch.
    """

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            joined_df = lookup_join(
                batch_df,
                get_ground_truth(prefilter_by_keys(images, batch_df, PATH)),
                PATH,
                "inner",
            )
            metrics_df = with_overall_metrics(
                aggregate_metric_counts(joined_df, PASS_KEY, n_classes), n_classes
            )
            batch.add_to(running_metrics(workspace, n_classes), metrics_df)

    deduplicated_scores = deduplicate_scores(scores, n_classes)
    return start_stream(
        deduplicated_scores, workspace, "running_metrics", process_batch, interval
    )


def hourly_scores(workspace: Workspace) -> Table:
    """Return the table of prediction counts and mean confidence per UTC hour, model and breed."""
    schema = (
        "hour_start timestamp, model string, predicted_label string, n_scores bigint, "
        "mean_confidence double, batch bigint"
    )
    key_columns = ("hour_start", "model", "predicted_label")
    return workspace.table("hourly_scores", schema, _merge_by_latest_batch(key_columns))


def start_hourly_scores(
    scores: DataFrame,
    workspace: Workspace,
    classes: ClassMap,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``hourly_scores`` after each batch. Late scores count in their event-time window."""
    table = hourly_scores(workspace)
    label = F.when(F.col("predicted").isNull(), "damaged").otherwise(
        F.col("predicted_label")
    )
    hourly_df = (
        with_breed(scores, classes)
        .groupBy(
            F.window("scored_at", "1 hour"), "model", label.alias("predicted_label")
        )
        .agg(
            F.count("*").alias("n_scores"), F.avg("confidence").alias("mean_confidence")
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return start_stream(
        hourly_df,
        workspace,
        "hourly_scores",
        lambda batch: _upsert(batch, table, batch.rows),
        interval,
        "update",
    )


def _latest_entries(log: DataFrame) -> DataFrame:
    """Return the latest entry per fit and epoch, sorted by bucket for Parquet page skipping."""
    order_by = [F.desc("logged_at"), F.desc("metric_value")]
    latest_df = first_per_group(log, ["bucket", *MODEL_KEY, "epoch"], order_by)
    return latest_df.sortWithinPartitions("bucket")


def val_losses(workspace: Workspace) -> Table:
    """Return the table of validation loss per fit and epoch. ``bucket`` is a hash of the run ID."""
    return workspace.table(
        "val_losses", f"{METRICS_SCHEMA}, bucket int", _latest_entries
    )


def get_affected_loss_curves(entries: DataFrame, loss_table: Table) -> DataFrame:
    buckets = [row.bucket for row in entries.select("bucket").distinct().collect()]
    stored_losses = loss_table.read().filter(F.col("bucket").isin(buckets))
    return stored_losses.join(
        entries.select(*MODEL_KEY).distinct(), list(MODEL_KEY), "semi"
    )


def stop_decisions(workspace: Workspace) -> Table:
    """Return the table of each fit's stop epoch and best epoch, given the losses logged so far."""
    schema = (
        "run_id bigint, model string, stop_epoch int, stopped_early boolean, best_epoch int, "
        "best_val_loss double, batch bigint"
    )
    return workspace.table("stop_decisions", schema, _merge_by_latest_batch(MODEL_KEY))


def start_early_stopping(
    log: DataFrame,
    workspace: Workspace,
    patience: int = PATIENCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``stop_decisions`` per batch. A late or corrected loss revises its fit's decision."""
    loss_table = val_losses(workspace)

    def process_batch(batch: MicroBatch) -> None:
        batch.add_to(loss_table, _latest_entries(batch.rows))
        curves = get_affected_loss_curves(batch.rows, loss_table)
        _upsert(batch, stop_decisions(workspace), stopping_points(curves, patience))

    bucket = F.pmod(F.hash("run_id"), _LOSS_BUCKETS)
    entries = curve_entries(log, "val_loss").withColumn("bucket", bucket)
    return start_stream(entries, workspace, "early_stopping", process_batch, interval)
