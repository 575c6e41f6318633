"""Streaming prediction jobs: score new images, upsert predictions, and join with ground truth."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breedlens.models.network import Network
from breedlens.operators.inference import classify
from breedlens.operators.joins import prefilter_by_keys, many_to_many_join
from breedlens.operators.labels import ClassMap
from breedlens.operators.pictures import decode_files, new_pictures
from breedlens.operators.review import (
    clean_predictions,
    clean_truth,
    is_correct,
    latest_per_path,
)
from breedlens.schemas import NEW_IMAGES_FOLDER, PATH
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Workspace, filter_accepted, filter_rejected
from breedlens.streaming.runner import MicroBatch, cached, start_stream

_PATH_BUCKETS = 1024


def image_quarantine_table(workspace: Workspace) -> Table:
    return workspace.table("quarantine/new_pictures", f"{PATH} string, reason string")


def truth_matches(workspace: Workspace) -> Table:
    schema = "scored_at timestamp, predicted_label string, real_breed string, correct boolean"
    return workspace.table("truth_matches", f"{PATH} string, {schema}")


def match_history(workspace: Workspace) -> Table:
    """Return the table of all ingested predictions and ground truth records.

    ``bucket`` is a hash of the path. Rows are sorted by it so that filtered scans can skip pages.
    """
    schema = (
        f"{PATH} string, scored_at timestamp, predicted_label string, real_breed string, "
        "is_truth boolean, bucket int"
    )
    return workspace.table("match_history", schema, _sort_by_bucket)


def _sort_by_bucket(entries: DataFrame) -> DataFrame:
    return entries.sortWithinPartitions("bucket")


def start_scoring(
    files_df: DataFrame,
    workspace: Workspace,
    network: Network,
    class_map: ClassMap,
    folder: str = NEW_IMAGES_FOLDER,
    interval: str | None = None,
) -> StreamingQuery:
    """Score new images and write each prediction exactly once, even across restarts."""

    def process_batch(batch: MicroBatch) -> None:
        images_df = decode_files(batch.rows, "modified_at").withColumnRenamed(
            "file_path", PATH
        )
        with cached(
            classify(images_df, network, class_map, datetime.now(timezone.utc))
        ) as scored_df:
            batch.add_to(image_quarantine_table(workspace), filter_rejected(scored_df))
            batch.add_to(workspace.predictions, filter_accepted(scored_df))

    return start_stream(
        new_pictures(files_df, folder), workspace, "scoring", process_batch, interval
    )


def start_upserting(
    predictions_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert predictions by path. Row values determine the latest record, so late data is safe."""

    def process_batch(batch: MicroBatch) -> None:
        batch.add_to(workspace.predictions, latest_per_path(batch.rows))

    return start_stream(
        clean_predictions(predictions_df),
        workspace,
        "upserting",
        process_batch,
        interval,
    )


def prefilter_history(batch_df: DataFrame, history: Table) -> DataFrame:
    """Filter history to the paths in ``batch_df`` without a shuffle. May keep false positives."""
    buckets = [row.bucket for row in batch_df.select("bucket").distinct().collect()]
    return prefilter_by_keys(
        history.read().filter(F.col("bucket").isin(buckets)), batch_df, PATH
    )


def _join_predictions_and_truth(
    predictions_df: DataFrame, truth_df: DataFrame
) -> DataFrame:
    scored_df = predictions_df.filter("NOT is_truth").select(
        PATH, "scored_at", "predicted_label"
    )
    return many_to_many_join(
        scored_df, truth_df.filter("is_truth").select(PATH, "real_breed"), PATH
    )


def start_matching(
    predictions_df: DataFrame,
    truth_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Join predictions with ground truth by path, in any arrival order, and append the matches.

    Each record is stored once in ``match_history``, and a batch emits only the matches involving
    its own rows. Unlike keyed state, this lets a skewed path be spread across multiple tasks.
    The history is tied to the stream's checkpoint: keep or delete the two together.
    """
    history = match_history(workspace)
    matches = truth_matches(workspace)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df, cached(
            prefilter_history(batch_df, history)
        ) as history_df:
            matched_df = _join_predictions_and_truth(
                batch_df, history_df.unionByName(batch_df)
            ).unionByName(_join_predictions_and_truth(history_df, batch_df))
            # Write matches first, so a retry of that write never sees the batch in the history.
            batch.add_to(matches, matched_df.select("*", is_correct()))
            batch.add_to(history, _sort_by_bucket(batch_df))

    scored_df = clean_predictions(predictions_df).select(
        PATH, "scored_at", "predicted_label"
    )
    entries = scored_df.withColumn("is_truth", F.lit(False)).unionByName(
        clean_truth(truth_df).withColumn("is_truth", F.lit(True)),
        allowMissingColumns=True,
    )
    entries = entries.withColumn("bucket", F.pmod(F.hash(PATH), _PATH_BUCKETS))
    return start_stream(entries, workspace, "matching", process_batch, interval)
