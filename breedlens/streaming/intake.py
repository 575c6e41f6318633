"""Streaming ingestion of sheet rows into the catalogue of labelled images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from breedlens.operators.labels import ClassMap
from breedlens.operators.sheet import validate_sheet_rows
from breedlens.schemas import PATH, WORKING_FOLDER
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Workspace, filter_accepted, filter_rejected
from breedlens.streaming.runner import MicroBatch, start_stream


def _merge_catalogue_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(PATH, "breed", "label").agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_added_at").alias("first_added_at")
    )


def catalogue(workspace: Workspace) -> Table:
    """Return the table of sheet row counts and earliest ``added_at`` per image and breed."""
    schema = f"{PATH} string, breed string, label int, n_rows bigint, first_added_at timestamp"
    return workspace.table("catalogue", schema, _merge_catalogue_entries)


def sheet_quarantine_table(workspace: Workspace) -> Table:
    return workspace.table("quarantine/sheet")


def start_intake(
    sheet: DataFrame,
    workspace: Workspace,
    classes: ClassMap,
    working_folder: str = WORKING_FOLDER,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid rows into the ``catalogue`` and quarantine invalid rows.

    The sum and min aggregates are order-independent, so the stream needs no state or watermark.
    """

    def process_batch(batch: MicroBatch) -> None:
        entries = filter_accepted(batch.rows).select(
            F.col("relative_path").alias(PATH),
            "breed",
            "label",
            F.lit(1).cast("bigint").alias("n_rows"),
            F.col("added_at").alias("first_added_at"),
        )
        rejected_df = filter_rejected(batch.rows).drop("relative_path", "label")
        batch.add_to(sheet_quarantine_table(workspace), rejected_df)
        batch.add_to(catalogue(workspace), _merge_catalogue_entries(entries))

    validated_df = validate_sheet_rows(sheet, classes, working_folder)
    return start_stream(validated_df, workspace, "intake", process_batch, interval)
