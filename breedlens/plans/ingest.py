"""Ingestion of sheets, split files and image folders, and loading of the images table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.operators.joins import lookup_join
from breedlens.operators.keys import deduplicate_by_path
from breedlens.operators.splits import select_split
from breedlens.schemas import PATH
from breedlens.sources.delimited import read_predictions, read_sheet, read_split_files
from breedlens.sources.folders import read_image_tree
from breedlens.sources.workspace import Run, filter_accepted


def _quarantine_malformed_lines(
    run: Run, table_name: str, lines: DataFrame
) -> DataFrame:
    parsed = run.publish(table_name, lines)
    run.record("ingest", lines_rejected=run.quarantine(table_name, parsed))
    return filter_accepted(parsed).drop("raw_line", "raw_label")


def ingest_sheet(run: Run, path: str) -> DataFrame:
    """Read the path and breed of each row in a CSV sheet, quarantining malformed lines."""
    return _quarantine_malformed_lines(run, "sheet_lines", read_sheet(run.spark, path))


def ingest_split_files(run: Run, paths: Sequence[str]) -> DataFrame:
    """Read split files in either layout, quarantining lines without an integer label."""
    return _quarantine_malformed_lines(
        run, "split_lines", read_split_files(run.spark, paths)
    )


def ingest_predictions(run: Run, path: str) -> DataFrame:
    """Read predictions from CSV, quarantining malformed lines."""
    return _quarantine_malformed_lines(
        run, "prediction_lines", read_predictions(run.spark, path)
    )


def ingest_folder(run: Run, root: str) -> DataFrame:
    """Compact the images under ``root`` into the ``image_files`` table to keep scans cheap."""
    files_table = run.workspace.files
    run.record(
        "ingest",
        files_packed=files_table.replace(read_image_tree(run.spark, root, run.stash)),
    )
    return files_table.read()


def replace_images(run: Run, df: DataFrame) -> DataFrame:
    """Overwrite the images table, deduplicating by path and quarantining conflicting rows."""
    images_table = run.workspace.images
    images_table.create()
    df = df.select(PATH, "breed", "label", "split")
    deduplicated = run.stash(deduplicate_by_path(df))
    conflicts = deduplicated.filter("conflicting").select(
        PATH, F.lit("conflicting_rows").alias("reason")
    )
    n_rejected = run.quarantine("images", lookup_join(df, conflicts, PATH, "inner"))
    n_written = images_table.replace(deduplicated.filter(~F.col("conflicting")))
    run.record("load", rows_written=n_written, rows_rejected=n_rejected)
    return images_table.read()


def load_one_split(run: Run, images: DataFrame, split: str) -> DataFrame:
    """Return the train, val or test split and log its row count."""
    split_df = select_split(images, split)
    run.record(split, rows_loaded=split_df.count())
    return split_df
