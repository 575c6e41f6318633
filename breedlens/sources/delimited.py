"""Read and write spreadsheet-style CSV files with a header row, preserving text exactly."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from breedlens.functions.numbers import nan_to_null
from breedlens.operators.keys import union_by_name
from breedlens.operators.labels import label_as_string
from breedlens.schemas import PATH, DataCheckError, MissingColumnError, require_columns
from breedlens.sources import storage
from breedlens.sources.tables import conform_to_schema
from breedlens.sources.workspace import Workspace

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and a cell may span lines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Schemas of the exported files, and the name of the split column in each layout.
SPLITS_CSV_SCHEMA = "Image_File_Path string, Breed string, Label int, Split string"
PREDICTIONS_CSV_SCHEMA = (
    "Image_File_Path string, Predicted_Label string, Confidence float"
)
SPLIT_COLUMNS = {"new": "Split", "old": "Set"}

_EXPORT_FILE_PATTERN = re.compile(r"export-\d+\.csv")
# Spark's CSV data source drops a NUL from a cell that also contains a quote or a line break.
_LOSSY_CELL_PATTERN = r'(?s)^(?=.*\x00).*["\r\n]'


@dataclass(frozen=True)
class CsvExport:
    """A directory of CSV files with stable file names, directly readable by external tools."""

    workspace: Workspace
    name: str
    header: str

    @property
    def path(self) -> str:
        return self.workspace.path(f"exports/{self.name}")

    def read(self) -> DataFrame:
        return self.workspace.spark.read.options(**CSV_OPTIONS).csv(
            self.path, self.header
        )

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` to a staging directory, then replace each export file atomically.

        Files left over from a larger export are truncated to their header; unrelated files are
        untouched. A cell that would not round-trip fails the export, leaving the old one intact.
        """
        spark, rows = self.workspace.spark, conform_to_schema(rows, self.header)
        cells = F.array(*(name for name, dtype in rows.dtypes if dtype == "string"))
        lossy_cells = F.filter(cells, lambda cell: cell.rlike(_LOSSY_CELL_PATTERN))
        observation = Observation()
        with storage.scratch_folder(spark, self.workspace.path("exports")) as temp_dir:
            staging_dir = f"{temp_dir}/rows"
            observed_df = rows.observe(
                observation, F.min(F.array_min(lossy_cells)).alias("cell")
            )
            observed_df.write.options(**CSV_OPTIONS).csv(staging_dir)
            if cell := observation.get["cell"]:
                raise DataCheckError(f"CSV can't hold a cell like {cell!r} unchanged")

            staged_files = [
                name
                for name in storage.list_names(spark, staging_dir)
                if name.endswith(".csv")
            ]
            old_files = filter(
                _EXPORT_FILE_PATTERN.fullmatch, storage.list_names(spark, self.path)
            )
            header_line = f"{','.join(rows.columns)}\n".encode()
            for name in list(old_files)[len(staged_files) :]:
                storage.write_bytes(spark, f"{staging_dir}/{name}", header_line)
                staged_files.append(name)
            storage.make_folder(spark, self.path)
            for index, name in enumerate(staged_files):
                target = f"{self.path}/export-{index:06d}.csv"
                storage.replace_atomically(spark, f"{staging_dir}/{name}", target)


def export_splits(workspace: Workspace, images: DataFrame) -> CsvExport:
    """Overwrite the CSV export of the images table."""
    export = CsvExport(workspace, "dataset_splits", SPLITS_CSV_SCHEMA)
    export.replace(images)
    return export


def get_predictions_export(workspace: Workspace) -> CsvExport:
    return CsvExport(workspace, "predictions", PREDICTIONS_CSV_SCHEMA)


def export_predictions(workspace: Workspace, predictions: DataFrame) -> CsvExport:
    """Overwrite the predictions export. Confidences keep full precision; NaN is an empty cell."""
    export = get_predictions_export(workspace)
    export.replace(
        predictions.withColumn("confidence", nan_to_null(F.col("confidence")))
    )
    return export


def read_raw_csv(
    spark: SparkSession, path: str, description: str, *required: str
) -> DataFrame:
    """Read CSV as strings with lowercase names. Malformed rows get ``raw_line`` and ``reason``.

    The header only determines column positions; types are never inferred. A file whose header
    differs from the others fails the job instead of producing misaligned columns.
    """
    storage.require_path(spark, path, description)
    header_df = spark.read.options(**CSV_OPTIONS).csv(path)
    require_columns(header_df, description, *required)
    column_names = [*(name.lower() for name in header_df.columns), "raw_line"]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    # A single file needs no header validation, so it may have empty or duplicate column names.
    is_single_file = len(header_df.inputFiles()) == 1
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, schema, columnNameOfCorruptRecord="raw_line", enforceSchema=is_single_file
    )
    return df.withColumn(
        "reason", F.when(F.col("raw_line").isNotNull(), "malformed_line")
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw path and breed of every row in a master or ground truth sheet."""
    df = read_raw_csv(spark, path, "the sheet", PATH, "breed")
    return df.select(PATH, "breed", "raw_line", "reason")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of predictions."""
    df = read_raw_csv(
        spark, path, "the predictions file", PATH, "predicted_label", "confidence"
    )
    confidence = F.col("confidence").try_cast("float").alias("confidence")
    return df.select(PATH, "predicted_label", confidence, "raw_line", "reason")


def _read_split_file(spark: SparkSession, path: str) -> DataFrame:
    df = read_raw_csv(spark, path, "the split file", PATH, "breed", "label")
    layouts = [
        name for name, column in SPLIT_COLUMNS.items() if column.lower() in df.columns
    ]
    if not layouts:
        raise MissingColumnError(
            f"{path} has no column {' or '.join(SPLIT_COLUMNS.values())}"
        )
    label = F.col("label").try_cast("int")
    return df.withColumns({"raw_label": F.col("label"), "label": label}).select(
        F.lit(layouts[0]).alias("layout"),
        PATH,
        "breed",
        "label",
        label_as_string(),
        F.col(SPLIT_COLUMNS[layouts[0]].lower()).alias("split"),
        "raw_label",
        "raw_line",
        F.coalesce(
            "reason", F.when(F.col("label").isNull(), "label_not_integer")
        ).alias("reason"),
    )


def read_split_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and union split files or directories, each in either the old or the new ``layout``."""
    if not paths:
        raise FileNotFoundError("no split file was given")
    return union_by_name(_read_split_file(spark, path) for path in paths)
