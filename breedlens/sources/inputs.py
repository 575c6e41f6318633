"""Readers for the input tables, each a Parquet file or directory named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breedlens.operators.labels import ClassMap
from breedlens.schemas import INPUT_SCHEMAS

# These tables are produced externally, so they are read with their actual schema. With an explicit
# schema, a missing column would be silently read as all nulls.
_TABLES_VALIDATED_BY_JOBS = ("image_master", "real_breeds", "stored_predictions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read
        if name in _TABLES_VALIDATED_BY_JOBS
        else spark.read.schema(INPUT_SCHEMAS[name])
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_classes(spark: SparkSession, data_dir: str) -> ClassMap:
    return ClassMap.from_table(read_table(spark, data_dir, "class_map"))


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of input table ``name`` from Parquet files as they land in ``folder``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark silently skips files that are over a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)
