"""Image paths as join keys: normalization, deduplication and referential integrity checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.paths import absolute_path, clean_path, relative_path
from breedlens.operators.sheet import has_path
from breedlens.schemas import PATH, WORKING_FOLDER


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_normalized_paths(df: DataFrame) -> DataFrame:
    """Drop rows with a null path and normalize the remaining paths."""
    return df.filter(F.col(PATH).isNotNull()).withColumn(PATH, clean_path(F.col(PATH)))


def build_path_mapping(tables: Iterable[DataFrame]) -> DataFrame:
    """Map each distinct raw path in the tables to its normalized form."""
    raw_paths = union_by_name(
        table.select(F.col(PATH).alias("raw_path")) for table in tables
    )
    return (
        raw_paths.dropna()
        .distinct()
        .withColumn("clean_path", clean_path(F.col("raw_path")))
    )


def resolve_paths(df: DataFrame, working_dir: str = WORKING_FOLDER) -> DataFrame:
    """Map each distinct raw path to its absolute form and its portable relative form."""
    return (
        df.filter(has_path())
        .select(F.col(PATH).alias("raw_path"))
        .distinct()
        .withColumn("absolute_path", absolute_path(F.col("raw_path"), working_dir))
        .withColumn("relative_path", relative_path(F.col("absolute_path"), working_dir))
    )


def repeated_paths(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Find duplicate normalized paths per table. ``tables`` maps names to (table, class column).

    ``n_classes`` above 1 indicates a conflict; otherwise the duplicates are harmless.
    """
    combined = union_by_name(
        table.select(
            F.lit(name).alias("table_name"), PATH, F.col(class_col).alias("class")
        )
        for name, (table, class_col) in tables.items()
    )
    return (
        with_normalized_paths(combined)
        .groupBy("table_name", PATH)
        .agg(F.count("*").alias("n_rows"), F.count_distinct("class").alias("n_classes"))
        .filter(F.col("n_rows") > 1)
    )


def count_path_references(**tables: DataFrame) -> DataFrame:
    """Count the rows per path in each table, using a single shuffle instead of outer joins."""
    combined = union_by_name(
        table.select(PATH, F.lit(True).alias(name)) for name, table in tables.items()
    )
    return combined.groupBy(PATH).agg(*(F.count(name).alias(name) for name in tables))


def find_paths_without_file(files: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return normalized paths missing from the file store, with reference counts per table."""
    reference_counts = count_path_references(
        **{name: with_normalized_paths(table) for name, table in tables.items()},
        n_files=files.select(F.col("file_path").alias(PATH)),
    )
    return reference_counts.filter(F.col("n_files") == 0).drop("n_files")


def deduplicate_by_path(df: DataFrame) -> DataFrame:
    """Return one row per path, flagged as ``conflicting`` if its rows differ in any column."""
    values = F.struct(*df.drop(PATH).columns)
    min_max = df.groupBy(PATH).agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return min_max.select(
        PATH, "least.*", (F.col("least") != F.col("greatest")).alias("conflicting")
    )
