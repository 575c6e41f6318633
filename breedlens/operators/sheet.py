"""Validate and deduplicate the manually maintained master sheet into one labelled row per image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.paths import absolute_path, relative_path
from breedlens.operators.joins import salted_join
from breedlens.operators.labels import ClassMap
from breedlens.schemas import PATH, WORKING_FOLDER, require_columns


def has_path() -> Column:
    """Check that the path is neither null nor empty. Whitespace-only paths are accepted."""
    return F.col(PATH).isNotNull() & (F.col(PATH) != "")


def label_sheet(sheet: DataFrame, class_map: ClassMap) -> DataFrame:
    """Add ``label``, which is null unless the breed has an exact match in the class map."""
    require_columns(sheet, "the master sheet", PATH, "breed")
    return sheet.withColumn("label", class_map.label_of(F.col("breed")))


def validate_sheet_rows(
    sheet: DataFrame, class_map: ClassMap, working_folder: str = WORKING_FOLDER
) -> DataFrame:
    """Add ``label``, ``relative_path`` and, for invalid rows, a rejection ``reason``."""
    reason = F.when(~has_path(), "no_path").when(
        F.col("label").isNull(), "unmapped_breed"
    )
    rel_path = relative_path(absolute_path(F.col(PATH), working_folder), working_folder)
    return label_sheet(sheet, class_map).withColumns(
        {"relative_path": F.when(has_path(), rel_path), "reason": reason}
    )


def deduplicate_sheet_images(validated_sheet: DataFrame) -> DataFrame:
    """Deduplicate valid rows by path, flagging paths with multiple breeds as ``conflicting``."""
    return (
        validated_sheet.filter(F.col("reason").isNull())
        .groupBy(F.col("relative_path").alias(PATH))
        .agg(
            F.min("breed").alias("breed"),
            F.min("label").alias("label"),
            (F.min("breed") != F.max("breed")).alias("conflicting"),
        )
    )


def drop_conflicting_images(images: DataFrame) -> DataFrame:
    return images.filter(~F.col("conflicting")).drop("conflicting")


def get_rejected_rows(
    validated_sheet: DataFrame, images: DataFrame, broadcast_conflicts: bool
) -> DataFrame:
    """Return the rejected sheet rows with their original values and a rejection reason.

    Set ``broadcast_conflicts`` only if the conflicting images are known to fit in a broadcast.
    """
    conflicts = images.filter("conflicting").select(
        F.col(PATH).alias("relative_path"),
        F.lit("conflicting_breeds").alias("_conflict"),
    )
    if broadcast_conflicts:
        joined = validated_sheet.join(F.broadcast(conflicts), "relative_path", "left")
    else:
        joined = salted_join(validated_sheet, conflicts, "relative_path", "left")
    return (
        joined.withColumn("reason", F.coalesce("reason", "_conflict"))
        .filter(F.col("reason").isNotNull())
        .drop("relative_path", "label", "_conflict")
    )


def unmapped_breed_counts(sheet: DataFrame, class_map: ClassMap) -> DataFrame:
    """Return the row count and an example path for each breed missing from the class map."""
    return (
        label_sheet(sheet, class_map)
        .filter(F.col("label").isNull())
        .groupBy("breed")
        .agg(F.count("*").alias("n_rows"), F.min(PATH).alias("example_path"))
    )


def summarize_sheet_validation(sheet: DataFrame, class_map: ClassMap) -> DataFrame:
    """Return a one-row summary of validation counts and whether every sheet row is valid."""
    is_mapped = F.col("label").isNotNull()
    counts = label_sheet(sheet, class_map).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_path()).alias("n_without_path"),
        F.count_if(~is_mapped).alias("n_unmapped"),
        F.count_if(has_path() & is_mapped).alias("n_accepted"),
    )
    return counts.withColumns(
        {
            "all_have_path": F.col("n_without_path") == 0,
            "any_unmapped": F.col("n_unmapped") > 0,
            "passes": (F.col("n_rows") > 0) & (F.col("n_accepted") == F.col("n_rows")),
        }
    )
