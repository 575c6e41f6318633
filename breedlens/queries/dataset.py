"""Queries that validate and label the master sheet and build the images table from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.operators import sheet as sheets
from breedlens.operators import splits
from breedlens.operators.labels import ClassMap, index_classes, label_as_string
from breedlens.plans.ingest import replace_images
from breedlens.plans.setup import set_up_dataset
from breedlens.queries.paths import RESOLVED_SQL
from breedlens.schemas import PATH
from breedlens.sources.inputs import read_classes, read_table
from breedlens.sources.workspace import Workspace, filter_accepted, create_isolated_run

# Defines the CTE usable(image_file_path, breed, label, added_at), holding the valid sheet rows.
USABLE_ROWS_SQL = f"""{RESOLVED_SQL},
usable AS (SELECT relative_path AS image_file_path, breed, label, added_at
           FROM image_master m JOIN class_map USING (breed)
           JOIN resolved ON raw_path = m.image_file_path)"""


def _read_sheet_and_classes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ClassMap]:
    return read_table(spark, data_dir, "image_master"), read_classes(spark, data_dir)


def setup_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled images table from the master sheet, with a stratified 70/15/15 split."""
    with create_isolated_run(spark) as run:
        return set_up_dataset(run, *_read_sheet_and_classes(spark, data_dir))


def split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's weight and the train, val and test counts that setup will assign it."""
    images = sheets.deduplicate_sheet_images(
        sheets.validate_sheet_rows(*_read_sheet_and_classes(spark, data_dir))
    )
    class_map = read_table(spark, data_dir, "class_map")
    return splits.plan_splits(sheets.drop_conflicting_images(images), class_map)


SPLIT_PLAN_SQL = f"""
WITH {USABLE_ROWS_SQL},
pictures AS (SELECT min(label) AS label FROM usable GROUP BY image_file_path
             HAVING count(DISTINCT breed) = 1),
sizes AS (SELECT label, count(*) AS n, sum(count(*)) OVER () AS total,
                 (3 * total + 9) // 10 AS held, total - held AS due FROM pictures GROUP BY label),
train AS (
    SELECT *, n * due // total + (row_number() OVER (ORDER BY n * due % total DESC, label)
                                  <= due - sum(n * due // total) OVER ())::INT AS n_train,
           (n - n_train) * (held // 2) AS claim
    FROM sizes),
val AS (
    SELECT *, claim // held + (row_number() OVER (ORDER BY claim % held DESC, label)
                               <= held // 2 - sum(claim // held) OVER ())::INT AS n_val
    FROM train)
SELECT label, breed, coalesce(val.n_train, 0)::BIGINT AS n_train,
       coalesce(val.n_val, 0)::BIGINT AS n_val,
       coalesce(n - val.n_train - val.n_val, 0)::BIGINT AS n_test,
       due / ((SELECT count(*) FROM train WHERE n_train > 0) * nullif(val.n_train, 0)) AS weight
FROM class_map LEFT JOIN val USING (label)"""


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 70/15/15 split whose assignments stay stable as the sheet grows."""
    valid_rows = filter_accepted(
        sheets.validate_sheet_rows(*_read_sheet_and_classes(spark, data_dir))
    )
    images = valid_rows.select(F.col("relative_path").alias(PATH), "label").distinct()
    return splits.assign_stable_splits(images)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign the feature samples to train, val and test, with exact split sizes per label."""
    samples = read_table(spark, data_dir, "image_features").select("sample_id", "label")
    return splits.assign_splits(samples, ["sample_id"])


def breed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sheet row with its integer label, which is null for unknown breeds."""
    labelled = sheets.label_sheet(*_read_sheet_and_classes(spark, data_dir))
    return labelled.select(PATH, "breed", "label", label_as_string())


BREED_LABELS_SQL = """
SELECT image_file_path, breed, label, label::VARCHAR AS label_str
FROM image_master LEFT JOIN class_map USING (breed)"""


def unmapped_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped breeds that prevent sheet rows from loading, for manual correction."""
    return sheets.unmapped_breed_counts(*_read_sheet_and_classes(spark, data_dir))


UNMAPPED_BREEDS_SQL = """
SELECT breed, count(*) AS n_rows, min(image_file_path) AS example_path
FROM image_master ANTI JOIN class_map USING (breed) GROUP BY breed"""


def master_sheet_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row pass/fail validation summary of the sheet, with the count for each check."""
    return sheets.summarize_sheet_validation(*_read_sheet_and_classes(spark, data_dir))


MASTER_SHEET_CHECKS_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (coalesce(image_file_path, '') = '') AS n_without_path,
       count(*) - count(label) AS n_unmapped,
       count(label) FILTER (image_file_path <> '') AS n_accepted,
       n_without_path = 0 AS all_have_path, n_unmapped > 0 AS any_unmapped,
       n_rows > 0 AND n_accepted = n_rows AS passes
FROM image_master LEFT JOIN class_map USING (breed)"""


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the sheet's class names in sorted order, for data without a class map."""
    return index_classes(read_table(spark, data_dir, "image_master"))


CLASS_INDEX_SQL = """
SELECT breed, (row_number() OVER (ORDER BY breed) - 1)::INT AS class_index, count(*) AS n_rows
FROM image_master WHERE breed IS NOT NULL GROUP BY breed"""


def images_table_replace(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Overwrite the images table ``loads`` times, deduplicating by path, and return the result."""
    workspace = Workspace.fresh(spark)
    source_df = read_table(spark, data_dir, "dataset_splits")
    for _ in range(loads):
        with workspace.run() as run:
            replace_images(run, source_df)
    return workspace.images.read()


IMAGES_TABLE_REPLACE_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM dataset_splits)
QUALIFY count(*) OVER (PARTITION BY image_file_path) = 1"""
