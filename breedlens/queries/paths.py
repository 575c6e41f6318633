"""Path normalization queries and checks for duplicate keys and missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breedlens.operators import keys
from breedlens.sources.inputs import read_table, read_tables

# CTE cleaned(raw_path, clean_path): normalizes spellings(raw_path, text). A path segment is kept if
# no later segment has a lower depth. A '..' is kept only in a relative path, and only if it reaches
# a new minimum depth below zero.
_CLEANING_SQL = r"""
parts AS (SELECT raw_path, string_split(replace(text, '\', '/'), '/') AS names,
                 text[1] IN ('/', '\') AS rooted FROM spellings),
depths AS (
    SELECT *, sum(CASE name WHEN '..' THEN -1 ELSE 1 END)
                  OVER (PARTITION BY raw_path ORDER BY place) AS depth
    FROM (SELECT raw_path, rooted, unnest(names) AS name, generate_subscripts(names, 1) AS place
          FROM parts)
    WHERE name NOT IN ('', '.')),
survivors AS (
    SELECT * FROM depths
    WINDOW later AS (PARTITION BY raw_path ORDER BY place DESC),
           earlier AS (PARTITION BY raw_path ORDER BY place
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY CASE name WHEN '..' THEN NOT rooted AND depth < least(0, min(depth) OVER earlier)
                      ELSE depth = min(depth) OVER later END),
cleaned AS (
    SELECT raw_path, CASE WHEN rooted THEN concat('/', body) ELSE coalesce(body, '.') END
                         AS clean_path
    FROM parts LEFT JOIN (SELECT raw_path, string_agg(name, '/' ORDER BY place) AS body
                          FROM survivors GROUP BY raw_path) USING (raw_path))"""

_PATH_TABLES = (
    "image_master",
    "dataset_splits",
    "stored_predictions",
    "real_breeds",
    "review_lists",
)

# CTEs clean_<table>: each table in _PATH_TABLES with its paths normalized.
CLEAN_TABLES_SQL = ",".join(
    [
        "spellings AS ("
        + " UNION ".join(
            f"SELECT image_file_path AS raw_path, image_file_path AS text FROM {table}"
            for table in _PATH_TABLES
        )
        + ")",
        _CLEANING_SQL,
        *(
            f"""
clean_{table} AS (SELECT t.* REPLACE (clean_path AS image_file_path)
                  FROM {table} t JOIN cleaned ON raw_path = t.image_file_path)"""
            for table in _PATH_TABLES
        ),
    ]
)

# CTE resolved(raw_path, absolute_path, relative_path): resolves the paths in image_master.
RESOLVED_SQL = rf"""
spellings AS (
    SELECT DISTINCT image_file_path AS raw_path,
           CASE WHEN image_file_path[1] IN ('/', '\') THEN '' ELSE '/srv/work/' END
               || image_file_path AS text
    FROM image_master WHERE image_file_path <> ''),
{_CLEANING_SQL},
resolved AS (
    SELECT raw_path, clean_path AS absolute_path,
           CASE WHEN clean_path = '/srv/work' THEN '.'
                WHEN clean_path = '/srv' THEN '..'
                WHEN clean_path = '/' THEN '../..'
                WHEN starts_with(clean_path, '/srv/work/') THEN clean_path[11:]
                WHEN starts_with(clean_path, '/srv/') THEN '..' || clean_path[5:]
                ELSE '../..' || clean_path END AS relative_path
    FROM cleaned)"""


def normalize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw path to its normalized form so tables from different machines can be joined."""
    table_names = "image_master", "stored_predictions", "real_breeds", "review_lists"
    return keys.build_path_mapping(read_tables(spark, data_dir, *table_names))


NORMALIZE_PATHS_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT * FROM cleaned WHERE raw_path IN (
    SELECT image_file_path FROM image_master UNION SELECT image_file_path FROM stored_predictions
    UNION SELECT image_file_path FROM real_breeds UNION SELECT image_file_path FROM review_lists)"""


def relative_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve ``image_master`` paths to absolute and relative form using the working directory."""
    return keys.resolve_paths(read_table(spark, data_dir, "image_master"))


RELATIVE_PATHS_SQL = f"WITH {RESOLVED_SQL} SELECT * FROM resolved"

_CLASS_COLUMNS = {
    "image_master": "breed",
    "dataset_splits": "breed",
    "stored_predictions": "predicted_label",
    "real_breeds": "breed",
}


def duplicate_image_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate paths in each table, counting distinct classes to reveal label conflicts."""
    return keys.repeated_paths(
        {
            table_name: (read_table(spark, data_dir, table_name), class_column)
            for table_name, class_column in _CLASS_COLUMNS.items()
        }
    )


DUPLICATE_IMAGE_KEYS_SQL = f"WITH {CLEAN_TABLES_SQL}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, image_file_path, count(*) AS n_rows,
       count(DISTINCT {column}) AS n_classes
FROM clean_{table} GROUP BY image_file_path HAVING count(*) > 1"""
    for table, column in _CLASS_COLUMNS.items()
)


def missing_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths in the dataset splits or review lists that are missing from the file store."""
    files_df, images_df, review_lists_df = read_tables(
        spark, data_dir, "image_files", "dataset_splits", "review_lists"
    )
    return keys.find_paths_without_file(
        files_df, n_split_rows=images_df, n_list_rows=review_lists_df
    )


MISSING_IMAGE_FILES_SQL = f"""
WITH {CLEAN_TABLES_SQL}
SELECT image_file_path, coalesce(s.n, 0) AS n_split_rows, coalesce(l.n, 0) AS n_list_rows
FROM (SELECT image_file_path, count(*) AS n FROM clean_dataset_splits GROUP BY ALL) s
FULL JOIN (SELECT image_file_path, count(*) AS n FROM clean_review_lists GROUP BY ALL) l
    USING (image_file_path)
WHERE image_file_path NOT IN (SELECT file_path FROM image_files)"""
