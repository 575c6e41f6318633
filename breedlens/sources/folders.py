"""Read and write directory trees of image files as DataFrames with the file store's schema."""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.functions.paths import folder_prefix, has_image_extension
from breedlens.imaging.chunks import rechunk
from breedlens.operators.keys import union_by_name
from breedlens.runtime import create_local_dataframe, materialize, ship_package
from breedlens.sources import storage

_FILES_PER_TASK = 2000
_FILES_PER_CHUNK = 32
_ENTRIES_PER_BATCH = 10_000
_LISTING_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark directory URI. Safe to call on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Iterate over files and subdirectories. Local listings are lazy; others are loaded in full."""
    if isinstance(filesystem, fs.LocalFileSystem):
        listing = (filesystem.get_file_info(entry.path) for entry in os.scandir(folder))
    else:
        listing = filesystem.get_file_info(fs.FileSelector(folder))
    return (
        entry
        for entry in listing
        if entry.is_file or entry.type == fs.FileType.Directory
    )


def _list_folders(folders: DataFrame, root: str) -> DataFrame:
    """List the entries of each directory, identified by its ``prefix`` relative to ``root``."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        for batch in batches:
            for prefix in batch["prefix"].to_pylist():
                entries = _entries(filesystem, f"{base_path}/{prefix}")
                while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
                    columns = [
                        [prefix + entry.base_name for entry in chunk],
                        [entry.mtime for entry in chunk],
                        [not entry.is_file for entry in chunk],
                    ]
                    yield pa.record_batch(columns, schema=_LISTING_ARROW_SCHEMA)

    ship_package(folders.sparkSession)
    n_partitions = folders.sparkSession.sparkContext.defaultParallelism
    return folders.repartition(n_partitions, "prefix").mapInArrow(
        list_entries, _LISTING_SCHEMA
    )


def list_tree(
    spark: SparkSession,
    root: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """List all files under ``root`` breadth-first on the executors, materializing each level."""
    folders = create_local_dataframe(spark, [{"prefix": ""}], "prefix string")
    levels = []
    while not folders.isEmpty():
        levels.append(materialize_fn(_list_folders(folders, root)))
        prefix = F.concat("file_path", F.lit("/")).alias("prefix")
        folders = levels[-1].filter("is_folder").select(prefix)
    return union_by_name(levels).filter(~F.col("is_folder")).drop("is_folder")


def _read_images(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files with an image extension in parallel, repartitioned by path."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        for chunk in rechunk(batches, _FILES_PER_CHUNK):
            contents = []
            for path in chunk["file_path"].to_pylist():
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    contents.append(file.read())
            yield chunk.append_column("content", pa.array(contents, pa.binary()))

    images = listing.filter(has_image_extension(F.col("file_path")))
    parallelism = listing.sparkSession.sparkContext.defaultParallelism
    byte_count = F.octet_length("content").cast("bigint").alias("byte_count")
    return (
        images.repartition(
            max(parallelism, images.count() // _FILES_PER_TASK), "file_path"
        )
        .mapInArrow(
            read_files, "file_path string, modified_at timestamp, content binary"
        )
        .select("file_path", "modified_at", byte_count, "content")
    )


def read_image_tree(
    spark: SparkSession,
    root: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Recursively read every non-empty file with an image extension under ``root``.

    Spark's ``binaryFile`` source would hold the entire listing on the driver and skip names that
    start with '_' or '.', which many cameras produce. Here the listing is itself a DataFrame,
    repartitioned by path, so even a single large directory is read by all tasks.
    """
    storage.require_path(spark, root, "the picture folder")
    root = storage.qualify_path(spark, root)
    return _read_images(list_tree(spark, root, materialize_fn), root).filter(
        F.col("byte_count") > 0
    )


def read_subfolder(
    spark: SparkSession,
    root: str,
    folder: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read the files with an image extension in ``root``/``folder``, including empty files.

    Paths are relative to ``root``. Subdirectories are not traversed.
    """
    prefix = folder_prefix(folder)
    storage.require_path(spark, root and f"{root}/{prefix}", "the picture folder")
    root = storage.qualify_path(spark, root)
    entries = _list_folders(
        create_local_dataframe(spark, [{"prefix": prefix}], "prefix string"), root
    )
    return _read_images(
        materialize_fn(entries.filter(~F.col("is_folder")).drop("is_folder")), root
    )


def watch_folder(
    spark: SparkSession, root: str, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that land directly in ``root``/``folder``, with paths relative to ``root``.

    Uses Spark's file source, which ignores names that start with '_' or '.' as still in progress.
    """
    storage.require_path(spark, f"{root}/{folder}", "the picture folder")
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        .load(f"{root}/{folder}")
        .select(
            F.concat(F.lit(f"{folder}/"), F.substring_index("path", "/", -1)).alias(
                "file_path"
            ),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("byte_count"),
            "content",
        )
    )


def write_tree(files: DataFrame, root: str) -> None:
    """Write each ``content`` to its relative ``file_path`` under ``root``, which must not exist."""
    spark = files.sparkSession
    ship_package(spark)
    storage.make_new_folder(spark, root)
    root = storage.qualify_path(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        for chunk in rechunk(batches, _FILES_PER_CHUNK):
            for row in chunk.to_pylist():
                if ".." in row["file_path"].split("/"):
                    raise ValueError(f"{row['file_path']!r} would lie outside {root}")
                target = f"{base_path}/{row['file_path']}"
                filesystem.create_dir(posixpath.dirname(target))
                with filesystem.open_output_stream(target, compression=None) as file:
                    file.write(row["content"])
            yield chunk.select(["file_path"])

    written_paths = files.select("file_path", "content").mapInArrow(
        write_files, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
