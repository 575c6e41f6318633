"""Decode stored image files into pixel data.

Files are filtered, decoded and reduced in the task that reads them. Joins broadcast the metadata
side where possible; otherwise only the processed output of the referenced files is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breedlens.functions.paths import has_image_extension, is_direct_child
from breedlens.imaging import decoder, pixels
from breedlens.imaging.chunks import (
    to_list_array,
    map_chunks,
    prepare_network_input,
    rechunk,
    to_rgb_arrays,
)
from breedlens.operators.batching import aggregate_batches
from breedlens.operators.joins import prefilter_by_keys, fits_broadcast, salted_join
from breedlens.runtime import ship_package
from breedlens.schemas import NEW_IMAGES_FOLDER, PATH, InputError

GRID_BLOCK = 56

Transform = Callable[[DataFrame], DataFrame]


def unchanged(pictures: DataFrame) -> DataFrame:
    return pictures


def new_pictures(files: DataFrame, folder: str = NEW_IMAGES_FOLDER) -> DataFrame:
    """Select files with an image extension directly in ``folder``, without checking content."""
    if not folder:
        raise InputError("the folder of new pictures must be given")
    path = F.col("file_path")
    return files.filter(is_direct_child(path, folder) & has_image_extension(path))


def as_unlabelled_rows(files: DataFrame) -> DataFrame:
    """Project files to the schema of a loaded split, with a null class. No content is read."""
    return files.select(
        F.col("file_path").alias(PATH),
        F.lit(None).cast("string").alias("breed"),
        F.lit(None).cast("int").alias("label"),
        F.lit("0").alias("label_str"),
    )


def _repartition_if_needed(
    df: DataFrame, partition_col: str, files: DataFrame
) -> DataFrame:
    """Repartition ``df`` only if ``files`` has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = files.rdd.getNumPartitions()
    if n_partitions <= 2 * parallelism:
        # Spark splits even a small file across all cores, but a row group fills only one partition.
        n_partitions = len(files.inputFiles()) or n_partitions
    return (
        df.repartition(parallelism, partition_col) if n_partitions < parallelism else df
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in an explode so Catalyst cannot inline the decoder into each later use."""
    return F.explode(F.array(value))


def _decode_content(df: DataFrame, max_side: int) -> DataFrame:
    picture = decoder.decode(df.sparkSession, F.col("content"), max_side)
    return df.withColumn("picture", _evaluate_once(picture)).drop("content")


def _select_file_contents(files: DataFrame) -> DataFrame:
    return files.select(F.col("file_path").alias(PATH), "content")


def _decode_referenced_images(
    df: DataFrame, files: DataFrame, max_side: int
) -> DataFrame:
    return _decode_content(
        _repartition_if_needed(
            prefilter_by_keys(_select_file_contents(files), df, PATH), PATH, files
        ),
        max_side,
    )


def decode_files(
    files: DataFrame, *keep_cols: str, max_side: int = pixels.IMAGE_SIZE
) -> DataFrame:
    """Return ``file_path``, ``keep_cols`` and the decoded ``picture`` (null if unreadable).

    By default, large images are downsampled to the pixels that the network's resize would sample,
    which caps a row at 150 KB. Pass ``decoder.FULL_SIZE`` for full resolution.
    """
    contents = files.select("file_path", *keep_cols, "content")
    return _decode_content(
        _repartition_if_needed(contents, "file_path", files), max_side
    )


def attach_images(
    df: DataFrame, files: DataFrame, transform: Transform = unchanged
) -> DataFrame:
    """Inner join ``df`` to ``files`` and add the decoded ``picture`` (null if unreadable).

    ``transform`` can reduce the decoded images further before they are shuffled.
    """
    if fits_broadcast(df):
        matched = _select_file_contents(files).join(F.broadcast(df), PATH)
        return transform(
            _decode_content(
                _repartition_if_needed(matched, PATH, files), pixels.IMAGE_SIZE
            )
        )
    return salted_join(
        df,
        transform(_decode_referenced_images(df, files, pixels.IMAGE_SIZE)),
        PATH,
        "inner",
    )


def flag_unreadable(pictures: DataFrame) -> DataFrame:
    return pictures.withColumn(
        "reason", F.when(F.col("picture").isNull(), "unreadable")
    )


def find_rows_without_file(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(files.select(F.col("file_path").alias(PATH)), PATH, "anti")


def check_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``reason``: 'missing', 'unreadable', or null. Only a per-file flag is joined to ``df``."""
    flags = _decode_referenced_images(df, files, max_side=1).select(
        PATH, F.col("picture").isNotNull().alias("_readable")
    )
    is_readable = F.col("_readable")
    reason = F.when(is_readable.isNull(), "missing").when(~is_readable, "unreadable")
    return salted_join(df, flags, PATH, "left").select(
        *df.columns, reason.alias("reason")
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Report whether each file is readable and, if so, its format, size and mean colour."""
    contents = _repartition_if_needed(
        files.select("file_path", "content"), "file_path", files
    )
    means = _evaluate_once(decoder.mean_colour(files.sparkSession, F.col("content")))
    return contents.withColumn("means", means).select(
        "file_path", F.col("means").isNotNull().alias("readable"), "means.*"
    )


def _channels_last(chunk: pa.RecordBatch, pool_size: int = 1) -> pa.Array:
    return to_list_array(prepare_network_input(chunk, pool_size).transpose(1, 2, 3, 0))


def with_pixels(pictures: DataFrame) -> DataFrame:
    """Replace ``picture`` with ``pixels``: 224 x 224 x 3 values scaled to [0, 1].

    Here and in the functions below, an image is warped using its row's ``settings``, if present.
    """
    return map_chunks(
        pictures, lambda chunk: [_channels_last(chunk)], "pixels array<float>"
    )


def with_grid(pictures: DataFrame) -> DataFrame:
    """Replace ``picture`` with ``grid``: the image average-pooled to 4 x 4 RGB (48 values)."""
    return map_chunks(
        pictures,
        lambda chunk: [_channels_last(chunk, GRID_BLOCK)],
        "grid array<double>",
        GRID_BLOCK,
    )


def with_digest_and_grid(pictures: DataFrame) -> DataFrame:
    """Like ``with_grid``, plus a SHA-256 of the resized pixels for PNG, where all decoders agree."""

    def compute_digest_and_grid(chunk: pa.RecordBatch) -> list[pa.Array]:
        formats = chunk["picture"].field("format").to_pylist()
        digests = [
            (
                hashlib.sha256(pixels.resize(rgb)).hexdigest()
                if image_format == "png"
                else None
            )
            for rgb, image_format in zip(to_rgb_arrays(chunk), formats)
        ]
        return [pa.array(digests, pa.string()), _channels_last(chunk, GRID_BLOCK)]

    return map_chunks(
        pictures,
        compute_digest_and_grid,
        "png_pixels_sha256 string, grid array<double>",
    )


def pixel_batches(positioned_df: DataFrame) -> DataFrame:
    """Return one row per mini-batch: paths, labels, weights and full ``pixels`` in ``pos`` order.

    Images are batched in their compact form and only expanded to floats after the shuffle.
    """
    ship_package(positioned_df.sparkSession)
    batches = aggregate_batches(
        positioned_df.withColumn("input", F.struct("picture", "settings")),
        ["epoch"],
        paths=PATH,
        labels="label",
        weights="weight",
        inputs="input",
    )

    def warp_sample(sample: Column) -> Column:
        picture = decoder.warp(
            positioned_df.sparkSession, sample["picture"], sample["settings"]
        )
        return F.struct(picture.alias("picture"))

    def expand_to_pixels(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rechunk(chunks, 1):
            values = _channels_last(
                pa.RecordBatch.from_struct_array(row["inputs"].flatten())
            )
            batch_pixels = pa.ListArray.from_arrays([0, len(values)], values)
            yield row.drop_columns("inputs").append_column("pixels", batch_pixels)

    passthrough_schema = batches.drop("inputs").schema.toNullable().toDDL()
    batches = batches.withColumn("inputs", F.transform("inputs", warp_sample))
    return batches.mapInArrow(
        expand_to_pixels, f"{passthrough_schema}, pixels array<array<float>>"
    )
