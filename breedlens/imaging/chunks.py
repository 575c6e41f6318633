"""Conversion between Arrow batches and NumPy arrays, in small chunks to bound task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breedlens.imaging import decoder, pixels
from breedlens.runtime import default_settings, ship_package

# Rows per chunk, keyed by the network's input column.
CHUNK_ROWS = {"picture": 32, "features": 1024}
BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at ``BATCH_BYTES`` so they don't hold thousands of images."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def input_column(columns: Sequence[str]) -> str:
    return "picture" if "picture" in columns else "features"


def rechunk(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of ``chunk_size`` rows, preserving order. The last chunk may be smaller."""
    buffer: list[pa.RecordBatch] = []
    rows_needed = chunk_size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*buffer, batch[:rows_needed]])
            buffer = []
            batch = batch[rows_needed:]
            rows_needed = chunk_size
        if len(batch):
            buffer.append(batch)
            rows_needed -= len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def apply_warps(df: DataFrame, pool: int = 1) -> DataFrame:
    """Warp images that have ``settings``. Pass the same ``pool`` to ``prepare_network_input``."""
    if "settings" not in df.columns:
        return df
    warped = decoder.warp(df.sparkSession, F.col("picture"), F.col("settings"), pool)
    return df.withColumn("picture", warped)


def _to_rgb_array(image: dict) -> np.ndarray:
    return np.frombuffer(image["rgb"], np.uint8).reshape(
        image["height"], image["width"], 3
    )


def to_rgb_arrays(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Convert the chunk's unwarped images to uint8 arrays of shape (height, width, 3)."""
    return [_to_rgb_array(image) for image in chunk["picture"].to_pylist()]


def _planes(image: dict, pool: int) -> np.ndarray:
    if warped := image.get("planes"):
        return np.frombuffer(warped, "<f4").reshape(
            3, pixels.IMAGE_SIZE // pool, pixels.IMAGE_SIZE // pool
        )
    return pixels.preprocess(_to_rgb_array(image), pool)


def prepare_network_input(chunk: pa.RecordBatch, pool: int = 1) -> np.ndarray:
    """Return the chunk's feature vectors, or its resized, scaled and pooled images."""
    if input_column(chunk.column_names) == "features":
        return chunk["features"].flatten().to_numpy().reshape(len(chunk), -1)
    images = chunk["picture"]
    size = pixels.IMAGE_SIZE // pool
    if "planes" in images.type.names and not images.field("planes").null_count:
        packed = images.field("planes").cast(pa.binary(4 * 3 * size**2))
        planes = np.frombuffer(packed.buffers()[1], "<f4").reshape(-1, 3, size, size)
        return planes[packed.offset : packed.offset + len(packed)].transpose(1, 0, 2, 3)
    return np.stack([_planes(image, pool) for image in images.to_pylist()], axis=1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix[0].size
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    result_ddl: str,
    pool: int = 1,
) -> DataFrame:
    """Apply ``func`` to each chunk, replacing ``picture`` or ``features`` with its result columns.

    Results stay aligned with their input rows, and null inputs produce null results. Images with
    ``settings`` are warped and average-pooled with window size ``pool`` before ``func`` is called.
    """
    ship_package(df.sparkSession)
    input_col = input_column(df.columns)
    passthrough_fields = [field for field in df.schema if field.name != input_col]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    result_schema = to_arrow_schema(StructType.fromDDL(result_ddl))

    def with_results(
        chunk: pa.RecordBatch, results: Iterable[pa.Array]
    ) -> pa.RecordBatch:
        for field, values in zip(result_schema, results, strict=True):
            chunk = chunk.append_column(field, values.cast(field.type))
        return chunk.remove_column(chunk.column_names.index(input_col))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch[input_col].null_count:
                nulls = batch.filter(batch[input_col].is_null())
                yield with_results(
                    nulls, (pa.nulls(len(nulls), t) for t in result_schema.types)
                )
                batch = batch.filter(batch[input_col].is_valid())
            for chunk in rechunk([batch], CHUNK_ROWS[input_col]):
                yield with_results(chunk, func(chunk))

    return apply_warps(df, pool).mapInArrow(process_partition, output_schema)
