"""Helpers for applying vectorised Python functions to columns in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breedlens.llm.columns import with_struct_fields
from breedlens.runtime import ship_package

SLICE_BYTES = 2 * 2**20
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to roughly one slice, unless the session already sets a limit."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 3 * SLICE_BYTES // 4)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` string bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    cum_sizes = np.cumsum(
        length_func(values).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cum_sizes // limit, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``inputs`` as Arrow arrays.

    Only ``inputs`` are serialised to Python. Batches are sliced by the size of the first input.
    """
    _configure_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                results = func(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimiser doesn't repeat it in each filter on its output.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    udf_input = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, udf(udf_input))


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting only a small slice to Python objects at a time."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // (batch.nbytes + 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition and emit its records in Arrow batches of bounded size."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    varlen_cols = [
        f.name
        for f in arrow_schema
        if pa.types.is_binary(f.type) or pa.types.is_list(f.type)
    ]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for record in func(batches):
            buffer.append(record)
            size += _ROW_BYTES + sum(
                len(record[c]) for c in varlen_cols if record[c] is not None
            )
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
