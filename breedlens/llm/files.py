"""Executor-side file I/O for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from breedlens.sources import storage

_BUFFER_BYTES = 2**20


class CorruptFileError(ValueError):
    """Raised when a file is truncated or fails checksum validation."""


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must not exist, and return its fully qualified path for tasks."""
    storage.make_new_folder(spark, folder)
    return storage.qualify_path(spark, folder)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def publishing(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so partial output is never published."""
    fs, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)
