"""File utilities for any Hadoop filesystem configured in the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_BYTES_PER_CALL = 2**20


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI, as Spark requires for JARs and added files."""
    return _get_fs_and_path(spark, path)[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    if not path or not exists(spark, path):
        raise FileNotFoundError(f"{what} not found: {path!r}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), _BYTES_PER_CALL):
            stream.write(content[offset : offset + _BYTES_PER_CALL])
    finally:
        stream.close()


def write_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Write a new file and return True, or return False if it already exists."""
    try:
        write_bytes(spark, path, content)
    except Py4JJavaError as error:
        if "Already" not in error.java_exception.getClass().getSimpleName():
            raise
        return False
    return True


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def replace_atomically(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the fully written file ``draft`` to ``path``, overwriting the target."""
    source, target = (
        _get_fs_and_path(spark, qualify_path(spark, p))[1] for p in (draft, path)
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_bytes(spark, f"{folder}/{_SUCCESS_MARKER}", b"")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_new_folder(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already; name a new folder")
    make_folder(spark, path)


class OwnedPaths:
    """Tracks the files and directories this process created. Only those are ever deleted."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def remove(self, spark: SparkSession, paths: Iterable[str]) -> None:
        for path in self._paths.intersection(paths):
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.discard(path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary directory in ``parent``, and delete only that directory on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    owned_paths = OwnedPaths()
    make_new_folder(spark, path)
    owned_paths.add(path)
    try:
        yield path
    finally:
        owned_paths.remove(spark, [path])
