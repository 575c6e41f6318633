"""Spark runtime utilities: session setup, shared storage and shipping this package to workers."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from breedlens.sources import storage

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

# Spark reads thousands of rows per batch, but a batch never spans row groups. Small row groups
# therefore bound reader memory when rows contain image data.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.block.row.count.limit": 256,
    "parquet.page.size.row.check.min": 2,
    "parquet.enable.dictionary": False,
}

_shipped_archives: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_session(app_name: str = "breedlens") -> SparkSession:
    """Get or create the session for CLI runs. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        # Capturing the call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false").getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="breedlens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return storage.qualify_path(
        spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def get_writer(rows: DataFrame) -> DataFrameWriter:
    """Return ``rows.write``, configured with small row groups if any column is binary."""
    has_binary_column = ":binary" in rows.schema.simpleString()
    return (
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        if has_binary_column
        else rows.write
    )


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, avoiding recomputation even on executor loss."""
    path = path or new_temp_path(rows.sparkSession, "rows")
    get_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose files are deleted when the context exits."""
    with storage.scratch_folder(spark, get_shared_dir(spark)) as scratch_dir:
        yield lambda rows: materialize(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


def to_arrow_table(records: Sequence[Mapping], schema: str) -> pa.Table:
    """Convert a small list of records to an Arrow table using a Spark DDL schema.

    Missing fields become null and extra fields are ignored.
    """
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records without using a Python worker."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def write_shared_archive(
    spark: SparkSession, suffix: str, members: Mapping[str, bytes]
) -> str:
    """Write a zip archive of ``members`` to the shared directory and return its URI."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    path = new_temp_path(spark, "breedlens") + suffix
    storage.write_bytes(spark, path, buffer.getvalue())
    return storage.as_uri(spark, path)


def once_per_session(
    step: Callable[[SparkSession], None],
) -> Callable[[SparkSession], None]:
    """Decorate a setup step so it runs only once per session.

    A streaming query's cloned session counts as a new session.
    """
    initialized_session_ids: set[str] = set()

    @wraps(step)
    def wrapper(spark: SparkSession) -> None:
        session_id = spark._jsparkSession.sessionUUID()
        if session_id not in initialized_session_ids:
            step(spark)
            initialized_session_ids.add(session_id)

    return wrapper


@once_per_session
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless already shipped via ``--py-files``."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return
    sc = spark.sparkContext
    if sc not in _shipped_archives:
        modules = {
            module_path.relative_to(
                package_dir.parent
            ).as_posix(): module_path.read_bytes()
            for module_path in package_dir.rglob("*.py")
        }
        archive_uri = write_shared_archive(spark, ".zip", modules)
        sc.addPyFile(archive_uri)
        _shipped_archives[sc] = archive_uri
    # With artifact isolation enabled, a session sees only the files it added itself.
    spark.sql(f'ADD FILE "{_shipped_archives[sc]}"')
