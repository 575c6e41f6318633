"""Streaming query runner with exactly-once writes to workspace tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from breedlens.runtime import default_settings, is_local
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Workspace

COMPACT_AT = 64

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays the same rows with the same ``tag``."""

    rows: DataFrame
    number: int
    tag: str

    def add_to(self, table: Table, rows: DataFrame) -> None:
        """Idempotently append or upsert ``rows`` derived from this batch."""
        if table.holds(self.tag):
            # Spark commits a batch's state only when its rows are consumed.
            self.rows.write.format("noop").mode("append").save()
        else:
            table.append(rows, self.tag, COMPACT_AT)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context to avoid recomputing them for each output table."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval`` or, if unset, processes all available data and stops.
    No job drops late rows, so state is never evicted. It is stored on disk in RocksDB, unless the
    session configures another state store.
    """
    spark = stream_df.sparkSession

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID also changes, so tags stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(MicroBatch(rows, batch_id, f"{query_id}-{batch_id}"))

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", workspace.path(f"progress/{name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(on_batch)
    )
    settings = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        settings["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    # The query copies the session config at startup.
    with default_settings(spark, settings):
        return writer.start()
