"""Workspaces hold the output of all jobs; runs track the output and metrics of one execution.

Directory layout under the workspace root::

    images, predictions, metrics, ...   tables shared between jobs
    exports/<name>                      CSV exports
    models/<model uri>                  saved networks
    runs/<run id>/<name>                per-run reports, models and quarantined rows
    progress/<stream>                   streaming checkpoints
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens import schemas
from breedlens.operators.review import latest_per_path
from breedlens.runtime import new_temp_path, materialize, get_shared_dir
from breedlens.sources import storage
from breedlens.sources.tables import Table

logger = logging.getLogger(__name__)

_FLUSH_INTERVAL_SECONDS = 30


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (null ``reason``), without the ``reason`` column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull())


class Saveable(Protocol):
    def save(self, path: str) -> None: ...


class Workspace:
    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root:
            raise schemas.InputError("a workspace needs a root folder")
        self.spark = spark
        self.root = root.rstrip("/")
        self._own = storage.OwnedPaths()
        self.files = self.table("image_files", schemas.FILES_SCHEMA)
        self.images = self.table("images", schemas.IMAGES_SCHEMA)
        self.predictions = self.table(
            "predictions", schemas.PREDICTIONS_SCHEMA, latest_per_path
        )
        self.metrics = self.table("metrics", schemas.METRICS_SCHEMA)
        self.scores = self.table("model_scores", schemas.INPUT_SCHEMAS["model_scores"])

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the cluster's shared directory."""
        return cls(spark, new_temp_path(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: str | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, merge_fn, self._own)

    def run(self, run_id: int | None = None) -> Run:
        """Start a new run, or resume ``run_id``. New IDs are Unix timestamps in microseconds."""
        return Run(self, time.time_ns() // 1000 if run_id is None else run_id)


class Run:
    """A single job execution. Exiting its context flushes metrics and deletes temporary data."""

    def __init__(self, workspace: Workspace, run_id: int) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.run_id = run_id
        self.started_at = datetime.now(timezone.utc)
        self._entries: list[dict] = []
        self._flushed_at = time.monotonic()
        self._scratch = ExitStack()

    def __enter__(self) -> Run:
        return self

    def __exit__(self, *exc_info) -> None:
        with self._scratch:
            self.flush()

    def stash(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse. The result is valid until the run ends."""
        temp_dir = storage.scratch_folder(self.spark, get_shared_dir(self.spark))
        return materialize(df, f"{self._scratch.enter_context(temp_dir)}/rows")

    def _path(self, name: str) -> str:
        return self.workspace.path(f"runs/{self.run_id}/{name}")

    def table(self, name: str, schema: str | None = None) -> Table:
        return Table(self.spark, self._path(name), schema)

    def save_model(self, name: str, model: Saveable) -> None:
        """Save a Spark ML model under this run without overwriting those of earlier attempts."""
        path = self._path(f"models/{name}/{time.time_ns()}")
        model.save(path)
        storage.mark_complete(self.spark, path)

    def model_path(self, name: str) -> str:
        """Return the path of the latest successfully saved Spark ML model with this name."""
        model_dir = self._path(f"models/{name}")
        for attempt in reversed(storage.list_names(self.spark, model_dir)):
            if storage.is_complete(self.spark, f"{model_dir}/{attempt}"):
                return f"{model_dir}/{attempt}"
        raise FileNotFoundError(f"run {self.run_id} has saved no model {name!r}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a run-scoped table with ``df`` and read it back."""
        table = self.table(name, df.schema.toNullable().toDDL())
        table.replace(df)
        return table.read()

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Write rows with a non-null ``reason`` to a quarantine table and return their count."""
        return self.table(f"quarantine/{name}").replace(filter_rejected(df))

    def quarantined(self, name: str) -> DataFrame:
        return self.table(f"quarantine/{name}").read()

    def record(
        self,
        stage: str,
        model: str | None = None,
        epoch: int | None = None,
        **values: float | None,
    ) -> None:
        """Log one metric entry per non-null value. Entries are buffered and written in batches."""
        context = filter(None, [model, stage, epoch is not None and f"epoch {epoch}"])
        logger.info(
            "%s: %s",
            " ".join(context),
            ", ".join(f"{k} {v}" for k, v in values.items()),
        )
        now = datetime.now(timezone.utc)
        entry = dict(
            run_id=self.run_id, logged_at=now, model=model, stage=stage, epoch=epoch
        )
        for metric, value in values.items():
            if value is not None:
                self._entries.append(
                    {**entry, "metric": metric, "metric_value": float(value)}
                )
        if time.monotonic() - self._flushed_at > _FLUSH_INTERVAL_SECONDS:
            self.flush()

    def record_table(self, metrics_df: DataFrame) -> None:
        """Log a DataFrame with a ``stage`` and one column per metric, without collecting it."""
        entries = metrics_df.unpivot("stage", None, "metric", "metric_value")
        constants = dict(run_id=self.run_id, model=None, epoch=None)
        entries = entries.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        self.workspace.metrics.append(
            entries.withColumn("logged_at", F.current_timestamp())
        )

    def flush(self) -> None:
        if self._entries:
            self.workspace.metrics.append(self._entries)
        self._entries, self._flushed_at = [], time.monotonic()

    def log(self) -> DataFrame:
        """Return all metrics logged under this run ID, including those of earlier attempts."""
        self.flush()
        return self.workspace.metrics.read().filter(F.col("run_id") == self.run_id)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Log the start of a stage immediately, and its completion or failure on exit."""
        self.record(name, started=1)
        self.flush()
        status = "failed"
        try:
            yield
            status = "finished"
        finally:
            self.record(name, **{status: 1})
            self.flush()

    def finished_stages(self) -> set[str]:
        finished_df = (
            self.log().filter(F.col("metric") == "finished").select("stage").distinct()
        )
        return {row.stage for row in finished_df.collect()}


def create_isolated_run(spark: SparkSession) -> Run:
    """Create a run in its own workspace, for results with no downstream consumers."""
    return Workspace.fresh(spark).run()
