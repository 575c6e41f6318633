"""Model persistence: tables with one row per layer, looked up by model URI or training run."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from math import isqrt

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.imaging.pixels import IMAGE_SIZE
from breedlens.models.network import Layer, Network
from breedlens.runtime import ship_package
from breedlens.schemas import LAYERS_SCHEMA
from breedlens.sources import storage
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Run, Workspace

DEFAULT_CLASSIFIER = "local/classifier"
DEFAULT_HEAD = "local/feature_head"

# Cap the broadcast size, because every task holds a full network in memory.
MAX_NETWORK_BYTES = 2**30


class ModelError(ValueError):
    """Raised when a model is missing or unusable."""


def run_uri(run_id: int | str, name: str = "classifier") -> str:
    return f"runs/{run_id}/{name}"


def classifier_uri(run_id: int | None = None) -> str:
    """Return the URI of a training run's classifier, or the default if no run is given."""
    return DEFAULT_CLASSIFIER if run_id is None else run_uri(run_id)


def share(spark: SparkSession, network: Network) -> Broadcast[Network]:
    """Broadcast a network to the executors for reuse across tasks."""
    if network.n_bytes > MAX_NETWORK_BYTES:
        raise ModelError(
            f"a network of {network.n_bytes} bytes is too large for a task"
        )
    ship_package(spark)
    return spark.sparkContext.broadcast(network)


def _parse_layer(row: Mapping, channels: int | None) -> Layer:
    """Parse a stored layer, inferring its shape from the arrays. The size columns are redundant."""
    kind = row["kind"]
    activation = row["activation"]
    weights = row["weights"]
    bias = row["bias"]
    if kind not in ("conv", "avg_pool", "max_pool", "flatten", "dense"):
        raise ValueError(f"unknown kind of layer {kind!r}")
    if activation not in (None, "relu", "softmax"):
        raise ValueError(f"unknown activation {activation!r}")
    if kind not in ("conv", "dense"):
        return Layer(kind, row["side"], activation)
    if (
        weights is None
        or bias is None
        or not np.isfinite(np.append(weights, bias)).all()
    ):
        raise ValueError(f"layer {row['layer_no']} lacks finite weights")
    weights = weights.reshape(-1, len(bias))
    kernel_size = isqrt(len(weights) // channels) if kind == "conv" else None
    return Layer(kind, kernel_size, activation, weights, bias)


def _build_network(rows: Sequence[Mapping]) -> Network:
    if [row["layer_no"] for row in rows] != list(range(1, len(rows) + 1)):
        raise ValueError("a layer is missing or repeated")
    if rows[-1]["kind"] != "dense" or rows[-1]["activation"] == "relu":
        raise ValueError("it doesn't end in class scores")
    layers, channels = [], 3
    for row in rows:
        layers.append(_parse_layer(row, channels))
        channels = len(row["bias"]) if row["kind"] == "conv" else channels
    network = Network(tuple(layers))

    # Run a dummy input so that shape mismatches fail on the driver instead of in every task.
    shape = (
        (1, network.n_features)
        if layers[0].kind == "dense"
        else (3, 1, IMAGE_SIZE, IMAGE_SIZE)
    )
    network.forward(np.zeros(shape, np.float32))
    return network


def load_network(layers: DataFrame, uri: str = DEFAULT_CLASSIFIER) -> Network:
    """Load one network from a table of layers."""
    try:
        arrow_table = (
            layers.filter(F.col("model_uri") == uri).toArrow().sort_by("layer_no")
        )
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise ModelError(f"the files of model {uri!r} can't be read") from error
    if not len(arrow_table):
        raise ModelError(f"there is no model {uri!r}")
    rows = arrow_table.drop_columns(["weights", "bias"]).to_pylist()
    for name in ("weights", "bias"):
        for row, cell in zip(rows, arrow_table[name]):
            row[name] = (
                cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
            )
    try:
        return _build_network(rows)
    except (TypeError, ValueError, ZeroDivisionError) as error:
        raise ModelError(f"model {uri!r} is broken: {error}") from error


def iter_run_models(layers: DataFrame) -> Iterator[tuple[str, int]]:
    """Iterate over the URI and run ID of every model produced by a training run."""
    models = layers.groupBy("model_uri").agg(F.max("run_id").alias("run_id")).dropna()
    return map(tuple, models.toLocalIterator())


def _to_layer_records(network: Network, uri: str, run_id: int | None) -> list[dict]:
    """Serialise a network to the records that ``load_network`` reads."""
    records = []
    for layer_no, layer in enumerate(network.layers, 1):
        record = dict(vars(layer), model_uri=uri, run_id=run_id, layer_no=layer_no)
        if layer.weights is not None:
            n_inputs, n_outputs = layer.weights.shape
            channels = n_inputs // (layer.side or 1) ** 2
            record.update(n_in=channels, n_out=n_outputs)
            record.update(
                weights=np.float32(layer.weights).ravel(), bias=np.float32(layer.bias)
            )
        records.append(record)
    return records


class ModelStore:
    """Saves and loads networks in a workspace, falling back to the ``given`` table for reads."""

    def __init__(
        self, workspace: Workspace, fallback_layers: DataFrame | None = None
    ) -> None:
        self.workspace = workspace
        self.given = fallback_layers

    def _table(self, uri: str) -> Table:
        return self.workspace.table(f"models/{uri}", LAYERS_SCHEMA)

    def load(self, uri: str = DEFAULT_CLASSIFIER) -> Network:
        saved = self._table(uri)
        use_saved = self.given is None or saved.exists()
        return load_network(saved.read() if use_saved else self.given, uri)

    def any_pretrained(self) -> Network:
        """Return the first loadable image classifier in ``given``, for transfer learning."""
        if self.given is not None:
            classifiers = self.given.filter(F.col("kind") == "flatten").orderBy(
                "model_uri"
            )
            for row in classifiers.select("model_uri").toLocalIterator():
                with suppress(ModelError):
                    return load_network(self.given, row.model_uri)
        raise ModelError("there is no sound pretrained model to start from")

    def run_classifiers(self) -> set[str]:
        """Return the URIs of classifiers from training runs, in the workspace or in ``given``."""
        run_ids = storage.list_names(
            self.workspace.spark, self.workspace.path("models/runs")
        )
        saved = {uri for uri in map(run_uri, run_ids) if self._table(uri).exists()}
        return (
            saved
            if self.given is None
            else saved.union(dict(iter_run_models(self.given)))
        )

    def save(self, network: Network, uri: str, run_id: int | None = None) -> None:
        self._table(uri).replace(_to_layer_records(network, uri, run_id))

    @contextmanager
    def on_probation(self, network: Network, uri: str) -> Iterator[Network]:
        """Overwrite ``uri`` with ``network`` and yield the reloaded model. Roll back on failure."""
        previous = self.load(uri)
        self.save(network, uri)
        try:
            yield self.load(uri)
        except BaseException:
            self.save(previous, uri)
            raise


def save_under_run(run: Run, network: Network, name: str = "classifier") -> None:
    ModelStore(run.workspace).save(network, run_uri(run.run_id, name), run.run_id)
