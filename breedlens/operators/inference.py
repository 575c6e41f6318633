"""Batch inference on images or feature vectors. Each result is attached to its input row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import argmax, is_valid_vector
from breedlens.imaging.chunks import to_list_array, map_chunks, prepare_network_input
from breedlens.models.network import Network, count_shared_layers, softmax
from breedlens.models.store import share
from breedlens.operators.labels import ClassMap
from breedlens.operators.pictures import flag_unreadable
from breedlens.operators.scores import with_breed

# Maximum number of networks scored in one pass over the images, to bound task memory.
MODELS_PER_PASS = 8


def compute_network_output(network: Network, chunk: pa.RecordBatch) -> np.ndarray:
    """Return the last layer's output for a chunk of rows, before softmax."""
    pool_size, subnetwork = network.split_input_pool()
    return subnetwork.forward(prepare_network_input(chunk, pool_size)).astype(
        np.float64
    )


def with_features(pictures: DataFrame, network: Network) -> DataFrame:
    """Replace ``picture`` with ``features``, the output of the network's flatten layer."""
    base_bc = share(pictures.sparkSession, network.base())
    return map_chunks(
        pictures,
        lambda chunk: [to_list_array(compute_network_output(base_bc.value, chunk))],
        "features array<float>",
        network.input_pool,
    )


def with_external_model(
    pictures: DataFrame,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    name: str,
) -> DataFrame:
    """Replace ``picture`` with column ``name``, the flattened output of any framework's model.

    ``load_model`` runs once per task. The model receives (n, 224, 224, 3) arrays scaled to [0, 1].
    """
    model_cache = []

    def predict(chunk: pa.RecordBatch) -> list[pa.Array]:
        if not model_cache:
            model_cache.append(load_model())
        batch = np.ascontiguousarray(prepare_network_input(chunk).transpose(1, 2, 3, 0))
        return [to_list_array(np.asarray(model_cache[0](batch)))]

    return map_chunks(pictures, predict, f"{name} array<float>")


def with_probabilities(
    rows: DataFrame, network: Network, element_type: str = "float"
) -> DataFrame:
    """Replace ``picture`` or ``features`` with ``probs``, one probability per label."""
    network_bc = share(rows.sparkSession, network)
    return map_chunks(
        rows,
        lambda chunk: [
            to_list_array(softmax(compute_network_output(network_bc.value, chunk)))
        ],
        f"probs array<{element_type}>",
        network.input_pool,
    )


def with_features_and_probabilities(pictures: DataFrame, network: Network) -> DataFrame:
    """Replace ``picture`` with both ``features`` and ``probs`` in a single forward pass."""
    network_bc = share(pictures.sparkSession, network)

    def score(chunk: pa.RecordBatch) -> list[pa.Array]:
        features = compute_network_output(network_bc.value.base(), chunk)
        return [
            to_list_array(features),
            to_list_array(softmax(network_bc.value.head().forward(features))),
        ]

    added_schema = "features array<float>, probs array<double>"
    return map_chunks(pictures, score, added_schema, network.input_pool)


@contextmanager
def scored_by_each(
    pictures: DataFrame, networks: Mapping[str | int, Network], name: str
) -> Iterator[DataFrame]:
    """Compute ``probs`` per image and network in one pass, with the network key in ``name``.

    The input must not have ``settings``, since the networks may use different input pooling. The
    broadcasts are destroyed on exit, so write the result inside the ``with`` block. Leading layers
    shared by all networks, such as a frozen base, are evaluated only once.
    """
    broadcasts = [
        share(pictures.sparkSession, network) for network in networks.values()
    ]
    prob_cols = [f"_probs_{idx}" for idx in range(len(networks))]
    n_shared = count_shared_layers(networks.values())

    def score(chunk: pa.RecordBatch) -> list[pa.Array]:
        prefix_cache, logits = {}, []
        for network in (broadcast.value for broadcast in broadcasts):
            pool_size, subnetwork = network.split_input_pool()
            split = max(n_shared - len(network.layers) + len(subnetwork.layers), 0)
            if pool_size not in prefix_cache:
                prefix_cache[pool_size] = Network(subnetwork.layers[:split]).forward(
                    prepare_network_input(chunk, pool_size)
                )
            logits.append(
                Network(subnetwork.layers[split:])
                .forward(prefix_cache[pool_size])
                .astype(np.float64)
            )
        return [to_list_array(softmax(values)) for values in logits]

    try:
        scored = map_chunks(
            pictures, score, ", ".join(f"{col} array<float>" for col in prob_cols)
        )
        probs_by_model = F.map_from_arrays(F.lit(list(networks)), F.array(*prob_cols))
        yield scored.select("*", F.explode(probs_by_model).alias(name, "probs")).drop(
            *prob_cols
        )
    finally:
        for broadcast in broadcasts:
            broadcast.destroy()


def with_head_scores(rows: DataFrame, head: Network) -> DataFrame:
    """Replace ``features`` with ``logits``, ``probs`` and ``predicted``; null for invalid vectors."""
    head_bc = share(rows.sparkSession, head.in_double_precision())
    features = F.col("features")
    validated = rows.withColumn(
        "features", F.when(is_valid_vector(features, head.n_features), features)
    )

    def score(chunk: pa.RecordBatch) -> list[pa.Array]:
        logits = compute_network_output(head_bc.value, chunk)
        return [to_list_array(logits), to_list_array(softmax(logits))]

    scored = map_chunks(validated, score, "logits array<double>, probs array<double>")
    return scored.withColumn("predicted", argmax(F.col("logits")))


def classify(
    pictures: DataFrame, network: Network, classes: ClassMap, now: datetime
) -> DataFrame:
    """Replace ``picture`` with ``predicted_label`` and ``confidence``, or a failure ``reason``.

    ``scored_at`` is never earlier than the file's ``modified_at``. Otherwise, clock skew could
    make a file appear modified on every run.
    """
    scored = with_probabilities(flag_unreadable(pictures), network)
    labelled = with_breed(scored, classes, network.n_classes).drop("probs", "predicted")
    return labelled.withColumn("scored_at", F.greatest(F.lit(now), "modified_at"))
