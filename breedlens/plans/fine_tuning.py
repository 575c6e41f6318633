"""Resumable, low-learning-rate fine-tuning of a saved head.

Each epoch is one exact full-batch Adam step. Tasks sum the gradients of their rows, so an epoch
takes one pass with no shuffle and its result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.models.network import Adam, Network
from breedlens.models.store import save_under_run
from breedlens.models.training import Shards, loss_and_tallies, weighted_gradient
from breedlens.operators.labels import map_lookup
from breedlens.plans.feature_training import SAMPLE_KEY, validate_samples
from breedlens.plans.fitting import record_class_weights
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Run

_VECTOR_COLUMNS = ("parameters", "gradient", "mean", "variance")
_CHECKPOINT_SCHEMA = "epoch int, train_loss double, val_loss double, " + ", ".join(
    f"{name} array<double>" for name in _VECTOR_COLUMNS
)


@dataclass
class _TrainingState:
    """State needed to run the next epoch. ``adam.steps`` is the number of completed epochs."""

    parameters: np.ndarray
    gradient: np.ndarray
    adam: Adam


def _load_latest_state(checkpoints: Table) -> _TrainingState | None:
    if not checkpoints.exists():
        return None
    latest = checkpoints.read().orderBy(F.desc("epoch")).first()
    parameters, gradient, mean, variance = (
        np.array(latest[name]) for name in _VECTOR_COLUMNS
    )
    return _TrainingState(parameters, gradient, Adam(mean, variance, latest.epoch))


def _measure(
    samples: Shards, network: Network
) -> tuple[float, float | None, np.ndarray]:
    """Compute the train loss, val loss and train loss gradient in one pass over both splits."""
    totals_size = 4 + len(network.parameters())

    def compute_batch_totals(model: Network, batch: pa.RecordBatch) -> np.ndarray:
        train, val = (
            batch.filter(pc.equal(batch["split"], split)) for split in ("train", "val")
        )
        totals = np.zeros(totals_size)
        totals[:2] = len(train), len(val)
        if len(train):
            totals[2], totals[4:] = weighted_gradient(model, train)
        if len(val):
            totals[3] = loss_and_tallies(model, val)[0]
        return totals

    totals = samples.chunk_total(network, compute_batch_totals, totals_size)
    n_train, n_val, train_loss, val_loss = totals[:4]
    return (
        train_loss / n_train,
        val_loss / n_val if n_val else None,
        totals[4:] / n_train,
    )


def fine_tune_head(
    run: Run,
    samples: DataFrame,
    head: Network,
    epochs: int = 10,
    learning_rate: float = 1e-5,
) -> DataFrame:
    """Fine-tune ``head``, save it under the run id and return the losses from epoch 0 onwards.

    Weights and optimiser state are checkpointed after each epoch. A rerun with the same id resumes
    from the latest checkpoint.
    """
    checkpoints = run.table("checkpoints", _CHECKPOINT_SCHEMA)
    valid_samples = validate_samples(run, samples, head.n_features, head.n_classes)
    weights = record_class_weights(run, valid_samples, head.n_classes)
    weighted_samples = valid_samples.filter(
        F.col("split").isin("train", "val")
    ).withColumn("weight", map_lookup(F.col("label"), weights, "double"))

    def evaluate_and_checkpoint(
        shards: Shards, parameters: np.ndarray, adam: Adam
    ) -> _TrainingState:
        train_loss, val_loss, gradient = _measure(
            shards, head.with_parameters(parameters)
        )
        vectors = zip(_VECTOR_COLUMNS, (parameters, gradient, adam.mean, adam.variance))
        row = dict(vectors, epoch=adam.steps, train_loss=train_loss, val_loss=val_loss)
        checkpoints.append([row])
        run.record("train", "tuned_head", adam.steps, loss=train_loss)
        run.record("val", "tuned_head", adam.steps, loss=val_loss)
        return _TrainingState(parameters, gradient, adam)

    if weights:
        with Shards(weighted_samples, SAMPLE_KEY) as shards:
            initial_params = head.in_double_precision().parameters()
            state = _load_latest_state(checkpoints) or evaluate_and_checkpoint(
                shards, initial_params, Adam.fresh(initial_params)
            )
            while state.adam.steps < epochs:
                state.adam.step(state.parameters, state.gradient, learning_rate)
                state = evaluate_and_checkpoint(shards, state.parameters, state.adam)
        save_under_run(run, head.with_parameters(state.parameters), "feature_head")
    return checkpoints.read().select("epoch", "train_loss", "val_loss")
