"""Training on stored feature vectors: a random forest, a linear classifier and the dense head."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import is_valid_vector
from breedlens.models.architectures import fresh_head
from breedlens.models.forest import Forest, predict_forest_probabilities
from breedlens.models.forest_table import ForestTable
from breedlens.models.linear import fit_softmax
from breedlens.models.store import save_under_run
from breedlens.models.training import Schedule, Shards, feature_moments, fit
from breedlens.operators.inference import with_probabilities
from breedlens.operators.scores import with_prediction
from breedlens.operators.weights import filter_train_rows
from breedlens.plans.evaluation import record_quality
from breedlens.plans.fitting import (
    follow_fit,
    record_class_weights,
    weighted_train_rows,
)
from breedlens.schemas import HELD_OUT_SPLITS, N_CLASSES, N_FEATURES
from breedlens.sources.workspace import Run, filter_accepted

SAMPLE_KEY = ("sample_id",)


def validate_samples(
    run: Run, samples: DataFrame, width: int = N_FEATURES, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return samples with ``width`` finite features and a known label, and quarantine the rest."""
    reason = F.when(~is_valid_vector(F.col("features"), width), "damaged_vector").when(
        ~F.col("label").between(0, n_classes - 1), "unknown_label"
    )
    validated = samples.withColumn("reason", reason)
    run.record("samples", rows_rejected=run.quarantine("samples", validated))
    return filter_accepted(validated).select(*SAMPLE_KEY, "split", "label", "features")


def _filter_held_out(samples: DataFrame) -> DataFrame:
    return samples.filter(F.col("split").isin(*HELD_OUT_SPLITS))


def _empty_scores(samples: DataFrame) -> DataFrame:
    return (
        samples.drop("features")
        .withColumn("probs", F.array().cast("array<double>"))
        .limit(0)
    )


def _publish(run: Run, model_name: str, scores: DataFrame, n_classes: int) -> DataFrame:
    predictions = run.publish(
        "held_out_predictions", with_prediction(scores, n_classes)
    )
    record_quality(run, model_name, predictions, HELD_OUT_SPLITS, n_classes)
    return predictions


def train_forest(
    run: Run,
    samples: DataFrame,
    forest: Forest = Forest(),
    width: int = N_FEATURES,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Fit and save a random forest, then score val and test with the reloaded model."""
    valid_samples = validate_samples(run, samples, width, n_classes)
    train = filter_train_rows(valid_samples)
    scores = _empty_scores(valid_samples)
    if not train.isEmpty():
        run.save_model(
            "random_forest", forest.fit(train, SAMPLE_KEY, n_classes, run.stash)
        )
        model = ForestTable.load(run.spark, run.model_path("random_forest"))
        scores = predict_forest_probabilities(_filter_held_out(valid_samples), model)
    return _publish(run, "random_forest", scores, n_classes)


def train_softmax(
    run: Run, samples: DataFrame, width: int = N_FEATURES, n_classes: int = N_CLASSES
) -> DataFrame:
    """Fit and save a class-weighted linear classifier, then score val and test."""
    valid_samples = validate_samples(run, samples, width, n_classes)
    scores = _empty_scores(valid_samples)
    if weights := record_class_weights(run, valid_samples, n_classes):
        with Shards(weighted_train_rows(valid_samples, weights), SAMPLE_KEY) as train:
            model, loss = fit_softmax(train, list(weights), width, n_classes)
        run.record("train", "linear_softmax", loss=loss)
        save_under_run(run, model, "linear_softmax")
        scores = with_probabilities(_filter_held_out(valid_samples), model, "double")
    return _publish(run, "linear_softmax", scores, n_classes)


def train_dense_head(
    run: Run,
    samples: DataFrame,
    schedule: Schedule = Schedule(),
    width: int = N_FEATURES,
    n_classes: int = N_CLASSES,
    shards: int | None = None,
) -> DataFrame:
    """Train and save a new head with class weights and early stopping, then score val and test."""
    valid_samples = validate_samples(run, samples, width, n_classes)
    weights = record_class_weights(run, valid_samples, n_classes)
    with (
        Shards(
            weighted_train_rows(valid_samples, weights), SAMPLE_KEY, shards
        ) as train,
        Shards(
            valid_samples.filter(F.col("split") == "val"), SAMPLE_KEY, shards
        ) as val,
    ):
        initial_head = fresh_head(
            *feature_moments(train, width), n_classes=n_classes, seed=schedule.seed
        )
        head = follow_fit(
            run, "dense_head", initial_head, fit(initial_head, train, val, schedule)
        )
    save_under_run(run, head, "feature_head")
    scores = with_probabilities(_filter_held_out(valid_samples), head, "double")
    return _publish(run, "dense_head", scores, n_classes)
