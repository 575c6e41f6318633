"""Model promotion: make the best saved classifier the default, never switching to a worse one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.functions.numbers import argmax
from breedlens.models.network import Network
from breedlens.models.store import DEFAULT_CLASSIFIER, ModelStore
from breedlens.operators.inference import MODELS_PER_PASS, scored_by_each
from breedlens.operators.splits import labelled_rows
from breedlens.plans.preparation import process_labelled
from breedlens.schemas import HELD_OUT_SPLITS
from breedlens.sources.workspace import Run

_RANKING_SCHEMA = "model_uri string, n_val bigint, val_accuracy double, place int, test_accuracy double"


def _compute_accuracies(
    images: DataFrame, networks: Mapping[str, Network]
) -> dict[str, float]:
    """Return each network's accuracy on the labelled images, or 0 if there are no images."""
    is_correct = (argmax(F.col("probs")) == F.col("label")).cast("int")
    with scored_by_each(
        images.select("label", "picture"), networks, "model_uri"
    ) as scored:
        accuracies = (
            scored.groupBy("model_uri")
            .agg(F.avg(F.coalesce(is_correct, F.lit(0))))
            .collect()
        )
    return dict.fromkeys(networks, 0.0) | dict(accuracies)


def promote_best(
    run: Run, images: DataFrame, files: DataFrame, store: ModelStore
) -> DataFrame:
    """Rank the default and all run classifiers by val accuracy and promote the best to default.

    Ties go to the current default, then to the URI that sorts first. Only the best model is
    evaluated on test, after being reloaded from its new location. A candidate that can't be loaded
    fails the job, and any failure leaves the previous default in place. The ranking is written to
    the run's ``promotion`` table.

    Images are decoded once, and several candidates share each pass over them.
    """
    candidates = [
        DEFAULT_CLASSIFIER,
        *sorted(store.run_classifiers() - {DEFAULT_CLASSIFIER}),
    ]
    held_out = process_labelled(run, labelled_rows(images, HELD_OUT_SPLITS), files)
    val, test = (held_out.filter(F.col("split") == split) for split in HELD_OUT_SPLITS)

    n_val, val_accuracies = val.count(), {}
    for start in range(0, len(candidates), MODELS_PER_PASS):
        networks = {
            uri: store.load(uri) for uri in candidates[start : start + MODELS_PER_PASS]
        }
        val_accuracies |= _compute_accuracies(val, networks)
    ranking = []
    for rank, uri in enumerate(
        sorted(candidates, key=val_accuracies.get, reverse=True), 1
    ):
        run.record("val", uri, rows_evaluated=n_val, accuracy=val_accuracies[uri])
        ranking.append(
            dict(
                model_uri=uri, n_val=n_val, val_accuracy=val_accuracies[uri], place=rank
            )
        )

    best_uri = ranking[0]["model_uri"]
    table = run.table("promotion", _RANKING_SCHEMA)
    with store.on_probation(store.load(best_uri), DEFAULT_CLASSIFIER) as published:
        ranking[0]["test_accuracy"] = test_accuracy = _compute_accuracies(
            test, {best_uri: published}
        )[best_uri]
        table.replace(ranking)
    run.record("test", best_uri, accuracy=test_accuracy)
    run.record("promote", best_uri, chosen=1)
    return table.read()
