from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from breedlens.models import store
from breedlens.models.network import Layer, Network
from breedlens.schemas import LAYERS_SCHEMA
from breedlens.sources.inputs import read_table

RANDOM_IMAGES = np.random.default_rng(0).random((3, 5, 9, 9))
LABELS = np.array([0, 1, 2, 1, 0])
ROW_WEIGHTS = np.array([1, 2, 0.5, 1, 3])


def build_network_with_all_layer_types():
    rng = np.random.default_rng(1)

    def make_random_layer(kind, n_in, n_out, **kwargs):
        weights = rng.normal(size=(n_in, n_out)) / 3
        bias = rng.normal(size=n_out)
        return Layer(kind, weights=weights, bias=bias, **kwargs)

    return Network(
        (
            make_random_layer("conv", 27, 4, side=3, activation="relu"),
            Layer("max_pool", 2),
            make_random_layer("conv", 36, 2, side=3, activation="relu"),
            Layer("avg_pool", 2),
            Layer("flatten"),
            Layer("scale", weights=rng.random(8), bias=rng.random(8)),
            make_random_layer("dense", 8, 6, activation="relu", dropout=0.4),
            make_random_layer("dense", 6, 3, activation="softmax"),
        )
    )


@pytest.mark.parametrize("frozen", [0, 2, 6])
@pytest.mark.parametrize("pictures", [RANDOM_IMAGES, np.ones_like(RANDOM_IMAGES)])
def test_gradients_match_finite_differences_including_max_pool_ties(pictures, frozen):
    network = replace(build_network_with_all_layer_types(), frozen=frozen)
    parameters = network.parameters()

    def evaluate_at(params):
        dropout_seeds = 1_000 * np.arange(len(LABELS))
        return network.with_parameters(params).loss_and_gradient(
            pictures, LABELS, ROW_WEIGHTS, dropout_seeds
        )

    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (evaluate_at(parameters + s)[0] - evaluate_at(parameters - s)[0]) / 2e-6
        for s in steps
    ]
    np.testing.assert_allclose(
        evaluate_at(parameters)[1], numerical_gradient, atol=1e-6
    )


def test_micro_batching_matches_full_batch_results(monkeypatch):
    def compute_results():
        loss, gradient = network.loss_and_gradient(RANDOM_IMAGES, LABELS, ROW_WEIGHTS)
        return [loss, *gradient, *network.forward(RANDOM_IMAGES).ravel()]

    network = build_network_with_all_layer_types()
    full_batch_results = compute_results()
    monkeypatch.setattr("breedlens.models.network._PATCH_VALUES", 2 * 27 * 81)
    assert compute_results() == pytest.approx(full_batch_results)


def test_network_load_and_save_round_trips_layer_rows(spark, tiny_dir, workspace):
    layers_df = read_table(spark, tiny_dir, "model_layers")
    uri = store.DEFAULT_CLASSIFIER
    store.ModelStore(workspace).save(store.load_network(layers_df, uri), uri)
    saved_df = workspace.table(f"models/{uri}").read()
    expected_df = layers_df.filter(F.col("model_uri") == uri)
    assert (
        saved_df.orderBy("layer_no").collect()
        == expected_df.orderBy("layer_no").collect()
    )


def test_null_layer_dimensions_are_inferred_from_weights(spark, tiny_dir):
    layers_df = read_table(spark, tiny_dir, "model_layers")
    null_dims_df = layers_df.withColumns(
        {
            "n_in": F.lit(None),
            "n_out": F.lit(None),
            "side": F.expr("if(kind = 'conv', null, side)"),
        }
    ).to(layers_df.schema)
    image = np.random.default_rng(0).random((3, 1, 224, 224))
    expected = store.load_network(layers_df).forward(image)
    np.testing.assert_array_equal(
        store.load_network(null_dims_df).forward(image), expected
    )


@pytest.mark.parametrize(
    ("column", "damage"),
    [
        ("model_uri", "'other'"),
        ("model_uri", "if(layer_no = 3, 'other', model_uri)"),
        ("model_uri", "if(layer_no = 9, 'other', model_uri)"),
        ("kind", "if(layer_no = 3, 'attention', kind)"),
        ("side", "if(layer_no = 3, null, side)"),
        ("side", "if(layer_no = 6, 2, side)"),
        ("weights", "slice(weights, 2, 100000)"),
        ("bias", "transform(bias, value -> float('nan'))"),
    ],
)
def test_load_network_rejects_missing_and_invalid_models(
    spark, tiny_dir, column, damage
):
    layers_df = read_table(spark, tiny_dir, "model_layers").withColumn(
        column, F.expr(damage)
    )
    with pytest.raises(store.ModelError):
        store.load_network(layers_df)


def test_corrupted_model_file_raises_model_error(workspace):
    table = workspace.table(f"models/{store.DEFAULT_CLASSIFIER}", LAYERS_SCHEMA)
    table.create()
    # Simulate a corrupted Parquet file.
    Path(*table.folders(), "part-00000.parquet").write_bytes(b"cut off")
    with pytest.raises(store.ModelError, match="can't be read"):
        store.ModelStore(workspace).load()


def test_store_resolves_models_by_run_id_and_prefers_saved_models(
    spark, tiny_dir, workspace
):
    layers_df = read_table(spark, tiny_dir, "model_layers")
    model_store = store.ModelStore(workspace, layers_df)
    _, run_id = next(store.iter_run_models(layers_df))
    run_model = model_store.load(store.classifier_uri(run_id))
    assert (
        model_store.load(store.classifier_uri()).parameters() != run_model.parameters()
    ).any()
    model_store.save(run_model, store.DEFAULT_CLASSIFIER)
    np.testing.assert_array_equal(
        model_store.load().parameters(), run_model.parameters()
    )
    with pytest.raises(store.ModelError, match="runs/5/"):
        model_store.load(store.classifier_uri(5))


def test_oversized_network_is_not_broadcast(spark):
    weights = np.broadcast_to(np.float32(0), (20_000, 20_000))
    with pytest.raises(store.ModelError, match="too large"):
        store.share(spark, Network((Layer("dense", weights=weights, bias=weights[0]),)))
