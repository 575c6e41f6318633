"""Test models trained on feature vectors against exact optima and held-out accuracy."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from breedlens.models.forest import Forest
from breedlens.models.store import DEFAULT_HEAD, ModelError, ModelStore, run_uri
from breedlens.operators.inference import with_probabilities
from breedlens.plans import feature_training, fine_tuning
from breedlens.queries.scoring import read_network
from breedlens.sources.inputs import read_table
from tests import brute_force
from tests.comparing import assert_rows_equal, get_logged_metrics


def read_samples(spark, data_dir):
    return read_table(spark, data_dir, "image_features")


def read_holdout_samples(spark, data_dir):
    ids = brute_force.read_valid_samples(data_dir, "val", "test")[0]
    samples = read_samples(spark, data_dir)
    return samples.filter(samples.sample_id.isin(ids)).select("sample_id", "features")


def accuracy(predictions):
    return np.mean([row.label == row.predicted for row in predictions.collect()])


def compute_sample_weights(labels):
    class_weights = brute_force.balanced_weights(labels.tolist())
    return np.array([class_weights[label] for label in labels]) / len(labels)


def fit_reference_softmax(data_dir):
    """Fit softmax regression with Newton's method; return held-out probabilities and the minimum loss."""
    _, vectors, labels = brute_force.read_valid_samples(data_dir, "train")
    classes = np.unique(labels)
    weights = compute_sample_weights(labels)
    x = np.c_[vectors, np.ones(len(labels))]
    one_hot = labels[:, None] == classes
    penalty = np.outer(np.ones(len(classes)), [0.01] * 64 + [0])
    coefs = np.zeros_like(penalty)
    for _ in range(40):
        p = brute_force.softmax(x @ coefs.T)
        gradient = (weights * (p - one_hot).T) @ x + penalty * coefs
        logit_hessian = (
            weights[:, None, None]
            * p[:, :, None]
            * (np.eye(len(classes)) - p[:, None, :])
        )
        hessian = np.einsum(
            "nab,ni,nj->aibj", logit_hessian, x, x, optimize=True
        ).reshape(coefs.size, -1)
        step = np.linalg.solve(
            hessian + np.diag(penalty.ravel() + 1e-10), gradient.ravel()
        )
        coefs -= 0.5 * step.reshape(coefs.shape)

    ids, vectors, _ = brute_force.read_valid_samples(data_dir, "val", "test")
    probs = np.zeros((len(ids), 4))
    probs[:, classes] = brute_force.softmax(vectors @ coefs[:, :-1].T + coefs[:, -1])
    loss = -weights @ np.log(p[one_hot]) + (penalty * coefs**2).sum() / 2
    return list(zip(ids, probs.tolist())), loss


def compute_fine_tuning_losses(data_dir):
    """Return reference (epoch, train loss, validation loss) rows for ten Adam steps on the saved head."""
    layers = brute_force.read_layers(data_dir, DEFAULT_HEAD)
    params = [
        np.reshape(layer[name], (-1, layer["n_out"]))
        for layer in layers
        for name in ("weights", "bias")
    ]
    _, x, labels = brute_force.read_valid_samples(data_dir, "train")
    _, val_x, val_labels = brute_force.read_valid_samples(data_dir, "val")
    weights = compute_sample_weights(labels)
    one_hot = np.eye(4, dtype=bool)
    m, v, losses = [0] * 4, [0] * 4, []
    for t in range(1, 12):
        w1, b1, w2, b2 = params
        hidden = np.maximum(x @ w1 + b1, 0)
        p = brute_force.softmax(hidden @ w2 + b2)
        val_p = brute_force.softmax(np.maximum(val_x @ w1 + b1, 0) @ w2 + b2)
        val_loss = -np.log(val_p[one_hot[val_labels]]).mean()
        losses.append((t - 1, -weights @ np.log(p[one_hot[labels]]), val_loss))
        output_grad = weights[:, None] * (p - one_hot[labels])
        hidden_grad = output_grad @ w2.T * (hidden > 0)
        for i, g in enumerate(
            [
                x.T @ hidden_grad,
                hidden_grad.sum(0),
                hidden.T @ output_grad,
                output_grad.sum(0),
            ]
        ):
            m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
            params[i] -= (
                1e-5
                * (1 - 0.999**t) ** 0.5
                / (1 - 0.9**t)
                * m[i]
                / (v[i] ** 0.5 + 1e-7)
            )
    return losses


def test_forest_assigns_zero_probability_to_unseen_labels_and_quarantines_invalid_rows(
    spark, run, awkward_dir
):
    samples = read_samples(spark, awkward_dir).filter("label <> 3 OR split <> 'train'")
    predictions = feature_training.train_forest(run, samples, Forest(trees=5))
    unseen_probs_df = predictions.selectExpr(
        "size(probs)", "probs[1]", "probs[3]"
    ).distinct()
    assert_rows_equal(unseen_probs_df, [(4, 0, 0)])
    reason_counts_df = run.quarantined("samples").groupBy("reason").count()
    n_unknown = samples.filter("label = 9").count()
    assert_rows_equal(
        reason_counts_df, [("damaged_vector", 7), ("unknown_label", n_unknown)]
    )


def test_trees_grow_to_single_row_leaves_unless_training_set_is_bounded(
    spark, tmp_path
):
    def fit_and_read_nodes(forest, name):
        forest.fit(noise_df, ["id"]).save(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name / "data")).select("nodeData.*")

    noise_df = spark.range(9_000).selectExpr(
        "id",
        "pmod(hash(id), 4) AS label",
        "transform(sequence(1, 6), n -> float(hash(id, n))) AS features",
    )
    assert (
        not fit_and_read_nodes(Forest(trees=1), "full")
        .filter("leftChild = -1 AND rawCount = 1")
        .isEmpty()
    )
    bounded_nodes_df = fit_and_read_nodes(
        Forest(trees=1, max_depth=2, max_train_rows=500), "bounded"
    )
    bootstrap_size = bounded_nodes_df.filter("id = 0").first().rawCount
    assert bootstrap_size == pytest.approx(500, abs=4 * 500**0.5)


def generate_noisy_quadrants(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "transform(sequence(1, 5), n -> float(hash(id, n))) AS features",
        "int(hash(id, 1) > 0) + 2 * int(hash(id, 2) > 0 OR id % 7 = 0) AS label",
    )


def test_forest_is_trained_and_applied_without_a_model_on_the_driver(
    spark, run, tiny_dir, monkeypatch
):
    def fail_on_init(*_):
        pytest.fail("the whole forest was built in one process")

    monkeypatch.setattr(RandomForestClassificationModel, "__init__", fail_on_init)
    predictions = feature_training.train_forest(
        run, read_samples(spark, tiny_dir), Forest(trees=3)
    )
    assert predictions.count() == read_holdout_samples(spark, tiny_dir).count()


def test_forest_learns_from_every_row_of_a_large_training_set(spark, tmp_path):
    Forest(trees=1, max_depth=1).fit(
        generate_noisy_quadrants(spark, 300_000), ["id"]
    ).save(str(tmp_path))
    root = (
        spark.read.parquet(str(tmp_path / "data"))
        .filter("nodeData.id = 0")
        .first()
        .nodeData
    )
    assert root.rawCount == pytest.approx(300_000, abs=4 * 300_000**0.5)
    assert root.split.featureIndex == 0


@pytest.mark.parametrize("data_dir", ["tiny", "small", "awkward"], indirect=True)
def test_softmax_converges_to_exact_minimum(spark, run, data_dir):
    expected, loss = fit_reference_softmax(data_dir)
    predictions = feature_training.train_softmax(run, read_samples(spark, data_dir))
    assert_rows_equal(predictions.select("sample_id", "probs"), expected, 1e-4)
    assert get_logged_metrics(run, "train", "linear_softmax")["loss"] == pytest.approx(
        loss, rel=1e-6
    )
    saved_model = ModelStore(run.workspace).load(run_uri(run.run_id, "linear_softmax"))
    assert_rows_equal(
        with_probabilities(read_holdout_samples(spark, data_dir), saved_model),
        expected,
        1e-4,
    )


@pytest.mark.parametrize("label", [0, 2])
def test_single_training_label_gets_probability_one(spark, run, awkward_dir, label):
    samples = read_samples(spark, awkward_dir).filter(
        f"label = {label} OR split <> 'train'"
    )
    expected = [([float(label == class_index) for class_index in range(4)],)]
    assert_rows_equal(
        feature_training.train_softmax(run, samples).select("probs").distinct(),
        expected,
    )
    forest_predictions = feature_training.train_forest(run, samples, Forest(trees=2))
    assert_rows_equal(forest_predictions.select("probs").distinct(), expected)


def test_fine_tuning_resumes_without_repeating_an_epoch(
    spark, workspace, tiny_dir, monkeypatch
):
    inputs = read_samples(spark, tiny_dir), read_network(spark, tiny_dir, DEFAULT_HEAD)
    original_measure, calls = fine_tuning._measure, []

    def fail_on_fifth_call(*args):
        calls.append(1)
        if len(calls) == 5:
            raise ConnectionError("cluster lost")
        return original_measure(*args)

    monkeypatch.setattr(fine_tuning, "_measure", fail_on_fifth_call)
    with pytest.raises(ConnectionError), workspace.run(1) as run:
        fine_tuning.fine_tune_head(run, *inputs)
    with workspace.run(1) as run:
        losses = fine_tuning.fine_tune_head(run, *inputs)
    assert len(calls) == 11 + 1
    assert_rows_equal(losses, compute_fine_tuning_losses(tiny_dir), 1e-10)
    assert ModelStore(workspace).load(run_uri(1, "feature_head")).n_classes == 4


def test_fine_tuning_without_val_rows_has_no_val_loss(spark, run, tiny_dir):
    samples = read_samples(spark, tiny_dir).filter("split = 'train'")
    head = read_network(spark, tiny_dir, DEFAULT_HEAD)
    losses = fine_tuning.fine_tune_head(run, samples, head, epochs=1)
    assert_rows_equal(losses.select("epoch", "val_loss"), [(0, None), (1, None)])
