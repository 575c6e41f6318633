"""Tests for the model life cycle: training with reporting, promotion and scoring a folder."""

from dataclasses import replace
from itertools import groupby

import numpy as np
import pytest

from breedlens.models.store import DEFAULT_CLASSIFIER, ModelStore, run_uri
from breedlens.operators.labels import DEFAULT_CLASS_MAP
from breedlens.plans import promotion
from breedlens.plans.comparison import score_and_compare_folder
from breedlens.plans.reported_training import train_and_report
from breedlens.queries.paths import CLEAN_TABLES_SQL
from breedlens.queries.scoring import read_network
from breedlens.schemas import BREEDS, PATH
from breedlens.sources.folders import write_tree
from breedlens.sources.inputs import read_table, read_tables
from tests import brute_force
from tests.comparing import (
    assert_rows_equal,
    get_logged_metrics,
    collect_sorted_rows,
    run_sql,
)


def get_readable_samples(data_dir, split):
    rows = brute_force.table(data_dir, "dataset_splits")
    readable_images = brute_force.pictures(data_dir)
    split_samples = {(row[PATH], row["label"]) for row in rows if row["split"] == split}
    return sorted(sample for sample in split_samples if sample[0] in readable_images)


def get_trainable_samples(data_dir, split):
    return [
        (path, label)
        for path, label in get_readable_samples(data_dir, split)
        if 0 <= label < len(BREEDS)
    ]


def compute_expected_probabilities(data_dir, layers, path):
    return brute_force.forward(
        layers, brute_force.preprocess(brute_force.pictures(data_dir)[path][1])
    )


def assert_metrics_match_scores(rows, data_dir):
    """Check reported metrics against the scores and return the epoch count and restored epoch."""
    rows, losses = sorted(rows, key=lambda row: (row.split, row.epoch)), {
        "val": {},
        "test": {},
    }
    for (split, epoch), epoch_rows in groupby(rows, lambda row: (row.split, row.epoch)):
        epoch_rows = list(epoch_rows)
        assert sorted(
            (row[PATH], row.label) for row in epoch_rows
        ) == get_trainable_samples(data_dir, split)
        loss = -np.log(
            np.clip([row.probs[row.label] for row in epoch_rows], 1e-7, 1)
        ).mean()
        expected_metrics = brute_force.quality(
            [(row.label, np.argmax(row.probs)) for row in epoch_rows]
        )
        for row in epoch_rows:
            assert row[5:8] == pytest.approx((loss, *expected_metrics[::3]), abs=1e-5)
            assert sum(row.probs) == pytest.approx(1, abs=1e-6)
        losses[split][epoch] = epoch_rows[0].loss
    best_epoch = min(losses["val"], key=losses["val"].get)
    assert list(losses["val"]) == list(range(1, len(losses["val"]) + 1))
    assert list(losses["test"]) == [best_epoch]
    assert all(row.restored == (row.epoch == best_epoch) for row in rows)
    return len(losses["val"]), best_epoch


def test_folder_scoring_joins_every_file_to_ground_truth(
    spark, run, awkward_dir, tmp_path
):
    files_df, truth_df = read_tables(spark, awkward_dir, "image_files", "real_breeds")
    root = str(tmp_path / "pictures")
    network = read_network(spark, awkward_dir)
    with pytest.raises(FileNotFoundError):
        score_and_compare_folder(run, root, network, DEFAULT_CLASS_MAP, truth_df)
    assert not run.workspace.predictions.exists()
    write_tree(files_df, root)

    truth_rows = collect_sorted_rows(
        run_sql(f"WITH {CLEAN_TABLES_SQL} FROM clean_real_breeds", awkward_dir)
    )
    paths = (row["file_path"] for row in brute_force.table(awkward_dir, "image_files"))
    layers = brute_force.read_layers(awkward_dir)
    expected = []
    for path in filter(brute_force.is_new_picture, paths):
        matched_breeds = {
            breed
            for truth_path, breed in truth_rows
            if truth_path == path and breed in BREEDS
        }
        true_breed = matched_breeds.pop() if len(matched_breeds) == 1 else None
        if path in brute_force.pictures(awkward_dir):
            probs = compute_expected_probabilities(awkward_dir, layers, path)
            predicted_breed = BREEDS[probs.argmax()]
            expected.append(
                (
                    path,
                    True,
                    predicted_breed,
                    probs.max(),
                    true_breed,
                    true_breed and predicted_breed == true_breed,
                )
            )
        else:
            expected.append((path, False, None, None, true_breed, None))

    assert_rows_equal(
        score_and_compare_folder(run, root, network, DEFAULT_CLASS_MAP, truth_df),
        expected,
        2e-5,
    )
    n_listed = len(expected)
    n_scored = sum(row[1] for row in expected)
    assert run.workspace.predictions.read().count() == n_scored < n_listed
    expected_metrics = dict(
        files_listed=n_listed, files_scored=n_scored, files_rejected=n_listed - n_scored
    )
    assert get_logged_metrics(run, "predict") == expected_metrics
