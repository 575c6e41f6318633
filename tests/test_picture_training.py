"""Image training tests: held-out accuracy and consistency of logs and saved models with results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from breedlens.models.store import ModelStore, run_uri
from breedlens.operators.labels import DEFAULT_CLASS_MAP
from breedlens.plans import end_to_end
from breedlens.queries.paths import CLEAN_TABLES_SQL
from breedlens.queries.scoring import read_network
from breedlens.schemas import BREEDS, PATH
from breedlens.sources.inputs import read_table, read_tables
from tests import brute_force
from tests.comparing import collect_sorted_rows, run_sql


def get_label_prediction_pairs(rows, split):
    return [(row.label, row.predicted) for row in rows if row.split == split]


def load_saved_layers(run, name="classifier"):
    table = run.workspace.table(f"models/{run_uri(run.run_id, name)}")
    return [row.asDict() for row in table.read().orderBy("layer_no").collect()]


def assert_saved_model_matches_predictions(rows, layers, data_dir):
    png_rows = [
        row for row in rows if brute_force.pictures(data_dir)[row[PATH]][0] == "png"
    ]
    assert png_rows
    for row in png_rows:
        image = brute_force.preprocess(brute_force.pictures(data_dir)[row[PATH]][1])
        probs = brute_force.forward(layers, image)
        assert [probs[row.predicted], probs.max()] == pytest.approx(
            [row.confidence] * 2, abs=1e-4
        )


def test_pipeline_resumes_from_failed_stage(spark, workspace, small_dir, monkeypatch):
    def run_pipeline():
        master_df, files_df = read_tables(
            spark, small_dir, "image_master", "image_files"
        )
        with workspace.run(9) as run:
            pretrained = read_network(spark, small_dir)
            return end_to_end.run_all_stages(
                run, master_df, files_df, DEFAULT_CLASS_MAP, pretrained
            )

    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(end_to_end, "predict_folder", raise_connection_error)
        run_pipeline()
    predictions = run_pipeline().collect()

    events_df = (
        workspace.run(9).log().filter("metric IN ('started', 'finished', 'failed')")
    )
    assert [
        f"{row.stage} {row.metric}" for row in events_df.orderBy("logged_at").collect()
    ] == [
        *("setup started", "setup finished", "training started", "training finished"),
        *(
            "prediction started",
            "prediction failed",
            "prediction started",
            "prediction finished",
        ),
    ]
    new_paths = filter(brute_force.is_new_picture, brute_force.pictures(small_dir))
    assert sorted(row[PATH] for row in predictions) == sorted(new_paths)
    true_labels = dict(
        collect_sorted_rows(
            run_sql(f"WITH {CLEAN_TABLES_SQL} FROM clean_real_breeds", small_dir)
        )
    )
    labeled_rows = [row for row in predictions if true_labels.get(row[PATH]) in BREEDS]
    assert (
        np.mean([row.predicted_label == true_labels[row[PATH]] for row in labeled_rows])
        >= 0.8
    )
