"""Check that streaming results match batch results across micro-batches, restarts and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from breedlens.operators import joins
from breedlens.operators.labels import DEFAULT_CLASS_MAP
from breedlens.operators.scores import PASS_KEY
from breedlens.queries import dataset, evaluation, history, review, scoring
from breedlens.runtime import materialize
from breedlens.sources.folders import watch_folder
from breedlens.sources.inputs import read_table_stream, read_table
from breedlens.streaming import intake, monitoring, predictions, runner
from tests import brute_force
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.made_up import generate_noise_image, png


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Feed tables to a stream in three shuffled chunks, restarting the stream for each.

    The second chunk fails the stream after its first write, and the third triggers compaction.
    """
    original_add_to = runner.MicroBatch.add_to
    monkeypatch.setattr(runner, "COMPACT_AT", 2)

    def write_then_fail(batch, table, rows):
        original_add_to(batch, table, rows)
        raise ConnectionError("cluster lost")

    def feed_stream(start_query, *table_names):
        def run_stream():
            streams = (
                read_table_stream(spark, str(tmp_path / name), name)
                for name in table_names
            )
            start_query(*streams).awaitTermination()

        for chunk_index in range(3):
            for seed, name in enumerate(table_names):
                source_table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                indices = np.random.default_rng(seed).permutation(len(source_table))[
                    chunk_index::3
                ]
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    source_table.take(indices),
                    tmp_path / name / f"{chunk_index}.parquet",
                )
            if chunk_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(runner.MicroBatch, "add_to", write_then_fail)
                    with pytest.raises(StreamingQueryException, match="cluster lost"):
                        run_stream()
            run_stream()

    return feed_stream


def test_intake(deliver, workspace, awkward_dir):
    deliver(
        lambda master_df: intake.start_intake(master_df, workspace, DEFAULT_CLASS_MAP),
        "image_master",
    )
    catalogue_df = intake.catalogue(workspace).read()
    expected_sql = f"""
        WITH {dataset.USABLE_ROWS_SQL}
        SELECT * EXCLUDE added_at, count(*) AS n_rows, min(added_at) AS first_added_at
        FROM usable GROUP BY ALL"""
    assert_matches_sql(catalogue_df, expected_sql, awkward_dir)
    accepted_count = sum(row.n_rows for row in catalogue_df.collect())
    rejected_rows = intake.sheet_quarantine_table(workspace).read().collect()
    assert accepted_count + len(rejected_rows) == len(
        brute_force.table(awkward_dir, "image_master")
    )
    assert {row.reason for row in rejected_rows} == {"no_path", "unmapped_breed"}


def test_scoring(spark, deliver, workspace, awkward_dir):
    model = scoring.read_network(spark, awkward_dir), DEFAULT_CLASS_MAP
    deliver(
        lambda files_df: predictions.start_scoring(files_df, workspace, *model),
        "image_files",
    )
    expected = collect_sorted_rows(scoring.predict_new_images(spark, awkward_dir))
    assert_rows_equal(workspace.predictions.read().drop("scored_at"), expected, 1e-6)
    unreadable_count = scoring.list_new_images(spark, awkward_dir).count() - len(
        expected
    )
    assert (
        predictions.image_quarantine_table(workspace).read().count()
        == unreadable_count
        > 0
    )


def test_prediction_upserts(deliver, workspace, awkward_dir):
    deliver(lambda df: predictions.start_upserting(df, workspace), "stored_predictions")
    expected_sql = f"""
        WITH {review.REVIEW_SQL}
        SELECT * REPLACE (nullif(confidence, 'nan') AS confidence)
        FROM clean_stored_predictions {review.LATEST_ROW_SQL}"""
    assert_matches_sql(workspace.predictions.read(), expected_sql, awkward_dir)


def test_ground_truth_matching(deliver, workspace, awkward_dir):
    table_names = "stored_predictions", "real_breeds"
    deliver(
        lambda *streams: predictions.start_matching(*streams, workspace), *table_names
    )
    expected_sql = f"""
        WITH {review.REVIEW_SQL}
        SELECT image_file_path, scored_at, predicted_label, real_breed, correct FROM matches"""
    assert_matches_sql(
        predictions.truth_matches(workspace).read(), expected_sql, awkward_dir
    )

    history_table = predictions.match_history(workspace)
    paths = [
        pq.read_table(f"{awkward_dir}/{name}.parquet")["image_file_path"]
        for name in table_names
    ]
    assert history_table.read().count() == sum(
        len(column.drop_null()) for column in paths
    )
    plan = get_executed_plan(
        predictions.prefilter_history(
            materialize(history_table.read().limit(1)), history_table
        )
    )
    assert "EqualTo(bucket," in plan and "Exchange hashpartitioning" not in plan


def test_running_metrics(spark, deliver, workspace, awkward_dir, monkeypatch):
    # Simulate the images table exceeding the broadcast threshold between stream restarts.
    broadcast_decisions = iter([True, True])
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda *_: next(broadcast_decisions, False)
    )
    images_df = read_table(spark, awkward_dir, "dataset_splits")
    deliver(
        lambda scores_df: monitoring.start_running_metrics(
            scores_df, images_df, workspace
        ),
        "model_scores",
    )
    metrics_df = monitoring.running_metrics(workspace).read()
    metrics_df = metrics_df.select(*PASS_KEY, "n_pairs", "accuracy", "weighted_f1")
    expected_sql = f"SELECT {', '.join(metrics_df.columns)} FROM ({evaluation.WEIGHTED_METRICS_SQL})"
    assert_matches_sql(metrics_df, expected_sql, awkward_dir)


def test_hourly_scores(deliver, workspace, awkward_dir):
    start_query = monitoring.start_hourly_scores
    deliver(
        lambda scores_df: start_query(scores_df, workspace, DEFAULT_CLASS_MAP),
        "model_scores",
    )
    hourly_df = monitoring.hourly_scores(workspace).read().drop("batch")
    expected_sql = f"""
        WITH {evaluation.DECODED_SQL}
        SELECT date_trunc('hour', scored_at) AS hour_start, model,
               coalesce(breed, 'damaged') AS predicted_label, count(*) AS n_scores,
               avg(confidence::DOUBLE) AS mean_confidence
        FROM decoded LEFT JOIN class_map ON label = predicted GROUP BY ALL"""
    assert_matches_sql(hourly_df, expected_sql, awkward_dir)


def test_early_stopping(deliver, workspace, awkward_dir):
    deliver(
        lambda log_df: monitoring.start_early_stopping(log_df, workspace), "run_metrics"
    )
    decisions_df = monitoring.stop_decisions(workspace).read().drop("batch")
    assert_matches_sql(decisions_df, history.EARLY_STOP_SQL, awkward_dir)

    loss_table = monitoring.val_losses(workspace)
    curves_df = monitoring.get_affected_loss_curves(
        loss_table.read().orderBy("run_id").limit(1), loss_table
    )
    assert "EqualTo(bucket," in get_executed_plan(curves_df)


def test_folder_stream_scores_only_new_files(spark, workspace, tiny_dir, tmp_path):
    def add_and_score(*file_names):
        for name in file_names:
            (tmp_path / "new_images" / name).write_bytes(png(generate_noise_image(1)))
        files_df = watch_folder(spark, str(tmp_path), "new_images")
        predictions.start_scoring(
            files_df, workspace, network, DEFAULT_CLASS_MAP
        ).awaitTermination()
        return collect_sorted_rows(workspace.predictions.read())

    network = scoring.read_network(spark, tiny_dir)
    (tmp_path / "new_images/nested").mkdir(parents=True)
    first_result = add_and_score("a 50% é.png", "notes.txt", "nested/c.png")
    second_result = add_and_score("b.jpg")
    assert [row[0] for row in second_result] == [
        "new_images/a 50% é.png",
        "new_images/b.jpg",
    ]
    assert second_result[:1] == first_result
