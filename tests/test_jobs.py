"""Tests for batch job outputs: tables, exports, quarantined rows and log entries."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from breedlens import schemas
from breedlens.models import store
from breedlens.operators import inference
from breedlens.operators.inference import classify
from breedlens.operators.labels import DEFAULT_CLASS_MAP
from breedlens.plans import prediction
from breedlens.plans.comparison import compare_with_truth
from breedlens.plans.setup import set_up_dataset
from breedlens.queries import dataset
from breedlens.queries.scoring import read_network
from breedlens.runtime import default_settings
from breedlens.schemas import PATH
from breedlens.sources.delimited import (
    PREDICTIONS_CSV_SCHEMA,
    SPLITS_CSV_SCHEMA,
    CsvExport,
)
from breedlens.sources.inputs import read_table
from tests import brute_force
from tests.comparing import (
    assert_rows_equal,
    get_executed_plan,
    get_logged_metrics,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_timestamp, make_file_row, generate_noise_image, png

LABEL_SHEET_ROWS = [
    ("a.jpg", "Pug"),
    ("/srv/work/./a.jpg", "Pug"),
    ("b.jpg", "Pug"),
    (".\\b.jpg", "Dalmatian"),
    ("c.jpg", "Dalmatian"),
    ("c.jpg", "pug"),
    ("", "Pug"),
    (None, None),
]


@pytest.fixture
def sheet(spark):
    return spark.createDataFrame(
        LABEL_SHEET_ROWS, "Image_File_Path string, Breed string"
    )


@pytest.fixture(scope="module")
def network(spark, tiny_dir):
    return read_network(spark, tiny_dir)


def create_files_df(spark, hours=0, **contents):
    rows = [
        make_file_row(f"new_images/{name}.png", content, hours)
        for name, content in contents.items()
    ]
    return spark.createDataFrame(rows, schemas.FILES_SCHEMA)


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_setup_deduplicates_non_conflicting_images_with_exact_split_sizes(
    spark, data_dir
):
    non_conflicting_sql = f"""
        WITH {dataset.USABLE_ROWS_SQL}
        SELECT {PATH}, min(breed), min(label) FROM usable
        GROUP BY 1 HAVING min(breed) = max(breed)"""
    expected = collect_sorted_rows(run_sql(non_conflicting_sql, data_dir))
    rows = collect_sorted_rows(dataset.setup_dataset(spark, data_dir))
    assert [row[:3] for row in rows] == expected
    expected_sizes = brute_force.split_sizes(Counter(label for *_, label in expected))
    assert Counter(row[2:] for row in rows) == expected_sizes


def test_setup_writes_outputs_quarantine_and_metrics_and_is_idempotent(
    spark, run, sheet
):
    workspace = run.workspace
    images = collect_sorted_rows(set_up_dataset(run, sheet, DEFAULT_CLASS_MAP))
    assert [row[:3] for row in images] == [
        ("a.jpg", "Pug", 2),
        ("c.jpg", "Dalmatian", 0),
    ]
    reasons = dict.fromkeys([2, 3], "conflicting_breeds") | dict.fromkeys(
        [6, 7], "no_path"
    )
    reasons[5] = "unmapped_breed"
    assert_rows_equal(
        run.quarantined("sheet"),
        [(*LABEL_SHEET_ROWS[index], reason) for index, reason in reasons.items()],
    )
    assert get_logged_metrics(run, "setup") == {
        "rows_read": 8,
        "rows_rejected": 5,
        "rows_written": 2,
    }
    assert workspace.predictions.exists() and workspace.predictions.read().isEmpty()

    existing_predictions = [("x", "Pug", 0.5, make_timestamp(0))]
    workspace.predictions.replace(
        spark.createDataFrame(existing_predictions, schemas.PREDICTIONS_SCHEMA)
    )
    assert_rows_equal(
        set_up_dataset(run, sheet.repartition(3), DEFAULT_CLASS_MAP), images
    )
    assert_rows_equal(
        CsvExport(workspace, "dataset_splits", SPLITS_CSV_SCHEMA).read(), images
    )
    assert_rows_equal(workspace.predictions.read(), existing_predictions)


def test_setup_scans_sheet_once_and_limits_spark_job_count(spark, run, sheet):
    sc = spark.sparkContext
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sc.setJobGroup("setup", "")
    set_up_dataset(run, sheet.mapInArrow(count_rows, sheet.schema), DEFAULT_CLASS_MAP)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows_read.value == len(LABEL_SHEET_ROWS)
    assert len(sc.statusTracker().getJobIdsForGroup("setup")) <= 10


def test_setup_writes_nothing_when_validation_fails(workspace, sheet, tmp_path):
    with pytest.raises(
        schemas.MissingColumnError, match="breed"
    ), workspace.run() as run:
        set_up_dataset(run, sheet.drop("Breed"), DEFAULT_CLASS_MAP)
    with pytest.raises(schemas.DataCheckError, match="'pug'"), workspace.run() as run:
        set_up_dataset(run, sheet, DEFAULT_CLASS_MAP, strict=True)
    assert not any(tmp_path.iterdir())


def test_prediction_overwrites_table_and_csv_only_on_success(spark, run, network):
    prediction.predict_folder(
        run,
        create_files_df(spark, old=png(generate_noise_image(0))),
        network,
        DEFAULT_CLASS_MAP,
    )
    files_df = create_files_df(
        spark, a=png(generate_noise_image(1)), b=b"text", c=png(generate_noise_image(2))
    )
    rows = collect_sorted_rows(
        prediction.predict_folder(run, files_df, network, DEFAULT_CLASS_MAP)
    )
    assert [row[0] for row in rows] == ["new_images/a.png", "new_images/c.png"]
    assert_rows_equal(
        run.quarantined("new_pictures"), [("new_images/b.png", "unreadable")]
    )
    assert get_logged_metrics(run, "predict") == {
        "files_listed": 3,
        "files_scored": 2,
        "files_rejected": 1,
    }

    failing_df = files_df.withColumn(
        "content", F.raise_error("storage lost").cast("binary")
    )
    with pytest.raises(Exception, match="storage lost"):
        prediction.predict_folder(run, failing_df, network, DEFAULT_CLASS_MAP)
    with pytest.raises(schemas.InputError, match="folder"):
        prediction.predict_folder(run, files_df, network, DEFAULT_CLASS_MAP, folder="")
    assert_rows_equal(run.workspace.predictions.read(), rows)
    export_df = CsvExport(run.workspace, "predictions", PREDICTIONS_CSV_SCHEMA).read()
    assert_rows_equal(export_df, [row[:3] for row in rows])
    header = spark.read.text(export_df.inputFiles()[0]).first().value
    assert header == "Image_File_Path,Predicted_Label,Confidence"


def test_merge_scores_only_new_or_modified_files_and_is_idempotent(spark, run, network):
    scored_at = {"kept": 5, "kept_broken": 6, "stale": 4, "stale_broken": 4, "gone": 9}
    existing_predictions = [
        (f"new_images\\{name}.png", "old", 0.5, make_timestamp(scored_at[name]))
        for name in scored_at
    ]
    run.workspace.predictions.replace(
        spark.createDataFrame(existing_predictions, schemas.PREDICTIONS_SCHEMA)
    )
    png_bytes = png(generate_noise_image(1))
    files_df = create_files_df(
        spark, 5, kept=png_bytes, kept_broken=b"", stale=png_bytes, stale_broken=b""
    )
    files_df = files_df.union(create_files_df(spark, 1e6, from_the_future=png_bytes))

    merged_df = prediction.merge_predictions(run, files_df, network, DEFAULT_CLASS_MAP)
    assert_rows_equal(
        merged_df.select(PATH, "outcome", F.col("predicted_label") == "old"),
        [
            ("new_images/kept.png", "kept", True),
            ("new_images/kept_broken.png", "kept", True),
            ("new_images/stale.png", "updated", False),
            ("new_images/from_the_future.png", "inserted", False),
        ],
    )
    expected_metrics = {
        "kept": 2,
        "updated": 1,
        "inserted": 1,
        "deleted": 2,
        "files_rejected": 1,
    }
    assert get_logged_metrics(run, "merge") == expected_metrics

    rerun_df = prediction.merge_predictions(run, files_df, network, DEFAULT_CLASS_MAP)
    assert_rows_equal(
        rerun_df, [(*row[:-1], "kept") for row in collect_sorted_rows(merged_df)]
    )


def test_merge_skips_reading_unchanged_and_previously_rejected_files(
    spark, run, network, tmp_path, monkeypatch
):
    def append_and_merge(hours, **contents):
        create_files_df(spark, hours, **contents).write.mode("append").parquet(
            str(tmp_path / "files")
        )
        files_df = spark.read.parquet(str(tmp_path / "files"))
        prediction.merge_predictions(run, files_df, network, DEFAULT_CLASS_MAP)

    def classify_spy(images_df, *args):
        classify_calls.append(
            (collect_sorted_rows(images_df.select(PATH)), get_executed_plan(images_df))
        )
        return classify(images_df, *args)

    classify_calls = []
    monkeypatch.setattr(prediction, "classify", classify_spy)
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        append_and_merge(0, old=png(generate_noise_image(0)), broken=b"text")
        append_and_merge(5, new=png(generate_noise_image(1)))
    paths, plan = classify_calls[1]
    assert (
        paths == [("new_images/new.png",)] and "GreaterThanOrEqual(modified_at" in plan
    )
    assert_rows_equal(
        run.quarantined("new_pictures"), [("new_images/broken.png", "unreadable")]
    )


def test_model_broadcasts_are_destroyed_between_passes(
    spark, run, network, monkeypatch
):
    def share_spy(session, model):
        assert not any(broadcast._jbroadcast.isValid() for broadcast in broadcasts)
        broadcasts.append(store.share(session, model))
        return broadcasts[-1]

    broadcasts = []
    model_store = store.ModelStore(run.workspace)
    monkeypatch.setattr(inference, "share", share_spy)
    monkeypatch.setattr(prediction, "MODELS_PER_PASS", 1)
    model_refs = [(store.run_uri(run_id), run_id) for run_id in (1, 2)]
    for uri, run_id in model_refs:
        model_store.save(network, uri, run_id)
    files_df = create_files_df(spark, a=png(generate_noise_image(1)))
    predictions_df = prediction.predict_with_models(
        run, files_df, model_store, model_refs, DEFAULT_CLASS_MAP
    )
    assert_rows_equal(predictions_df.select("model_uri", "run_id"), model_refs)
    assert len(broadcasts) == 2


def test_comparison_reports_each_fault_type_and_raises_in_strict_mode(spark, run):
    def create_input_df(table_name, rows):
        return spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[table_name])

    paths_by_list = {1: "bac", 2: "aa", 3: "adef"}
    review_rows = [
        (list_id, *entry)
        for list_id, paths in paths_by_list.items()
        for entry in enumerate(paths, 1)
    ]
    inputs = (
        create_input_df("review_lists", review_rows),
        create_input_df(
            "stored_predictions",
            [(path, "Pug", 1.0, make_timestamp(0)) for path in "abcef"],
        ),
        create_input_df("real_breeds", [(path, None) for path in "abcdeef"]),
        create_input_df("image_files", [make_file_row(path, b"") for path in "abcde"]),
    )
    with pytest.raises(
        schemas.DataCheckError, match="list 2 is incomplete: 'a' is repeated"
    ):
        compare_with_truth(run, *inputs, strict=True)
    assert not run.workspace.table("comparison").exists()
    with pytest.raises(schemas.MissingColumnError, match="breed"):
        compare_with_truth(run, *inputs[:2], inputs[2].drop("breed"), inputs[3])

    comparison_rows = compare_with_truth(run, *inputs).collect()
    assert [row[PATH] for row in comparison_rows] == ["b", "a", "c"]
    assert {row.title for row in comparison_rows} == {"Predicted: Pug\nReal: "}
    assert collect_sorted_rows(run.table("list_faults").read()) == [
        (2, "a", False, True, False),
        (3, "d", True, False, False),
        (3, "e", False, True, False),
        (3, "f", False, False, True),
    ]
