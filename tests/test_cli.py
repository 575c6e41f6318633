"""End-to-end tests of CLI workflows, using synthetic coloured-noise images."""

import shutil
from functools import partial

import numpy as np
import pytest

from breedlens import cli
from breedlens.queries.history import BEST_RUNS_SQL
from breedlens.queries.review import COMPARE_PREDICTIONS_SQL
from breedlens.schemas import BREEDS
from breedlens.sources.delimited import export_predictions
from breedlens.sources.inputs import read_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import generate_noise_image, png

COLOURS = [(220, 220, 220), (220, 160, 40), (150, 120, 110), (20, 10, 10)]


@pytest.fixture
def command(workspace, tiny_dir):
    def run_command(name, *options, data=tiny_dir):
        cli.main(
            [
                name,
                "--data",
                str(data),
                "--workspace",
                workspace.root,
                *map(str, options),
            ]
        )

    return run_command


def test_end_to_end_from_image_files_and_csv_labels_to_predictions(
    command, workspace, tmp_path
):
    def write_image(path, label, seed):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            png(generate_noise_image(seed) // 8 + np.uint8(COLOURS[label]))
        )

    root = tmp_path / "pictures"
    csv_lines = ["Image_File_Path,Breed"]
    for i in range(80):
        write_image(f"data/{i}.png", i % 4, i)
        csv_lines.append(f".\\data\\{i}.png,{BREEDS[i % 4]}")
    (tmp_path / "sheet.csv").write_text("\n".join(csv_lines))
    for label in range(3):
        write_image(f"new_images/{label}.png", label, 100)

    command("pack", "--root", root)
    command("setup", "--sheet", tmp_path / "sheet.csv", "--strict")
    command("train", "--epochs", 3, "--run-id", 11)
    command("evaluate")
    command("predict", "--model-run-id", 11)
    write_image("new_images/3.png", 3, 100)
    command("pack", "--root", root)
    command("merge")
    expected = [
        (f"new_images/{label}.png", breed) for label, breed in enumerate(BREEDS)
    ]
    assert_rows_equal(
        workspace.predictions.read().select("image_file_path", "predicted_label"),
        expected,
    )
    command("watch", "--root", root)
    assert_rows_equal(
        workspace.predictions.read().select("image_file_path", "predicted_label"),
        expected,
    )


def test_five_class_run_produces_matching_reports_and_predictions(
    spark, command, workspace, tiny_dir, tmp_path
):
    breeds = [*BREEDS, "Blue Heeler"]
    root = tmp_path / "pictures"
    data_dir = tmp_path / "data"
    csv_lines = ["Image_File_Path,Breed"]
    for folder in (root / "new_images", data_dir):
        folder.mkdir(parents=True)
    for i in range(100):
        image_bytes = png(
            generate_noise_image(i) // 8 + np.uint8([*COLOURS, (30, 60, 220)][i % 5])
        )
        (root / f"{i}.png").write_bytes(image_bytes)
        csv_lines.append(f"{i}.png,{breeds[i % 5]}")
    (tmp_path / "sheet.csv").write_text("\n".join(csv_lines))
    shutil.copy(f"{tiny_dir}/model_layers.parquet", data_dir)
    class_map = spark.createDataFrame(
        list(zip(breeds, range(5))), "breed string, label int"
    )
    class_map.write.parquet(str(data_dir / "class_map.parquet"))

    command = partial(command, data=data_dir)
    command("pack", "--root", root)
    training_args = "--epochs", 4, "--tuned-layers", 5, "--run-id", 11
    command("run-all", "--sheet", tmp_path / "sheet.csv", *training_args)
    command("heat-maps", "--out", tmp_path / "maps")
    svg = (tmp_path / "maps/11-transfer_cnn.svg").read_text()
    assert svg.count("fill-opacity") == 5 * 5 and svg.count("Blue Heeler") == 2
    command("rank-runs", "--run-id", 12)
    ranking_df = workspace.run(12).table("model_ranking").read()
    assert_rows_equal(ranking_df.select("run_id", "epoch", "n_pairs"), [(11, 4, 15)])
    assert (
        workspace.run(12).table("restoring_gains").read().first().restored_accuracy
        > 0.7
    )

    (root / "new_images/unpacked.png").write_bytes(image_bytes)
    command("predict", "--root", root)
    exported_df = spark.read.csv(workspace.path("exports/predictions"), header=True)
    assert_rows_equal(
        exported_df.drop("Confidence"), [("new_images/unpacked.png", "Blue Heeler")]
    )


def test_train_and_report_model_is_a_promotion_candidate(command, workspace, tmp_path):
    command(
        "train-and-report", "--epochs", 1, "--run-id", 11, "--out", tmp_path / "maps"
    )
    assert (tmp_path / "maps/11-transfer_cnn.svg").read_text().startswith("<svg")
    command("promote", "--run-id", 12)
    ranking = workspace.run(12).table("promotion").read().collect()
    assert len(ranking) == 4 and "runs/11/classifier" in {
        row.model_uri for row in ranking
    }

    (image_dir := tmp_path / "loose").mkdir()
    (image_dir / "dog.png").write_bytes(png(generate_noise_image(1)))
    (image_dir / "empty.jpg").touch()
    command("score-folder", "--root", image_dir, "--folder", ".", data=tmp_path)
    comparison_df = (
        workspace.table("folder_comparison")
        .read()
        .drop("predicted_label", "confidence")
    )
    assert_rows_equal(
        comparison_df, [("dog.png", True, None, None), ("empty.jpg", False, None, None)]
    )


def test_report_is_saved_under_its_run(command, workspace, tiny_dir):
    command("report", "history.best_runs", "--run-id", 4)
    assert_matches_sql(
        workspace.run(4).table("best_runs").read(), BEST_RUNS_SQL, tiny_dir
    )


def test_exported_predictions_can_be_compared(spark, command, workspace, small_dir):
    export = export_predictions(
        workspace, read_table(spark, small_dir, "stored_predictions")
    )
    command("compare", "--predictions", export.path, data=small_dir)
    assert_matches_sql(
        workspace.table("comparison").read(), COMPARE_PREDICTIONS_SQL, small_dir
    )


def test_train_on_features_saves_model(command, workspace):
    command("train-on-features", "--learner", "softmax", "--run-id", 4)
    assert workspace.table("models/runs/4/linear_softmax").exists()


def test_figures_are_written_as_files(command, small_dir, tmp_path):
    command("compare", "--panels", tmp_path / "panels", data=small_dir)
    command("heat-maps", "--out", tmp_path / "maps")
    for folder in ("panels", "maps"):
        svgs = [path.read_text() for path in (tmp_path / folder).iterdir()]
        assert svgs and all(svg.startswith("<svg") for svg in svgs)


@pytest.mark.parametrize(
    ("name", "arriving", "table"),
    [
        ("stream-scoring", ["image_files"], "predictions"),
        ("stream-intake", ["image_master"], "catalogue"),
        ("stream-upserts", ["stored_predictions"], "predictions"),
        ("stream-matches", ["stored_predictions", "real_breeds"], "truth_matches"),
        ("stream-metrics", ["model_scores"], "running_metrics"),
        ("stream-hourly", ["model_scores"], "hourly_scores"),
        ("stream-stops", ["run_metrics"], "stop_decisions"),
    ],
)
def test_streaming_commands_process_landing_directories(
    command, workspace, tiny_dir, tmp_path, name, arriving, table
):
    options = []
    for option, source in zip(["--landing", "--truth-landing"], arriving):
        (tmp_path / source).mkdir()
        shutil.copy(f"{tiny_dir}/{source}.parquet", tmp_path / source)
        options += [option, tmp_path / source]
    command(name, *options)
    assert not workspace.table(table).read().isEmpty()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["predict", "--model-run-id", 5], "no model 'runs/5/classifier'"),
        (["predict", "--folder", ""], "folder of new pictures"),
        (["setup", "--sheet", "absent.csv"], "not found"),
        (["report", "history.worst_runs"], "no query"),
        (["setup", "--strict"], "breeds without a label"),
    ],
)
def test_invalid_input_exits_with_error_and_writes_no_output(
    command, tmp_path, arguments, message
):
    with pytest.raises(SystemExit, match=message):
        command(*arguments)
    assert not any(tmp_path.iterdir())
