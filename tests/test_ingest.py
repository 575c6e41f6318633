"""Tests for CSV and folder ingestion. Malformed lines and unusual file names are synthetic."""

import csv
import random
from pathlib import Path

import numpy as np
import pytest

from breedlens.plans import ingest
from breedlens.schemas import DataCheckError, IMAGES_SCHEMA, MissingColumnError
from breedlens.sources.delimited import PREDICTIONS_CSV_SCHEMA, export_predictions
from breedlens.sources.folders import write_tree
from tests import brute_force
from tests.comparing import assert_rows_equal, get_logged_metrics


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_ingest_sheet_preserves_text(run, tmp_path, awkward_dir):
    rows = brute_force.table(awkward_dir, "image_master")
    with open(tmp_path / "sheet.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(["Notes", "Breed", "Image_File_Path"])
        writer.writerows(
            [row["notes"], row["breed"], row["image_file_path"]] for row in rows
        )
    expected = [(row["image_file_path"] or None, row["breed"] or None) for row in rows]
    assert_rows_equal(ingest.ingest_sheet(run, file.name), expected)


def test_ingest_sheet_quarantines_malformed_lines(run, tmp_path):
    text = "\ufeffImage_File_Path,Breed,No.\r\na,Pug,1\r\nb,Pug\r\nc,Pug,3,4\r\n,,\r\n"
    sheet_df = ingest.ingest_sheet(run, write(tmp_path / "sheet.csv", text))
    assert_rows_equal(sheet_df, [("a", "Pug"), (None, None)])
    quarantined_df = run.quarantined("sheet_lines").select("raw_line", "reason")
    assert_rows_equal(
        quarantined_df, [("b,Pug", "malformed_line"), ("c,Pug,3,4", "malformed_line")]
    )
    assert get_logged_metrics(run, "ingest") == {"lines_rejected": 2}


def test_ingest_sheet_ignores_unnamed_and_duplicate_extra_columns(run, tmp_path):
    path = write(
        tmp_path / "sheet.csv", ",Image_File_Path,Note,Note,Breed,\n0,a,x,y,Pug,\n"
    )
    assert_rows_equal(ingest.ingest_sheet(run, path), [("a", "Pug")])


@pytest.mark.parametrize("extra", ['"\r\n', "\0"], ids=["quotes and breaks", "NUL"])
def test_export_round_trips_arbitrary_strings_and_floats(spark, run, extra):
    rng = random.Random(0)
    alphabet = "a ,'\\#\t\x1a\x85\u2028\ufeffé\U0001f415" + extra
    strings = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(6000)]
    floats = np.nan_to_num(np.frombuffer(rng.randbytes(4 * 3000), np.float32)).tolist()
    rows = list(zip(strings[::2], strings[1::2], floats))
    export = export_predictions(
        run.workspace, spark.createDataFrame(rows, PREDICTIONS_CSV_SCHEMA)
    )
    assert_rows_equal(export.read(), rows, tolerance=0)
    assert_rows_equal(ingest.ingest_predictions(run, export.path), rows, tolerance=0)


def test_spark_csv_reader_sees_only_latest_complete_export(spark, workspace):
    def export(*paths):
        predictions_df = spark.createDataFrame(
            [(path, "Pug", 0.5) for path in paths], PREDICTIONS_CSV_SCHEMA
        )
        return export_predictions(workspace, predictions_df.repartition(len(paths)))

    export_dir = export("a", "b", "c", "d").path
    notes_path = write(Path(export_dir, "_notes.txt"), "someone else's")
    export("e")
    with pytest.raises(DataCheckError, match=r"f\\x00"):
        export('f\0"', "g")
    csv_df = spark.read.csv(export_dir, header=True, recursiveFileLookup=True)
    assert_rows_equal(csv_df, [("e", "Pug", "0.5")])
    assert Path(notes_path).read_text() == "someone else's"


def test_error_names_missing_sheet_or_column(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        ingest.ingest_sheet(run, str(tmp_path / "absent.csv"))
    with pytest.raises(MissingColumnError, match="breed"):
        ingest.ingest_sheet(
            run, write(tmp_path / "sheet.csv", "Image_File_Path,Race\na,Pug\n")
        )


def test_ingest_sheet_rejects_files_with_inconsistent_column_order(run, tmp_path):
    write(tmp_path / "sheet/1.csv", "Image_File_Path,Breed\na,Pug\n")
    write(tmp_path / "sheet/2.csv", "Breed,Image_File_Path\nPug,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        ingest.ingest_sheet(run, str(tmp_path / "sheet"))


def test_ingest_split_files_unions_both_schemas(run, tmp_path):
    header = "Image_File_Path,Breed,Label"
    old_path = write(
        tmp_path / "old.csv", f"{header},Set\na,Pug,02,val \nb,Pug,2.5,x\n"
    )
    new_path = write(tmp_path / "new.csv", f"{header},Split\nc,,-1,Train\nd,Pug,,x\n")
    assert_rows_equal(
        ingest.ingest_split_files(run, [old_path, new_path]),
        [("old", "a", "Pug", 2, "2", "val "), ("new", "c", None, -1, "-1", "Train")],
    )
    quarantined_df = run.quarantined("split_lines").select(
        "image_file_path", "raw_label", "reason"
    )
    assert_rows_equal(
        quarantined_df,
        [("b", "2.5", "label_not_integer"), ("d", None, "label_not_integer")],
    )


def test_ingest_split_files_requires_split_column(run, tmp_path):
    path = write(tmp_path / "splits.csv", "Image_File_Path,Breed,Label,Part\n")
    with pytest.raises(MissingColumnError, match="Split or Set"):
        ingest.ingest_split_files(run, [path])


def test_ingest_folder_preserves_file_names(run, tmp_path):
    root = tmp_path / "my 100% [tree]"
    expected_names = [
        "a.jpg",
        "_DSC1.jpg",
        ".b.png",
        "_x/y=1/z.jpeg",
        "d.jpg/50% #+é:*.png",
        "a%20b.png",
    ]
    for name in [*expected_names, "UP.JPG", "notes.txt"]:
        write(root / name, name)
    write(root / "empty.png", "")
    (root / "folder.png").mkdir()

    files_df = ingest.ingest_folder(run, str(root)).drop("modified_at")
    assert_rows_equal(
        files_df, [(name, len(name.encode()), name.encode()) for name in expected_names]
    )
    assert ingest.ingest_folder(run, str(root / "folder.png")).isEmpty()
    with pytest.raises(FileNotFoundError):
        ingest.ingest_folder(run, str(root / "absent"))


def test_write_tree_rejects_existing_root_and_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../out.png", b"x")], "file_path string, content binary"
    )
    with pytest.raises(FileExistsError):
        write_tree(files_df, str(tmp_path))
    with pytest.raises(Exception, match="outside"):
        write_tree(files_df, str(tmp_path / "root"))
    assert not (tmp_path / "out.png").exists()


def test_replace_images_quarantines_all_rows_for_conflicting_path(spark, run):
    duplicate_row = ("a", "Pug", 2, "val")
    val_row = ("b", "Pug", 2, "val")
    test_row = ("b", "Pug", 2, "test")
    ingest.replace_images(
        run, spark.createDataFrame([("gone", "Pug", 2, "val")], IMAGES_SCHEMA)
    )
    images_df = spark.createDataFrame(
        [duplicate_row, duplicate_row, val_row, val_row, test_row], IMAGES_SCHEMA
    )
    assert_rows_equal(ingest.replace_images(run, images_df), [duplicate_row])
    assert_rows_equal(
        run.quarantined("images").drop("reason"), [val_row, val_row, test_row]
    )


def test_load_one_split_logs_row_count(spark, run):
    images_df = spark.createDataFrame(
        [("a", "Pug", 2, "val")] * 2 + [("b", "Pug", 2, "Val")], IMAGES_SCHEMA
    )
    assert_rows_equal(
        ingest.load_one_split(run, images_df, "val"), [("a", "Pug", 2, "2")] * 2
    )
    assert get_logged_metrics(run, "val") == {"rows_loaded": 2}
