"""Review jobs that compare predicted and actual breeds for review lists or a whole folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens.models.network import Network
from breedlens.operators.keys import union_by_name
from breedlens.operators.labels import ClassMap
from breedlens.operators.review import (
    ERROR_FLAGS,
    validate_review_entries,
    filter_invalid_entries,
    is_correct,
    build_comparison,
    get_unambiguous_truth,
)
from breedlens.plans.prediction import predict_folder
from breedlens.runtime import create_local_dataframe
from breedlens.schemas import INPUT_SCHEMAS, NEW_IMAGES_FOLDER, PATH, DataCheckError
from breedlens.sources.delimited import get_predictions_export
from breedlens.sources.folders import read_subfolder
from breedlens.sources.workspace import Run

_FOLDER_COMPARISON_SCHEMA = (
    "image_file_path string, readable boolean, predicted_label string, confidence float, "
    "real_breed string, correct boolean"
)


def compare_with_truth(
    run: Run,
    review_lists: DataFrame,
    predictions: DataFrame,
    truth: DataFrame,
    files: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the ``comparison`` table with the entries of all complete lists, in list order.

    Paths that are missing, duplicated or have no file make a list incomplete and are written to
    the run's ``list_faults`` table. With ``strict``, any such path fails the job and leaves the
    existing comparison unchanged.
    """
    entries = run.stash(
        validate_review_entries(review_lists, predictions, truth, files)
    )
    errors_table = run.table("list_faults")
    n_errors = errors_table.replace(filter_invalid_entries(entries))
    run.record("compare", faulty_paths=n_errors)
    if strict and n_errors:
        first_error = errors_table.read().orderBy("list_id", PATH).first()
        error_types = " and ".join(flag for flag in ERROR_FLAGS if first_error[flag])
        raise DataCheckError(
            f"list {first_error.list_id} is incomplete: {first_error[PATH]!r} is {error_types}; "
            f"all {n_errors} faults are in {errors_table.path}"
        )

    comparison = build_comparison(entries)
    table = run.workspace.table("comparison", comparison.schema.toNullable().toDDL())
    run.record(
        "compare", rows_written=table.replace(comparison.orderBy("list_id", "pos"))
    )
    return table.read()


def score_and_compare_folder(
    run: Run,
    root: str,
    network: Network,
    classes: ClassMap,
    truth: DataFrame | None = None,
    folder: str = NEW_IMAGES_FOLDER,
) -> DataFrame:
    """Score the images directly in ``root``/``folder`` and compare the results with ``truth``.

    Overwrites the predictions table, its CSV export and the ``folder_comparison`` table. The
    comparison has a row for every file, readable or not, with predictions read back from the CSV.
    ``real_breed`` is null if ``truth`` is omitted or lacks a single known breed for the path.
    """
    if truth is None:
        truth = create_local_dataframe(run.spark, [], INPUT_SCHEMAS["real_breeds"])
    real_breeds = get_unambiguous_truth(truth, classes)
    files = read_subfolder(run.spark, root, folder, run.stash)
    predict_folder(run, files, network, classes, folder)

    exported = (
        get_predictions_export(run.workspace)
        .read()
        .toDF(PATH, "predicted_label", "confidence")
    )
    all_files = union_by_name([exported, run.quarantined("new_pictures")])
    comparison = all_files.withColumn("readable", F.isnull("reason")).join(
        real_breeds, PATH, "left"
    )
    table = run.workspace.table("folder_comparison", _FOLDER_COMPARISON_SCHEMA)
    run.record(
        "compare", rows_written=table.replace(comparison.select("*", is_correct()))
    )
    return table.read()
