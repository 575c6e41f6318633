"""Setup job: build the labelled images table and its stratified split from the master sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from breedlens.operators import sheet as sheets
from breedlens.operators.joins import BROADCAST_BYTES, estimate_row_bytes
from breedlens.operators.labels import ClassMap
from breedlens.operators.splits import SplitRatios, assign_splits_from_counts
from breedlens.schemas import PATH, SEED, WORKING_FOLDER, DataCheckError
from breedlens.sources.delimited import export_splits
from breedlens.sources.workspace import Run


def _require_mapped_breeds(sheet: DataFrame, classes: ClassMap) -> None:
    unmapped = sheets.unmapped_breed_counts(sheet, classes)
    if top_unmapped := unmapped.orderBy(F.desc("n_rows"), "breed").head(5):
        examples = ", ".join(
            f"{row.breed!r} in {row.n_rows} rows" for row in top_unmapped
        )
        raise DataCheckError(
            f"the sheet has breeds without a label, such as {examples}"
        )


def set_up_dataset(
    run: Run,
    sheet: DataFrame,
    classes: ClassMap,
    working_folder: str = WORKING_FOLDER,
    ratios: SplitRatios = SplitRatios(),
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the images table and its CSV export, and return the table.

    Rows with no path, an unknown breed, or an image listed under multiple breeds are quarantined.
    With ``strict``, an unknown breed fails the job before it writes anything.
    """
    validated = sheets.validate_sheet_rows(sheet, classes, working_folder)
    if strict:
        _require_mapped_breeds(sheet, classes)

    # Collect the counts needed downstream as observed metrics so the sheet is scanned only once.
    sheet_stats = Observation()
    image_stats = Observation()
    validated = run.stash(validated.observe(sheet_stats, F.count("*").alias("rows")))
    deduplicated = sheets.deduplicate_sheet_images(validated)
    conflicting = F.col("conflicting")
    labels = sorted(set(classes.labels.values()))
    count_exprs = (
        F.count_if(~conflicting & (F.col("label") == label)).alias(str(label))
        for label in labels
    )
    conflict_bytes = F.sum(F.when(conflicting, estimate_row_bytes(deduplicated))).alias(
        "conflict_bytes"
    )
    deduplicated = run.stash(
        deduplicated.observe(image_stats, *count_exprs, conflict_bytes)
    )

    broadcast_conflicts = (image_stats.get["conflict_bytes"] or 0) <= BROADCAST_BYTES
    n_rejected = run.quarantine(
        "sheet", sheets.get_rejected_rows(validated, deduplicated, broadcast_conflicts)
    )
    label_counts = {label: image_stats.get[str(label)] for label in labels}
    split_df = assign_splits_from_counts(
        sheets.drop_conflicting_images(deduplicated), [PATH], label_counts, ratios, seed
    )

    workspace = run.workspace
    n_written = workspace.images.replace(split_df)
    images = workspace.images.read()
    export_splits(workspace, images)
    workspace.predictions.create()
    run.record(
        "setup",
        rows_read=sheet_stats.get["rows"],
        rows_rejected=n_rejected,
        rows_written=n_written,
    )
    return images
