"""Scoring the folder of new pictures: all of it, only what changed, or with several models."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from breedlens.imaging.chunks import limit_arrow_batch_size
from breedlens.models.network import Network
from breedlens.models.store import ModelStore
from breedlens.operators.inference import MODELS_PER_PASS, classify, scored_by_each
from breedlens.operators.keys import union_by_name
from breedlens.operators.labels import ClassMap, map_lookup
from breedlens.operators.pictures import attach_images, decode_files, new_pictures
from breedlens.operators.review import get_latest_predictions
from breedlens.operators.scores import with_breed
from breedlens.schemas import NEW_IMAGES_FOLDER, PATH, PREDICTIONS_SCHEMA
from breedlens.sources.delimited import export_predictions
from breedlens.sources.workspace import Run, filter_accepted, filter_rejected

_MODEL_PREDICTIONS_SCHEMA = (
    "model_uri string, run_id bigint, image_file_path string, predicted_label string, "
    "confidence float"
)


def predict_folder(
    run: Run,
    files: DataFrame,
    network: Network,
    classes: ClassMap,
    folder: str = NEW_IMAGES_FOLDER,
) -> DataFrame:
    """Score all new images and overwrite the predictions table and its CSV export."""
    source_files = new_pictures(files, folder)
    images = decode_files(source_files, "modified_at").withColumnRenamed(
        "file_path", PATH
    )
    with limit_arrow_batch_size(run.spark):
        scored = run.stash(classify(images, network, classes, run.started_at))
    n_unreadable = run.quarantine("new_pictures", scored.select(PATH, "reason"))

    table = run.workspace.predictions
    n_written = table.replace(filter_accepted(scored))
    predictions = table.read()
    export_predictions(run.workspace, predictions)
    run.record(
        "predict",
        files_listed=n_written + n_unreadable,
        files_scored=n_written,
        files_rejected=n_unreadable,
    )
    return predictions


def merge_predictions(
    run: Run,
    files: DataFrame,
    network: Network,
    classes: ClassMap,
    folder: str = NEW_IMAGES_FOLDER,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Update the predictions table in a single write, scoring only new or modified files.

    If given, ``earlier`` is used instead of the table's existing rows. Each output row includes its
    merge ``outcome``. Files are selected by path and timestamp before any content is read, and the
    content scan skips anything older than the oldest selected file. Unreadable files are tracked
    and not retried until they are modified. The CSV export is refreshed to match the table.
    """
    source_files = new_pictures(files, folder)
    table = run.workspace.table("predictions", f"{PREDICTIONS_SCHEMA}, outcome string")
    target = get_latest_predictions(
        table.read().drop("outcome") if earlier is None else earlier
    )
    unreadable_table = run.workspace.table(
        "unreadable_pictures", f"{PATH} string, rejected_as_of timestamp"
    )

    scored_at = F.col("scored_at")
    modified_at = F.col("modified_at")
    outcome = (
        F.when(modified_at.isNull(), "deleted")
        .when(scored_at >= modified_at, "kept")
        .when(F.col("rejected_as_of") == modified_at, "unreadable")
        .when(scored_at.isNull(), "inserted")
        .otherwise("updated")
    )
    listing = source_files.select(F.col("file_path").alias(PATH), "modified_at")
    needs_scoring = F.col("outcome").isin("inserted", "updated")
    plan_stats = Observation()
    merge_plan = run.stash(
        listing.join(unreadable_table.read(), PATH, "left")
        .join(target, PATH, "full")
        .withColumn("outcome", outcome)
        .drop("rejected_as_of")
        .observe(
            plan_stats,
            F.min(F.when(needs_scoring, F.unix_micros(modified_at))).alias(
                "oldest_due"
            ),
            F.count(scored_at).alias("n_earlier"),
        )
    )

    recent_files = source_files.filter(
        modified_at >= F.timestamp_micros(F.lit(plan_stats.get["oldest_due"]))
    )
    images = attach_images(
        merge_plan.filter(needs_scoring).select(PATH, "modified_at", "outcome"),
        recent_files,
    )
    scored = run.stash(classify(images, network, classes, run.started_at))
    known_unreadable = merge_plan.filter(F.col("outcome") == "unreadable").withColumn(
        "reason", F.col("outcome")
    )
    unreadable = union_by_name(
        df.select(PATH, "modified_at", "reason")
        for df in (known_unreadable, filter_rejected(scored))
    )
    n_unreadable = run.quarantine("new_pictures", unreadable.drop("modified_at"))
    unreadable_table.replace(
        unreadable.withColumnRenamed("modified_at", "rejected_as_of")
    )

    table.replace(
        union_by_name(
            [merge_plan.filter(F.col("outcome") == "kept"), filter_accepted(scored)]
        )
    )
    merged = table.read()
    export_predictions(run.workspace, merged)

    counts = {"kept": 0, "updated": 0, "inserted": 0}
    counts.update(merged.groupBy("outcome").count().collect())
    n_deleted = plan_stats.get["n_earlier"] - counts["kept"] - counts["updated"]
    run.record("merge", **counts, deleted=n_deleted, files_rejected=n_unreadable)
    return merged


def predict_with_models(
    run: Run,
    files: DataFrame,
    store: ModelStore,
    models: Iterable[tuple[str, int | None]],
    classes: ClassMap,
    folder: str = NEW_IMAGES_FOLDER,
) -> DataFrame:
    """Score the readable new images with each model, given as a (URI, run id) pair.

    Models are loaded in batches. Each batch shares one pass over the files, and its predictions
    are written before the next batch is loaded.
    """
    images = decode_files(new_pictures(files, folder)).filter(
        F.col("picture").isNotNull()
    )
    table = run.table("predictions_by_model", _MODEL_PREDICTIONS_SCHEMA)
    models = iter(models)
    table.replace([])
    while run_ids := dict(islice(models, MODELS_PER_PASS)):
        networks = {uri: store.load(uri) for uri in run_ids}
        with scored_by_each(images, networks, "model_uri") as scored:
            predictions = with_breed(scored, classes)
            run_id = map_lookup(F.col("model_uri"), run_ids, "bigint")
            table.append(
                predictions.withColumns({"run_id": run_id, PATH: F.col("file_path")})
            )
    return table.read()
