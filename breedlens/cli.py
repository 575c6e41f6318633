"""Command-line interface: ``python -m breedlens COMMAND --data FOLDER --workspace FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breedlens import schemas
from breedlens.models.network import Network
from breedlens.models.store import DEFAULT_HEAD, ModelError, ModelStore, classifier_uri
from breedlens.models.training import Schedule
from breedlens.operators import figures, reports
from breedlens.operators.labels import DEFAULT_CLASS_MAP, ClassMap
from breedlens.plans import (
    feature_training,
    ingest,
    picture_training,
    prediction,
    reported_training,
)
from breedlens.plans.comparison import compare_with_truth, score_and_compare_folder
from breedlens.plans.end_to_end import run_all_stages
from breedlens.plans.fine_tuning import fine_tune_head
from breedlens.plans.promotion import promote_best
from breedlens.plans.setup import set_up_dataset
from breedlens.runtime import get_session
from breedlens.sources import folders, inputs, storage
from breedlens.sources.workspace import Run, Workspace
from breedlens.streaming import intake, monitoring, predictions

_OPTIONS = {
    "query": dict(help="module and function, such as evaluation.weighted_metrics"),
    "--sheet": dict(help="the master sheet as CSV, in place of table image_master"),
    "--splits": dict(
        nargs="+", help="split files as CSV, in place of the images table"
    ),
    "--truth": dict(help="the truth sheet as CSV, in place of table real_breeds"),
    "--predictions": dict(help="predictions as CSV, in place of the predictions table"),
    "--root": dict(
        required=True, help="the folder from which pictures' paths are counted"
    ),
    "--folder": dict(
        default=schemas.NEW_IMAGES_FOLDER, help="the folder of new pictures"
    ),
    "--working-folder": dict(
        default=schemas.WORKING_FOLDER, help="where relative paths start"
    ),
    "--model-run-id": dict(
        type=int, help="take the model of this training run, not the default"
    ),
    "--strict": dict(
        action="store_true", help="fail on bad rows instead of setting them aside"
    ),
    "--seed": dict(type=int, default=schemas.SEED),
    "--epochs": dict(type=int),
    "--learning-rate": dict(type=float),
    "--steps": dict(type=int, help="batches, and so updates of the weights, per epoch"),
    "--shards": dict(type=int, help="tasks per step; the model doesn't depend on it"),
    "--tuned-layers": dict(
        type=int, default=0, help="how many of the base's last layers learn"
    ),
    "--learner": dict(
        required=True, choices=["forest", "softmax", "head", "fine-tune"]
    ),
    "--panels": dict(help="a new folder into which to draw the lists"),
    "--out": dict(required=True, help="a new folder for the figures"),
    "--landing": dict(required=True, help="the folder in which Parquet files arrive"),
    "--truth-landing": dict(
        required=True, help="the folder in which truth rows arrive"
    ),
    "--interval": dict(
        help="keep running, with a batch every so often, such as '1 minute'"
    ),
}


class Job:
    """Execution context for a command: its run, options and inputs.

    Tables written to the workspace by earlier commands override those in the data folder.
    """

    def __init__(self, run: Run, options: argparse.Namespace) -> None:
        self.run, self.options = run, options
        self.spark = run.spark
        self.workspace = run.workspace

    def _given(self, option: str):
        return getattr(self.options, option, None)

    def _has(self, name: str) -> bool:
        return storage.exists(self.spark, inputs.table_path(self.options.data, name))

    def table(self, name: str, workspace_attr: str | None = None) -> DataFrame:
        if (
            workspace_attr
            and (table := getattr(self.workspace, workspace_attr)).exists()
        ):
            return table.read()
        storage.require_path(
            self.spark, inputs.table_path(self.options.data, name), "input table"
        )
        return inputs.read_table(self.spark, self.options.data, name)

    def sheet(self, option: str, table_name: str) -> DataFrame:
        path = self._given(option)
        return ingest.ingest_sheet(self.run, path) if path else self.table(table_name)

    def arrivals(self, name: str, folder: str | None = None) -> DataFrame:
        return inputs.read_table_stream(
            self.spark, folder or self.options.landing, name
        )

    def schedule(self, default: Schedule) -> Schedule:
        cli_values = {
            name: self._given(name) for name in ("epochs", "learning_rate", "steps")
        }
        overrides = {
            name: value for name, value in cli_values.items() if value is not None
        }
        return replace(default, **overrides)

    @cached_property
    def files(self) -> DataFrame:
        return self.table("image_files", "files")

    @cached_property
    def images(self) -> DataFrame:
        if paths := self._given("splits"):
            return ingest.ingest_split_files(self.run, paths)
        return self.table("dataset_splits", "images")

    @cached_property
    def predictions(self) -> DataFrame:
        if path := self._given("predictions"):
            return ingest.ingest_predictions(self.run, path)
        return self.table("stored_predictions", "predictions")

    @cached_property
    def truth_if_any(self) -> DataFrame | None:
        has_truth = self._given("truth") or self._has("real_breeds")
        return self.sheet("truth", "real_breeds") if has_truth else None

    @cached_property
    def scores_and_truth(self) -> tuple[DataFrame, DataFrame]:
        """Model scores and their dataset splits, from the workspace or else the data folder."""
        if self.workspace.scores.exists():
            return self.workspace.scores.read(), self.images
        return self.table("model_scores"), self.table("dataset_splits")

    @cached_property
    def classes(self) -> ClassMap:
        has_map = self._has("class_map")
        return (
            inputs.read_classes(self.spark, self.options.data)
            if has_map
            else DEFAULT_CLASS_MAP
        )

    @cached_property
    def models(self) -> ModelStore:
        layers_df = self.table("model_layers") if self._has("model_layers") else None
        return ModelStore(self.workspace, layers_df)

    @cached_property
    def network(self) -> Network:
        return self.models.load(classifier_uri(self._given("model_run_id")))

    @cached_property
    def pictures(self) -> picture_training.PictureData:
        shards = self._given("shards")
        return picture_training.PictureData(
            self.images, self.files, self.classes, shards=shards
        )


Command = Callable[[Job], DataFrame | None]
_COMMAND_REGISTRY: dict[Command, Sequence[str]] = {}
_FIT_OPTIONS = ("--splits", "--epochs", "--learning-rate", "--steps", "--shards")


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a command and its options. Brackets around a required option make it optional."""

    def decorator(func: Command) -> Command:
        _COMMAND_REGISTRY[func] = options
        return func

    return decorator


def _write_figures(figures_df: DataFrame, folder: str, *name_cols: str) -> None:
    name = F.concat(F.url_encode(F.concat_ws("-", *name_cols)), F.lit(".svg"))
    files_df = figures_df.select(
        name.alias("file_path"), F.encode("svg", "utf-8").alias("content")
    )
    folders.write_tree(files_df, folder)


@_register_command("--root")
def pack(job: Job) -> DataFrame:
    """Ingest a directory tree of images into the workspace's file store."""
    return ingest.ingest_folder(job.run, job.options.root).drop("content")


@_register_command("--sheet", "--working-folder", "--seed", "--strict")
def setup(job: Job) -> DataFrame:
    """Build the images table, with labels and dataset splits, from the master sheet."""
    options = job.options
    master_df = job.sheet("sheet", "image_master")
    return set_up_dataset(
        job.run,
        master_df,
        job.classes,
        options.working_folder,
        seed=options.seed,
        strict=options.strict,
    )


@_register_command(*_FIT_OPTIONS, "--model-run-id", "--tuned-layers")
def train(job: Job) -> DataFrame:
    """Train a classifier on a saved model's base, evaluate it and make it the default."""
    tuned_layers = job.options.tuned_layers
    schedule = job.schedule(picture_training.transfer_schedule(tuned_layers))
    return picture_training.train_transfer_classifier(
        job.run, job.pictures, job.network, schedule, tuned_layers
    ).drop("features")


@_register_command(*_FIT_OPTIONS, "--model-run-id", "[--out]")
def train_and_report(job: Job) -> DataFrame:
    """Train with the last five base layers unfrozen, save the model by run ID and write reports."""
    schedule = job.schedule(picture_training.BASE_TUNING)
    reported_training.train_and_report(job.run, job.pictures, job.network, schedule)
    if job.options.out:
        _write_figures(
            job.run.table("test_heat_map").read(), job.options.out, "run_id", "model"
        )
    return job.run.table("epoch_history").read().orderBy("epoch")


@_register_command("--splits")
def promote(job: Job) -> DataFrame:
    """Evaluate all saved classifiers on the validation set and make the best one the default."""
    return promote_best(job.run, job.images, job.files, job.models)


@_register_command(*_FIT_OPTIONS)
def train_from_scratch(job: Job) -> DataFrame:
    """Train the large convolutional network from randomly initialised weights."""
    schedule = job.schedule(picture_training.LARGE_FROM_SCRATCH)
    return picture_training.train_from_scratch(job.run, job.pictures, schedule=schedule)


@_register_command("--splits", "--shards", "--model-run-id", "--tuned-layers")
def compare_models(job: Job) -> DataFrame:
    """Train a small network, a random forest and a transfer model; compare validation results."""
    n_tuned = job.options.tuned_layers
    return picture_training.compare_models(
        job.run, job.pictures, job.network, tuned_layers=n_tuned
    )


@_register_command("--learner")
def train_on_features(job: Job) -> DataFrame:
    """Train the selected learner on the stored feature vectors."""
    learners = {
        "forest": feature_training.train_forest,
        "softmax": feature_training.train_softmax,
        "head": feature_training.train_dense_head,
    }
    features_df = job.table("image_features")
    if job.options.learner == "fine-tune":
        return fine_tune_head(job.run, features_df, job.models.load(DEFAULT_HEAD))
    return learners[job.options.learner](
        job.run, features_df, n_classes=len(job.classes)
    )


@_register_command("--splits", "--model-run-id")
def evaluate(job: Job) -> DataFrame:
    """Evaluate the saved classifier on val and test, training it first if it can't be loaded."""
    uri = classifier_uri(job.options.model_run_id)
    return picture_training.evaluate_or_train(job.run, job.pictures, job.models, uri)


@_register_command("[--root]", "--folder", "--model-run-id")
def predict(job: Job) -> DataFrame:
    """Score new images from the file store or --root and write the results to a table and CSV."""
    root = job.options.root
    folder = job.options.folder
    files_df = (
        folders.read_subfolder(job.spark, root, folder, job.run.stash)
        if root
        else job.files
    )
    return prediction.predict_folder(
        job.run, files_df, job.network, job.classes, folder
    )


@_register_command("--root", "--folder", "--model-run-id", "--truth")
def score_folder(job: Job) -> DataFrame:
    """Score an image folder, publish a table and CSV, and compare with ground truth if present."""
    args = job.network, job.classes, job.truth_if_any, job.options.folder
    return score_and_compare_folder(job.run, job.options.root, *args)


@_register_command("--folder", "--model-run-id")
def merge(job: Job) -> DataFrame:
    """Incrementally update the predictions table, scoring only new or modified images."""
    folder = job.options.folder
    return prediction.merge_predictions(
        job.run, job.files, job.network, job.classes, folder
    )


@_register_command("--predictions", "--truth", "--strict", "--panels")
def compare(job: Job) -> DataFrame:
    """Compare predicted and ground-truth breeds for every complete review list."""
    truth_df = job.sheet("truth", "real_breeds")
    tables = job.table("review_lists"), job.predictions, truth_df, job.files
    df = compare_with_truth(job.run, *tables, job.options.strict)
    if job.options.panels:
        _write_figures(
            figures.draw_panels(df, job.files), job.options.panels, "list_id", "page"
        )
    return df


@_register_command("--out")
def heat_maps(job: Job) -> None:
    """Plot the final test confusion matrix for every model with recorded scores."""
    figures_df = figures.draw_heat_maps(
        reports.final_confusion_matrices(*job.scores_and_truth, job.classes)
    )
    _write_figures(figures_df, job.options.out, "run_id", "model")


@_register_command()
def rank_runs(job: Job) -> DataFrame:
    """Rank each run's models on validation data and report gains from restoring the best epoch."""
    report_args = *job.scores_and_truth, len(job.classes)
    metrics_df = job.table(
        "run_metrics", "metrics" if job.workspace.scores.exists() else None
    )
    job.run.publish(
        "restoring_gains", reports.restoring_gains(metrics_df, *report_args)
    )
    return job.run.publish("model_ranking", reports.rank_models(*report_args))


@_register_command(
    "--sheet", "--working-folder", "--folder", "--epochs", "--tuned-layers"
)
def run_all(job: Job) -> DataFrame:
    """Run setup, training and prediction. Reusing a --run-id skips completed stages."""
    master_df = job.sheet("sheet", "image_master")
    options = job.options
    schedule = job.schedule(picture_training.transfer_schedule(options.tuned_layers))
    args = options.folder, options.working_folder, schedule, options.tuned_layers
    return run_all_stages(
        job.run, master_df, job.files, job.classes, job.network, *args
    )


@_register_command("query")
def report(job: Job) -> DataFrame:
    """Run a query from breedlens.queries on the data folder and save its result under the run."""
    module, _, name = job.options.query.partition(".")
    try:
        query = getattr(import_module(f"breedlens.queries.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise schemas.InputError(f"there is no query {job.options.query!r}") from error
    return job.run.publish(name, query(job.spark, job.options.data))


def _score_stream(job: Job, files_df: DataFrame) -> DataFrame:
    args = job.network, job.classes, job.options.folder, job.options.interval
    predictions.start_scoring(files_df, job.workspace, *args).awaitTermination()
    return job.workspace.predictions.read()


@_register_command("--landing", "--folder", "--model-run-id", "--interval")
def stream_scoring(job: Job) -> DataFrame:
    """Score each image in a stream of file store rows exactly once."""
    return _score_stream(job, job.arrivals("image_files"))


@_register_command("--root", "--folder", "--model-run-id", "--interval")
def watch(job: Job) -> DataFrame:
    """Score picture files as they are put into the folder of new pictures, each exactly once."""
    return _score_stream(
        job, folders.watch_folder(job.spark, job.options.root, job.options.folder)
    )


@_register_command("--landing", "--working-folder", "--interval")
def stream_intake(job: Job) -> DataFrame:
    """Update the labelled image catalogue from a stream of master sheet rows."""
    args = job.classes, job.options.working_folder, job.options.interval
    intake.start_intake(
        job.arrivals("image_master"), job.workspace, *args
    ).awaitTermination()
    return intake.catalogue(job.workspace).read()


@_register_command("--landing", "--interval")
def stream_upserts(job: Job) -> DataFrame:
    """Upsert streaming predictions, keeping one current row per image."""
    updates_df = job.arrivals("stored_predictions")
    predictions.start_upserting(
        updates_df, job.workspace, job.options.interval
    ).awaitTermination()
    return job.workspace.predictions.read()


@_register_command("--landing", "--truth-landing", "--interval")
def stream_matches(job: Job) -> DataFrame:
    """Join the prediction and ground-truth streams as rows arrive on either side."""
    truth_df = job.arrivals("real_breeds", job.options.truth_landing)
    streams = job.arrivals("stored_predictions"), truth_df
    predictions.start_matching(
        *streams, job.workspace, job.options.interval
    ).awaitTermination()
    return predictions.truth_matches(job.workspace).read()


@_register_command("--landing", "--interval")
def stream_metrics(job: Job) -> DataFrame:
    """Update accuracy and F1 for in-progress evaluations as scores arrive."""
    scores_df = job.arrivals("model_scores")
    n_classes = len(job.classes)
    args = job.workspace, job.options.interval, n_classes
    monitoring.start_running_metrics(scores_df, job.images, *args).awaitTermination()
    return monitoring.running_metrics(job.workspace, n_classes).read()


@_register_command("--landing", "--interval")
def stream_hourly(job: Job) -> DataFrame:
    """Count scores by hour, model and breed as they arrive."""
    df = job.arrivals("model_scores")
    interval = job.options.interval
    monitoring.start_hourly_scores(
        df, job.workspace, job.classes, interval
    ).awaitTermination()
    return monitoring.hourly_scores(job.workspace).read()


@_register_command("--landing", "--interval")
def stream_stops(job: Job) -> DataFrame:
    """Update the early-stopping decision for each model fit as metrics arrive."""
    metrics_df = job.arrivals("run_metrics")
    interval = job.options.interval
    monitoring.start_early_stopping(
        metrics_df, job.workspace, interval=interval
    ).awaitTermination()
    return monitoring.stop_decisions(job.workspace).read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="breedlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, options in _COMMAND_REGISTRY.items():
        name = func.__name__.replace("_", "-")
        help_text = func.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=func)
        subparser.add_argument("--data", default=".", help="the folder of input tables")
        subparser.add_argument(
            "--workspace", required=True, help="the folder for all results"
        )
        subparser.add_argument("--run-id", type=int, help="by default a new one")
        for option in options:
            overrides = {"required": False} if option.startswith("[") else {}
            subparser.add_argument(
                option.strip("[]"), **_OPTIONS[option.strip("[]")] | overrides
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("breedlens").setLevel(logging.INFO)
    try:
        with Workspace(get_session(), options.workspace).run(options.run_id) as run:
            result_df = options.command(Job(run, options))
    except (
        FileNotFoundError,
        FileExistsError,
        ModelError,
        schemas.InputError,
    ) as error:
        raise SystemExit(f"breedlens: {error}") from error
    if result_df is not None:
        result_df.show(truncate=60)
    print(f"run {run.run_id} finished; its results are in {options.workspace}")
