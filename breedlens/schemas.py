"""Table schemas, shared constants and input validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

PATH = "image_file_path"
SPLITS = ("train", "val", "test")
HELD_OUT_SPLITS = ("val", "test")
SEED = 42
BATCH_SIZE = 16
WORKING_FOLDER = "/srv/work"
NEW_IMAGES_FOLDER = "new_images"

# Classes predicted by the default models, in label order.
BREEDS = ("Dalmatian", "Golden Retriever", "Pug", "Rottweiler")
N_CLASSES = len(BREEDS)
N_FEATURES = 64

FILES_SCHEMA = (
    "file_path string, modified_at timestamp, byte_count bigint, content binary"
)
IMAGES_SCHEMA = "image_file_path string, breed string, label int, split string"
PREDICTIONS_SCHEMA = "image_file_path string, predicted_label string, confidence float, scored_at timestamp"
METRICS_SCHEMA = (
    "run_id bigint, logged_at timestamp, model string, stage string, epoch int, metric string, "
    "metric_value double"
)
LAYERS_SCHEMA = (
    "model_uri string, run_id bigint, layer_no int, kind string, side int, activation string, "
    "n_in int, n_out int, weights array<float>, bias array<float>"
)

INPUT_SCHEMAS = {
    "class_map": "breed string, label int",
    "dataset_splits": IMAGES_SCHEMA,
    "image_features": (
        "sample_id bigint, image_file_path string, split string, label int, features array<float>"
    ),
    "image_files": FILES_SCHEMA,
    "image_master": (
        "image_file_path string, breed string, supplied_by string, added_at timestamp, notes string"
    ),
    "model_layers": LAYERS_SCHEMA,
    "model_scores": (
        "run_id bigint, model string, epoch int, image_file_path string, probs array<float>, "
        "scored_at timestamp"
    ),
    "real_breeds": "image_file_path string, breed string",
    "review_lists": "list_id bigint, pos int, image_file_path string",
    "run_metrics": METRICS_SCHEMA,
    "stored_predictions": PREDICTIONS_SCHEMA,
}


class InputError(ValueError):
    """Raised when a job receives invalid input."""


class MissingColumnError(InputError):
    """Raised when an input is missing a required column."""


class DataCheckError(InputError):
    """Raised in strict mode for invalid rows that would otherwise be quarantined."""


def require_columns(df: DataFrame, input_name: str, *columns: str) -> None:
    """Raise ``MissingColumnError`` listing any ``columns`` missing from ``df``.

    The check is case-insensitive and does not read any rows.
    """
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{input_name} has no column {', '.join(missing_columns)}"
        )
