"""Queries that run inference with saved models and publish the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from breedlens.models import store
from breedlens.models.network import Network
from breedlens.operators import inference, pictures
from breedlens.plans import prediction
from breedlens.schemas import PATH
from breedlens.sources.delimited import export_predictions
from breedlens.sources.inputs import read_classes, read_table, read_tables
from breedlens.sources.workspace import Workspace, create_isolated_run

PREDICTION_COLUMNS = (PATH, "predicted_label", "confidence")


def read_network(
    spark: SparkSession, data_dir: str, uri: str = store.DEFAULT_CLASSIFIER
) -> Network:
    return store.load_network(read_table(spark, data_dir, "model_layers"), uri)


def list_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new images to score, using the same schema as labelled rows."""
    files_df = read_table(spark, data_dir, "image_files")
    return pictures.as_unlabelled_rows(pictures.new_pictures(files_df))


LIST_NEW_IMAGES_SQL = r"""
SELECT file_path AS image_file_path, NULL::VARCHAR AS breed, NULL::INT AS label, '0' AS label_str
FROM image_files WHERE regexp_full_match(file_path, 'new_images/[^/]*\.(jpg|jpeg|png)')"""


def predict_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the predicted breed and confidence for each new image."""
    network = read_network(spark, data_dir)
    classes = read_classes(spark, data_dir)
    files_df = read_table(spark, data_dir, "image_files")
    with create_isolated_run(spark) as run:
        return prediction.predict_folder(run, files_df, network, classes).select(
            *PREDICTION_COLUMNS
        )


def predict_with_run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new images with the model from each training run."""
    files_df, layers_df = read_tables(spark, data_dir, "image_files", "model_layers")
    classes = read_classes(spark, data_dir)
    with create_isolated_run(spark) as run:
        model_store = store.ModelStore(run.workspace, layers_df)
        return prediction.predict_with_models(
            run, files_df, model_store, store.iter_run_models(layers_df), classes
        )


def predictions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only new or modified files and merge the results with the stored predictions."""
    network = read_network(spark, data_dir)
    classes = read_classes(spark, data_dir)
    files_df, existing_df = read_tables(
        spark, data_dir, "image_files", "stored_predictions"
    )
    with create_isolated_run(spark) as run:
        merged_df = prediction.merge_predictions(
            run, files_df, network, classes, earlier=existing_df
        )
    return merged_df.select(*PREDICTION_COLUMNS, "outcome")


def predictions_csv_export(
    spark: SparkSession, data_dir: str, exports: int = 2
) -> DataFrame:
    """Export stored predictions to CSV and read them back. Each export overwrites the last."""
    workspace = Workspace.fresh(spark)
    predictions_df = read_table(spark, data_dir, "stored_predictions")
    for _ in range(exports):
        export = export_predictions(workspace, predictions_df)
    return export.read().toDF(*PREDICTION_COLUMNS)


PREDICTIONS_CSV_EXPORT_SQL = """
SELECT nullif(image_file_path, '') AS image_file_path,
       nullif(predicted_label, '') AS predicted_label,
       CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence
FROM stored_predictions"""


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class probabilities for every stored file, or null if it is not a valid image."""
    decoded_df = pictures.decode_files(read_table(spark, data_dir, "image_files"))
    return inference.with_probabilities(decoded_df, read_network(spark, data_dir))


def feature_softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved dense head's logits and probabilities for each stored feature vector."""
    features_df = read_table(spark, data_dir, "image_features").select(
        "sample_id", "features"
    )
    return inference.with_head_scores(
        features_df, read_network(spark, data_dir, store.DEFAULT_HEAD)
    )
