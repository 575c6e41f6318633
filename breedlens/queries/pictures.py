"""Image processing queries: decoding, resizing, augmentation and feature extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.operators import pictures
from breedlens.operators.augmentation import Warp
from breedlens.plans import preparation
from breedlens.queries.scoring import read_network
from breedlens.schemas import PATH
from breedlens.sources.inputs import read_table, read_tables
from breedlens.sources.workspace import create_isolated_run

# Each parameter is at or near the limit of its range, to show the strongest augmentation.
STRONG_WARP = Warp(
    30, shift_x=0.1, shift_y=-0.3, shear=0.3, zoom_x=0.7, zoom_y=1.3, flip=True
)


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def _read_images_and_files(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "dataset_splits", "image_files")


def image_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored file is a valid image and, if so, its size and mean colour."""
    return pictures.describe_files(_read_files(spark, data_dir))


def valid_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows whose image file exists and can be decoded."""
    with create_isolated_run(spark) as run:
        return preparation.keep_valid_rows(
            run, *_read_images_and_files(spark, data_dir)
        )


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's digest and colour grid at the network's 224 x 224 input size."""
    with create_isolated_run(spark) as run:
        files_df = _read_files(spark, data_dir)
        return preparation.process_files(
            run, "resized", files_df, pictures.with_digest_and_grid
        )


def image_warp(
    spark: SparkSession, data_dir: str, warp: Warp = STRONG_WARP
) -> DataFrame:
    """Return each image's colour grid after the given rotation, shift, shear, zoom and flip."""
    decoded_df = pictures.decode_files(_read_files(spark, data_dir)).filter(
        F.col("picture").isNotNull()
    )
    return pictures.with_grid(decoded_df.withColumn("settings", warp.settings())).drop(
        "settings"
    )


def augmented_training_batches(
    spark: SparkSession, data_dir: str, epoch: int = 1
) -> DataFrame:
    """Return one epoch of shuffled, augmented and class-weighted images as colour grids."""
    images_df, files_df = _read_images_and_files(spark, data_dir)
    with create_isolated_run(spark) as run:
        epoch_df = preparation.plan_training_epoch(
            run, images_df, files_df, epoch, compute=pictures.with_grid
        )
    return epoch_df.select(
        PATH, "label", "pos", "batch_no", "weight", "settings", "grid"
    )


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one feature vector per image using the default classifier's frozen backbone."""
    with create_isolated_run(spark) as run:
        network = read_network(spark, data_dir)
        return preparation.extract_file_features(
            run, _read_files(spark, data_dir), network
        )


def build_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled train (augmented) and validation (unaugmented) features for classical ML."""
    with create_isolated_run(spark) as run:
        network = read_network(spark, data_dir)
        return preparation.build_feature_tables(
            run, *_read_images_and_files(spark, data_dir), network
        )
