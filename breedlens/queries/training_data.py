"""Training data queries: dataset splits, class balance, batching and augmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breedlens.operators import batching, splits, weights
from breedlens.operators.augmentation import Augmentation
from breedlens.plans.ingest import load_one_split
from breedlens.plans.preparation import save_augmentation
from breedlens.schemas import PATH
from breedlens.sources.inputs import read_table
from breedlens.sources.workspace import create_isolated_run


def _read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_splits")


def load_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Load one dataset split for training or evaluation."""
    with create_isolated_run(spark) as run:
        return load_one_split(run, _read_images(spark, data_dir), split)


LOAD_SPLIT_SQL = """
SELECT image_file_path, breed, label, label::VARCHAR AS label_str
FROM dataset_splits WHERE split = 'train'"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and steps per epoch of each split, including unexpected split values."""
    return splits.count_splits(_read_images(spark, data_dir))


SPLIT_SIZES_SQL = """
SELECT split, count(*) AS n_rows, count(DISTINCT image_file_path) AS n_paths,
       count(*) / sum(count(*)) OVER () AS row_share,
       ceil(count(*) / 16)::BIGINT AS steps_16, ceil(count(*) / 32)::BIGINT AS steps_32
FROM dataset_splits GROUP BY split"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by split and class to check class balance."""
    return splits.count_classes(_read_images(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
SELECT split, count(*) FILTER (label = 0) AS label_0, count(*) FILTER (label = 1) AS label_1,
       count(*) FILTER (label = 2) AS label_2, count(*) FILTER (label = 3) AS label_3
FROM dataset_splits GROUP BY split"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights from the train split."""
    return weights.compute_class_weights(_read_images(spark, data_dir))


CLASS_WEIGHTS_SQL = """
SELECT label, count(*) AS n_rows, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM dataset_splits WHERE split = 'train' GROUP BY label"""


def row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row with its class weight, for use as a sample weight."""
    return weights.with_sample_weights(_read_images(spark, data_dir)).select(
        PATH, "label", "weight"
    )


ROW_WEIGHTS_SQL = f"""
SELECT image_file_path, label, weight
FROM dataset_splits JOIN ({CLASS_WEIGHTS_SQL}) USING (label) WHERE split = 'train'"""


def epoch_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the training images into mini-batches for each of 10 epochs."""
    batched_df = batching.shuffle_into_batches(
        batching.expand_training_epochs(_read_images(spark, data_dir))
    )
    return batched_df.select("epoch", PATH, "pos", "batch_no")


def evaluation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unshuffled validation and test mini-batches, keeping paths and labels aligned."""
    return batching.build_holdout_batches(_read_images(spark, data_dir))


EVALUATION_BATCHES_SQL = """
SELECT split, pos // 16 AS batch_no, count(*)::INT AS n_rows,
       list(image_file_path ORDER BY pos) AS paths, list(label ORDER BY pos) AS labels
FROM (SELECT *, row_number() OVER (PARTITION BY split ORDER BY image_file_path, label) - 1 AS pos
      FROM (SELECT DISTINCT split, image_file_path, label FROM dataset_splits
            WHERE split IN ('val', 'test')))
GROUP BY split, batch_no"""


def augment_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible augmentation parameters per training image for each of 10 epochs."""
    augmentation = Augmentation()
    with create_isolated_run(spark) as run:
        save_augmentation(run, augmentation)
    epochs_df = batching.expand_training_epochs(_read_images(spark, data_dir))
    return epochs_df.withColumns(augmentation.draws(F.col("epoch")))
