"""Tests that inspect Spark's executed physical plans to check that jobs scale to large data."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from breedlens.models.store import DEFAULT_CLASSIFIER, ModelStore
from breedlens.operators import joins, metrics, pictures, scores
from breedlens.operators.inference import with_probabilities
from breedlens.queries import evaluation, paths, review, scoring, training_data
from breedlens.queries.pictures import image_warp
from breedlens.runtime import materialize
from breedlens.sources.inputs import read_table
from tests.comparing import assert_rows_equal, get_executed_plan


@pytest.fixture
def file_store(spark, small_dir, tmp_path):
    """Return the image_files table rewritten as one Parquet file per core."""
    files_df = read_table(spark, small_dir, "image_files")
    files_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "files")
    )
    return spark.read.parquet(str(tmp_path / "files"))


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "query",
    [scoring.list_new_images, paths.missing_image_files, review.review_list_check],
)
def test_path_queries_prune_content_column(spark, tiny_dir, query):
    assert "content" not in get_executed_plan(query(spark, tiny_dir))


def scored_new_pictures(spark, data_dir):
    new_images_df = pictures.new_pictures(read_table(spark, data_dir, "image_files"))
    readable_df = pictures.decode_files(new_images_df).filter(
        F.col("picture").isNotNull()
    )
    return with_probabilities(readable_df, scoring.read_network(spark, data_dir))


def test_folder_and_split_filters_are_pushed_down(spark, tiny_dir):
    scored_df = scored_new_pictures(spark, tiny_dir)
    assert "StringStartsWith(file_path,new_images/)" in get_executed_plan(scored_df)
    assert "EqualTo(split,train)" in get_executed_plan(
        training_data.load_split(spark, tiny_dir)
    )


@pytest.mark.parametrize("query", [image_warp, scored_new_pictures])
def test_each_image_is_decoded_once(spark, tiny_dir, query):
    assert get_executed_plan(query(spark, tiny_dir)).count("breedlens_decode(") == 1


def test_describe_files_sends_no_pixels_to_python(file_store):
    plan = get_executed_plan(pictures.describe_files(file_store))
    assert (
        plan.count("breedlens_means(") == 1
        and "Arrow" not in plan
        and "rgb" not in plan
    )


def test_semi_join_filters_unreferenced_files_before_decoding(
    spark, small_dir, file_store
):
    images_df = read_table(spark, small_dir, "dataset_splits")
    plan = get_executed_plan(pictures.check_files(images_df, file_store))
    assert "LeftSemi" in plan.partition("breedlens_decode(")[2]


def test_image_bytes_are_not_shuffled_when_store_has_enough_files(
    spark, small_dir, file_store
):
    assert "Exchange" not in get_executed_plan(pictures.describe_files(file_store))
    labelled_df = pictures.attach_images(
        read_table(spark, small_dir, "dataset_splits"), file_store
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(labelled_df)


def test_materialized_images_use_small_row_groups_to_limit_reader_memory(spark):
    materialized_df = materialize(
        spark.range(0, 1000, 1, 1).selectExpr("struct(binary('rgb')) AS picture")
    )
    assert pq.read_metadata(*materialized_df.inputFiles()).num_row_groups == 4


def test_weighted_metrics_use_codegen_compatible_operators(spark, tiny_dir):
    plan = get_executed_plan(evaluation.weighted_metrics(spark, tiny_dir))
    for slow_pattern in ("lambda", "Python", "SortAggregate", "SinglePartition"):
        assert slow_pattern not in plan


def test_skewed_join_key_is_spread_across_partitions(spark, configure, monkeypatch):
    monkeypatch.setattr(joins, "fits_broadcast", lambda *_: False)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    scores_df = spark.range(600_000).selectExpr(
        "xxhash64(id % 97) AS run_id",
        "'m' AS model",
        "int(id % 13) AS epoch",
        "string(if(id % 3 = 0, 0, id % 1000)) AS image_file_path",
        "array(1F, 0F, 0F, 0F) AS probs",
        "timestamp_seconds(id) AS scored_at",
    )
    images_df = spark.range(1000).selectExpr(
        "string(id) AS image_file_path", "int(sign(id)) AS label", "'val' AS split"
    )
    joined_df = scores.join_scores_with_truth(scores_df, images_df)
    partition_sizes = [
        row[1]
        for row in joined_df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 0.15 * 600_000
    assert_rows_equal(metrics.overall_metrics(joined_df).select("n_hits"), [(200_400,)])
