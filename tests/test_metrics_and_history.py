from collections import defaultdict
from math import inf

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from breedlens import schemas
from breedlens.operators import metrics, reports, scores
from breedlens.queries import evaluation
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.made_up import make_timestamp

LABEL_PREDICTION_PAIRS = [(0, 0), (0, 1), (1, 1), (1, 1), (2, 0), (2, 1), (3, 3)]


def test_overall_metrics_match_spark_ml_when_a_class_is_never_predicted(spark):
    pairs_df = spark.createDataFrame(LABEL_PREDICTION_PAIRS, "label int, predicted int")
    evaluator_df = pairs_df.selectExpr(
        "double(label) AS label", "double(predicted) AS prediction"
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(evaluator_df)
        for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    ]
    assert expected == pytest.approx([4 / 7, 3 / 7, 4 / 7, 10 / 21])
    assert_rows_equal(metrics.overall_metrics(pairs_df), [(7, 4, *expected)])
    assert_rows_equal(metrics.overall_metrics(pairs_df.limit(0)), [(0,) * 6])


def test_report_rounds_half_up(spark):
    image_rows = [(str(index), "Pug", int(index >= 3), "val") for index in range(160)]
    score_rows = [
        (1, "m", 1, path, [1.0, 0.0, 0.0, 0.0], make_timestamp(0))
        for path, *_ in image_rows
    ]
    summary_df = reports.build_summary_lines(
        spark.createDataFrame(score_rows, schemas.INPUT_SCHEMAS["model_scores"]),
        spark.createDataFrame(image_rows, schemas.IMAGES_SCHEMA),
    )
    assert collect_sorted_rows(summary_df.select("report_line")) == [
        ("m - test accuracy: 0.0000 (0.00%)",),
        ("m - val accuracy: 0.0188 (1.88%)",),
    ]


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_approx_quantiles_are_observed_confidences_within_rank_tolerance(
    spark, data_dir
):
    confidences = defaultdict(list)
    for row in brute_force.table(data_dir, "model_scores"):
        if brute_force.is_valid_vector(row["probs"], 4):
            confidences[row["model"], row["epoch"]].append(max(row["probs"]))

    rows = evaluation.approx_confidence_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in confidences.items()
    )
    for model, epoch, count, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranked = enumerate(sorted(confidences[model, epoch]), 1)
            ranks = [rank for rank, value in ranked if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
def test_approx_distinct_count_is_exact_at_low_cardinality(spark, data_dir):
    paths_by_run = defaultdict(list)
    for row in brute_force.table(data_dir, "model_scores"):
        paths_by_run[row["run_id"]].append(row["image_file_path"])
    expected = [
        (run_id, len(paths), len(set(paths))) for run_id, paths in paths_by_run.items()
    ]
    assert_rows_equal(evaluation.approx_images_scored(spark, data_dir), expected)


def test_approx_distinct_count_is_close_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    distinct_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "1 AS run_id", "string(id) AS image_file_path"
    )
    estimate = scores.approx_images_per_run(distinct_df).first().approx_images
    assert estimate == pytest.approx(200_000, rel=0.03)
    duplicated_df = distinct_df.union(distinct_df.limit(70_000)).repartition(7)
    assert scores.approx_images_per_run(duplicated_df).first().approx_images == estimate
