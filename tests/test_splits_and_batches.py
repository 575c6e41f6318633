from collections import Counter
from math import sqrt

import numpy as np
import pytest

from breedlens.operators import batching, splits, weights
from breedlens.queries import dataset, training_data
from breedlens.schemas import PATH
from tests import brute_force
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql


def create_labels_df(spark, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(enumerate(labels), "id bigint, label int")


def get_train_paths(data_dir):
    rows = brute_force.table(data_dir, "dataset_splits")
    return sorted({row[PATH] for row in rows if row["split"] == "train"})


def test_four_balanced_classes_split_into_350_75_75(spark):
    split_df = splits.assign_splits(
        create_labels_df(spark, dict.fromkeys(range(4), 500)), ["id"]
    )
    sizes = {"train": 350, "val": 75, "test": 75}
    expected = [(label, *entry) for label in range(4) for entry in sizes.items()]
    assert_rows_equal(split_df.groupBy("label", "split").count(), expected)
    assert_rows_equal(
        weights.compute_class_weights(split_df),
        [(label, 350, 1.0) for label in range(4)],
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {0: 1},
        {0: 1, 1: 1},
        {3: 2, -1: 2, 9: 2},
        {0: 997, 1: 1, 2: 3},
        dict.fromkeys(range(37), 1),
    ],
)
def test_split_sizes_use_largest_remainder_method(spark, sizes):
    rows = splits.assign_splits(create_labels_df(spark, sizes), ["id"]).collect()
    assert Counter(row[1:] for row in rows) == brute_force.split_sizes(sizes)
    assert sorted(row.id for row in rows) == list(range(sum(sizes.values())))


@pytest.mark.parametrize("few_classes", [splits.FEW_CLASSES, 2])
def test_quotas_are_exact_for_trillions_of_rows_in_few_or_many_classes(
    spark, monkeypatch, few_classes
):
    monkeypatch.setattr(splits, "FEW_CLASSES", few_classes)
    sizes = {0: 10**13 + 1, 1: 3 * 10**12 + 7} | dict.fromkeys(range(2, 30), 11)
    quotas_df = splits.split_quotas(
        spark.createDataFrame(sizes.items(), "label int, n_rows bigint")
    )
    expected = brute_force.split_sizes(sizes)
    split_names = "train", "val", "test"
    assert_rows_equal(
        quotas_df,
        [(label, *(expected[label, name] for name in split_names)) for label in sizes],
    )


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = create_labels_df(spark, {0: 200, 1: 100, None: 10})
    baseline = collect_sorted_rows(splits.assign_splits(df, ["id"]))
    assert len(baseline) == 310
    assert_rows_equal(
        splits.assign_splits(df.orderBy(df.id.desc()).repartition(5), ["id"]), baseline
    )
    assert collect_sorted_rows(splits.assign_splits(df, ["id"], seed=43)) != baseline


def test_custom_split_ratios(spark):
    ratios = splits.SplitRatios(80, 0, 20)
    split_df = splits.assign_splits(
        create_labels_df(spark, {0: 50}), ["id"], shares=ratios
    )
    assert_rows_equal(split_df.groupBy("split").count(), [("train", 40), ("test", 10)])
    with pytest.raises(ValueError, match="100"):
        splits.SplitRatios(70, 20, 20)


def test_stratified_split_query_assigns_every_sample(spark, small_dir):
    samples = brute_force.table(small_dir, "image_features")
    rows = dataset.stratified_split(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s["sample_id"], s["label"]) for s in samples
    )
    expected = brute_force.split_sizes(Counter(sample["label"] for sample in samples))
    assert Counter(row[1:] for row in rows) == expected


def test_stable_split_approximates_ratios_and_keeps_assignments_as_data_grows(spark):
    def get_assignments(count):
        images_df = spark.range(count).selectExpr(f"concat('a/', id, '.jpg') AS {PATH}")
        return dict(splits.assign_stable_splits(images_df).collect())

    before = get_assignments(500)
    after = get_assignments(10_000)
    assert before.items() <= after.items()
    sizes = Counter(after.values())
    for name, ratio in {"train": 0.7, "val": 0.15, "test": 0.15}.items():
        assert abs(sizes[name] - 10_000 * ratio) <= 4 * sqrt(
            10_000 * ratio * (1 - ratio)
        )


def test_stable_split_query_assigns_one_split_per_path_across_labels(
    spark, awkward_dir
):
    split_df = dataset.approx_stable_split(spark, awkward_dir)
    expected_sql = (
        f"WITH {dataset.USABLE_ROWS_SQL} SELECT DISTINCT {PATH}, label FROM usable"
    )
    assert_rows_equal(
        split_df.drop("split"), collect_sorted_rows(run_sql(expected_sql, awkward_dir))
    )
    assert (
        split_df.drop("label").distinct().count()
        == split_df.select(PATH).distinct().count()
    )


def test_load_split_rejects_unknown_split_name(spark, tiny_dir):
    with pytest.raises(ValueError, match="'Train'"):
        training_data.load_split(spark, tiny_dir, "Train")


def test_weights_are_keyed_by_label_value(spark):
    train_df = create_labels_df(spark, {0: 350, 2: 350, 5: 349, 9: 350}).selectExpr(
        "*", "'train' AS split"
    )
    expected = {0: 1399 / 1400, 2: 1399 / 1400, 5: 1399 / 1396}
    assert weights.model_class_weights(train_df, n_classes=6) == pytest.approx(expected)


def test_each_epoch_shuffles_all_training_paths_independently(spark, small_dir):
    paths = get_train_paths(small_dir)
    rows = collect_sorted_rows(training_data.epoch_shuffle(spark, small_dir))
    assert [row[:2] for row in rows] == [
        (epoch, path) for epoch in range(1, 11) for path in paths
    ]
    assert all(batch_no == pos // 16 for *_, pos, batch_no in rows)

    positions = np.array([row[2] for row in rows]).reshape(10, -1)
    assert (np.sort(positions) == np.arange(len(paths))).all()
    correlations = np.corrcoef([*positions, np.arange(len(paths))]) - np.eye(11)
    assert np.abs(correlations).max() < 4 / sqrt(len(paths))


def test_epoch_order_is_independent_of_split_assignment(spark):
    images_df = spark.range(2000).selectExpr(
        f"string(id) AS {PATH}", "int(id % 2) AS label"
    )
    split_df = splits.assign_splits(images_df, [PATH])
    batched_df = batching.shuffle_into_batches(
        batching.expand_training_epochs(split_df, 1)
    ).join(split_df, PATH)
    assert abs(batched_df.corr("pos", "label")) < 4 / sqrt(1400)


def test_expand_training_epochs_rejects_zero_epochs(spark):
    with pytest.raises(ValueError, match="epoch"):
        batching.expand_training_epochs(spark.range(1), 0)


def test_augmentation_params_are_uniform_independent_and_in_range(spark, small_dir):
    rows = collect_sorted_rows(training_data.augment_params(spark, small_dir))
    paths = get_train_paths(small_dir)
    assert [row[:2] for row in rows] == [
        (path, epoch) for path in paths for epoch in range(1, 11)
    ]

    values = np.array([row[2:] for row in rows], float)
    tolerance = 1 / sqrt(len(rows))
    normalized = (values[:, :6] - [-30, -0.3, -0.3, -0.3, 0.7, 0.7]) / [60, *[0.6] * 5]
    assert 0 <= normalized.min() and normalized.max() <= 1
    assert (
        np.abs(np.sort(normalized, axis=0).T - np.linspace(0, 1, len(rows))).max()
        < 3 * tolerance
    )
    assert abs(values[:, 6].mean() - 0.5) < 3 * tolerance
    assert np.abs(np.corrcoef(values.T) - np.eye(7)).max() < 5 * tolerance
