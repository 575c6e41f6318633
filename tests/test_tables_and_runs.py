import os
from glob import glob
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from breedlens import runtime
from breedlens.sources import storage
from breedlens.sources.storage import make_new_folder, scratch_folder
from breedlens.sources.tables import Table
from breedlens.sources.workspace import Workspace
from tests.comparing import assert_rows_equal, get_logged_metrics


def test_replace_overwrites_all_rows_and_keeps_declared_schema(spark, workspace):
    table = workspace.table("numbers", "id int")
    assert not table.exists() and table.read().isEmpty()
    assert table.replace(spark.range(5)) == 5
    assert table.replace(spark.range(8, 10).withColumn("extra", F.lit(1))) == 2
    table.create()
    assert table.read().dtypes == [("id", "int")]
    assert_rows_equal(table.read(), [(8,), (9,)])
    assert len(table.superseded()) == 1


def test_failed_write_preserves_existing_data(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    table.replace(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df)
        assert_rows_equal(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 3))
    assert table.read().count() == 3


def test_replace_accepts_dataframe_derived_from_same_table(spark, workspace):
    table = workspace.table("numbers", "id bigint")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert_rows_equal(snapshot_df, [(0,), (1,)])


def test_upserts_merge_idempotently_per_tag_across_compaction(spark, workspace):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = workspace.table("totals", "id bigint, n bigint", sum_by_id)
    increments_df = spark.range(2).withColumn("n", F.lit(1))
    for tag in ["a-1", "a-1", "a-2", "a-3", "a-3", "a-4", "a-1"]:
        table.append(increments_df, tag, compact_at=2)
    assert_rows_equal(table.read(), [(0, 4), (1, 4)])
    assert len(table.superseded()) == 2


def inject_during_compaction(monkeypatch, callback):
    """Schedule ``callback`` to run once, between the next compaction's rewrite and its commit."""
    original_write = storage.write_if_absent
    pending = [callback]

    def write_after_callback(*args):
        while pending:
            pending.pop()()
        return original_write(*args)

    monkeypatch.setattr(storage, "write_if_absent", write_after_callback)


@pytest.mark.parametrize("rival_compacts_at", [None, 1])
def test_append_during_compaction_is_applied_exactly_once(
    workspace, monkeypatch, rival_compacts_at
):
    writer_a = workspace.table("numbers", "id int")
    writer_b = Workspace(workspace.spark, workspace.root).table("numbers", "id int")
    inject_during_compaction(
        monkeypatch, lambda: writer_b.append([{"id": 9}], "b-0", rival_compacts_at)
    )
    for i in range(6):
        writer_a.append([{"id": i}], f"a-{i}", compact_at=2)
        assert writer_a.read().count() == i + 1 + (i >= 2)
    assert_rows_equal(writer_b.read(), [(i,) for i in (0, 1, 2, 3, 4, 5, 9)])
    assert writer_b.holds("b-0") and writer_b.holds("a-0") and not writer_b.holds("b-1")


def test_replace_during_compaction_is_not_reverted(workspace, monkeypatch):
    table = workspace.table("numbers", "id int")
    inject_during_compaction(monkeypatch, lambda: table.replace([{"id": 9}]))
    for i in range(3):
        table.append([{"id": i}], compact_at=2)
    assert_rows_equal(table.read(), [(9,)])


def test_listing_size_and_write_amplification_stay_bounded_over_200_appends(
    workspace, monkeypatch
):
    Workspace(workspace.spark, workspace.root).table("numbers", "id int").append(
        [{"id": -1}]
    )
    table = workspace.table("numbers", "id int")
    original_save = Table._save_frame
    rewritten_counts = []
    (previous_run_entry,) = os.listdir(table.path)
    monkeypatch.setattr(
        Table,
        "_save_frame",
        lambda *args: rewritten_counts.append(original_save(*args)),
    )
    for i in range(200):
        table.append([{"id": i}], f"a-{i}", compact_at=12)
        assert len(glob(f"{table.path}/*")) <= 3 * 12
    assert sum(rewritten_counts) < 3 * 200
    assert_rows_equal(table.read(), [(i,) for i in range(-1, 200)])
    assert f"{table.path}/{previous_run_entry}" in table.superseded()


def test_reading_missing_table_without_schema_raises(workspace):
    with pytest.raises(FileNotFoundError):
        workspace.table("nothing").read()


def test_failed_stage_is_logged_and_scratch_folder_is_removed(spark, workspace):
    with pytest.raises(RuntimeError), workspace.run(3) as run, run.stage("work"):
        scratch_file = run.stash(spark.range(1)).inputFiles()[0].removeprefix("file:")
        assert os.path.exists(scratch_file)
        run.record("work", rows=5, unknown=None)
        raise RuntimeError
    assert not os.path.exists(scratch_file)
    assert get_logged_metrics(workspace.run(3), "work") == {
        "started": 1,
        "rows": 5,
        "failed": 1,
    }
    assert workspace.run(3).finished_stages() == set()


def test_scratch_folder_never_reuses_or_deletes_existing_paths(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(FileExistsError):
        make_new_folder(spark, str(tmp_path))
    with scratch_folder(spark, str(tmp_path)) as scratch_dir:
        assert os.listdir(scratch_dir) == []
    assert os.listdir(tmp_path) == ["kept"]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.get_shared_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session({}))
