"""Test published tables, batch tables and scratch storage, with a focus on failure handling."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.support import (
    assert_same_rows,
    with_task_failure,
    sorted_rows,
    count_scanned_rows,
    table,
)
from toolscape.session import run_concurrently
from toolscape.sources.batches import BatchTable
from toolscape.sources.files import Folder
from toolscape.sources.keyed import BucketedKeyedTable
from toolscape.sources.parquet import publish, read_table
from toolscape.sources.scratch import materialize, scratch_path, scratch_scope, store
from toolscape.sources.tables import create_small_table


def test_publish_writes_standard_snappy_parquet(spark, tmp_path):
    path = tmp_path / "new" / "parents" / "t.parquet"
    df = table(spark, "listings", odd_tables.listings())
    published = publish(df, path)
    assert_same_rows(pq.read_table(path).select(df.columns), df)
    part_files = list(path.glob("*.parquet"))
    assert {
        pq.read_metadata(part).row_group(0).column(0).compression for part in part_files
    } == {"SNAPPY"}
    assert (published.row_count, published.byte_count) == (
        df.count(),
        sum(part.stat().st_size for part in part_files),
    )


def test_failed_write_preserves_existing_table_and_cleans_up(spark, tmp_path):
    publish(spark.range(2), tmp_path / "t")
    with pytest.raises(Exception, match="broken task"):
        publish(with_task_failure(spark.range(5)), tmp_path / "t")
    assert sorted_rows(read_table(spark, tmp_path / "t")) == [(0,), (1,)]
    assert os.listdir(tmp_path) == ["t"]


def test_publish_can_overwrite_its_source_and_retains_previous_version(spark, tmp_path):
    original = publish(spark.range(3), tmp_path / "t")
    assert sorted_rows(
        publish(original.rows.filter("id > 1"), tmp_path / "t").rows
    ) == [(2,)]
    (backup_path,) = (tmp_path / "_previous" / "t").iterdir()
    assert read_table(spark, backup_path).count() == 3


def test_publish_replaces_table_only_when_rows_change(spark, tmp_path):
    def make_df(*row):
        return create_small_table(spark, [row], "a int, b int")

    for _ in range(2):
        publish(make_df(1, None), tmp_path / "t")
    assert os.listdir(tmp_path) == ["t"]
    assert sorted_rows(publish(make_df(None, 1), tmp_path / "t").rows) == [(None, 1)]


@pytest.mark.parametrize("failure", [OSError, SystemExit])
def test_failed_or_interrupted_swap_does_not_lose_data(
    spark, tmp_path, monkeypatch, failure
):
    publish(spark.range(1), tmp_path / "t")
    original_move_to = Folder.move_to

    def fail_on_staging_move(source: Folder, target: Folder) -> None:
        if "_staging" in source.path:
            raise failure
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(failure):
        patch.setattr(Folder, "move_to", fail_on_staging_move)
        publish(spark.range(2), tmp_path / "t")
    assert read_table(spark, tmp_path / "t").count() == 1
    assert publish(spark.range(3), tmp_path / "t").row_count == 3
    assert "outgoing" not in os.listdir(tmp_path / "_previous" / "t")


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        BucketedKeyedTable(spark, tmp_path / "t", ["k"]).read()


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path)
    batch_table.append(0, spark.range(2))
    batch_table.append(0, spark.range(9))
    with pytest.raises(Exception, match="broken task"):
        batch_table.append(1, with_task_failure(spark.range(9)))
    assert (os.listdir(tmp_path), sorted_rows(batch_table.read())) == (
        ["batch=0"],
        [(0,), (1,)],
    )


def test_keyed_table_keeps_latest_version_after_compaction(either, tmp_path):
    def make_df(*rows):
        return create_small_table(either, rows, "k string, version int")

    keyed_table = BucketedKeyedTable(either, tmp_path, ["k"], compact_after=2)
    keyed_table.seed(make_df(("a", 5), ("b", None), (None, 1)))
    keyed_table.merge(0, make_df(("a", 4), ("b", 1), ("c", 2), ("c", 3)), ["version"])
    assert sorted_rows(keyed_table.changes(0)) == [
        ("b", None, -1),
        ("b", 1, 1),
        ("c", 3, 1),
    ]
    keyed_table.merge(1, make_df((None, 2), ("c", 3)), ["version"])
    keyed_table.merge(2, make_df(("c", 1), ("a", 6)), ["version"])
    assert sorted_rows(keyed_table.read()) == [(None, 2), ("a", 6), ("b", 1), ("c", 3)]
    assert (tmp_path / "snapshots" / "buckets=16" / "batch=1").exists()


def test_merge_reads_and_compacts_only_affected_buckets(spark, tmp_path):
    df = spark.range(16_000).selectExpr("string(id) AS k", "0 AS version")
    keyed_table = BucketedKeyedTable(spark, tmp_path, ["k"], compact_after=1)
    keyed_table.seed(df)
    update_df = df.filter("k = '7'").withColumn("version", df.version + 1)
    assert 0 < count_scanned_rows(keyed_table.lookup(store(update_df))) < 1500
    assert keyed_table.lookup(store(df.filter("k < 2000"))).count() == 2000

    files_before = set(tmp_path.glob("snapshots/*/*/_bucket=[0-9]*/*.parquet"))
    keyed_table.merge(0, update_df, ["version"])
    files_after = set(tmp_path.glob("snapshots/*/*/_bucket=[0-9]*/*.parquet"))
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        16,
        16,
        1,
    )
    assert sorted_rows(keyed_table.read().groupBy("version").count()) == [
        (0, 15_999),
        (1, 1),
    ]


def test_new_session_detects_buckets_and_preserves_existing_files(spark, tmp_path):
    BucketedKeyedTable(spark, tmp_path, ["id"]).seed(
        spark.range(99).selectExpr("id", "0 AS version")
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 17)
    keyed_table = BucketedKeyedTable(new_session, tmp_path, ["id"], compact_after=1)
    keyed_table.merge(
        0, new_session.range(5).selectExpr("id", "1 AS version"), ["version"]
    )
    assert sorted_rows(keyed_table.read().groupBy("version").count()) == [
        (0, 94),
        (1, 5),
    ]
    assert files_before < set(tmp_path.rglob("*.parquet"))


def test_batch_ids_must_increase(spark, tmp_path):
    keyed_table = BucketedKeyedTable(spark, tmp_path, ["id"])
    keyed_table.put(5, spark.range(1))
    with pytest.raises(ValueError, match="must rise"):
        keyed_table.put(4, spark.range(1))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        results = run_concurrently(
            spark, {"in a thread": lambda: materialize(spark.range(1))}
        )
        scratch_file = Folder(spark, results["in a thread"].inputFiles()[0])
        assert scratch_file.exists()
    assert scratch_file.path.startswith(
        Folder(spark, spark.conf.get("spark.checkpoint.dir")).path
    )
    assert not scratch_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
