"""Tables in a store are published together in one atomic commit."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from skyledger import Database, Store, filesystem
from skyledger.plans.scratch import (
    IterationCheckpoints,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_folder,
)
from skyledger.sources import store as store_module
from skyledger.sources.statistics import STATISTICS_TABLE, publish_with_statistics
from tests.harness import assert_same_rows, create_dataframe, collect_rows


def test_failed_publish_preserves_old_tables_and_retry_replaces_them(spark, tmp_path):
    output_dir = str(tmp_path)
    Store(spark, output_dir).publish(a=spark.range(1), b=spark.range(1))
    with pytest.raises(PySparkException):
        Store(spark, output_dir).publish(
            a=spark.range(2), b=spark.range(2).where("assert_true(id < 0) IS NULL")
        )
    assert [Store(spark, output_dir).read(name).count() for name in "ab"] == [1, 1]
    Store(spark, output_dir).publish(a=spark.range(3), b=spark.range(3))
    assert [Store(spark, output_dir).read(name).count() for name in "ab"] == [3, 3]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish(a=spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(a=spark.range(2))
    assert Store(spark, str(tmp_path)).read("a").count() == 1


def test_compaction_preserves_appends_and_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_ADDITIONS", 2)
    initial_df = create_dataframe(
        spark, "k int, v string", [(1, "old"), (2, "old"), (3, "old")]
    )
    store = Store(spark, str(tmp_path)).publish(merged=initial_df, appended=initial_df)
    batches = [
        [(1, "new", False), (4, "new", False)],
        [(2, None, True), (4, None, True)],
        [(4, "back", False)],
    ]
    for batch in batches:
        changes_df = create_dataframe(spark, "k int, v string, gone boolean", batch)
        with store.new_version(keep=True) as version:
            version.merge("merged", changes_df, key=["k"], deleted="gone")
            version.append("appended", changes_df.drop("gone"))
    reopened_store = Store(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(reopened_store.read("merged")),
        [(1, "new"), (3, "old"), (4, "back")],
    )
    assert reopened_store.read("appended").count() == 8
    assert len(reopened_store.listings["merged"].additions) == 1


def test_compacts_only_recent_appends_and_appended_table_has_no_single_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_ADDITIONS", 1)
    store = Store(spark, str(tmp_path)).publish(a=spark.range(1))
    oldest_additions = []
    for row_id in range(1, 8):
        with store.new_version(keep=True) as version:
            version.append("a", spark.range(row_id, row_id + 1, numPartitions=1))
        oldest_additions.append(store.listings["a"].additions[0])
    assert len(set(oldest_additions[3:])) == 1 and store.listings["a"].levels == [
        2,
        1,
        0,
    ]
    assert_same_rows(collect_rows(store.read("a")), collect_rows(spark.range(8)))
    with pytest.raises(ValueError, match="No single folder"):
        store.folder("a")


def test_statistics_are_published_in_same_version_as_tables(spark, tmp_path):
    publish_with_statistics(Store(spark, str(tmp_path)), {"a": spark.range(3)})
    assert collect_rows(
        Store(spark, str(tmp_path), version=1).read(STATISTICS_TABLE)
    ) == [("a", 3)]


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpoints = IterationCheckpoints(spark)
    state_df = spark.range(1)
    files = []
    for _ in range(3):
        with checkpoints.next():
            state_df = materialize(state_df.selectExpr("id + 1 AS id"))
        files.append(state_df.inputFiles()[0])
    assert [filesystem.exists(spark, file) for file in files] == [False, False, True]
    assert collect_rows(state_df) == [(3,)]


def test_output_is_readable_as_source_and_isolated_from_upstream_changes(
    tiny, tmp_path
):
    upstream_dir = str(tmp_path / "first")
    downstream_dir = str(tmp_path / "second")
    Store(tiny.spark, upstream_dir).publish(
        base=tiny.db.origin, tickets=tiny.db.tickets.where("id < 3")
    )
    origin = Database.open(tiny.spark, upstream_dir).origin
    Store(tiny.spark, downstream_dir).publish(
        base=origin, planes=tiny.db.planes.where("id = 1")
    )
    Store(tiny.spark, upstream_dir).publish(
        base=tiny.db.origin, tickets=tiny.db.tickets.limit(0)
    )
    db = Database.open(tiny.spark, downstream_dir)
    assert (db.planes.count(), db.tickets.count(), db.flights.count()) == (1, 2, 7)
    with pytest.raises(ValueError, match="must differ"):
        Store(tiny.spark, upstream_dir).publish(base=origin, planes=db.planes)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = materialize_all(a=spark.range(1), b=spark.range(2))
        files = [file for df in scoped_dfs.values() for file in df.inputFiles()]
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
