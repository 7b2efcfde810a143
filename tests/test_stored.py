"""Tests for stored outputs and the shared scratch folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelrank import filesystem, workspace
from reelrank.sources.stored import StoredTable, VersionedFolder
from reelrank.workspace import summary_frame
from tests.support.tables import collect_sorted_rows

SCHEMA = "key INT, value STRING"


def test_uncommitted_version_is_ignored_and_does_not_block_retry(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))

    def fail_mid_write(path):
        filesystem.touch(spark, f"{path}/half-written")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        versions.ensure(fail_mid_write)
    assert versions.latest() is None

    path = versions.ensure(lambda path: filesystem.touch(spark, f"{path}/whole"))
    assert filesystem.list_names(spark, path) == ["_SUCCESS", "whole"]
    assert versions.ensure(fail_mid_write) == path
    assert [filesystem.list_names(spark, x) for x in versions.superseded()] == [
        ["half-written"]
    ]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.replace(summary_frame(spark, [(1, "a"), (2, "b")], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("string"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    table.replace(table.read().filter("key = 2"))
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path), SCHEMA).read()) == [
        (2, "b")
    ]


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_batch_writes_are_idempotent_and_survive_compaction(spark, tmp_path, keys):
    table = StoredTable(spark, str(tmp_path), SCHEMA, keys, compact_after=2)
    added_rows = []
    batches = [[(1, "a"), (2, "b")], [(2, None)], [], [(1, "c"), (3, "d")], [(3, "e")]]
    for batch_id, batch in enumerate(batches):
        table.add(summary_frame(spark, batch, SCHEMA), batch_id)
        table.add(summary_frame(spark, [(9, "delivered again")], SCHEMA), batch_id)
        added_rows += batch
        expected = dict(added_rows).items() if keys else added_rows
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            summary_frame(spark, expected, SCHEMA)
        )
        active_versions = {Path(name).parent.name for name in table.read().inputFiles()}
        assert len(active_versions) <= 2
        all_versions = {path.name for path in tmp_path.glob("*/v*")}
        assert {
            Path(path).name for path in table.superseded()
        } == all_versions - active_versions


def test_temporary_scratch_removes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.temporary_scratch(spark):
        temp_files = workspace.materialize(outer_df).inputFiles()
        assert all(filesystem.exists(spark, name) for name in temp_files)
    assert temp_files and not any(filesystem.exists(spark, name) for name in temp_files)
    assert outer_df.count() == 3


def make_stub_session(master, conf):
    """Build a SparkSession stub with only the attributes needed to resolve the shared folder."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert workspace.scratch_path(session, "table").startswith("hdfs:///shared/table-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session(master, {}))
