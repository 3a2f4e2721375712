"""Tests for the shared scratch directory and concurrent Spark actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from dockline.errors import DocklineError
from dockline.session import run_concurrently, materialize, get_shared_folder


def create_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_directory():
    spark = create_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_directory(master):
    with pytest.raises(DocklineError, match="spark.checkpoint.dir"):
        get_shared_folder(create_session(master))


def test_local_session_uses_temporary_directory(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(create_session("local[2]")).startswith(str(tmp_path))


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(5).selectExpr("uuid() AS token"))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )
    assert df.count() == 5


def test_concurrent_actions_complete_when_one_fails(spark):
    completed_counts = []

    def count_or_fail(num_rows):
        if num_rows == 0:
            raise ZeroDivisionError
        completed_counts.append(spark.range(num_rows).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, count_or_fail, range(3))
    assert sorted(completed_counts) == [1, 2]
