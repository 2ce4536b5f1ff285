"""Tests for session configuration, the shared directory and concurrent jobs."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from marketloom import session


def test_checkpoints_are_written_to_shared_directory(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = session.checkpoint(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5
    assert Path(session.new_work_dir(spark, "marts")).parent == shared_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
@pytest.mark.parametrize("local_only", [session.shared_folder])
def test_cluster_session_does_not_fall_back_to_local_storage(master, local_only):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(session.SettingError):
        local_only(mock_spark)


def test_temporary_defaults_preserve_existing_config_and_revert_on_exit(
    spark, configure
):
    configure("test.chosen", "own")
    with session.temporary_defaults(
        spark, {"test.chosen": "default", "test.open": "default"}
    ):
        assert (spark.conf.get("test.chosen"), spark.conf.get("test.open")) == (
            "own",
            "default",
        )
    assert (spark.conf.get("test.chosen"), spark.conf.get("test.open", None)) == (
        "own",
        None,
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [lambda: 1 / 0, slow_job])
    assert completed == ["slow"]
