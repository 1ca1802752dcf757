"""Tests for checkpoint and work folders, concurrent actions and temporary config overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from scrapledger import session


def mock_session(master: str, folder: str | None = None) -> Mock:
    """Return a mock SparkSession whose context has no checkpoint directory yet."""
    spark = Mock(conf={session.CHECKPOINT_SETTING: folder})
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_folders_are_unique_under_configured_folder():
    spark = mock_session("yarn", "hdfs:///shared/")
    first, second = (session.work_folder(spark, "gold") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs:///shared/gold-")
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_only_local_session_falls_back_to_temp_folder():
    assert Path(session.shared_folder(mock_session("local[4]"))).is_dir()
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.shared_folder(mock_session("yarn"))


def test_checkpoints_are_written_to_shared_folder(spark):
    assert session.materialize(spark.range(3)).count() == 3
    assert session.shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_changed_settings_are_restored_on_exit(spark):
    with session.changed_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.unset": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.unset", None) is None
