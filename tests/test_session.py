from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from signalmill.session import scratch_folder, settings, get_checkpoint_dir


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_overlapping_contexts_do_not_leak_settings(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(settings(spark, {key: "1"}))
        second_stack.enter_context(settings(spark, {key: "2"}))
        first_stack.close()
        assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "job")
    second_path = scratch_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
