from unittest.mock import Mock

import pytest

from varve.session import (
    checkpoint_partitions,
    materialize,
    run_concurrently,
    get_shared_dir,
)


def test_intermediate_data_is_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in file_path
        for file_path in materialize(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in checkpoint_partitions(spark.range(3)).rdd.toDebugString().decode()
    )
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_dir():
    mock_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///scratch/"
    assert get_shared_dir(mock_spark) == "hdfs:///scratch"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), [300, 1, 20]
    ) == [300, 1, 20]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
