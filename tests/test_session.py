import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from firmwatch.functions.markup import strip_markup
from firmwatch.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    run_concurrently,
    get_shared_dir,
)


def make_mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session(master, {}))


def test_checkpointed_df_can_be_joined_to_source(spark):
    source_df = spark.range(3)
    checkpointed_df = checkpoint(source_df)
    assert (
        source_df.join(checkpointed_df, source_df.id < checkpointed_df.id).count() == 3
    )


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    def get_job_group():
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    def run_in_job_group():
        spark.sparkContext.setJobGroup("monthly", "a refresh")
        return run_concurrently(spark, [get_job_group, spark.range(3).count])

    assert run_concurrently(spark, [run_in_job_group]) == [["monthly", 3]]


def test_pickled_task_functions_run_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(b'<p>a</p>'), 'firmwatch' in sys.modules)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(strip_markup),
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.split() == [b"a", b"False"]
