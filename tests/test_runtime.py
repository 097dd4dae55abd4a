import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tastemill import runtime


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = runtime.create_scratch_folder(spark)
    assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = runtime.create_scratch_folder(spark)
    with runtime.scratch_scope():
        outer_dir = runtime.create_scratch_folder(spark)
        with runtime.scratch_scope():
            thread_dirs = runtime.concurrently(
                spark, lambda _: runtime.create_scratch_folder(spark), range(2)
            )
            assert all(map(os.path.isdir, thread_dirs))
        assert not any(map(os.path.exists, thread_dirs))
        assert os.path.isdir(outer_dir)
    assert not os.path.exists(outer_dir)
    assert os.path.isdir(unscoped_dir)


def test_store_returns_dataframe_and_metrics(frame):
    stored_df, metrics = runtime.store(
        frame([(1,), (None,), (5,)], "x int"), top=F.max("x")
    )
    assert metrics == {"n_rows": 3, "top": 5}
    assert stored_df.count() == 3


def test_store_handles_empty_dataframe(frame):
    stored_df, metrics = runtime.store(frame([], "x int"), top=F.max("x"))
    assert metrics == {"n_rows": 0, "top": None}
    assert stored_df.collect() == []


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize(("work", "n_tasks"), [(0, 1), (25, 2), (300, 4), (1001, 11)])
def test_task_count_targets_cluster_parallelism_within_task_size_limits(
    spark, work, n_tasks
):
    assert (
        runtime.compute_task_count(spark, work, least_per_task=10, most_per_task=100)
        == n_tasks
    )


@pytest.mark.parametrize("write", [runtime.materialize, runtime.store])
def test_materialization_removes_shuffle_files_and_restores_config(spark, write):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    session = spark.newSession()
    files_before = list_shuffle_files()
    write(session.range(1000, numPartitions=3).repartition(2, "id"))
    # Poll because Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
