import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tastemill.sources.files import HadoopFileSystem
from tastemill.sources.warehouse import MIN_COMMITS_FOR_SPARK_JOB, Warehouse
from tests.support import collect_sorted, stopped_at


@pytest.fixture
def numbers(frame):
    return lambda *values: frame([(value,) for value in values], "x int")


def test_read_returns_latest_replace_and_subsequent_appends(warehouse, numbers):
    table = warehouse["t"]
    first_commit = table.replace(numbers(1))
    table.append(numbers(2))
    snapshot_df = table.read()
    table.replace(numbers(3))
    table.append(numbers(4), top=F.max("x"))
    assert collect_sorted(table.read()) == [(3,), (4,)]
    assert collect_sorted(snapshot_df) == [(1,), (2,)]
    assert collect_sorted(table.read([first_commit])) == [(1,)]
    assert (table.version(), table.fact("top"), table.fact("absent", "default")) == (
        4,
        4,
        "default",
    )


def test_append_supersedes_earlier_append_with_same_label(warehouse, numbers):
    table = warehouse["t"]
    table.append(numbers(1), "monday")
    table.append(numbers(2), "tuesday")
    table.note("wednesday")
    table.append(numbers(3), "monday")
    assert collect_sorted(table.read()) == [(2,), (3,)]


def test_uncommitted_write_is_not_visible(warehouse, numbers):
    table = warehouse["t"]
    table.replace(numbers(1))
    with stopped_at(lambda *_: True):
        table.replace(numbers(2))
    assert collect_sorted(table.read()) == [(1,)]
    (orphan_dir,) = table.unused_folders()
    assert collect_sorted(warehouse.spark.read.parquet(orphan_dir)) == [(2,)]


def test_partitions_written_together_are_committed_separately(warehouse, frame):
    table = warehouse["t"]
    partitions, metrics = table.write_parts(
        frame([("a", 1), ("b", 2), ("b", 3)], "part string, x int"), "part"
    )
    assert (metrics["n_rows"], table.exists()) == (3, False)
    table.append(partitions["b"])
    assert collect_sorted(table.read()) == [(2,), (3,)]
    assert table.unused_folders() == [partitions["a"].path]


def test_drop_removes_table_without_deleting_files(warehouse, numbers):
    warehouse["t"].replace(numbers(1), "label")
    files = set(Path(warehouse.location).rglob("*"))
    warehouse["t"].drop()
    assert (warehouse.table_names(), warehouse["t"].find("label")) == ([], None)
    assert files <= set(Path(warehouse.location).rglob("*"))
    with pytest.raises(FileNotFoundError):
        warehouse["t"].read()


def test_tables_are_visible_to_other_readers_and_in_warehouse_copies(
    spark, warehouse, numbers, tmp_path
):
    reader = Warehouse(spark, warehouse.location)
    assert not reader["a"].exists()
    warehouse.publish_all(a=numbers(1, 2), b=numbers(2, 3))
    assert collect_sorted(reader.sql("SELECT x FROM a JOIN b USING (x)")) == [(2,)]
    warehouse_copy = Warehouse(
        spark, str(shutil.copytree(warehouse.location, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in warehouse_copy["a"].read().inputFiles())


def test_long_commit_log_is_read_in_one_spark_job(spark, warehouse, monkeypatch):
    table = warehouse["long"].create_if_absent("n int")
    reader = Warehouse(spark, warehouse.location)["long"]
    table.note("forgotten", colour="red")
    assert reader.fact("colour") == "red"
    table.create("n int")
    for batch_id in range(MIN_COMMITS_FOR_SPARK_JOB + 1):
        table.note(f"batch {batch_id % 50}", last_batch=batch_id)

    monkeypatch.delattr(HadoopFileSystem, "first_line")
    assert reader.history() == table.history() and reader.current() == table.current()
    assert (reader.fact("last_batch"), reader.find("batch 3").facts["last_batch"]) == (
        MIN_COMMITS_FOR_SPARK_JOB,
        53,
    )
    assert reader.find("forgotten") is None and reader.fact("colour") is None
