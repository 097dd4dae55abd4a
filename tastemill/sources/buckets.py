"""Bucketed Parquet folders, which can be joined on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each folder is registered as an external table just long enough
to write it or plan its scan. No persistent metastore is needed, and dropping the table leaves its files intact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.runtime import observe_metrics
from tastemill.sources.files import HadoopFileSystem


class BucketSpec(NamedTuple):
    """A layout that hashes rows by ``key`` into ``count`` buckets, each sorted by ``key``."""

    key: str
    count: int

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into one partition per bucket."""
        return rows.repartition(self.count, self.key)

    def labels(self, spark: SparkSession) -> list[int]:
        """Return one ``int`` key that hashes to each bucket, in ascending order."""
        candidates = spark.range(64 * self.count, numPartitions=1).selectExpr(
            "id", f"pmod(hash(int(id)), {self.count}) b"
        )
        return sorted(label for _, label in candidates.groupBy("b").min("id").collect())

    def write(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        **measures: Column,
    ) -> dict[str, Any]:
        """Like :func:`tastemill.runtime.write_measured`, but bucketed. Expects one input partition per bucket."""
        observed_df, observation = observe_metrics(rows, **measures)
        writer = observed_df.write.bucketBy(self.count, self.key).sortBy(self.key)
        location = HadoopFileSystem(rows.sparkSession, path).absolute(path)
        with _temporary_table(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=list(partition_by) or None,
                path=location,
            )
        return observation.get

    def append(self, rows: DataFrame, path: str) -> None:
        """Append rows with any partitioning to a folder created by :meth:`write`."""
        fs = HadoopFileSystem(rows.sparkSession, path)
        staging_path = f"{path}-{uuid.uuid4().hex}"
        self.write(self.spread(rows), staging_path)
        for file in fs.data_files(staging_path):
            fs.publish(file.path, f"{path}/{file.name}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder created by :meth:`write`, or one of its partitions."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.count} BUCKETS"
        location = (
            HadoopFileSystem(spark, path)
            .absolute(path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tastemill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
