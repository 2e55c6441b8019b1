"""Commit markers and batch folders on any Hadoop file system (local, HDFS, object stores).

A batch's outputs are written under ``.../batch_id=N`` folders, replacing any
partial output of an earlier attempt, and a marker ``_commits/N`` is written
last.  Readers only look at batch ids with a marker, so a crash between two
writes of one batch is invisible and the replay repairs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.session import broadcast_if_small, exists, file_system


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    out = fs.create(p, True)
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class BatchLog:
    """Per-batch outputs with commit markers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self.root}/_commits/{batch_id}")

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch without records that an earlier batch delivered.

        Offsets of a partition only rise, so a record at or below the last one
        read before is a repeated delivery.  Also stores how far this batch gets.
        """
        before = self.read("ends", "partition int, last_offset bigint", before=batch_id)
        before = broadcast_if_small(before.groupBy("partition").agg(F.max("last_offset").alias("last_offset")))
        self.write("ends", batch_id, batch.groupBy("partition").agg(F.max("offset").alias("last_offset")))
        return batch.join(before, "partition", "left").where(
            F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).select(batch.columns)

    def commit(self, batch_id: int) -> None:
        write_marker(self.spark, f"{self.root}/_commits/{batch_id}")

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Rows of committed batches (optionally only those before ``before``), with ``batch_id``."""
        ids = [b for b in self.committed() if before is None or b < before]
        present = set(list_names(self.spark, f"{self.root}/{name}"))
        paths = [f"{self.root}/{name}/batch_id={b}" for b in ids if f"batch_id={b}" in present]
        if not paths:
            return self.spark.createDataFrame([], schema + ", batch_id int")
        return (self.spark.read.option("basePath", f"{self.root}/{name}").schema(schema + ", batch_id int")
                .parquet(*paths))
