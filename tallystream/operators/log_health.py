"""Checks on the log itself: offsets, repeated deliveries, producer retries and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_audit(records: DataFrame) -> DataFrame:
    """Per partition: rows, distinct offsets, repeats, offset range, gaps and conflicting copies.

    Copies of one offset conflict when their rows differ in any column (null
    equal to null); comparing the smallest and largest whole row of each
    offset decides that in one partial aggregation.
    """
    row = F.struct(*[F.col(c) for c in records.columns])
    per_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    per_offset = per_offset.withColumn("_conflict", ~F.col("_lo").eqNullSafe(F.col("_hi")))
    agg = per_offset.groupBy("partition").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.col("_conflict").cast("long")).alias("n_conflicts"),
    )
    return agg.select(
        "partition", F.col("n_rows").cast("bigint"), "n_records",
        (F.col("n_rows") - F.col("n_records")).cast("bigint").alias("n_repeated"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).cast("bigint").alias("n_missing"),
        F.col("n_conflicts").cast("bigint"),
    )


def producer_retry_groups(records: DataFrame) -> DataFrame:
    """Groups of two or more records of one partition with equal, non-null key, value and send time."""
    return (
        records.where(F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("partition", "key", "value", "timestamp")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
             F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("partition", "key", "first_offset", "last_offset", "n")
    )


def latest_commits(commits: DataFrame, topic: str = "ingest") -> DataFrame:
    """Each (group, partition)'s latest commit: latest commit time, ties to the larger offset."""
    return (
        commits.where(F.col("topic") == topic)
        .groupBy("group_id", "partition")
        .agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed_offset"))
    )


def log_bounds(records: DataFrame) -> DataFrame:
    """Per partition: the first offset and one past the last."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"))


def consumer_lag(records: DataFrame, commits: DataFrame, topic: str = "ingest") -> DataFrame:
    """Per group and partition: committed offset, log bounds, status and lag."""
    c = latest_commits(commits, topic)
    b = log_bounds(records)
    j = c.join(b, "partition", "left")
    status = (
        F.when(F.col("log_end").isNull(), "no_records")
        .when((F.col("committed_offset") < F.col("log_start")) | (F.col("committed_offset") > F.col("log_end")),
              "out_of_range")
        .otherwise("ok")
    )
    return j.select(
        "group_id", "partition", "committed_offset", "log_start", "log_end", status.alias("status"),
        F.when(status == "ok", F.col("log_end") - F.col("committed_offset")).alias("lag"))
