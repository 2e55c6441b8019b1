"""Jobs about the log and its consumers: audits, lag, resuming, retries, generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import log_health as L
from tallystream.plans.payload_jobs import records_once
from tallystream.session import exists, fresh_dir
from tallystream.sources.generate import as_envelope, generate_records
from tallystream.sources.log import read_table, resume_from_offsets, start_offsets
from tallystream.sources.sinks import append_records, publish

# End of the producers' traffic window.
TRAFFIC_END_MS = int(dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: repeated deliveries, offset range, gaps and conflicting copies."""
    return L.offset_audit(read_table(spark, data_dir, "records"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and partition: last commit, log bounds, status and lag."""
    return L.consumer_lag(records_once(spark, data_dir), read_table(spark, data_dir, "offset_commits"))


def resume_from_commits(spark: SparkSession, data_dir: str, group_id: str = "window-counter", out_dir: str | None = None,
                        topic: str = "ingest") -> DataFrame:
    """Records the group reads on start: from its last commit, or nothing under reset 'latest'.

    They are written to ``rows`` below ``out_dir``; then the end of each partition's
    log is added to ``commits``, where the next run with the same folder goes on.
    """
    root = out_dir or fresh_dir(spark, "resume-from-commits")
    recs, commits = records_once(spark, data_dir), read_table(spark, data_dir, "offset_commits")
    place = ["group_id", "topic", "partition", "next_offset", "committed_at"]
    if exists(spark, f"{root}/commits"):
        commits = commits.select(place).union(spark.read.parquet(f"{root}/commits").select(place))
    rows = publish(resume_from_offsets(recs, commits, group_id, topic).select("partition", "offset", "key", "value"), "resume-from-commits", root)
    (start_offsets(recs, commits, group_id, topic)
     .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", F.col("log_end").alias("next_offset"),
             F.current_timestamp().alias("committed_at")).write.mode("append").parquet(f"{root}/commits"))
    return rows


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a producer sent twice: same key, value and send time at several offsets."""
    return L.producer_retry_groups(records_once(spark, data_dir))


def record_generation(spark: SparkSession, data_dir: str, seed: int = 42, topic_dir: str | None = None, partitions: int = 8) -> DataFrame:
    """Stand-in records of the configured producers, one per period, seeded; they are appended to the topic in ``topic_dir``."""
    rows = generate_records(read_table(spark, data_dir, "producers"), TRAFFIC_END_MS, seed)
    append_records(as_envelope(rows, "ingest", partitions), topic_dir or fresh_dir(spark, "generated-topic"))
    return rows


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
OFFSET_AUDIT_SQL = """
WITH per_offset AS (
  SELECT partition, "offset", count(*) AS rows, count(DISTINCT records) AS variants
  FROM records GROUP BY partition, "offset"
)
SELECT partition, sum(rows)::BIGINT AS n_rows, count(*)::BIGINT AS n_records,
       (sum(rows) - count(*))::BIGINT AS n_repeated, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS n_missing,
       count(*) FILTER (WHERE variants > 1)::BIGINT AS n_conflicts
FROM per_offset GROUP BY partition
"""

CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, partition, arg_max(next_offset, (committed_at, next_offset)) AS committed_offset
  FROM offset_commits WHERE topic = 'ingest' GROUP BY ALL
), b AS (
  SELECT partition, min("offset") AS log_start, max("offset") + 1 AS log_end FROM records GROUP BY partition
)
SELECT c.group_id, c.partition, c.committed_offset, b.log_start, b.log_end,
       CASE WHEN b.log_end IS NULL THEN 'no_records'
            WHEN c.committed_offset < b.log_start OR c.committed_offset > b.log_end THEN 'out_of_range'
            ELSE 'ok' END AS status,
       CASE WHEN b.log_end IS NOT NULL AND c.committed_offset BETWEEN b.log_start AND b.log_end
            THEN b.log_end - c.committed_offset END AS lag
FROM c LEFT JOIN b USING (partition)
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
WITH once AS (SELECT DISTINCT ON (partition, "offset") * FROM records)
SELECT partition, key, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS n
FROM once WHERE key IS NOT NULL AND value IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY partition, key, value, "timestamp" HAVING count(*) >= 2
"""
