"""Micro-batch clustering jobs on arrival time: buffered intervals and capped polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import clusters as C
from tallystream.operators.scan import running_in_arrival_order
from tallystream.plans.payload_jobs import once_after, raw_records, records_once, refused_records
from tallystream.session import fresh_dir, materialize
from tallystream.sources.log import epoch_ms, read_table, resume_from_offsets
from tallystream.sources.sinks import publish, write_lines
from tallystream.streaming.storage import BatchLog

INTERVAL_MS = 5000
POLL_CAP = 500


def buffered_members(spark: SparkSession, data_dir: str) -> DataFrame:
    m = C.clusterable(records_once(spark, data_dir), tag_key="origKey")
    return m.withColumn("bucket_start_ms", C.bucket_start(F.col("r_ms"), INTERVAL_MS))


def buffered_category_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per 5 s arrival interval and category: size and members tagged with their original key."""
    found = C.clusters(buffered_members(spark, data_dir), "bucket_start_ms").select("bucket_start_ms", "category", "n", "members")
    return publish(found, "buffered-clusters", out_dir, refused_records(spark, data_dir), C.cluster_line(F.col("category"), F.col("n")))


def cluster_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buffered job's log line per cluster: 'category - n'."""
    sizes = C.cluster_sizes(buffered_members(spark, data_dir), "bucket_start_ms")
    return sizes.select("bucket_start_ms", C.cluster_line(F.col("category"), F.col("n")).alias("line"))


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 5 s arrival buffer, zero for idle buffers."""
    return C.batch_sizes(records_once(spark, data_dir), INTERVAL_MS)


def poll_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5 s poll of at most 500 records: records taken and backlog left."""
    return C.poll_sizes(records_once(spark, data_dir), INTERVAL_MS, POLL_CAP).select("poll_ms", "n", "backlog")


def polled_category_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per poll and category: size and members (values unchanged) in arrival order."""
    recs = records_once(spark, data_dir)
    every = materialize(once_after(raw_records(spark, data_dir).select("partition", "offset", "received_at", epoch_ms("received_at").alias("r_ms"))))
    polls = materialize(C.poll_sizes(every, INTERVAL_MS, POLL_CAP))
    taken = C.assign_polls(every, polls)
    members = C.clusterable(recs, tag_key=None).join(taken.select("partition", "offset", "poll_ms"),
                                                     ["partition", "offset"])
    return publish(C.clusters(members, "poll_ms").select("poll_ms", "category", "n", "members"), "polled-clusters", out_dir,
                   refused_records(spark, data_dir), C.cluster_line(F.col("category"), F.col("n")))


def cluster_reader_restart(spark: SparkSession, data_dir: str, out_dir: str | None = None, polls: int | None = None) -> DataFrame:
    """Work off the polling job's backlog from its group's committed offsets, 500 records a poll.

    A run takes ``polls`` polls, or all.  It stores the clusters, the refused records, log
    lines and, per poll, each partition's next offset; a later run with the same
    ``out_dir`` goes on behind the last run that was completed.  Returns the clusters of all runs.
    """
    log = BatchLog(spark, out_dir or fresh_dir(spark, "cluster-reader"))
    run = len(log.committed())
    done = materialize(log.read("commits", "poll_no bigint, partition int, next_offset bigint"))
    first = done.agg(F.max("poll_no")).first()[0] or 0
    backlog = resume_from_offsets(records_once(spark, data_dir), read_table(spark, data_dir, "offset_commits"), "cluster-reader")
    own = done.groupBy("partition").agg(F.max("next_offset").alias("own"))
    backlog = backlog.join(own, "partition", "left").where("own IS NULL OR offset >= own").drop("own")
    order = materialize(backlog.select("partition", "offset", epoch_ms("received_at").alias("r_ms"), F.lit(1).alias("one")))
    ranked = running_in_arrival_order(order, "one", "sum", [], inclusive="rank")
    taken = ranked.select("partition", "offset", (F.ceil(F.col("rank") / POLL_CAP) + first).cast("bigint").alias("poll_no"))
    taken = materialize(taken if polls is None else taken.where(F.col("poll_no") <= first + polls))
    place = ["partition", "offset"]
    log.write("clusters", run, C.clusters(C.clusterable(backlog, tag_key=None).join(taken, place), "poll_no"))
    log.write("refused", run, C.quarantined(backlog).join(taken, place))
    clusters = log.spark.read.parquet(f"{log.root}/clusters/batch_id={run}")
    sizes = taken.groupBy("poll_no").agg(F.count("*").alias("n")).select(F.format_string("poll %d: %d records", "poll_no", "n").alias("line"))
    write_lines(sizes.union(clusters.select(C.cluster_line(F.col("category"), F.col("n")))), f"{log.root}/log/{run}")
    log.write("commits", run, taken.groupBy("poll_no", "partition").agg((F.max("offset") + 1).alias("next_offset")))
    log.commit(run)
    return log.read("clusters", "poll_no bigint, category string, n bigint, members array<string>").drop("batch_id")
