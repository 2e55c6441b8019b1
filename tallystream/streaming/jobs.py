"""Stream jobs: resumable routing, watermarked counts, clusters per trigger.

Each job reads a topic folder as a stream (Parquet files in arrival order),
keeps its progress in a checkpoint and its outputs in committed per-batch
tables, so a stop, crash or restart at any point neither loses nor repeats
output.  The ``(spark, data_dir)`` entry points write the ``records`` table as
such a topic folder, run the stream to the end (with restarts where the job is
about restarts) and return what readers see afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException

from tallystream.operators import errors as E
from tallystream.operators.clusters import clusterable, clusters
from tallystream.operators.records import with_payload
from tallystream.session import broadcast_if_small, fresh_dir, materialize
from tallystream.sources.log import RECORD_DDL, epoch_ms, read_table
from tallystream.streaming.storage import BatchLog, exists, write_marker

#: How many records a micro-batch holds at most where a Python task keeps its part of one in memory.
BATCH_ROWS = 3_000_000

# ---- topic folders -------------------------------------------------------------

def stage_topic(records: DataFrame, topic_dir: str, slices: int = 6, most: int | None = None, file_rows: int = 250_000) -> int:
    """Append records to a topic folder in arrival-ordered slices.

    Each slice is its own write, so the file source (which takes the oldest
    files first) replays the topic in arrival order.  A slice holds as many files
    of some ``file_rows`` records as the log's size asks for, the same number in
    each; a stream has to take that many per trigger, which is what is returned.
    With ``most``, there are more slices rather than ones of more records than that.
    """
    spark = records.sparkSession
    r = records.withColumn("_r", epoch_ms("received_at"))
    lo, hi, n = r.agg(F.min("_r"), F.max("_r"), F.count("*")).first()
    if lo is None:
        return 1
    if most:
        slices = max(slices, math.ceil(n / most))
    files = max(1, n // (slices * file_rows))
    if files == 1:
        width = (hi - lo) // slices + 1
        ends = [lo + i * width for i in range(1, slices)]
    else:
        # Slices of like size, as each must fill all its files.
        shares = [i / slices for i in range(1, slices)]
        ends = sorted({int(x) for x in r.approxQuantile("_r", shares, 1 / (50 * slices))} - {lo})
    # Cut once, so that no slice reads the others' records.
    cut = fresh_dir(spark, "topic-slices")
    r.withColumn("_slice", sum((F.col("_r") >= end).cast("int") for end in ends) if ends else F.lit(0)).drop("_r") \
        .write.partitionBy("_slice").parquet(cut)
    for i in range(len(ends) + 1):
        if exists(spark, f"{cut}/_slice={i}"):
            part = spark.read.schema(records.schema).parquet(f"{cut}/_slice={i}")
            part = part.coalesce(1) if files == 1 else part.repartition(files)
            part.sortWithinPartitions("received_at", "partition", "offset").write.mode("append").parquet(topic_dir)
    return files


def topic_stream(spark: SparkSession, topic_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(topic_dir))


def _run_available(query_builder) -> None:
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()


# ---- the engine's own watermark ----------------------------------------------------------

def stream_watermark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """4 s window counts with Spark's watermark (zero delay) and append output.

    The watermark advances between micro-batches, so it is looser than the
    per-record grace rule: records behind the clock within one batch still
    count.  With one record per batch on ordered input the two agree.
    """
    root = fresh_dir(spark, "watermark-counts")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic")
    s = with_payload(topic_stream(spark, f"{root}/topic", files)).where(F.col("category_type") == "string")
    counts = (
        s.withWatermark("timestamp", "0 seconds")
        .groupBy(F.window("timestamp", "4 seconds").alias("w"), "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("category", epoch_ms("w.start").alias("window_start_ms"), epoch_ms("w.end").alias("window_end_ms"), "n")
    )
    _run_available(counts.writeStream.outputMode("append").format("parquet")
                   .option("path", f"{root}/out").option("checkpointLocation", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/out")


# ---- resumable routing --------------------------------------------------------------------

def replies_within(replies: DataFrame, records: DataFrame) -> DataFrame:
    """The replies between the first and the last of these records in each log partition.

    A micro-batch holds a short stretch of each partition, so most replies are left
    out before any is shuffled.
    """
    log = ["topic", "partition"]
    ends = broadcast_if_small(materialize(records.groupBy(*log).agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))))
    return replies.join(ends, log).where(F.col("offset").between(F.col("_first"), F.col("_last"))).select(replies.columns)


class RoutingBatches:
    """foreachBatch handler for the routing job with two outputs and a commit marker.

    Per batch: look up each record's reply, route it, drop partitions stopped
    by an earlier fatal record, stop each partition at its first fatal record,
    then write the success and dead-letter rows under the batch id and the
    commit marker last.  ``crash_between_writes`` names batch ids whose first
    attempt fails after the first output is written (a fault drill).
    """

    OUT = "partition int, offset bigint, route string, key string, value string, cause string"
    ROUTED = ("partition", "offset", "key", "value", "route", "result_value", "error_message")

    def __init__(self, spark: SparkSession, root: str, replies: DataFrame, closure: DataFrame,
                 crash_between_writes: set[int] = frozenset()):
        self.log = BatchLog(spark, root)
        self.replies, self.closure = replies, closure
        self.crash = set(crash_between_writes)
        self.root = root

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        recs = self.log.first_deliveries(batch_df, batch_id).dropDuplicates(["partition", "offset"])
        o = E.call_outcomes(recs, replies_within(self.replies, recs), self.closure)
        self.log.write("outcomes", batch_id, o.select(*self.ROUTED))  # found once, for all that is written below
        o = self.log.spark.read.schema(o.select(*self.ROUTED).schema).parquet(f"{self.log.root}/outcomes/batch_id={batch_id}")
        stops_before = self.log.read("stops", "partition int, fatal_offset bigint", before=batch_id)
        o = o.join(stops_before.select("partition").distinct(), "partition", "left_anti")
        kept = E.stop_on_fatal(o)
        rows = E.routed_rows(kept)
        self.log.write("success", batch_id, rows.where(F.col("route") == "ok"))
        drill = f"{self.root}/_drill/{batch_id}"
        if batch_id in self.crash and not exists(self.log.spark, drill):
            write_marker(self.log.spark, drill)
            raise RuntimeError(f"fault drill: crash between the two writes of batch {batch_id}")
        self.log.write("dead_letters", batch_id, rows.where(F.col("route") == "recoverable"))
        self.log.write("stops", batch_id, E.first_fatal(o))
        self.log.commit(batch_id)

    def committed_rows(self) -> DataFrame:
        ok = self.log.read("success", self.OUT)
        dl = self.log.read("dead_letters", self.OUT)
        return ok.unionByName(dl).drop("batch_id")


def run_resumable_routing(spark: SparkSession, topic_dir: str, root: str, replies: DataFrame, closure: DataFrame,
                          crash_between_writes: set[int] = frozenset(), max_restarts: int = 5,
                          files_per_trigger: int = 1) -> RoutingBatches:
    handler = RoutingBatches(spark, root, replies, closure, crash_between_writes)
    for _ in range(max_restarts + 1):
        try:
            _run_available(topic_stream(spark, topic_dir, files_per_trigger).writeStream.foreachBatch(handler)
                           .option("checkpointLocation", f"{root}/_checkpoint"))
            return handler
        except StreamingQueryException:
            continue
    raise RuntimeError("routing stream kept failing after restarts")


def resumable_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routing job as a restartable stream, with a crash between the writes of batch 1."""
    root = fresh_dir(spark, "resumable-routing")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic")
    closure = E.class_closure(spark, read_table(spark, data_dir, "error_classes"))
    handler = run_resumable_routing(spark, f"{root}/topic", root, read_table(spark, data_dir, "replies"), closure,
                                    crash_between_writes={1}, files_per_trigger=files)
    return handler.committed_rows()


# ---- clustering on triggers -----------------------------------------------------------------

def stream_cluster_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters per trigger: each micro-batch's records grouped by category, members tagged."""
    root = fresh_dir(spark, "cluster-triggers")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic")
    log = BatchLog(spark, root)

    def per_batch(batch_df: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        m = clusterable(batch_df.dropDuplicates(["partition", "offset"]), "origKey").withColumn(
            "trigger", F.lit(batch_id))
        log.write("clusters", batch_id, clusters(m, "trigger"))
        log.commit(batch_id)

    _run_available(topic_stream(spark, f"{root}/topic", files).writeStream.foreachBatch(per_batch)
                   .option("checkpointLocation", f"{root}/_checkpoint"))
    return log.read("clusters", "trigger int, category string, n bigint, members array<string>").drop("batch_id")
