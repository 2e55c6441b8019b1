"""Exact window counts as streams, with all state in Spark's state store.

A window closes by stream time, the largest send time so far in arrival order,
and each record has to be judged by the clock at its own arrival.  So the records
that share a clock pass through one task, as narrow columns, a micro-batch at
a time.  State holds the clock, how far each log partition was read, and the open windows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallystream.operators.records import categorised
from tallystream.session import exists, fresh_dir
from tallystream.sources import stored
from tallystream.sources.log import read_table
from tallystream.sources.sinks import write_table
from tallystream.streaming.jobs import BATCH_ROWS, stage_topic, topic_stream

# Workers receive these functions and classes by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WINDOW_MS = LIMIT_MS = 4000
RESTART_S = 227.0
COUNTS = "category string, window_start_ms bigint, window_end_ms bigint, n bigint"
HOUR_MS = 3_600_000


class WindowCounts(StatefulProcessor):
    """Count accepted records per category and window under one clock.

    Without a ``limit``, each micro-batch yields the new count of every window that
    changed.  With one, each window is yielded once, when stream time has reached its
    first record's send time plus the limit; it has closed by then, as the limit is
    never shorter than a window and its grace.
    """

    def __init__(self, size: int = WINDOW_MS, grace: int = 0, limit: int | None = None):
        if limit is not None and limit < size + grace:
            raise ValueError("the limit must be at least a window's size plus its grace")
        self.size, self.grace, self.limit = size, grace, limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "stream_time_ms bigint")
        self.read = handle.getMapState("read", "partition int", "last_offset bigint")
        self.windows = handle.getMapState("windows", "category string, window_start_ms bigint", "n bigint, first_t_ms bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        read = {k[0]: v[0] for k, v in self.read.iterator()}
        batch = batch[batch["offset"] > batch["partition"].map(read).fillna(-1)]
        if batch.empty:
            return
        batch = batch.drop_duplicates(["partition", "offset"]).sort_values(["r_ms", "partition", "offset"])
        for partition, offset in batch.groupby("partition")["offset"].max().items():
            self.read.updateValue((int(partition),), (int(offset),))
        time = batch["t_ms"].to_numpy(np.int64)
        before = self.clock.get()[0] if self.clock.exists() else time[0]
        clock = np.maximum(np.maximum.accumulate(time), before)
        now = int(clock[-1])
        self.clock.update((now,))
        start = time // self.size * self.size
        accepted = batch.assign(start=start)[start + self.size + self.grace > clock]
        found = accepted.groupby(["category", "start"], sort=False)["t_ms"].agg(["count", "first"])
        held = {k: v for k, v in self.windows.iterator()}
        stored, changed = set(held), {}
        for (category, start), own, first in zip(found.index, found["count"].tolist(), found["first"].tolist()):
            n, first = held.get((category, start), (0, first))
            changed[category, int(start)] = (n + own, first)
        held.update(changed)
        over = {w: None for w, (_, first) in held.items() if (first + self.limit if self.limit is not None else w[1] + self.size + self.grace) <= now}
        # Each access to the state is a call of its own, so windows that open and end within one batch make none.
        for window, value in changed.items():
            if window not in over:
                self.windows.updateValue(window, value)
        for window in over:
            if window in stored:
                self.windows.removeKey(window)
        yield pd.DataFrame([(c, s, s + self.size, held[c, s][0]) for c, s in (changed if self.limit is None else over)],
                           columns=["category", "window_start_ms", "window_end_ms", "n"])

    def close(self) -> None:
        pass


def window_stream(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Window counts of a record stream, as :class:`WindowCounts` yields them."""
    records.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    narrow = categorised(records).select(F.lit(0).alias("scope"), "partition", "offset", "category", "t_ms", "r_ms")
    return narrow.groupBy("scope").transformWithStateInPandas(
        statefulProcessor=WindowCounts(limit=limit), outputStructType=COUNTS, outputMode="Update" if limit is None else "Append", timeMode="None")


def run_restarting(start: Callable[[], StreamingQuery], every_s: float = RESTART_S) -> int:
    """Run a stream to its end, stopping and restarting it from its checkpoint every ``every_s`` seconds.

    ``start`` starts the query, always with the same checkpoint.  A run that has not
    finished a micro-batch yet goes on, so that each run gets further.  Returns the number of runs.
    """
    runs, query = 1, start()
    while not query.awaitTermination(every_s):
        if query.lastProgress:
            query.stop()
            runs, query = runs + 1, start()
    return runs


# ---- counts that change ------------------------------------------------------------------

def run_window_updates(spark: SparkSession, topic_dir: str, root: str, files_per_trigger: int = 1) -> DataFrame:
    """Upsert each micro-batch's new counts into a stored table, and return the table's rows.

    The table's buckets are cut by hour, so that an upsert rewrites recent ones only.
    """
    table = f"{root}/counts"
    if not exists(spark, table):
        stored.create_store(spark.createDataFrame([], "partition int, key string, value string"), table)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        window = F.to_json(F.struct("category", "window_start_ms", "window_end_ms"))
        rows = updates.select((F.col("window_start_ms") / HOUR_MS).cast("int").alias("partition"), window.alias("key"), F.col("n").cast("string").alias("value"))
        rows = rows.withColumn("bucket", stored.bucket_of("key")).persist()
        touched = rows.select(*stored.PLACE, F.lit(batch_id).cast("bigint").alias("upto")).distinct()
        keys = [*stored.PLACE, "key"]
        stored.replace_buckets(updates.sparkSession, table, touched, lambda old: old.join(rows, keys, "left_anti").unionByName(rows))
        rows.unpersist()

    (window_stream(topic_stream(spark, topic_dir, files_per_trigger)).writeStream.foreachBatch(upsert).outputMode("update")
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
    window = F.from_json("key", "category string, window_start_ms bigint, window_end_ms bigint")
    return stored.read_store(spark, table).select(window.alias("w"), F.col("value").cast("bigint").alias("n")).select("w.*", "n")


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming 4 s window counts in update mode with the exact lateness rule; the final table."""
    root = fresh_dir(spark, "window-updates")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic", most=BATCH_ROWS)
    return run_window_updates(spark, f"{root}/topic", root, files)


# ---- counts held back until a time limit --------------------------------------------------

def run_suppressed_windows(spark: SparkSession, topic_dir: str, root: str, restart_s: float = RESTART_S,
                           files_per_trigger: int = 1) -> int:
    """Append each window once to ``root/emitted``, when its time limit has passed in stream time.

    The stream is restarted from its checkpoint every ``restart_s`` seconds until it has read the
    topic.  Windows that :func:`drain_held_windows` handed over aren't emitted again.  Returns the number of runs.
    """
    def start() -> StreamingQuery:
        counts = window_stream(topic_stream(spark, topic_dir, files_per_trigger), LIMIT_MS)
        if exists(spark, f"{root}/drained"):
            drained = spark.read.parquet(f"{root}/drained").select("category", "window_start_ms")
            counts = counts.join(drained, ["category", "window_start_ms"], "left_anti")
        return (counts.select("category", "window_start_ms", "window_end_ms", "n").writeStream.format("parquet").option("path", f"{root}/emitted")
                .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append").trigger(availableNow=True).start())

    return run_restarting(start, restart_s)


def emitted_windows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(f"{root}/emitted")


def window_counts_restartable(spark: SparkSession, data_dir: str, restart_s: float = RESTART_S) -> DataFrame:
    """The suppressed window job as a stream that restarts on a timer: every emitted window, once."""
    root = fresh_dir(spark, "suppressed-restarts")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic", most=BATCH_ROWS)
    run_suppressed_windows(spark, f"{root}/topic", root, restart_s, files)
    return emitted_windows(spark, root)


def drain_held_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hand over the windows that a stopped stream still held back, from the state it left.

    They are stored in ``root/drained``, after those of earlier drains; a restarted stream leaves them out.
    """
    held = (spark.read.format("statestore").option("stateVarName", "windows").load(f"{root}/_checkpoint")
            .select("user_map_key.*", "user_map_value.n", (F.col("user_map_value.first_t_ms") + LIMIT_MS).alias("due_ms")))
    path = f"{root}/drained"
    if exists(spark, path):
        before = spark.read.parquet(path).select("category", "window_start_ms")
        held = held.join(before, ["category", "window_start_ms"], "left_anti")
    new = fresh_dir(spark, "held-windows")
    write_table(held, new)
    held = spark.read.parquet(new)
    held.write.mode("append").parquet(path)
    return held


def stopped_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that suppression still held back when the window stream stopped."""
    root = fresh_dir(spark, "stopped-windows")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic", most=BATCH_ROWS)
    run_suppressed_windows(spark, f"{root}/topic", root, files_per_trigger=files)
    return drain_held_windows(spark, root).select("category", "window_start_ms", "n", "due_ms")
