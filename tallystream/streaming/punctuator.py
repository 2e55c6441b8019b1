"""Periodic punctuation on wall-clock time: per-category counts emitted and reset every interval.

Each category keeps its running count in the state store.  The first record
after a flush registers a processing-time timer at the next interval
boundary; when the timer fires, the count is emitted with the firing time and
reset to zero.  Categories without records between two boundaries emit
nothing, so no timer keeps firing for idle keys.
"""

from __future__ import annotations

import sys

import time
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle

from tallystream.operators.records import with_payload
from tallystream.session import fresh_dir
from tallystream.sources.log import read_table
from tallystream.streaming.counter import ROCKSDB
from tallystream.streaming.jobs import stage_topic, topic_stream

# Workers receive these functions and classes by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUT_DDL = "category string, fired_at_ms bigint, n bigint"


class TicketPunctuator(StatefulProcessor):
    def __init__(self, interval_ms: int = 5000):
        self.interval = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.count = handle.getValueState("count", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        added = sum(len(pdf) for pdf in rows)
        current = self.count.get()[0] if self.count.exists() else 0
        if current == 0 and added > 0:
            now = timerValues.getCurrentProcessingTimeInMs()
            self.handle.registerTimer((now // self.interval + 1) * self.interval)
        self.count.update((current + added,))
        yield pd.DataFrame(columns=["category", "fired_at_ms", "n"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        n = self.count.get()[0] if self.count.exists() else 0
        self.count.update((0,))
        if n > 0:
            yield pd.DataFrame({"category": [key[0]], "fired_at_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                                "n": [n]})
        else:
            yield pd.DataFrame(columns=["category", "fired_at_ms", "n"])

    def close(self) -> None:
        pass


def punctuated_counts(stream: DataFrame, interval_ms: int = 5000) -> DataFrame:
    once = stream.withWatermark("received_at", "1 minute").dropDuplicatesWithinWatermark(["partition", "offset"])
    cats = with_payload(once).where(F.col("category_type") == "string").select("category")
    return cats.groupBy("category").transformWithStateInPandas(
        statefulProcessor=TicketPunctuator(interval_ms), outputStructType=OUT_DDL,
        outputMode="Append", timeMode="ProcessingTime")


def run_punctuator(spark: SparkSession, topic_dir: str, root: str, interval_ms: int = 5000, files_per_trigger: int = 2) -> DataFrame:
    """Run until all rows of the topic are read and their last timers have fired, however long that takes."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    wanted = spark.read.parquet(topic_dir).count()
    q = (punctuated_counts(topic_stream(spark, topic_dir, files_per_trigger), interval_ms)
         .writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append")
         .trigger(processingTime="1 second").start())
    read, done = {}, None
    try:
        while done is None or time.time() - done < 2 * interval_ms / 1000 + 2:
            if q.awaitTermination(1):
                raise RuntimeError("the stream ended before all rows were read")
            read |= {p["batchId"]: max(p["numInputRows"], read.get(p["batchId"], 0)) for p in q.recentProgress}
            if sum(read.values()) >= wanted:
                done = done or time.time()
    finally:
        q.stop()
    return spark.read.parquet(f"{root}/out")


def punctuator_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category counts flushed every 5 s of wall-clock time while the topic is consumed."""
    root = fresh_dir(spark, "punctuator")
    files = stage_topic(read_table(spark, data_dir, "records"), f"{root}/topic")
    return run_punctuator(spark, f"{root}/topic", root, files_per_trigger=2 * files)
