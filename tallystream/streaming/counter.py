"""The cycling counter as a stream with per-partition stores in checkpointed state.

``transformWithStateInPandas`` keeps one store per log partition (the set of
live keys, at most ``purge_every - 1`` of them) in the state store, so a
restart resumes exactly where the last committed micro-batch left off.  Runs
can be told to fail once in given partitions, at a record that is dropped; the
next run goes on from the checkpoint.
"""

from __future__ import annotations

import sys

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryException
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tallystream.functions import payload as P
from tallystream.session import fresh_dir
from tallystream.sources.log import read_table
from tallystream.streaming.jobs import BATCH_ROWS, stage_topic, topic_stream

# Workers receive these functions and classes by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DRILL = "planned failure"
OUT_DDL = "partition int, offset bigint, action string, n bigint, key string, value string"


class CyclingCounterProcessor(StatefulProcessor):
    """One store per partition: put or delete, then purge, drop or tag by the store size."""

    def __init__(self, purge_every: int = 10, skip_every: int = 3, fail_in: int | None = None):
        self.purge_every, self.skip_every, self.fail_in = purge_every, skip_every, fail_in

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.store = handle.getValueState("store", "keys string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        keys = set(json.loads(self.store.get()[0])) if self.store.exists() else set()
        batch = pd.concat(list(rows), ignore_index=True).sort_values("offset", kind="stable")
        out = []
        for part, off, k, v in zip(batch["partition"], batch["offset"], batch["key"], batch["value"]):
            if k is None:
                continue
            if v is None:
                keys.discard(k)
            else:
                keys.add(k)
            n = len(keys)
            if n % self.purge_every == 0:
                keys = set()
                out.append((part, off, "purge", n, k, v))
            elif n % self.skip_every == 0:
                if part == self.fail_in:
                    raise RuntimeError(f"{DRILL} at partition {part} offset {off}")
            else:
                out.append((part, off, "tag", n, k, v))
        self.store.update((json.dumps(sorted(keys)),))
        yield pd.DataFrame(out, columns=["partition", "offset", "action", "n", "key", "value"])

    def close(self) -> None:
        pass


def counter_stream(spark: SparkSession, topic_dir: str, fail_in: int | None = None, files_per_trigger: int = 1) -> DataFrame:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    s = topic_stream(spark, topic_dir, files_per_trigger).select("partition", "offset", "key", "value")
    return s.groupBy("partition").transformWithStateInPandas(
        statefulProcessor=CyclingCounterProcessor(fail_in=fail_in),
        outputStructType=OUT_DDL, outputMode="Append", timeMode="None")


def emissions(folded: DataFrame) -> DataFrame:
    """Emitted rows: the sentinel for purges, the value with its counter for tags."""
    p = P.with_parsed(folded)
    tag = F.col("action") == "tag"
    is_obj = F.col("value").rlike(r"^[ \t\n\r]*\{") & F.col("_parsed").isNotNull()
    return p.where(~tag | is_obj).select(
        "partition", "offset",
        F.when(tag, F.col("key")).otherwise(F.lit("doomedk")).alias("out_key"),
        F.when(tag, P.put_field("_parsed", "counter", F.col("n").cast("string"))).otherwise(F.lit("doomedv"))
        .alias("out_value"),
        F.when(tag, F.col("n").cast("string")).alias("counter"))


def run_counter_with_restarts(spark: SparkSession, topic_dir: str, root: str, fail_in: Sequence[int] = (0, 1, 2),
                              files_per_trigger: int = 1) -> DataFrame:
    """Run the counter to the end of the topic, restarting it after each planned failure.

    There is one run for each partition in ``fail_in``, which fails at the first
    record that this partition drops, and a last run without a failure.  Any
    other failure is raised.
    """
    for partition in (*fail_in, None):
        query = (counter_stream(spark, topic_dir, partition, files_per_trigger).writeStream.format("parquet")
                 .option("path", f"{root}/out").option("checkpointLocation", f"{root}/_checkpoint")
                 .outputMode("append").trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except StreamingQueryException as failure:
            if DRILL not in str(failure):
                raise
    return spark.read.parquet(f"{root}/out")


def cycling_counter_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter job as a stream that fails at drop points and restarts from its checkpoint."""
    root = fresh_dir(spark, "counter-restarts")
    records = read_table(spark, data_dir, "records").dropDuplicates(["partition", "offset"])
    files = stage_topic(records, f"{root}/topic", most=BATCH_ROWS)
    return emissions(run_counter_with_restarts(spark, f"{root}/topic", root, files_per_trigger=files))

