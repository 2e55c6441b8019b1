"""The record jobs run on a log built from the shared ``events`` table.

Each event becomes a record: partition ``user_id mod 4``, offset ``event_id``,
key ``k<event_id>`` and a category payload with the event type.  Arrival
order is (event_id, ts, event_type).  The windowed jobs here use one-hour
windows as well as 4 s ones, since events are sparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import windows as W
from tallystream.operators.scan import running_aggregate
from tallystream.operators.state import cycling_counter
from tallystream.sources.log import ntz_epoch_ms, read_table

HOUR_MS = 3_600_000
SHIFT_MS = 30 * 60 * 1000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "events")
    return e.select(
        "event_id", F.col("event_type").alias("category"), "user_id",
        F.pmod(F.col("user_id"), F.lit(4)).cast("int").alias("partition"),
        ntz_epoch_ms("ts").alias("t_ms"))


def events_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table as a record log in the envelope schema."""
    e = _events(spark, data_dir)
    value = F.to_json(
        F.struct(F.col("category").alias("category"),
                 F.concat(F.lit("message_"), F.col("event_id").cast("string")).alias("value")),
        {"ignoreNullFields": "false"})
    return e.select(
        F.lit("test").alias("topic"), "partition", F.col("event_id").alias("offset"),
        F.timestamp_millis("t_ms").alias("timestamp"),
        F.concat(F.lit("k"), F.col("event_id").cast("string")).alias("key"),
        value.alias("value"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"))


def events_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type in each 4 s window, repeats counted."""
    e = _events(spark, data_dir).where(F.col("category").isNotNull())
    return W.window_counts(e, 4000).select("category", "window_start_ms", "window_end_ms", "n")


def _event_clock(e: DataFrame) -> DataFrame:
    """Stream time over the events in (event_id, ts, event_type) order, one global clock."""
    levels = [("_e_hi", F.shiftright(F.col("event_id"), 20)), ("_e_lo", F.shiftright(F.col("event_id"), 10))]
    out = running_aggregate(e, "t_ms", "max", [], levels, ["event_id", "t_ms", "category"],
                            block_keys=["_e_lo"], inclusive="stream_time_ms")
    return out.drop("_e_lo")


def _hourly(spark: SparkSession, data_dir: str, shift: bool) -> tuple[DataFrame, DataFrame]:
    e = _events(spark, data_dir).where(F.col("category").isNotNull())
    if shift:
        e = e.withColumn("t_ms", F.when(F.col("event_id") % 7 == 0, F.col("t_ms") - SHIFT_MS).otherwise(F.col("t_ms")))
    marked = _event_clock(W.assign_windows(e, HOUR_MS)).withColumn(
        "accepted", F.col("window_end_ms") > F.col("stream_time_ms"))
    return e, marked


def events_late_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts after shifting every seventh event back 30 minutes and dropping late ones."""
    _, m = _hourly(spark, data_dir, shift=True)
    return m.where("accepted").groupBy("category", "window_start_ms", "window_end_ms") \
        .agg(F.count(F.lit(1)).alias("n"))


def events_final_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hourly counts per type, emitted once each window has closed in stream time."""
    e, m = _hourly(spark, data_dir, shift=False)
    return W.until_window_closes(m, W.final_stream_time(e), 0) \
        .select("category", "window_start_ms", "window_end_ms", "n")


def events_outcome_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes from a fixed rule: fatal for ids ending in 999, recoverable for 'error' events, else ok."""
    e = _events(spark, data_dir)
    route = F.when(F.col("event_id") % 1000 == 999, "fatal") \
        .when(F.coalesce(F.col("category") == "error", F.lit(False)), "recoverable").otherwise("ok")
    return e.select("partition", F.col("event_id").alias("offset"), route.alias("route"))


def events_cycling_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cycling counter on the events log, one store per partition."""
    e = _events(spark, data_dir).select(
        "partition", F.col("event_id").alias("offset"), "t_ms", F.col("category").alias("etype"),
        F.concat(F.lit("k"), F.col("event_id").cast("string")).alias("key"),
        F.lit("{}").alias("value"))
    out = cycling_counter(e, order=("offset", "t_ms", "etype"))
    return out.select("partition", "offset", "out_key", "counter")


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
EVENTS_WINDOW_COUNTS_SQL = """
SELECT event_type AS category,
       (epoch_ms(ts) // 4000) * 4000 AS window_start_ms,
       (epoch_ms(ts) // 4000) * 4000 + 4000 AS window_end_ms,
       count(*) AS n
FROM events WHERE event_type IS NOT NULL
GROUP BY ALL
"""

EVENTS_OUTCOME_ROUTES_SQL = """
SELECT CAST(((user_id % 4) + 4) % 4 AS INTEGER) AS partition, event_id AS "offset",
       CASE WHEN event_id % 1000 = 999 THEN 'fatal'
            WHEN event_type = 'error' THEN 'recoverable' ELSE 'ok' END AS route
FROM events
"""
