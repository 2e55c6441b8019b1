"""The windowed count jobs: 4 s tumbling counts per category on send time.

Stream time, lateness and suppression follow the rules in
:mod:`tallystream.operators.windows`.  Only categorised records (object values
with a string category) count or move the clock; the others are quarantined
(see :func:`refused_records`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import windows as W
from tallystream.operators.fold import resetting_deadline_fold, sorted_fold
from tallystream.operators.records import categorised
from tallystream.plans.payload_jobs import once_after, raw_records, refused_records
from tallystream.session import fresh_dir, materialize
from tallystream.sources.log import read_table
from tallystream.sources.sinks import publish, write_table

WINDOW_MS = 4000
GRACE_MS = 0
LIMIT_MS = 4000


def categorised_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorised records, one per log position, with only the columns the clock needs.

    Projecting before deduplicating keeps whole values out of the shuffle.
    """
    c = categorised(read_table(spark, data_dir, "records"))
    return materialize(c.dropDuplicates(["partition", "offset"]))


def _marked(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    c = categorised_once(spark, data_dir)
    return c, W.mark_late(c, WINDOW_MS, GRACE_MS)


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per category in each 4 s window of send time, no lateness rule."""
    c = once_after(categorised(raw_records(spark, data_dir)))
    return W.window_counts(c, WINDOW_MS).select("category", "window_start_ms", "window_end_ms", "n")


def drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose 4 s window is still open at arrival, under one global stream-time clock."""
    _, m = _marked(spark, data_dir)
    return m.where("accepted").select("partition", "offset", "category", "window_start_ms")


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records dropped as late, with the stream time at arrival and how late they were."""
    _, m = _marked(spark, data_dir)
    return m.where(~F.col("accepted")).select(
        "partition", "offset", "category", "window_start_ms", "stream_time_ms",
        (F.col("stream_time_ms") - F.col("window_end_ms")).alias("lateness_ms"))


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count changelog: after each accepted record, its window's new count."""
    _, m = _marked(spark, data_dir)
    return W.count_updates(materialize(m)).select("partition", "offset", "category", "window_start_ms", "n")


def final_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One final count per category and 4 s window, once the window has closed in stream time."""
    c, m = _marked(spark, data_dir)
    counts = W.until_window_closes(m, W.final_stream_time(c), GRACE_MS).select("category", "window_start_ms", "window_end_ms", "n")
    return publish(counts, "final-window-counts", out_dir, refused_records(spark, data_dir))


def window_line() -> Column:
    """The log line of a window's count: 'category: start - end: n'."""
    return F.format_string("%s: %d - %d: %d", "category", "window_start_ms", "window_end_ms", "n")


def suppressed_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per category and 4 s window, emitted once a 4 s timer from the first record expires."""
    c, m = _marked(spark, data_dir)
    return publish(W.until_time_limit(m, W.final_stream_time(c), LIMIT_MS), "suppressed-window-counts", out_dir,
                   refused_records(spark, data_dir), window_line())


def window_count_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windows that lost late records, with the count that was published and the full one.

    The full counts are merged into the table of published counts, which is
    written with both; the corrections are its rows where they differ.  A late
    record proves that its window had closed, so what the window had accepted
    by then was published.
    """
    c, m = _marked(spark, data_dir)
    counts = m.groupBy("category", "window_start_ms", "window_end_ms").agg(
        F.count_if("accepted").alias("published_n"), F.count(F.lit(1)).alias("full_n"))
    path = out_dir or fresh_dir(spark, "corrected-window-counts")
    write_table(counts.where(F.col("window_end_ms") + GRACE_MS <= W.final_stream_time(c)), path)
    return spark.read.parquet(path).where("full_n > published_n").drop("window_end_ms")


def window_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines of the final window counts: 'category: start - end: n'."""
    return final_window_counts(spark, data_dir).select(window_line().alias("line"))


def suppression_emit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each emitted window, the record whose arrival made stream time reach the timer deadline."""
    c, m = _marked(spark, data_dir)
    m = materialize(m)
    windows = W.windows_with_first_time(m).select(
        "category", "window_start_ms", "n", (F.col("first_t_ms") + F.lit(LIMIT_MS)).alias("deadline"))
    emitted = windows.where(F.col("deadline") <= W.final_stream_time(c))
    found = W.first_reaching(emitted, "deadline", W.clock_breakers(m))
    return found.select("category", "window_start_ms", "n", "trigger_partition", "trigger_offset")


def suppress_short_limit(spark: SparkSession, data_dir: str, limit_ms: int = 1000) -> DataFrame:
    """Suppression with a 1 s limit: a window may be emitted several times with growing counts."""
    c, m = _marked(spark, data_dir)
    acc = m.where("accepted").select(
        F.col("category").alias("g1"), F.col("window_start_ms").alias("g2"), "r_ms", "partition", "offset",
        "t_ms", F.col("stream_time_before_ms").alias("before_ms"),
        W.final_stream_time(c).alias("final_ms"))
    out = sorted_fold(acc, ["g1", "g2"], ["r_ms", "partition", "offset"], resetting_deadline_fold(limit_ms),
                      "g1 string, g2 bigint, emit_seq int, n bigint")
    return out.select(F.col("g1").alias("category"), F.col("g2").alias("window_start_ms"), "emit_seq", "n")


def window_counts_partition_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 4 s counts where each partition keeps its own stream-time clock in offset order."""
    c = categorised_once(spark, data_dir)
    m = W.mark_late(c, WINDOW_MS, GRACE_MS, scope=["partition"], clock="offset")
    finals = c.groupBy("partition").agg(F.max("t_ms").alias("_final"))
    counts = m.where("accepted").groupBy("partition", "category", "window_start_ms", "window_end_ms") \
        .agg(F.count(F.lit(1)).alias("n"))
    return counts.join(finals, "partition").where(F.col("window_end_ms") <= F.col("_final")) \
        .select("partition", "category", "window_start_ms", "window_end_ms", "n")


def lateness_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition and arrival hour: categorised records and how many the window job drops as late."""
    _, m = _marked(spark, data_dir)
    hour = (F.floor(F.col("r_ms") / 3_600_000) * 3_600_000).cast("bigint")
    return m.groupBy("partition", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((~F.col("accepted")).cast("long")).alias("n_late")) \
        .select("partition", "hour_start_ms", "n", F.col("n_late").cast("bigint"))


def approx_keys_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct original keys per category and one-minute window.

    Most groups hold a few keys, where one collision in a sketch is an error of
    several percent, so keys are counted exactly, over the distinct ones.
    """
    c = once_after(categorised(raw_records(spark, data_dir))).where(F.col("key").isNotNull())
    w = W.assign_windows(c, 60_000)
    return w.select("category", "window_start_ms", "key").distinct().groupBy("category", "window_start_ms").agg(
        F.count(F.lit(1)).cast("double").alias("keys_est"))


def category_ticket_flush(spark: SparkSession, data_dir: str, interval_ms: int = 5000) -> DataFrame:
    """Per category, the count of each 5 s arrival interval, emitted at its end and reset."""
    c = once_after(categorised(raw_records(spark, data_dir)))
    fired = ((F.floor(F.col("r_ms") / interval_ms) + 1) * interval_ms).cast("bigint")
    return c.groupBy("category", fired.alias("fired_at_ms")).agg(F.count(F.lit(1)).alias("n"))
