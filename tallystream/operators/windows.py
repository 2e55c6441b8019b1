"""Tumbling windows, stream time, lateness and suppression.

Stream time is the largest send time seen so far in arrival order, including
the current record.  A record is accepted iff the end of its window plus the
grace period is after the stream time at its arrival.  Suppression holds a
window's updates and emits it once stream time reaches a deadline: the window
end plus grace (until the window closes) or the first record's send time plus
a time limit (until a time limit).  Stream time only moves forward with the
input, so windows still open when the input ends are not emitted.

All of this is computed from running aggregates in arrival order
(:mod:`tallystream.operators.scan`), never from a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.scan import running_aggregate, running_in_arrival_order, running_in_offset_order


def window_start(t_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window holding ``t_ms`` (floor, also before 1970)."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return (F.floor(t / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def assign_windows(df: DataFrame, size_ms: int, t_ms: str = "t_ms") -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` of the tumbling window of each row."""
    return df.withColumn("window_start_ms", window_start(t_ms, size_ms)) \
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def window_counts(df: DataFrame, size_ms: int, key: str = "category", t_ms: str = "t_ms") -> DataFrame:
    """Rows per key and tumbling window; empty windows give no row (partial aggregation)."""
    return (
        assign_windows(df, size_ms, t_ms)
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_stream_time(df: DataFrame, scope: Sequence[str] = (), clock: str = "arrival",
                     t_ms: str = "t_ms") -> DataFrame:
    """Add ``stream_time_ms`` (including the row) and ``stream_time_before_ms`` (before it).

    ``clock='arrival'`` orders by (r_ms, partition, offset) within ``scope``
    (one global clock when ``scope`` is empty); ``clock='offset'`` orders by
    offset within each partition in ``scope``.
    """
    if clock == "arrival":
        return running_in_arrival_order(df, t_ms, "max", scope, inclusive="stream_time_ms",
                                        exclusive="stream_time_before_ms")
    return running_in_offset_order(df, t_ms, "max", scope, inclusive="stream_time_ms",
                                   exclusive="stream_time_before_ms")


def mark_late(df: DataFrame, size_ms: int, grace_ms: int = 0, scope: Sequence[str] = (),
              clock: str = "arrival", t_ms: str = "t_ms") -> DataFrame:
    """Windows, stream time and ``accepted`` (window end + grace > stream time) for every row."""
    clocked = with_stream_time(assign_windows(df, size_ms, t_ms), scope, clock, t_ms)
    return clocked.withColumn(
        "accepted", (F.col("window_end_ms") + F.lit(grace_ms)) > F.col("stream_time_ms"))


def final_stream_time(df: DataFrame, t_ms: str = "t_ms") -> Column:
    """The stream time after the last record: a scalar subquery over the whole input."""
    return df.select(F.max(t_ms)).scalar()


def count_updates(marked: DataFrame, key: str = "category") -> DataFrame:
    """After each accepted record, the new count of its key and window (the suppression changelog)."""
    acc = marked.where("accepted").withColumn("_one", F.lit(1))
    return running_in_arrival_order(acc, "_one", "sum", [key, "window_start_ms"], inclusive="n") \
        .withColumn("n", F.col("n").cast("bigint")).drop("_one")


def until_window_closes(marked: DataFrame, final_time: Column, grace_ms: int = 0,
                        keys: Sequence[str] = ("category",)) -> DataFrame:
    """One final count per key and window whose end + grace is at or before the final stream time."""
    counts = (
        marked.where("accepted")
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.where(F.col("window_end_ms") + F.lit(grace_ms) <= final_time)


def windows_with_first_time(marked: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Accepted count and the send time of the first accepted record (arrival order) per window."""
    return (
        marked.where("accepted")
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("t_ms", F.struct("r_ms", "partition", "offset")).alias("first_t_ms"),
            F.min(F.struct("r_ms", "partition", "offset")).alias("first_arrival"),
        )
    )


def until_time_limit(marked: DataFrame, final_time: Column, limit_ms: int,
                     keys: Sequence[str] = ("category",)) -> DataFrame:
    """Suppression until a time limit, when the limit is at least window size + grace.

    The timer starts at the first accepted record's send time and the window
    is emitted once with its final count iff stream time reaches
    ``first + limit``.
    """
    w = windows_with_first_time(marked, keys)
    return w.where(F.col("first_t_ms") + F.lit(limit_ms) <= final_time) \
        .select(*keys, "window_start_ms", "window_end_ms", "n")


def clock_breakers(marked: DataFrame) -> DataFrame:
    """Records that move stream time forward, with the new stream time (strictly increasing)."""
    return marked.where(
        F.col("stream_time_before_ms").isNull() | (F.col("t_ms") > F.col("stream_time_before_ms"))
    ).select("partition", "offset", "r_ms", F.col("t_ms").alias("reached_ms"))


def first_reaching(deadlines: DataFrame, deadline: str, breakers: DataFrame) -> DataFrame:
    """For each deadline, the first record after which stream time is at or past it.

    Stream time is non-decreasing, so that record is the clock breaker with the
    smallest reached time >= deadline.  This is an as-of lookup, done as a
    running minimum over the union of deadlines and breakers sorted by time
    (descending), so no pairs of rows are formed.  Deadlines never reached get
    NULL.
    """
    d = deadlines.select("*", F.col(deadline).alias("_k"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("bigint").alias("_reach"))
    b = breakers.select(F.col("reached_ms").alias("_k"), F.lit(1).alias("_kind"),
                        F.col("reached_ms").alias("_reach"))
    cols = [c for c in d.columns]
    u = d.unionByName(b, allowMissingColumns=True).select(*cols)
    # Negate so that "later in time" becomes "earlier in order"; at an equal
    # time the breaker must come first (it reaches the deadline).
    u = u.withColumn("_nk", -F.col("_k")).withColumn("_nkind", -F.col("_kind"))
    levels = [("_nk_min", F.floor(F.col("_nk") / 60000)), ("_nk", F.col("_nk"))]
    scanned = running_aggregate(u, "_reach", "min", [], levels, ["_nk", "_nkind"],
                                block_keys=["_nk"], exclusive="_next_reach")
    found = scanned.where(F.col("_kind") == 0).drop("_k", "_kind", "_reach", "_nk", "_nkind")
    return found.join(
        breakers.select(F.col("reached_ms").alias("_next_reach"),
                        F.col("partition").alias("trigger_partition"),
                        F.col("offset").alias("trigger_offset")),
        on="_next_reach", how="left").drop("_next_reach")
