"""Micro-batch clustering: group what arrived in each interval by category.

Two consumers are modelled.  The buffered one cuts the arrival time into
epoch-aligned intervals and groups each interval's records.  The polled one
polls every interval and takes at most a fixed number of waiting records, so
a burst spills into later polls.  The polled queue is a Lindley recursion,
``backlog_k = max(0, backlog_{k-1} + arrivals_k - cap)``, whose closed form
``S_k - min(0, S_1..S_k)`` over the running sum ``S`` of ``arrivals - cap``
needs only running aggregates over the (small) table of polls.  Which poll
takes a record then follows from its global arrival rank and the running
number taken, with an exact equi-join on the rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions import payload as P
from tallystream.operators.records import with_payload
from tallystream.operators.scan import running_aggregate, running_in_arrival_order
from tallystream.sources.log import epoch_ms


def bucket_start(ms: Column, interval_ms: int) -> Column:
    return (F.floor(ms / F.lit(interval_ms)) * F.lit(interval_ms)).cast("bigint")


def clusterable(records: DataFrame, tag_key: str | None = "origKey") -> DataFrame:
    """Records that can join a cluster: object values whose category is a string, missing or null.

    Adds ``r_ms`` and ``member`` (the value, with the record key set as
    ``tag_key`` when given).  Other records are quarantined by the caller.
    """
    p = with_payload(records).where(
        (F.col("kind") == "object") & F.col("category_type").isin("string", "missing", "null"))
    member = P.put_field("_parsed", tag_key, F.col("key")) if tag_key else F.col("value")
    return p.select("partition", "offset", "key", "category", epoch_ms("received_at").alias("r_ms"),
                    member.alias("member"))


def quarantined(records: DataFrame) -> DataFrame:
    """Records a clustering job refuses: not a JSON object, or a non-string category."""
    p = with_payload(records)
    return p.where((F.col("kind") != "object") | ~F.col("category_type").isin("string", "missing", "null")) \
        .select("partition", "offset", "key", "value", F.coalesce(F.col("category_type"), F.col("kind")).alias("reason"))


def clusters(members: DataFrame, batch_col: str) -> DataFrame:
    """One row per batch and category: size and members in arrival order.

    The member list is built with a collect after a partial aggregation; the
    sort key travels with each member so the order does not depend on the
    shuffle.
    """
    return (
        members.groupBy(batch_col, "category")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct("r_ms", "partition", "offset", "member"))).alias("_m"),
        )
        .select(batch_col, "category", "n", F.transform("_m", lambda m: m["member"]).alias("members"))
    )


def cluster_sizes(members: DataFrame, batch_col: str) -> DataFrame:
    """Cluster sizes without the member lists (for logging)."""
    return members.groupBy(batch_col, "category").agg(F.count(F.lit(1)).alias("n"))


def cluster_line(category: Column, n: Column) -> Column:
    """The clustering job's log line: category ('null' for the null group), ' - ', size."""
    return F.concat(F.coalesce(category, F.lit("null")), F.lit(" - "), n.cast("string"))


def interval_spine(bounds: DataFrame, lo: str, hi: str, step: int, name: str) -> DataFrame:
    """Every multiple of ``step`` from ``lo`` to ``hi`` (one row of bounds), spread over tasks.

    Hours are generated first and then each hour's steps, so no single task
    makes the whole series.
    """
    per_block = max(1, 3_600_000 // step)
    block = step * per_block
    blocks = bounds.select(F.explode(F.sequence(
        F.floor(F.col(lo) / block) * block, F.floor(F.col(hi) / block) * block, F.lit(block).cast("bigint"))).alias("_b"),
        F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    blocks = blocks.repartition("_b")
    steps = blocks.select(F.explode(F.sequence(F.col("_b"), F.col("_b") + F.lit(block - step),
                                               F.lit(step).cast("bigint"))).alias(name), "_lo", "_hi")
    return steps.where(F.col(name).between(F.col("_lo"), F.col("_hi"))).select(name)


def batch_sizes(records: DataFrame, interval_ms: int = 5000) -> DataFrame:
    """Records per arrival interval from the first to the last, zero for idle intervals."""
    b = records.select(bucket_start(epoch_ms("received_at"), interval_ms).alias("bucket_start_ms"))
    counts = b.groupBy("bucket_start_ms").agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(F.min("bucket_start_ms").alias("lo"), F.max("bucket_start_ms").alias("hi"))
    spine = interval_spine(bounds, "lo", "hi", interval_ms, "bucket_start_ms")
    return spine.join(counts, "bucket_start_ms", "left").select(
        "bucket_start_ms", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def poll_time(ms: Column, interval_ms: int) -> Column:
    """The first poll strictly after ``ms``: polls happen at multiples of the interval."""
    return ((F.floor(ms / F.lit(interval_ms)) + 1) * F.lit(interval_ms)).cast("bigint")


def poll_sizes(records: DataFrame, interval_ms: int = 5000, cap: int = 500) -> DataFrame:
    """Per poll: records taken (at most ``cap``) and the backlog left, until the backlog is empty.

    Columns: poll_ms, n, backlog, taken_before (records taken by earlier polls).
    """
    arrivals = records.select(poll_time(epoch_ms("received_at"), interval_ms).alias("poll_ms")) \
        .groupBy("poll_ms").agg(F.count(F.lit(1)).alias("a"))
    bounds = arrivals.agg(F.min("poll_ms").alias("lo"), F.max("poll_ms").alias("hi"))
    spine = interval_spine(bounds, "lo", "hi", interval_ms, "poll_ms")
    polls = spine.join(arrivals, "poll_ms", "left").select(
        "poll_ms", F.coalesce(F.col("a"), F.lit(0)).cast("bigint").alias("a"))
    polls = polls.withColumn("_x", F.col("a") - F.lit(cap))
    levels = [("_hour", F.floor(F.col("poll_ms") / 3_600_000)), ("poll_ms", F.col("poll_ms"))]
    s = running_aggregate(polls, "_x", "sum", [], levels, ["poll_ms"], block_keys=["poll_ms"],
                          inclusive="_s", exclusive="_s_prev")
    m = running_aggregate(s, "_s", "min", [], levels, ["poll_ms"], block_keys=["poll_ms"],
                          inclusive="_m", exclusive="_m_prev")
    q = running_aggregate(m, "a", "sum", [], levels, ["poll_ms"], block_keys=["poll_ms"], inclusive="_arr")
    backlog = (F.col("_s") - F.least(F.lit(0), F.col("_m"))).cast("bigint")
    before = (F.col("_s_prev") - F.least(F.lit(0), F.coalesce(F.col("_m_prev"), F.lit(0)))).cast("bigint")
    q = q.select("poll_ms", "a", "_arr", backlog.alias("backlog"), before.alias("_prev_backlog"))
    q = q.withColumn("n", F.least(F.lit(cap).cast("bigint"), F.col("_prev_backlog") + F.col("a")))
    q = q.withColumn("taken_before", (F.col("_arr") - F.col("a") - F.col("_prev_backlog")).cast("bigint"))
    q = q.withColumn("_taken", F.col("taken_before") + F.col("n"))
    main = q.select("poll_ms", "n", "backlog", "taken_before")
    # Polls after the last arrival drain what is left, ``cap`` at a time.
    last = q.agg(F.max_by(F.struct("poll_ms", "backlog", "_taken"), F.col("poll_ms")).alias("_l")).select("_l.*")
    tail = last.where(F.col("backlog") > 0).select(
        F.col("poll_ms").alias("_p0"), F.col("backlog").alias("_b0"), F.col("_taken").alias("_t0"),
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("backlog") / F.lit(cap)).cast("bigint"))).alias("_i"))
    tail = tail.select(
        (F.col("_p0") + F.col("_i") * F.lit(interval_ms)).alias("poll_ms"),
        F.least(F.lit(cap).cast("bigint"), F.col("_b0") - (F.col("_i") - 1) * F.lit(cap)).alias("n"),
        F.greatest(F.lit(0).cast("bigint"), F.col("_b0") - F.col("_i") * F.lit(cap)).alias("backlog"),
        (F.col("_t0") + (F.col("_i") - 1) * F.lit(cap)).alias("taken_before"))
    return main.unionByName(tail)


def assign_polls(members: DataFrame, polls: DataFrame) -> DataFrame:
    """The poll that takes each record: polls take records first-in first-out.

    ``members`` must hold every record (with ``r_ms``) in arrival order
    (r_ms, partition, offset); its global rank is a running count, and poll
    ``k`` takes ranks ``taken_before + 1 .. taken_before + n``.  Expanding
    each poll into its (at most ``cap``) ranks makes this an exact equi-join.
    """
    ranked = running_in_arrival_order(members.withColumn("_one", F.lit(1)), "_one", "sum", [], inclusive="_rank")
    ranks = polls.where(F.col("n") > 0).select(
        "poll_ms", F.explode(F.sequence(F.col("taken_before") + 1, F.col("taken_before") + F.col("n"))).alias("_rank"))
    return ranked.join(ranks, "_rank").drop("_rank", "_one")
