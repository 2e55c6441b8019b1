"""Calling an external application per record, and routing the outcomes.

The application's answers are a table of replies keyed by the record's log
position; a record replayed after a crash may have been called again, and the
latest attempt is the one that counts.  Each record then takes exactly one
route: ``ok`` (success), ``recoverable`` (the failure's class is
``java.lang.IllegalStateException`` or a subclass) or ``fatal`` (anything else,
including no reply).  A fatal record stops its partition.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType, pandas_udf

from tallystream.session import broadcast_if_small, materialize

RECOVERABLE_ROOT = "java.lang.IllegalStateException"
CAUSE_HEADER = "exception cause"

# Ancestors of each class, nearest first.  The chain ends after the root, after
# a parent that is not itself listed, or before a class already in the chain.
CLASS_CLOSURE_SQL = """
WITH RECURSIVE chain(class_name, cur, ancestors) AS (
  SELECT class_name, parent_name, CAST(array() AS array<string>) FROM {classes}
  UNION ALL
  SELECT c.class_name, e.parent_name, array_append(c.ancestors, c.cur)
  FROM chain c LEFT JOIN {classes} e ON e.class_name = c.cur
  WHERE c.cur IS NOT NULL AND c.cur <> c.class_name AND NOT array_contains(c.ancestors, c.cur)
)
SELECT class_name, max_by(ancestors, size(ancestors)) AS ancestors
FROM chain GROUP BY class_name
"""


def class_closure(spark: SparkSession, error_classes: DataFrame, root: str = RECOVERABLE_ROOT) -> DataFrame:
    """Each class with its ancestors, depth and whether a failure with it is recoverable."""
    closure = spark.sql(CLASS_CLOSURE_SQL, classes=error_classes.select("class_name", "parent_name"))
    return closure.select(
        "class_name",
        F.size("ancestors").cast("int").alias("depth"),
        "ancestors",
        ((F.col("class_name") == root) | F.array_contains("ancestors", root)).alias("recoverable"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per log position: the greatest attempt, then the greatest call id.

    Exact repeats share a call id and are identical, so they count once.  The
    choice is a partial aggregate, combined on the map side.
    """
    best = F.max_by(
        F.struct("call_id", "attempt", "result_key", "result_value", "error_class", "error_message"),
        F.struct("attempt", "call_id"),
    )
    return (
        replies.groupBy("topic", "partition", "offset").agg(best.alias("_r"))
        .select("topic", "partition", "offset", "_r.*")
    )


def call_outcomes(records: DataFrame, replies: DataFrame, closure: DataFrame,
                  root: str = RECOVERABLE_ROOT) -> DataFrame:
    """Each record with its outcome and route.

    Adds ``has_reply``, ``ok``, ``result_key``, ``result_value``,
    ``error_class``, ``error_types`` (the class then its ancestors), ``error_message``
    and ``route``.  Records and replies are both clustered by log position, so
    the join needs no shuffle beyond the deduplication and reply choice.  The
    class table is broadcast after a check of its length: most records have no
    error class, and a shuffle by class would send them all to one task.
    """
    r = latest_replies(replies).withColumn("has_reply", F.lit(True))
    joined = records.join(r, on=["topic", "partition", "offset"], how="left")
    cls = closure.select(F.col("class_name").alias("error_class"), F.col("ancestors").alias("_anc"),
                         F.col("recoverable").alias("_rec"))
    out = joined.join(broadcast_if_small(cls), on="error_class", how="left")
    has = F.coalesce(F.col("has_reply"), F.lit(False))
    ok = has & F.col("error_class").isNull()
    recoverable = has & F.col("error_class").isNotNull() & F.coalesce(F.col("_rec"), F.col("error_class") == root)
    route = F.when(ok, "ok").when(recoverable, "recoverable").otherwise("fatal")
    types = F.when(F.col("error_class").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.concat(F.array(F.col("error_class")), F.coalesce(F.col("_anc"), F.array().cast("array<string>"))))
    return out.select(
        *records.columns,
        has.alias("has_reply"), ok.alias("ok"),
        F.when(ok, F.col("result_key")).alias("result_key"),
        F.when(ok, F.col("result_value")).alias("result_value"),
        "error_class", types.alias("error_types"), "error_message",
        route.alias("route"),
    )


def first_fatal(outcomes: DataFrame) -> DataFrame:
    """Where each stopped partition stops: ``partition``, ``fatal_offset``; one row per stopped partition."""
    return outcomes.where(F.col("route") == "fatal").groupBy("partition").agg(F.min("offset").alias("fatal_offset"))


def with_stops(outcomes: DataFrame) -> DataFrame:
    """Add ``fatal_offset``, the partition's first fatal offset, or null where nothing stops it.

    The stops are found first, from narrow columns, and then broadcast after a
    check of their number, so that whole records are not shuffled by partition.
    """
    stops = broadcast_if_small(materialize(first_fatal(outcomes)))
    return outcomes.join(stops, on="partition", how="left")


def stop_on_fatal(outcomes: DataFrame, mode: str = "truncate") -> DataFrame:
    """Keep each partition's records strictly before its first fatal one.

    ``mode='raise'`` instead fails the job at the first fatal record it meets,
    naming it; the check sits in a filter so the optimizer cannot drop it.
    """
    if mode == "raise":
        msg = F.format_string("fatal outcome at partition %d offset %d: %s", F.col("partition"), F.col("offset"),
                              F.coalesce(F.col("error_class"), F.lit("no reply")))
        return outcomes.where(F.when(F.col("route") == "fatal", F.raise_error(msg)).otherwise(F.lit(True)))
    return before_stops(outcomes, materialize(first_fatal(outcomes)))


def before_stops(outcomes: DataFrame, stops: DataFrame) -> DataFrame:
    """The records before their partition's ``fatal_offset``, given a stored table of the stops."""
    marked = outcomes.join(broadcast_if_small(stops), on="partition", how="left")
    return marked.where(F.col("fatal_offset").isNull() | (F.col("offset") < F.col("fatal_offset"))).drop("fatal_offset")


def with_cause_header(headers: Column, message: Column, name: str = CAUSE_HEADER) -> Column:
    """The record's headers (null as empty) followed by the cause header with the UTF-8 message."""
    existing = F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>"))
    cause = F.struct(F.lit(name).alias("key"), F.encode(F.coalesce(message, F.lit("")), "UTF-8").alias("value"))
    return F.array_append(existing, cause)


def routed_rows(kept: DataFrame) -> DataFrame:
    """The rows of the routing job: ok rows carry the result value, recoverable ones the original."""
    ok = F.col("route") == "ok"
    return kept.where(F.col("route") != "fatal").select(
        "partition", "offset", "route", "key",
        F.when(ok, F.col("result_value")).otherwise(F.col("value")).alias("value"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("error_message"), F.lit(""))).alias("cause"),
    )


def success_records(outcomes: DataFrame) -> DataFrame:
    """Success output: the result value under the record's own key."""
    return outcomes.where(F.col("route") == "ok").select(
        "partition", "offset", "key", F.col("result_value").alias("value"))


def dead_letter_records(outcomes: DataFrame) -> DataFrame:
    """Dead-letter output: original key and value with the failure message appended as a header."""
    return outcomes.where(F.col("route") == "recoverable").select(
        "partition", "offset", "key", "value", with_cause_header(F.col("headers"), F.col("error_message")).alias("headers"))


def read_dead_letters(dead_letters: DataFrame, name: str = CAUSE_HEADER) -> DataFrame:
    """One row per cause header of each dead-letter record, in header order."""
    matching = F.filter(F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>")),
                        lambda h: h["key"] == F.lit(name))
    return dead_letters.select("partition", "offset", "key", "value", F.posexplode(matching).alias("_pos", "_h")) \
        .select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("header_pos"), "key", "value",
                F.decode(F.col("_h.value"), "UTF-8").alias("cause"))


def recover_into_store(outcomes: DataFrame, snapshot: DataFrame, records: DataFrame,
                       put_prefix: str = "n", rollback_prefix: str = "de") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The store job: drain, record recoverable failures, stop at a fatal one.

    Returns (final store, drained entries, rolled-back entries).  A partition
    with at least one record drains its leftovers first; its recoverable
    records before the first fatal one put ``n+key -> n+value`` (a null operand
    written as 'null'); the fatal record's ``de`` entry is rolled back.
    """
    def pre(prefix: str, c: str) -> Column:
        return F.concat(F.lit(prefix), F.coalesce(F.col(c), F.lit("null")))

    from tallystream.operators.state import drain_on_start, latest_by_key

    leftovers = drain_on_start(snapshot, records)
    kept_leftovers = leftovers.where(~F.col("drained")).select("partition", "key", "value")
    drained = leftovers.where(F.col("drained")).select("partition", "key", "value")
    marked = with_stops(outcomes)
    before = F.col("fatal_offset").isNull() | (F.col("offset") < F.col("fatal_offset"))
    puts = marked.where(before & (F.col("route") == "recoverable")).select(
        "partition", "offset", pre(put_prefix, "key").alias("key"), pre(put_prefix, "value").alias("value"))
    store = latest_by_key(puts).unionByName(kept_leftovers)
    rolled_back = marked.where(F.col("offset") == F.col("fatal_offset")).select("partition", "offset", pre(rollback_prefix, "key").alias("key"),
                               pre(rollback_prefix, "value").alias("value"))
    return store, drained, rolled_back


def failed_by_key(outcomes: DataFrame) -> DataFrame:
    """Error store: the latest original value of each recoverably failed key, per partition."""
    from tallystream.operators.state import latest_by_key

    rec = outcomes.where((F.col("route") == "recoverable") & F.col("key").isNotNull())
    return latest_by_key(rec.select("partition", "offset", "key", "value"))


def apply_function(df: DataFrame, fn: Callable) -> DataFrame:
    """Call a Python function per record and capture its result or exception.

    ``fn(key, value)`` returns ``(result_key, result_value)`` or raises.  The
    call runs in Arrow batches; the outcome struct holds the result, the
    exception's class and its bases (for routing) and its message.  The
    function is marked non-deterministic so it is not re-planned, and callers
    should persist or write the result before fanning out to several outputs.
    """
    schema = "ok boolean, result struct<key:string,value:string>, error_types array<string>, error_message string"

    def call(keys, values):
        oks, results, types, messages = [], [], [], []
        for k, v in zip(keys, values):
            try:
                rk, rv = fn(k, v)
                oks.append(True), results.append({"key": rk, "value": rv}), types.append([]), messages.append(None)
            except Exception as exc:  # the outcome records any failure of the caller's function
                oks.append(False), results.append(None)
                types.append([f"{c.__module__}.{c.__qualname__}" for c in type(exc).__mro__ if c is not object])
                messages.append(str(exc))
        return pd.DataFrame({"ok": oks, "result": results, "error_types": types, "error_message": messages})

    return df.withColumn("outcome", pandas_udf(call, schema, PandasUDFType.SCALAR).asNondeterministic()(F.col("key"), F.col("value")))
