"""The error-routing jobs: outcomes of the external call, routes, outputs and the error store.

Records and the application's replies are both keyed by log position; the
class hierarchy decides which failures are recoverable.
"""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.operators import errors as E
from tallystream.operators.records import with_payload
from tallystream.session import broadcast_if_small, exists, fresh_dir, materialize
from tallystream.sources import stored
from tallystream.sources.log import dedupe_deliveries, epoch_ms, one_per_position, read_table, start_offsets
from tallystream.sources.sinks import publish, write_records, write_table

# Workers get this module's functions by value and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
log = logging.getLogger(__name__)

SUCCESS_TOPIC, DEAD_LETTER_TOPIC = "success", "ingest-dlq"
HOUR_MS = 3_600_000


class FatalRecords(RuntimeError):
    """A run met records whose failure is not recoverable; the message names the first of each partition."""


def closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_closure(spark, read_table(spark, data_dir, "error_classes"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record (once per position) with its chosen reply, outcome and route."""
    recs = dedupe_deliveries(read_table(spark, data_dir, "records"))
    return E.call_outcomes(recs, read_table(spark, data_dir, "replies"), closure(spark, data_dir))


def error_class_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exception class with its ancestors, depth and recoverability."""
    return closure(spark, data_dir).select("class_name", "depth", "ancestors", "recoverable")


def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of the external call next to each record."""
    return outcomes(spark, data_dir).select(
        "partition", "offset", "ok", "result_key", "result_value", "error_types", "error_message")


def route_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One route per record: ok, recoverable or fatal."""
    return outcomes(spark, data_dir).select("partition", "offset", "route")


def stop_on_fatal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each partition strictly before its first fatal outcome."""
    return E.stop_on_fatal(outcomes(spark, data_dir)).select("partition", "offset")


def first_fatal_records(routed: DataFrame) -> DataFrame:
    """The record that stops each stopped partition, with its failure (for the run report)."""
    failure = F.struct("key", "error_class", "error_message")
    return routed.where(F.col("route") == "fatal").groupBy("partition").agg(
        F.min("offset").alias("offset"), F.min_by(failure, "offset").alias("_f")).select("partition", "offset", "_f.*")


def report_stops(stops: DataFrame, fail: bool = False) -> None:
    """Log each partition's stopping record, as :func:`first_fatal_records` gives them; with ``fail``, raise :class:`FatalRecords` naming them."""
    lines = []
    for r in stops.orderBy("partition").toLocalIterator():
        lines.append(f"partition {r.partition} stopped at offset {r.offset}, key {r.key!r}: "
                     f"{r.error_class or 'no reply'}: {r.error_message}")
        log.warning(lines[-1])
    if fail and lines:
        raise FatalRecords("; ".join(lines))


def error_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None, fail: bool = False) -> DataFrame:
    """The live routing job: write both outputs up to each partition's first fatal record and read them back.

    One write commits successes and dead letters together, so a crash leaves
    both or neither.  Stopping records are logged; ``fail`` makes the run fail
    on them once the outputs are written.
    """
    routed = outcomes(spark, data_dir)
    path = out_dir or fresh_dir(spark, "routed-topics")
    stops = materialize(first_fatal_records(routed))
    write_records(routed_topic_rows(E.before_stops(routed, stops.select("partition", F.col("offset").alias("fatal_offset")))), path, partition_by="topic")
    report_stops(stops, fail)
    back = spark.read.parquet(path)
    ok = F.col("topic") == SUCCESS_TOPIC
    return back.select(
        "partition", "offset", F.when(ok, "ok").otherwise("recoverable").alias("route"), "key", "value",
        F.when(~ok, F.decode(F.element_at("headers", -1)["value"], "UTF-8")).alias("cause"))


def success_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Succeeded records with the application's result value under their own key (no stop)."""
    return publish(E.success_records(outcomes(spark, data_dir)), "success-records", out_dir)


def dead_letter_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recoverably failed records with the failure message appended as a header (no stop)."""
    return publish(E.dead_letter_records(outcomes(spark, data_dir)), "dead-letter-records", out_dir)


def dead_letter_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 'exception cause' header of each dead-letter record."""
    dl = one_per_position(read_table(spark, data_dir, "dead_letters"))
    return E.read_dead_letters(dl)


def failed_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error store: latest original value per partition and recoverably failed key."""
    return E.failed_by_key(outcomes(spark, data_dir))


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exception class: implied route, failing records and their distinct keys."""
    o = outcomes(spark, data_dir).where(F.col("error_class").isNotNull())
    return o.groupBy("error_class").agg(
        F.max(F.col("route")).alias("route"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("key").alias("n_keys"))


def routing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records in, routed per route before the stop, the stop, and those never reached."""
    j = E.with_stops(outcomes(spark, data_dir))
    before = F.col("fatal_offset").isNull() | (F.col("offset") < F.col("fatal_offset"))
    return j.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.sum((before & (F.col("route") == "ok")).cast("long")).alias("n_ok"),
        F.sum((before & (F.col("route") == "recoverable")).cast("long")).alias("n_recoverable"),
        F.max(F.col("fatal_offset").isNotNull().cast("long")).alias("n_fatal"),
        F.sum((F.col("offset") > F.col("fatal_offset")).cast("long")).alias("_after"),
    ).select("partition", "n_input", "n_ok", "n_recoverable", "n_fatal",
             F.coalesce(F.col("_after"), F.lit(0)).cast("bigint").alias("n_unreached"))


def routed_topic_rows(kept: DataFrame) -> DataFrame:
    """The routing job's two outputs, as records of the success and the dead-letter topic."""
    empty = F.array().cast("array<struct<key:string,value:binary>>")
    ok = F.col("route") == "ok"
    return kept.where(F.col("route") != "fatal").select(
        F.when(ok, F.lit(SUCCESS_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC)).alias("topic"),
        "partition", "offset", "key",
        F.when(ok, F.col("result_value")).otherwise(F.col("value")).alias("value"),
        F.when(ok, F.coalesce(F.col("headers"), empty))
        .otherwise(E.with_cause_header(F.col("headers"), F.col("error_message"))).alias("headers"))


def write_routed_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both outputs to one folder partitioned by topic (a rerun replaces it) and read it back."""
    path = out_dir or fresh_dir(spark, "routed-topics")
    write_records(routed_topic_rows(E.stop_on_fatal(outcomes(spark, data_dir))), path, partition_by="topic")
    back = spark.read.parquet(path)
    return back.select("topic", "partition", "offset", "key", "value", "headers")


def recover_into_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The store job's final error store per partition after drain, puts and the fatal stop.

    The store is kept below ``store_dir`` in ``entries``, of which only the buckets of
    partitions with records are rewritten; ``drained`` and ``rolled_back`` report the rest.
    """
    root = store_dir or fresh_dir(spark, "error-store")
    leftovers = read_table(spark, data_dir, "store_snapshot").where(F.col("store") == "error-store").select("partition", "key", "value")
    if not exists(spark, f"{root}/entries"):
        stored.create_store(leftovers, f"{root}/entries")
    held = materialize(stored.read_store(spark, f"{root}/entries"))
    records = read_table(spark, data_dir, "records")
    store, drained, rolled_back = E.recover_into_store(materialize(outcomes(spark, data_dir)), held, records)
    write_table(drained, f"{root}/drained")
    write_table(rolled_back, f"{root}/rolled_back")
    fresh = materialize(store.join(broadcast_if_small(records.select("partition").distinct()), "partition", "left_semi")
                        .withColumn("bucket", stored.bucket_of("key")))
    touched = fresh.select(*stored.PLACE).union(drained.select("partition", stored.bucket_of("key"))).distinct()
    stored.replace_buckets(spark, f"{root}/entries", touched.withColumn("upto", F.lit(None).cast("bigint")), lambda old: fresh)
    return stored.read_store(spark, f"{root}/entries")


def unrecovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest record failed in the external application, since when and how often in a row.

    The last success of each key is found first, as a partial aggregate; what came
    after it is then counted, so that a hot key's records are never sorted in one task.
    """
    calls = materialize(outcomes(spark, data_dir).where("key IS NOT NULL").select("partition", "key", "offset", "ok", "error_class", epoch_ms("received_at").alias("r_ms")))
    last = calls.groupBy("partition", "key").agg(F.max(F.when(F.col("ok"), F.col("offset"))).alias("last_ok"), F.max("offset").alias("last_offset"))
    failing = last.where("last_ok IS NULL OR last_ok < last_offset").select("partition", "key", "last_ok")
    return calls.join(failing, ["partition", "key"]).where("last_ok IS NULL OR offset > last_ok").groupBy("partition", "key").agg(
        F.count("*").alias("n_failed"), F.min_by("r_ms", "offset").alias("since_ms"), F.max("offset").alias("last_offset"),
        F.max_by("error_class", "offset").alias("error_class"))


def superseded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that succeeded, though a later call for the same record was used: the ones to undo."""
    place = ["topic", "partition", "offset"]
    calls = read_table(spark, data_dir, "replies").dropDuplicates(["call_id"])
    used = E.latest_replies(calls).select(*place, F.col("call_id").alias("used_call_id"), F.col("error_class").isNotNull().alias("used_failed"))
    return calls.where("error_class IS NULL").join(used, place).where("call_id != used_call_id").select(
        "call_id", *place, "attempt", "result_key", "result_value", "used_call_id", "used_failed")


def routing_catch_up(spark: SparkSession, data_dir: str, group_id: str = "error-router", topic: str = "ingest",
                     out_dir: str | None = None) -> DataFrame:
    """Route what the consumer group has not read yet, then commit how far each partition got.

    Writes ``routed`` (both outputs, by topic) and, once that is complete,
    ``commits`` below ``out_dir``.  A partition without new records keeps its
    place.  Returns one row per partition with the records routed in this run.
    """
    path = out_dir or fresh_dir(spark, "routing-catch-up")
    records = read_table(spark, data_dir, "records")
    starts = materialize(start_offsets(records, read_table(spark, data_dir, "offset_commits"), group_id, topic))
    unread = broadcast_if_small(starts.select("partition", "start_offset"))

    def new(table: str) -> DataFrame:
        rows = read_table(spark, data_dir, table).join(unread, "partition")
        return rows.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")

    routed = E.call_outcomes(dedupe_deliveries(new("records")), new("replies"), closure(spark, data_dir))
    write_records(routed_topic_rows(E.stop_on_fatal(routed)), f"{path}/routed", partition_by="topic")
    report_stops(first_fatal_records(routed))

    ok = F.col("topic") == SUCCESS_TOPIC
    done = spark.read.parquet(f"{path}/routed").groupBy("partition").agg(
        F.count_if(ok).alias("n_ok"), F.count_if(~ok).alias("n_recoverable"))
    progress = starts.join(E.first_fatal(routed), "partition", "left").join(done, "partition", "left").select(
        "partition", "start_offset", F.coalesce("fatal_offset", "log_end").alias("next_offset"),
        F.col("fatal_offset").isNotNull().alias("stopped"),
        F.coalesce("n_ok", F.lit(0)).cast("bigint").alias("n_ok"),
        F.coalesce("n_recoverable", F.lit(0)).cast("bigint").alias("n_recoverable"))
    write_table(progress.select("*", F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"),
                                F.current_timestamp().alias("committed_at")), f"{path}/commits")
    return spark.read.parquet(f"{path}/commits").select(progress.columns)


class RejectedValue(ValueError):
    """A value that a later run may accept."""


class NotAnObject(RejectedValue):
    """A value that is not one JSON object."""


def accept_objects(key: str | None, value: str | None) -> tuple[str | None, str]:
    """Return a record whose value is a JSON object unchanged; fail on any other."""
    def no_constant(name: str):
        raise ValueError(name)

    if value is None:
        raise TypeError("bad exc")
    try:
        found = json.loads(value, parse_constant=no_constant, parse_int=float)
    except ValueError:
        found = None
    if not isinstance(found, dict):
        raise NotAnObject("tr exc")
    return key, value


def caller_function_routing(spark: SparkSession, data_dir: str, call: Callable = accept_objects,
                            recoverable: Sequence[type[Exception]] = (RejectedValue,)) -> DataFrame:
    """Call ``call(key, value)`` once per record and route by its result or failure.

    ``recoverable`` lists the exception types, subtypes included, that send a
    record to the dead letters; any other failure is fatal.  The outcomes are
    stored before they are returned, so that all outputs stem from one call.
    """
    records = one_per_position(read_table(spark, data_dir, "records").select("partition", "offset", "key", "value"))
    soft = F.array(*[F.lit(f"{t.__module__}.{t.__qualname__}") for t in recoverable]).cast("array<string>")
    route = F.when(F.col("outcome.ok"), "ok").when(F.arrays_overlap("outcome.error_types", soft), "recoverable").otherwise("fatal")
    path = fresh_dir(spark, "called-records")
    write_table(E.apply_function(records, call).select(
        "partition", "offset", route.alias("route"), F.col("outcome.result.key").alias("result_key"),
        F.col("outcome.result.value").alias("result_value"), F.col("outcome.error_message").alias("error_message")), path)
    return spark.read.parquet(path)


def external_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and category: calls, failures, replays that changed the outcome, and first-answer times.

    The percentiles are exact: answer times are first counted per millisecond,
    so that a busy category costs one row per distinct time.
    """
    hour = (F.floor(epoch_ms("received_at") / HOUR_MS) * HOUR_MS).cast("bigint")
    records = one_per_position(with_payload(read_table(spark, data_dir, "records")).select(
        "partition", "offset", hour.alias("hour_start_ms"), "category", epoch_ms("received_at").alias("asked_ms")))
    calls = read_table(spark, data_dir, "replies").select(
        "call_id", "partition", "offset", "attempt", F.col("error_class").isNotNull().alias("failed"),
        epoch_ms("replied_at").alias("answered_ms")).dropDuplicates(["call_id"])
    called = calls.join(records, ["partition", "offset"])
    group = ["hour_start_ms", "category"]

    per_record = called.groupBy(*group, "partition", "offset").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("failed").alias("failures"))
    totals = per_record.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("calls").alias("n_calls"), F.sum("failures").alias("n_failed"),
        F.count_if((F.col("failures") > 0) & (F.col("failures") < F.col("calls"))).alias("n_changed"))

    times = called.where("attempt = 1").groupBy(*group, (F.col("answered_ms") - F.col("asked_ms")).alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("ms"))
    share = times.select(*group, "ms", upto.alias("upto"), F.sum("n").over(Window.partitionBy(*group)).alias("all"))

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * p, F.col("ms"))).alias(f"p{p}_ms")

    answers = share.groupBy(F.col("hour_start_ms").alias("h"), F.col("category").alias("c")).agg(percentile(50), percentile(95))
    return totals.join(answers, (F.col("hour_start_ms") == F.col("h")) & F.col("category").eqNullSafe(F.col("c")), "left").drop("h", "c")


# Reference SQL (DuckDB, tables registered as views under their names) for tests.
UNRECOVERED_KEYS_SQL = """
WITH once AS (SELECT DISTINCT ON (partition, "offset") * FROM records WHERE key IS NOT NULL),
reply AS (SELECT topic, partition, "offset", arg_max(error_class IS NOT NULL, (attempt, call_id)) AS failed,
                 arg_max({'c': error_class}, (attempt, call_id)).c AS error_class FROM replies GROUP BY ALL),
calls AS (SELECT o.partition, o.key, o."offset", epoch_ms(received_at) AS r_ms, coalesce(failed, true) AS failed, error_class
          FROM once o LEFT JOIN reply r ON o.topic = r.topic AND o.partition = r.partition AND o."offset" = r."offset"),
since AS (SELECT *, max(CASE WHEN NOT failed THEN "offset" END) OVER (PARTITION BY partition, key) AS last_ok FROM calls)
SELECT partition, key, count(*) AS n_failed, arg_min(r_ms, "offset") AS since_ms, max("offset") AS last_offset,
       arg_max({'c': error_class}, "offset").c AS error_class
FROM since WHERE last_ok IS NULL OR "offset" > last_ok GROUP BY partition, key
"""

SUPERSEDED_CALLS_SQL = """
WITH calls AS (SELECT DISTINCT ON (call_id) * FROM replies),
ranked AS (SELECT *, first_value(call_id) OVER later AS used_call_id, first_value(error_class IS NOT NULL) OVER later AS used_failed
           FROM calls WINDOW later AS (PARTITION BY topic, partition, "offset" ORDER BY attempt DESC, call_id DESC))
SELECT call_id, topic, partition, "offset", attempt, result_key, result_value, used_call_id, used_failed
FROM ranked WHERE error_class IS NULL AND call_id <> used_call_id
"""
