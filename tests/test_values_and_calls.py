"""JSON edge cases, a caller's function per record, and key counts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

import models as M
from tallystream.functions import payload
from tallystream.operators.errors import apply_function
from tallystream.operators.records import with_payload
from tallystream.plans import window_jobs
from tallystream.session import _CLEANUP, materialize
from tallystream.streaming.counter import cycling_counter_restarts
from tallystream.plans.store_jobs import cycling_counter


def test_only_whole_json_values_parse(spark):
    # Values made up for this test.
    good = ['{"a":1}', '{"a":1,"a":{"b":2,"b":3}}', ' {"a":1} ', "[1]", '"x"', "3"]
    bad = ['{"a":1} trailing', '{"a":1}}', '{"a":1}{"b":2}', "1,2", "", "{", "1],[2", '1,"end-of-value"']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    found = {r.value: r.ok for r in payload.with_parsed(rows).select("value", F.col("_parsed").isNotNull().alias("ok")).collect()}
    assert found == {v: v in good for v in good + bad}


def test_parsing_keeps_size_estimates(spark):
    """Columns selected after parsing must not look smaller than without it, or joins broadcast large tables."""
    rows = spark.range(1000).select((F.col("id") % 9).cast("int").alias("partition"), F.col("id").alias("offset"), F.lit("k").alias("key"),
                                    F.format_string('{"category":"%d"}', "id").alias("value"))

    def estimate(df):
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    place = ["partition", "offset"]
    assert estimate(with_payload(rows).select(*place, "category")) >= estimate(rows.select(*place)) * 0.9


def test_apply_function_keeps_results_and_failures(spark):
    def call(key, value):
        if value == "soft":
            raise ValueError("try again")
        if value == "hard":
            raise OSError("gone")
        return key, value.upper()

    rows = spark.createDataFrame([("a", "fine"), ("b", "soft"), ("c", "hard")], "key string, value string")
    out = {r.key: r.outcome for r in apply_function(rows, call).collect()}
    assert out["a"].ok and out["a"].result.value == "FINE"
    assert not out["b"].ok and "builtins.ValueError" in out["b"].error_types and out["b"].error_message == "try again"
    assert not out["c"].ok and "builtins.OSError" in out["c"].error_types


def test_restarted_counter_equals_the_batch_job(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    columns = ["partition", "offset", "out_key", "out_value", "counter"]
    stream, batch = (sorted(map(tuple, job(spark, folder).select(columns).collect())) for job in (cycling_counter_restarts, cycling_counter))
    assert stream == batch


def test_key_counts_are_exact(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    keys = {}
    for record in M.categorised(M.load(folder, "records")):
        if record["key"] is not None:
            keys.setdefault((record["category"], record["t_ms"] // 60_000 * 60_000), set()).add(record["key"])
    counts = window_jobs.approx_keys_per_window(spark, folder).collect()
    assert {(r.category, r.window_start_ms): r.keys_est for r in counts} == {k: len(v) for k, v in keys.items()}


def test_materialize_deletes_what_it_shuffled(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = spark.range(50_000).repartition(7, "id")
    before, setting = disk.getAllFiles().size(), spark.conf.get(_CLEANUP)
    stored = materialize(shuffled)
    end = time.monotonic() + 20
    while disk.getAllFiles().size() > before and time.monotonic() < end:  # files are deleted in the background
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert stored.count() == shuffled.count() == 50_000 and spark.conf.get(_CLEANUP) == setting
