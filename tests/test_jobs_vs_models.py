"""Each job against its record-at-a-time model, on the odd tables and on sf0.001."""

from __future__ import annotations

import json

import pytest

import models as M
from tallystream.plans import cluster_jobs, routing_jobs, store_jobs, window_jobs


def rows(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def recs(data_dir):
    return M.load(data_dir, "records")


def test_window_counts(spark, data_dir, recs):
    got = rows(window_jobs.window_counts(spark, data_dir), "category", "window_start_ms", "window_end_ms", "n")
    assert got == M.window_counts(recs)


def test_drop_late(spark, data_dir, recs):
    got = rows(window_jobs.drop_late(spark, data_dir), "partition", "offset", "category", "window_start_ms")
    assert got == M.drop_late(recs)


def test_late_records_complement(spark, data_dir, recs):
    got = rows(window_jobs.late_records(spark, data_dir), "partition", "offset", "category", "window_start_ms",
               "stream_time_ms", "lateness_ms")
    assert got == M.late_records(recs)
    assert len(got) + len(M.drop_late(recs)) == len(M.categorised(recs))


def test_count_updates(spark, data_dir, recs):
    got = rows(window_jobs.count_updates(spark, data_dir), "partition", "offset", "category", "window_start_ms", "n")
    assert got == M.count_updates(recs)


def test_final_window_counts(spark, data_dir, recs):
    got = rows(window_jobs.final_window_counts(spark, data_dir), "category", "window_start_ms", "window_end_ms", "n")
    assert got == M.final_window_counts(recs)


def test_suppressed_window_counts(spark, data_dir, recs):
    got = rows(window_jobs.suppressed_window_counts(spark, data_dir),
               "category", "window_start_ms", "window_end_ms", "n")
    assert got == M.suppressed_window_counts(recs)


def test_suppression_emit_points(spark, data_dir, recs):
    got = rows(window_jobs.suppression_emit_points(spark, data_dir),
               "category", "window_start_ms", "n", "trigger_partition", "trigger_offset")
    assert got == M.suppression_emit_points(recs)


def test_suppress_short_limit(spark, data_dir, recs):
    got = rows(window_jobs.suppress_short_limit(spark, data_dir), "category", "window_start_ms", "emit_seq", "n")
    assert got == M.suppress_short_limit(recs)


def test_partition_clock(spark, data_dir, recs):
    got = rows(window_jobs.window_counts_partition_clock(spark, data_dir),
               "partition", "category", "window_start_ms", "window_end_ms", "n")
    assert got == M.partition_clock_counts(recs)


def test_lateness_by_partition(spark, data_dir, recs):
    got = rows(window_jobs.lateness_by_partition(spark, data_dir), "partition", "hour_start_ms", "n", "n_late")
    assert got == M.lateness_by_partition(recs)


def test_error_routing(spark, data_dir, recs):
    replies, classes = M.load(data_dir, "replies"), M.load(data_dir, "error_classes")
    got = rows(routing_jobs.error_routing(spark, data_dir), "partition", "offset", "route", "key", "value", "cause")
    assert got == M.error_routing(recs, replies, classes)


def test_routes_cover_every_record(spark, data_dir, recs):
    got = rows(routing_jobs.route_outcomes(spark, data_dir), "partition", "offset", "route")
    replies, classes = M.load(data_dir, "replies"), M.load(data_dir, "error_classes")
    want = {(o["partition"], o["offset"], o["route"]) for o in M.outcomes(recs, replies, classes)}
    assert got == want


def test_routing_metrics_law(spark, data_dir):
    for r in routing_jobs.routing_metrics(spark, data_dir).collect():
        assert r["n_ok"] + r["n_recoverable"] + r["n_fatal"] + r["n_unreached"] == r["n_input"]


def test_latest_by_key(spark, data_dir, recs):
    got = rows(store_jobs.latest_by_key(spark, data_dir), "partition", "key", "value")
    assert got == M.latest_by_key(recs)


def test_running_store_size(spark, data_dir, recs):
    got = rows(store_jobs.running_store_size(spark, data_dir), "partition", "offset", "size")
    assert got == M.running_store_size(recs)


def test_cycling_counter(spark, data_dir, recs):
    got = set()
    for r in store_jobs.cycling_counter(spark, data_dir).collect():
        v = r["out_value"] if r["out_key"] == "doomedk" and r["counter"] is None else \
            json.dumps(json.loads(r["out_value"]), sort_keys=True)
        got.add((r["partition"], r["offset"], r["out_key"], v, r["counter"]))
    assert got == M.cycling_counter(recs)


def test_poll_sizes_and_polled_clusters(spark, data_dir, recs):
    polls, taken_by, _ = M.poll_queue(recs)
    got = rows(cluster_jobs.poll_sizes(spark, data_dir), "poll_ms", "n", "backlog")
    assert got == set(polls)
    clusters = cluster_jobs.polled_category_clusters(spark, data_dir).collect()
    assert sum(r["n"] for r in clusters) <= len(taken_by)
    for r in clusters:
        assert r["n"] == len(r["members"])


def test_batch_sizes_sum(spark, data_dir, recs):
    got = cluster_jobs.batch_sizes(spark, data_dir).collect()
    assert sum(r["n"] for r in got) == len(M.once(recs))
    starts = sorted(r["bucket_start_ms"] for r in got)
    assert all(b - a == 5000 for a, b in zip(starts, starts[1:]))
