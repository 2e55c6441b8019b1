"""Stream jobs give the same rows as their batch forms, across crashes and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import models as M
from tallystream.operators.errors import class_closure
from tallystream.plans import routing_jobs, window_jobs
from tallystream.sources.log import read_table
from tallystream.streaming import jobs as S
from tallystream.streaming import windows


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_window_updates_equal_batch(spark, small):
    batch = window_jobs.drop_late(spark, small).groupBy("category", "window_start_ms").agg(F.count("*").alias("n"))
    stream = windows.stream_window_updates(spark, small)
    cols = ["category", "window_start_ms", "n"]
    assert rows(stream, cols) == rows(batch, cols)


def test_resumable_routing_survives_crash_between_writes(spark, small):
    cols = ["partition", "offset", "route", "key", "value", "cause"]
    assert rows(S.resumable_routing(spark, small), cols) == rows(routing_jobs.error_routing(spark, small), cols)


@pytest.fixture(scope="module")
def repeated_topic(spark, small, tmp_path_factory):
    """The topic in two slices, and then all of it delivered once more."""
    topic = str(tmp_path_factory.mktemp("repeated") / "topic")
    for files in (2, 1):
        S.stage_topic(read_table(spark, small, "records"), topic, files)
    return topic


def test_windows_count_records_delivered_in_two_batches_once(spark, small, repeated_topic, tmp_path):
    batch = window_jobs.drop_late(spark, small).groupBy("category", "window_start_ms").agg(F.count("*").alias("n"))
    stream = windows.run_window_updates(spark, repeated_topic, str(tmp_path))
    cols = ["category", "window_start_ms", "n"]
    assert rows(stream, cols) == rows(batch, cols)


def test_routing_outputs_records_delivered_in_two_batches_once(spark, small, repeated_topic, tmp_path):
    closure = class_closure(spark, read_table(spark, small, "error_classes"))
    stream = S.run_resumable_routing(spark, repeated_topic, str(tmp_path), read_table(spark, small, "replies"), closure).committed_rows()
    cols = ["partition", "offset", "route", "key", "value", "cause"]
    found = [tuple(r[c] for c in cols) for r in stream.collect()]
    assert len(found) == len(set(found)) and set(found) == rows(routing_jobs.error_routing(spark, small), cols)


def test_suppressed_windows_survive_restarts(spark, small):
    cols = ["category", "window_start_ms", "window_end_ms", "n"]
    found = [tuple(r[c] for c in cols) for r in windows.window_counts_restartable(spark, small, restart_s=4).collect()]
    assert len(found) == len(set(found)) and set(found) == rows(window_jobs.suppressed_window_counts(spark, small), cols)


def test_held_windows_are_handed_over_once(spark, small, tmp_path):
    """Stop half-way, drain, and go on: every window comes out once, either way."""
    records = read_table(spark, small, "records")
    middle = F.lit(records.agg(F.expr("percentile_approx(received_at, 0.5)")).first()[0])
    root, topic, key = str(tmp_path), str(tmp_path / "topic"), ["category", "window_start_ms"]
    S.stage_topic(records.where(F.col("received_at") < middle), topic, 2)
    windows.run_suppressed_windows(spark, topic, root)
    first = rows(windows.drain_held_windows(spark, root), key)
    S.stage_topic(records.where(F.col("received_at") >= middle), topic, 2)
    windows.run_suppressed_windows(spark, topic, root)
    emitted = [tuple(r[c] for c in key) for r in windows.emitted_windows(spark, root).collect()]
    last = rows(windows.drain_held_windows(spark, root), key)
    every = [*first, *emitted, *last]
    accepted = window_jobs.drop_late(spark, small)
    assert first and last and len(every) == len(set(every)) and set(every) == rows(accepted, key)


def test_large_topics_are_cut_into_slices_of_many_files(spark, small, tmp_path):
    """No task reads a whole slice, and the files of each slice arrive before those of the next."""
    records, topic = read_table(spark, small, "records"), str(tmp_path / "topic")
    n = records.count()
    files = S.stage_topic(records, topic, 2, most=n // 4, file_rows=n // 16)
    written = sorted((os.path.join(topic, f) for f in os.listdir(topic) if f.endswith(".parquet")), key=os.path.getmtime)
    assert files == 3 and len(written) % files == 0 and len(written) >= 4 * files
    last = 0
    for at in range(0, len(written), files):
        sizes = [spark.read.parquet(f).count() for f in written[at: at + files]]
        low, high = spark.read.parquet(*written[at: at + files]).agg(F.min(F.unix_millis("received_at")), F.max(F.unix_millis("received_at"))).first()
        assert low > last and min(sizes) > 0 and max(sizes) < n // 8
        last = high
    assert spark.read.parquet(topic).exceptAll(records).isEmpty() and spark.read.parquet(topic).count() == n
    batch = window_jobs.drop_late(spark, small).groupBy("category", "window_start_ms").agg(F.count("*").alias("n"))
    cols = ["category", "window_start_ms", "n"]
    assert rows(windows.run_window_updates(spark, topic, str(tmp_path), files), cols) == rows(batch, cols)


def test_windows_held_at_the_end(spark, data_dir):
    counts = M.drop_late(M.load(data_dir, "records"))
    emitted = {r[:2] for r in M.suppressed_window_counts(M.load(data_dir, "records"))}
    found = {(r.category, r.window_start_ms): r.n for r in windows.stopped_window_stream(spark, data_dir).collect()}
    want = Counter(r[2:4] for r in counts)
    assert found == {w: n for w, n in want.items() if w not in emitted}


class CountedState:
    """A value or map in memory that stands in for the state store and counts the changes made to it."""

    def __init__(self, *_):
        self.held, self.changes = {}, 0

    def exists(self):
        return bool(self.held)

    def get(self):
        return self.held[None]

    def update(self, value):
        self.held[None] = value

    def iterator(self):
        return iter(list(self.held.items()))

    def updateValue(self, key, value):
        self.changes += 1
        self.held[key] = value

    def removeKey(self, key):
        self.changes += 1
        del self.held[key]


def test_windows_that_end_within_a_batch_leave_the_state_alone():
    counts = windows.WindowCounts()
    counts.clock, counts.read, counts.windows = CountedState(), CountedState(), CountedState()
    times = [range(0, 400_000, 1000), range(400_000, 402_000, 1000)]
    batches = [pd.DataFrame({"partition": 0, "offset": t, "category": "a", "t_ms": t, "r_ms": t}) for t in times]
    first, second = ([tuple(r) for out in counts.handleInputRows((0,), iter([b]), None) for r in out.itertuples(index=False)] for b in batches)
    assert first == [("a", start, start + 4000, 4) for start in range(0, 400_000, 4000)]
    assert second == [("a", 400_000, 404_000, 2)]
    assert counts.windows.held == {("a", 400_000): (2, 400_000)} and counts.windows.changes == 3


def test_batches_take_only_the_replies_between_their_records(spark):
    replies = spark.createDataFrame([("t", p, o, 1) for p in (0, 1) for o in range(100)], "topic string, partition int, offset long, attempt int")
    records = spark.createDataFrame([("t", 0, 40), ("t", 0, 45), ("t", 1, 7)], "topic string, partition int, offset long")
    found = S.replies_within(replies, records)
    assert found.columns == replies.columns
    assert rows(found, ["partition", "offset"]) == {*((0, o) for o in range(40, 46)), (1, 7)}
