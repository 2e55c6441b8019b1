"""What jobs write beside their result, and jobs that go on where earlier runs ended."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import models as M
from tallystream.plans import cluster_jobs, load_jobs, log_jobs, payload_jobs, routing_jobs, store_jobs, window_jobs


@pytest.fixture(scope="module")
def recs(data_dir):
    return [M.enrich(r) for r in M.once(M.load(data_dir, "records"))]


def counted(df):
    return Counter(map(tuple, df.collect()))


def usable(r):
    return r["kind"] == "object" and r["category_type"] in ("string", "missing", "null")


@pytest.mark.parametrize("job, line", [
    (window_jobs.suppressed_window_counts, "{category}: {window_start_ms} - {window_end_ms}: {n}"),
    (window_jobs.final_window_counts, None),
    (cluster_jobs.buffered_category_clusters, "{category} - {n}"),
    (cluster_jobs.polled_category_clusters, "{category} - {n}"),
    (payload_jobs.validate_records, None),
    (payload_jobs.rekey_by_category, None),
    (store_jobs.cycling_counter, None),
], ids=lambda x: getattr(x, "__name__", ""))
def test_refused_records_and_log_lines(spark, data_dir, recs, tmp_path, job, line):
    rows = job(spark, data_dir, str(tmp_path)).collect()
    refused = {(r.partition, r.offset) for r in spark.read.parquet(str(tmp_path / "refused")).collect()}
    if job is payload_jobs.validate_records:
        want = {(r.partition, r.offset) for r in rows if r.status != "ok"}
    elif job is payload_jobs.rekey_by_category:
        want = {(r.partition, r.offset) for r in rows if r.status == "error"}
    elif job is store_jobs.cycling_counter:
        want = set()
        M.cycling_counter(recs, want)
    else:
        want = {(r["partition"], r["offset"]) for r in recs if not usable(r)}
    assert refused == want and refused
    if line:
        text = "".join(p.read_text() for p in (tmp_path / "log").glob("part-*"))
        lines = "\n".join(line.format(**(r.asDict() | {"category": "null" if r.category is None else r.category})) for r in rows)
        assert Counter(text.rstrip("\n").split("\n")) == Counter(lines.split("\n"))


def test_messages_are_loaded_once_over_any_slices(spark, data_dir, recs, tmp_path):
    seen, want = set(), Counter()
    for r in sorted(recs, key=lambda r: (r["partition"], r["offset"])):
        mark = (r["partition"], r["key"], r["value"], r["timestamp"])
        retry = None not in mark and mark in seen
        seen.add(mark)
        if usable(r) and not retry:
            batch = r["obj"].get("batch")
            for idx, part in enumerate(batch if isinstance(batch, list) else [r["obj"]]):
                text = part.get("value") if isinstance(part, dict) else None
                want[r["partition"], r["offset"], idx, r["key"], r["category"], text if isinstance(text, str) else None] += 1
    columns = ["partition", "offset", "idx", "key", "category", "message"]
    assert counted(load_jobs.message_table_load(spark, data_dir).select(columns)) == want
    for until in (30, 31, None, None):
        found = load_jobs.message_table_load(spark, data_dir, str(tmp_path), until)
    assert counted(found.select(columns)) == want


def test_backlog_is_polled_once(spark, data_dir, recs, tmp_path):
    commits = [c for c in M.load(data_dir, "offset_commits") if (c["group_id"], c["topic"]) == ("cluster-reader", "ingest")]
    backlog = []
    for p in {r["partition"] for r in recs}:
        own = [r for r in recs if r["partition"] == p]
        low, end = min(r["offset"] for r in own), max(r["offset"] for r in own) + 1
        start = max(((c["committed_at"], c["next_offset"]) for c in commits if c["partition"] == p), default=(None, end))[1]
        backlog += [r for r in own if r["offset"] >= (start if low <= start <= end else end)]
    want = defaultdict(list)
    for k, r in enumerate(M.arrival(backlog)):
        if usable(r):
            want[k // 500 + 1, r["category"]].append(r["value"])
    found = lambda df: {(r.poll_no, r.category): r.members for r in df.collect()}
    assert found(cluster_jobs.cluster_reader_restart(spark, data_dir)) == want
    for polls in (1, None, None):
        clusters = cluster_jobs.cluster_reader_restart(spark, data_dir, str(tmp_path), polls)
    assert found(clusters) == want


def test_both_outputs_are_written(spark, data_dir, tmp_path):
    found = M.outcomes(*(M.load(data_dir, t) for t in ("records", "replies", "error_classes")))
    want = Counter((r["partition"], r["offset"], r["key"], r["reply"]["result_value"]) for r in found if r["route"] == "ok")
    assert counted(routing_jobs.success_records(spark, data_dir, str(tmp_path / "ok"))) == want
    assert counted(spark.read.parquet(str(tmp_path / "ok/rows"))) == want
    want = Counter((r["partition"], r["offset"], r["key"], r["value"], r["reply"]["error_message"] or "") for r in found if r["route"] == "recoverable")
    letters = routing_jobs.dead_letter_records(spark, data_dir, str(tmp_path / "failed")).collect()
    assert all(r.headers[-1].key == "exception cause" for r in letters)
    assert Counter((r.partition, r.offset, r.key, r.value, r.headers[-1].value.decode()) for r in letters) == want


def test_a_group_reads_each_record_once(spark, data_dir, recs, tmp_path):
    commits = [c for c in M.load(data_dir, "offset_commits") if (c["group_id"], c["topic"]) == ("window-counter", "ingest")]
    want, ends = Counter(), {}
    for p in {r["partition"] for r in recs}:
        own = [r for r in recs if r["partition"] == p]
        low, ends[p] = min(r["offset"] for r in own), max(r["offset"] for r in own) + 1
        start = max(((c["committed_at"], c["next_offset"]) for c in commits if c["partition"] == p), default=(None, ends[p]))[1]
        want.update((p, r["offset"], r["key"], r["value"]) for r in own if r["offset"] >= (start if low <= start <= ends[p] else ends[p]))
    assert want and counted(log_jobs.resume_from_commits(spark, data_dir, out_dir=str(tmp_path))) == want
    assert {r.partition: r.next_offset for r in spark.read.parquet(str(tmp_path / "commits")).collect()} == ends
    assert log_jobs.resume_from_commits(spark, data_dir, out_dir=str(tmp_path)).count() == 0


def test_generated_records_are_appended(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    held = lambda: sorted(map(tuple, spark.read.parquet(topic).select("partition", "offset", "timestamp", "key", "value").collect()))
    rows = counted(log_jobs.record_generation(spark, sf001, topic_dir=topic).select("timestamp", "key", "value"))
    first = held()
    assert rows and Counter(r[2:] for r in first) == rows
    assert all(x[2] <= y[2] for x, y in zip(first, first[1:]) if x[0] == y[0])
    log_jobs.record_generation(spark, sf001, seed=7, topic_dir=topic)
    both = held()
    assert len(both) == 2 * len(first) and set(first) < set(both)
    ends = Counter(r[0] for r in both)
    assert [r[:2] for r in both] == [(p, k) for p in sorted(ends) for k in range(ends[p])]
