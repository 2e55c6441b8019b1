"""Replays, tickets, call reports, window corrections and scheduled routing, each against a plain model."""

from __future__ import annotations

import logging
import re
from collections import defaultdict

import pytest

import models as M
from tallystream.plans import dead_letter_jobs, routing_jobs, window_jobs

CAUSE = "exception cause"


@pytest.fixture(scope="module")
def recs(data_dir):
    return M.load(data_dir, "records")


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(map(repr, found)))
    return found


def headers(pairs):
    return [(h["key"], bytes(h["value"]) if h["value"] is not None else None) for h in pairs or []]


def test_dead_letter_replay(spark, data_dir, recs):
    newest = {}
    for r in recs:
        if r["key"] is not None:
            newest[r["key"]] = max(r["timestamp"], newest.get(r["key"], r["timestamp"]))
    want = {}
    for r in M.once(M.load(data_dir, "dead_letters")):
        if r["key"] not in newest or newest[r["key"]] <= r["timestamp"]:
            want[r["partition"], r["offset"]] = r["key"], r["value"], [h for h in headers(r["headers"]) if h[0] != CAUSE]
    back = dead_letter_jobs.dead_letter_replay(spark, data_dir).collect()
    assert {(r.partition, r.offset): (r.key, r.value, headers(r.headers)) for r in back} == want and len(back) == len(want)


def test_dead_letter_tickets(spark, data_dir):
    hit = defaultdict(list)
    for r in M.once(M.load(data_dir, "dead_letters")):
        causes = {re.sub("[0-9]+", "#", (v or b"").decode()) for k, v in headers(r["headers"]) if k == CAUSE}
        for kind in causes:
            hit[M.enrich(r)["category"], kind].append(r)
    want = {(*group, len(rs), len({r["key"] for r in rs} - {None}), min(M.ms(r["received_at"]) for r in rs),
             max(M.ms(r["received_at"]) for r in rs)) for group, rs in hit.items()}
    assert set(rows(dead_letter_jobs.dead_letter_tickets(spark, data_dir))) == want


def test_external_call_report(spark, data_dir, recs):
    at = {(r["partition"], r["offset"]): M.enrich(r) for r in M.once(recs)}
    calls = {c["call_id"]: c for c in M.load(data_dir, "replies")}
    groups = defaultdict(lambda: defaultdict(list))
    for c in calls.values():
        r = at.get((c["partition"], c["offset"]))
        if r is not None:
            groups[r["r_ms"] // 3_600_000 * 3_600_000, r["category"]][c["partition"], c["offset"]].append((c, M.ms(c["replied_at"]) - r["r_ms"]))
    want = set()
    for group, by_record in groups.items():
        failed = [[c["error_class"] is not None for c, _ in cs] for cs in by_record.values()]
        times = sorted(t for cs in by_record.values() for c, t in cs if c["attempt"] == 1)
        exact = [times[-(-len(times) * p // 100) - 1] if times else None for p in (50, 95)]
        want.add((*group, len(failed), sum(map(len, failed)), sum(map(sum, failed)), sum(len(set(f)) == 2 for f in failed), *exact))
    assert set(rows(routing_jobs.external_call_report(spark, data_dir))) == want


def test_window_count_corrections(spark, data_dir, recs):
    marked, _ = M.clock(M.categorised(recs))
    counts = defaultdict(lambda: [0, 0])
    for r in marked:
        counts[r["category"], r["ws"]][0] += r["accepted"]
        counts[r["category"], r["ws"]][1] += 1
    want = {(*group, *n) for group, n in counts.items() if n[0] < n[1]}
    assert set(rows(window_jobs.window_count_corrections(spark, data_dir))) == want


def test_corrections_are_merged_into_the_published_counts(spark, data_dir, recs, tmp_path):
    window_jobs.window_count_corrections(spark, data_dir, str(tmp_path / "counts"))
    table = spark.read.parquet(str(tmp_path / "counts")).where("published_n > 0")
    assert set(rows(table.select("category", "window_start_ms", "window_end_ms", "published_n"))) == M.final_window_counts(recs)


def test_routing_catch_up(spark, data_dir, recs, tmp_path):
    outs = M.outcomes(recs, M.load(data_dir, "replies"), M.load(data_dir, "error_classes"))
    commits = defaultdict(list)
    for c in M.load(data_dir, "offset_commits"):
        if c["group_id"] == "error-router" and c["topic"] == "ingest":
            commits[c["partition"]].append((c["committed_at"], c["next_offset"]))
    want, written = set(), set()
    for p in {o["partition"] for o in outs}:
        log = sorted((o for o in outs if o["partition"] == p), key=lambda o: o["offset"])
        end = log[-1]["offset"] + 1
        start = max(commits[p])[1] if commits[p] else end
        start = start if log[0]["offset"] <= start <= end else end
        routed, at = [], end
        for o in log:
            if o["offset"] >= start:
                if o["route"] == "fatal":
                    at = o["offset"]
                    break
                routed.append(o)
        n_ok = sum(o["route"] == "ok" for o in routed)
        want.add((p, start, at, at != end, n_ok, len(routed) - n_ok))
        written |= {("success" if o["route"] == "ok" else "ingest-dlq", p, o["offset"]) for o in routed}
    assert set(rows(routing_jobs.routing_catch_up(spark, data_dir, out_dir=str(tmp_path)))) == want
    assert set(rows(spark.read.parquet(str(tmp_path / "routed")).select("topic", "partition", "offset"))) == written
    assert spark.read.parquet(str(tmp_path / "commits")).count() == len(want)


def test_caller_function_routing(spark, data_dir, recs):
    want = set()
    for r in M.once(recs):
        kind = M.parse(r["value"])[0]
        route = {"object": "ok", "null_value": "fatal"}.get(kind, "recoverable")
        result = (r["key"], r["value"]) if route == "ok" else (None, None)
        want.add((r["partition"], r["offset"], route, *result, {"ok": None, "fatal": "bad exc", "recoverable": "tr exc"}[route]))
    assert set(rows(routing_jobs.caller_function_routing(spark, data_dir))) == want


def test_routing_names_the_stopping_records(spark, data_dir, recs, tmp_path, caplog):
    outs = M.outcomes(recs, M.load(data_dir, "replies"), M.load(data_dir, "error_classes"))
    stops = M.first_fatal(outs)
    with caplog.at_level(logging.WARNING):
        if stops:
            with pytest.raises(routing_jobs.FatalRecords, match="stopped at offset"):
                routing_jobs.error_routing(spark, data_dir, str(tmp_path / "out"), fail=True)
        else:
            routing_jobs.error_routing(spark, data_dir, str(tmp_path / "out"), fail=True)
    assert all(f"partition {p} stopped at offset {at}," in caplog.text for p, at in stops.items())
    letters = spark.read.parquet(str(tmp_path / "out")).where("topic = 'ingest-dlq'")
    want = {(o["partition"], o["offset"], o["key"], o["value"], (o["reply"]["error_message"] or "").encode()) for o in outs
            if o["route"] == "recoverable" and o["offset"] < stops.get(o["partition"], o["offset"] + 1)}
    assert {(r.partition, r.offset, r.key, r.value, bytes(r.headers[-1]["value"])) for r in letters.collect()} == want
