"""More jobs against direct models: validation, clusters, stores, compaction, dead letters."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import models as M
from tallystream.plans import cluster_jobs, payload_jobs, routing_jobs, store_jobs


@pytest.fixture(scope="module")
def recs(data_dir):
    return M.load(data_dir, "records")


STATUS = {"null_value": "null_value", "not_json": "malformed", "not_object": "not_object"}


def test_validate_records(spark, data_dir, recs):
    want = set()
    for r in M.once(recs):
        e = M.enrich(r)
        if e["kind"] != "object":
            s = STATUS[e["kind"]]
        elif e["category_type"] in ("missing", "null"):
            s = "no_category"
        elif e["category_type"] != "string":
            s = "bad_category"
        elif r["key"] is None:
            s = "null_key"
        else:
            s = "ok"
        want.add((r["partition"], r["offset"], s))
    got = {tuple(x) for x in payload_jobs.validate_records(spark, data_dir).collect()}
    assert got == want


def test_tag_and_serialize(spark, data_dir, recs):
    objs = {(r["partition"], r["offset"]): (r["key"], M.parse(r["value"])[1])
            for r in M.once(recs) if M.parse(r["value"])[0] == "object"}
    for r in payload_jobs.tag_original_key(spark, data_dir).collect():
        key, obj = objs[(r["partition"], r["offset"])]
        assert json.loads(r["tagged"]) == dict(obj, origKey=key)
    for r in payload_jobs.serialize_payloads(spark, data_dir).collect():
        assert json.loads(r["compact"]) == objs[(r["partition"], r["offset"])][1]


def test_buffered_clusters(spark, data_dir, recs):
    groups = defaultdict(list)
    for r in M.arrival([M.enrich(x) for x in M.once(recs)]):
        if r["kind"] != "object" or r["category_type"] not in ("string", "missing", "null"):
            continue
        groups[((r["r_ms"] // 5000) * 5000, r["category"])].append(dict(r["obj"], origKey=r["key"]))
    got = {}
    for r in cluster_jobs.buffered_category_clusters(spark, data_dir).collect():
        got[(r["bucket_start_ms"], r["category"])] = [json.loads(m) for m in r["members"]]
        assert r["n"] == len(r["members"])
    assert got == dict(groups)


def test_polled_cluster_membership(spark, data_dir, recs):
    _, taken_by, rows = M.poll_queue(recs)
    groups = defaultdict(list)
    for r in rows:
        e = M.enrich(r)
        if e["kind"] != "object" or e["category_type"] not in ("string", "missing", "null"):
            continue
        groups[(taken_by[(r["partition"], r["offset"])], e["category"])].append(r["value"])
    got = {(r["poll_ms"], r["category"]): list(r["members"])
           for r in cluster_jobs.polled_category_clusters(spark, data_dir).collect()}
    assert got == dict(groups)


def test_transform_store_restore(spark, data_dir, recs):
    store = {}
    for s in M.load(data_dir, "store_snapshot"):
        if s["store"] == "transform-store":
            store[(s["partition"], s["key"])] = s["value"]
    for r in sorted(M.once(recs), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is not None:
            store[(r["partition"], r["key"])] = r["value"]
    want = {(p, k, v) for (p, k), v in store.items() if v is not None}
    got = {tuple(x) for x in store_jobs.transform_store_restore(spark, data_dir).collect()}
    assert got == want


def test_recover_into_store(spark, data_dir, recs):
    outs = M.outcomes(recs, M.load(data_dir, "replies"), M.load(data_dir, "error_classes"))
    active = {r["partition"] for r in recs}
    store = {(s["partition"], s["key"]): s["value"] for s in M.load(data_dir, "store_snapshot")
             if s["store"] == "error-store" and s["partition"] not in active}
    stopped = set()
    for o in sorted(outs, key=lambda o: (o["partition"], o["offset"])):
        if o["partition"] in stopped:
            continue
        if o["route"] == "fatal":
            stopped.add(o["partition"])
        elif o["route"] == "recoverable":
            k = "n" + ("null" if o["key"] is None else o["key"])
            store[(o["partition"], k)] = "n" + ("null" if o["value"] is None else o["value"])
    got = {tuple(x) for x in routing_jobs.recover_into_store(spark, data_dir).collect()}
    assert got == {(p, k, v) for (p, k), v in store.items()}


def test_compacted_table_upsert(spark, data_dir, recs):
    table = {}
    for r in sorted(M.once(recs), key=lambda r: (r["received_at"], r["partition"], r["offset"])):
        if r["key"] is not None:
            table[r["key"]] = (r["value"], r["partition"], r["offset"])
    want = {(k, v, p, o) for k, (v, p, o) in table.items() if v is not None}
    got = {tuple(x) for x in store_jobs.compacted_table_upsert(spark, data_dir).collect()}
    assert got == want


def test_dead_letter_readback(spark, data_dir):
    want = set()
    for r in M.once(M.load(data_dir, "dead_letters")):
        pos = 0
        for h in r["headers"] or []:
            if h["key"] == "exception cause":
                pos += 1
                want.add((r["partition"], r["offset"], pos, r["key"], r["value"], h["value"].decode("utf-8")))
    got = {tuple(x) for x in routing_jobs.dead_letter_readback(spark, data_dir).collect()}
    assert got == want


def test_call_outcomes_error_types(spark, data_dir, recs):
    outs = M.outcomes(recs, M.load(data_dir, "replies"), M.load(data_dir, "error_classes"))
    want = {(o["partition"], o["offset"], tuple(o["types"])) for o in outs}
    got = {(r["partition"], r["offset"], tuple(r["error_types"]))
           for r in routing_jobs.call_outcomes(spark, data_dir).collect()}
    assert got == want
