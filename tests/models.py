"""Record-at-a-time models of the jobs, for tests.

Each model walks the rows in order with plain Python state, exactly as the
rules read, so the distributed plans can be checked against it on small
tables.  Nothing here is fast or distributed; it only has to be obviously
right.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

ROOT = "java.lang.IllegalStateException"


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def ms(ts) -> int:
    return int(round(ts.timestamp() * 1000))


def once(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _no_constants(s):
    raise ValueError(s)


def parse(value):
    """(kind, parsed) with kind in null_value, not_json, not_object, object."""
    if value is None:
        return "null_value", None
    try:
        obj = json.loads(value, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "not_json", None
    if isinstance(obj, dict) and value.lstrip(" \t\n\r").startswith("{"):
        return "object", obj
    return "not_object", obj


def json_type(v, present=True):
    if not present:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, dict):
        return "object"
    return "array"


def enrich(r: dict) -> dict:
    kind, obj = parse(r["value"])
    out = dict(r, kind=kind, obj=obj, category_type=None, category=None)
    if kind == "object":
        out["category_type"] = json_type(obj.get("category"), "category" in obj)
        if out["category_type"] == "string":
            out["category"] = obj["category"]
    out["t_ms"] = ms(r["timestamp"])
    out["r_ms"] = ms(r["received_at"]) if r.get("received_at") is not None else None
    return out


def arrival(rows):
    return sorted(rows, key=lambda r: (r["r_ms"], r["partition"], r["offset"]))


def categorised(records):
    return [e for e in (enrich(r) for r in once(records)) if e["category_type"] == "string"]


def clock(rows, size=4000, grace=0, key=lambda r: (r["r_ms"], r["partition"], r["offset"])):
    """Mark each row with stream time before/after and accepted, in the given order."""
    st = None
    out = []
    for r in sorted(rows, key=key):
        before = st
        st = r["t_ms"] if st is None else max(st, r["t_ms"])
        ws = (r["t_ms"] // size) * size
        out.append(dict(r, before=before, st=st, ws=ws, we=ws + size, accepted=ws + size + grace > st))
    return out, st


def window_counts(records, size=4000):
    c = defaultdict(int)
    for r in categorised(records):
        ws = (r["t_ms"] // size) * size
        c[(r["category"], ws, ws + size)] += 1
    return {k + (v,) for k, v in c.items()}


def drop_late(records):
    marked, _ = clock(categorised(records))
    return {(r["partition"], r["offset"], r["category"], r["ws"]) for r in marked if r["accepted"]}


def late_records(records):
    marked, _ = clock(categorised(records))
    return {(r["partition"], r["offset"], r["category"], r["ws"], r["st"], r["st"] - r["we"])
            for r in marked if not r["accepted"]}


def count_updates(records):
    marked, _ = clock(categorised(records))
    c = defaultdict(int)
    out = set()
    for r in marked:
        if r["accepted"]:
            c[(r["category"], r["ws"])] += 1
            out.add((r["partition"], r["offset"], r["category"], r["ws"], c[(r["category"], r["ws"])]))
    return out


def _windows(marked):
    w = {}
    for r in marked:
        if r["accepted"]:
            k = (r["category"], r["ws"])
            if k not in w:
                w[k] = {"n": 0, "first_t": r["t_ms"]}
            w[k]["n"] += 1
    return w


def final_window_counts(records):
    marked, final = clock(categorised(records))
    return {(k[0], k[1], k[1] + 4000, v["n"]) for k, v in _windows(marked).items() if k[1] + 4000 <= final}


def suppressed_window_counts(records, limit=4000):
    marked, final = clock(categorised(records))
    return {(k[0], k[1], k[1] + 4000, v["n"]) for k, v in _windows(marked).items() if v["first_t"] + limit <= final}


def suppression_emit_points(records, limit=4000):
    marked, final = clock(categorised(records))
    out = set()
    for k, v in _windows(marked).items():
        d = v["first_t"] + limit
        if d > final:
            continue
        trig = next(r for r in marked if r["st"] >= d)
        out.add((k[0], k[1], v["n"], trig["partition"], trig["offset"]))
    return out


def suppress_short_limit(records, limit=1000):
    marked, final = clock(categorised(records))
    groups = defaultdict(list)
    for r in marked:
        if r["accepted"]:
            groups[(r["category"], r["ws"])].append(r)
    out = set()
    for k, rs in groups.items():
        deadline, count, seq = rs[0]["t_ms"] + limit, 1, 0
        for r in rs[1:]:
            if r["before"] is not None and r["before"] >= deadline:
                seq += 1
                out.add((k[0], k[1], seq, count))
                deadline = r["t_ms"] + limit
            count += 1
        if final >= deadline:
            out.add((k[0], k[1], seq + 1, count))
    return out


def partition_clock_counts(records):
    cat = categorised(records)
    out = set()
    for p in {r["partition"] for r in cat}:
        marked, final = clock([r for r in cat if r["partition"] == p], key=lambda r: r["offset"])
        for k, v in _windows(marked).items():
            if k[1] + 4000 <= final:
                out.add((p, k[0], k[1], k[1] + 4000, v["n"]))
    return out


def lateness_by_partition(records):
    marked, _ = clock(categorised(records))
    c = defaultdict(lambda: [0, 0])
    for r in marked:
        k = (r["partition"], (r["r_ms"] // 3_600_000) * 3_600_000)
        c[k][0] += 1
        c[k][1] += 0 if r["accepted"] else 1
    return {k + tuple(v) for k, v in c.items()}


# ---- routing ---------------------------------------------------------------

def ancestors(classes: list[dict]) -> dict:
    parent = {c["class_name"]: c["parent_name"] for c in classes}
    out = {}
    for name in parent:
        chain, cur = [], parent[name]
        while cur is not None and cur != name and cur not in chain:
            chain.append(cur)
            cur = parent.get(cur)
        out[name] = chain
    return out


def outcomes(records, replies, classes):
    anc = ancestors(classes)
    best = {}
    for r in replies:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in best or (r["attempt"], r["call_id"]) > (best[k]["attempt"], best[k]["call_id"]):
            best[k] = r
    out = []
    for r in once(records):
        rep = best.get((r["topic"], r["partition"], r["offset"]))
        if rep is None:
            route, types = "fatal", []
        elif rep["error_class"] is None:
            route, types = "ok", []
        else:
            types = [rep["error_class"]] + anc.get(rep["error_class"], [])
            route = "recoverable" if ROOT in types else "fatal"
        out.append(dict(r, reply=rep, route=route, types=types))
    return out


def first_fatal(outs):
    ff = {}
    for o in outs:
        if o["route"] == "fatal":
            ff[o["partition"]] = min(ff.get(o["partition"], o["offset"]), o["offset"])
    return ff


def error_routing(records, replies, classes):
    outs = outcomes(records, replies, classes)
    ff = first_fatal(outs)
    res = set()
    for o in outs:
        if o["partition"] in ff and o["offset"] >= ff[o["partition"]]:
            continue
        if o["route"] == "ok":
            res.add((o["partition"], o["offset"], "ok", o["key"], o["reply"]["result_value"], None))
        else:
            msg = o["reply"]["error_message"]
            res.add((o["partition"], o["offset"], "recoverable", o["key"], o["value"], "" if msg is None else msg))
    return res


# ---- stores ------------------------------------------------------------------

def latest_by_key(records):
    store = {}
    for r in sorted(once(records), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None:
            continue
        store[(r["partition"], r["key"])] = r["value"]
    return {(p, k, v) for (p, k), v in store.items() if v is not None}


def running_store_size(records):
    stores = defaultdict(set)
    out = set()
    for r in sorted(once(records), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None:
            continue
        s = stores[r["partition"]]
        if r["value"] is None:
            s.discard(r["key"])
        else:
            s.add(r["key"])
        out.add((r["partition"], r["offset"], len(s)))
    return out


def cycling_counter(records, refused=None):
    """The emissions; positions of tagged records without a JSON object are added to ``refused``."""
    stores = defaultdict(set)
    out = set()
    for r in sorted(once(records), key=lambda r: (r["partition"], r["offset"])):
        if r["key"] is None:
            continue
        s = stores[r["partition"]]
        if r["value"] is None:
            s.discard(r["key"])
        else:
            s.add(r["key"])
        n = len(s)
        if n % 10 == 0:
            s.clear()
            out.add((r["partition"], r["offset"], "doomedk", "doomedv", None))
        elif n % 3 == 0:
            continue
        else:
            kind, obj = parse(r["value"])
            if kind != "object":
                if refused is not None:
                    refused.add((r["partition"], r["offset"]))
                continue
            obj = dict(obj)
            obj["counter"] = str(n)
            out.add((r["partition"], r["offset"], r["key"], json.dumps(obj, sort_keys=True), str(n)))
    return out


# ---- clustering --------------------------------------------------------------

def poll_queue(records, interval=5000, cap=500):
    rows = arrival([dict(r, r_ms=ms(r["received_at"])) for r in once(records)])
    first = (rows[0]["r_ms"] // interval + 1) * interval
    polls, i, waiting, t = [], 0, [], first
    taken_by = {}
    while i < len(rows) or waiting:
        while i < len(rows) and rows[i]["r_ms"] < t:
            waiting.append(rows[i])
            i += 1
        take, waiting = waiting[:cap], waiting[cap:]
        for r in take:
            taken_by[(r["partition"], r["offset"])] = t
        polls.append((t, len(take), len(waiting)))
        t += interval
    return polls, taken_by, rows


def nan_safe(v):
    return None if isinstance(v, float) and math.isnan(v) else v
