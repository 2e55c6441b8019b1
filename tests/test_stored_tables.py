"""Stored tables: what runs leave, add and drain, and which files they touch."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import models as M
from tallystream.plans import routing_jobs, store_jobs
from tallystream.plans.routing_jobs import SUPERSEDED_CALLS_SQL, UNRECOVERED_KEYS_SQL
from tallystream.plans.store_jobs import TICKET_STORE_TOTALS_SQL
from tallystream.sources import stored


def files(path):
    return {str(p.relative_to(path)) for p in Path(path).rglob("*.parquet")}


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_updates_rewrite_only_touched_buckets(spark, tmp_path):
    path = str(tmp_path / "store")
    stored.create_store(spark.createDataFrame([(p, f"k{k}", "old") for p in range(3) for k in range(40)], "partition int, key string, value string"), path)
    before = files(path)
    news = spark.createDataFrame([(1, 5, "k7", "new"), (1, 6, "k7", "newer"), (2, 1, "fresh", "x")], "partition int, offset long, key string, value string")
    merge = lambda old, news: store_jobs.S.apply_to_base(old, news, stored.PLACE)
    assert stored.apply_records(spark, path, news, merge).count() == 3
    after = files(path)
    touched = {os.path.dirname(f) for f in before ^ after}
    assert len(touched) == 2 and len(before & after) == len(before) - 2
    assert {(r.partition, r.key): r.value for r in stored.read_store(spark, path).collect()} == \
        {(p, f"k{k}"): "newer" if (p, k) == (1, 7) else "old" for p in range(3) for k in range(40)} | {(2, "fresh"): "x"}
    assert stored.apply_records(spark, path, news, merge).count() == 0 and files(path) == after


def test_emptied_buckets_stay_empty(spark, tmp_path):
    path = str(tmp_path / "store")
    stored.create_store(spark.createDataFrame([(0, "a", "1")], "partition int, key string, value string"), path)
    gone = spark.createDataFrame([(0, 9, "a", None)], "partition int, offset long, key string, value string")
    stored.apply_records(spark, path, gone, lambda old, news: store_jobs.S.apply_to_base(old, news, stored.PLACE))
    assert stored.read_store(spark, path).count() == 0


def test_restore_and_its_rerun(spark, data_dir, tmp_path):
    want = {(r["partition"], r["key"]): r["value"] for r in M.load(data_dir, "store_snapshot") if r["store"] == "transform-store"}
    for r in sorted(M.once(M.load(data_dir, "records")), key=lambda r: r["offset"]):
        if r["key"] is not None:
            want[r["partition"], r["key"]] = r["value"]
    want = {k: v for k, v in want.items() if v is not None}
    path = str(tmp_path / "store")
    for _ in range(2):
        found = store_jobs.transform_store_restore(spark, data_dir, path).collect()
        assert len(found) == len(want) and {(r.partition, r.key): r.value for r in found} == want


def test_drained_entries_leave_the_store(spark, data_dir, tmp_path):
    live = {r["partition"] for r in M.load(data_dir, "records")}
    snapshot = M.load(data_dir, "store_snapshot")
    found = store_jobs.drain_on_start(spark, data_dir, str(tmp_path))
    columns = ("store", "partition", "key", "value")
    assert counted(found) == Counter((*(r[c] for c in columns), r["partition"] in live) for r in snapshot)
    for store in {r["store"] for r in snapshot}:
        kept = Counter((r["partition"], r["key"], r["value"]) for r in snapshot if r["store"] == store and r["partition"] not in live)
        assert counted(stored.read_store(spark, str(tmp_path / store))) == kept
    lines = Counter("drained {} of partition {}: {}={}".format(*(r[c] for c in columns)) for r in snapshot if r["partition"] in live)
    log = "\n".join(p.read_text() for p in (tmp_path / "log").glob("part-*"))
    assert len(log.replace("\n\n", "\n").strip()) == len("\n".join(lines.elements()))


def test_recovered_store_is_kept(spark, data_dir, tmp_path):
    first = counted(routing_jobs.recover_into_store(spark, data_dir, str(tmp_path)))
    assert counted(stored.read_store(spark, str(tmp_path / "entries"))) == first
    assert spark.read.parquet(str(tmp_path / "rolled_back")).where("key NOT LIKE 'de%'").count() == 0
    assert counted(routing_jobs.recover_into_store(spark, data_dir, str(tmp_path))) == first


@pytest.fixture(scope="module")
def db(data_dir):
    import pandas as pd

    con = duckdb.connect()
    for name in ("records", "replies", "store_snapshot"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    rows = pd.DataFrame([(r["partition"], r["category"]) for r in M.categorised(M.load(data_dir, "records"))], columns=["partition", "category"])
    con.register("categorised", rows)
    return con


def test_ticket_totals_over_any_slices(spark, data_dir, tmp_path, db):
    want = Counter(db.execute(TICKET_STORE_TOTALS_SQL).fetchall())
    assert counted(store_jobs.ticket_store_totals(spark, data_dir)) == want
    path = str(tmp_path / "tickets")
    for until in (20, 150, None, None):
        found = store_jobs.ticket_store_totals(spark, data_dir, path, until).collect()
    assert {(r.partition, r.category, r.total) for r in found} == {(p, c, total) for p, c, _, total in want}
    assert sum(r.n_new for r in found) == 0


def test_unrecovered_keys_and_superseded_calls(spark, data_dir, db):
    assert counted(routing_jobs.unrecovered_keys(spark, data_dir)) == Counter(db.execute(UNRECOVERED_KEYS_SQL).fetchall())
    found = counted(routing_jobs.superseded_calls(spark, data_dir))
    assert found == Counter(db.execute(SUPERSEDED_CALLS_SQL).fetchall()) and found
