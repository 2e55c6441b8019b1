"""Stages of the corpus pipeline on odd tables, and source targets against a plain loop.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallystream.llm.mixing import source_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, copies string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with labels and a benchmark; the word ``pfui`` stands for an insult."""
    rng = random.Random(1)
    path = str(tmp_path_factory.mktemp("corpus"))
    text = lambda k: " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + ["pfui"] * (k % 3 == 0))
    rows = [(k, text(k), "en", f"s{k % 3}", 9, 7, "c", "r") for k in range(150)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 3 == 0)) for k in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("item", rows[1][1])], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def odd(spark, folder):
    """Null ids and texts, repeated rows, one id with two texts, and a near copy of another document."""
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect() if r.doc_id % 3][:40]
    texts = [r[1] for r in rows]
    more = [(None, texts[3] + " new", "en", None, 1, 1, "a", "b"), (None, None, None, None, None, None, None, None), (900, "", "en", "s1", 0, 1, "", ""),
            (901, texts[5], "en", "s1", 1, 1, "", ""), (902, "one " * 20, "en", "s0", 1, 1, "", "")]
    return spark.createDataFrame(rows + more + [rows[7], rows[7], more[0], more[4]], SCHEMA)


def held(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_stages_keep_whole_rows(spark, folder, odd, stage):
    found, given = stage[1](spark, odd, folder), held(odd)
    assert found.columns == odd.columns
    rows = held(found)
    assert rows and set(rows) <= set(given)
    assert stage[1](spark, odd.limit(0), folder).count() == 0
    if stage[0] == "toxicity":
        assert sum(rows.values()) >= 0.9 * sum(given.values())
    if stage[0] == "near copies":
        ids = Counter(r[0] for r in rows.elements())
        assert 901 not in ids and set(rows.values()) == {1} and len(rows) == len(given) - 1
    if stage[0] == "benchmark leaks":
        assert given - rows == Counter({r: n for r, n in given.items() if r[0] == 1})
    if stage[0] == "source mix":
        assert max(rows[r] / given[r] for r in rows) <= 2 and all(rows[r] % given[r] == 0 for r in rows)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [r.doc_id % 3 == 0 for r in corpus_pipeline.drop_toxic(spark, docs, folder).collect()]
    assert sum(left) <= 3 and len(left) >= 95


def test_source_targets(spark):
    def plain(sizes, weights, share, most):
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
        budget, open_, target = share * sum(sizes.values()), set(order), {}
        while open_:
            level = budget / sum(weight[s] for s in open_)
            above = {s for s in open_ if level * weight[s] > most * sizes[s]}
            if not above:
                return target | {s: level * weight[s] for s in open_}
            for s in above:
                target[s] = most * sizes[s]
                budget -= target[s]
            open_ -= above
        return target

    rng = random.Random(4)
    cases = [{"a": 30, "b": 10, "c": 20}, {"a": 30, "b": 30, "c": 30, None: 30}, {"a": 0}, {"a": 3, "b": 900, "c": 2}]
    cases += [{s: rng.choice([0, 5, 10, 20, 30, 400]) for s in rng.sample(["a", "b", "c", "d", "é", None], rng.randint(1, 6))} for _ in range(12)]
    for sizes in cases:
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2).collect()}
        assert found == pytest.approx(plain(sizes, (3, 1, 2), 1.5, 2)), sizes
