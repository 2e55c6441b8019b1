"""Text quality, spelling variants and repaired conversations against plain models.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from functools import lru_cache
from itertools import product

import pytest

from tallystream.llm import conversations, quality, spelling


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    spoil = [lambda w: [x for x in w[:9] for _ in range(9)], lambda w: [f"{x.upper()}!!" for x in w], lambda w: [x + "$$$" for x in w]]
    table = []
    for k in range(800):
        text = rng.choices(words, k=rng.randint(12, 90))
        bad = k % 6 == 0
        table.append((k, " ".join(rng.choice(spoil)(text) if bad else text), int(not bad), "x"))
    every = spark.createDataFrame(table, "doc_id long, text string, quality int, row string")
    learnt = every.where("doc_id % 4 != 2").select("doc_id", "quality")
    odd = spark.createDataFrame([(None, None, None), (1001, "", 1), (1002, "long " * 9000, 0)], "doc_id long, text string, quality int")
    model = quality.fit(every.unionByName(odd, allowMissingColumns=True), learnt.union(odd.select("doc_id", "quality")).union(learnt.limit(9)))
    found = quality.score_texts(every.where("doc_id % 4 = 2"), model).collect()
    assert found[0].row == "x" and len(found) == 200
    assert sum((r.score >= 0.7) == (r.quality == 1) for r in found) >= 0.97 * len(found)
    scores = quality.score_texts(odd, model).collect()
    assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)


def test_quality_without_both_labels(spark):
    rows = spark.createDataFrame([(1, "a b c", 1), (2, None, None)], "doc_id long, text string, quality int")
    model = quality.fit(rows, rows)
    assert model is None and [r.score for r in quality.score_texts(rows, model).collect()] == [0.5, 0.5]
    assert quality.score_texts(rows.limit(0), quality.fit(rows.limit(0), rows.limit(0))).count() == 0


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def test_spelling_forms(spark):
    rng = random.Random(2)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choices("aabcé", k=rng.randint(4, 9)))
        counts[word] += rng.choice([3, 5, 40, 200, 1100])
        for _ in range(3):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", "a", "é", "ab"]) + word[at + 1:]] += rng.choice([2, 5, 7, 25, 40])
    counts |= {"same": 50, "planet": 30, "planets": 6, "plänet": 30, "plbnet": 6, "banana": 600, "bananas": 100, "bananass": 9, "bananasss": 5}
    words = [w for w, n in counts.items() for _ in range(n)]
    rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 2)], "word string, key int").repartition(7)
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_apart(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 5 * kept[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert set(map(tuple, spelling.spelling_forms(rows).collect())) == want
    assert any(form.values()) and any(form[w] and root(w) != form[w] for w in kept)
    assert spelling.spelling_forms(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_forms(rows, ratio=1)


def test_words(spark):
    rows = spark.createDataFrame([(1, "Ab, c2É÷d\nX"), (2, None), (3, ""), (4, "1 2")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words(rows, keep=("doc_id",)).collect()] == [(1, "ab"), (1, "c"), (1, "É÷d"), (1, "x")]


@lru_cache(None)
def plain_repair(turns, state="", inserts=0):
    """Try every edit of the first turn, and at most two inserted turns in a row; ``turns`` are (initial, fault) pairs."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    tries = [(0, "")] if not turns and state in ("", "a") else []
    other = "a" if state == "u" else "u"
    if inserts < 2:
        cost, edits = plain_repair(turns, other, inserts + 1)
        tries.append((cost + 3, "I" + edits))
    if turns:
        (initial, fault), rest = turns[0], turns[1:]
        cost, edits = plain_repair(rest, state)
        tries.append((cost + 4, "D" + edits))
        if fault not in ("blank", "duplicate"):
            more = 3 * (fault == "truncated")
            cost, edits = plain_repair(rest, other)
            tries.append((cost + 3 + more, "R" + edits))
            if initial and initial in follows[state]:
                cost, edits = plain_repair(rest, initial)
                tries.append((cost + more, "K" + edits))
    return min(tries, default=(10**9, ""))


def test_cheapest_edits():
    fault = {"x": "blank"} | {c: "truncated" for c in "SUAO"}
    rng = random.Random(3)
    for turns in [*map("".join, product("suaxU", repeat=3)), *("".join(rng.choices("suaoxSUAO", k=rng.randint(4, 10))) for _ in range(1500))]:
        want = plain_repair(tuple((t.lower() if t.lower() in "sua" else "", fault.get(t)) for t in turns))
        assert conversations.cheapest_edits(turns) == want, turns


@pytest.mark.parametrize("block", [3, 512])
def test_repaired_conversations(spark, block):
    rng = random.Random(11)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randint(1, 11)):
            if rng.random() < 0.9:
                role = rng.choice([["user", "assistant"][turn % 2]] * 6 + ["system", None, "tool", "user"])
                rows.append((conv, rng.choice([turn] * 9 + [None]), role, rng.choice([f"Turn {turn}. ", f"Is it {conv}?", "cut off", "Yes!\n", " \t", "", None]), "x"))
    rows += rows[::17]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string").repartition(5)
    report = conversations.conversation_report(table, block)
    found = {r.conv_id: r for r in report.collect()}
    turns = conversations.repaired_turns(table, report)
    repaired = {}
    for r in turns.orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
        assert r.place == len(repaired[r.conv_id]) - 1
    digests = {r.digest_id: r.repaired_sha256 for r in conversations.conversation_digests(turns).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        own = [x[1:4] for x in rows if x[0] == conv]
        numbers = {t for t, *_ in own if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        texts = [(role, text) for _, role, text in own]
        blank = sum(not (t or "").strip() for _, t in texts)
        assert r.blank == blank
        assert r.duplicate == len(texts) - blank - len({x for x in texts if (x[1] or "").strip()})
        assert len(r.audit) - r.audit.count("I") == len(own)
        initials = "".join(role[0] for role, _ in repaired.get(conv, []))
        assert initials.removeprefix("s").replace("ua", "") == "" and initials != "s"
        lines = "\n".join(f"{role}:{text or ''}" for role, text in repaired.get(conv, []))
        assert digests.get(conv, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
    whole = {r.conv_id: (r.cost, r.audit) for r in conversations.conversation_report(table).collect()}
    assert {k: (r.cost, r.audit) for k, r in found.items()} == whole
    nothing = conversations.conversation_report(table.limit(0))
    assert nothing.count() == 0 and conversations.repaired_turns(table.limit(0), nothing).count() == 0
