"""Training-data operators against plain models, on small rows with nulls, ties, repeats and odd columns.

All texts, vectors and URLs here are made up.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import paragraphs, repeats
from tallystream.llm.components import components
from tallystream.llm.decontaminate import contamination, find_close_terms, text_key, write_index
from tallystream.llm.embeddings import near_vectors
from tallystream.llm.grouping import suffix_array
from tallystream.llm.hyperminhash import near_documents
from tallystream.llm.mixing import mix_sources
from tallystream.llm.paragraphs import repeated_paragraphs
from tallystream.llm.tokenfiles import Encoder, count_in_token_files, find_in_token_files, read_token_files, write_token_files
from tallystream.llm.toxicity import fit, score_texts
from tallystream.llm.unigram import PieceTrie, count_tokens
from tallystream.llm.urls import judge_urls
from tallystream.llm.wavelet import WaveletMatrix
from tallystream.session import fresh_dir, materialize

WORDS = [f"w{k}" for k in range(400)]
SCHEMA = "doc_id long, text string, source string, lang string, id string, k1 long"


@pytest.fixture(scope="module")
def rows():
    """Random texts, near copies, exact copies, odd ones; ``id`` and ``k1`` are columns that clash with inner names."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 150))) for _ in range(60)]
    for _ in range(25):
        words = rng.choice(texts[:60]).split()
        if words:
            words[rng.randrange(len(words))] = "Changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), "", None, "é ñ, 文字! " * 40, "x" * 300, "one", "one", "a\x00b \t\n "]
    return [(k, t, rng.choice(["s1", "s2", None]), "en", "x", 1) for k, t in enumerate(texts)] + [(None, "lost " * 30, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(ids, linked):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(0, k) for k in range(400, 500)]
    want = groups(range(500), links)
    found = dict(map(tuple, components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()))
    assert found == {k: v for k, v in want.items() if k != v}


def test_near_documents(docs, rows, nothing):
    sets = {}
    for k, text, *_ in rows[:-1]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        size = min(3, len(words))
        sets[k] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = {k: (len(sets[k]), low, k == low) for k, low in groups(sets, links).items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_documents(docs, words=3, percent=85).collect()}
    assert found.pop(None) == (1, None, True)
    assert found == want and len(links) > 10
    assert near_documents(nothing).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    vectors = [(base[k % 20] + rng.normal(size=16) * 0.06).tolist() for k in range(120)]
    table = [(k, v, k % 2) for k, v in enumerate(vectors)]
    table += [(200, vectors[0], 0), (201, vectors[0], None), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [1.0, 2.0], 0), (206, [], 1)]
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in table if v and label is not None and np.isfinite(v).all() and np.any(v)}
    label = {k: x for k, _, x in table}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    low = groups(label, links)
    want = {k: (sum(k in x for x in links), low[k], low[k] == k) for k in label}
    found = near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == want and links


def test_contamination(spark, docs, rows, nothing):
    items = [("b", " ".join(rows[5][1].split()[3:40])), ("a", rows[5][1]), ("c", "one"), ("d", None), ("e", ""), (None, rows[7][1]), ("f", rows[9][1].upper())]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda text: pattern.findall((text or "").encode().lower())
    want = []
    for k, text, *_ in rows:
        own, hit, named = words(text), set(), set()
        for item, phrase in items:
            other = words(phrase) if item else []
            size = min(10, len(other))
            for i in range(len(other) - size + 1 if other else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == other[i:i + size]:
                        hit.update(range(j, j + size))
                        named.add(item)
        want.append((k, len(own), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, contamination(docs, benchmark).collect()), key=order) == sorted(want, key=order)
    assert contamination(nothing, benchmark).count() == 0


def test_close_terms(spark, docs, rows, nothing):
    items = [("a", rows[5][1]), ("b", " ".join(rows[9][1].split()[:4])), ("c", "one"), ("d", None), ("e", "w1 w2 w3"), (None, rows[7][1])]
    own = {k: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for k, t, *_ in rows}
    postings = {}
    for words in own.values():
        for w in words:
            postings[w] = postings.get(w, 0) + 1
    want = set()
    for item, phrase in items:
        held = sorted((postings[w], w) for w in set((phrase or "").lower().split()) if w in postings)
        if item is None or len(held) < 3:
            continue
        rarest = {w for _, w in held[:3]}
        for k, words in own.items():
            for start, word in enumerate(words):
                size = next((n for n in range(1, 16) if rarest <= set(words[start:start + n])), 0)
                if word in rarest and size:
                    want.add((k, item, start, size))
    path = fresh_dir(spark, "close-terms")
    write_index(docs, path)
    phrases = spark.createDataFrame(items, "item_id string, text string")
    found = find_close_terms(spark, path, phrases, terms=3, within=15)
    named = docs.select("doc_id", *(c.alias(n) for c, n in zip(text_key(F.col("text")), ("a", "b")))).join(found, (F.col("a") == found["k1"]) & (F.col("b") == found["k2"]))
    rows_found = [tuple(r) for r in named.select("doc_id", "item", "start", "size").collect()]
    assert want and len(rows_found) == len(want) and set(rows_found) == want
    empty = fresh_dir(spark, "close-terms")
    write_index(nothing, empty)
    assert find_close_terms(spark, empty, phrases).count() == 0


@pytest.mark.parametrize("group", [1500, 1])
def test_remove_repeats(spark, docs, rows, nothing, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    seen, want = set(), []
    for k, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        want.append((k, len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(x for x, y in zip(data, gone) if not y)))
    found = {r.doc_id: (r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert found == {r[0]: r for r in want}
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("group", [1500, 1])
def test_equal_rows_keep_their_text(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rng = random.Random(12)
    shared, one, two, three = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    table = [(1, one + shared), (1, one + shared), (2, shared + two), (2, shared + two), (None, three), (None, three)]
    found = repeats.remove_repeats(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, bytes(r.kept).decode()) for r in found) == sorted(2 * [(1, one + shared), (2, two), (9, three)])


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_shared_parts():
    parts = [b"xxabcANCHORdefyy", b"zabcANCHORdezz", b"ANCHOR", b"qcANCHORde"]
    anchors = [part.index(b"ANCHOR") for part in parts]
    assert [part[a:b] for part, (a, b) in zip(parts, repeats.shared_parts(parts, anchors))] == [b"abcANCHORde", b"abcANCHORde", b"ANCHOR", b"cANCHORde"]
    assert repeats.shared_parts([b"ab"], [1]) == [(1, 1)]


def test_repeated_paragraphs(spark, nothing):
    rng = random.Random(6)
    passage = rng.choices(WORDS, k=55)
    own = [" ".join(rng.choices(WORDS, k=rng.randint(0, 90))) for _ in range(40)]
    table = [(k, f"{t} {' '.join(passage)} {t[::-1]}" if k % 10 == 0 else t) for k, t in enumerate(own)] + [(None, " ".join(passage)), (99, None)]
    found = repeated_paragraphs(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(10, 0), (20, 0), (30, 0)}
    assert repeated_paragraphs(nothing).count() == 0


def test_repeated_lines_and_whole_spans(spark):
    rng = random.Random(7)
    fresh = iter(range(10**6))
    other = lambda n: " ".join(f"o{next(fresh)}" for _ in range(n))
    short, long, inner = "one two", " ".join(rng.choices(WORDS, k=30)), " ".join(rng.choices(WORDS, k=60))
    table = {0: f"{other(9)}\n{short}\n{long}\n{other(40)} {inner} {other(40)}", 1: f"{short.upper()}\n{other(30)}\n{other(5)} {inner} {other(33)}",
             2: f"é {other(8)}\n\n{long}\n{other(12)}", 3: f"{other(30)}\nagain and again\n{other(30)}\nagain and again", 4: other(200)}
    want = {(1, short.upper(), 0), (1, inner, 0), (2, long, 0), (3, "again and again", 3)}
    found = repeated_paragraphs(spark.createDataFrame(list(table.items()), "doc_id long, text string")).collect()
    assert {(r.doc_id, table[r.doc_id].encode()[r.start:r.end].decode(), r.kept_doc_id) for r in found} == want
    assert max(r.start for r in found if r.doc_id == 3) > 200


def test_texts_are_stored_for_compared_paragraphs_only(spark, monkeypatch):
    """Exact copies need no comparison; stored with all their surroundings, they would fill the disks."""
    stored = []
    monkeypatch.setattr(paragraphs, "materialize", lambda df: stored.append(materialize(df)) or stored[-1])
    table = [(k, f"{' '.join(f'line{k % 50}x{i}' for i in range(9))}\n{' '.join(f'own{k}x{i}' for i in range(9))}") for k in range(100)]
    assert repeated_paragraphs(spark.createDataFrame(table, "doc_id long, text string")).count() == 50
    assert [df.count() for df in stored if "text" in df.columns] == [0]
    assert [df.count() for df in stored if "before" in df.columns] == [50]


def test_nearly_equal_paragraphs_are_found(spark):
    rng = random.Random(9)
    table = []
    for k in range(1500):
        words = [f"{k}x{rng.randrange(10**6)}" for _ in range(24)]
        table += [(k, " ".join(words)), (2000 + k, " ".join([*words[:22], "changed", words[23]]))]  # 18 of 22 shingles are shared
    found = repeated_paragraphs(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if r.kept_doc_id == r.doc_id - 2000}) >= 0.985 * 1500


def test_wavelet_matrix():
    tokens = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(tokens, 6).to_bytes())
    at = np.random.default_rng(1).integers(0, 3000, 200)
    assert (matrix.decode() == tokens).all() and (matrix.access(at) == tokens[at]).all()
    for token in range(64):
        assert matrix.count(token, 13, 2001) == (tokens[13:2001] == token).sum()
        assert (matrix.positions(token) == np.flatnonzero(tokens == token)).all()


def test_encoder_keeps_only_what_comes_again():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    first = encoder.encode("one two three two four")
    assert set(encoder) == {"two"}
    assert encoder.encode("one two three two four") == first
    assert set(encoder) == {"two", "three", "four"}


def test_token_files(spark, docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, path = Tokenizer.from_file(file), fresh_dir(spark, "token-test")
    write_token_files(docs, path, file)
    want, start = [], 0
    for k, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect()), key=lambda r: r[1]) == want
    stored = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for k, t, *_ in rows}
    sought = [0, stored[5][3], stored[9][1], 49_999]
    places = {(k, token, at) for k, ids in stored.items() for token in sought for at, other in enumerate(ids) if other == token}
    located = [tuple(r) for r in find_in_token_files(spark, path, sought).collect()]
    assert len(located) == len(places) and set(located) == places
    assert {r.token: r.n for r in count_in_token_files(spark, path, sought).collect()} == {t: sum(p[1] == t for p in places) for t in sought}
    encoder, rng = Encoder(open(file, encoding="utf-8").read()), random.Random(1)
    odd = ["a", "B", " ", "  ", "\n", "é", "²", "Ⅷ", "\x1c", "\x85", "\xa0", "\u3000", "'s", "_", "9", "文", "<|endoftext|>", "😀", "\x00", "'"]
    for _ in range(2000):
        text = "".join(rng.choices(odd, k=rng.randint(0, 9)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_mix_sources(docs, rows, nothing):
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and all(r.taken in (0, r["size"], 2 * r["size"]) for r in found)
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    targets = {(r.source_size, r.target) for r in found}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * s for s, t in targets)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(sizes.values()), rel=0.1)
    assert mix_sources(nothing).count() == 0


def test_url_verdicts(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/")]
    urls = ["http://a.NET/x?y", "https://www.example.net/en/1", "http://net", "x", None, "http://notexample.net/en/", "a://b.org/p#q"]
    found = {r.page_id: tuple(r)[1:5] for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [found[k][:3] for k in range(7)] == [("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("net", "", None), ("", "", None),
                                               ("", "", None), ("notexample.net", "/en/", "net/"), ("b.org", "/p", None)]
    assert [found[k][3] for k in (0, 1, 5)] == ["block", "allow", "block"] and {v[3] for v in found.values()} <= {"allow", "block"}


def test_url_suffixes_are_counted_beyond_the_sample(spark):
    rules = [("allow", "org/ok/"), ("block", "org/no/")]
    table = [(-1, f"http://s{site}.org/{('ok', 'no')[site % 2]}/{page}") for site in range(100, 400) for page in range(10)]
    table += [(site, f"http://s{site}.org/on/1") for site in range(100, 400)]
    found = judge_urls(spark.createDataFrame(table, "page_id long, url string"), rules, sample=300).where("page_id > 0").collect()
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in found) >= 0.97 * 300


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    table = []
    for k in range(600):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        if k % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grr", "bah", "pfui"])  # stand-ins for insults
        table.append((k, " ".join(words), "en", int(k % 5 == 0)))
    everything = spark.createDataFrame(table, "doc_id long, text string, lang string, toxic int")
    model = fit(everything.where("doc_id % 4 != 2"))
    found = score_texts(everything.where("doc_id % 4 = 2"), model).collect()
    right = sum((r.score >= 0.3) == (r.toxic == 1) for r in found)
    assert right >= 0.95 * len(found)
    odd = score_texts(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_toxicity_learns_from_all_texts(spark):
    """A word of five texts counts, however many texts are labelled; ``grr`` is a stand-in for insults."""
    table = spark.range(6100).selectExpr("id AS doc_id", "concat('plain', id % 1200, ' text', if(id >= 6000, ' grr', '')) AS text",
                                         "'en' AS lang", "int(id >= 6000) AS toxic")
    one, other = (fit(table.repartition(n)).model for n in (1, 5))
    assert len(one.words) > 1000
    assert one.shift == other.shift and (one.weight == other.weight).all()


def test_token_counts(docs, rows, nothing):
    scores = {"▁": -3.0, "▁w": -2.0, "w": -4.0, "1": -2.5, "12": -2.2, "▁w1": -3.1, "23": -3.0, "3": -3.2}

    def brute(text):
        best = {0: (0.0, 0)}
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[end - 1][0] + (min(scores.values()) - 10) * size, best[end - 1][1] + size)]
            options += [(best[s][0] + scores[text[s:end]], best[s][1] + 1) for s in range(end) if text[s:end] in scores]
            best[end] = max(options, key=lambda x: x[0])
        return best[len(text)][1]

    trie = PieceTrie(scores)
    assert all(trie[w] == brute("▁" + w) for w in [*WORDS, "é", "w1w23"])
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, scores).collect()}
    assert found == {k: (len((t or "").split()), sum(trie[w] for w in (t or "").split())) for k, t, *_ in rows}
    assert count_tokens(nothing, scores).count() == 0
