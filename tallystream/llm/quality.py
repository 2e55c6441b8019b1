"""Text quality by the votes of similar labelled texts in a latent-semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import textkernel as kernel

#: Hash buckets for words, then for word shapes; the last term counts words that repeat the one before.
WORD_TERMS, SHAPE_TERMS = 1 << 16, 1 << 12
TERMS = WORD_TERMS + SHAPE_TERMS + 1


def _classes() -> np.ndarray:
    """Upper case, lower case and other letters, digits, white space; punctuation stands for itself."""
    table = np.arange(256, dtype=np.uint8)
    for chars, mark in ((range(0x41, 0x5B), "A"), (range(0x61, 0x7B), "a"), (range(0x80, 0x100), "a"), (range(0x30, 0x3A), "9"), (kernel.WHITESPACE, " ")):
        table[list(chars)] = ord(mark)
    return table


_CLASS = _classes()


def terms(texts: kernel.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: the text's row, the term and how often it occurs.

    Every word gives two terms: itself, and its shape, in which a run of characters
    of one class is one character (``Hello!!`` is ``Aa!``).
    """
    found = kernel.words(texts)
    same = _CLASS[texts.data]
    fresh = np.ones(len(same), bool)
    fresh[1:] = same[1:] != same[:-1]
    fresh[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    shapes = kernel.words(kernel.Texts(0, same[fresh], np.r_[0, np.cumsum(fresh)][texts.bounds]), fold_case=False)
    text = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(found.first))
    again = np.flatnonzero((found.hash[1:] == found.hash[:-1]) & (text[1:] == text[:-1])) + 1
    term = np.concatenate(((found.hash % np.uint64(WORD_TERMS)).astype(np.int64),
                           WORD_TERMS + (shapes.hash % np.uint64(SHAPE_TERMS)).astype(np.int64), np.full(len(again), TERMS - 1)))
    both, count = np.unique(np.concatenate((text, text, text[again])) * TERMS + term, return_counts=True)
    return both // TERMS, both % TERMS, count


def document_frequencies(documents: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """How many texts there are, and how many of them hold each term.

    Tasks add up their own texts first; at most ``TERMS`` sums reach the Spark driver.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            held[TERMS] += batch.num_rows
            for part in kernel.slices(batch["text"]):
                held += np.bincount(terms(part)[1], minlength=TERMS + 1)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    sums = documents.select(F.col(text_col).alias("text")).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(TERMS + 1, np.int64)
    held[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return int(held[TERMS]), held[:TERMS]


class Neighbours(NamedTuple):
    """Labelled texts as unit vectors, and how texts get theirs."""

    term_weight: np.ndarray  # how rare each term is
    place: np.ndarray  # each term's row of ``direction``; the last row, of zeros, for terms that the labelled texts lack
    direction: np.ndarray
    vectors: np.ndarray
    label: np.ndarray
    near: int
    shift: float


def _weighted(row: np.ndarray, term: np.ndarray, count: np.ndarray, texts: int, rarity: np.ndarray) -> np.ndarray:
    """Weights of each text's terms; its words and its shapes each have length one together."""
    value = np.log1p(count) * rarity[term]
    part = 2 * row + (term >= WORD_TERMS)
    length = np.sqrt(np.bincount(part, value * value, 2 * texts))
    return (value / np.maximum(length, 1e-12)[part]).astype(np.float32)


def _sums(group: np.ndarray, value: np.ndarray, other: np.ndarray, rows: np.ndarray, groups: int, block: int = 1 << 17) -> np.ndarray:
    """Per group, the sum of ``value * rows[other]``; ``group`` ascends."""
    out = np.zeros((groups, rows.shape[1]), np.float32)
    for low in range(0, len(group), block):
        part = group[low: low + block]
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        out[part[first]] += np.add.reduceat(value[low: low + block, None] * rows[other[low: low + block]], first)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def latent_directions(row: np.ndarray, term: np.ndarray, value: np.ndarray, texts: int, width: int, dims: int, passes: int = 5) -> np.ndarray:
    """The leading right singular vectors of the sparse matrix of texts by terms, scaled alike (subspace iteration)."""
    order = np.argsort(term, kind="stable")
    rng = np.random.default_rng(11)
    base = rng.normal(size=(width, min(dims, texts, width))).astype(np.float32)
    for _ in range(passes):
        base = np.linalg.qr(_sums(term[order], value[order], row[order], _sums(row, value, term, base, texts), width))[0]
    return base


def votes(vectors: np.ndarray, model: Neighbours, own: np.ndarray | None = None, block: int = 1024) -> np.ndarray:
    """The share of label 1 among each vector's nearest labelled texts, weighted by the cosine.

    All labelled texts are compared, a block of vectors at a time.  Texts as near as
    the last neighbour vote too.  ``own`` names rows that must not vote for themselves.
    """
    out = np.zeros(len(vectors))
    k = min(model.near, len(model.label))
    for low in range(0, len(vectors), block):
        cosine = vectors[low: low + block] @ model.vectors.T
        if own is not None:
            cosine[np.arange(len(cosine)), own[low: low + block]] = -1
        least = np.partition(cosine, -k, axis=1)[:, -k, None]
        weight = np.where(cosine >= least, np.maximum(cosine, 0), 0) ** 4
        out[low: low + block] = (weight @ model.label + 0.005) / (weight.sum(1) + 0.01)
    return out


def _odds(share: np.ndarray | float) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 3000,
        longest: int = 20_000, dims: int = 48, near: int = 15, cut: float = 0.7) -> Neighbours | None:
    """Place at most ``sample`` different labelled texts, half of each label if there are so many, in a latent-semantic space.

    How rare a term is comes from all ``documents``.  Texts of over ``longest``
    characters, null texts and other labels than 0 and 1 aren't learnt from; a text
    under both labels counts once, under the lower.  Texts are picked by their hashes, so
    only those of the sample move, and only its hashed terms reach the
    Spark driver.  Scores are shifted so that ``cut`` parts the labels best among the
    sample itself, each text judged by the others.  Gives None without texts of both labels.
    """
    texts = documents.where(F.length(text_col) <= longest).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"))
    given = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    once = texts.select("id", "order").join(given, "id").groupBy("order").agg(F.min("label").alias("label"))
    picked = [once.where(F.col("label") == v).orderBy("order").limit(sample // 2) for v in (0, 1)]
    texts = texts.join(F.broadcast(picked[0].union(picked[1])), "order").groupBy("order").agg(F.min("label").alias("label"), F.min("text").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kernel.slices(batch["text"]):
                n = len(part.bounds) - 1
                row, term, count = terms(part)
                first = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["order"].slice(part.first, n), batch["label"].slice(part.first, n),
                                                  pa.ListArray.from_arrays(first, pa.array(term, pa.int32())), pa.ListArray.from_arrays(first, pa.array(count, pa.int32()))],
                                                 ["order", "label", "term", "count"])

    local = texts.mapInArrow(hashed, "order long, label int, term array<int>, count array<int>").toArrow().sort_by("order")
    label = local["label"].to_numpy().astype(np.float32)
    if len(set(label.tolist())) < 2:
        return None
    held = local["term"].combine_chunks()
    row = np.repeat(np.arange(len(label)), np.diff(held.offsets.to_numpy()))
    term, count = held.flatten().to_numpy().astype(np.int64), local["count"].combine_chunks().flatten().to_numpy()
    total, among = document_frequencies(documents, text_col)
    rarity = np.log((1 + total) / (1 + np.minimum(among, total)))
    used = np.unique(term)
    place = np.full(TERMS, len(used))
    place[used] = np.arange(len(used))
    value = _weighted(row, term, count, len(label), rarity)
    base = np.concatenate((latent_directions(row, place[term], value, len(label), len(used), dims), np.zeros((1, min(dims, len(label), len(used))), np.float32)))
    model = Neighbours(rarity, place, base, _unit(_sums(row, value, place[term], base, len(label))), label, near, 0.0)
    share = votes(model.vectors, model, np.arange(len(label)))
    steps = np.unique(share)
    right = [(share[label == 1] >= s).mean() + (share[label == 0] < s).mean() for s in steps]
    at = int(np.argmax(right))
    return model._replace(shift=float(_odds(cut) - (_odds(steps[at]) + _odds(steps[max(at - 1, 0)])) / 2))


def score_texts(documents: DataFrame, model: Neighbours | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's score, 0 to 1, higher for better texts.

    All columns stay; one named ``score_col`` is replaced.  A null text counts as
    empty.  Texts without terms get the score of evenly split votes, and so does
    every text if ``model`` is None.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != score_col]
    if model is None:
        return documents.select(*kept, F.lit(0.5).alias(score_col))
    rows = documents.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kernel.slices(batch["text"]):
                n = len(part.bounds) - 1
                row, term, count = terms(part)
                vectors = _unit(_sums(row, _weighted(row, term, count, n, model.term_weight), model.place[term], model.direction, n))
                score = 1 / (1 + np.exp(-(_odds(votes(vectors, model)) + model.shift)))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(part.first, n), pa.array(score)], ["row", "score"])

    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", F.col("score").alias(score_col))
