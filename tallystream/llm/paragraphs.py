"""Paragraphs that repeat across documents: MinHash bands, exact similarity, one kept per cluster."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm import textkernel as kernel
from tallystream.llm.components import components, smallest_ids
from tallystream.llm.hyperminhash import set_keys, verified_links
from tallystream.llm.tiles import by_tile, spread
from tallystream.session import materialize

_WORDS = 5  # in a shingle
_ROWS = 2  # hashes in a band
_AT_ONCE = 3  # bands whose rows are shuffled, and so lie on disk, at the same time


def bands_for(percent: int, recall: float) -> int:
    """How many bands of ``_ROWS`` hashes find a pair of the given similarity with the wanted chance."""
    return 1 if percent >= 100 else math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** _ROWS))


def lines(texts: kernel.Texts, found: kernel.Words) -> tuple[np.ndarray, kernel.Words]:
    """All lines that hold a word: each one's text, and its words."""
    line = np.cumsum(texts.data == ord("\n"))[found.start]
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    first = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (text[1:] != text[:-1])][: len(line)])
    return text[first], found._replace(first=np.r_[first, len(line)])


def stretches(found: kernel.Words, size: int, reach: int) -> tuple[np.ndarray, kernel.Words]:
    """Paragraphs of ``size`` words that start where copies of a passage start theirs too.

    A start is the word with the least shingle hash among some ``reach`` successive
    words.  So any passage of ``size + reach`` words that stands in two texts, be it
    in the middle of a line, gives both a common paragraph.  Texts with fewer
    words give none.  Returns each paragraph's text, and its words.
    """
    count = np.diff(found.first)
    usable = np.maximum(count - size + 1, 0)
    text = np.repeat(np.arange(len(count)), usable)
    at = np.arange(len(text)) - np.repeat(np.cumsum(usable) - usable, usable) + found.first[:-1][text]
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, kernel.Words(none, none, found.hash[:0], np.zeros(1, np.int64))
    key = np.zeros(len(at), np.uint64)
    for k in range(_WORDS):
        key = kernel.mix(key + found.hash[at + k])
    bits = np.uint64(max(28, len(key).bit_length()))
    least, step = (key >> bits << bits) | np.arange(len(key), dtype=np.uint64), 1
    while step * 2 <= reach and len(least) > step:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = min(reach - step, len(least) - 1)
    least = np.minimum(least[: len(least) - rest], least[rest:])
    width = len(key) - len(least) + 1
    # Windows lie within one text; a text too short for one picks its own least.
    whole = text[: len(least)] == text[width - 1:]
    chosen = np.zeros(len(at), bool)
    chosen[(least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    chosen[1:] &= key[1:] != key[:-1]  # one start is enough where a word repeats on and on
    for short in np.flatnonzero((usable > 0) & (usable < width)):
        low = int(np.searchsorted(text, short))
        chosen[low + int(np.argmin(key[low: low + usable[short]]))] = True
    first = at[chosen]
    place = (first[:, None] + np.arange(size)).ravel()
    return text[chosen], kernel.Words(found.start[place], found.end[place], found.hash[place], np.arange(len(first) + 1) * size)


def _places(batch: pa.RecordBatch) -> Iterator[tuple[slice, kernel.Texts, kernel.Words, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice of the texts: which ``parts`` lie in it, its words, each part's text, first word and the word behind it."""
    bounds, parts = batch["parts"].offsets.to_numpy(), batch["parts"].values
    start, end = parts.field("start").to_numpy(), parts.field("end").to_numpy()
    for texts in kernel.slices(batch["text"]):
        own = bounds[texts.first: texts.first + len(texts.bounds)]
        text, here = np.repeat(np.arange(len(own) - 1), np.diff(own)), slice(int(own[0]), int(own[-1]))
        found = kernel.words(texts)
        yield (here, texts, found, text, np.searchsorted(found.start, texts.bounds[text] + start[here]),
               np.searchsorted(found.end, texts.bounds[text] + end[here], "right"))


def _around(found: kernel.Words, text: np.ndarray, low: np.ndarray, high: np.ndarray, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``far`` words before and of those behind each part, the nearest first, and which of them exist."""
    step = np.arange(far)
    at = np.stack((low[:, None] - 1 - step, high[:, None] + step), 1)
    inside = (at >= found.first[text][:, None, None]) & (at < found.first[text + 1][:, None, None])
    return found.hash[np.where(inside, at, 0)].astype(np.uint32) * inside, inside


def repeated_paragraphs(documents: DataFrame, percent: int = 80, size: int = 24, reach: int = 26, recall: float = 0.99,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Paragraphs to remove because they stand at an earlier place too, or nearly so.

    Paragraphs are all lines, of any length, and for passages inside lines also
    stretches of ``size`` words.  Two are linked if the Jaccard similarity of their
    five-word shingles is at least ``percent`` %; linked ones form a cluster, which
    keeps its first paragraph in the document of the smallest id.  Each other one is
    extended by the words around it that agree with those around the kept one.
    Returns a row for each such span: the id, ``start`` and ``end`` (bytes in the
    UTF-8 text), and ``kept_doc_id``, which is the same id for a repeat within a
    document.  Every line that repeats has such a row, and so has every passage of
    ``size + reach`` words, 50 by default; texts without repeats have none.  Spans may
    overlap.  Null texts and rows without an id give no rows.  Rows of one id
    with different texts are not compared.  Other columns are ignored.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.hash(text_col).alias("tie"), F.col(text_col).alias("text"))
    bands = bands_for(percent, recall)
    smallest = -(-percent // max(1, 100 - percent))  # smaller sets of shingles are linked only if equal, so one band finds them
    far = size + reach  # a longer agreement holds a stretch of its own

    def sketched(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = batch["doc"].to_numpy(), batch["tie"].to_numpy()
            for texts in kernel.slices(batch["text"]):
                found = kernel.words(texts)
                for text, words in (lines(texts, found), stretches(found, size, reach)):
                    if not len(text):
                        continue
                    value, bounds = kernel.shingles(words, _WORDS)
                    node = set_keys(value, bounds)[0]
                    least = [[np.minimum.reduceat(kernel.mix(value ^ np.uint64((int(band) * _ROWS + k) * 0x9E3779B9 + 1)), bounds[:-1]) for k in range(_ROWS)] for band in chosen]
                    least = np.stack([kernel.mix(kernel.mix(a + np.uint64(band)) + b) for band, (a, b) in zip(chosen, least)], 1)
                    low, high = words.start[words.first[:-1]] - texts.bounds[text], words.end[words.first[1:] - 1] - texts.bounds[text]
                    row, band = np.nonzero((np.diff(bounds) >= smallest)[:, None] | (chosen == 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (least[row, band].view(np.int64), node[row], doc[text + texts.first][row], tie[text + texts.first][row],
                                               low[row].astype(np.int32), high[row].astype(np.int32), chosen[band] == 0)], ["bucket", "node", "doc", "tie", "start", "end", "first"])

    alike = Window.partitionBy("bucket")
    apart = (F.min("doc").over(alike) != F.max("doc").over(alike)) | (F.max("start").over(alike) >= F.min("end").over(alike))

    def meeting(chosen: np.ndarray) -> DataFrame:
        """Paragraphs that share a bucket of the ``chosen`` bands with others.

        Equal paragraphs meet in all bands, so the first band tells enough unless others are there too.
        """
        return materialize(rows.mapInArrow(lambda batches: sketched(batches, chosen), "bucket long, node long, doc long, tie int, start int, end int, first boolean")
                           .withColumn("many", apart).withColumn("mixed", F.min("node").over(alike) != F.max("node").over(alike))
                           .where("many and (mixed or first)").drop("many", "first"))

    # Nearly all paragraphs meet no other, so what stays of some bands is small before the next ones are shuffled.
    met = functools.reduce(DataFrame.union, [meeting(np.arange(k, min(k + _AT_ONCE, bands))) for k in range(0, bands, _AT_ONCE)])
    classes = materialize(met.groupBy("node").agg(F.min(F.struct("doc", "tie", "start", "end")).alias("place")))
    mixed = met.where("mixed").select("bucket", "node").distinct()
    groups = components(mixed.groupBy("bucket").agg(F.min("node").alias("low")).join(mixed, "bucket").select("node", "low"))
    groups = materialize(groups.union(groups.select(F.col("component").alias("node"), "component").distinct())
                         .select("node", F.col("component").alias("bucket")))

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["parts"].values.field("node")
            for here, texts, found, _, low, high in _places(batch):
                own = [texts.data[a:b].tobytes() for a, b in zip(found.start[low].tolist(), found.end[high - 1].tolist())]
                yield pa.RecordBatch.from_arrays([node[here], pa.array(own, pa.binary())], ["node", "text"])

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch["parts"].values.field("node")
            for here, _, found, text, low, high in _places(batch):
                before, after = ([x.tobytes() for x in side] for side in _around(found, text, low, high, far)[0].swapaxes(0, 1))
                yield pa.RecordBatch.from_arrays([node[here], *(pa.array(x, pa.binary()) for x in (before, after))], ["node", "before", "after"])

    def looked_up(nodes: DataFrame, read: Callable, columns: str) -> DataFrame:
        """What ``read`` finds at the first places of these ``nodes``; nothing is stored for the others."""
        wanted = (classes.join(nodes.select("node").distinct(), "node", "left_semi")
                  .groupBy("place.doc", "place.tie").agg(F.collect_list(F.struct("node", "place.start", "place.end")).alias("parts")))
        return materialize(rows.join(wanted, ["doc", "tie"]).dropDuplicates(["doc", "tie"]).select("text", "parts").mapInArrow(read, f"node long, {columns}"))

    texts = looked_up(groups, owned, "text binary")
    links = materialize(verified_links(by_tile(spread(groups).join(texts, "node")), _WORDS, percent))
    named = (smallest_ids(classes.select("node", F.struct("place.*", "node").alias("id")), links)
             .select("node", F.col("component_id").alias("kept")))
    later = (met.select("node", "doc", "tie", "start", "end").distinct().join(named, "node")
             .where("doc != kept.doc or (tie = kept.tie and start >= kept.end)")
             .select("doc", "tie", "start", "end", F.col("kept.doc").alias("kept_doc_id"), F.col("kept.tie").alias("kept_tie"),
                     (F.col("start") - F.col("kept.start")).alias("shift"), F.col("kept.node").alias("node")))
    # Paragraphs that follow each other in both places form one span, so just its two ends are extended.
    copied = ["doc", "tie", "kept_doc_id", "kept_tie", "shift"]
    onward = Window.partitionBy(*copied).orderBy("start", "end", "node")
    reached = F.max("end").over(onward.rowsBetween(Window.unboundedPreceding, -1))
    spans = materialize(later.withColumn("fresh", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
                         .withColumn("span", F.sum("fresh").over(onward.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*copied, "span")
                         .agg(F.min(F.struct("start", "node")).alias("head"), F.max(F.struct("end", "node")).alias("tail"))
                         .select("doc", "tie", "kept_doc_id", "head.start", "tail.end", F.col("head.node").alias("head"), F.col("tail.node").alias("tail")))
    around = looked_up(spans.select(F.explode(F.array("head", "tail")).alias("node")), surrounded, "before binary, after binary")
    later = (spans.join(around.select(F.col("node").alias("head"), "before"), "head").join(around.select(F.col("node").alias("tail"), "after"), "tail")
             .groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "end", "kept_doc_id", "before", "after")).alias("parts")))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, *around = (batch["parts"].values.field(c) for c in ("kept_doc_id", "before", "after"))
            for here, texts, found, text, low, high in _places(batch):
                own, inside = _around(found, text, low, high, far)
                other = np.stack([np.frombuffer(b"".join(side[here].to_pylist()), np.uint32).reshape(-1, far) for side in around], 1)
                more = np.logical_and.accumulate((own == other) & inside, 2).sum(2)
                start, end = found.start[low - more[:, 0]] - texts.bounds[text], found.end[high - 1 + more[:, 1]] - texts.bounds[text]
                yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(text + texts.first)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), kept[here]],
                                                 ["doc", "start", "end", "kept_doc_id"])

    return (rows.join(later, ["doc", "tie"]).select("doc", "text", "parts").mapInArrow(extended, "doc long, start int, end int, kept_doc_id long")
            .distinct().withColumnRenamed("doc", id_col))
