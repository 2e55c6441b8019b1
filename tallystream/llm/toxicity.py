"""A convolutional text classifier: hashed word embeddings, filters of several widths, max pooling."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm import textkernel as kernel
from tallystream.session import fresh_dir

#: Words are runs of digits, letters and all non-ASCII characters.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
WIDTHS = (1, 2, 3)
#: How many hash buckets words are told apart by.
BUCKETS = 1 << 18
#: Numbers in a word's vector, and filters of each width.
DIMS, FILTERS = 16, 8
#: The layers above the word vectors; all are trained in one table, a row of which is ``DIMS`` wide.
_LAYERS = {**{f"w{w}": (w, DIMS, FILTERS) for w in WIDTHS}, **{f"b{w}": (FILTERS,) for w in WIDTHS}, "v": (len(WIDTHS) * FILTERS,), "c": (1,)}
_LAYER_ROWS = -(-sum(int(np.prod(shape)) for shape in _LAYERS.values()) // DIMS)
#: Changes are added up as whole multiples of this, so that sums don't depend on their order.
_UNIT = 2.0 ** -30


class Model(NamedTuple):
    """Per filter width and word offset, what each word adds to each filter; then the last layer."""

    words: np.ndarray  # sorted hash buckets that have a vector of their own; all others share the last one
    parts: list[list[np.ndarray]]
    bias: list[np.ndarray]
    weight: np.ndarray
    shift: float


def _pooled(tokens: np.ndarray, first: np.ndarray, parts: list[np.ndarray], bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest response of each filter in each text, and the response of all places.

    ``tokens`` ends with padding, so a filter may reach over a text's end only into
    padding: texts stand ``max(WIDTHS) - 1`` padding words apart.
    """
    n = len(tokens) - len(parts) + 1
    response = parts[0][tokens[:n]]
    for k in range(1, len(parts)):
        response += parts[k][tokens[k: k + n]]
    return np.maximum(np.maximum.reduceat(response, first, axis=0) + bias, 0), response


def padded(words: np.ndarray, first: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Put padding words after each text; gives the words and each text's first place."""
    gap = max(WIDTHS)
    texts = len(first) - 1
    starts = first[:-1] + gap * np.arange(texts)
    out = np.full(len(words) + gap * texts + gap, pad, np.int64)
    out[np.arange(len(words)) + gap * np.repeat(np.arange(texts), np.diff(first))] = words
    return out, starts


def lookup(model_words: np.ndarray, found: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(model_words, found), len(model_words) - 1)
    return np.where(model_words[at] == found, at, len(model_words))


def scores(model: Model, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of the label for each text of hashed words."""
    if len(first) < 2:
        return np.zeros(0)
    tokens, starts = padded(lookup(model.words, words), first, len(model.words) + 1)
    features = np.concatenate([_pooled(tokens, starts, p, b)[0] for p, b in zip(model.parts, model.bias)], 1)
    return 1 / (1 + np.exp(-(features @ model.weight + model.shift)))


def _layers(table: np.ndarray) -> dict[str, np.ndarray]:
    """The layers in the last rows of a table of values, as views that write through."""
    flat, out, at = table[-_LAYER_ROWS:].reshape(-1), {}, 0
    for name, shape in _LAYERS.items():
        size = int(np.prod(shape))
        out[name] = flat[at: at + size].reshape(shape)
        at += size
    return out


def first_values(texts: np.ndarray, among: np.ndarray, seed: int = 3) -> np.ndarray:
    """Values to start from: a row for each word, one for all other words, one for padding, then the layers.

    ``texts`` has the number of texts of label 0 and 1, ``among`` how many of them hold each word.
    """
    rng = np.random.default_rng(seed)
    table = np.zeros((among.shape[1] + 2 + _LAYER_ROWS, DIMS), np.float32)
    table[:-_LAYER_ROWS] = rng.normal(0, 0.05, (among.shape[1] + 2, DIMS))
    # The first dimension starts as how surely a word speaks for the label, so that few labelled texts suffice.
    share = among / np.maximum(1, texts)[:, None]
    spread = np.sqrt((share[0] + share[1] + 2 / texts.sum()) * texts.sum() / max(1, 4 * texts[0] * texts[1]) * 2)
    table[: among.shape[1], 0] = np.clip((share[1] - share[0]) / spread / 2, -3, 3)
    table[among.shape[1]: -_LAYER_ROWS, 0] = 0
    table[-_LAYER_ROWS - 1] = 0
    layers = _layers(table)
    for w in WIDTHS:
        layers[f"w{w}"][:] = rng.normal(0, 0.1, (w, DIMS, FILTERS))
        layers[f"w{w}"][:, 0, : FILTERS // 2] += 1 / w
    layers["v"][:] = rng.normal(0, 0.3, len(WIDTHS) * FILTERS)
    layers["c"][:] = -1
    return table


def train(table: np.ndarray, tokens: np.ndarray, first: np.ndarray, label: np.ndarray, toxic: float, epochs: int = 2,
          batch: int = 32, rate: float = 0.005, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit the network with Adam on some texts, given as rows of ``table``; ``toxic`` is the share of label 1 overall.

    Returns the rows of the table that these texts bear on, and by how much they changed.
    """
    rng = np.random.default_rng(seed)
    words = len(table) - _LAYER_ROWS
    met = np.zeros(words, bool)
    met[tokens] = met[-2:] = True
    used = np.flatnonzero(met)
    tokens, pad = (np.cumsum(met) - 1)[tokens], len(used) - 1
    rows_used = np.r_[used, np.arange(words, len(table))]
    before = table[rows_used]
    after = before.copy()
    values = {"e": after[:-_LAYER_ROWS], **_layers(after)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    balance = np.where(label == 1, 0.5 / max(toxic, 1e-9), 0.5 / max(1 - toxic, 1e-9))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            x, starts = padded(*take(tokens, first, rows), pad)
            near, x = np.unique(x, return_inverse=True)  # only vectors of the batch's own words are touched
            vectors = values["e"][near]
            features, places = [], []
            ends = np.r_[starts[1:], len(x) - max(WIDTHS)]
            for w in WIDTHS:
                parts = [vectors @ values[f"w{w}"][k] for k in range(w)]
                top, response = _pooled(x, starts, parts, values[f"b{w}"])
                features.append(top)
                places.append(np.stack([a + response[a:b].argmax(0) for a, b in zip(starts, ends)]))
            h = np.concatenate(features, 1)
            p = 1 / (1 + np.exp(-(h @ values["v"] + values["c"][0])))
            error = ((p - label[rows]) * balance[rows] / len(rows)).astype(np.float32)
            slopes = {k: np.zeros_like(v) for k, v in values.items() if k != "e"} | {"e": np.zeros_like(vectors)}
            slopes["v"], slopes["c"] = h.T @ error + 1e-4 * values["v"], np.float32([error.sum()])
            back = error[:, None] * values["v"] * (h > 0)
            for n, w in enumerate(WIDTHS):
                part = back[:, n * FILTERS: (n + 1) * FILTERS]
                slopes[f"b{w}"] = part.sum(0)
                for k in range(w):
                    word = x[places[n] + k]
                    slopes[f"w{w}"][k] = np.einsum("tfd,tf->df", vectors[word], part)
                    np.add.at(slopes["e"], word, part[:, :, None] * values[f"w{w}"][k].T[None])
            step += 1
            moved = slopes["e"].any(1) & (near != pad)
            slopes["e"] = slopes["e"][moved]
            for k, v in values.items():
                at_rows = near[moved] if k == "e" else slice(None)
                m, s = (x[at_rows] for x in moments[k])
                m, s = m + 0.1 * (slopes[k] - m), s + 0.001 * (slopes[k] ** 2 - s)
                moments[k][0][at_rows], moments[k][1][at_rows] = m, s
                # A word is seldom met again while its momentum lasts, so it takes its whole step at once.
                m = slopes[k] if k == "e" else m / (1 - 0.9 ** step)
                v[at_rows] -= rate * m / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return rows_used, after - before


def take(words: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, and each one's first word."""
    size = first[rows + 1] - first[rows]
    bounds = np.r_[0, np.cumsum(size)]
    return words[np.arange(bounds[-1]) - np.repeat(bounds[:-1], size) + np.repeat(first[rows], size)], bounds


def model_of(table: np.ndarray, own: np.ndarray) -> Model:
    """The network of a table of values, ready to score texts."""
    layers = _layers(table)
    return Model(own, [[table[:-_LAYER_ROWS] @ layers[f"w{w}"][k] for k in range(w)] for w in WIDTHS],
                 [layers[f"b{w}"] for w in WIDTHS], layers["v"], float(layers["c"][0]))


def best_threshold(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap in the scores at which F1 is largest, over rows of the given weights."""
    order = np.argsort(-score, kind="stable")
    score, hits, marked = score[order], np.cumsum((label * weight)[order]), np.cumsum(weight[order])
    f1 = 2 * hits / (marked + hits[-1])
    f1[:-1][score[:-1] == score[1:]] = -1
    at = int(np.argmax(f1))
    return float((score[at] + (score[at + 1] if at + 1 < len(score) else 0)) / 2)


class Classifier(NamedTuple):
    """A model whose scores are best cut at ``cut``, and a threshold for each language with enough labels."""

    model: Model
    thresholds: dict[str, float]
    cut: float


def hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with their words as hash buckets and each text's first word."""
    for batch in batches:
        for part in kernel.slices(batch["text"]):
            found = kernel.words(part, SEPARATORS)
            yield batch.slice(part.first, len(part.bounds) - 1), (found.hash % np.uint64(BUCKETS)).astype(np.int64), found.first


def _shards(batches: Iterator[pa.RecordBatch], most: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words, first words and labels of each shard's texts; a shard of far more than ``most`` words comes in pieces."""
    held: list[pa.RecordBatch] = []
    size = 0

    def out() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(held)
        return (np.concatenate([x["words"].flatten().to_numpy() for x in held]).astype(np.int64),
                np.r_[0, np.cumsum(pc.list_value_length(table["words"]).to_numpy())].astype(np.int64), table["label"].to_numpy())

    for batch in batches:
        shard = batch["shard"].to_numpy()
        edges = np.r_[np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][: len(shard)]), len(shard)]
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if held and (size > most or held[-1]["shard"][0].as_py() != shard[low]):
                yield out()
                held, size = [], 0
            held.append(batch.slice(low, high - low))
            size += len(held[-1]["words"].flatten())
    if held:
        yield out()


def _word_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts each label has, and how many of them hold each hash bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS + 1), np.int64)
        for words, first, label in _shards(batches):
            held[:, BUCKETS] += np.bincount(label, minlength=2)
            once = np.unique(np.repeat(np.arange(len(label)), np.diff(first)) * BUCKETS + words)
            for value in (0, 1):
                held[value] += np.bincount(once[label[once // BUCKETS] == value] % BUCKETS, minlength=BUCKETS + 1)
        some = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in held)], ["bucket", "n0", "n1"])

    sums = texts.mapInArrow(counted, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    held = np.zeros((2, BUCKETS + 1), np.int64)
    held[:, sums["bucket"].to_numpy()] = sums["n0"].to_numpy(), sums["n1"].to_numpy()
    return held[:, BUCKETS], held[:, :BUCKETS]


def _trained(texts: DataFrame, table: np.ndarray, own: np.ndarray, toxic: float) -> np.ndarray:
    """Train on every shard by itself, all from the same values, and change these by the mean over the shards."""
    columns = [f"d{k}" for k in range(DIMS)]

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, first, label in _shards(batches):
            rows, change = train(table, lookup(own, words), first, label, toxic)
            change = np.rint(change.astype(np.float64) * (len(label) / _UNIT)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.full(len(rows), len(label))), *(pa.array(x) for x in np.ascontiguousarray(change.T))],
                                             ["place", "n", *columns])

    sums = (texts.mapInArrow(changes, "place long, n long, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("place").agg(*(F.sum(c).alias(c) for c in ["n", *columns])).toArrow())
    out = table.copy()
    out[sums["place"].to_numpy()] += np.stack([sums[c].to_numpy() for c in columns], 1) * _UNIT / sums["n"].to_numpy()[:, None]
    return out


def _score_counts(texts: DataFrame, model: Model) -> pa.Table:
    """How many texts of each language and label have each score, in steps of a hundredth of its log odds."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = batch["words"].flatten().to_numpy().astype(np.int64), np.r_[0, np.cumsum(pc.list_value_length(batch["words"]).to_numpy())].astype(np.int64)
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                first = bounds[low: low + part.num_rows + 1]
                found = np.clip(scores(model, words[first[0]: first[-1]], first - first[0]).astype(np.float64), 1e-9, 1 - 1e-9)
                yield pa.RecordBatch.from_arrays([part["lang"], part["label"], pa.array(np.rint(100 * np.log(found / (1 - found))).astype(np.int32))], ["lang", "label", "step"])

    return texts.mapInArrow(scored, "lang string, label int, step int").groupBy("lang", "label", "step").count().orderBy("step", "label", "lang").toArrow()


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang", id_col: str = "doc_id",
        cut: float = 0.3, calibrate: int = 4, least: int = 3, rounds: int = 3, shard: int = 4000) -> Classifier:
    """Train on all texts labelled 0 or 1.

    Their hashed words are stored once, dealt by id into shards of about ``shard``
    texts.  In each round every shard trains the network by itself, and the
    changes are averaged.  Words that occur in fewer than ``least`` texts share one
    vector, as words not seen before do.  One text in ``calibrate`` only sets the
    thresholds, if that leaves both labels on either side: scores are shifted so
    that the best threshold over all languages is ``cut``, and each language with
    ten or more such texts of either label gets its own.  Without texts of both
    labels, every text scores low.
    """
    spark = labelled.sparkSession
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.col(lang_col).cast("string").alias("lang"))
    shards = max(1, -(-rows.count() // shard))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, first in hashed_words(batches):
            yield pa.RecordBatch.from_arrays([rows["id"], rows["label"], rows["lang"], pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words, pa.int32()))],
                                             ["id", "label", "lang", "words"])

    path = fresh_dir(spark, "labelled-words")
    (rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, label int, lang string, words array<int>")
     .select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), (F.pmod(F.hash("id", "words"), F.lit(calibrate)) == 0).alias("back"),
             F.hash("words").alias("tie"), "*")
     .repartition(shards, "shard").sortWithinPartitions("shard", "id", "tie", "label").drop("id", "tie").write.parquet(path))
    texts = spark.read.parquet(path)
    parts = {(r["back"], r["label"]): r["count"] for r in texts.groupBy("back", "label").count().collect()}
    if len({label for _, label in parts}) < 2:
        empty = Model(np.array([-1]), [[np.zeros((3, 1))] * w for w in WIDTHS], [np.zeros(1)] * len(WIDTHS), np.zeros(len(WIDTHS)), -5.0)
        return Classifier(empty, {}, cut)
    learnt, held = (texts.where("not back"), texts.where("back")) if len(parts) == 4 else (texts, texts)
    learnt = learnt.select("shard", "label", "words")
    number, among = _word_counts(learnt)
    own = np.flatnonzero(among.sum(0) >= least)
    own = own if len(own) else np.array([-1])
    table = first_values(number, among[:, own] if own[0] >= 0 else np.zeros((2, 1)))
    for _ in range(rounds):
        table = _trained(learnt, table, own, number[1] / number.sum())
    model = model_of(table, own)
    found = _score_counts(held.select("lang", "label", "words"), model)
    odds, label, weight = found["step"].to_numpy() / 100, found["label"].to_numpy(), found["count"].to_numpy()
    lang = np.array([x or "" for x in found["lang"].to_pylist()])
    common = min(max(best_threshold(1 / (1 + np.exp(-odds)), label, weight), 1e-6), 1 - 1e-6)
    shift = float(np.log(cut / (1 - cut)) - np.log(common / (1 - common)))
    score, thresholds = 1 / (1 + np.exp(-(odds + shift))), {}
    for value in np.unique(lang):
        own_rows = lang == value
        if min((weight * label)[own_rows].sum(), (weight * (1 - label))[own_rows].sum()) >= 10:
            thresholds[str(value)] = best_threshold(score[own_rows], label[own_rows], weight[own_rows])
    return Classifier(model._replace(shift=model.shift + shift), thresholds, cut)


def score_texts(documents: DataFrame, classifier: Classifier, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's score; a null text counts as empty.  All columns stay, one named ``score_col`` is replaced."""
    kept = [F.col(f"`{c}`") for c in documents.columns if c != score_col]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text")) if kept else documents

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, first in hashed_words(batches):
            yield pa.RecordBatch.from_arrays([rows["row"], pa.array(scores(classifier.model, words, first).astype(np.float64))], ["row", "score"])

    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", F.col("score").alias(score_col))


def threshold(classifier: Classifier, lang: Column) -> Column:
    """The threshold for each row's language, or the common one."""
    out = F.lit(classifier.cut)
    for value, own in classifier.thresholds.items():
        out = F.when(F.coalesce(lang, F.lit("")) == value, F.lit(own)).otherwise(out)
    return out
