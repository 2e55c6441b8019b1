"""Near-duplicate texts by HyperMinHash: banded compressed registers, estimates, exact checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import textkernel as kernel
from tallystream.llm.components import components, local_labels, smallest_ids
from tallystream.llm.tiles import by_tile, pairs, spread, whole_tiles
from tallystream.session import materialize

REGISTERS, BAND = 256, 8
_MANTISSA, _MOST_ZEROS = 4, 14


def registers(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte per bucket and text: leading zeros of the bucket's least hash, and the bits after them.

    ``value`` holds each text's distinct hashes in ascending order.  The top bits
    pick the bucket.  Empty buckets borrow from buckets chosen alike for every
    text, so short texts fill all registers and two texts still agree in each
    with a chance of about their Jaccard similarity.  Zero means no hash at all.
    """
    texts = len(bounds) - 1
    cell = np.repeat(np.arange(texts), np.diff(bounds)) * REGISTERS + (value >> np.uint64(56)).astype(np.int64)
    least = np.ones(len(value), bool)
    least[1:] = cell[1:] != cell[:-1]
    part, exponent = np.frexp((value[least] & np.uint64((1 << 56) - 1)).astype(np.float64) + 1)
    zeros = np.clip(56 - exponent, 0, _MOST_ZEROS)
    after = ((part * 2 - 1) * (1 << _MANTISSA)).astype(np.int64)
    found = np.zeros(texts * REGISTERS, np.uint8)
    found[cell[least]] = ((zeros + 1) << _MANTISSA) + after
    found = found.reshape(texts, REGISTERS)
    short = np.flatnonzero((found == 0).any(1) & (found != 0).any(1))
    own = found[short]
    full = own.copy()
    for donor in np.random.default_rng(5).integers(0, REGISTERS, (24, REGISTERS)):
        full = np.where(full == 0, own[:, donor], full)
    # What is still empty takes the next filled register on its left, round the end.
    at = np.where(full != 0, np.arange(REGISTERS), -1)
    at = np.maximum.accumulate(np.concatenate((at, np.where(at >= 0, at + REGISTERS, -1)), 1), 1)[:, REGISTERS:] % REGISTERS
    found[short] = np.take_along_axis(full, at, 1)
    return found


def set_keys(value: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit keys for each text's whole set of hashes."""
    size = np.diff(bounds).astype(np.uint64)
    sums = [np.diff(np.r_[np.uint64(0), np.cumsum(v)][bounds]) for v in (value, kernel.mix(value ^ np.uint64(0x5BD1E995)))]
    first, second = (kernel.mix(s + size).view(np.int64) for s in sums)
    return first, second


def accidental(n: np.ndarray) -> np.ndarray:
    """The chance that two different least hashes give the same register, for texts of ``n`` shingles."""
    zeros = np.arange(_MOST_ZEROS + 1)[:, None]
    step = np.arange(1 << _MANTISSA)[None, :]
    low = (1 + step / (1 << _MANTISSA)) / 2.0 ** (zeros + 1)
    high = low + 1 / 2.0 ** (zeros + 1 + _MANTISSA)
    sizes = 2.0 ** np.arange(0, 41)
    each = np.maximum(1, sizes / REGISTERS)
    chance = [(((1 - low) ** e - (1 - high) ** e) ** 2).sum() for e in each]
    return np.interp(np.log2(np.maximum(n, 1)), np.arange(0, 41), chance)


def estimates(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, without the accidental part."""
    by_chance = accidental(n)
    return ((a == b).mean(1) - by_chance) / (1 - by_chance)


def intersections(value: np.ndarray, bounds: np.ndarray, width: int = 1 << 13) -> np.ndarray:
    """How many hashes each two texts share, exactly, as a matrix."""
    texts = len(bounds) - 1
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = np.repeat(np.arange(texts), np.diff(bounds))[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((texts, texts), np.int64)
    for low in range(0, int(shared[-1]) + 1 if len(shared) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        held = np.zeros((texts, min(width, int(shared[-1]) + 1 - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        total += (held @ held.T).astype(np.int64)
    return total


def verified_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of ``(bucket, node, text)`` whose texts share enough shingles, compared in tiles.

    The exact Jaccard similarity of the full shingle sets decides; ``node`` is the
    first of a set's keys.  Each tile returns just what connects its texts: at most one link for each of them.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, end in whole_tiles(batches):
            node, side = table["node"].to_numpy(), table["side"].to_numpy()
            start = 0
            near, root = [], []
            while start < len(end):
                stop = int(end[start])
                value, bounds = [], [0]
                for part in kernel.slices(table["text"].slice(start, stop - start)):
                    v, b = kernel.shingles(kernel.words(part), words)
                    value.append(v)
                    bounds.extend(bounds[-1] + b[1:])
                value, bounds = np.concatenate(value), np.array(bounds)
                size = np.diff(bounds)
                both = intersections(value, bounds)
                linked = 100 * both >= percent * (size[:, None] + size[None, :] - both)
                own = set_keys(value, bounds)[0] == node[start:stop]  # not another text under the same id
                linked &= own[:, None] & own[None, :]
                i, j = np.nonzero(np.triu(linked, 1))
                label = local_labels(stop - start, i, j)
                moved = np.flatnonzero(label != np.arange(stop - start))
                near.append(node[start + moved])
                root.append(node[start + label[moved]])
                start = stop
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (near, root)], ["node", "near"])

    return texts.mapInArrow(compare, "node long, near long")


def near_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` % or more.

    Returns a row per input row: the id, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is its
    own component's id).  ``A-Z`` count as lower case; words end at white space.
    A text of fewer words has all of them as its one shingle; a null or empty
    text has none and links with nothing.  A row without an id links with
    nothing and is kept.  Other columns are ignored.

    1. One pass sketches each text in 256 one-byte registers; equal sets form a class.
    2. Classes that agree in all of some 8 consecutive registers meet in tiles; the
       estimate from all registers drops pairs far below the wanted similarity.
    3. What remains connected forms small groups, whose texts are fetched and
       compared exactly, all with all, in tiles of bounded size.

    Two texts of similarity 0.85 miss each other in all 32 bands with a chance of
    about 4 in 100,000; of 0.8, 3 in 1,000.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kernel.slices(batch["text"]):
                value, bounds = kernel.shingles(kernel.words(part), words)
                size = np.diff(bounds)
                k1, k2 = set_keys(value, bounds)
                held = registers(value, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(size)), pa.array(size), pa.array(k1), pa.array(k2),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(REGISTERS), len(size), [None, pa.py_buffer(held.tobytes())]).cast(pa.binary())],
                    ["id", "n", "node", "check", "registers"])

    sketches = materialize(rows.mapInArrow(sketch, "id long, n long, node long, check long, registers binary"))
    smallest = -(-percent // max(1, 100 - percent))  # below, one more or one fewer shingle is too many
    classes = (sketches.where("n > 0 and id is not null").groupBy("node", "check")
               .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("registers").alias("registers")))

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint64).reshape(-1, REGISTERS // BAND)
            key = kernel.mix(kernel.mix(held) + np.arange(1, held.shape[1] + 1, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch["node"].to_numpy(), held.shape[1])), pa.array(key.ravel())], ["node", "bucket"])

    classes = materialize(classes)
    large = classes.where(F.col("n") >= smallest)
    members = large.select("node", "registers").mapInArrow(banded, "node long, bucket long")
    meeting = by_tile(spread(members).join(large.select("node", "n", "registers"), "node"))

    def estimated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = percent / 100
        for table, end in whole_tiles(batches):
            held = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
            node, n = table["node"].to_numpy(), table["n"].to_numpy()
            ends = []
            for i, j in pairs(table, end):
                few, many = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
                close = 100 * few >= percent * many
                i, j, few = i[close], j[close], few[close]
                slack = 4.5 * np.sqrt(wanted * (1 - wanted) / np.minimum(few, REGISTERS))
                near = estimates(held[i], held[j], few) >= wanted - slack
                ends.append((i[near], j[near]))
            root = local_labels(len(end), *(np.concatenate(x) for x in zip(*ends)))
            moved = np.flatnonzero(root != np.arange(len(end)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[root[moved]])], ["node", "near"])

    groups = materialize(components(meeting.select("bucket", "part_a", "part_b", "side", "node", "n", "registers")
                                    .mapInArrow(estimated, "node long, near long").distinct()))
    groups = materialize(groups.union(groups.select(F.col("component").alias("node"), "component").distinct())
                         .select("node", F.col("component").alias("bucket")))
    # A class is represented by the row of its smallest id; a repeated id brings all its texts.
    wanted_rows = spread(groups).join(classes.select("node", "check", "id"), "node")
    texts = rows.join(wanted_rows, "id").select("bucket", "part_a", "part_b", "side", "node", "text")
    links = materialize(verified_links(by_tile(texts), words, percent))
    named = smallest_ids(classes.select("node", "check", "id"), links).select("node", "check", "component_id")
    keys = [F.when(F.col("n") > 0, F.col(c)).alias(c) for c in ("node", "check")]
    return (sketches.select("id", "n", *keys).join(named, ["node", "check"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
