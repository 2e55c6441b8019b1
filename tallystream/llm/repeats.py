"""Remove byte strings that occurred before, anywhere in the corpus."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm import textkernel as kernel
from tallystream.llm.grouping import suffix_array
from tallystream.session import materialize

_GRAM = 32
#: Larger groups of different pieces are divided by more of the bytes that their strings share.
GROUP = 1500


def pieces(texts: kernel.Texts, width: int) -> tuple[np.ndarray, ...]:
    """Cut all starts of ``width``-byte strings into runs that share an anchor.

    A string's anchor is the least hash of its ``_GRAM``-byte parts, so equal
    strings have equal anchors wherever they stand.  Returns per run: the
    anchor, the text's number, the first start, the number of starts, a hash of
    all bytes that the run's strings cover, and where in them the anchor stands.
    """
    grams = kernel.window_hashes(texts.data, _GRAM)
    reach = width - _GRAM + 1
    count = len(grams) - reach + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return grams[:0], none, none, none, grams[:0], none
    bits = np.uint64(max(28, len(grams).bit_length()))  # alike for all texts under 256 MB
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step * 2 <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:count], least[reach - step: reach - step + count])
    size = np.maximum(np.diff(texts.bounds) - width + 1, 0)
    text = np.repeat(np.arange(len(size)), size)
    start = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + texts.bounds[:-1][text]
    anchor = (least[start] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][: len(text)])
    run = np.diff(np.r_[first, len(text)])
    low = start[first]
    covered = kernel.span_hashes(kernel.prefix_hashes(texts.data, False), low, low + run + width - 1)
    return grams[anchor[first]], text[first], low - texts.bounds[:-1][text[first]], run, covered, anchor[first] - low


def _common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def _reach(sides: list[bytes]) -> list[int]:
    """How far each string agrees with the one among the others that is most like it."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    found = [0] * len(sides)
    for a, b in zip(order, order[1:]):
        both = _common(sides[a], sides[b])
        found[a], found[b] = max(found[a], both), both
    return found


def shared_parts(parts: list[bytes], anchors: list[int]) -> list[tuple[int, int]]:
    """The bounds in each part beyond which no other part agrees with it.

    Equal strings have their anchor at the same place.  So they end where the bytes
    before or behind the anchor differ from those of all other parts.
    """
    before = _reach([part[:at][::-1] for part, at in zip(parts, anchors)])
    behind = _reach([part[at:] for part, at in zip(parts, anchors)])
    return [(at - low, at + high) for at, low, high in zip(anchors, before, behind)]


def repeated_starts(parts: list[bytes], place: list[tuple], width: int) -> Iterator[tuple[int, int, int]]:
    """``(part, start, count)`` of strings in ``parts`` that also stand at an earlier place.

    ``place`` orders the parts' first bytes: a text's rank, and the position in it.
    """
    letters = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64) + len(parts)
    ends = np.cumsum([len(p) for p in parts])
    # Each part ends with a mark of its own that is lower than all letters.
    order = np.array(suffix_array(np.insert(letters, ends, np.arange(len(parts))).tolist()))
    part = np.searchsorted(ends + np.arange(len(parts)), order)
    start = order - np.r_[0, ends + np.arange(1, len(parts) + 1)][part]
    whole = start + width <= np.diff(np.r_[0, ends])[part]
    part, start = part[whole], start[whole]
    hashes = kernel.window_hashes(np.frombuffer(b"".join(parts), np.uint8), width)
    own = hashes[np.r_[0, ends][part] + start]
    group = np.cumsum(np.r_[True, own[1:] != own[:-1]][: len(own)])
    rank = np.array([x[0] for x in place])[part]
    at = np.array([x[1] for x in place])[part] + start
    by_place = np.lexsort((at, rank, group))
    later = np.zeros(len(own), bool)
    later[by_place[1:]] = group[by_place[1:]] == group[by_place[:-1]]
    chosen = np.lexsort((start[later], part[later]))
    part, start = part[later][chosen], start[later][chosen]
    fresh = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (start[1:] != start[:-1] + 1)][: len(part)])
    return zip(part[fresh].tolist(), start[fresh].tolist(), np.diff(np.r_[fresh, len(part)]).tolist())


def divided(parts: DataFrame, cell: int, width: int) -> DataFrame:
    """Divide groups of pieces ``(anchor, doc, tie, low, middle, bytes)`` into groups whose strings have more in common.

    Equal strings have their anchor at the same place.  So each piece is cut to the
    strings whose anchor stands within the same ``cell`` places.  All of these hold the
    same ``width - cell + 1`` bytes around the anchor, which name their new group.  A
    piece gives at most three rows where ``cell`` is half of what it was before; with
    a cell of one, a group's strings are all equal.  Pieces that equal an earlier one
    as a whole are marked as ``copy``; ``size`` counts the others of the group, and
    pieces that are alone in theirs are left out.
    """
    place, last = F.struct("doc", "tie", "low"), F.length("bytes") - width
    low, high = (F.col("part") * cell, F.col("part") * cell + cell - 1)
    skip = F.greatest(F.lit(0), F.col("middle") - high)
    common = F.substring("bytes", F.col("middle") - low + 1, F.lit(width - cell + 1))
    cut = (parts.withColumn("part", F.explode(F.sequence(F.floor((F.col("middle") - last) / cell).cast("int"), F.floor(F.col("middle") / cell).cast("int"))))
           .select(F.xxhash64("anchor", "part", common).alias("anchor"), "doc", "tie", (F.col("low") + skip).alias("low"), (F.col("middle") - skip).alias("middle"),
                   F.substring("bytes", skip + 1, F.least(last, F.col("middle") - low) - skip + width).alias("bytes"))
           .withColumn("covered", F.xxhash64("bytes")))
    first = cut.groupBy("anchor", "covered").agg(F.min(place).alias("first"))
    size = first.groupBy("anchor").agg(F.count("*").alias("size"))
    return (cut.join(first, ["anchor", "covered"]).join(size, "anchor").withColumn("copy", place != F.col("first")).where("copy or size > 1")
            .select("anchor", "doc", "tie", "low", "middle", F.when(~F.col("copy"), F.col("bytes")).alias("bytes"),
                    (F.length("bytes") - width + 1).alias("run"), "size", "copy"))


def remove_repeats(documents: DataFrame, width: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a row of smaller id, or at an earlier place of the same text.
    Texts are taken as UTF-8, null as empty, and no string crosses texts.  Returns
    a row per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` and ``kept`` (the remaining bytes).  Null ids
    come last; rows of one id follow in the order of their texts' hashes, and
    equal rows count as one: each keeps what a single one would.  Other columns are ignored.

    1. Texts fall into pieces that equal strings cut alike.  Pieces that are equal
       as a whole need no look at their text: all but the first are repeated.
    2. Different pieces with one anchor may share strings.  They are cut down to what
       any other piece of the group shares with them.  A suffix array of the
       different texts that remain brings equal strings together.
    3. Very large groups are first divided until each part is small enough for that.
    """
    key = [F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text_col).alias("tie")]
    rows = documents.select(*key, F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = batch["doc"].to_numpy(), batch["tie"].to_numpy()
            for texts in kernel.slices(batch["text"]):
                anchor, text, low, run, covered, middle = pieces(texts, width)
                row = text + texts.first
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(covered.view(np.int64)), pa.array(doc[row]), pa.array(tie[row]),
                                                  pa.array(low, pa.int64()), pa.array(run, pa.int32()), pa.array(middle, pa.int32())],
                                                 ["anchor", "covered", "doc", "tie", "low", "run", "middle"])

    found = rows.mapInArrow(cut, "anchor long, covered long, doc long, tie long, low long, run int, middle int")
    alike = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "covered").orderBy("doc", "tie", "low")
    place = F.struct("doc", "tie", "low")
    # Equal rows give the same piece at the same place: no copy of itself, and needed once.
    found = materialize(
        found.withColumn("copy", place != F.first(place).over(equal)).withColumn("again", F.row_number().over(equal) > 1)
        .withColumn("mixed", F.min("covered").over(alike) != F.max("covered").over(alike)).where("copy or (mixed and not again)")
        .select(F.when(~F.col("copy"), F.col("anchor")).alias("anchor"), "doc", "tie", "low", "run", "middle"))
    copies = found.where("anchor is null").select("doc", "tie", "low", "run")
    open_ = found.where("anchor is not null")
    size = open_.groupBy("anchor").agg(F.count("*").alias("size"))
    wanted = (open_.join(size, "anchor").groupBy("doc", "tie")
              .agg(F.collect_list(F.struct("anchor", "low", "run", "middle", (F.col("size") > GROUP).alias("large"))).alias("parts")))
    texts = rows.join(wanted, ["doc", "tie"]).dropDuplicates(["doc", "tie"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, parts = batch["text"][row].as_py().encode(), batch["parts"][row].values
                anchor, low, run, middle, large = (parts.field(c).to_numpy(zero_copy_only=False) for c in ("anchor", "low", "run", "middle", "large"))
                own = [data[a: a + n + width - 1] for a, n in zip(low.tolist(), run.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(np.full(len(low), batch["doc"][row].as_py())), pa.array(np.full(len(low), batch["tie"][row].as_py())),
                                                  pa.array(low), pa.array(middle), pa.array(large), pa.array(own, pa.binary())], ["anchor", "doc", "tie", "low", "middle", "large", "bytes"])

    parts = materialize(texts.mapInArrow(fetch, "anchor long, doc long, tie long, low long, middle int, large boolean, bytes binary"))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(held: list[tuple]) -> list[tuple]:
            first: dict[bytes, tuple] = {}
            repeated = []
            shared = shared_parts([x[5] for x in held], [x[4] for x in held])
            for place, own in sorted(((doc, tie, low + a), part[a:b]) for (_, doc, tie, low, _, part), (a, b) in zip(held, shared) if b - a >= width):
                if own in first:
                    repeated.append((*place, len(own) - width + 1))
                else:
                    first[own] = place
            if len(first) > 1:
                places = list(first.values())
                ranks = {key: rank for rank, key in enumerate(sorted({place[:2] for place in places}))}
                found = repeated_starts(list(first), [(ranks[place[:2]], place[2]) for place in places], width)
                repeated += [(*places[part][:2], places[part][2] + start, count) for part, start, count in found]
            return repeated

        held: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "doc", "tie", "low", "middle", "bytes"))):
                if held and held[0][0] != row[0]:
                    out += solved(held)
                    held = []
                held.append(row)
            if out:
                yield _marks(out)
        if held:
            yield _marks(solved(held))

    columns = ["anchor", "doc", "tie", "low", "middle", "bytes"]
    small, cell = [parts.where("not large").select(columns)], width - _GRAM + 1
    large = parts.where("large").select(columns)
    while cell > 1 and not large.isEmpty():
        cell = -(-cell // 2)
        told = materialize(divided(large, cell, width))
        copies = copies.union(told.where("copy").select("doc", "tie", "low", "run"))
        small.append(told.where(~F.col("copy") & (F.col("size") <= GROUP)).select(columns))
        large = told.where(~F.col("copy") & (F.col("size") > GROUP)).select(columns)
    shared = (functools.reduce(DataFrame.union, small).repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(grouped, "doc long, tie long, low long, run int"))
    marks = copies.union(shared).groupBy("doc", "tie").agg(F.collect_list(F.struct("low", "run")).alias("marks"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, marks in zip(batch["id"].to_pylist(), batch["text"], batch["marks"]):
                data = (text.as_py() or "").encode()
                change = np.zeros(len(data) + 1, np.int64)
                if marks.is_valid:
                    low = marks.values.field("low").to_numpy()
                    np.add.at(change, low, 1)
                    np.add.at(change, low + marks.values.field("run").to_numpy() + width - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((doc, len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]][: len(gone)]).sum()), hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (documents.select(F.col(id_col).cast("long").alias("id"), *key, F.col(text_col).alias("text")).join(marks, ["doc", "tie"], "left")
            .select("id", "text", "marks").mapInArrow(kept, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumnRenamed("id", id_col))


def _marks(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("doc", pa.int64()), ("tie", pa.int64()), ("low", pa.int64()), ("run", pa.int32()))
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])
