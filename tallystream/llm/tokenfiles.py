"""Token ids of whole documents, stored in order as wavelet matrices and read back."""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 22
_MEMO = 500_000
_SEEN = 1 << 23

#: White space as the split pattern of byte-level BPE means it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The pattern that byte-level BPE splits text with before it merges.
_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level BPE writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids, as little-endian bytes, of each stretch of text from one space to the next.

    A stretch is looked up by what follows its space, so that no text has to be
    put together for it.

    Byte-level BPE never merges across its split pattern, and the pattern always
    splits before a space that a visible character follows.  So a text's ids are
    those of its stretches, and those that come again are encoded just twice: a
    stretch is kept from its second time on, since most different ones never return
    and would fill the memory.  Its first time just leaves a mark at its hash.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A space before more white space or the end isn't such a place.
        self.whole = re.compile("|".join([*special, rf" (?:[{_SPACE}]|$)"]))
        self.split, self.letters = regex.compile(_SPLIT), byte_letters()
        self.parts: dict[str, bytes] = {}
        self.seen = bytearray(_SEEN)
        self.coded = [np.array([i], self.dtype).tobytes() for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        found = self.stretch(" " + word)
        if self.again(word) and len(self) < _MEMO:  # by then the frequent ones are in
            self[word] = found
        return found

    def again(self, text: str) -> bool:
        """Whether a text, or by chance another one of its hash, was asked for before."""
        at = hash(text) % _SEEN
        known, self.seen[at] = self.seen[at], 1
        return bool(known)

    def stretch(self, text: str) -> bytes:
        """The ids of a text without a space behind its first character."""
        parts = [text] if text.isalpha() or text[:1] == " " and text[1:].isalpha() else self.split.findall(text)
        if len(parts) == 1:
            return self.merged(text)
        return b"".join([self[part[1:]] if part[0] == " " else self.part(part) for part in parts])

    def part(self, text: str) -> bytes:
        """The ids of what the split pattern keeps together, without a space before it."""
        found = self.parts.get(text)
        if found is None:
            found = self.merged(text)
            if self.again(text) and len(self.parts) < _MEMO:
                self.parts[text] = found
        return found

    def merged(self, text: str) -> bytes:
        """The ids of one part, merged by the tokenizer's model."""
        shown = text.replace(" ", "\u0120") if text.isascii() and text.isprintable() else text.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.coded[token.id] for token in self.model.tokenize(shown)])

    def encode(self, text: str) -> bytes:
        if self.whole.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        first, *rest = text.split(" ")
        return b"".join([self.stretch(first), *map(self.__getitem__, rest)])


@functools.lru_cache(1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """A process's encoder, with all stretches it has seen."""
    return Encoder(tokenizer_json)


def encoder_for(tokenizer_json: str) -> Encoder:
    """Where a worker can import this package, its encoder serves all of its tasks; else each task has its own."""
    try:
        from tallystream.llm import tokenfiles
    except ImportError:
        return Encoder(tokenizer_json)
    return tokenfiles.shared_encoder(tokenizer_json)


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of document id.

    ``path`` becomes a Parquet folder; each of its files holds one shard: the ids
    and lengths of its documents and the wavelet matrix of all their tokens.
    Null texts count as empty, null ids come last, and rows of one id follow in
    the order of their texts' hashes.  Other columns are ignored.  The tokenizer
    must be a byte-level BPE without a normalizer; its file is read where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        bits = max(1, int(max(encoder.tokenizer.get_vocab_size() - 1, end_id)).bit_length())
        part, number = TaskContext.get().partitionId(), 0
        ids, sizes, held, total = [], [], [], 0

        def out() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(held), encoder.dtype), bits)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "shard": number, "tokens": matrix.size, "ids": ids, "sizes": sizes, "matrix": matrix.to_bytes()}],
                pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("tokens", pa.int64()),
                           ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("matrix", pa.binary())]))

        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                found = encoder.encode(text.as_py() or "") + end
                ids.append(doc)
                sizes.append(len(found) // encoder.dtype.itemsize)
                held.append(found)
                total += sizes[-1]
                if total >= SHARD_TOKENS:
                    yield out()
                    number, ids, sizes, held, total = number + 1, [], [], [], 0
        if ids:
            yield out()

    order = [F.col("id").asc_nulls_last(), F.col("tie")]
    (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
     .mapInArrow(shards, "part int, shard int, tokens long, ids array<long>, sizes array<long>, matrix binary")
     .write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per stored document: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``' CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers, end id included.
    """
    shards = spark.read.parquet(path)
    totals = shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("tokens")
    starts = (shards.select("part", "shard", "tokens").withColumn("within", within).drop("tokens")
              .join(totals.select("part", before.alias("before")), "part")
              .select("part", "shard", (F.col("before") + F.col("within")).alias("first")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = WaveletMatrix.from_bytes(batch["matrix"][row].as_py()).decode().astype("<u4")
                sizes = batch["sizes"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                data = memoryview(tokens.tobytes())
                sums = [zlib.crc32(data[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                same = [np.full(len(sizes), batch[c][row].as_py(), np.int32) for c in ("part", "shard")]
                yield pa.RecordBatch.from_arrays([pa.array(same[0]), pa.array(same[1]), batch["ids"][row].values, pa.array(ends - sizes),
                                                  pa.array(sizes), pa.array(sums, pa.int64())], ["part", "shard", "id", "at", "n_tokens", "ids_crc32"])

    found = shards.select("part", "shard", "ids", "sizes", "matrix").mapInArrow(
        documents, "part int, shard int, id long, at long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "shard"])
            .select(F.col("id").alias("doc_id"), (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def count_in_token_files(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``(token, n)``: how often each of the given ids stands in the stored files; no text is decoded.

    An id that doesn't occur counts 0; without stored documents there are no rows.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["matrix"]:
                matrix = WaveletMatrix.from_bytes(data.as_py())
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], ["token", "n"])

    return (spark.read.parquet(path).select("matrix").mapInArrow(counted, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")))


def find_in_token_files(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """``(doc_id, token, at)``: every place of the given ids, counted from 0 within each document; no text is decoded."""
    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                matrix = WaveletMatrix.from_bytes(batch["matrix"][row].as_py())
                ends = np.cumsum(batch["sizes"][row].values.to_numpy())
                for token in tokens:
                    at = matrix.positions(token)
                    doc = np.searchsorted(ends, at, "right")
                    yield pa.RecordBatch.from_arrays([batch["ids"][row].values.take(pa.array(doc)), pa.array(np.full(len(at), token, np.int64)),
                                                      pa.array(at - np.r_[0, ends][doc], pa.int64())], ["doc_id", "token", "at"])

    return spark.read.parquet(path).select("ids", "sizes", "matrix").mapInArrow(located, "doc_id long, token long, at long")
