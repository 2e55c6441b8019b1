"""Compare all members of groups of any size in tiles of bounded size.

A group of more than ``TILE`` members is dealt into parts, and each pair of parts
meets in a task of its own.  Only rows are copied, once per part; pairs exist
just as index arrays inside a task, a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 512
TILE_KEY = ["bucket", "part_a", "part_b"]


def spread(members: DataFrame, size: int = TILE) -> DataFrame:
    """Rows ``(bucket, node)`` of groups of two or more, with the tiles they belong to.

    ``members`` is read twice, so pass a stored table.  ``side`` tells the two
    parts of a tile apart; both are equal in the tile of a single part.
    """
    parts = (members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
             .select("bucket", F.ceil(F.col("n") / size).cast("int").alias("parts")))
    side = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (members.join(parts, "bucket").withColumn("side", side)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("bucket", "node", "side", F.least("side", "other").alias("part_a"),
                    F.greatest("side", "other").alias("part_b")))


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, one after the other."""
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole tiles, with the end of each row's tile."""
    held: list[pa.RecordBatch] = []

    def out() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        fresh = np.zeros(table.num_rows, bool)
        for name in TILE_KEY:
            key = table[name].to_numpy()
            fresh[1:] |= key[1:] != key[:-1]
        first = np.flatnonzero(np.r_[True, fresh[1:]])
        return table, np.repeat(np.r_[first[1:], table.num_rows], np.diff(np.r_[first, table.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table, end = out()
        last = int(np.searchsorted(end, table.num_rows))  # the last tile may go on in the next batch
        if last:
            yield table.slice(0, last), end[:last]
        held = table.slice(last).to_batches()
    if held:
        yield out()


def pairs(table: pa.Table, end: np.ndarray, limit: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare, about ``limit`` at a time."""
    side = table["side"].to_numpy()
    single = table["part_a"].to_numpy() == table["part_b"].to_numpy()
    row = np.arange(len(end))
    count = end - row - 1
    total = np.cumsum(count)
    start = 0
    while start < len(end):
        base = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, base + limit, "right")))
        n = count[start:stop]
        i = np.repeat(row[start:stop], n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        meets = single[i] | (side[i] != side[j])
        yield i[meets], j[meets]
        start = stop
