"""Near-duplicate vectors: cross-polytope buckets, then exact cosines within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.components import local_labels, smallest_ids
from tallystream.llm.polytope import codes
from tallystream.llm.textkernel import mix
from tallystream.llm.tiles import by_tile, pairs, spread, whole_tiles
from tallystream.session import materialize


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 cosine: float = 0.98, tables: int = 8, hashes: int = 3, probes: int = 3, seed: int = 17) -> DataFrame:
    """Link vectors of the same group whose cosine, in double precision, is at least ``cosine``.

    Returns a row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (it is its
    own component's id).  A vector that is null, empty or zero, or holds null or
    non-finite values, and one without a group, links with nothing.  A row
    without an id is kept, counts for nothing, and has no component.  Vectors of
    different lengths never link.  Other columns are ignored.

    Equal vectors form one class first, so copies are neither hashed nor compared
    again.  At the default of 8 tables of 3 hashes with 3 probes, two vectors of
    cosine 0.98 miss each other in all tables about 3 times in 10 million.
    """
    vector = F.col(vector_col)
    usable = (F.col(id_col).isNotNull() & F.col(group_col).isNotNull()
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = vectors.select(
        F.col(id_col).alias("id"), vector.alias("v"), F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(F.lit(1), F.col(group_col), vector).alias("k1"), F.xxhash64(F.lit(2), vector, F.col(group_col)).alias("k2"),
        F.xxhash64(F.col(group_col), F.size(vector)).alias("space"))
    live = rows.where("usable")
    classes = materialize(live.groupBy("k1", "k2").agg(
        F.min("id").cast("long").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"), F.first("space").alias("space"))
        .withColumn("node", F.col("k1")))

    def bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["v"].offsets.to_numpy())
            for width in np.unique(size):
                part = batch.filter(pa.array(size == width))
                for at in range(0, part.num_rows, 4096):
                    piece = part.slice(at, 4096)
                    v = _vectors(piece["v"])
                    v /= np.abs(v).max(1, keepdims=True)
                    found = codes(v / np.linalg.norm(v, axis=1, keepdims=True), tables, hashes, probes, seed)
                    space = piece["space"].to_numpy().astype(np.uint64)[:, None, None]
                    key = mix(mix(space + np.arange(1, tables + 1, dtype=np.uint64)[None, :, None]) + found.astype(np.uint64)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [piece["node"], piece["copies"], piece["v"], pa.array(list(key.reshape(len(v), -1)), pa.list_(pa.int64()))],
                        ["node", "copies", "v", "buckets"])

    hashed = materialize(classes.select("node", "copies", "v", "space").mapInArrow(
        bucketed, f"node long, copies long, v {classes.schema['v'].dataType.simpleString()}, buckets array<long>"))
    members = hashed.select(F.explode(F.array_distinct("buckets")).alias("bucket"), "node")
    tiles = by_tile(spread(members).join(hashed, "node"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, end in whole_tiles(batches):
            # Tiles may hold vectors of one length only, tables of many tiles may not.
            size = np.diff(table["v"].combine_chunks().offsets.to_numpy())
            flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            v = np.zeros((len(size), size.max()))
            v[np.arange(size.max()) < size[:, None]] = flat
            v /= np.abs(v).max(1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            buckets = np.array(table["buckets"].to_pylist() if len({len(x) for x in table["buckets"]}) > 1 else
                               table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(size), -1))
            here, copies, node = (table[c].to_numpy() for c in ("bucket", "copies", "node"))
            links, ends = np.zeros(len(size), np.int64), []
            for i, j in pairs(table, end):
                near = np.einsum("ij,ij->i", v[i], v[j]) >= cosine
                i, j = i[near], j[near]
                for at in range(0, len(i), 1 << 14):
                    p, q = i[at:at + (1 << 14)], j[at:at + (1 << 14)]
                    shared = (buckets[p][:, :, None] == buckets[q][:, None, :]).any(2)
                    # A pair counts in the smallest of the buckets that both are in.
                    once = np.where(shared, buckets[p], np.iinfo(np.int64).max).min(1) == here[p]
                    np.add.at(links, p[once], copies[q[once]])
                    np.add.at(links, q[once], copies[p[once]])
                    ends.append((p[once], q[once]))
            if ends:
                root = local_labels(len(size), *(np.concatenate(x) for x in zip(*ends)))
                some = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(links[some]), pa.array(node[root[some]])],
                                                 ["node", "links", "near"])

    found = materialize(tiles.select("bucket", "part_a", "part_b", "side", "node", "copies", "v", "buckets")
                        .mapInArrow(linked, "node long, links long, near long"))
    joined = (smallest_ids(classes.select("k1", "k2", "node", "id", "copies"), found.select("node", "near"))
              .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      "component_id"))
    own = F.when(F.col("usable"), F.col("k1"))
    return (rows.select("id", own.alias("k1"), F.when(F.col("usable"), F.col("k2")).alias("k2")).join(joined, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", F.col("id").cast("long")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
