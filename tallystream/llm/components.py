"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of each node ``a`` at the smallest of them and the node itself.

    With ``larger_only`` just the neighbours larger than the node move, else all
    do, together with the node.  A hub's links are split by the join where needed.
    """
    low = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = links.join(low, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` has two integer columns.  Self-links, repeated links and links with
    a null end count for nothing; an empty table gives an empty table.  Each pass
    is checkpointed, so that a lost executor repeats one pass at most.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or before == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = materialize(_stars(_stars(both, True), False))


def local_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches by the links ``i[k] - j[k]``."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        label = label[label]
        open_ = label[i] != label[j]
        if not open_.any() and (label[label] == label).all():
            break
        i, j = (i[open_], j[open_]) if open_.any() else (i, j)
    while (label[label] != label).any():
        label = label[label]
    return label


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``(node, id, ...)``: the least id in each node's component."""
    found = classes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    low = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(low, "component").drop("component")
