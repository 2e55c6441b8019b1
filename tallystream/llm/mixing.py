"""Mix sources to target weights by thresholds on document hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import broadcast_if_small, materialize

#: Hash bits told apart by one pass; a pass looks into the boundary bucket of the last one.
_BITS = 12
_PASSES = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all sizes dealt out by weight.

    Sources in code-point order, null last, take the weights in turn.  No target
    exceeds ``most`` times its source's size; what is cut off goes to the others
    by weight, until none is above.  That ends at one common amount per weight,
    found from running sums over sources ordered by size per weight.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rows = rows.withColumn("turn", F.row_number().over(order))
    everything = Window.partitionBy()
    rows = (rows.withColumn("budget", F.sum("source_size").over(everything) * share)
            .withColumn("capped", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open")))
    # The first source whose cap is above its share sets the level for itself and all after it.
    first = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("turn", "level"))).over(everything)
    return rows.select("source", "source_size", F.least(F.col("cap"), F.coalesce(first["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def _hashed(documents: DataFrame, id_col: str, text_col: str, source_col: str, *more: Column) -> DataFrame:
    return documents.select(F.struct(F.col(source_col).alias("source")).alias("key"), F.xxhash64(F.lit("mix"), F.col(id_col), F.col(text_col)).alias("hash"), *more)


def _first_bits(bits: int) -> Column:
    return F.shiftrightunsigned(F.col("hash"), 64 - bits)


def _limits(rows: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Per source: how often all its documents enter, and the hash under which they enter once more.

    ``rows`` is a stored table of ``key, hash, size``.
    """
    targets = source_targets(rows.select("key.source", "size"), weights, share, most).select(
        "*", F.struct("source").alias("key"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("passes"))
    # Under ``prefix`` all documents enter once more; those of the boundary bucket ``prefix`` are looked into.
    now = materialize(targets.select("key", "passes", "source_size", "target", F.lit(0).cast("long").alias("prefix"),
                                     (F.col("target") - F.col("passes") * F.col("source_size")).alias("left")))
    for k in range(1, _PASSES + 1):
        inside = rows.join(now.select("key", "prefix"), "key") if k > 1 else rows.withColumn("prefix", F.lit(0).cast("long"))
        if k > 1:
            inside = inside.where(_first_bits(_BITS * (k - 1)) == F.col("prefix"))
        sums = inside.groupBy("key", _first_bits(_BITS * k).alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("key").orderBy("bucket")) - F.col("size")
        edge = (sums.withColumn("below", running).join(now.select("key", "left"), "key").where(F.col("below") <= F.col("left"))
                .groupBy("key").agg(F.max(F.struct("bucket", "below", "size")).alias("edge")))
        now = materialize(now.join(edge, "key", "left").select(
            "key", "passes", "source_size", "target",
            F.coalesce("edge.bucket", F.shiftleft("prefix", _BITS)).alias("prefix"),
            (F.col("left") - F.coalesce("edge.below", F.lit(0))).alias("left"),
            F.coalesce("edge.size", F.lit(0)).alias("inside")))
    # The last bucket holds one document, or equal ones: it enters if that comes nearer to the target.
    full = F.col("inside") - F.col("left") < F.col("left")
    return now.select("key", "passes", "source_size", "target", (F.col("prefix") + full.cast("int")).alias("limit"))


def _copies(most: int) -> Column:
    more = (_first_bits(_BITS * _PASSES) < F.col("limit")) & (F.col("passes") < most)
    return F.col("passes") + more.cast("int")


def _size(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")


def mix_sources(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document enters a mix whose sources have the given weights.

    Returns a row per input row: the id, ``size`` (words between white space; 0
    for a null text), ``source_size``, ``target``, ``copies`` (0 to ``most``) and
    ``taken`` (``copies * size``).  Each source gives whole passes over all its
    documents and then those documents whose hash lies under a threshold.  The
    threshold comes from sums of sizes by hash bucket: the bucket in which the
    budget runs out is divided anew, four times, so that no rows are sorted.
    Equal rows share a hash and enter together.  The choice depends on ids and
    texts alone, so a rerun repeats it.  Other columns are ignored.
    """
    rows = materialize(_hashed(documents, id_col, text_col, source_col, F.col(id_col).alias("id"), _size(text_col)))
    return (rows.join(_limits(rows.select("key", "hash", "size"), weights, share, most), "key").withColumn("copies", _copies(most))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as :func:`mix_sources` says, with all its columns.

    Each row is judged by its own hash, so ids may repeat or be missing.
    """
    sizes = materialize(_hashed(documents, id_col, text_col, source_col, _size(text_col)))
    limits = broadcast_if_small(_limits(sizes, weights, share, most).select("key", "passes", "limit"))
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    return (_hashed(documents, id_col, text_col, source_col, whole).join(limits, "key")
            .select("row", F.explode(F.array_repeat(F.lit(0), _copies(most)))).select("row.*"))
