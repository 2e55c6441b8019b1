"""Key-value store semantics as table operators.

A store per log partition receives puts (a non-null value) and deletes (a null
value) in offset order.  Its final content, its size after every record, and
merges with leftovers of earlier runs are all expressible with aggregations
and running sums; only the cycling counter, whose purge points depend on each
other, is a sequential fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import payload as P
from tallystream.operators.fold import cycling_counter_fold, sorted_fold
from tallystream.session import materialize
from tallystream.operators.scan import running_aggregate, offset_levels, running_in_offset_order


def latest_by_key(df: DataFrame, scope: Sequence[str] = ("partition",), order: Sequence[str] = ("offset",),
                  key: str = "key", value: str = "value", extra: Sequence[str] = ()) -> DataFrame:
    """Last write wins per scope and key; a null value deletes the key.

    ``max_by`` is a partial aggregate, so a hot key is combined on the map side
    before the shuffle.  ``extra`` columns of the winning row are kept too.
    """
    order_struct = F.struct(*order)
    win = F.max_by(F.struct(F.col(value).alias("_v"), *[F.col(c) for c in extra]), order_struct)
    res = (
        df.where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(win.alias("_w"))
        .where(F.col("_w._v").isNotNull())
    )
    return res.select(*scope, key, F.col("_w._v").alias(value), *[F.col(f"_w.{c}").alias(c) for c in extra])


def running_store_size(records: DataFrame) -> DataFrame:
    """After each non-null-key record, the number of live keys in its partition's store.

    The change of size at a record is +1 when it makes its key live, -1 when
    it deletes a live key, else 0; whether the key was live before is the
    running "latest state" of that key, itself a running maximum of
    (offset, live) within (partition, key) cut into offset blocks, so a hot
    key never lands in one task.  The size is then a running sum of the
    changes per partition.
    """
    r = records.where(F.col("key").isNotNull()).select(
        "partition", "offset", "key", F.col("value").isNotNull().alias("live"))
    r = materialize(r.withColumn("_st", F.struct("offset", "live")))
    prev = running_aggregate(
        r, "_st", "max", ["partition", "key"], offset_levels(), ["offset"],
        block_keys=["_off_lo"], exclusive="_prev").drop("_off_lo")
    was_live = F.coalesce(F.col("_prev.live"), F.lit(False))
    delta = F.col("live").cast("int") - was_live.cast("int")
    d = prev.select("partition", "offset", delta.alias("_d"))
    sized = running_in_offset_order(d, "_d", "sum", ["partition"], inclusive="size")
    return sized.select("partition", "offset", F.col("size").cast("bigint").alias("size"))


def apply_to_base(base: DataFrame, records: DataFrame, scope: Sequence[str] = ("partition",)) -> DataFrame:
    """Upsert records into a base store: later records replace or delete base entries.

    Base entries sort before every record of their scope, so one last-write-
    wins aggregation gives the merged store.
    """
    b = base.select(*scope, "key", "value", F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("offset"))
    r = records.where(F.col("key").isNotNull()).select(*scope, "key", "value", F.lit(1).alias("_src"), "offset")
    return latest_by_key(b.unionByName(r), scope, ("_src", "offset"))


def drain_on_start(snapshot: DataFrame, records: DataFrame, scope: Sequence[str] = ("partition",)) -> DataFrame:
    """Mark each leftover entry drained iff its partition receives at least one record."""
    active = records.select(*scope).distinct().withColumn("_active", F.lit(True))
    return (
        snapshot.join(active, on=list(scope), how="left")
        .withColumn("drained", F.coalesce(F.col("_active"), F.lit(False)))
        .drop("_active")
    )


def cycling_counter(records: DataFrame, purge_every: int = 10, skip_every: int = 3,
                    scope: str = "partition", order: Sequence[str] = ("offset",),
                    sentinel: tuple[str, str] = ("doomedk", "doomedv")) -> DataFrame:
    """Store each record per scope, then purge, drop or tag it by the store size.

    Returns one row per emission: the scope, offset, ``action`` ('purge' or
    'tag'), ``n``, ``out_key``, ``out_value`` (the value with field ``counter``
    set to ``n``) and ``counter``; tagged records whose value is not a JSON
    object come out with ``quarantined`` true and no output value.
    """
    r = records.where(F.col("key").isNotNull()).select(
        F.col(scope).alias("scope"), *[F.col(c) for c in order if c != "offset"], "offset", "key", "value",
        F.col("value").isNull().alias("deletes"))
    schema = "scope int, offset bigint, key string, value string, action string, n bigint"
    extra = [c for c in order if c != "offset"]
    if extra:
        schema = "scope int, " + ", ".join(f"{c} {dict(r.dtypes)[c]}" for c in extra) + \
            ", offset bigint, key string, value string, action string, n bigint"
    folded = sorted_fold(r, ["scope"], list(order), cycling_counter_fold(purge_every, skip_every), schema)
    parsed = P.with_parsed(folded)
    is_obj = F.col("value").rlike(r"^[ \t\n\r]*\{") & F.col("_parsed").isNotNull()
    tag = F.col("action") == "tag"
    return parsed.select(
        F.col("scope").alias(scope), "offset", "action", "n",
        F.when(tag, F.col("key")).otherwise(F.lit(sentinel[0])).alias("out_key"),
        F.when(tag & is_obj, P.put_field("_parsed", "counter", F.col("n").cast("string")))
        .when(~tag, F.lit(sentinel[1])).alias("out_value"),
        F.when(tag, F.col("n").cast("string")).alias("counter"),
        (tag & ~is_obj).alias("quarantined"),
    )


def compact_merge(table: DataFrame | None, batch: DataFrame, key: str = "key",
                  order: Sequence[str] = ("received_at", "partition", "offset")) -> DataFrame:
    """Merge one batch into a compacted table: the latest record per key wins.

    The stored table keeps tombstones (a winning null value) with their order
    columns, so merging the same batch again, or batches out of order, gives
    the same table.  Readers drop tombstones with :func:`live_rows`.
    """
    cols = [key, "value", *order]
    b = batch.where(F.col(key).isNotNull()).select(*cols)
    merged = b if table is None else table.select(*cols).unionByName(b)
    win = F.max_by(F.struct(*[F.col(c) for c in ["value", *order]]), F.struct(*order))
    return merged.groupBy(key).agg(win.alias("_w")).select(key, *[F.col(f"_w.{c}").alias(c) for c in ["value", *order]])


def live_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col("value").isNotNull())
