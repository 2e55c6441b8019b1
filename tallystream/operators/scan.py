"""Running aggregates over an ordered log without a single-task window.

A running maximum, minimum or sum in a total order (for example the stream
time of a consumer, or the size of a store after each record) is usually
written as a window over the whole scope.  With no or a coarse partitioning
that puts the whole scope into one task.  Here the order is cut into nested
blocks (for example minute > millisecond > log partition of the arrival time):

1. aggregate each finest block (a partial, map-side combined aggregation);
2. per level, roll the blocks up and take the running aggregate of the
   *earlier* blocks with a window partitioned by the parent block, so each
   window sees at most the number of children of one block;
3. carry the result down the levels with small joins;
4. finish inside each finest block with an ordinary running window and
   combine it with the carried value of all earlier blocks.

Every window partition is bounded by the fan-out of one level, not by the
data, and the only full shuffle of the input is the one that clusters it by
its finest block for step 4.  All steps are deterministic, so a recomputed
task after an executor loss gives the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    if how == "min":
        return F.least(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def running_aggregate(
    df: DataFrame,
    value: str,
    how: str,
    scope: Sequence[str],
    levels: Sequence[tuple[str, Column]],
    order: Sequence[str | Column],
    block_keys: Sequence[str],
    inclusive: str | None = None,
    exclusive: str | None = None,
) -> DataFrame:
    """Add the running ``how`` of ``value`` along ``order`` within each ``scope``.

    ``levels`` are (name, expression) pairs from coarse to fine; each must be
    non-decreasing along ``order`` so that every combination is a contiguous
    run.  ``block_keys`` are columns (after the levels are added) that
    determine every level within a scope; the input is clustered by
    ``scope + block_keys`` for the final window, so a caller that already
    partitioned the data that way pays no extra shuffle.  ``inclusive`` names
    the output that includes the current row, ``exclusive`` the one over
    earlier rows only (NULL, or 0 for sums, when there are none).
    """
    if how not in _AGG:
        raise ValueError(f"unsupported running aggregate: {how}")
    agg = _AGG[how]
    scope = list(scope)
    names = [n for n, _ in levels]
    staged = df
    for n, expr in levels:
        if n not in df.columns:
            staged = staged.withColumn(n, expr)

    finest = scope + names
    base = staged.groupBy(*finest).agg(agg(value).alias("_blk"))

    carried = None
    for i, name in enumerate(names):
        keys = scope + names[: i + 1]
        parent = scope + names[:i]
        table = base if i == len(names) - 1 else base.groupBy(*keys).agg(agg("_blk").alias("_blk"))
        w = Window.partitionBy(*parent).orderBy(name).rowsBetween(Window.unboundedPreceding, -1) \
            if parent else Window.orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        table = table.withColumn("_before", agg("_blk").over(w))
        if carried is None:
            table = table.withColumn("_carry", F.col("_before"))
        else:
            table = table.join(carried, on=parent, how="left") \
                .withColumn("_carry", _combine(how, F.col("_carry"), F.col("_before")))
        carried = table.select(*keys, "_carry")

    join_keys = scope + list(block_keys)
    carry_by_block = carried.select(*join_keys, "_carry") if set(join_keys) != set(finest) else carried
    out = staged.join(carry_by_block.select(*join_keys, "_carry"), on=join_keys, how="left")
    w_block = Window.partitionBy(*join_keys).orderBy(*order)
    if inclusive:
        run = agg(value).over(w_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(inclusive, _combine(how, F.col("_carry"), run))
    if exclusive:
        run_ex = agg(value).over(w_block.rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn(exclusive, _combine(how, F.col("_carry"), run_ex))
    drop = ["_carry"] + [n for n in names if n not in df.columns and n not in block_keys]
    return out.drop(*drop)


def arrival_levels(received_ms: str = "r_ms", partition: str = "partition") -> list[tuple[str, Column]]:
    """Blocks of the consumer arrival order (arrival ms, partition, offset): minute > ms > partition."""
    return [
        ("_arr_min", F.floor(F.col(received_ms) / 60000)),
        (received_ms, F.col(received_ms)),
        (partition, F.col(partition)),
    ]


def offset_levels(offset: str = "offset") -> list[tuple[str, Column]]:
    """Blocks of offset order within a partition: 2^20 offsets > 2^10 offsets."""
    return [
        ("_off_hi", F.shiftright(F.col(offset), 20)),
        ("_off_lo", F.shiftright(F.col(offset), 10)),
    ]


def running_in_arrival_order(df: DataFrame, value: str, how: str, scope: Sequence[str] = (),
                             inclusive: str | None = None, exclusive: str | None = None,
                             received_ms: str = "r_ms") -> DataFrame:
    """Running aggregate in arrival order (received ms, partition, offset) within ``scope``."""
    return running_aggregate(
        df, value, how, scope, arrival_levels(received_ms), [received_ms, "partition", "offset"],
        block_keys=[received_ms, "partition"], inclusive=inclusive, exclusive=exclusive)


def running_in_offset_order(df: DataFrame, value: str, how: str, scope: Sequence[str] = ("partition",),
                            inclusive: str | None = None, exclusive: str | None = None,
                            offset: str = "offset") -> DataFrame:
    """Running aggregate in offset order within ``scope`` (a log partition, or finer)."""
    return running_aggregate(
        df, value, how, scope, offset_levels(offset), [offset],
        block_keys=["_off_lo"], inclusive=inclusive, exclusive=exclusive).drop("_off_lo")
