"""Ordered folds whose next step depends on the previous one.

Some store semantics are state machines: a purge point depends on where the
previous purge happened.  These run as a stream through sorted partitions:
the input is hash-partitioned by the fold's scope, sorted within each Spark
partition by (scope, order), and handed to ``mapInPandas`` in Arrow batches.
The Python side keeps only the state of the current scope (a handful of keys
or counters) and never holds a whole group, so memory stays flat however large
a scope grows.  Scopes fold in parallel across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Workers receive these functions and classes by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sorted_fold(df: DataFrame, scope: Sequence[str], order: Sequence[str],
                fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Run ``fn`` over the rows of each scope in order, streaming batch by batch.

    ``fn`` receives the batches of one Spark partition, already sorted by
    ``scope + order``; it must reset its state whenever the scope changes.
    """
    clustered = df.repartition(*scope).sortWithinPartitions(*scope, *order)
    return clustered.mapInPandas(fn, schema)


def cycling_counter_fold(purge_every: int = 10, skip_every: int = 3):
    """Fold for the cycling counter, one store per scope value.

    Input columns: ``scope`` (the store id), ``key``, ``deletes`` (a null value
    removes the key), plus anything passed through.  Each record is stored,
    then with ``n`` the number of keys: ``n % purge_every == 0`` empties the
    store and emits a purge; ``n % skip_every == 0`` emits nothing; otherwise
    the record is emitted as a tag with ``n``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        store: set = set()
        for pdf in batches:
            actions, counts, keep = [], [], []
            for i, (scope, key, deletes) in enumerate(zip(pdf["scope"], pdf["key"], pdf["deletes"])):
                if pd.isna(scope):
                    scope = None  # rows without a scope share one store; NaN never equals itself
                if scope != current:
                    current, store = scope, set()
                if deletes:
                    store.discard(key)
                else:
                    store.add(key)
                n = len(store)
                if n % purge_every == 0:
                    store = set()
                    actions.append("purge")
                elif n % skip_every == 0:
                    continue
                else:
                    actions.append("tag")
                counts.append(n)
                keep.append(i)
            out = pdf.iloc[keep].reset_index(drop=True)
            out["action"] = actions
            out["n"] = pd.Series(counts, dtype="int64")
            yield out.drop(columns=["deletes"])

    return run


def resetting_deadline_fold(limit_ms: int):
    """Fold for suppression with a time limit shorter than the window.

    Input columns: ``g1``, ``g2`` (the window), ``t_ms`` (send time),
    ``before_ms`` (stream time just before the record, NULL at the start) and
    ``final_ms`` (stream time at the end), sorted by arrival within a window.
    The first record opens a deadline ``t + limit``; before each later record,
    if stream time has reached the deadline, the count so far is emitted and a
    new deadline opens from that record.  After the last record the count is
    emitted iff the final stream time reached the open deadline.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None  # [g1, g2, deadline, count, seq, final]
        rows: list[tuple] = []

        def close(s):
            if s is not None and s[5] >= s[2]:
                rows.append((s[0], s[1], s[4] + 1, s[3]))

        for pdf in batches:
            for g1, g2, t, before, final in zip(pdf["g1"], pdf["g2"], pdf["t_ms"], pdf["before_ms"], pdf["final_ms"]):
                if state is None or state[0] != g1 or state[1] != g2:
                    close(state)
                    state = [g1, g2, t + limit_ms, 1, 0, final]
                    continue
                if not pd.isna(before) and before >= state[2]:
                    state[4] += 1
                    rows.append((g1, g2, state[4], state[3]))
                    state[2] = t + limit_ms
                state[3] += 1
            if rows:
                yield pd.DataFrame(rows, columns=["g1", "g2", "emit_seq", "n"])
                rows.clear()
        close(state)
        if rows:
            yield pd.DataFrame(rows, columns=["g1", "g2", "emit_seq", "n"])

    return run
