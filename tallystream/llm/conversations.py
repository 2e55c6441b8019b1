"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user's and an assistant's turn.  Edits are ``K`` (keep a turn, free), ``R`` (give it
to the user or the assistant, 3), ``D`` (delete it, 4) and ``I`` (insert an empty
turn of the user or the assistant, 3).  Blank and repeated turns have to go; a turn
cut off in mid-sentence may stay for 3 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import materialize

WHITESPACE = " \t\n\x0b\f\r"
#: Turns searched together; longer conversations are put together from such blocks.
BLOCK = 512

# How far a conversation is: nothing yet, after the system's, a user's, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND = (START, ASSISTANT)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_FOLLOWS = {(START, "s"), (START, "u"), (SYSTEM, "u"), (ASSISTANT, "u"), (USER, "a")}
DELETE, INSERT, KEEP, CUT_OFF = 4, 3, 0, 3


def least_costs(turns: str, goals: tuple[int, ...]) -> list[int]:
    """For each turn and state, a cost that no repair of the rest can stay under.

    Turns that have to go, or are cut off, cost 4 or 3 in any case.  Two neighbours that
    may not follow each other need one more edit of either, or between them; such
    pairs without a common turn add up.  A cut-off turn's deletion costs just 1 more.
    """
    last = len(turns)
    out = [0] * (4 * last + 4)
    due = 0
    # The turn that stands next, and the best sum over pairs from it on, and from behind it on.
    following, from_next, behind_next = "", 0, 0
    for at in range(last, -1, -1):
        if at < last:
            turn = turns[at]
            if turn == "x":
                due += DELETE
            else:
                due += CUT_OFF if turn.isupper() else 0
                state = _AFTER.get(turn.lower(), -1)
                sound = (state, following.lower()) in _FOLLOWS if following else state in goals
                pair = 0 if sound else 1 if (turn + following).lower() != turn + following else 3
                from_next, behind_next = max(from_next, pair + behind_next), from_next
                following = turn
        for state in range(4):
            if following:
                sound = (state, following.lower()) in _FOLLOWS
                out[4 * at + state] = due + max(from_next, (0 if sound else 1 if following.isupper() else 3) + behind_next)
            else:
                out[4 * at + state] = due + (0 if state in goals else INSERT)
    return out


def cheapest_edits(turns: str, start: int = START, goals: tuple[int, ...] = SOUND) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a few turns; of several, the first in ASCII order.

    ``turns`` has a letter per turn: its role's initial, ``o`` for other roles, in upper
    case if it is cut off; ``x`` if it has to go.  Iterative-deepening A*: depth-first
    search tries edits in ASCII order and turns back where the cost exceeds a bound,
    which rises until a path arrives.  States that failed with as much left to
    spend aren't searched again.
    """
    last = len(turns)
    least = least_costs(turns, goals)
    failed = [-1] * len(least)
    bound = least[start]
    while True:
        path, edits = [[0, start, 0, 0]], []
        while path:
            at, state, cost, tried = node = path[-1]
            left = bound - cost
            if tried == 0:
                if least[4 * at + state] > left or failed[4 * at + state] >= left:
                    tried = 4
                elif at == last and state in goals:
                    return cost, "".join(edits)
            if tried == 4:
                failed[4 * at + state] = max(failed[4 * at + state], left)
                path.pop()
                if edits:
                    edits.pop()
                continue
            node[3] += 1
            edit = "DIKR"[tried]
            other = ASSISTANT if state == USER else USER
            if edit == "I":
                path.append([at, other, cost + INSERT, 0])
            elif at == last or (edit != "D" and turns[at] == "x"):
                continue
            elif edit == "D":
                path.append([at + 1, state, cost + DELETE, 0])
            else:
                turn = turns[at].lower()
                extra = CUT_OFF if turn != turns[at] else 0
                if edit == "R":
                    path.append([at + 1, other, cost + INSERT + extra, 0])
                elif (state, turn) in _FOLLOWS:
                    path.append([at + 1, _AFTER[turn], cost + KEEP + extra, 0])
                else:
                    continue
            edits.append(edit)
        bound += 1


def edits_between(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """The cheapest edits of a block that lead from one state to another, or None if none do."""
    if end >= USER:
        return cheapest_edits(turns, start, (end,))
    # No edit leads back before the first pair: all turns go, but for a system turn that opens the conversation.
    if start == end:
        return DELETE * len(turns), "D" * len(turns)
    opening = turns.rfind("s") if "s" in turns else turns.rfind("S")
    if (start, end) != (START, SYSTEM) or opening < 0:
        return None
    return DELETE * (len(turns) - 1) + (CUT_OFF if turns[opening] == "S" else 0), "D" * opening + "K" + "D" * (len(turns) - opening - 1)


def _text(chain: tuple | None) -> Iterator[str]:
    while chain:
        yield from chain[0]
        chain = chain[1]


def _before(a: tuple | None, b: tuple | None) -> bool:
    """Whether the edits of one chain of blocks come first in ASCII order."""
    for x, y in zip(_text(a), _text(b)):
        if x != y:
            return x < y
    return False


def joined_blocks(blocks: Iterator[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """The cheapest way through all blocks, given each one's ``(start, end, cost, edits)``, last block first."""
    best: dict[int, tuple[int, tuple | None]] = {-1: (0, None)}
    for block in blocks:
        now: dict[int, tuple[int, tuple | None]] = {}
        for start, end, cost, edits in block:
            if end in best:
                total, chain = cost + best[end][0], (edits, best[end][1])
                if start not in now or total < now[start][0] or (total == now[start][0] and _before(chain, now[start][1])):
                    now[start] = (total, chain)
        best = now
    cost, chain = best[START]
    parts = []
    while chain:
        parts.append(chain[0])
        chain = chain[1]
    return cost, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held), schema.types)], schema=schema)


def _ordered(conversations: DataFrame) -> DataFrame:
    """The columns used, with digests of each text that settle the order of turns under one number."""
    digests = [F.xxhash64(F.lit(seed), "text").alias(f"digest{seed}") for seed in (1, 2)]
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text", *digests)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest1"), F.col("digest2")]


def turn_faults(conversations: DataFrame) -> DataFrame:
    """Each turn's place from 0, its role's initial, and its first fault: ``blank``, ``duplicate`` or ``truncated``."""
    own = Window.partitionBy("conv_id")
    in_order = own.orderBy(*_order())
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    ended = F.rtrim(F.col("text"), F.lit(WHITESPACE))
    rows = _ordered(conversations).withColumn("last", F.coalesce(F.substring(ended, -1, 1), F.lit(""))).drop("text")
    fault = (F.when(F.col("last") == "", "blank")
             .when(F.row_number().over(Window.partitionBy("conv_id", "role", "digest1", "digest2").orderBy(_order()[0])) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return rows.select("conv_id", "turn", initial.alias("initial"), fault.alias("fault"), (F.row_number().over(in_order) - 1).alias("place"),
                       F.count("*").over(own).alias("turns"), F.lag("turn").over(in_order).alias("turn_before"), F.lag(initial).over(in_order).alias("initial_before"))


def conversation_report(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per conversation: its faults and the cheapest edits that repair it.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns stand in the order of ``turn``, nulls first.  Under one number, turns are ordered
    by role and a digest of the text.  A null text is blank; a null role fits nowhere.
    Rows without ``conv_id`` form one conversation.  An empty table gives an empty one.

    Returns ``gaps`` (numbers missing between the first and last), how many turns are ``blank``,
    ``duplicate`` and ``truncated`` (each turn's first fault), ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit`` (the edits' initials).

    Only letters, one per turn, are gathered: ``block`` of them at most in a
    group, so that a very long conversation is searched in many tasks.
    """
    rows = turn_faults(conversations)
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    tally = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    pair = F.concat("initial_before", "initial")
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", letter.alias("letter")))), lambda x: x["letter"]), "")
    blocks = materialize(rows.groupBy("conv_id", F.floor(F.col("place") / block).alias("block"), F.ceil(F.col("turns") / block).alias("blocks")).agg(
        *tally, F.count_if(~pair.isin("su", "ua", "au")).alias("illegal"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("numbers"), letters.alias("letters")))

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ways() -> Iterator[tuple]:
            repair = lru_cache(1 << 14)(cheapest_edits)  # short conversations are often alike
            for conv, at, count, turns in _rows(batches):
                for start in range(4) if at else (START,):
                    for end in range(4) if at < count - 1 else (-1,):
                        found = repair(turns, start) if end < 0 else edits_between(turns, start, end)
                        if found:
                            yield conv, at, start, end, *found

        fields = {"conv_id": pa.int64(), "block": pa.int64(), "start": pa.int32(), "end": pa.int32(), "cost": pa.int64(), "edits": pa.string()}
        return _batches(ways(), pa.schema(fields))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = ((conv, *joined_blocks([way[2:] for way in block] for _, block in groupby(ways, itemgetter(1))))
                 for conv, ways in groupby(_rows(batches), itemgetter(0)))
        return _batches(plans, pa.schema({"plan_id": pa.int64(), "cost": pa.int64(), "audit": pa.string()}))

    ways = blocks.select("conv_id", "block", "blocks", "letters").mapInArrow(solved, "conv_id long, block long, start int, end int, cost long, edits string")
    plans = (ways.repartition("conv_id").sortWithinPartitions("conv_id", F.col("block").desc())
             .mapInArrow(chained, "plan_id long, cost long, audit string"))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
    faults = blocks.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    return faults.join(plans, faults["conv_id"].eqNullSafe(plans["plan_id"])).drop("plan_id")


def repaired_turns(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, role, text``, with ``place`` from 0.

    ``report`` is what :func:`conversation_report` gives for the same rows.  Turns are
    read in order and edited one by one; of a conversation, only its edits are held in memory.
    """
    marked = _ordered(conversations).unionByName(report.select("conv_id", "audit"), allowMissingColumns=True)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            edits, at, place, before = "", 0, 0, ""
            for conv, role, text, audit in _rows(batches):
                now = []
                if audit is not None:
                    edits, at, place, before = audit, 0, 0, ""
                else:
                    if edits[at] != "D":
                        now.append((role if edits[at] == "K" else None, text))
                    at += 1
                while edits[at: at + 1] == "I":
                    now.append((None, ""))
                    at += 1
                for role, text in now:
                    role = role or ("assistant" if before == "u" else "user")
                    yield conv, place, role, text
                    place, before = place + 1, role[0]

        return _batches(turns(), pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "role": pa.string(), "text": pa.string()}))

    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order()).select("conv_id", "role", "text", "audit")
            .mapInArrow(edited, "conv_id long, place long, role string, text string"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, from rows of :func:`repaired_turns`.

    The digest of a whole conversation needs its turns one after the other; they stream through, none is held.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, lines in groupby(_rows(batches), itemgetter(0)):
                digest = hashlib.sha256(next(lines)[1].encode())
                for _, line in lines:
                    digest.update(b"\n" + line.encode())
                yield conv, digest.hexdigest()

        return _batches(digests(), pa.schema({"digest_id": pa.int64(), "repaired_sha256": pa.string()}))

    line = F.concat("role", F.lit(":"), F.coalesce("text", F.lit(""))).alias("line")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", line)
            .mapInArrow(hashed, "digest_id long, repaired_sha256 string"))
