"""Suffix arrays in linear time by grouping suffixes, without renaming or recursion."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order.

    Suffixes are grouped by the longest Lyndon word they begin with.  Groups are
    worked off from the highest to the lowest: each member points to the nearest
    place before it whose group is lower, and those places rise within their own
    group, the further the more members point to them.  A last pass then reads
    the order of each group off the suffixes that are already in place.
    """
    size = len(text)
    if not size:
        return []
    by_letter = defaultdict(list)
    for at, letter in enumerate(text):
        by_letter[letter].append(at)
    group, members, begins = [0] * size, {}, {}  # a group is named by its first rank
    rank = 0
    for letter in sorted(by_letter):
        own = by_letter[letter]
        members[rank] = own
        for at in own:
            group[at] = rank
        begins[rank + len(own)] = rank
        rank += len(own)
    before = [-1] * size
    while rank:
        start = begins[rank]
        own = sorted(members[start]) if len(members[start]) > 1 else members[start]
        pointed = []
        for at in own:
            low = at - 1
            while low >= 0 and group[low] >= start:
                low = before[low]
            before[at] = low
            if low >= 0:
                pointed.append(low)
        rank = start
        if len(own) == 1:
            rounds = [pointed] if pointed else []
        else:
            times = defaultdict(list)
            for low, n in Counter(pointed).items():
                times[n].append(low)
            rounds = [times[n] for n in sorted(times, reverse=True)]
        for rising in rounds:
            parts = defaultdict(list)
            for at in rising:
                parts[group[at]].append(at)
            for first, moved in parts.items():
                rest = members[first]
                if len(moved) == len(rest):
                    continue
                gone = set(moved)
                members[first] = rest = [at for at in rest if at not in gone]
                new = first + len(rest)
                members[new] = moved
                for at in moved:
                    group[at] = new
                begins[new + len(moved)], begins[new] = new, first
    order, placed, next_free = [-1] * size, [False] * size, {}

    def place(at: int) -> None:
        while at >= 0 and not placed[at]:
            spot = next_free.get(group[at], group[at])
            order[spot], next_free[group[at]], placed[at] = at, spot + 1, True
            at = before[at]

    place(size - 1)
    for k in range(size):
        place(order[k] - 1)
    return order

