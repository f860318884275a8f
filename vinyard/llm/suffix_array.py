"""Suffix array in linear time by grouping suffixes (Baier 2016).

A suffix's Lyndon prefix is the longest prefix that is smaller than all of its
own proper suffixes; it ends where the next smaller suffix begins. The first
phase groups suffixes by Lyndon prefix, from the greatest group down: each
suffix of a finished group extends the nearest suffix before it that lies in a
smaller group. The second phase reads the order off the groups: suffixes of
one group follow each other as the next smaller suffixes behind them do, and
those come earlier in the array. Nothing is renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of integers, in ascending order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    _, first = np.unique(symbols, return_inverse=True)
    group = first.tolist()
    members: list[list[int]] = [[] for _ in range(max(group) + 1)]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(members) - 1))  # the next smaller group
    above = list(range(1, len(members) + 1))  # the next greater group; past the last: none
    above[-1] = -1
    end = list(range(1, n + 1))  # where the Lyndon prefix found so far ends
    before = [-1] * n  # the nearest earlier suffix in a smaller group
    done = bytearray(n)
    finished: list[list[int]] = []
    g = len(members) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        members[g] = []
        if own:
            finished.append(own)
            for i in own:
                done[i] = 1
            # How often this group's prefix follows each suffix that it extends.
            times: dict[int, int] = {}
            for i in own:
                j = i - 1
                while j >= 0 and done[j]:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            length = end[own[0]] - own[0]
            # Extended suffixes leave their group for new ones right above it:
            # the more often they were extended, the greater.
            moved: dict[tuple[int, int], list[int]] = {}
            for j in sorted(times):
                k = times[j]
                end[j] += k * length
                moved.setdefault((group[j], -k), []).append(j)
            for old, k in sorted(moved):
                new = len(members)
                members.append(moved[old, k])
                for j in members[new]:
                    group[j] = new
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
        g = below[g]
    # Each suffix waits for the next smaller one behind it (n: the end).
    place = [0] * len(members)
    start = 0
    for own in reversed(finished):
        place[group[own[0]]] = start
        start += len(own)
    waiting: list[list[int] | None] = [None] * (n + 1)
    for i, e in enumerate(end):
        if waiting[e] is None:
            waiting[e] = [i]
        else:
            waiting[e].append(i)
    order = [-1] * n
    for i in waiting[n] or ():
        order[place[group[i]]] = i
        place[group[i]] += 1
    for at in range(n):
        for i in waiting[order[at]] or ():
            order[place[group[i]]] = i
            place[group[i]] += 1
    return np.array(order)
