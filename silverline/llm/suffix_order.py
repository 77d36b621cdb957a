"""Suffix arrays by grouping: no recursion and no renaming, in time linear in the text."""

from __future__ import annotations

_UNKNOWN = -2


def suffix_order(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order, a suffix before those that it begins.

    First, suffixes are grouped by their longest Lyndon prefix. Groups are taken from the greatest down. Each of their
    suffixes points to the nearest earlier one of a smaller group, whose prefix it extends, so that one moves up into a
    new group just above its old one. Then one pass over the order puts every suffix in its group's next free place.
    """
    n = len(text)
    group = list(text)
    members: list[list[int]] = [[] for _ in range(257)]
    for i, c in enumerate(text):
        members[c].append(i)
    # The groups in order, as a chain from the last entry, which stands above them all.
    below, above = list(range(-1, 256)), list(range(1, 258))
    smaller = [_UNKNOWN] * n  # the nearest earlier suffix of a smaller group
    done = bytearray(n)
    final: list[list[int]] = []
    while (g := below[256]) >= 0:
        below[256] = below[g]
        if below[g] >= 0:
            above[below[g]] = 256
        taken = [i for i in members[g] if group[i] == g]
        members[g] = []
        if not taken:
            continue
        final.append(taken)
        for i in taken:
            done[i] = 1
        extended = []
        for i in taken:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j] if smaller[j] != _UNKNOWN else j - 1
            smaller[i] = j
            if j >= 0:
                extended.append(j)
        while extended:  # more than once where equal prefixes follow one another: each moves the suffix up once more
            raised: dict[int, int] = {}
            again, seen = [], set()
            for j in extended:
                if j in seen:
                    again.append(j)
                    continue
                seen.add(j)
                old = group[j]
                new = raised.get(old)
                if new is None:
                    new = raised[old] = len(below)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                group[j] = new
                members[new].append(j)
            extended = again

    free, start = [0] * len(members), 0
    for taken in reversed(final):
        free[group[taken[0]]] = start
        start += len(taken)
    order, placed = [0] * n, bytearray(n)
    i, suffix = 0, n
    while True:
        j = suffix - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            order[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
        if i == n:
            return order
        suffix = order[i]
        i += 1
