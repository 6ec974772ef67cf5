"""Suffix arrays of many short texts at once, by linear grouping.

Suffixes with the same Lyndon prefix form a group. Groups are handled from the
greatest to the smallest: every suffix of the group points to the nearest
suffix before it that lies in a smaller group, and the suffixes pointed at move
up into new groups right behind their old one, those with more pointers further
up. Once all groups are handled, their order is that of the Lyndon prefixes, and
one pass in ascending order puts the suffixes of every group in place by following
the same pointers. No text is renamed and nothing recurses.

All texts take each step together, so a step is a few array operations however
many texts there are.
"""

from __future__ import annotations

import numpy as np


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every span in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _first_groups(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes ordered by text and first symbol, their places, and the first place of each one's group."""
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = text_of * (int(symbols.max()) + 1) + symbols
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    place, group = np.empty_like(order), np.empty_like(order)
    place[order] = np.arange(len(order))
    group[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, place, group


def suffix_orders(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sorted suffixes of each text, text after text, as positions in ``symbols``.

    Every text must end with a symbol smaller than all its others.
    """
    if len(symbols) == 0:
        return np.zeros(0, np.int64)
    order, place, group = _first_groups(symbols.astype(np.int64), offsets)
    size_at = np.bincount(group, minlength=len(order))          # by the group's first place
    is_first = np.zeros(len(order), bool)
    is_first[offsets[:-1]] = True
    before = np.full(len(order), -1)                            # the pointers; -1: none
    leaving = np.zeros(len(order), bool)

    low, high = offsets[:-1].copy(), offsets[1:].copy()         # places not handled yet
    while len(low):
        first = group[order[high - 1]]
        own = order[places(first, high - first)]
        # The nearest suffix before that lies in a smaller group: those in greater ones have pointers.
        at = np.where(is_first[own], -1, own - 1)
        limit = group[own]
        moving = np.flatnonzero((at >= 0) & (group[at] > limit))
        while len(moving):
            at[moving] = before[at[moving]]
            moving = moving[(at[moving] >= 0) & (group[at[moving]] > limit[moving])]
        before[own] = at
        same = np.flatnonzero((at >= 0) & (group[at] == limit))
        while len(same):                                        # through suffixes of its own group, doubling
            before[own[same]] = before[before[own[same]]]
            now = before[own[same]]
            same = same[(now >= 0) & (group[now] == limit[same])]
        target, times = np.unique(before[own], return_counts=True)
        if target[0] < 0:
            target, times = target[1:], times[1:]
        if len(target):
            old = group[target]
            rank = np.lexsort((times, old))
            target, times, old = target[rank], times[rank], old[rank]
            new_old = np.ones(len(old), bool)
            new_old[1:] = old[1:] != old[:-1]
            begins = np.flatnonzero(new_old)
            moved = np.diff(np.append(begins, len(old)))
            heads = old[begins]
            tail = heads + size_at[heads] - moved               # they take the last places of their group
            slots = places(tail, moved)
            # Who stands there and stays in the group changes places with who leaves from further down.
            here = order[slots]
            leaving[target] = True
            stays = here[~leaving[here]]
            leaving[target] = False
            freed = place[target]
            freed = np.sort(freed[freed < np.repeat(tail, moved)])
            order[freed], place[stays] = stays, freed
            order[slots], place[target] = target, slots
            new_run = new_old.copy()
            new_run[1:] |= times[1:] != times[:-1]
            runs = np.flatnonzero(new_run)
            length = np.diff(np.append(runs, len(old)))
            size_at[heads] -= moved
            group[target] = np.repeat(slots[runs], length)
            size_at[slots[runs]] = length
        high = first
        going = high > low
        low, high = low[going], high[going]

    # Ascending pass: whoever precedes the suffix just reached is next in its group.
    sorted_, next_at, done = np.full(len(order), -1), np.arange(len(order)), np.zeros(len(order), bool)
    reached, ends = offsets[:-1].copy(), offsets[1:]
    last = offsets[1:] - 1
    sorted_[reached] = last
    done[last] = True
    next_at[group[last]] += 1
    at = np.where(is_first[last], -1, last - 1)
    while len(reached):
        put = (at >= 0) & ~done[at]
        who = at[put]
        where = next_at[group[who]]
        sorted_[where], done[who] = who, True
        next_at[group[who]] = where + 1
        at[put] = before[who]
        on = np.flatnonzero(~put)
        reached[on] += 1
        over = reached[on] >= ends[on]
        go = on[~over]
        suffix = sorted_[reached[go]]
        at[go] = np.where(is_first[suffix], -1, suffix - 1)
        if over.any():
            keep = np.ones(len(reached), bool)
            keep[on[over]] = False
            reached, ends, at = reached[keep], ends[keep], at[keep]
    return sorted_
