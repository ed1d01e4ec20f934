"""Byte-pair merging over a heap and a linked list, shared by the tokenizing operators."""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_pairs(symbols: list, rank: Callable) -> int:
    """Merge adjacent symbols, always the pair of lowest rank (leftmost on a tie); returns the number of merges.

    ``rank(a, b)`` is None for pairs that never merge.  ``symbols`` is changed in
    place: a merged pair stands at its left place and leaves None at the right one.
    """
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(r, i) for i in range(end - 1) if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        r, i = heappop(heap)
        j = after[i]
        if j >= end or symbols[i] is None or rank(symbols[i], symbols[j]) != r:
            continue  # one of the two has merged since
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if (r := rank(symbols[i], symbols[k])) is not None:
                heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := rank(symbols[h], symbols[i])) is not None:
            heappush(heap, (r, h))
    return merges
