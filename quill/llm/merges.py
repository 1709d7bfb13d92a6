"""Byte-pair merging of one pre-token."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence


def merge(symbols: Sequence, rank: Callable) -> list:
    """Join neighbours in order of rank until no pair has one.

    ``rank(left, right)`` gives the pair's rank or None.  Symbols form a linked list and
    candidate pairs a heap, so a pre-token of n symbols takes O(n log n), which matters for
    texts without any white space.  Of equal ranks the leftmost pair goes first.
    """
    symbols = list(symbols)
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, symbols[i], symbols[i + 1]) for i in range(n - 1)
            if (r := rank(symbols[i], symbols[i + 1])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue  # one side has been merged since
        symbols[i], symbols[j] = left + right, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(symbols[i], symbols[k])) is not None:
                heapq.heappush(heap, (r, i, symbols[i], symbols[k]))
        if (h := before[i]) >= 0 and (r := rank(symbols[h], symbols[i])) is not None:
            heapq.heappush(heap, (r, h, symbols[h], symbols[i]))
    return [s for s in symbols if s is not None]
