"""Block-Max WAND: find all items whose score meets a threshold, using upper bounds to prune.

Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

BLOCK_SIZE = 32


@dataclass(frozen=True)
class Postings:
    """A term's posting list: sorted item ids, impact scores, and per-block and overall maxima."""

    items: list[int]
    impacts: list[float]
    block_bests: list[float]
    best: float

    @classmethod
    def of(cls, items: list[int], impacts: list[float]) -> Postings:
        block_starts = range(0, len(items), BLOCK_SIZE)
        block_maxes = [
            max(impacts[start : start + BLOCK_SIZE]) for start in block_starts
        ]
        return cls(items, impacts, block_maxes, max(block_maxes))

    def block_with(self, item: int) -> tuple[float, float]:
        """Return the last item id and maximum impact of the block that would contain ``item``."""
        if item > self.items[-1]:
            return math.inf, 0.0
        block_idx = bisect_left(self.items, item) // BLOCK_SIZE
        end = min((block_idx + 1) * BLOCK_SIZE, len(self.items))
        return self.items[end - 1], self.block_bests[block_idx]


def search(
    posting_lists: Iterable[Postings], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield ``(item, score)`` for each item whose impacts sum to at least ``threshold``."""
    cursors = [(postings.items[0], 0, postings) for postings in posting_lists]
    while True:
        cursors.sort(key=lambda cursor: cursor[0])
        upper_bounds = accumulate(postings.best for _, _, postings in cursors)
        pivot = next(
            (
                cursor[0]
                for cursor, bound in zip(cursors, upper_bounds)
                if bound >= threshold
            ),
            None,
        )
        if pivot is None:
            return
        active_cursors = [cursor for cursor in cursors if cursor[0] <= pivot]
        cursors = cursors[len(active_cursors) :]
        block_ends, block_maxes = zip(
            *(postings.block_with(pivot) for _, _, postings in active_cursors)
        )
        if sum(block_maxes) < threshold:
            target = min(min(block_ends) + 1, cursors[0][0] if cursors else math.inf)
        elif active_cursors[0][0] < pivot:
            target = pivot
        else:
            score = sum(postings.impacts[pos] for _, pos, postings in active_cursors)
            if score >= threshold:
                yield pivot, score
            target = pivot + 1
        for _, pos, postings in active_cursors:
            if (pos := bisect_left(postings.items, target, pos)) < len(postings.items):
                cursors.append((postings.items[pos], pos, postings))
