"""Sorting suffixes whose comparisons take logarithmic time.

Hashes of all prefixes of the data give the hash of any stretch of it, so the
common extension of two suffixes is found by binary search over its length.
Sorted runs are merged by such comparisons, all runs of a level at once.
"""

from __future__ import annotations

import numpy as np

from eventflow.llm.text_arrays import prefix_hashes, span_hashes


class Suffixes:
    """Suffixes of ``data`` that start at ``starts``, of which the first ``depth`` bytes count."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        self.data, self.starts, self.depth = data, starts, depth
        self.prefixes = prefix_hashes(data)

    def common_extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes ``i`` and ``j`` share, pair by pair, up to ``depth``."""
        a, b = self.starts[i], self.starts[j]
        same = np.zeros(len(a), np.int64)
        step = 1 << (self.depth.bit_length() - 1)
        while step:
            longer = same + step
            fits = np.flatnonzero(longer <= self.depth)
            x, y = a[fits], b[fits]
            equal = (span_hashes(self.prefixes, x + same[fits], x + longer[fits])
                     == span_hashes(self.prefixes, y + same[fits], y + longer[fits]))
            same[fits[equal]] += step
            step >>= 1
        return same

    def _before(self, i: np.ndarray, j: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` comes before ``j``; equal ones do where ``ties`` says so."""
        same = self.common_extension(i, j)
        at = np.minimum(same, self.depth - 1)
        return np.where(same == self.depth, ties, self.data[self.starts[i] + at] < self.data[self.starts[j] + at])

    def order(self, firsts: np.ndarray) -> np.ndarray:
        """The suffixes in order within each group; equal ones keep their order.

        ``firsts`` has the first suffix of each group, ascending. A bottom-up
        mergesort: the place of a suffix after a merge is its place in its own
        run plus the number of suffixes of the other run that go before it.
        """
        count = len(self.starts)
        order = np.arange(count)
        sizes = np.diff(np.append(firsts, count))
        first, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
        width, most = 1, int(sizes.max(initial=0))
        while width < most:
            run = (np.arange(count) - first) // width
            low = first + np.minimum((run ^ 1) * width, size)
            high = first + np.minimum((run ^ 1) * width + width, size)
            moving = np.flatnonzero(low < high)
            own, begin = order[moving], low[moving]
            a, b = begin.copy(), high[moving]
            from_right = run[moving] % 2 == 1  # then equal ones of the other run go before
            while len(open_ := np.flatnonzero(a < b)):
                middle = (a[open_] + b[open_]) // 2
                other_first = self._before(order[middle], own[open_], from_right[open_])
                a[open_[other_first]] = middle[other_first] + 1
                b[open_[~other_first]] = middle[~other_first]
            run = run[moving]
            place = first[moving] + (run // 2) * 2 * width + (moving - first[moving] - run * width) + (a - begin)
            merged = order.copy()
            merged[place] = own
            order, width = merged, width * 2
        return order

    def repeats(self, firsts: np.ndarray) -> np.ndarray:
        """For each suffix, whether an earlier one of its group has the same first ``depth`` bytes."""
        order = self.order(firsts)
        repeated = np.zeros(len(order), bool)
        grouped = np.zeros(len(order), bool)
        grouped[firsts] = True
        inside = np.flatnonzero(~grouped)
        pair = inside[self.common_extension(order[inside - 1], order[inside]) == self.depth]
        bytes_ = np.arange(self.depth)
        for some in np.array_split(pair, len(pair) // 20_000 + 1):  # equal hashes alone do not prove equal bytes
            a, b = (self.data[self.starts[order[x], None] + bytes_] for x in (some - 1, some))
            if not (a == b).all():
                raise ArithmeticError("two different stretches of text have the same hash")
            repeated[order[some]] = True
        return repeated
