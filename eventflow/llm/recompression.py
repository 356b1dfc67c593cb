"""Common extensions of places in a sequence, from a run-length grammar built by recompression.

Levels of the grammar alternate: on one, each block of equal symbols becomes a
single symbol; on the next, symbols are dealt into left and right ones and every
left symbol that a right one follows is joined with it. What becomes of a symbol
depends on its neighbours alone, so equal stretches turn into equal symbols
except next to their ends. Two places are compared by climbing through the levels
while they agree and coming down again where they differ, in a number of steps
that grows with the number of levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """Symbols of one level in order, and how they stand in the level above."""

    symbols: np.ndarray
    sizes: np.ndarray  # items of the sequence below each symbol
    parents: np.ndarray
    equal: np.ndarray  # equal symbols of the same parent from here on
    first: np.ndarray  # whether the parent begins here
    children: np.ndarray  # for each symbol above, where its first child stands


def _renumbered(*parts: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where all parts are."""
    code = parts[0]
    for part in parts[1:]:
        code = np.unique(code * (part.max() + 1) + part, return_inverse=True)[1]
    return code


class Grammar:
    """A grammar of several sequences of numbers from 1 on, each followed by a 0."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self.length = len(symbols)
        sizes, least = np.ones(len(symbols), np.int64), 2 * int((symbols == 0).sum())
        draw, blocks = np.random.default_rng(len(symbols)), True
        while len(symbols) > least:
            if blocks:
                begins = np.append(True, (symbols[1:] != symbols[:-1]) | (symbols[1:] == 0))
            else:
                goes_left = draw.random(int(symbols.max()) + 1) < 0.5
                joined = (symbols[:-1] > 0) & (symbols[1:] > 0) & goes_left[symbols[:-1]] & ~goes_left[symbols[1:]]
                begins = np.append(True, ~joined)
            children = np.flatnonzero(begins)
            counts = np.diff(np.append(children, len(symbols)))
            if len(children) < len(symbols):
                parents = np.cumsum(begins) - 1
                places = np.arange(len(symbols))
                equal = np.repeat(children + counts, counts) - places if blocks else np.ones_like(places)
                self.levels.append(Level(symbols, sizes, parents, equal, begins, children))
                last = symbols[children + counts - 1]
                above = _renumbered(symbols[children], counts, last) + 1
                above[symbols[children] == 0] = 0
                symbols, sizes = above, np.add.reduceat(sizes, children)
            blocks = not blocks
        ends = np.arange(len(symbols))
        self.levels.append(Level(symbols, sizes, ends, np.ones_like(ends), np.ones(len(ends), bool), ends))

    def extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a[i]`` and ``b[i]`` on are equal. Both lie in one sequence, ``a[i] < b[i]``."""
        a, b, out = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        at = np.zeros(len(a), np.int64)  # the level that each pair has climbed to
        for height, level in enumerate(self.levels):
            top = height == len(self.levels) - 1
            going = np.flatnonzero(at == height)
            while len(going):
                i, j = a[going], b[going]
                same = level.symbols[i] == level.symbols[j]
                going, i, j = going[same], i[same], j[same]
                up = level.first[i] & level.first[j] & (not top)
                a[going[up]], b[going[up]], at[going[up]] = level.parents[i[up]], level.parents[j[up]], height + 1
                going, i, j = going[~up], i[~up], j[~up]
                step = np.minimum(level.equal[i], level.equal[j])
                out[going] += step * level.sizes[i]
                a[going], b[going] = i + step, j + step
        for height in range(len(self.levels) - 1, 0, -1):
            below = self.levels[height - 1]
            down = np.flatnonzero(at == height)
            i, j = below.children[a[down]], below.children[b[down]]
            same = below.symbols[i] == below.symbols[j]
            step = np.where(same, np.minimum(below.equal[i], below.equal[j]), 0)
            out[down] += step * below.sizes[i]
            a[down], b[down], at[down] = i + step, j + step, height - 1
        return out
