"""Set similarity joins on a prefix tree of ordered sets."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("tokens", "children", "ends", "low", "high", "one")

    def __init__(self, tokens: np.ndarray, low: int, high: int, one: int | None):
        self.tokens = tokens  # on the way from the parent to here
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []  # sets that end here
        self.low, self.high = low, high  # sizes of the sets below
        self.one = one  # some set below, if all of them are in one component


class PrefixTree:
    """Sets of whole numbers, linked when ``100 * |x & y| >= percent * |x | y|``.

    Sets are sorted arrays in one order for all, so that sets with the same
    beginning share a path and their overlap with a new set is counted once.
    A subtree is left out when even a full match of what remains would be too
    little, or when all its sets are already in the new set's component: the
    links returned join up every component but need not be all links.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.parent = list(range(len(sets)))
        self.root = _Node(np.zeros(0, np.int64), 1 << 62, 0, None)
        self.member = np.zeros(1 + max((int(x[-1]) for x in sets if len(x)), default=0), bool)

    def component(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def links(self) -> list[tuple[int, int]]:
        found = []
        for i, tokens in enumerate(self.sets):
            if len(tokens):
                found += [(i, j) for j in self._search(i, tokens)]
                self._insert(i, tokens)
        return found

    def _enough(self, overlap: int, size: int, other: int) -> bool:
        return 100 * overlap >= self.percent * (size + other - overlap)

    def _search(self, i: int, tokens: np.ndarray) -> list[int]:
        found, size = [], len(tokens)
        self.member[tokens] = True
        todo = [(child, 0, 0) for child in self.root.children.values()]
        while todo:
            node, overlap, depth = todo.pop()
            if node.one is not None and self.component(node.one) == self.component(i):
                continue
            overlap += int(np.count_nonzero(self.member[node.tokens]))
            depth += len(node.tokens)
            left = size - int(np.searchsorted(tokens, node.tokens[-1], "right"))
            best = min(max(depth + left, node.low), node.high)  # the size that a full match of the rest favours
            if not self._enough(overlap + min(left, best - depth), size, best):
                continue
            for j in node.ends:
                if self.component(j) != self.component(i) and self._enough(overlap, size, depth):
                    self.parent[self.component(j)] = self.component(i)
                    found.append(j)
            todo += [(child, overlap, depth) for child in node.children.values()]
        self.member[tokens] = False
        return found

    def _insert(self, i: int, tokens: np.ndarray) -> None:
        node, at, size = self.root, 0, len(tokens)
        while at < size:
            child = node.children.get(int(tokens[at]))
            if child is None:
                child = node.children[int(tokens[at])] = _Node(tokens[at:], size, size, i)
            else:
                short = min(len(child.tokens), size - at)
                differ = np.flatnonzero(child.tokens[:short] != tokens[at:at + short])
                same = int(differ[0]) if len(differ) else short
                if same < len(child.tokens):
                    upper = _Node(child.tokens[:same], child.low, child.high, child.one)
                    child.tokens = child.tokens[same:]
                    upper.children[int(child.tokens[0])] = child
                    child = node.children[int(tokens[at])] = upper
                child.low, child.high = min(child.low, size), max(child.high, size)
                if child.one is not None and self.component(child.one) != self.component(i):
                    child.one = None
            at += len(child.tokens)
            node = child
        node.ends.append(i)
