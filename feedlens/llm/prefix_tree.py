"""A prefix tree over sets whose members are sorted in one global order, for similarity search."""

from __future__ import annotations

import numpy as np


class _Node:
    """A stretch of members that all sets below share. ``sets`` end here; ``longest`` is the largest set below."""

    __slots__ = ("members", "children", "sets", "longest")

    def __init__(self, members: np.ndarray, longest: int):
        self.members, self.longest = members, longest
        self.children: dict[int, _Node] = {}
        self.sets: list[int] = []


class PrefixTree:
    """Finds the sets that share at least ``percent`` of a union. Members are ranks below ``n_ranks``."""

    def __init__(self, n_ranks: int, percent: int):
        self.root = _Node(np.zeros(0, np.int64), 0)
        self.percent = percent
        self.wanted = np.zeros(n_ranks, bool)

    def add(self, number: int, members: np.ndarray) -> None:
        node, at = self.root, 0
        while at < len(members):
            node.longest = max(node.longest, len(members))
            child = node.children.get(int(members[at]))
            if child is None:
                child = node.children[int(members[at])] = _Node(members[at:], len(members))
                node, at = child, len(members)
                break
            n = min(len(child.members), len(members) - at)
            differ = np.flatnonzero(child.members[:n] != members[at : at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.members):
                upper = _Node(child.members[:same], child.longest)
                child.members = child.members[same:]
                upper.children[int(child.members[0])] = child
                node.children[int(members[at])] = child = upper
            node, at = child, at + same
        node.longest = max(node.longest, len(members))
        node.sets.append(number)

    def search(self, members: np.ndarray, groups: "Groups", number: int) -> None:
        """Join the group of ``number`` with that of every set similar to ``members``.

        The overlap so far is shared by all sets below a node. The way down ends
        where the members already found on one side only exceed what any set below may
        still have, and at single sets of the group itself.
        """
        self.wanted[members] = True
        size, most = len(members), 100 - self.percent
        stack = [(child, 0, 0) for child in self.root.children.values()]
        while stack:
            node, depth, shared = stack.pop()
            if not node.children and all(groups.of(s) == groups.of(number) for s in node.sets):
                continue
            depth += len(node.members)
            shared += int(np.count_nonzero(self.wanted[node.members]))
            passed = int(np.searchsorted(members, node.members[-1], side="right"))
            # With d members on one side only, the union is (size + other + d) / 2.
            if (100 + self.percent) * (depth + passed - 2 * shared) > most * (size + node.longest):
                continue
            if node.sets and 100 * shared >= self.percent * (size + depth - shared):
                groups.join(number, node.sets[0])
            stack += [(child, depth, shared) for child in node.children.values()]
        self.wanted[members] = False


class Groups:
    """Disjoint groups of the numbers below ``n``, each known by its smallest."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = sorted((self.of(i), self.of(j)))
        self.parent[j] = i
