"""Similarity join of a bounded group of sets by a prefix tree."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets of ascending token ranks, merged where they begin alike.

    Every node is a run of tokens that all sets below it share. Nodes lie level by level, so the
    children of a node are neighbours; the sets below a node are neighbours, too.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i4").tobytes())
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(x) for x in self.sets])
        shared = np.array([0, *(_shared(a, b) for a, b in zip(self.sets, self.sets[1:], strict=False))])
        spans, runs, at = [(0, len(sets), 0, 0)], [], 0
        ends, children = [], []
        while at < len(spans):
            low, high, begin, end = spans[at]
            cuts = [low, *(np.flatnonzero(shared[low + 1:high] == end) + low + 1), high]
            first = len(spans)
            for a, b in zip(cuts, cuts[1:], strict=False):
                until = int(shared[a + 1:b].min()) if b > a + 1 else len(self.sets[a])
                if until > end:
                    spans.append((a, b, end, until))
            children.append((first, len(spans)))
            runs.append(self.sets[low][begin:end])
            ends.append(np.count_nonzero(self.sizes[low:high] == end) if end else 0)
            at += 1
        self.low, self.high, _, self.depth = np.array(spans).T
        self.closed, self.children = np.array(ends), np.array(children)
        self.tokens = np.concatenate(runs) if runs else np.zeros(0, np.int64)
        self.run_size = np.array([len(x) for x in runs])
        self.run_start = np.cumsum(self.run_size) - self.run_size
        self.last = np.array([x[-1] if len(x) else -1 for x in runs])
        self.least = np.array([self.sizes[a:b].min() for a, b, _, _ in spans])
        self.most = np.array([self.sizes[a:b].max() for a, b, _, _ in spans])
        self.marked = np.zeros(int(self.tokens.max(initial=0)) + 1, bool)

    def similar(self, x: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Which of the ``wanted`` sets have a Jaccard similarity of ``percent`` or more to set ``x``.

        The overlap with a run is counted once for all sets below it. A branch is left as soon
        as the tokens that remain in it, or in ``x``, can't make up the overlap still missing.
        """
        own, found = self.sets[x], []
        self.marked[own] = True
        open_sets = np.concatenate([[0], np.cumsum(wanted)])
        nodes = np.arange(*self.children[0])
        overlap = np.zeros(len(nodes), np.int64)
        while len(nodes):
            kept = open_sets[self.high[nodes]] > open_sets[self.low[nodes]]
            nodes, overlap = nodes[kept], overlap[kept]
            overlap = overlap + self._counts(nodes)
            left = np.minimum(self.most[nodes] - self.depth[nodes],
                              len(own) - np.searchsorted(own, self.last[nodes], side="right"))
            kept = (100 + percent) * (overlap + left) >= percent * (len(own) + self.least[nodes])
            nodes, overlap = nodes[kept], overlap[kept]
            same = (self.closed[nodes] > 0) & (
                (100 + percent) * overlap >= percent * (len(own) + self.depth[nodes]))
            for node in nodes[same]:
                ended = np.arange(self.low[node], self.high[node])
                found.append(ended[self.sizes[ended] == self.depth[node]])
            first, end = self.children[nodes].T
            overlap = np.repeat(overlap, end - first)
            nodes = _ranges(first, end - first)
        self.marked[own] = False
        found = np.concatenate(found) if found else np.zeros(0, np.int64)
        return found[wanted[found]]

    def _counts(self, nodes: np.ndarray) -> np.ndarray:
        sizes = self.run_size[nodes]
        hits = np.concatenate([[0], np.cumsum(self.marked[self.tokens[_ranges(self.run_start[nodes], sizes)]])])
        ends = np.cumsum(sizes)
        return hits[ends] - hits[ends - sizes]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[0], start[0] + 1, ... of all ranges in a row."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def linked_groups(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Positions of sets that are linked directly or through others; single sets are left out.

    A set that is already linked is never compared again with its own group, so a group of
    thousands of near copies costs about one walk of the tree for each.
    """
    if len(sets) < 2:
        return []
    tree, groups = PrefixTree(sets), []
    fresh = np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not fresh[root]:
            continue
        fresh[root], group = False, [root]
        for x in group:
            if not fresh.any():
                break
            near = np.unique(tree.similar(x, fresh, percent))
            fresh[near] = False
            group.extend(near.tolist())
        if len(group) > 1:
            groups.append(np.array([tree.order[i] for i in group]))
    return groups
