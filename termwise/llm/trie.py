"""Exact Jaccard joins of small collections of sets, over a prefix tree.

The elements are put in one global order, the most shared first, and the ordered sets are stored in
a radix tree, so that sets with a common beginning share nodes. A probe walks the tree with its
overlap so far, which holds for all sets below a node. A subtree is left out when even the best set
below it, by what is left of the probe and of that set, can't reach the threshold, or when all its
sets are already known to be connected to the probe.
"""

from __future__ import annotations

import numpy as np


class Node:
    __slots__ = ("elements", "children", "low", "high", "small", "large", "depth")

    def __init__(self, elements, low, high, small, large, depth):
        self.elements, self.children = elements, []
        self.low, self.high, self.small, self.large, self.depth = low, high, small, large, depth


def build(sets: list[np.ndarray], sizes: np.ndarray, low: int, high: int, depth: int) -> Node:
    """The tree of ``sets[low:high]``, which are sorted and agree in their first ``depth`` elements."""
    top = Node(np.zeros(0, np.int64), low, high, sizes[low:high].min(), sizes[low:high].max(), depth)
    todo = [top]
    while todo:
        node = todo.pop()
        at, depth = node.low, node.depth
        while at < node.high and len(sets[at]) == depth:  # sets that end at this node
            at += 1
        while at < node.high:
            first, end = sets[at][depth], at + 1
            while end < node.high and sets[end][depth] == first:
                end += 1
            # Sorted sets share what the first and the last of them share.
            a, b = sets[at], sets[end - 1]
            n = min(len(a), len(b))
            differ = np.flatnonzero(a[depth:n] != b[depth:n])
            stop = depth + int(differ[0]) if len(differ) else n
            child = Node(a[depth:stop], at, end, sizes[at:end].min(), sizes[at:end].max(), stop)
            node.children.append(child)
            if end - at > 1:
                todo.append(child)
            at = end
    return top


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component numbers of sets, two being linked when 100 * intersection >= ``percent`` * union.

    Each set holds distinct values; equal sets are linked, empty ones with nothing.
    """
    count = len(sets)
    if count < 2:
        return np.arange(count)
    sizes = np.array([len(s) for s in sets])
    _, number, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(shared), dtype=np.int64)
    place[np.argsort(-shared, kind="stable")] = np.arange(len(shared))
    ordered = [np.sort(part) for part in np.split(place[number], np.cumsum(sizes)[:-1])]
    order = sorted(range(count), key=lambda i: ordered[i].astype(">i8").tobytes())
    ordered, sizes = [ordered[i] for i in order], sizes[order]
    top = build(ordered, sizes, 0, count, 0)
    label = np.arange(count)
    holds = np.zeros(len(shared), dtype=bool)
    for x in range(count - 1):
        own, size = ordered[x], int(sizes[x])
        if not size:
            continue
        holds[own] = True
        stack = [(top, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.high <= x + 1 or (label[max(node.low, x + 1) : node.high] == label[x]).all():
                continue
            if len(node.elements):
                overlap += int(np.count_nonzero(holds[node.elements]))
                left = size - int(np.searchsorted(own, node.elements[-1], side="right"))
                best = min(max(left + node.depth, node.small), node.large)
                if (100 + percent) * (overlap + min(left, best - node.depth)) < percent * (size + best):
                    continue
            for y in range(max(node.low, x + 1), node.high):  # sets that end at this node
                if sizes[y] != node.depth:
                    break
                if label[y] != label[x] and (100 + percent) * overlap >= percent * (size + node.depth) and overlap:
                    label[label == label[y]] = label[x]
            stack.extend((child, overlap) for child in node.children)
        holds[own] = False
    out = np.empty(count, dtype=np.int64)
    out[order] = label
    return out
