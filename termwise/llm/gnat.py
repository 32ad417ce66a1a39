"""A multiway hyperplane tree over vectors, searched for rows whose inner product with a query lies in a window.

Every vector gets one more component that gives all of them the same length; a query gets a zero. Then
a row's distance from the query tells their inner product, and a window of products is a ring around the query.
A node has several split points; each of its rows goes to the nearest one. It stores, for every
split point and every subtree, the least and the greatest distance between them, and a query leaves out each
subtree whose range from any split point cannot meet its ring. Leaves are searched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WAYS = 16
LEAF_ROWS = 256
QUERIES_AT_ONCE = 2_048
# Room for rounding in distances, as a share of the common length.
SLACK = 1e-6


@dataclass
class Node:
    """Split points (row numbers), distance ranges [split point, subtree] and subtrees; or the rows of a leaf."""

    rows: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    children: list[Node] | None = None


@dataclass
class Windows:
    """Queries: vectors, own IDs, labels, and the least and greatest product wanted."""

    vectors: np.ndarray
    own: np.ndarray
    labels: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Gnat:
    """The tree over ``vectors`` (rows of integers) with their IDs and labels. Reruns build the same tree."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, largest_query: int = 1 << 20):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        # Products stay exact in the narrowest type that holds the largest possible one.
        reach = int(np.abs(vectors).max(initial=0)) * largest_query * max(1, vectors.shape[1])
        self.kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        self.vectors = vectors.astype(self.kind)
        squares = (vectors.astype(np.float64) ** 2).sum(1)
        self.square = float(squares.max(initial=0))
        self.rest = np.sqrt(self.square - squares)
        self.slack = SLACK * max(1.0, np.sqrt(self.square))
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(5))

    def _apart(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distances [point, row] between lengthened vectors."""
        product = self.vectors[points].astype(np.float64) @ self.vectors[rows].T.astype(np.float64)
        return np.sqrt(np.maximum(2 * self.square - 2 * (product + np.outer(self.rest[points], self.rest[rows])), 0))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> Node:
        if len(rows) <= LEAF_ROWS:
            return Node(rows)
        # Split points far from each other, out of a few rows drawn at random.
        drawn = rng.choice(rows, min(len(rows), 3 * WAYS), replace=False)
        between = self._apart(drawn, drawn)
        chosen, nearest = [0], between[0]
        while len(chosen) < WAYS and nearest.max() > self.slack:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, between[chosen[-1]])
        if len(chosen) == 1:
            return Node(rows)
        far = self._apart(drawn[chosen], rows)
        side = far.argmin(0)
        parts = [np.flatnonzero(side == i) for i in range(len(chosen))]  # each holds its own split point at least
        low = np.stack([far[:, part].min(1) for part in parts], 1)
        high = np.stack([far[:, part].max(1) for part in parts], 1)
        return Node(drawn[chosen], low, high, [self._grow(rows[part], rng) for part in parts])

    def search(self, asked: Windows, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query number, row number, product) of the ``k`` highest products in each query's window, ties to the smaller ID.

        Only rows with the query's label count, or only rows with another one; never a row of the query's own ID.
        """
        found = []
        for at in range(0, len(asked.own), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            some = Windows(asked.vectors[part], asked.own[part], asked.labels[part], asked.low[part], asked.high[part])
            query, row, score = _Search(self, some, k, same_label).result()
            found.append((query + at, row, score))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class _Search:
    def __init__(self, tree: Gnat, asked: Windows, k: int, same_label: bool):
        self.tree, self.asked, self.k, self.same_label = tree, asked, k, same_label
        self.vectors = asked.vectors.astype(tree.kind)
        # Squared distance of a row is this minus twice its product.
        self.reach = (asked.vectors.astype(np.float64) ** 2).sum(1) + tree.square
        self.slack = tree.slack + SLACK * float(np.sqrt(self.reach.max(initial=0)))
        self.inner = np.sqrt(np.maximum(self.reach - 2 * asked.high, 0))
        self.floor = asked.low.astype(np.float64)  # rises to the k-th best product found
        self.best = (np.zeros(0, np.int64),) * 2 + (np.zeros(0, tree.kind),)

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self.tree.ids):
            self._visit(self.tree.root, np.arange(len(self.asked.own)))
        return self.best[0], self.best[1], self.best[2].astype(np.int64)

    def _visit(self, node: Node, queries: np.ndarray) -> None:
        if node.children is None:
            for at in range(0, len(node.rows), 4 * LEAF_ROWS):  # equal vectors can make a leaf long
                self._scan(node.rows[at : at + 4 * LEAF_ROWS], queries)
            return
        product = (self.vectors[queries] @ self.tree.vectors[node.rows].T).astype(np.float64)
        away = np.sqrt(np.maximum(self.reach[queries, None] - 2 * product, 0))
        near_first = np.argsort(np.bincount(away.argmin(1), minlength=len(node.rows)))[::-1]
        for child in near_first:
            outer = np.sqrt(np.maximum(self.reach[queries] - 2 * self.floor[queries], 0))[:, None] + self.slack
            inner = self.inner[queries, None] - self.slack
            meets = (node.low[:, child] <= away + outer) & (node.high[:, child] >= np.maximum(away - outer, inner - away))
            left = queries[meets.all(1)]
            if len(left):
                self._visit(node.children[child], left)

    def _scan(self, rows: np.ndarray, queries: np.ndarray) -> None:
        score = self.vectors[queries] @ self.tree.vectors[rows].T
        wanted = (score >= self.floor[queries, None]) & (score <= self.asked.high[queries, None])
        at, which = np.nonzero(wanted)
        query, row = queries[at], rows[which]
        fits = (self.tree.labels[row] == self.asked.labels[query]) == self.same_label
        fits &= self.tree.ids[row] != self.asked.own[query]
        if not fits.any():
            return
        query, row, score = query[fits], row[fits], score[at[fits], which[fits]]
        query, row, score = (np.concatenate(pair) for pair in zip(self.best, (query, row, score)))
        order = np.lexsort((row, -score, query))  # rows are numbered by rising ID
        query, row, score = query[order], row[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        kept = rank < self.k
        self.best = query[kept], row[kept], score[kept]
        last = rank == self.k - 1
        self.floor[query[last]] = score[last]
