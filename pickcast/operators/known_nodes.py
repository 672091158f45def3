"""Trees of one boosted model, grown with what earlier trees have found out.

With a small learning rate, a round's tree mostly splits the rows like some tree before it. The rows of a node and their number
left of each split never change then, so they are kept, and only the residuals are added up again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from pickcast.operators.boosting import Bins

KEPT_BYTES = 300_000_000  # about what one model's nodes may take
GRID_DEPTH = 8  # deeper trees have too many nodes for a grid


class RowSets:
    """The rows of known nodes, as lists of their numbers with those that teach first."""

    def __init__(self, bins: Bins, train: np.ndarray):
        self.bins = bins
        self.every = np.concatenate([np.flatnonzero(train), np.flatnonzero(~train)])
        self.teaching = int(train.sum())
        self.forget()

    def forget(self) -> None:
        """Keep the root only."""
        self.rows, self.taught = [self.every], [self.teaching]

    def add_child(self, parent: int, cell: int, right: int) -> None:
        """Add the set of a node's child on one side of a cell's split."""
        bins, rows = self.bins, self.rows[parent]
        feature = bins.feature[cell]
        beyond = bins.codes[feature].take(rows) > cell - bins.first[feature]
        own = np.flatnonzero(beyond if right else ~beyond)
        self.rows.append(rows.take(own))
        self.taught.append(int(np.searchsorted(own, self.taught[parent])))

    def sums(self, numbers: list[int], target: np.ndarray | None) -> np.ndarray:
        """Sum of the target, or without one number of rows, left of each cell's split in some nodes."""
        bins, nodes, parts = self.bins, len(numbers), [self.rows[i][:self.taught[i]] for i in numbers]
        rows, at = np.concatenate(parts), np.repeat(np.arange(nodes), [len(p) for p in parts])
        values = None if target is None else target.take(rows)
        total = np.zeros((nodes, len(bins.feature)))
        for columns, cells, code, members in bins.groups:
            combinations = len(members)
            if len(columns) > 1 and nodes * combinations <= 4 * len(rows) + 100_000:
                sums = np.bincount(at * combinations + code.take(rows), values, nodes * combinations)
                total[:, cells] = sums.reshape(nodes, combinations) @ members
                continue
            for c in columns:
                size, first = bins.sizes[c], bins.first[c]
                sums = np.bincount(at * size + bins.codes[c].take(rows), values, nodes * size)
                total[:, first:first + size] = sums.reshape(nodes, size).cumsum(axis=1)
        return total

    def spread(self, numbers: list[int], values: np.ndarray) -> np.ndarray:
        """For every row the value of its leaf."""
        rows = [self.rows[i] for i in numbers]
        found = np.empty(len(self.every))
        found[np.concatenate(rows)] = np.repeat(values, [len(r) for r in rows])
        return found


class GridSide:
    """Sets of places along one side of a grid, each kept once. Many nodes share one."""

    def __init__(self, size: int):
        self.marks, self.numbers, self.of_node = [np.ones(size, bool)], {b"\1" * size: 0}, [0]

    def add(self, marks: np.ndarray) -> None:
        """Add a node with the marked places."""
        number = self.numbers.setdefault(marks.tobytes(), len(self.marks))
        if number == len(self.marks):
            self.marks.append(marks)
        self.of_node.append(number)

    def sums(self, nodes: list[int], values: np.ndarray, added: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The nodes' marks as numbers, and the sums of values over them. Sums in ``added`` are known and new ones are put there."""
        own = [self.of_node[i] for i in nodes]
        if new := [*dict.fromkeys(i for i in own if i not in added)]:
            added.update(zip(new, np.array([self.marks[i] for i in new]).astype(values.dtype) @ values, strict=True))
        return np.array([self.marks[i] for i in own]), np.array([added[i] for i in own])


class GridSets:
    """The rows of known nodes, as marks on both sides of a grid that they nearly fill."""

    def __init__(self, bins: Bins, train: np.ndarray):
        self.grid, self.n_cells = bins.grid, len(bins.feature)
        self.weight, self.taught = bins.grid.counts(train.astype(float)), np.flatnonzero(train)
        self.places, self.target = bins.grid.place.take(self.taught), None
        self.forget()

    def forget(self) -> None:
        """Keep the root only."""
        self.sides = [GridSide(size) for size in self.grid.shape]

    def add_child(self, parent: int, cell: int, right: int) -> None:
        """Add the set of a node's child on one side of a cell's split."""
        for side, parts in zip(self.sides, self.grid.parts, strict=True):
            side.add(side.marks[side.of_node[parent]] & parts[right][cell])

    def sums(self, numbers: list[int], target: np.ndarray | None) -> np.ndarray:
        """Sum of the target, or without one number of rows, left of each cell's split in some nodes."""
        if target is not None and target is not self.target:  # which serves all levels of a tree
            self.target, (rows, columns) = target, self.grid.shape
            self.values = np.bincount(self.places, target.take(self.taught), rows * columns).reshape(rows, columns)
            self.added: tuple[dict, dict] = {}, {}
        values, added = (self.weight, ({}, {})) if target is None else (self.values, self.added)
        (down, by_column), (across, by_row) = (side.sums(numbers, v, known) for side, v, known in zip(self.sides, (values, values.T), added, strict=True))
        total = np.empty((len(numbers), self.n_cells))
        for cells, members, sums in zip(self.grid.cells, self.grid.members[values.dtype.type], (by_row * down, by_column * across), strict=True):
            total[:, cells] = sums @ members
        return total

    def spread(self, numbers: list[int], values: np.ndarray) -> np.ndarray:
        """For every row the value of its leaf."""
        down, across = (np.array([side.marks[side.of_node[i]] for i in numbers]).astype(np.float32) for side in self.sides)
        leaf = (down * np.arange(len(numbers), dtype=np.float32)[:, None]).T @ across
        return values.take(leaf.astype(np.int64).ravel().take(self.grid.place))


class KnownNodes:
    """Grows trees over the same training rows again and again.

    A node is known by the splits that lead to it, in any order. All tasks that share a model know the same nodes, each with its own rows.
    """

    def __init__(self, bins: Bins, train: np.ndarray, gather: Callable[[object], list], depth: int):
        self.bins, self.gather, self.depth = bins, gather, depth
        self.sets = (GridSets if bins.grid is not None and depth <= GRID_DEPTH else RowSets)(bins, train)
        self.most = max(200, KEPT_BYTES // (16 * len(bins.feature) + 8 * sum(gather(len(train))) // 100))  # a node has about a hundredth of the rows
        self._forget()

    def _forget(self) -> None:
        self.sets.forget()
        self.numbers: dict[frozenset, int] = {frozenset(): 0}
        self.children: dict[tuple[int, int], tuple[int, int]] = {}
        self.paths = [frozenset()]
        self.counted = np.zeros(256, bool)
        self.sides = np.empty((256, 2, len(self.bins.feature)))  # rows left and right of each cell's split; infinite where a side has none

    def _child(self, parent: int, cell: int, right: int) -> int:
        """The number of a node's child, whose rows are looked up if it is new."""
        path = self.paths[parent] | {2 * cell + right}
        number = self.numbers.get(path)
        if number is None:
            number = self.numbers[path] = len(self.paths)
            self.paths.append(path)
            self.sets.add_child(parent, cell, right)
        return number

    def grow(self, target: np.ndarray) -> tuple[dict, np.ndarray]:
        """A variance-reduction tree as by ``grow_tree``, and its prediction for every row."""
        if len(self.paths) > self.most:
            self._forget()
        bins, depth, nodes = self.bins, self.depth, [0]
        tree: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "value", "gain", "cover")}
        leaves, values, begin = [], [], 0
        n = total = parents = None
        for level in range(depth + 1):
            count = len(nodes)
            if level < depth or not level:
                new = [i for i in nodes if i >= len(self.counted) or not self.counted[i]]
                smaller = 2 * np.arange(count // 2) + (n[1::2] < n[::2]) if level else np.zeros(1, int)
                small = [nodes[i] for i in smaller.tolist()]
                parts = np.concatenate([self.sets.sums(small, target), *([self.sets.sums(new, None)] if new else [])])
                parts = sum(self.gather(parts))
                if new:
                    self._keep_counts(new, parts[len(small):])
                sums = parts[:len(small)]
                if level:
                    both = np.empty((count, sums.shape[1]))
                    both[smaller], both[smaller ^ 1] = sums, parents - sums
                    sums = both
                else:
                    total, n = sums[:, bins.last[0]], self.root_size
                sides = self.sides.take(nodes, axis=0)
                right = total[:, None] - sums
                kept = sums * sums / sides[:, 0] + right * right / sides[:, 1]
                best = kept.argmax(axis=1)
                gain = kept[np.arange(count), best] - total ** 2 / np.maximum(n, 1)
            value = total / np.maximum(n, 1)
            tree["value"] += value.tolist()
            tree["cover"] += n.astype(int).tolist()
            splits = gain > 1e-9 * np.maximum(1, total * value) if level < depth else np.zeros(count, bool)
            parted, ends = np.flatnonzero(splits), np.flatnonzero(~splits)
            leaves += [nodes[i] for i in ends.tolist()]
            values.append(value[ends])
            if not len(parted):
                for name, nothing in (("left", 0), ("gain", 0.0), ("feature", -1), ("threshold", 0.0)):
                    tree[name] += [nothing] * count
                break
            cells = best[parted]
            tree["left"] += np.where(splits, begin + count + 2 * (np.cumsum(splits) - 1), 0).tolist()
            tree["gain"] += np.where(splits, gain, 0).tolist()
            tree["feature"] += np.where(splits, bins.feature[best], -1).tolist()
            tree["threshold"] += np.where(splits, bins.threshold[best], 0).tolist()
            parents, begin = sums[parted], begin + count
            left_sums = parents[np.arange(len(parted)), cells]
            left_n = sides[parted, 0, cells]
            total = np.stack([left_sums, total[parted] - left_sums], axis=1).ravel()
            n = np.stack([left_n, n[parted] - left_n], axis=1).ravel()
            split = [(nodes[i], cell) for i, cell in zip(parted.tolist(), cells.tolist(), strict=True)]
            for pair in split:
                if pair not in self.children:
                    self.children[pair] = self._child(*pair, 0), self._child(*pair, 1)
            nodes = [i for pair in split for i in self.children[pair]]
        return tree, self.sets.spread(leaves, np.concatenate(values))

    def _keep_counts(self, nodes: list[int], left: np.ndarray) -> None:
        """Keep how many rows lie left and right of each cell's split in some nodes."""
        while max(nodes) >= len(self.counted):
            self.counted = np.concatenate([self.counted, np.zeros_like(self.counted)])
            self.sides = np.concatenate([self.sides, np.empty_like(self.sides)])
        size = left[:, self.bins.last[0], None].copy()
        if nodes[0] == 0:
            self.root_size = size[0]
        right = size - left
        none = (left < 0.5) | (right < 0.5)
        left[none] = right[none] = np.inf
        self.sides[nodes, 0], self.sides[nodes, 1], self.counted[nodes] = left, right, True
