"""Boosted regression trees: one model over rows in many tasks, or one for each of many groups.

Both ways use one learner. It asks for sums over its rows and passes them through ``gather``. Tasks that share a model
exchange their sums there, once for each tree level, and keep their rows; a task that has a group to itself exchanges
nothing. Sums are taken in whole steps of a fixed size, so they are exact and a model doesn't depend on how its
rows are spread. A fitted model is a row of a model table, which can be saved, read again and joined to the rows to predict.

Boosting starts from the training mean, fits each round's trees to the plain residuals and adds their mean, shrunk by
the learning rate. Trees of one round differ by the rows and predictors drawn for them. Without such draws they would be
the same tree, so only one is grown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pickcast.operators.exchange import Gather, alone, distinct_rows, is_first, tasks_for, together
from pickcast.operators.known_nodes import GRID_DEPTH, KnownNodes
from pickcast.operators.random_trees import RandomTrees
from pickcast.session import checkpoint_dir, work_path

TREES_PER_TASK = 25
ROWS_PER_SCORE = 100_000  # rows of one group that a task scores
COMBINATIONS = 1_000  # of the values of columns that are added up together
ROWS_PER_COMBINATIONS = 200_000  # each so many rows allow for as many combinations again
GRID_CELLS = 6  # for each row, in a grid that still counts as nearly full
ROUNDS_PER_SAVE = 500
TREE = "struct<feature: array<int>, threshold: array<double>, left: array<int>, value: array<double>, gain: array<double>, cover: array<int>>"
MODEL_COLUMNS = f"levels array<string>, start double, best_round int, train_rmse array<double>, holdout_rmse array<double>, trees array<{TREE}>"
ROUND_COLUMNS = f"round int, start double, train_rmse double, holdout_rmse double, trees array<{TREE}>"


@dataclass(frozen=True)
class BoostSettings:
    """Boosting settings; the defaults are the production job's. Without patience all rounds are kept.

    Each of a round's ``trees`` learns from about ``row_share`` of the training rows and ``column_share`` of the predictors.
    """
    lr: float = 0.01
    depth: int = 7
    max_rounds: int = 10_000
    patience: int | None = 250
    trees: int = 1
    row_share: float = 1.0
    column_share: float = 1.0

    @property
    def grown(self) -> int:
        """Trees that a round really grows."""
        return self.trees if min(self.row_share, self.column_share) < 1 else 1


class Bins:
    """Predictors as numbers of their distinct training values, all in one range of cells.

    A cell stands for the split behind its value, so rows are added up for a cell with all those of smaller values. Columns with few distinct combinations form a group, such as those that all follow from the date. Rows are then added up by
    combination first, once for the whole group, and only these sums by cell. Two groups can form a grid.
    """

    def __init__(self, x: np.ndarray, train: np.ndarray, gather: Gather = alone):
        own = [np.unique(column[train]) for column in x.T]
        values = [np.unique(np.concatenate(parts)) for parts in zip(*gather(own), strict=True)]
        self.sizes = np.array([len(v) for v in values], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.feature = np.repeat(np.arange(len(self.sizes)), self.sizes)
        between = [np.append((v[1:] + v[:-1]) / 2, np.inf) for v in values]
        self.threshold = np.concatenate(between)
        self.codes = np.stack([np.searchsorted(t, column) for t, column in zip(between, x.T, strict=True)]).astype(np.int32)
        self.groups = [self._group(*g) for g in _column_groups(self.codes)] if x.size and self.sizes.all() else []
        self.last = self.first + self.sizes - 1
        self.grid = Grid(self) if len(self.groups) == 2 and np.prod([len(g[3]) for g in self.groups]) <= GRID_CELLS * len(x) else None

    def _group(self, columns: list[int], code: np.ndarray, examples: np.ndarray) -> tuple:
        """A group's columns and cells, each row's combination, and the cells that each combination lies in or before."""
        cells = np.concatenate([self.first[c] + np.arange(self.sizes[c]) for c in columns])
        members = np.concatenate([self.codes[c, examples][:, None] <= np.arange(self.sizes[c]) for c in columns], axis=1)
        return columns, cells, code, members.astype(float)


def _combined(known: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's combination of two codes, and one row with each."""
    both = known * (int(code.max()) + 1) + code
    seen = np.zeros(int(both.max()) + 1, bool)
    seen[both] = True
    numbers = (np.cumsum(seen) - 1)[both]
    examples = np.empty(int(numbers.max()) + 1, np.int64)
    examples[numbers] = np.arange(len(numbers))
    return numbers, examples


def _column_groups(codes: np.ndarray) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Columns in groups of few combinations for the number of rows, each row's combination, and one row with each.

    A column joins the group whose combinations it multiplies least.
    """
    groups: list[tuple[list[int], np.ndarray, np.ndarray]] = []
    most = COMBINATIONS * (1 + codes.shape[1] // ROWS_PER_COMBINATIONS)
    for column, code in enumerate(codes):
        least, best, joined = np.inf, -1, None
        for i, (_, known, examples) in enumerate(groups):
            if max(int(code.max()), len(examples)) >= most:
                continue
            made = _combined(known, code)
            growth = len(made[1]) / len(examples)
            if len(made[1]) <= most and growth < least:
                least, best, joined = growth, i, made
        if joined:
            groups[best] = ([*groups[best][0], column], *joined)
        else:
            groups.append(([column], *_combined(np.zeros(len(code), np.int64), code)))
    return _settled(groups, codes, most)


def _settled(groups: list[tuple[list[int], np.ndarray, np.ndarray]], codes: np.ndarray, most: int) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """The groups after columns have left those that they multiply for one whose combinations they follow from.

    A weekday follows from month, day and year, which may have joined their group later than it had to choose one.
    """
    for column, code in enumerate(codes):
        home = next(i for i, g in enumerate(groups) if column in g[0])
        for i, (columns, known, examples) in enumerate(groups):
            if i != home and max(int(code.max()), len(examples)) < most and len(_combined(known, code)[1]) == len(examples):
                rest = [c for c in groups[home][0] if c != column]
                without = np.zeros(len(code), np.int64), np.zeros(1, np.int64)
                for c in rest:
                    without = _combined(without[0], codes[c])
                if len(without[1]) < len(groups[home][2]):
                    groups[i] = (sorted([*columns, column]), known, examples)
                    groups[home] = (rest, *without)
                    break
    return [g for g in groups if g[0]]


class RowNodes:
    """The nodes of a tree's latest level as the rows that lie in them."""

    def __init__(self, bins: Bins, target: np.ndarray, weight: np.ndarray):
        taught = np.flatnonzero(weight)
        self.bins, self.flat, self.size = bins, bins.codes.ravel(), len(target)
        self.values = (None if (weight[taught] == 1).all() else weight), target * weight  # None stands for ones
        self.rows, self.teaching = np.concatenate([taught, np.flatnonzero(weight == 0)]), len(taught)  # those that teach come first
        self.own, self.leaf = np.zeros(len(target), np.int64), np.zeros(len(target), np.int64)

    def sums(self, nodes: np.ndarray, count: int) -> np.ndarray:
        """Number and sum of the target left of each cell's split, for some of the level's ``count`` nodes."""
        number = np.full(count, -1)
        number[nodes] = np.arange(len(nodes))
        at = number.take(self.own[:self.teaching])
        known = np.flatnonzero(at >= 0)
        rows, at, bins = self.rows.take(known), at.take(known), self.bins
        total = np.zeros((len(self.values), len(nodes), len(bins.feature)))
        values = [v if v is None else v.take(rows) for v in self.values]
        for columns, cells, code, members in bins.groups:
            combinations = len(members)
            if len(columns) > 1 and len(nodes) * combinations <= 4 * len(rows) + COMBINATIONS:
                key = at * combinations + code.take(rows)
                for kind, value in enumerate(values):
                    total[kind][:, cells] = np.bincount(key, value, len(nodes) * combinations).reshape(len(nodes), combinations) @ members
                continue
            for c in columns:
                key, size, first = at * bins.sizes[c] + bins.codes[c].take(rows), bins.sizes[c], bins.first[c]
                for kind, value in enumerate(values):
                    total[kind, :, first:first + size] = np.bincount(key, value, len(nodes) * size).reshape(len(nodes), size).cumsum(axis=1)
        return total

    def part(self, begin: int, splits: np.ndarray, cell: np.ndarray) -> None:
        """Go on to the children of the nodes that split, each at its ``cell``. The others, numbered from ``begin`` on, are leaves."""
        if not splits.all():
            going = splits.take(self.own)
            stay = np.flatnonzero(~going)
            self.leaf[self.rows.take(stay)] = begin + self.own.take(stay)
            going = np.flatnonzero(going)
            self.rows, self.own, self.teaching = self.rows.take(going), self.own.take(going), int(np.searchsorted(going, self.teaching))
        feature = self.bins.feature[cell]
        right_of = self.flat.take((feature * self.size).take(self.own) + self.rows) > (cell - self.bins.first[feature]).take(self.own)
        self.own = (2 * (np.cumsum(splits) - 1)).take(self.own) + right_of

    def leaves(self) -> np.ndarray:
        """The number of each row's leaf."""
        return self.leaf


class Grid:
    """Rows that nearly fill a grid: the combinations of one group of columns down, those of the other across.

    Days and hours are such groups. A split halves a block of the grid on one side only.
    """

    def __init__(self, bins: Bins):
        self.cells = [g[1] for g in bins.groups]
        self.shape = [len(g[3]) for g in bins.groups]
        self.place = bins.groups[0][2] * self.shape[1] + bins.groups[1][2]  # of each row
        self.members = {kind: [g[3].astype(kind) for g in bins.groups] for kind in (np.float32, np.float64)}
        self.parts = []  # for each side, the combinations left and right of each cell's split
        for cells, members in zip(self.cells, self.members[np.float64], strict=True):
            left, right = np.ones((2, len(bins.feature), len(members)), bool)
            left[cells], right[cells] = members.T > 0, members.T == 0
            self.parts.append((left, right))
        self.counted: tuple[np.ndarray | None, np.ndarray | None] = None, None

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of the values at each place."""
        return np.bincount(self.place, values, self.shape[0] * self.shape[1]).reshape(self.shape)

    def counts(self, weight: np.ndarray) -> np.ndarray:
        """The weights at each place. They are kept for the next tree, which often has the same."""
        if self.counted[0] is not weight:
            small = np.float32 if weight.sum() < 1 << 24 else np.float64  # whole numbers up to there are exact
            self.counted = weight, self.sums(weight).astype(small)
        return self.counted[1]


class GridNodes:
    """The nodes of a tree's latest level as blocks of a grid.

    Marks on both sides stand for all rows of a node, and products of matrices add them up.
    """

    def __init__(self, bins: Bins, target: np.ndarray, weight: np.ndarray):
        self.grid, self.n_cells = bins.grid, len(bins.feature)
        self.values = [(v, np.ascontiguousarray(v.T)) for v in (self.grid.counts(weight), self.grid.sums(target * weight))]
        self.marks = [np.ones((1, size), bool) for size in self.grid.shape]
        self.done: list[tuple[np.ndarray, ...]] = []

    def sums(self, nodes: np.ndarray, count: int) -> np.ndarray:
        """Number and sum of the target left of each cell's split, for some of the level's ``count`` nodes."""
        total = np.empty((2, len(nodes), self.n_cells))
        marks = [m[nodes] for m in self.marks]
        for kind, (values, turned) in enumerate(self.values):  # turned is faster than a transposed view
            down, across = (m.astype(values.dtype) for m in marks)
            by_side = across @ turned * down, down @ values * across
            for cells, members, added in zip(self.grid.cells, self.grid.members[values.dtype.type], by_side, strict=True):
                total[kind][:, cells] = added @ members
        return total

    def part(self, begin: int, splits: np.ndarray, cell: np.ndarray) -> None:
        """Go on to the children of the nodes that split, each at its ``cell``. The others, numbered from ``begin`` on, are leaves."""
        stay, going = np.flatnonzero(~splits), np.flatnonzero(splits)
        if len(stay):
            self.done.append((begin + stay, *(m[stay] for m in self.marks)))
        for side, (left, right) in enumerate(self.grid.parts):
            marks = self.marks[side][going]
            children = np.empty((len(going), 2, marks.shape[1]), bool)
            np.logical_and(marks, left[cell[going]], out=children[:, 0])
            np.logical_and(marks, right[cell[going]], out=children[:, 1])
            self.marks[side] = children.reshape(2 * len(going), marks.shape[1])

    def leaves(self) -> np.ndarray:
        """The number of each row's leaf."""
        number, down, across = (np.concatenate(parts) for parts in zip(*self.done, strict=True))
        numbers = (down * number[:, None].astype(np.float32)).T @ across.astype(np.float32)
        return numbers.astype(np.int64).ravel().take(self.grid.place)


def grow_tree(bins: Bins, target: np.ndarray, weight: np.ndarray, depth: int, min_leaf: int = 1,
              tried: int | None = None, rng: np.random.Generator | None = None, columns: np.ndarray | None = None,
              gather: Gather = alone) -> tuple[dict, np.ndarray]:
    """A variance-reduction tree, and its prediction for every row.

    Rows of weight 0 teach nothing. ``tried`` limits each split to that many predictors drawn at random, ``columns`` the whole
    tree to those marked. ``left`` is the number of a node's left child, the right one follows it; 0 marks a leaf.
    Of two children only the smaller one's rows are added up; the other has the rest of their parent's sums.
    """
    n_cells = len(bins.feature)
    nodes = (GridNodes if bins.grid and depth <= GRID_DEPTH else RowNodes)(bins, target, weight)
    tree: dict[str, list] = {k: [] for k in ("feature", "threshold", "left", "value", "gain", "cover")}
    begin, count = 0, 1
    n, total = np.array([np.inf]), np.zeros(1)
    for level in range(depth + 1):
        gain, best = np.full(count, -np.inf), np.zeros(count, np.int64)
        live = np.flatnonzero(n >= 2 * min_leaf)  # smaller nodes can't split
        if (level < depth and len(live)) or not level:
            if not level:
                sums = sum(gather(nodes.sums(live, 1)))
                n, total = sums[:, :, bins.last[0]] if n_cells else np.zeros((2, 1))
            else:
                pairs = np.unique(live // 2)
                smaller = 2 * pairs + (n[2 * pairs + 1] < n[2 * pairs])
                few = sum(gather(nodes.sums(smaller, count)))
                both = np.stack([few, sums[:, parted[0][pairs]] - few], axis=2).reshape(2, -1, n_cells)
                pair = np.searchsorted(pairs, live // 2)
                sums = both[:, 2 * pair + (live != smaller[pair])]
            n_left, left = sums
            n_right, right = n[live, None] - n_left, total[live, None] - left
            with np.errstate(divide="ignore", invalid="ignore"):
                kept = left * left / n_left + right * right / n_right
            np.putmask(kept, np.minimum(n_left, n_right) < min_leaf - 0.5, -np.inf)
            if tried:
                draw = rng.random((len(live), len(bins.first)))
                kept[(draw > np.partition(draw, tried - 1, axis=1)[:, tried - 1:tried])[:, bins.feature]] = -np.inf
            if columns is not None:
                kept[:, ~columns[bins.feature]] = -np.inf
            if level < depth and n_cells:
                best[live] = kept.argmax(axis=1)
                gain[live] = kept[np.arange(len(live)), best[live]] - total[live] ** 2 / np.maximum(n[live], 1)
        value = total / np.maximum(n, 1)
        tree["value"] += value.tolist()
        tree["cover"] += n.astype(int).tolist()
        splits = gain > 1e-9 * np.maximum(1, total * value)
        child = np.where(splits, begin + count + 2 * (np.cumsum(splits) - 1), 0)
        tree["left"] += child.tolist()
        tree["gain"] += np.where(splits, gain, 0).tolist()
        chosen = np.where(splits, best, 0)
        tree["feature"] += np.where(splits, bins.feature[chosen], -1).tolist() if n_cells else [-1]
        tree["threshold"] += np.where(splits, bins.threshold[chosen], 0).tolist() if n_cells else [0.0]
        if not n_cells:
            return tree, np.full(len(target), value[0])
        nodes.part(begin, splits, chosen)
        if not splits.any():
            break
        place = np.full(count, -1)
        place[live] = np.arange(len(live))
        parted = place[splits], best[splits]
        n = np.stack([n_left[parted], n_right[parted]], axis=1).ravel()
        total = np.stack([left[parted], right[parted]], axis=1).ravel()
        begin, count = begin + count, 2 * int(splits.sum())
    return tree, np.array(tree["value"]).take(nodes.leaves())


def tree_values(tree: dict, x: np.ndarray) -> np.ndarray:
    """A tree's prediction for rows of predictors."""
    left, feature, threshold = (np.asarray(tree[k]) for k in ("left", "feature", "threshold"))
    node = np.zeros(len(x), np.int64)
    while (inner := np.flatnonzero(left[node])).size:
        at = node[inner]
        node[inner] = left[at] + (x[inner, feature[at]] > threshold[at])
    return np.asarray(tree["value"])[node]


def trees_of(trees: pa.StructArray) -> Iterator[dict]:
    """The trees of an Arrow array, each with views of its columns."""
    columns = {name: trees.field(name) for name in ("left", "feature", "threshold", "value")}
    parts = {name: (c.offsets.to_numpy(), c.values.to_numpy()) for name, c in columns.items()}
    for i in range(len(trees)):
        yield {name: values[ends[i]:ends[i + 1]] for name, (ends, values) in parts.items()}


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


def row_keys(x: np.ndarray) -> np.ndarray:
    """A number for each row that follows from its predictors alone."""
    keys = np.zeros(len(x), np.uint64)
    for column in np.ascontiguousarray(x.T, np.float64) + 0.0:
        keys = _mixed(keys * np.uint64(31) + column.view(np.uint64))
    return keys


def drawn(keys: np.ndarray, share: float, step: int, tree: int) -> np.ndarray:
    """Which rows a round's tree learns from: each with the same chance, wherever it lies."""
    mark = _mixed(np.array([step << 20 | tree], np.uint64))
    return (_mixed(keys ^ mark) >> np.uint64(11)) < np.uint64(share * (1 << 53))


class Sums:
    """Sums over the rows of all tasks that come out the same however the rows are spread.

    Values are rounded to steps so small that no more than 52 bits of them are ever added up.
    """

    def __init__(self, y: np.ndarray, gather: Gather):
        top, n = np.max(gather(np.array([np.abs(y).max(initial=0), 0])), axis=0)[0], sum(gather(len(y)))
        self.gather, self.bits = gather, 51 - int(max(n, 1)).bit_length()
        self.step = 2.0 ** (int(np.ceil(np.log2(max(2 * top, 1e-300)))) - self.bits)
        self.square = 4 * (self.step * 2.0 ** self.bits) ** 2 * 2.0 ** -self.bits

    def rounded(self, values: np.ndarray) -> np.ndarray:
        return np.round(values / self.step) * self.step

    def mean(self, values: np.ndarray) -> float:
        total, n = sum(self.gather(np.array([self.rounded(values).sum(), len(values)])))
        return float(total / max(n, 1))

    def rmse(self, *errors: np.ndarray) -> list[float]:
        """Root mean square of each set of errors; 0 without any. Squares are added up in a coarse and a fine part."""
        parts = []
        for error in errors:
            squares = error ** 2
            coarse = np.round(squares / self.square) * self.square
            fine = self.square * 2.0 ** -self.bits
            parts.append([coarse.sum(), (np.round((squares - coarse) / fine) * fine).sum(), len(error)])
        return [float(np.sqrt((coarse + fine) / n)) if n else 0.0 for coarse, fine, n in sum(self.gather(np.array(parts)))]


def best_round(holdout_rmse: list[float], settings: BoostSettings) -> int:
    """The first round with the least holdout error; the last one without patience."""
    return len(holdout_rmse) if settings.patience is None or not holdout_rmse else 1 + int(np.argmin(holdout_rmse))


def goes_on(holdout_rmse: list[float], settings: BoostSettings) -> bool:
    """Whether another round is due after those with the given errors."""
    done = len(holdout_rmse)
    return done < settings.max_rounds and (settings.patience is None or done - best_round(holdout_rmse, settings) < settings.patience)


def boosted_rounds(x: np.ndarray, y: np.ndarray, train: np.ndarray, settings: BoostSettings, gather: Gather = alone,
                   before: Iterator[dict] = iter(()), errors: list[float] | None = None) -> Iterator[dict]:
    """Rounds of boosting until no further one is due, each with its trees and errors.

    ``before`` has the trees of earlier rounds and ``errors`` their holdout errors. Going on from them gives the
    same rounds as a run that never stopped.
    """
    bins, sums, errors = Bins(x, train, gather), Sums(y, gather), list(errors or ())
    keys = row_keys(x) if settings.row_share < 1 else None
    shrunk = settings.lr / settings.grown
    start = sums.mean(y[train])
    predicted, taught, held = np.full(len(y), start), np.flatnonzero(train), np.flatnonzero(~train)
    for tree in before:
        predicted += tree_values(tree, x)
    error, whole = y - predicted, train.astype(float)
    plain = min(settings.row_share, settings.column_share) == 1 and len(bins.feature)
    known = KnownNodes(bins, train, gather, settings.depth) if plain else None
    while goes_on(errors, settings):
        residual, trees = sums.rounded(error), []
        for number in range(settings.grown):
            if known:
                tree, values = known.grow(residual)
                tree["value"] = [shrunk * v for v in tree["value"]]
                trees.append((tree, shrunk * values))
                continue
            seed = len(errors), number
            weight = whole if keys is None else whole * drawn(keys, settings.row_share, *seed)
            columns = None
            if settings.column_share < 1:
                order = np.random.default_rng(seed).permutation(x.shape[1])
                columns = order < np.ceil(settings.column_share * x.shape[1])
            tree, values = grow_tree(bins, residual, weight, settings.depth, columns=columns, gather=gather)
            tree["value"] = [shrunk * v for v in tree["value"]]
            trees.append((tree, shrunk * values))
        for _, values in trees:
            predicted += values
        error = y - predicted
        train_rmse, holdout_rmse = sums.rmse(error.take(taught), error.take(held))
        errors.append(holdout_rmse)
        yield {"round": len(errors), "start": start, "train_rmse": train_rmse, "holdout_rmse": holdout_rmse, "trees": [t for t, _ in trees]}


def boost(x: np.ndarray, y: np.ndarray, train: np.ndarray, settings: BoostSettings) -> dict:
    """Add trees until ``patience`` rounds pass without a lower holdout RMSE; keep those up to the best round."""
    rounds = [*boosted_rounds(x, y, train, settings)]
    curves = {c: [r[c] for r in rounds] for c in ("train_rmse", "holdout_rmse")}
    best = best_round(curves["holdout_rmse"], settings)
    return {"start": rounds[0]["start"] if rounds else float(y[train].mean()), "best_round": best, **curves,
            "trees": [t for r in rounds[:best] for t in r["trees"]]}


def bag(x: np.ndarray, y: np.ndarray, train: np.ndarray, trees: int = 500, min_leaf: int = 5, seed: int = 1, asked: np.ndarray | None = None) -> np.ndarray:
    """Mean prediction of bootstrap trees that try a third of the predictors at each split, for the rows marked by ``asked`` or all."""
    rng, rows = np.random.default_rng(seed), np.flatnonzero(train)
    asked = np.arange(len(y)) if asked is None else np.flatnonzero(asked)
    grown = RandomTrees(Bins(x, train), y, asked, 30, min_leaf, max(x.shape[1] // 3, 1), rng)
    total = np.zeros(len(asked))
    for _ in range(trees):
        total += grown.predictions(np.bincount(rng.choice(rows, len(rows)), minlength=len(y)).astype(float))
    return total / trees


def predictors(table: pa.Table, numeric: list[str], category: str | None, levels: list[str]) -> np.ndarray:
    """An indicator for each level of the category, then the numeric columns."""
    columns = [table.column(c).to_numpy().astype(float) for c in numeric]
    values = np.array(table.column(category).to_pylist(), object) if category else None
    return np.stack([*((values == level).astype(float) for level in levels), *columns], axis=1)


def levels_of(table: pa.Table, category: str | None) -> list[str]:
    """The category's levels in sorted order; a missing value is none of them."""
    return sorted(set(table.column(category).to_pylist()) - {None}) if category else []


def fit_boosted(rows: DataFrame, keys: list[str], settings: BoostSettings, numeric: list[str],
                category: str | None = None, label: str = "label") -> DataFrame:
    """One boosted model for each group of ``keys``, as a table of models.

    ``is_train`` marks training rows; the others are the holdout. Rows with a null label are left out, and
    groups without a training row get no model.
    """
    columns = [*keys, *([category] if category else []), *numeric, label, "is_train"]
    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys), MODEL_COLUMNS])
    arrow = arrow_schema(schema)

    def fit(table: pa.Table) -> pa.Table:
        train = table.column("is_train").to_numpy().astype(bool)
        levels = levels_of(table.filter(table.column("is_train")), category)
        made = None
        if train.any():
            y = table.column(label).to_numpy().astype(float)
            made = {**{k: table.column(k)[0].as_py() for k in keys}, "levels": levels,
                    **boost(predictors(table, numeric, category, levels), y, train, settings)}
        return pa.Table.from_pylist([made] if made else [], schema=arrow)

    return group_by_task(rows.select(columns).dropna(subset=[label]), keys).applyInArrow(fit, schema)


def group_by_task(rows: DataFrame, keys: list[str]) -> GroupedData:
    """The rows by group, few of which share a task, where they would wait for each other.

    With a fixed number of partitions, Spark does not join small groups into one task.
    """
    spread = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(spread, *keys).groupBy(*keys)


def fit_shared(rows: DataFrame, settings: BoostSettings, numeric: list[str], category: str | None = None,
               label: str = "label", folder: str | None = None, tasks: int | None = None) -> DataFrame:
    """One boosted model over all rows, as a table of one model. Rows are used as by ``fit_boosted``.

    Rows stay in their tasks, which exchange only sums. Rounds are saved to ``folder``: the first ``ROUNDS_PER_SAVE``, then each
    time as many as there are already, so that replaying saved trees takes no longer than growing them. A fit
    that was stopped goes on from there if it is called again with the same rows, settings and folder. ``tasks`` has no
    bearing on the model. Several tasks form a barrier stage, so they need as many free slots.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    folder = folder or work_path(spark, "boosting")
    wanted = rows.select(*([category] if category else []), *numeric, label, "is_train").dropna(subset=[label]).checkpoint()
    tasks = tasks or tasks_for(wanted)
    dealt = wanted.repartition(tasks).checkpoint()
    levels = []
    if category:
        levels = [r[0] for r in wanted.where("is_train").select(category).dropna().distinct().orderBy(category).collect()]
    arrow = arrow_schema(ROUND_COLUMNS)
    spark.createDataFrame([], ROUND_COLUMNS).write.mode("append").parquet(folder)  # so that there is a table to read
    saved = spark.read.schema(ROUND_COLUMNS).parquet(folder)
    while wanted.where("is_train").limit(1).count():
        errors = [r[0] for r in saved.orderBy("round").select("holdout_rmse").collect()]
        if not goes_on(errors, settings):
            break
        shared = spark.sparkContext.broadcast((errors, saved.orderBy("round").select("trees").toArrow()))

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches, None) if (batches := [*batches]) else arrow.empty_table()
            known, before = shared.value
            x = predictors(table, numeric, category, levels) if table.num_rows else np.zeros((0, len(levels) + len(numeric)))
            y, train = (table.column(c).to_numpy().astype(float) if table.num_rows else np.zeros(0) for c in (label, "is_train"))
            trees = (tree for i in range(before.num_rows) for tree in before.column("trees")[i].as_py())
            rounds = boosted_rounds(x, y, train > 0, settings, together if tasks > 1 else alone, trees, known)
            first = is_first(tasks)
            for made, _ in zip(rounds, range(max(ROUNDS_PER_SAVE, len(known))), strict=False):
                if first:
                    yield pa.RecordBatch.from_pylist([made], schema=arrow)

        dealt.mapInArrow(fit, ROUND_COLUMNS, barrier=tasks > 1).write.mode("append").parquet(folder)
        saved = spark.read.schema(ROUND_COLUMNS).parquet(folder)
    return _model_of(saved, levels, settings)


def _model_of(rounds: DataFrame, levels: list[str], settings: BoostSettings) -> DataFrame:
    """The row of ``MODEL_COLUMNS`` that a table of rounds makes; none without rounds."""
    all_rounds = F.array_sort(F.collect_list(F.struct(*(c.split(" ")[0] for c in ROUND_COLUMNS.split(", ", 4)))))
    best = F.size("holdout_rmse") if settings.patience is None else F.array_position("holdout_rmse", F.array_min("holdout_rmse")).cast("int")
    return (rounds.groupBy("start").agg(all_rounds.alias("r"))
            .select("start", F.col("r.train_rmse").alias("train_rmse"), F.col("r.holdout_rmse").alias("holdout_rmse"), F.col("r.trees").alias("trees"))
            .withColumn("best_round", best)
            .select(F.array(*map(F.lit, levels)).cast("array<string>").alias("levels"), "start", "best_round", "train_rmse", "holdout_rmse",
                    F.flatten(F.slice("trees", F.lit(1), F.col("best_round"))).alias("trees")))


def predict_boosted(models: DataFrame, rows: DataFrame, keys: list[str], numeric: list[str],
                    category: str | None = None, output: str = "prediction") -> DataFrame:
    """The rows with their group's model's prediction; groups without a model drop out, as do null keys.

    A large group is scored in parts by several tasks, each of which gets the group's model. Without ``keys``, one model serves all rows.
    """
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [f"{output} double"])
    arrow = arrow_schema(schema)

    def predict(model: pa.Table, table: pa.Table) -> pa.Table:
        if not model.num_rows or not table.num_rows:
            return arrow.empty_table()
        table = table.select(rows_columns)
        x = predictors(table, numeric, category, model.column("levels")[0].as_py())
        total = np.full(len(x), model.column("start")[0].as_py())
        for tree in trees_of(model.column("trees")[0].values):
            total += tree_values(tree, x)
        return table.append_column(output, pa.array(total))

    rows_columns, one = rows.columns, F.lit(0).alias("_all")
    own = [*keys, "_all"]
    parts = rows.select(*keys, one).groupBy(*own).agg(F.ceil(F.count("*") / ROWS_PER_SCORE).cast("int").alias("_parts"))
    spread = rows.select("*", one).join(parts, own).withColumn("_part", F.pmod(F.xxhash64(*numeric), F.col("_parts")).cast("int"))
    copies = models.select("*", one).join(parts.select(*own, F.sequence(F.lit(0), F.col("_parts") - 1).alias("_numbers")), own) \
        .withColumn("_part", F.explode("_numbers"))
    return group_by_task(copies, [*own, "_part"]).cogroup(group_by_task(spread, [*own, "_part"])).applyInArrow(predict, schema)


def forest_predictions(rows: DataFrame, keys: list[str], numeric: list[str], label: str, trees: int = 500) -> DataFrame:
    """The rows with the mean ``prediction`` of bootstrap trees fitted on those with ``is_train``.

    Trees are grown in blocks, each by a task with its own seed, so the result doesn't depend on the cluster.
    """
    blocks = rows.sparkSession.range(-(-trees // TREES_PER_TASK)).withColumnRenamed("id", "block")
    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys), "prediction double"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([(k, "ascending") for k in keys])
        y, train = (table.column(c).to_numpy().astype(float) for c in (label, "is_train"))
        mean = bag(predictors(table, numeric, None, []), y, train > 0, TREES_PER_TASK, seed=table.column("block")[0].as_py())
        return table.select(keys).append_column("prediction", pa.array(mean))

    wanted = list(dict.fromkeys([*keys, *numeric, label, "is_train"]))
    return rows.join(rows.select(*wanted).crossJoin(blocks).groupBy("block").applyInArrow(fit, schema)
                     .groupBy(*keys).agg(F.avg("prediction").alias("prediction")), keys)


def forest_by_predictors(rows: DataFrame, numeric: list[str], label: str, trees: int = 500) -> DataFrame:
    """The distinct predictors of the rows with the mean ``prediction`` of bootstrap trees fitted on those with ``is_train``.

    Each tree draws as many training rows as there are, with replacement. Rows with the same predictors stay together in a tree, so it
    is grown over their numbers and sums. Calendar predictors have few combinations, however many rows there are.
    """
    counted = rows.groupBy(*numeric, F.col(label).cast("double").alias("_label")).agg(F.count_if("is_train").alias("_count"))
    blocks = rows.sparkSession.range(-(-trees // TREES_PER_TASK)).withColumnRenamed("id", "_block")
    schema = ", ".join([*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in numeric), "prediction double"])

    def fit(table: pa.Table) -> pa.Table:
        block = table.column("_block")[0].as_py()
        table = table.sort_by([(c, "ascending") for c in [*numeric, "_label"]])
        x, first = distinct_rows(predictors(table, numeric, None, []))
        labels, counts = table.column("_label").to_numpy(), table.column("_count").to_numpy()
        bins, rng, total = Bins(x, np.add.reduceat(counts, first) > 0), np.random.default_rng(block), np.zeros(len(x))
        grown = min(TREES_PER_TASK, trees - block * TREES_PER_TASK)
        for _ in range(grown):
            draws = rng.multinomial(counts.sum(), counts / counts.sum())
            weight = np.add.reduceat(draws, first).astype(float)
            target = np.add.reduceat(draws * labels, first) / np.maximum(weight, 1)
            total += grow_tree(bins, target, weight, 30, 5, max(len(numeric) // 3, 1), rng)[1]
        return table.select(numeric).take(pa.array(first)).append_column("prediction", pa.array(total / trees))

    if not rows.where("is_train").limit(1).count():
        return rows.select(*numeric, F.lit(None).cast("double").alias("prediction")).limit(0)
    return (group_by_task(counted.crossJoin(blocks), ["_block"]).applyInArrow(fit, schema)
            .groupBy(*numeric).agg(F.sum("prediction").alias("prediction")))


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def importance_shares(models: DataFrame, numeric: list[str], category: str | None = None) -> DataFrame:
    """Each predictor's share of squared-error drop, of rows and of number, over all splits of the models."""
    names = F.concat(F.transform("levels", lambda v: F.concat(F.lit(f"{category}="), v)), F.array(*map(F.lit, numeric)))
    splits = (models.select(names.alias("names"), F.explode("trees").alias("tree"))
              .select("names", F.explode(F.arrays_zip("tree.feature", "tree.gain", "tree.cover")).alias("node"))
              .filter("node.feature >= 0")
              .groupBy(F.get("names", F.col("node.feature")).alias("feature"))
              .agg(F.sum("node.gain").alias("gain"), F.sum("node.cover").alias("cover"), F.count("*").alias("frequency")))
    total = splits.agg(*(F.sum(c).alias(f"all_{c}") for c in ("gain", "cover", "frequency")))
    return splits.crossJoin(F.broadcast(total)).select(
        "feature", *((F.col(c) / F.col(f"all_{c}")).alias(c) for c in ("gain", "cover", "frequency")))
