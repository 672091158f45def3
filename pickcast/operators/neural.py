"""Feed-forward regression networks with logistic units, trained on Spark.

``pyspark.ml`` has no regression network. Here rows stay in their tasks. At each full-batch step a task sums the gradient
of the squared error over its rows with NumPy, the tasks exchange those sums, and each of them updates the weights by
resilient backpropagation (Riedmiller and Braun, 1993). A table that fits one task needs no exchange.

Scoring is a forward pass written as column expressions, so it runs inside
whole-stage codegen with no Python at all.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickcast.operators.exchange import alone, distinct_rows, is_first, tasks_for, together

log = logging.getLogger(__name__)


@dataclass
class Network:
    """Layer sizes and weights; ``weights[k]`` has shape (inputs + 1, outputs), bias first."""
    sizes: list[int]
    weights: list[np.ndarray]
    steps: int = 0
    converged: bool = False
    history: list[float] = field(default_factory=list)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    @staticmethod
    def unflatten(sizes: list[int], flat: np.ndarray) -> list[np.ndarray]:
        out, pos = [], 0
        for a, b in zip(sizes[:-1], sizes[1:]):
            n = (a + 1) * b
            out.append(flat[pos:pos + n].reshape(a + 1, b))
            pos += n
        return out


def init_network(sizes: list[int], seed: int = 1) -> Network:
    rng = np.random.default_rng(seed)
    return Network(sizes, [rng.normal(size=(a + 1, b)) for a, b in zip(sizes[:-1], sizes[1:])])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    """Logistic function in a form that cannot overflow."""
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def _forward(weights: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    acts = [x]
    for w in weights:
        a = acts[-1]
        acts.append(_sigmoid(w[0] + a @ w[1:]))
    return acts


def batch_gradient(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray,
                   count: np.ndarray | float = 1.0) -> tuple[np.ndarray, float]:
    """Gradient of 0.5 * sum of squared errors over a batch, and that error. Each row stands for ``count`` equal ones."""
    acts = _forward(weights, x)
    err = acts[-1][:, 0] - y
    delta = (count * err * acts[-1][:, 0] * (1 - acts[-1][:, 0]))[:, None]
    grads = []
    for k in range(len(weights) - 1, -1, -1):
        a = acts[k]
        grads.append(np.vstack([delta.sum(axis=0, keepdims=True), a.T @ delta]))
        if k:
            delta = (delta @ weights[k][1:].T) * a * (1 - a)
    grads.reverse()
    return np.concatenate([g.ravel() for g in grads]), float(0.5 * np.sum(count * err * err))


def descend(gradient, net: Network, max_steps: int, threshold: float, step_init: float = 0.1,
            step_max: float = 50.0) -> Network:
    """Full-batch Rprop+ (with weight backtracking) until every partial derivative is below ``threshold``.
    ``gradient`` returns the gradient and the error at given flat weights.
    """
    w = net.flat()
    step = np.full(w.size, step_init)
    prev_grad = np.zeros(w.size)
    prev_change = np.zeros(w.size)
    prev_err = np.inf
    for it in range(max_steps):
        grad, err = gradient(w)
        net.history.append(err)
        net.steps = it + 1
        if np.max(np.abs(grad)) < threshold:
            net.converged = True
            break
        sign = grad * prev_grad
        grow, shrink = sign > 0, sign < 0
        step = np.where(grow, np.minimum(step * 1.2, step_max), step)
        step = np.where(shrink, np.maximum(step * 0.5, 1e-6), step)
        change = -np.sign(grad) * step
        if err > prev_err:
            change = np.where(shrink, -prev_change, change)
        else:
            change = np.where(shrink, 0.0, change)
        grad = np.where(shrink, 0.0, grad)
        w = w + change
        prev_grad, prev_change, prev_err = grad, change, err
    net.weights = Network.unflatten(net.sizes, w)
    return net


def fit_network(train: DataFrame, features: list[str], label: str, hidden: list[int],
                seed: int = 1, max_steps: int = 100_000, threshold: float = 0.01, tasks: int | None = None) -> Network:
    """Fit on scaled, complete rows until the gradient falls below ``threshold``.

    Rows with the same features share one output, so a step takes them together, by their number and mean label. Calendar
    features have few combinations, however many rows there are. Rows stay in their tasks, which add up their gradients at
    each step. Several tasks form a barrier stage, so they need as many free slots. A fit that reaches ``max_steps`` first is logged as not converged.
    """
    net = init_network([len(features), *hidden, 1], seed)
    rows = train.groupBy(*features, label).agg(F.count("*").alias("_count"))
    tasks = tasks or tasks_for(rows)

    def fit(batches):
        gather = together if tasks > 1 else alone
        names = [*features, label, "_count"]
        table = pd.concat([*batches] or [pd.DataFrame(columns=names)]).astype(float)
        table = table.sort_values([*features, label])  # the same sums in whatever order rows arrive
        x, first = distinct_rows(table[features].to_numpy())
        labels, counts = table[label].to_numpy(), table["_count"].to_numpy()
        count = np.add.reduceat(counts, first) if len(first) else counts
        y = np.add.reduceat(counts * labels, first) / count if len(first) else labels
        apart = 0.5 * float(np.sum(counts * (labels - np.repeat(y, np.diff([*first, len(labels)]))) ** 2))  # no output changes it

        constant = sum(gather(apart))

        def gradient(flat: np.ndarray) -> tuple[np.ndarray, float]:
            grads, errors = zip(*gather(batch_gradient(Network.unflatten(net.sizes, flat), x, y, count)), strict=True)
            return np.sum(grads, axis=0), float(np.sum(errors)) + constant

        done = descend(gradient, net, max_steps, threshold)
        if is_first(tasks):
            yield pd.DataFrame({"weights": [done.flat().tolist()], "steps": [done.steps],
                                "converged": [done.converged], "history": [done.history]})

    made = rows.repartition(tasks, *features).mapInPandas(
        fit, "weights array<double>, steps int, converged boolean, history array<double>", barrier=tasks > 1).collect()[0]
    net = Network(net.sizes, Network.unflatten(net.sizes, np.array(made["weights"])), made["steps"],
                  made["converged"], made["history"])
    if not net.converged:
        log.warning("network did not converge in %s steps", net.steps)
    return net


def _sigmoid_col(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def forward_column(weights: list[np.ndarray], inputs: list[Column]) -> Column:
    """The network's output for one row as a Spark expression (NULL if any input is NULL)."""
    layer = inputs
    for w in weights:
        nxt = []
        for j in range(w.shape[1]):
            z = F.lit(float(w[0, j]))
            for i, x in enumerate(layer):
                z = z + F.lit(float(w[i + 1, j])) * x
            nxt.append(_sigmoid_col(z))
        layer = nxt
    return layer[0]
