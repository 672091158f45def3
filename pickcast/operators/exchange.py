"""How tasks that fit one model together share their sums.

A learner passes what it knows of its own rows through ``gather`` and gets what every task knows. Tasks of a barrier stage
exchange it there, which takes Spark about a second each time; a single task gets back its own part at once.
"""

from __future__ import annotations

import pickle
from base64 import b64decode, b64encode
from collections.abc import Callable

import numpy as np
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame

Gather = Callable[[object], list]
ROWS_PER_TASK = 4_000_000  # a round of exchanges takes eight seconds, one over a million rows a tenth of one


def alone(part: object) -> list:
    """What all tasks have, for a task that shares its model with no other."""
    return [part]


def together(part: object) -> list:
    """What all tasks of the running barrier stage have, in the order of their partitions."""
    parts = BarrierTaskContext.get().allGather(b64encode(pickle.dumps(part)).decode())
    return [pickle.loads(b64decode(p)) for p in parts]


def is_first(tasks: int) -> bool:
    """Whether the running task is the one that reports the model."""
    return tasks == 1 or not BarrierTaskContext.get().partitionId()


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should fit a model of the rows: no more than can run at once."""
    return max(1, min(-(-rows.count() // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism))


def distinct_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a sorted matrix, and where each begins."""
    new = np.ones(len(x), bool)
    new[1:] = (x[1:] != x[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return x[first], first
