"""Quality scores from statistics of whole texts.

Ridge regression on random Fourier features approximates one with a Gaussian kernel. Its normal equations are
sums over documents, so tasks add up their own rows and only the sums are brought together. Each fold of the labelled
documents is then scored by the equations of the others, and those scores are turned into shares of good
documents by isotonic regression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts, small_batches, utf8

FOURIER = 256  # random features
WIDTH = 4.0  # of the kernel, in standard deviations of the statistics
FARTHEST = 5.0  # standardised statistics are cut off here
RIDGE = 1e-3  # penalty for each labelled document
FOLDS = 5
ROWS_PER_SUM = 100_000  # labelled documents that one task adds up
STEPS = 1000  # scores are calibrated at steps of 1 / STEPS
LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")
# Classes of bytes: others, lower case, upper case, digits, white space, punctuation, outside ASCII, inner bytes of characters.
CLASSES = np.zeros(256, np.uint8)
for _number, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\f\v",
                                  b".,;:?'\"-()"], 1):
    CLASSES[list(_bytes)] = _number
CLASSES[0xC0:], CLASSES[0x80:0xC0] = 6, 7


def statistics_of(text: bytes) -> list[float]:
    """Size, mix of characters, and how words and lines are built and repeated. The empty text has zeros only."""
    other, lower, upper, digit, space, point, wide, inner = np.bincount(CLASSES[np.frombuffer(text, np.uint8)], minlength=8).tolist()
    chars = max(len(text) - inner, 1)
    letters = max(lower + upper + wide, 1)
    words = text.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [np.log1p(len(text)), upper / letters, digit / chars, space / chars, point / chars, other / chars, wide / letters,
            (len(text) - space) / n, len(counts) / n, pairs / n, max(counts.values(), default=0) / n,
            sum(c for w, c in counts.items() if len(w) <= 3) / n, sum(c for w, c in counts.items() if len(w) > 12) / n,
            sum(c for w, c in counts.items() if not LETTERS.search(w)) / n,
            np.log1p(n / max(len(lines), 1)) if words else 0.0, len(set(lines)) / max(len(lines), 1)]


def document_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``statistics`` of the whole text to the kept columns. Null reads as the empty text."""
    return map_texts(docs, lambda: lambda rows: [[statistics_of(t) for t in utf8(rows.column(text_col))]],
                     [T.StructField("statistics", T.ArrayType(T.DoubleType()))], keep, text_col)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass
class QualityModel:
    """Scaling of the statistics, random features, ridge weights and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.zeros(1), np.zeros(1))

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(1)
        directions = rng.normal(0, 1 / WIDTH, (statistics.shape[1], FOURIER))
        x = np.clip((statistics - self.centre) / self.scale, -FARTHEST, FARTHEST)
        waves = np.cos(x @ directions + rng.uniform(0, 2 * np.pi, FOURIER)) * np.sqrt(2 / FOURIER)
        return np.concatenate([np.ones((len(x), 1)), waves], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = np.round(self.fourier(statistics) @ self.weights, 9)  # equal texts score alike in any batch
        return np.clip(np.interp(raw, *self.curve), 0, 1)


def summed_products(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each ``fold``, the products of all pairs of columns, summed over its rows.

    ``make`` turns statistics into columns; ``label`` is added as the last one. Each task adds up its own rows, then one
    task for each fold adds up the tasks' sums one by one.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            x = np.column_stack([make(_matrix(batch.column("statistics"))), batch.column("label").to_numpy()])
            for fold in np.unique(folds).tolist():
                own = x[folds == fold]
                total[fold] = total.get(fold, 0) + own.T @ own
        yield packed(total)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for fold, part in zip(batch.column("fold").to_pylist(), batch.column("sums"), strict=True):
                total[fold] = total.get(fold, 0) + np.frombuffer(part.as_buffer())
        yield packed(total)

    def packed(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                                          names=["fold", "sums"])

    schema = "fold int, sums binary"
    parts = small_batches(rows).mapInArrow(sums, schema).repartition(FOLDS, "fold").mapInArrow(merged, schema).collect()
    flat = {r["fold"]: np.frombuffer(r["sums"]) for r in parts}
    return {fold: s.reshape(int(len(s) ** 0.5), -1) for fold, s in flat.items()}


def solve_ridge(products: np.ndarray) -> np.ndarray:
    """Weights of all columns but the last for the last one; the first column is constant and not penalised."""
    penalty = np.full(len(products) - 1, RIDGE * products[0, 0] + 1e-9)
    penalty[0] = 1e-9
    return np.linalg.solve(products[:-1, :-1] + np.diag(penalty), products[:-1, -1])


def isotonic(at: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the means: neighbours that fall are pooled. Returns the pools' places and heights."""
    pools: list[np.ndarray] = []
    for row in np.stack([weight, weight * at, weight * mean], axis=1):
        pools.append(row)
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = pools[-1] + last
    total = np.array(pools)
    return total[:, 1] / total[:, 0], total[:, 2] / total[:, 0]


def fit_quality(rows: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> QualityModel:
    """Fit the model on all rows of ``document_statistics`` that have a label.

    ``labels`` marks good documents with 1 and others with 0; null labels are ignored, and a document or label that
    comes twice counts twice. Without any labelled document, every text scores 0.5.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    taught = rows.select(F.col(id_col).alias("id"), "statistics").join(known, "id").select(
        "statistics", "label", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"))
    taught = taught.repartition(1 + known.count() // ROWS_PER_SUM).checkpoint()
    moments = sum(summed_products(taught, lambda s: np.column_stack([np.ones(len(s)), s])).values())
    if np.isscalar(moments):
        width = len(statistics_of(b""))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FOURIER + 1), (np.zeros(1), np.full(1, 0.5)))
    centre = moments[0, 1:-1] / moments[0, 0]
    spread = np.sqrt(np.maximum(np.diag(moments)[1:-1] / moments[0, 0] - centre ** 2, 0))
    model = QualityModel(centre, np.where(spread > 1e-6, spread, 1), np.zeros(FOURIER + 1))
    products = summed_products(taught, model.fourier)
    total = sum(products.values())
    others = {fold: solve_ridge(total - own if len(products) > 1 else total) for fold, own in products.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.stack([others[f] for f in batch.column("fold").to_pylist()])
            raw = np.einsum("ij,ij->i", model.fourier(_matrix(batch.column("statistics"))), weights)
            step = np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], names=["step", "label"])

    steps = taught.mapInArrow(score, "step int, label double").groupBy("step").agg(F.avg("label").alias("mean"), F.count("*").alias("n"))
    at, mean, n = np.array([(r["step"] / STEPS, r["mean"], r["n"]) for r in steps.orderBy("step").collect()]).T
    model.weights, model.curve = solve_ridge(total), isotonic(at, mean, n)
    return model


def score_quality(rows: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Add ``score``, the expected share of good documents among alike ones, to the kept columns of ``document_statistics``.

    An empty table gives an empty one; a kept column named ``score`` gives way to the result.
    """
    keep = [c for c in keep if c != "score"]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = shared.value.score(_matrix(batch.column("statistics"))) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(made)], names=[*keep, "score"])

    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("score", T.DoubleType())])
    return rows.select(*keep, "statistics").mapInArrow(score, schema)
