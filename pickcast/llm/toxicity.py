"""Toxicity scores from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import ALNUM_WORDS, map_texts, utf8, words_of

# Bound of the training sample, in documents.
MOST_TOXIC, MOST_UNLABELLED = 6_000, 14_000
PREFIX = 5  # bytes of a word's start that count as a feature, for inflected and compound forms
BITS = 22  # features are hashed to this many bits
KEPT_WORDS = 50_000  # word weights that a task remembers


def features(word: bytes) -> tuple[int, int]:
    """Hashed features of one word: itself and its start."""
    mask = (1 << BITS) - 1
    return crc32(word) & mask, crc32(word[:PREFIX], 1) & mask


@dataclass
class ToxicityModel:
    """A linear model over the features of a text's distinct words."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        known: dict[bytes, float] = {}
        weights = self.weights

        def score(text: bytes) -> float:
            total = self.bias
            for word in set(text.translate(ALNUM_WORDS).split(b" ")):
                w = known.get(word)
                if w is None:
                    if len(known) >= KEPT_WORDS:
                        known.clear()
                    w = known[word] = sum(weights.get(f, 0.0) for f in features(word)) if word else 0.0
                total += w
            return float(1 / (1 + np.exp(-np.clip(total, -60, 60))))

        return score


def fit_non_negative(rows: np.ndarray, cols: np.ndarray, n_rows: int, n_cols: int, positive: np.ndarray,
                     prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (bias last) that minimise the non-negative positive-unlabelled risk.

    The logistic loss of unlabelled rows as negatives, less ``prior`` times that of
    the positives as negatives, estimates the loss on true negatives. It cannot be
    below 0; where the estimate is, the step raises it instead of following it down.
    ``rows`` and ``cols`` list the cells of a 0/1 matrix.
    """
    weights, first, second = (np.zeros(n_cols + 1) for _ in range(3))
    n_positive, n_unlabelled = max(positive.sum(), 1), max((~positive).sum(), 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[cols], n_rows) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -60, 60)))
        as_negative = np.logaddexp(0, margin)
        share = np.where(positive, -prior / n_positive, 1 / n_unlabelled)
        pull = p * share
        if (as_negative * share).sum() >= 0:
            pull = pull + np.where(positive, prior * (p - 1) / n_positive, 0)
        else:
            pull = -pull
        slope = np.append(np.bincount(cols, pull[rows], n_cols), pull.sum()) + decay * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights


def _telling(rows: np.ndarray, found: np.ndarray, positive: np.ndarray, least_z: float) -> np.ndarray:
    """Features whose share of documents differs between the two samples beyond chance."""
    size = 1 << BITS
    a = np.bincount(found[positive[rows]], minlength=size)
    b = np.bincount(found[~positive[rows]], minlength=size)
    n_a, n_b = max(positive.sum(), 1), max((~positive).sum(), 1)
    mean = (a + b) / (n_a + n_b)
    z = (a / n_a - b / n_b) / np.sqrt(np.maximum(mean * (1 - mean), 1e-12) * (1 / n_a + 1 / n_b))
    return np.flatnonzero((np.abs(z) >= least_z) & (a + b >= 5))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", most_toxic: int = MOST_TOXIC,
                 most_unlabelled: int = MOST_UNLABELLED) -> ToxicityModel:
    """Fit the model on hash samples of about ``most_toxic`` and ``most_unlabelled`` documents.

    ``labels`` confirms toxic documents with 1 and gives the share of toxic ones;
    other documents enter as unlabelled, whatever their label says. Null labels
    are ignored. Without a toxic example the model scores every text 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
    n = known.agg(F.count("*").alias("all"), F.count_if(F.col("label") == 1).alias("toxic")).first()
    if not n["toxic"]:
        return ToxicityModel({}, -60.0)

    def sampled(column: str, most: int, total: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("toxicity"), column), F.lit(1_000_000)) < int(1e6 * min(1, most / max(total, 1)))

    toxic = known.filter((F.col("label") == 1) & sampled("id", most_toxic, n["toxic"])).select("id").distinct()
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(toxic.withColumn("positive", F.lit(True))), "id", "left")
              .filter(F.col("positive") | sampled("id", most_unlabelled, docs.count()))
              .select("text", F.coalesce("positive", F.lit(False)).alias("positive")))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [sorted({f for w in set(words_of(t, ALNUM_WORDS)) for f in features(w)})
                     for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive"), pa.array(lists, pa.list_(pa.int32()))], names=["positive", "found"])

    table = sample.mapInArrow(found, "positive boolean, found array<int>").toArrow()
    positive = table["positive"].to_numpy(zero_copy_only=False).astype(bool)
    lists = table["found"].combine_chunks()
    cells = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(positive)), lists.value_lengths().to_numpy())
    chosen = _telling(rows, cells, positive, least_z=4.0)
    number = np.full(1 << BITS, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    inside = number[cells] >= 0
    weights = fit_non_negative(rows[inside], number[cells[inside]], len(positive), len(chosen), positive,
                               n["toxic"] / n["all"])
    return ToxicityModel(dict(zip(chosen.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to the kept columns. Null reads as empty text; an empty text scores the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = shared.value.scorer()
        return lambda rows: [[score(t) for t in utf8(rows.column(text_col))]]

    return map_texts(docs, make, [T.StructField("score", T.DoubleType())], keep, text_col)
