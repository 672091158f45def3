"""Quality scores on made-up documents, with the parts of the fit against plain computations."""

import random

import numpy as np
import pytest

from pickcast.llm.quality import document_statistics, fit_quality, isotonic, score_quality, statistics_of, summed_products


def _documents(n):
    rng = random.Random(7)
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
        yield i, " ".join(words if i % 3 else [w + "%$#" for w in words])


def test_unseen_documents_are_told_apart(spark):
    odd = [(9001, None), (9002, ""), (9003, "x" * 300_000), (1, "twice")]
    docs = spark.createDataFrame([*_documents(600), *odd], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(2, 300)] + [(400, None), (None, 1)], "doc_id long, quality int")
    rows = document_statistics(docs, ["doc_id"])
    got = score_quality(rows, fit_quality(rows, labels), ["doc_id"]).collect()
    score = {r["doc_id"]: r["score"] for r in got}
    assert len(got) == 604 and all(0 <= s <= 1 for s in score.values()) and score[9001] == score[9002]
    assert min(score[i] for i in range(300, 600) if i % 3) > 0.5 > max(score[i] for i in range(300, 600, 3))
    untaught = score_quality(rows, fit_quality(rows, labels.limit(0)), ["doc_id"])
    assert {r["score"] for r in untaught.collect()} == {0.5}
    assert score_quality(rows.limit(0), fit_quality(rows, labels), ["doc_id"]).count() == 0


def test_products_are_sums_over_all_tasks(spark):
    rng = np.random.default_rng(8)
    data = [(int(f), [float(v) for v in x], float(y)) for f, x, y in zip(rng.integers(0, 3, 90), rng.normal(size=(90, 4)), rng.integers(0, 2, 90))]
    got = summed_products(spark.createDataFrame(data, "fold int, statistics array<double>, label double").repartition(7), lambda s: s)
    for fold in range(3):
        x = np.array([[*s, y] for f, s, y in data if f == fold])
        assert np.allclose(got[fold], x.T @ x)


def test_isotonic_curve_is_the_nearest_rising_one():
    rng = np.random.default_rng(9)
    for _ in range(50):
        mean, weight = rng.random(12), rng.integers(1, 5, 12).astype(float)
        at, height = isotonic(np.arange(12.0), mean, weight)
        # The value at i is the greatest over starts of the least mean over ends of the spans around it.
        span = lambda a, b: np.average(mean[a:b + 1], weights=weight[a:b + 1])
        want = [max(min(span(a, b) for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
        assert np.all(np.diff(height) > 0) and np.allclose(np.unique(np.round(want, 9)), np.round(height, 9))


def test_statistics_of_an_empty_text_are_zeros():
    assert not any(statistics_of(b"")) and len(statistics_of(b"")) == len(statistics_of("é a\n\nb!".encode()))


@pytest.mark.parametrize("columns", [["doc_id", "score"]])
def test_a_kept_score_gives_way(spark, columns):
    docs = spark.createDataFrame([(1, "a", "old")], "doc_id long, text string, score string")
    rows = document_statistics(docs, columns)
    model = fit_quality(rows, spark.createDataFrame([], "doc_id long, quality int"))
    assert score_quality(rows, model, columns).collect()[0]["score"] == 0.5
