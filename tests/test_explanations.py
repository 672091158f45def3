from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickcast.operators import explanations
from pickcast.operators.boosting import Bins, BoostSettings, fit_boosted, grow_tree, predict_boosted
from pickcast.operators.explanations import explain_boosted, tree_contributions

QUICK = BoostSettings(lr=0.1, depth=3, max_rounds=8, patience=3)


def _worth(tree, row, owner, known, node=0):
    """The tree's prediction if only the ``known`` predictors of the row count."""
    left = tree["left"][node]
    if not left:
        return tree["value"][node]
    if owner[tree["feature"][node]] in known:
        return _worth(tree, row, owner, known, left + int(row[tree["feature"][node]] > tree["threshold"][node]))
    return sum(tree["cover"][c] * _worth(tree, row, owner, known, c) for c in (left, left + 1)) / tree["cover"][node]


def test_contributions_are_the_shapley_values_of_all_sets():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, (200, 6)).astype(float)
    owner, y = np.array([0, 0, 1, 2, 3, 4]), x[:, 0] * x[:, 2] + x[:, 1] - x[:, 3] * x[:, 4] + rng.normal(size=200)
    tree, values = grow_tree(Bins(x, np.full(200, True)), y, np.ones(200), 6)
    base, got = tree_contributions(tree, x[:8], owner)
    assert base == pytest.approx(y.mean()) and base + got.sum(axis=1) == pytest.approx(values[:8])
    for row, found in zip(x[:8], got, strict=True):
        for one in range(5):
            others, expected = [o for o in range(5) if o != one], 0
            for n in range(5):
                for known in combinations(others, n):
                    gain = _worth(tree, row, owner, {*known, one}) - _worth(tree, row, owner, set(known))
                    expected += factorial(n) * factorial(4 - n) / factorial(5) * gain
            assert found[one] == pytest.approx(expected)


def test_explanations_lead_to_the_predictions_of_each_groups_model(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, i % 2, float(rng.integers(0, 9)), 1.0, [None, "LIFT", "BELT"][i % 3], float(rng.normal() + i % 3), i % 4 > 0)
                                  for i in range(120)], "id int, site int, hour double, same double, equip string, label double, is_train boolean")
    models = fit_boosted(rows, ["site"], BoostSettings(0.3, 3, 7, None), ["hour", "same"], "equip").checkpoint()
    explain = lambda: explain_boosted(models, rows, ["site"], ["site", "id"], ["hour", "same"], "equip").collect()
    whole = explain()
    monkeypatch.setattr(explanations, "TREES_PER_TASK", 3)
    monkeypatch.setattr(explanations, "ROWS_PER_TASK", 25)
    parts = {(r["id"], r["predictor"]): r["contribution"] for r in explain()}
    predicted = {r["id"]: r["prediction"] for r in predict_boosted(models, rows, ["site"], ["hour", "same"], "equip").collect()}
    assert len(whole) == len(parts) == 360
    for r in whole:
        assert r["prediction"] == pytest.approx(predicted[r["id"]]) and r["contribution"] == pytest.approx(parts[r["id"], r["predictor"]])
        assert r["predictor"] != "same" or r["contribution"] == 0
    assert len({round(r["base"], 9) for r in whole}) == 2
    assert explain_boosted(models, rows.limit(0), ["site"], ["site", "id"], ["hour", "same"], "equip").count() == 0


def test_a_model_without_trees_explains_nothing_but_its_mean(spark):
    rows = spark.createDataFrame([(1, 2.0, 5.0, True), (2, 3.0, 5.0, True)], "id int, hour double, label double, is_train boolean")
    models = fit_boosted(rows.withColumn("site", F.lit(1)), ["site"], BoostSettings(0.3, 3, 0, None), ["hour"]).checkpoint()
    got = explain_boosted(models.drop("site"), rows, [], ["id"], ["hour"]).collect()
    assert sorted(map(tuple, got)) == [(1, "hour", 5.0, 0.0, 5.0), (2, "hour", 5.0, 0.0, 5.0)]
