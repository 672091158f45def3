import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pickcast.operators import boosting, known_nodes
from pickcast.operators.boosting import (
    Bins, BoostSettings, boost, fit_boosted, fit_shared, forest_by_predictors, forest_predictions, group_by_task, grow_tree, importance_shares, predict_boosted)
from pickcast.operators.exchange import tasks_for
from pickcast.plans import models

QUICK = BoostSettings(lr=0.1, depth=3, max_rounds=8, patience=3)


def test_every_tree_is_shrunk_from_the_training_mean():
    x, y, train = np.array([[0.0], [1.0], [0.0], [1.0]]), np.array([2.0, 6.0, 2.0, 6.0]), np.array([True, True, False, False])
    made = boost(x, y, train, BoostSettings(0.5, 1, 2, None))
    # Mean 4, residuals -2 and 2: half of them is added, then half of what is left.
    assert made["start"] == 4 and [t["value"][1:] for t in made["trees"]] == [[-1, 1], [-0.5, 0.5]]
    assert made["train_rmse"] == made["holdout_rmse"] == [1, 0.5]


def test_boosting_stops_when_patience_runs_out_and_keeps_the_best_round():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 9, (300, 3)).astype(float), rng.normal(size=300)
    made = boost(x, y + x[:, 0], rng.random(300) < 0.7, BoostSettings(0.3, 5, 500, 7))
    curve = made["holdout_rmse"]
    assert made["best_round"] == 1 + int(np.argmin(curve)) == len(made["trees"]) == len(curve) - 7


def test_a_split_lowers_squared_error_as_much_as_any():
    rng = np.random.default_rng(2)
    x, y, train = rng.integers(0, 6, (60, 4)).astype(float), rng.normal(size=60), np.ones(60)
    tree, values = grow_tree(Bins(x, train > 0), y, train, 1)
    sse = lambda part: ((part - part.mean()) ** 2).sum()
    least = min(sse(y[x[:, f] <= c]) + sse(y[x[:, f] > c]) for f in range(4) for c in np.unique(x[:, f])[:-1])
    assert ((y - values) ** 2).sum() == pytest.approx(least) == pytest.approx(sse(y) - tree["gain"][0])


def test_columns_that_follow_from_one_another_are_added_up_together():
    rng = np.random.default_rng(5)
    day, hour = rng.integers(0, 700, 5000), rng.integers(0, 11, 5000)
    x = np.stack([hour, day % 5, day % 31, day // 31, day % 7], axis=1).astype(float)
    y, train = rng.integers(0, 50, 5000).astype(float), rng.random(5000) < 0.7
    bins, settings = Bins(x, train), BoostSettings(0.3, 6, 5, None)
    assert [columns for columns, *_ in bins.groups] != [[c] for c in range(5)]
    grouped = boost(x, y, train, settings)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "COMBINATIONS", 1)
        assert [columns for columns, *_ in Bins(x, train).groups] == [[c] for c in range(5)]
        assert boost(x, y, train, settings) == grouped


def test_small_groups_are_spread_over_tasks(spark):
    rows = spark.range(2000).select((F.col("id") % 40).alias("site"))
    tasks = group_by_task(rows, ["site"]).applyInPandas(
        lambda t: t.head(1).assign(task=TaskContext.get().partitionId()), "site long, task int").collect()
    assert len(tasks) == 40 and len({r["task"] for r in tasks}) > 8


def test_groups_get_their_own_models(spark):
    rows = [(g, float(h), e, float(g * h + (e == "LIFT")), h % 3 > 0) for g in (1, 2) for h in range(12) for e in ("LIFT", None)]
    df = spark.createDataFrame(rows, "site long, hour double, equip string, label double, is_train boolean")
    fitted = fit_boosted(df, ["site"], BoostSettings(0.5, 4, 30, None), ["hour"], "equip")
    got = predict_boosted(fitted, df.where("is_train"), ["site"], ["hour"], "equip").collect()
    assert len(got) == 32 and all(r["prediction"] == pytest.approx(r["label"], abs=0.01) for r in got)
    shares = {r["feature"]: r for r in importance_shares(fitted, ["hour"], "equip").collect()}
    assert set(shares) == {"hour", "equip=LIFT"}
    assert sum(r["gain"] for r in shares.values()) == pytest.approx(1)


def _made_up_volumes(spark, n=400):
    rng = np.random.default_rng(3)
    rows = [(float(h), e, float(h * 3 + (e == "LIFT") * 7 + rng.normal()), bool(t)) for h, e, t in
            zip(rng.integers(0, 12, n), rng.choice(["LIFT", "BELT"], n), rng.random(n) < 0.7, strict=True)]
    return spark.createDataFrame([*rows, (3.0, None, 1e7, True), (4.0, "LIFT", None, True)], "hour double, equip string, label double, is_train boolean")


@pytest.mark.parametrize("settings", [BoostSettings(0.3, 2, 3, 3), BoostSettings(0.3, 2, 1, None, 3, 0.5, 0.5)])
def test_a_shared_model_does_not_depend_on_its_tasks(spark, settings):
    rows = _made_up_volumes(spark)
    one, three = (fit_shared(rows, settings, ["hour"], "equip", tasks=n).collect() for n in (1, 3))  # an exchange takes a second
    own = fit_boosted(rows.withColumn("site", F.lit(1)), ["site"], settings, ["hour"], "equip").drop("site").collect()
    assert one == three == own and len(one) == 1
    assert len(one[0]["trees"]) == one[0]["best_round"] * settings.grown


def test_a_stopped_fit_goes_on_to_the_same_model(spark, tmp_path, monkeypatch):
    rows, settings = _made_up_volumes(spark), BoostSettings(0.2, 3, 12, 12, 2, 0.7)
    whole = fit_shared(rows, settings, ["hour"], "equip").collect()
    monkeypatch.setattr(boosting, "ROUNDS_PER_SAVE", 5)
    goes_on, calls = boosting.goes_on, []

    def failing(errors, given):
        calls.append(len(errors))
        if errors:
            raise OSError("stopped")
        return goes_on(errors, given)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(boosting, "goes_on", failing)
        fit_shared(rows, settings, ["hour"], "equip", folder=f"{tmp_path}/fit")
    assert spark.read.parquet(f"{tmp_path}/fit").count() == 5
    assert fit_shared(rows, settings, ["hour"], "equip", folder=f"{tmp_path}/fit").collect() == whole


def test_trees_of_a_round_differ_only_if_rows_or_predictors_are_drawn():
    rng = np.random.default_rng(4)
    x, y, train = rng.integers(0, 9, (300, 4)).astype(float), rng.normal(size=300), rng.random(300) < 0.7
    plain, same = (boost(x, y + x[:, 0], train, BoostSettings(0.3, 3, 5, None, n)) for n in (1, 20))
    assert plain == same
    drawn = boost(x, y + x[:, 0], train, BoostSettings(0.3, 3, 5, None, 20, 0.5))["trees"]
    assert len(drawn) == 100 and len({str(t) for t in drawn[:20]}) == 20
    assert abs(np.mean([t["cover"][0] for t in drawn]) / train.sum() - 0.5) < 0.03


def test_parts_of_a_large_group_get_the_same_predictions(spark, monkeypatch):
    rows = _made_up_volumes(spark).dropna()
    models = fit_shared(rows, BoostSettings(0.3, 3, 5, None), ["hour"], "equip").checkpoint()
    score = lambda: sorted(map(tuple, predict_boosted(models, rows, [], ["hour"], "equip").collect()))
    whole = score()
    monkeypatch.setattr(boosting, "ROWS_PER_SCORE", 50)
    assert score() == whole and len(whole) == 400


def test_forest_does_not_depend_on_partitions(spark):
    rows = spark.createDataFrame([(i, float(i % 10), float(i % 10 > 4), i % 4 > 0) for i in range(80)],
                                 "id long, x double, label double, is_train boolean")
    one, other = ({r["id"]: r["prediction"] for r in forest_predictions(rows.repartition(n), ["id"], ["x"], "label", 50).collect()}
                  for n in (1, 5))
    assert one == other and one[0] < 0.2 and one[9] > 0.8


def test_forest_grows_over_distinct_predictors(spark):
    # Made-up rows for the test: boxes jump from about 1 to about 9 at x = 5; x = 10 has holdout rows only.
    rows = [(x, (1 if x < 5 else 9) + i % 3 - 1, x < 10) for x in range(11) for i in range(30)]
    df = spark.createDataFrame(rows, "x int, boxes int, is_train boolean")
    one, other = ({r["x"]: r["prediction"] for r in forest_by_predictors(df.repartition(n), ["x"], "boxes", 30).collect()} for n in (1, 5))
    assert sorted(one) == list(range(11)) and one == pytest.approx(other)
    assert all(one[x] == pytest.approx(1 if x < 5 else 9, abs=0.5) for x in range(11))
    assert not forest_by_predictors(df.where("not is_train"), ["x"], "boxes", 30).count()


def calendar_rows(days: int = 120) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predictors, volumes and training marks of most quarter hours of some days."""
    rng = np.random.default_rng(5)
    day, hour = (v.ravel() for v in np.meshgrid(np.arange(days), np.arange(40), indexing="ij"))
    there = rng.random(len(day)) < 0.7
    day, hour = day[there], hour[there]
    x = np.stack([hour, day % 29, day // 29, day % 5], axis=1).astype(float)
    return x, rng.poisson(3 + hour % 4 + day % 5).astype(float), rng.random(len(day)) < 0.75


def test_rows_that_nearly_fill_a_grid_make_the_same_trees_there_as_row_by_row():
    x, y, train = calendar_rows()
    gridded, plain = Bins(x, train), Bins(x, train)
    assert gridded.grid is not None
    plain.grid = None
    for weight in (train.astype(float), train * np.random.default_rng(1).integers(0, 3, len(y)).astype(float)):
        tree, values = grow_tree(gridded, y, weight, 6)
        other, others = grow_tree(plain, y, weight, 6)
        assert tree == other
        np.testing.assert_array_equal(values, others)


def test_trees_read_from_arrow_predict_like_those_grown(spark):
    x, y, train = calendar_rows()
    trees = boost(x, y, train, BoostSettings(max_rounds=3, patience=None))["trees"]
    stored = boosting.arrow_schema(boosting.MODEL_COLUMNS).field("trees").type
    for tree, read in zip(trees, boosting.trees_of(pa.array([[], trees], stored)[1].values), strict=True):
        np.testing.assert_array_equal(boosting.tree_values(tree, x), boosting.tree_values(read, x))


@pytest.mark.parametrize("gridded", [True, False])
def test_nodes_that_are_known_from_earlier_trees_make_the_same_trees(gridded, monkeypatch):
    x, y, train = calendar_rows()
    bins = Bins(x, train)
    bins.grid = bins.grid if gridded else None
    monkeypatch.setattr(known_nodes, "KEPT_BYTES", 0)  # so that nodes are forgotten now and then
    known, residual = known_nodes.KnownNodes(bins, train, lambda part: [part], 5), y - 7
    for _ in range(30):
        tree, values = known.grow(residual)
        other, others = grow_tree(bins, residual, train.astype(float), 5)
        assert tree == other
        np.testing.assert_array_equal(values, others)
        residual = residual - np.round(values)


def test_weekdays_are_added_up_with_their_dates():
    # Most hours of made-up days: the weekday multiplies the few hours less than the few months and days known when its turn comes.
    rng = np.random.default_rng(6)
    day, hour = (v.ravel() for v in np.meshgrid(np.arange(780), np.arange(30), indexing="ij"))
    there = rng.random(len(day)) < 0.8
    day, hour = day[there], hour[there]
    x = np.stack([hour, day % 23, day % 5, day // 260, day % 260], axis=1).astype(float)
    bins = Bins(x, rng.random(len(x)) < 0.7)
    assert sorted(columns for columns, *_ in bins.groups) == [[0], [1, 2, 3, 4]] and bins.grid is not None


def test_tasks_share_a_model_only_where_one_would_have_too_many_rows(spark):
    assert [tasks_for(spark.range(n)) for n in (0, 1_200_000, 4_000_001)] == [1, 1, 2]
