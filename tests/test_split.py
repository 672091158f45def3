import datetime as dt


from pickcast.operators.split import random_split, stratified_split


def _table(spark, labels):
    base = dt.date(2018, 1, 1)
    rows = [(base + dt.timedelta(days=i), "LIFT", 8, b) for i, b in enumerate(labels)]
    return spark.createDataFrame(rows, "work_date date, equip string, hour int, boxes long")


def test_stratified_split_has_exact_sizes_per_stratum(spark):
    labels = [1] * 40 + [2] * 25 + [3] * 20 + [9] * 15
    out = stratified_split(_table(spark, labels), ["work_date", "equip", "hour"]).collect()
    by = {}
    for r in out:
        by.setdefault(r["stratum"], []).append(r["is_train"])
    for flags in by.values():
        assert sum(flags) == -(-3 * len(flags) // 4)


def test_constant_label_is_one_stratum(spark):
    out = stratified_split(_table(spark, [5] * 10), ["work_date", "equip", "hour"]).collect()
    assert {r["stratum"] for r in out} == {0}
    assert sum(r["is_train"] for r in out) == 8


def test_stratified_split_does_not_depend_on_partitioning(spark):
    df = _table(spark, list(range(60)))
    a = {(r["work_date"], r["is_train"]) for r in stratified_split(df.repartition(1), ["work_date", "equip", "hour"]).collect()}
    b = {(r["work_date"], r["is_train"]) for r in stratified_split(df.repartition(7), ["work_date", "equip", "hour"]).collect()}
    assert a == b


def test_random_split_rounds_half_to_even(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "x int")
    assert random_split(df, 0.75, 500).where("is_train").count() == 4


def test_random_split_keeps_repeated_rows_apart(spark):
    df = spark.createDataFrame([(1, None)] * 5 + [(2, 3)] * 3, "x int, y int")
    out = random_split(df, 0.5, 7)
    assert out.count() == 8
    assert out.where("is_train").count() == 4
    assert out.groupBy("x").count().orderBy("x").collect()[0]["count"] == 5


def test_random_split_is_stable_across_partitionings(spark):
    df = spark.createDataFrame([(i % 13, i % 5) for i in range(200)], "x int, y int")
    a = random_split(df.repartition(1), 0.75, 3).groupBy("x", "y", "is_train").count().collect()
    b = random_split(df.repartition(9), 0.75, 3).groupBy("x", "y", "is_train").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sum(r["count"] for r in a if r["is_train"]) == 150
