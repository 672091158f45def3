import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.operators.forecasts import DuplicateKeys, merge_forecasts
from pickcast.plans.publish import merge_into_published, published_view, seed_published
from pickcast.schemas import FORECAST, FORECAST_UPDATES
from pickcast.session import work_path
from pickcast.streaming.keyed_table import create_table, read_table, upsert_batch

DAY = dt.date(2018, 12, 17)
T1 = dt.datetime(2018, 12, 16, 6, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2018, 12, 16, 7, tzinfo=dt.timezone.utc)


def _fc(spark, rows):
    return spark.createDataFrame([(3, 2, DAY, h, e, b, c, m) for h, e, b, c, m in rows], FORECAST)


def _upd(spark, rows):
    return spark.createDataFrame([(3, 2, DAY, h, e, b, c, m, run, ts) for h, e, b, c, m, run, ts in rows],
                                 FORECAST_UPDATES)


def _state(df):
    return {(r["hour"], r["equip"]): (r["boxes"], r["cube_total"], r["minute_forecast"]) for r in df.collect()}


def test_upsert_inserts_overwrites_and_keeps(spark):
    target = _fc(spark, [(7, "a", 1.0, 10.0, 5), (8, "b", 2.0, 20.0, 0)])
    updates = _upd(spark, [(8, "b", 3.0, None, 0, 1, T1), (9, "c", 4.0, 40.0, 0, 1, T1)])
    out = _state(merge_forecasts(target, updates))
    assert out == {(7, "a"): (1.0, 10.0, 5), (8, "b"): (3.0, None, 0), (9, "c"): (4.0, 40.0, 0)}


def test_latest_produced_row_wins(spark):
    target = _fc(spark, [(8, "b", 2.0, 20.0, 0)])
    updates = _upd(spark, [(8, "b", 5.0, 50.0, 0, 2, T2), (8, "b", 3.0, 30.0, 0, 1, T1)])
    assert _state(merge_forecasts(target, updates))[(8, "b")] == (5.0, 50.0, 0)


def test_keep_minutes_for_existing_keys(spark):
    target = _fc(spark, [(8, "b", 2.0, 20.0, 45)])
    updates = _upd(spark, [(8, "b", 3.0, 30.0, 0, 1, T1), (9, "c", 1.0, 1.0, 7, 1, T1)])
    out = _state(merge_forecasts(target, updates, keep_minutes=True))
    assert out[(8, "b")][2] == 45 and out[(9, "c")][2] == 0


def test_duplicate_keys_without_order_column_raise(spark):
    target = _fc(spark, [])
    updates = _upd(spark, [(8, "b", 3.0, 30.0, 0, 1, T1), (8, "b", 4.0, 30.0, 0, 2, T2)]).drop("produced_at")
    with pytest.raises(DuplicateKeys):
        merge_forecasts(target, updates, order_col=None)



def test_updates_overwrite_published_rows_when_neither_carries_an_order(spark):
    target = _fc(spark, [(8, "b", 2.0, 20.0, 0), (9, "c", 1.0, 10.0, 0)])
    plain = _upd(spark, [(8, "b", 3.0, 30.0, 0, 1, T1)]).drop("produced_at")
    assert _state(merge_forecasts(target, plain, order_col=None))[(8, "b")] == (3.0, 30.0, 0)
    unstamped = _upd(spark, [(9, "c", 4.0, 40.0, 0, 1, None)])
    assert _state(merge_forecasts(target, unstamped))[(9, "c")] == (4.0, 40.0, 0)

def test_published_table_upsert_is_idempotent_and_order_independent(spark):
    path = seed_published(spark, _fc(spark, [(7, "a", 1.0, 10.0, 5)]), work_path(spark, "t"))
    newer = _upd(spark, [(7, "a", 9.0, 90.0, 0, 2, T2)])
    older = _upd(spark, [(7, "a", 3.0, 30.0, 0, 1, T1), (8, "q", 1.0, None, 0, 1, T1)])
    merge_into_published(spark, path, newer)
    merge_into_published(spark, path, older)
    first = _state(published_view(spark, path))
    merge_into_published(spark, path, older)
    merge_into_published(spark, path, newer)
    assert _state(published_view(spark, path)) == first == {(7, "a"): (9.0, 90.0, 0), (8, "q"): (1.0, None, 0)}


def test_empty_updates_change_nothing(spark):
    path = seed_published(spark, _fc(spark, [(7, "a", 1.0, 10.0, 5)]), work_path(spark, "t"))
    merge_into_published(spark, path, _upd(spark, []))
    assert _state(published_view(spark, path)) == {(7, "a"): (1.0, 10.0, 5)}


def test_a_batch_is_computed_once_for_its_upsert(spark, tmp_path):
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])
    create_table(spark, str(tmp_path / "t"), schema, "day")
    seen = spark.sparkContext.accumulator(0)

    def count(i: int) -> int:
        seen.add(1)
        return i

    batch = spark.range(5).select(F.lit("2018-01-01").cast("date").alias("day"), "id", F.udf(count, "long")("id").alias("n"))
    upsert_batch(spark, str(tmp_path / "t"), schema, batch, ["id"], "day")
    assert read_table(spark, str(tmp_path / "t"), schema).count() == 5
    assert seen.value == 5
