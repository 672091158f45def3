"""Revisions and labour hours of forecasts, on made-up rows."""

import datetime as dt

import pytest

from pickcast.operators.forecasts import labour_hours
from pickcast.operators.revisions import add_revisions, start_revisions, valid_at
from pickcast.schemas import FORECAST, FORECAST_UPDATES

DAY = dt.date(2018, 12, 3)


def _at(hour):
    return dt.datetime(2018, 12, 2, hour, tzinfo=dt.timezone.utc)


def test_each_version_ends_where_the_next_begins(spark, tmp_path):
    path = f"{tmp_path}/revisions"
    start_revisions(spark.createDataFrame([(3, 2, DAY, 7, "LIFT", 1.0, 10.0, 5), (3, 2, DAY, 8, "LIFT", 2.0, 20.0, 0)], FORECAST), path)
    rows = [(3, 2, DAY, 7, "LIFT", 1.0, 10.0, 0, 1, _at(4)), (3, 2, DAY, 7, "LIFT", 1.0, 10.0, 0, 1, _at(4)),
            (3, 2, DAY, 7, "LIFT", None, None, 0, 3, _at(9)), (3, 2, DAY, 7, None, 4.0, 1.0, 0, 3, _at(9))]
    add_revisions(spark, path, spark.createDataFrame(rows, FORECAST_UPDATES))
    late = spark.createDataFrame([(3, 2, DAY, 7, "LIFT", 9.0, 90.0, 0, 2, _at(6))], FORECAST_UPDATES)
    for _ in range(2):  # the second time changes nothing
        got = add_revisions(spark, path, late).collect()
    cells = {(r["hour"], r["equip"]): sorted((x["version"], x["boxes"], x["run_id"], x["valid_from"], x["valid_to"]) for x in got
                                            if (x["hour"], x["equip"]) == (r["hour"], r["equip"])) for r in got}
    naive = {h: _at(h).replace(tzinfo=None) for h in (4, 6, 9)}
    assert cells == {(8, "LIFT"): [(1, 2.0, None, None, None)], (7, None): [(1, 4.0, 3, naive[9], None)],
                     (7, "LIFT"): [(1, 1.0, None, None, naive[4]), (2, 1.0, 1, naive[4], naive[6]), (3, 9.0, 2, naive[6], naive[9]),
                                   (4, None, 3, naive[9], None)]}
    seen = valid_at(add_revisions(spark, path, late.limit(0)), _at(7)).collect()
    assert sorted((r["hour"], r["boxes"]) for r in seen) == [(7, 9.0), (8, 2.0)]


def test_missing_minutes_follow_the_rate_of_their_equipment(spark):
    rows = [(1, 1, DAY, 7, "LIFT", 10.0, 0.0, 30), (2, 1, DAY, 7, "LIFT", 20.0, 0.0, 30), (2, 1, DAY, 8, "LIFT", -3.0, 0.0, 60),
            (1, 1, DAY, 8, "LIFT", 6.0, 0.0, 0), (1, 1, DAY, 9, "LIFT", -6.0, 0.0, 0),
            (1, 1, DAY, 7, "BELT", 5.0, 0.0, 0), (2, 1, DAY, 7, "BELT", 0.0, 0.0, 0)]
    got = {(r["warehouse"], r["equip"]): tuple(r)[4:] for r in labour_hours(spark.createDataFrame(rows, FORECAST)).collect()}
    # LIFT needs 60 minutes for 30 boxes.
    assert got[1, "LIFT"] == pytest.approx((10.0, 0.5, 0.2, 0.7)) and got[2, "LIFT"] == pytest.approx((17.0, 1.5, 0.0, 1.5))
    assert got[1, "BELT"] == (5.0, 0.0, None, None) and got[2, "BELT"] == (0.0, 0.0, 0.0, 0.0)
