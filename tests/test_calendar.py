import datetime as dt

from pickcast.operators.calendar import build_calendar
from pickcast.sources.tables import Tables


def test_built_calendar_equals_the_stored_one(spark, small_dir):
    t = Tables(spark, small_dir)
    built = build_calendar(spark, t.holidays, "2016-01-01", "2019-12-31")
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, t.workdays.collect()))


def test_christmas_on_a_monday_flags_the_friday_before_and_tuesday_after(spark):
    holidays = spark.createDataFrame([(dt.date(2017, 12, 25), 1, "Christmas")],
                                     "holiday_date date, is_christmas int, holiday_name string")
    cal = {r["work_date"]: r for r in build_calendar(spark, holidays, "2017-12-18", "2017-12-29").collect()}
    assert dt.date(2017, 12, 25) not in cal
    assert cal[dt.date(2017, 12, 22)]["befvac"] == 1 and cal[dt.date(2017, 12, 22)]["befchrist"] == 1
    assert cal[dt.date(2017, 12, 26)]["aftvac"] == 1 and cal[dt.date(2017, 12, 26)]["aftchrist"] == 1
    assert cal[dt.date(2017, 12, 21)]["befvac"] == 0
    assert cal[dt.date(2017, 12, 18)]["weekday"] == 2


def test_flags_cross_a_year_boundary(spark):
    holidays = spark.createDataFrame([(dt.date(2018, 1, 1), 0, "New Year")],
                                     "holiday_date date, is_christmas int, holiday_name string")
    cal = {r["work_date"]: r for r in build_calendar(spark, holidays, "2017-12-25", "2018-01-05").collect()}
    assert cal[dt.date(2017, 12, 29)]["befvac"] == 1
    assert cal[dt.date(2018, 1, 2)]["aftvac"] == 1
    assert cal[dt.date(2018, 1, 2)]["workday"] == 1
