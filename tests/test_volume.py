import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import D, history, workdays
from pickcast.functions.columns import forecast_run_time
from pickcast.operators.volume import HOURLY_COLUMNS, equipment_volume, hourly_volume, hourly_volume_at_runs
from pickcast.sources.tables import Tables


def _cells(df):
    return {(r["work_date"], r["equip"], r["hour"]): (r["boxes"], r["cube_total"]) for r in df.collect()}


def test_hour_filter_comes_before_the_clamp(spark):
    rows = [{"avail_hour": h} for h in (0, 1, 5, 6, 7, 16, 17, None)]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    day = D(2018, 1, 2)
    assert cells[(day, "PALLETJACK", 6)][0] == 3
    assert cells[(day, "PALLETJACK", 7)][0] == 1
    assert cells[(day, "PALLETJACK", 16)][0] == 1
    assert sum(b for b, _ in cells.values()) == 5


def test_two_day_flag_does_not_change_counts(spark):
    rows = [{"two_day": f} for f in (0, 1, None)]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    assert list(cells.values()) == [(3, 300)]


def test_cube_sum_ignores_nulls_and_is_null_when_all_null(spark):
    rows = [{"avail_hour": 8, "cube_inch": 10}, {"avail_hour": 8, "cube_inch": None},
            {"avail_hour": 9, "cube_inch": None}]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    assert cells[(D(2018, 1, 2), "PALLETJACK", 8)] == (2, 10)
    assert cells[(D(2018, 1, 2), "PALLETJACK", 9)] == (1, None)


def test_excluded_groups_compare_exactly_or_folded(spark):
    rows = [{"cutoff_group": g} for g in ("TRUCK", "COLGATE", None, "PARCEL", "truck", "Truck ", " TRUCK")]
    cal = workdays(spark, [D(2018, 1, 2)])
    exact = _cells(hourly_volume(history(spark, rows), cal))
    assert list(exact.values())[0][0] == 4
    folded = _cells(hourly_volume(history(spark, rows), cal, case_insensitive=True))
    assert list(folded.values())[0][0] == 2  # PARCEL and the leading-space variant


def test_rows_off_the_calendar_are_dropped(spark):
    rows = [{"avail_date": D(2018, 1, 6)}, {"avail_date": None}, {"avail_date": D(2018, 1, 2)}]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    assert sum(b for b, _ in cells.values()) == 1


def test_other_sites_and_buildings_are_left_out(spark):
    rows = [{"warehouse": 2}, {"building": 1}, {}]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    assert sum(b for b, _ in cells.values()) == 1


def test_null_equipment_is_its_own_group(spark):
    rows = [{"equip": None}, {"equip": None}, {"equip": "LIFT"}]
    cells = _cells(hourly_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])))
    assert cells[(D(2018, 1, 2), None, 8)][0] == 2


def test_equipment_volume_matches_type_exactly_and_keeps_hours_7_to_16(spark):
    rows = [{"equip": e, "avail_hour": h} for e in ("PALLETJACK", "palletjack", "PALLET JACK")
            for h in (6, 7, 16, 17)]
    out = equipment_volume(history(spark, rows), workdays(spark, [D(2018, 1, 2)])).collect()
    assert sorted((r["hour"], r["boxes"]) for r in out) == [(7, 1), (16, 1)]


def _per_run_brute_force(history, calendar, days, warehouse=3, building=2):
    out = None
    for d in days:
        day = F.lit(d).cast("date")
        known = history.where((F.col("loaded_at") <= forecast_run_time(day)) & (F.col("avail_date") < day))
        one = hourly_volume(known, calendar, warehouse, building).withColumn("run_day", day)
        out = one if out is None else out.unionByName(one)
    return out


def test_volume_at_runs_matches_per_day_rebuild(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    days = [D(2018, 12, 3), D(2018, 12, 4), D(2018, 12, 17), D(2019, 1, 2)]
    got = hourly_volume_at_runs(t.case_history, t.workdays, days).select("run_day", *HOURLY_COLUMNS)
    want = _per_run_brute_force(t.case_history, t.workdays, days).select("run_day", *HOURLY_COLUMNS)
    assert got.count() > 0
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_volume_at_runs_counts_late_rows_only_from_their_run(spark):
    utc = dt.timezone.utc
    days = [D(2018, 1, 3), D(2018, 1, 4)]
    hist = history(spark, [
        dict(avail_date=D(2018, 1, 2), loaded_at=dt.datetime(2018, 1, 2, 23, 0, tzinfo=utc)),
        # loaded after the first run's 06:00 cut, so only the second run sees it
        dict(avail_date=D(2018, 1, 2), loaded_at=dt.datetime(2018, 1, 3, 6, 0, 1, tzinfo=utc)),
        # dated on the first run day itself: only later runs may train on it
        dict(avail_date=D(2018, 1, 3), loaded_at=dt.datetime(2018, 1, 3, 5, 0, tzinfo=utc)),
        dict(avail_date=None, loaded_at=dt.datetime(2018, 1, 2, 1, 0, tzinfo=utc)),
    ])
    cal = workdays(spark, [D(2018, 1, 2), D(2018, 1, 3), D(2018, 1, 4)])
    rows = {(r["run_day"], r["work_date"]): r["boxes"]
            for r in hourly_volume_at_runs(hist, cal, days).collect()}
    assert rows == {(D(2018, 1, 3), D(2018, 1, 2)): 1, (D(2018, 1, 4), D(2018, 1, 2)): 2,
                    (D(2018, 1, 4), D(2018, 1, 3)): 1}
