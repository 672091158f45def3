import datetime as dt

from helpers import D, history, workdays
from pyspark.sql import functions as F

from pickcast.operators.history import duplicate_cases, hourly_volume_latest, latest_cases, late_restatements
from pickcast.operators.volume import hourly_volume
from pickcast.schemas import CASE_HISTORY
from pickcast.sources import ingest

UTC = dt.timezone.utc


def test_latest_version_wins_and_repeats_collapse(spark):
    t1, t2 = dt.datetime(2018, 1, 1, 20, tzinfo=UTC), dt.datetime(2018, 1, 5, 9, tzinfo=UTC)
    df = spark.createDataFrame([(7, 3, 2, "LIFT", D(2018, 1, 2), 8, 0, 5, "PARCEL", t1),
                                (7, 3, 2, "LIFT", D(2018, 1, 2), 8, 0, 5, "PARCEL", t1),
                                (7, 3, 2, "LIFT", D(2018, 1, 2), 9, 0, 5, "PARCEL", t2),
                                (8, 3, 2, None, D(2018, 1, 2), 8, None, None, "PARCEL", t1)],
                               history(spark, []).schema)
    latest = {r["case_id"]: r for r in latest_cases(df).collect()}
    assert latest[7]["avail_hour"] == 9 and len(latest) == 2
    dups = {r["case_id"]: (r["n_rows"], r["n_versions"]) for r in duplicate_cases(df).collect()}
    assert dups == {7: (3, 2)}
    cal = workdays(spark, [D(2018, 1, 2)])
    cells = {r["hour"]: r["boxes"] for r in hourly_volume_latest(df, cal).collect()}
    assert cells == {9: 1, 8: 1}



def test_equal_time_versions_resolve_by_the_other_columns_before_the_site_rules(spark):
    t = dt.datetime(2018, 1, 1, 20, tzinfo=UTC)
    rows = [
        # Box 1: a tie between this site and warehouse 5; warehouse 5 is the greater version.
        (1, 3, 2, "LIFT", D(2018, 1, 2), 8, 0, 5, "PARCEL", t),
        (1, 5, 2, "LIFT", D(2018, 1, 2), 8, 0, 5, "PARCEL", t),
        # Box 2: a tie at this site; the excluded group is the greater version, so the box drops.
        (2, 3, 2, "LIFT", D(2018, 1, 2), 9, 0, 5, "PARCEL", t),
        (2, 3, 2, "LIFT", D(2018, 1, 2), 9, 0, 5, "TRUCK", t),
        # Box 3: a tie on cube, one NULL; the value wins over NULL.
        (3, 3, 2, "LIFT", D(2018, 1, 2), 10, 0, None, "PARCEL", t),
        (3, 3, 2, "LIFT", D(2018, 1, 2), 10, 0, 7, "PARCEL", t),
    ]
    df = spark.createDataFrame(rows, history(spark, []).schema)
    latest = {r["case_id"]: r for r in latest_cases(df).collect()}
    assert (latest[1]["warehouse"], latest[2]["cutoff_group"], latest[3]["cube_inch"]) == (5, "TRUCK", 7)
    assert latest_cases(latest_cases(df)).collect() == latest_cases(df).collect()
    cal = workdays(spark, [D(2018, 1, 2)])
    cells = sorted(tuple(r) for r in hourly_volume_latest(df, cal).collect())
    assert cells == sorted(tuple(r) for r in hourly_volume(latest_cases(df), cal).collect())
    assert [(r[2], r[-2], r[-1]) for r in cells] == [(10, 1, 7)]

def test_late_rows_restate_their_cells(spark):
    early = dt.datetime(2018, 1, 2, 5, 59, tzinfo=UTC)
    late = dt.datetime(2018, 1, 2, 6, 1, tzinfo=UTC)
    df = history(spark, [{"loaded_at": early}, {"loaded_at": late, "cube_inch": None}, {"loaded_at": early, "avail_hour": 9}])
    out = late_restatements(df, workdays(spark, [D(2018, 1, 2)])).collect()
    assert [(r["hour"], r["morning_boxes"], r["final_boxes"], r["late_boxes"]) for r in out] == [(8, 1, 2, 1)]


def test_small_months_land_in_one_file_and_large_ones_in_several(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 200)
    known = {"case_id": F.col("id"), "avail_date": F.lit("2018-03-05"), "warehouse": F.when(F.col("id") % 10 == 0, 1).otherwise(2)}
    rows = spark.range(1000).select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CASE_HISTORY.fields))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or one task would write these few rows
    try:
        ingest.land_history(rows.repartition(4), f"{tmp_path}/history")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = lambda site: len([*(tmp_path / "history" / f"warehouse={site}").rglob("part-*.parquet")])
    assert files(1) == 1 and 1 < files(2) <= 5
    assert ingest.read_landed_history(spark, f"{tmp_path}/history").exceptAll(rows).isEmpty()
