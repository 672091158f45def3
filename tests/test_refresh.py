import datetime as dt

from pickcast.operators import incremental
from pickcast.operators.history import distinct_cases_by_month
from pickcast.operators.volume import hourly_volume
from pickcast.streaming.jobs import VOLUME_SCHEMA
from pickcast.streaming.keyed_table import create_table, read_table, upsert_batch


def test_a_missing_equipment_type_is_one_key_over_batches(spark, tmp_path):
    path = f"{tmp_path}/table"
    create_table(spark, path, VOLUME_SCHEMA, "work_date")
    for boxes in (1, 5):
        row = (dt.date(2018, 1, 2), None, 7, *range(10), boxes, None)
        upsert_batch(spark, path, VOLUME_SCHEMA, spark.createDataFrame([row], VOLUME_SCHEMA), ["work_date", "equip", "hour"], "work_date")
    assert [r["boxes"] for r in read_table(spark, path, VOLUME_SCHEMA).collect()] == [5]


def test_a_refresh_that_stopped_can_be_repeated(spark, small_dir, tmp_path, monkeypatch):
    history, workdays = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("case_history", "workdays"))
    path, want = f"{tmp_path}/state", hourly_volume(history, workdays)
    monkeypatch.setattr(incremental, "MOST_PARTS", 2)
    for month in (3, 6, 9, 12):  # the later ones merge the parts
        mark = dt.datetime(2018, month, 28, tzinfo=dt.timezone.utc)
        seen = history.where(history["loaded_at"] <= mark)
        with monkeypatch.context() as patch:
            patch.setattr(incremental, "_write_ledger", lambda *_: None)  # as if the job had died there
            incremental.refresh_hourly_volume(spark, seen, workdays, path)
        got = incremental.refresh_hourly_volume(spark, seen, workdays, path)
        assert sorted(map(str, got.collect())) == sorted(map(str, hourly_volume(seen, workdays).collect()))
    got = incremental.refresh_hourly_volume(spark, history, workdays, path)
    ledger = incremental.read_ledger(spark, path)
    assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).isEmpty()
    incremental.refresh_hourly_volume(spark, history, workdays, path)
    assert incremental.read_ledger(spark, path) == ledger and len(ledger.parts) <= 2


def test_a_refresh_reads_only_new_rows(spark, small_dir, tmp_path):
    history, workdays = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("case_history", "workdays"))
    mark = dt.datetime(2018, 6, 30, tzinfo=dt.timezone.utc)
    incremental.refresh_hourly_volume(spark, history.where(history["loaded_at"] <= mark), workdays, f"{tmp_path}/state")
    got = incremental.refresh_hourly_volume(spark, history.where(history["loaded_at"] > mark), workdays, f"{tmp_path}/state")
    assert sorted(map(str, got.collect())) == sorted(map(str, hourly_volume(history, workdays).collect()))


def test_distinct_boxes_are_exact_for_small_groups(spark):
    rows = [(w, dt.date(2018, 1, 1 + i % 28), i % n) for w, n in ((1, 1), (2, 50), (3, 99), (4, 5000)) for i in range(2 * n)]
    got = distinct_cases_by_month(spark.createDataFrame(rows, "warehouse long, avail_date date, case_id long")).collect()
    count = {r["warehouse"]: r["distinct_cases"] for r in got}
    assert [count[w] for w in (1, 2, 3)] == [1, 50, 99] and abs(count[4] - 5000) < 250
