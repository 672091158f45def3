"""Runnable jobs over the box history: versions, quality, lateness, refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.operators import history as hist
from pickcast.operators.incremental import refresh_hourly_volume
from pickcast.session import work_path
from pickcast.sources.ingest import ingest_history
from pickcast.sources.tables import Tables


def _utc(ts) -> dt.datetime:
    value = ts if isinstance(ts, dt.datetime) else dt.datetime.fromisoformat(str(ts))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def case_history_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest loaded version of every box."""
    return hist.latest_cases(Tables(spark, base_dir).case_history)


def hourly_volume_dedup(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """The training table counted over the latest version of each box."""
    t = Tables(spark, base_dir)
    return hist.hourly_volume_latest(t.case_history, t.workdays, warehouse, building)


def duplicate_case_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes occurring more than once, with row and version counts."""
    return hist.duplicate_cases(Tables(spark, base_dir).case_history)


def history_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality counts per site and load date."""
    t = Tables(spark, base_dir)
    return hist.quality_report(t.case_history, t.workdays)


def off_calendar_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows dated off the calendar, per site and date."""
    t = Tables(spark, base_dir)
    return hist.off_calendar(t.case_history, t.workdays)


def late_volume_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes known by the morning forecast and boxes that arrived late, per site and day."""
    return hist.late_volume(Tables(spark, base_dir).case_history)


def late_restatements(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Training-table cells whose counts changed after the forecast morning."""
    t = Tables(spark, base_dir)
    return hist.late_restatements(t.case_history, t.workdays, warehouse, building)


def hourly_volume_asof(spark: SparkSession, base_dir: str, cutoff="2018-06-30 06:00:00",
                       warehouse: int = 3, building: int = 2) -> DataFrame:
    """The training table as the production query would have seen it at ``cutoff`` (UTC)."""
    t = Tables(spark, base_dir)
    return hist.hourly_volume_asof(t.case_history, t.workdays, _utc(cutoff), warehouse, building)


def approx_distinct_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and approximately distinct boxes per site and month."""
    return hist.distinct_cases_by_month(Tables(spark, base_dir).case_history)


def approx_box_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of box volume per equipment type."""
    return hist.box_size_quantiles(Tables(spark, base_dir).case_history)


def _ingest(spark: SparkSession, base_dir: str, clean_path: str | None, quarantine_path: str | None):
    t = Tables(spark, base_dir)
    clean_path = clean_path or work_path(spark, "case_history_clean")
    quarantine_path = quarantine_path or work_path(spark, "case_history_quarantine")
    return ingest_history(spark, t.case_history, t.sites, clean_path, quarantine_path)


def ingest_case_history(spark: SparkSession, base_dir: str, clean_path: str | None = None,
                        quarantine_path: str | None = None) -> DataFrame:
    """Land the accepted history rows; rejected rows go to the quarantine table."""
    return _ingest(spark, base_dir, clean_path, quarantine_path)[0]


def case_history_quarantine(spark: SparkSession, base_dir: str, clean_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """The history rows the ingest rejects, each with the first rule it breaks."""
    return _ingest(spark, base_dir, clean_path, quarantine_path)[1]


def repair_box_volumes(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Replace missing and impossible box volumes by typical ones, write the whole history so, and return the repairs."""
    rows = hist.repaired_history(Tables(spark, base_dir).case_history)
    out_path = out_path or work_path(spark, "case_history_repaired")
    rows.withColumnRenamed("cube_inch", "stored_cube").withColumn("cube_inch", F.coalesce(
        F.when(F.col("reason").isNull(), F.col("stored_cube").cast("double")), F.col("repaired_cube"))).write.parquet(out_path)
    return spark.read.parquet(out_path).where("reason is not null").select(
        "case_id", "warehouse", "equip", "avail_date", "loaded_at", F.col("stored_cube").alias("cube_inch"), "reason", "repaired_cube")


def hourly_volume_incremental(spark: SparkSession, base_dir: str, last_loaded="2018-06-30 00:00:00",
                              state_path: str | None = None, warehouse: int = 3,
                              building: int = 2) -> DataFrame:
    """Refresh a stored training table with rows loaded since its high mark.

    Only rows loaded after the mark are read. Without ``state_path`` the stored table is first built as of
    ``last_loaded`` (what the previous run left behind), then refreshed.
    """
    t = Tables(spark, base_dir)
    if state_path is None:
        state_path = work_path(spark, "hourly_volume_state")
        seen = t.case_history.where(F.col("loaded_at") <= F.lit(_utc(last_loaded)))
        refresh_hourly_volume(spark, seen, t.workdays, state_path, warehouse, building)
    return refresh_hourly_volume(spark, t.case_history, t.workdays, state_path, warehouse, building)
