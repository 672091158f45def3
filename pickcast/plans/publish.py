"""Runnable jobs over the published forecast table.

The published table is stored as Parquet partitioned by ``work_date`` with a
``produced_at`` column (NULL for rows that came from no tracked update). A
merge rewrites only the date partitions its updates touch, using dynamic
partition overwrite; the merged partitions are checkpointed first so the
rewrite never reads the files it replaces. The store assumes a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.operators import forecasts as fc
from pickcast.operators.revisions import add_revisions, start_revisions
from pickcast.operators.reports import seasonal_naive
from pickcast.operators.volume import hourly_volume, zero_filled_volume
from pickcast.schemas import FORECAST
from pickcast.session import checkpoint_dir, work_path
from pickcast.sources.tables import Tables

PUBLISHED_SCHEMA = T.StructType(
    [f for f in FORECAST.fields if f.name != "work_date"]
    + [T.StructField("produced_at", T.TimestampType()), T.StructField("work_date", T.DateType())])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The published table with ``produced_at``."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path).select(*fc.FORECAST_COLUMNS, "produced_at")


def published_view(spark: SparkSession, path: str) -> DataFrame:
    """The published table's eight forecast columns."""
    return read_published(spark, path).select(*fc.FORECAST_COLUMNS)


def write_partitions(rows: DataFrame, path: str) -> None:
    """Overwrite the date partitions present in ``rows``; other dates stay as they are."""
    (rows.select(*[f.name for f in PUBLISHED_SCHEMA.fields]).repartition("work_date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("work_date").parquet(path))


def add_to_published(rows: DataFrame, path: str) -> None:
    """Add rows with new keys to the published table. No file that it has is read or rewritten."""
    (rows.select(*[f.name for f in PUBLISHED_SCHEMA.fields]).repartition("work_date")
         .write.mode("append").partitionBy("work_date").parquet(path))


def seed_published(spark: SparkSession, forecast: DataFrame, path: str) -> str:
    """Create a published table at ``path`` from existing forecast rows."""
    write_partitions(forecast.select(*fc.FORECAST_COLUMNS).withColumn(
        "produced_at", F.lit(None).cast("timestamp")), path)
    return path


def merge_into_published(spark: SparkSession, path: str, updates: DataFrame,
                         keep_minutes: bool = False) -> DataFrame:
    """Upsert ``updates`` (forecast columns plus ``produced_at``) into the table at ``path``.

    Only the dates the updates touch are read and rewritten. Applying the
    same updates again leaves the table unchanged.
    """
    checkpoint_dir(spark)
    touched = updates.select("work_date").distinct()
    current = read_published(spark, path).join(touched, "work_date", "left_semi")
    merged = fc.merge_forecasts(current, updates, keep_minutes=keep_minutes)
    write_partitions(merged.checkpoint(eager=True), path)
    return published_view(spark, path)


def _published_copy(spark: SparkSession, t: Tables, path: str | None) -> str:
    if path is not None:
        return path
    return seed_published(spark, t.forecast_case, work_path(spark, "forecast_case"))


def upsert_forecast(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the incoming forecast rows into the published table by key.

    Without ``target_path`` a copy of the published table is made in the work
    folder and merged into, leaving the source folder untouched.
    """
    t = Tables(spark, base_dir)
    path = _published_copy(spark, t, target_path)
    return merge_into_published(spark, path, t.forecast_updates)


def forecast_revision_history(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Every value that each forecast cell ever had, with the period it was valid, to show what planners saw at any moment.

    Without ``table_path`` a history is started in the work folder from the published forecasts.
    """
    t = Tables(spark, base_dir)
    if table_path is None:
        table_path = work_path(spark, "forecast_revisions")
        start_revisions(t.forecast_case, table_path)
    return add_revisions(spark, table_path, t.forecast_updates)


def labour_hours_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labour hours per site, day and equipment type, with missing minutes estimated from the forecast boxes."""
    return fc.labour_hours(Tables(spark, base_dir).forecast_case)


def publish_minute_placeholder(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """As ``upsert_forecast``, but published labour minutes are kept for existing keys."""
    t = Tables(spark, base_dir)
    path = _published_copy(spark, t, target_path)
    return merge_into_published(spark, path, t.forecast_updates, keep_minutes=True)


def conform_forecast_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming rows bound to the published table's columns by position and type."""
    t = Tables(spark, base_dir)
    target_schema = t.forecast_case.schema
    return fc.conform_to_target(spark.read.parquet(f"{base_dir.rstrip('/')}/forecast_updates.parquet"),
                                target_schema)


def forecast_update_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys arriving more than once in the incoming rows, and whether their copies disagree."""
    return fc.update_conflicts(Tables(spark, base_dir).forecast_updates)


def forecast_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per incoming run: rows, keys, dates and keys added or changed."""
    t = Tables(spark, base_dir)
    return fc.run_summary(t.forecast_updates, t.forecast_case)


def forecast_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily forecast totals per site and equipment."""
    return fc.daily_totals(Tables(spark, base_dir).forecast_case)


def forecast_coverage_gaps(spark: SparkSession, base_dir: str, start="2018-11-15", end="2018-12-31") -> DataFrame:
    """Forecast cells active sites should have but the table lacks."""
    t = Tables(spark, base_dir)
    return fc.coverage_gaps(t.forecast_case, t.sites, t.workdays, start, end)


def ordered_forecast_export(spark: SparkSession, base_dir: str, start="2018-12-17", end="2018-12-21",
                            out_path: str | None = None) -> DataFrame:
    """Write a date range of the published table as files sorted for labour planning.

    The sort range-partitions the rows, so part files follow each other in
    order; the returned frame reads them back in that order.
    """
    out_path = out_path or work_path(spark, "forecast_export")
    rows = fc.ordered_export(Tables(spark, base_dir).forecast_case, start, end)
    rows.write.mode("overwrite").parquet(out_path)
    order = ["work_date", "equip", "hour", "warehouse", "building"]
    return spark.read.schema(FORECAST).parquet(out_path).orderBy(*order)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published forecasts against actual box counts, per site and equipment."""
    t = Tables(spark, base_dir)
    scored = fc.actual_counts(t.case_history, t.forecast_case)
    return fc.accuracy_by_site(scored)


def forecast_vs_baseline(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Published forecasts scored against the seasonal naive baseline on shared cells."""
    t = Tables(spark, base_dir)
    filled = zero_filled_volume(hourly_volume(t.case_history, t.workdays, warehouse, building), t.workdays)
    return fc.skill_against_baseline(t.forecast_case, seasonal_naive(filled), warehouse, building)
