"""Business calendar: working days and their nine features.

``build_calendar`` derives the calendar from a holiday list for any span. Day
rows come from a distributed ``range``; neighbouring working days are found
with windows partitioned by year (so no window sees the whole span at once),
with the year boundaries patched from a one-row-per-year summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickcast.operators.joins import maybe_broadcast

CALENDAR_OUTPUT = ["work_date", "workday", "monthweek", "weekday", "monthday", "month",
                   "befvac", "aftvac", "befchrist", "aftchrist"]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def date_span(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar date from ``start`` to ``end`` inclusive, as ``day``."""
    start, end = _as_date(start), _as_date(end)
    n = (end - start).days + 1
    return spark.range(0, max(n, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def _neighbours(events: DataFrame) -> DataFrame:
    """Add the previous and next working day (strictly before / after each event).

    ``events`` has ``day``, ``is_work`` and ``yr``. Windows run per year; the
    first and last events of a year borrow from the neighbouring years'
    summaries.
    """
    work_day = F.when(F.col("is_work"), F.col("day"))
    by_year = Window.partitionBy("yr").orderBy("day")
    before = by_year.rowsBetween(Window.unboundedPreceding, -1)
    after = by_year.rowsBetween(1, Window.unboundedFollowing)
    within = events.select(
        "*",
        F.max(work_day).over(before).alias("prev_in_year"),
        F.min(work_day).over(after).alias("next_in_year"))
    years = events.where("is_work").groupBy("yr").agg(
        F.min("day").alias("first_work"), F.max("day").alias("last_work"))
    # One row per year: the last working day of any earlier year and the first of any later one.
    all_years = Window.orderBy("yr")
    edges = years.select(
        "yr",
        F.max("last_work").over(all_years.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_year_last"),
        F.min("first_work").over(all_years.rowsBetween(1, Window.unboundedFollowing)).alias("next_year_first"))
    joined = within.join(maybe_broadcast(edges), "yr", "left")
    return joined.select(
        "*",
        F.coalesce("prev_in_year", "prev_year_last").alias("prev_work"),
        F.coalesce("next_in_year", "next_year_first").alias("next_work"))


def build_calendar(spark: SparkSession, holidays: DataFrame, start="2016-01-01",
                   end="2019-12-31") -> DataFrame:
    """Working days of a span with workday, monthweek, weekday, monthday, month
    and the before/after holiday and Christmas flags.

    A working day is Monday to Friday and not a holiday. ``befvac`` is 1 when a
    holiday lies strictly between the day and the next working day of the
    span (0 for the last working day); ``aftvac`` likewise with the previous
    working day. The Christmas flags restrict this to ``is_christmas = 1``.
    """
    start_d, end_d = _as_date(start), _as_date(end)
    hol = maybe_broadcast(holidays.where(F.col("holiday_date").between(F.lit(start_d), F.lit(end_d)))
                          .select(F.col("holiday_date").alias("day"), "is_christmas"))
    days = date_span(spark, start_d, end_d)
    work = (days.join(hol, "day", "left_anti")
            .where(F.dayofweek("day").between(2, 6))
            .select("day", F.lit(True).alias("is_work"), F.lit(0).alias("is_christmas")))
    events = work.unionByName(hol.select("day", F.lit(False).alias("is_work"), "is_christmas"))
    events = events.withColumn("yr", F.year("day"))
    near = _neighbours(events)
    # Each holiday marks the working day before it and the one after it, when both exist.
    marks = near.where(~F.col("is_work") & F.col("prev_work").isNotNull() & F.col("next_work").isNotNull())
    before = marks.groupBy(F.col("prev_work").alias("day")).agg(
        F.lit(1).alias("befvac"), F.max("is_christmas").alias("befchrist"))
    after = marks.groupBy(F.col("next_work").alias("day")).agg(
        F.lit(1).alias("aftvac"), F.max("is_christmas").alias("aftchrist"))
    by_month = Window.partitionBy(F.year("day"), F.month("day")).orderBy("day")
    cal = (work.select("day")
           .join(before, "day", "left").join(after, "day", "left")
           .select(
               F.col("day").alias("work_date"),
               F.row_number().over(by_month).cast("int").alias("workday"),
               F.ceil(F.dayofmonth("day") / F.lit(7.0)).cast("int").alias("monthweek"),
               F.dayofweek("day").cast("int").alias("weekday"),
               F.dayofmonth("day").cast("int").alias("monthday"),
               F.month("day").cast("int").alias("month"),
               F.coalesce("befvac", F.lit(0)).cast("int").alias("befvac"),
               F.coalesce("aftvac", F.lit(0)).cast("int").alias("aftvac"),
               F.coalesce("befchrist", F.lit(0)).cast("int").alias("befchrist"),
               F.coalesce("aftchrist", F.lit(0)).cast("int").alias("aftchrist")))
    return cal


def calendar_since(workdays: DataFrame, start) -> DataFrame:
    """All calendar rows on or after ``start``."""
    return workdays.where(F.col("work_date") >= F.lit(_as_date(start)))


def preview(df: DataFrame, order_by: list[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def calendar_preview(workdays: DataFrame, start="2018-01-01", n: int = 6) -> DataFrame:
    """The first six working days on or after ``start`` with all features."""
    return preview(calendar_since(workdays, start), ["work_date"], n).select(*CALENDAR_OUTPUT)
