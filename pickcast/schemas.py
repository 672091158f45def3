"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

KEY_COLUMNS = ["warehouse", "building", "work_date", "hour", "equip"]

CALENDAR_FEATURES = ["workday", "monthweek", "weekday", "monthday", "month",
                     "befvac", "aftvac", "befchrist", "aftchrist"]

# Hour plus the nine calendar columns: the predictors of the flat sample files.
FILE_PREDICTORS = ["hour"] + CALENDAR_FEATURES

# Hour, calendar columns and year: the numeric predictors of the hourly models.
NUMERIC_PREDICTORS = ["hour", "workday", "monthweek", "weekday", "monthday", "month",
                      "year", "befvac", "aftvac", "befchrist", "aftchrist"]

CASE_HISTORY = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("warehouse", T.LongType()),
    T.StructField("building", T.IntegerType()),
    T.StructField("equip", T.StringType()),
    T.StructField("avail_date", T.DateType()),
    T.StructField("avail_hour", T.IntegerType()),
    T.StructField("two_day", T.IntegerType()),
    T.StructField("cube_inch", T.LongType()),
    T.StructField("cutoff_group", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SITES = T.StructType([
    T.StructField("warehouse", T.LongType()),
    T.StructField("building", T.IntegerType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("is_active", T.IntegerType()),
])

WORKDAYS = T.StructType(
    [T.StructField("work_date", T.DateType())]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_FEATURES])

HOLIDAYS = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("is_christmas", T.IntegerType()),
    T.StructField("holiday_name", T.StringType()),
])

FORECAST_HOURS = T.StructType([T.StructField("hour", T.IntegerType())])

EQUIPMENT_TYPES = T.StructType([T.StructField("equip", T.StringType())])

FORECAST = T.StructType([
    T.StructField("warehouse", T.LongType()),
    T.StructField("building", T.IntegerType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("equip", T.StringType()),
    T.StructField("boxes", T.DoubleType()),
    T.StructField("cube_total", T.DoubleType()),
    T.StructField("minute_forecast", T.IntegerType()),
])

FORECAST_UPDATES = T.StructType(FORECAST.fields + [
    T.StructField("run_id", T.LongType()),
    T.StructField("produced_at", T.TimestampType()),
])

VOLUME_SAMPLES = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in FILE_PREDICTORS + ["boxes"]])

VOLUME_FUTURE = T.StructType([T.StructField(c, T.IntegerType()) for c in FILE_PREDICTORS])

TABLES = {
    "case_history": CASE_HISTORY,
    "sites": SITES,
    "workdays": WORKDAYS,
    "holidays": HOLIDAYS,
    "forecast_hours": FORECAST_HOURS,
    "equipment_types": EQUIPMENT_TYPES,
    "forecast_case": FORECAST,
    "forecast_updates": FORECAST_UPDATES,
    "volume_samples": VOLUME_SAMPLES,
    "volume_future": VOLUME_FUTURE,
}
