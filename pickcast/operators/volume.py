"""Hourly box volume tables: the training data of the forecast models.

The history is filtered and aggregated *before* it meets the calendar. The
aggregate key (date, equipment, clamped hour) is bounded by the calendar, not
by the number of boxes, so the partial (map-side) aggregate collapses even a
site that holds a third of all rows before anything is shuffled. The calendar
join then runs on the small aggregate, and the calendar itself is broadcast
only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickcast.functions.columns import (
    EXCLUDED_GROUPS, HISTORY_HOURS, NOTEBOOK_HOURS, FORECAST_HOURS, clamp_hour, forecast_run_time,
    kept_group)
from pickcast.operators.joins import maybe_broadcast, with_calendar
from pickcast.schemas import CALENDAR_FEATURES

CALENDAR_COLUMNS = ["workday", "monthweek", "weekday", "monthday", "month", "year",
                    "befvac", "aftvac", "befchrist", "aftchrist"]

HOURLY_COLUMNS = ["work_date", "equip", "hour"] + CALENDAR_COLUMNS + ["boxes", "cube_total"]


def kept_history(history: DataFrame, warehouse: int | None = 3, building: int | None = 2,
                 hours: tuple[int, int] = HISTORY_HOURS, excluded=EXCLUDED_GROUPS,
                 equip: str | None = None, case_insensitive: bool = False) -> DataFrame:
    """Rows of the box history that count toward volume.

    Site and building equality, an inclusive hour range, and cutoff groups
    that are present and not excluded. Every kept row counts, repeats
    included; the two-day flag has no bearing.
    """
    cond = F.col("avail_hour").between(hours[0], hours[1]) & kept_group(
        "cutoff_group", excluded, case_insensitive)
    if warehouse is not None:
        cond = cond & (F.col("warehouse") == F.lit(warehouse))
    if building is not None:
        cond = cond & (F.col("building") == F.lit(building))
    if equip is not None:
        cond = cond & (F.col("equip") == F.lit(equip))
    return history.where(cond)


def calendar_features(workdays: DataFrame) -> DataFrame:
    """The calendar with ``year`` added, in training-table column order."""
    return workdays.select("work_date", *[
        F.year("work_date").cast("int").alias("year") if c == "year" else F.col(c)
        for c in CALENDAR_COLUMNS])


def aggregate_volume(rows: DataFrame, keys: list, with_cube: bool = True) -> DataFrame:
    """Box count and cube sum per key; the cube sum is NULL when every cube is NULL."""
    aggs = [F.count(F.lit(1)).alias("boxes")]
    if with_cube:
        aggs.append(F.sum("cube_inch").cast("long").alias("cube_total"))
    return rows.groupBy(*keys).agg(*aggs)


def volume_by_cell(history: DataFrame, warehouse: int | None = 3, building: int | None = 2,
                   case_insensitive: bool = False, site_keys: bool = False) -> DataFrame:
    """Counts per (date, equipment, clamped hour) before the calendar join."""
    rows = kept_history(history, warehouse, building, case_insensitive=case_insensitive)
    equip = (F.upper(F.rtrim("equip")) if case_insensitive else F.col("equip")).alias("equip")
    keys = (["warehouse", "building"] if site_keys else []) + [
        "avail_date", equip, clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")]
    return aggregate_volume(rows, keys)


def hourly_volume(history: DataFrame, workdays: DataFrame, warehouse: int = 3,
                  building: int = 2, case_insensitive: bool = False) -> DataFrame:
    """Production training table of one site and building.

    One row per (working day, equipment, clamped hour) with at least one box:
    calendar predictors, ``boxes`` (row count) and ``cube_total`` (cube sum).
    Hours 1-5 fold into 6; hour 0 and hours after 16 are dropped; rows on
    dates outside the calendar are dropped by the inner join.
    """
    cells = volume_by_cell(history, warehouse, building, case_insensitive)
    joined = with_calendar(cells, calendar_features(workdays), "avail_date")
    return joined.select(*HOURLY_COLUMNS)


def active_site_buildings(sites: DataFrame) -> DataFrame:
    """Active sites with the building listed for them."""
    return sites.where(F.col("is_active") == 1).select("warehouse", "building")


def hourly_volume_sites(history: DataFrame, workdays: DataFrame, sites: DataFrame) -> DataFrame:
    """The production training table of every active site at once.

    History rows join their site's listed building before aggregating, so the
    shuffle carries only (site, date, equipment, hour) partial counts.
    """
    active = maybe_broadcast(active_site_buildings(sites))
    rows = kept_history(history, None, None).join(active, ["warehouse", "building"], "left_semi")
    keys = ["warehouse", "building", "avail_date", "equip",
            clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")]
    cells = aggregate_volume(rows, keys)
    joined = with_calendar(cells, calendar_features(workdays), "avail_date")
    return joined.select("warehouse", "building", *HOURLY_COLUMNS)


def equipment_volume(history: DataFrame, workdays: DataFrame, warehouse: int = 3,
                     building: int = 2, equip: str = "PALLETJACK",
                     hours: tuple[int, int] = NOTEBOOK_HOURS) -> DataFrame:
    """Notebook training table: hourly boxes of one equipment type, hours 7-16."""
    rows = kept_history(history, warehouse, building, hours=hours, equip=equip)
    cells = aggregate_volume(rows, ["avail_date", F.col("avail_hour").alias("hour")], with_cube=False)
    joined = with_calendar(cells, calendar_features(workdays), "avail_date")
    return joined.select("work_date", "hour", *CALENDAR_COLUMNS, "boxes")


def order_history(volume: DataFrame) -> DataFrame:
    """A training table by date, then hour, then equipment type, null first."""
    return volume.orderBy("work_date", "hour", "equip")


def zero_filled_volume(volume: DataFrame, workdays: DataFrame,
                       hours: tuple[int, int] = FORECAST_HOURS) -> DataFrame:
    """Every (working day, hour, equipment) cell of a training table's span.

    Cells without boxes get 0 boxes and 0 cube. The grid is dates x hours x
    equipment types, all bounded by the calendar; it is built from small
    distinct sets, then joined to the counts by key.
    """
    present = volume.where(F.col("equip").isNotNull())
    span = present.agg(F.min("work_date").alias("lo"), F.max("work_date").alias("hi"))
    dates = calendar_features(workdays).join(
        F.broadcast(span), F.col("work_date").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    equips = present.select("equip").distinct()
    hour_list = volume.sparkSession.range(hours[0], hours[1] + 1).select(F.col("id").cast("int").alias("hour"))
    grid = dates.crossJoin(F.broadcast(hour_list)).crossJoin(maybe_broadcast(equips))
    counts = present.select("work_date", "equip", "hour", "boxes", "cube_total")
    filled = grid.join(counts, ["work_date", "equip", "hour"], "left")
    missing = F.col("boxes").isNull()
    return filled.select(
        "work_date", "equip", "hour", *CALENDAR_COLUMNS,
        F.coalesce("boxes", F.lit(0)).cast("long").alias("boxes"),
        F.when(missing, F.lit(0)).otherwise(F.col("cube_total")).cast("long").alias("cube_total"))


def hourly_volume_at_runs(history: DataFrame, workdays: DataFrame, run_days: list, warehouse: int = 3,
                          building: int = 2) -> DataFrame:
    """One site's training table as each forecast run in ``run_days`` saw it.

    The table of run day ``d`` counts the rows loaded by ``d``'s forecast run
    (06:00 UTC) and dated before ``d``; it has the training-table columns
    plus ``run_day``. A row known at one run stays known at every later run,
    so each row is tagged with the first run day that sees it and aggregated
    once by (first run day, cell). Each run day then sums the cells first seen
    on or before it: the output is bounded by cells x run days, and the
    history is read once whatever the number of days.
    """
    days = sorted(run_days)
    rows = kept_history(history, warehouse, building)
    first_seen = F.lit(None).cast("date")
    for d in reversed(days):
        day = F.lit(d).cast("date")
        known = (F.col("loaded_at") <= forecast_run_time(day)) & (F.col("avail_date") < day)
        first_seen = F.when(known, day).otherwise(first_seen)
    tagged = rows.withColumn("first_run", first_seen).where(F.col("first_run").isNotNull())
    cells = aggregate_volume(tagged, [
        "first_run", "avail_date", "equip",
        clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")])
    spark = history.sparkSession
    run_table = maybe_broadcast(spark.createDataFrame([(d,) for d in days], "run_day date"))
    per_run = (cells.join(run_table, F.col("first_run") <= F.col("run_day"))
               .groupBy("run_day", "avail_date", "equip", "hour")
               .agg(F.sum("boxes").cast("long").alias("boxes"),
                    F.sum("cube_total").cast("long").alias("cube_total")))
    joined = with_calendar(per_run, calendar_features(workdays), "avail_date")
    return joined.select("run_day", *HOURLY_COLUMNS)


RECENT_DAYS = (1, 5, 20)


def recent_counts(history: DataFrame, workdays: DataFrame, sites: DataFrame) -> DataFrame:
    """Boxes of the last working days per site, equipment type, hour and day, as known on the morning of that day.

    A box counts for each of the working days after its own, up to the longest span, whose forecast run comes
    after the box was loaded. Boxes are first counted by cell and first day that can know them, so only counts are spread.
    """
    active = maybe_broadcast(active_site_buildings(sites))
    rows = kept_history(history, None, None).join(active, ["warehouse", "building"], "left_semi")
    known_from = F.date_add(F.to_date(F.col("loaded_at") - F.expr("interval 6 hours")), 1)
    cells = rows.groupBy("warehouse", "equip", clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour"),
                         "avail_date", known_from.alias("known_from")).agg(F.count("*").alias("n"))
    numbered = workdays.select("work_date", F.row_number().over(Window.orderBy("work_date")).alias("day"))
    own = maybe_broadcast(numbered.select(F.col("work_date").alias("avail_date"), F.col("day").alias("own_day")))
    spread = cells.join(own, "avail_date").withColumn("after", F.explode(F.sequence(F.lit(1), F.lit(max(RECENT_DAYS)))))
    seen = spread.withColumn("day", F.col("own_day") + F.col("after")).join(maybe_broadcast(numbered), "day").where("work_date >= known_from")
    return seen.groupBy("warehouse", "equip", "hour", "work_date").agg(
        *(F.sum(F.when(F.col("after") <= d, F.col("n")).otherwise(0)).alias(f"boxes_{d}d") for d in RECENT_DAYS))


def with_recent_volume(volume: DataFrame, recent: DataFrame) -> DataFrame:
    """The training table of all sites with the counts of ``recent_counts``, 0 where there are none."""
    keys = ["warehouse", "equip", "hour", "work_date"]
    counts = recent.select(*(F.col(k).alias(f"_{k}") for k in keys), *(f"boxes_{d}d" for d in RECENT_DAYS))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return volume.join(counts, same, "left").drop(*(f"_{k}" for k in keys)).fillna(0, [f"boxes_{d}d" for d in RECENT_DAYS])


__all__ = ["CALENDAR_COLUMNS", "CALENDAR_FEATURES", "HOURLY_COLUMNS", "kept_history",
           "calendar_features", "aggregate_volume", "volume_by_cell", "hourly_volume",
           "active_site_buildings", "hourly_volume_sites", "order_history", "equipment_volume", "zero_filled_volume",
           "hourly_volume_at_runs", "recent_counts", "with_recent_volume"]
