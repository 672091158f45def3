"""Box-history maintenance and monitoring: versions, repeats, lateness, quality.

The extract re-sends boxes (same ``case_id``, later ``loaded_at``) and repeats
rows exactly; some rows arrive days after the day they describe. These
operators expose and resolve that. All are aggregations whose partial
(map-side) step collapses hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.functions.columns import (
    FORECAST_HOURS, HISTORY_HOURS, KNOWN_GROUPS, clamp_hour, forecast_run_time, utc_date)
from pickcast.operators.joins import maybe_broadcast, with_calendar
from pickcast.operators.volume import (
    HOURLY_COLUMNS, calendar_features, hourly_volume, kept_history)
from pickcast.schemas import CASE_HISTORY

HISTORY_COLUMNS = [f.name for f in CASE_HISTORY.fields]


# The order that picks one version of a box: latest load first, then the
# remaining columns, larger before smaller and values before NULL, so equal-time
# versions resolve the same way on every run (and on every task retry).
VERSION_ORDER = ["loaded_at", "warehouse", "building", "equip", "avail_date", "avail_hour",
                 "two_day", "cube_inch", "cutoff_group"]


def latest_cases(history: DataFrame) -> DataFrame:
    """The most recently loaded version of every ``case_id``.

    The greatest row in ``VERSION_ORDER`` per box, as a ``max`` over one
    struct: a partial aggregate, so a box re-sent many times is reduced on
    each partition before the shuffle. Exact repeats count once.
    """
    picked = history.groupBy("case_id").agg(F.max(F.struct(*VERSION_ORDER)).alias("row"))
    return picked.select("case_id", *[F.col(f"row.{c}").alias(c) for c in HISTORY_COLUMNS if c != "case_id"])


def hourly_volume_latest(history: DataFrame, workdays: DataFrame, warehouse: int = 3,
                         building: int = 2) -> DataFrame:
    """The production training table counted over the latest version of each box.

    Equal to ``hourly_volume`` over ``latest_cases``, without shuffling whole
    rows of the full history by ``case_id``: only the head of the version order,
    ``(loaded_at, warehouse, building)``, is aggregated per box over the full
    history. Boxes whose winning version lies at the site are joined back to the
    site's rows of that load time, the rest of the order picks one of them, and
    the hour and cutoff-group rules are applied to that one version.
    """
    head = VERSION_ORDER[:3]
    newest = (history.groupBy("case_id").agg(F.max(F.struct(*head)).alias("w"))
              .where((F.col("w.warehouse") == F.lit(warehouse)) & (F.col("w.building") == F.lit(building)))
              .select("case_id", F.col("w.loaded_at").alias("newest")))
    at_site = history.where((F.col("warehouse") == F.lit(warehouse)) & (F.col("building") == F.lit(building)))
    # Joined on case_id alone, so a shuffled join's partitioning serves the per-box
    # pick. No row of a box is later than its newest, so ">=" keeps exactly the
    # rows at that time; as a range test it stays out of the join keys.
    current = at_site.join(newest, "case_id").where(F.col("loaded_at") >= F.col("newest"))
    one_per_box = current.groupBy("case_id").agg(F.max(F.struct(*VERSION_ORDER[3:])).alias("r"))
    rows = kept_history(one_per_box.select("case_id", "r.*"), None, None)
    cells = rows.groupBy(
        "avail_date", "equip",
        clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")).agg(
        F.count(F.lit(1)).alias("boxes"), F.sum("cube_inch").cast("long").alias("cube_total"))
    return with_calendar(cells, calendar_features(workdays), "avail_date").select(*HOURLY_COLUMNS)


def duplicate_cases(history: DataFrame) -> DataFrame:
    """Boxes that occur in two or more rows, with row and version counts.

    Versions are distinct whole rows (NULL equal to NULL): rows are first
    counted per distinct row, then per box, two partial aggregates in a row.
    """
    versions = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_box = versions.groupBy("case_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    return per_box.where(F.col("n_rows") >= 2).select(
        "case_id", "n_rows", "n_versions", "first_loaded", "last_loaded")


def _on_calendar(history: DataFrame, workdays: DataFrame) -> DataFrame:
    """History with ``on_calendar``: true when ``avail_date`` is a working day."""
    cal = maybe_broadcast(workdays.select(F.col("work_date").alias("avail_date"),
                                          F.lit(True).alias("on_calendar")))
    return history.join(cal, "avail_date", "left")


def quality_report(history: DataFrame, workdays: DataFrame) -> DataFrame:
    """Data-quality counts per site and UTC load date."""
    rows = _on_calendar(history, workdays)
    cnt = F.count_if
    return rows.groupBy("warehouse", utc_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        cnt(F.col("avail_date").isNull()).alias("null_date"),
        cnt(F.col("avail_date").isNotNull() & F.col("on_calendar").isNull()).alias("off_calendar"),
        cnt(F.col("avail_hour").isNull()).alias("null_hour"),
        cnt(F.col("avail_hour").isNotNull() & ~F.col("avail_hour").between(*HISTORY_HOURS)).alias("outside_hours"),
        cnt(F.col("equip").isNull()).alias("null_equip"),
        cnt(F.col("cube_inch").isNull()).alias("null_cube"),
        cnt(F.col("cube_inch") <= 0).alias("nonpositive_cube"),
        cnt(F.col("cutoff_group").isNull()).alias("null_group"),
        cnt(F.col("cutoff_group").isNotNull() & ~F.col("cutoff_group").isin(list(KNOWN_GROUPS))).alias("odd_group"))


def off_calendar(history: DataFrame, workdays: DataFrame) -> DataFrame:
    """History rows the calendar join drops, per site and date (NULL dates excluded)."""
    cal = maybe_broadcast(workdays.select(F.col("work_date").alias("avail_date")))
    dropped = history.where(F.col("avail_date").isNotNull()).join(cal, "avail_date", "left_anti")
    return dropped.groupBy("warehouse", "avail_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("cube_inch").cast("long").alias("cube_total"))


def is_late(loaded_at="loaded_at", avail_date="avail_date"):
    """True when a row was loaded after the forecast run (06:00 UTC) of its day."""
    return F.col(avail_date).isNotNull() & (F.col(loaded_at) > forecast_run_time(avail_date))


def late_volume(history: DataFrame) -> DataFrame:
    """Per site and day: boxes, boxes loaded after the morning run, and their share."""
    rows = history.where(F.col("avail_date").isNotNull())
    agg = rows.groupBy("warehouse", "avail_date").agg(
        F.count(F.lit(1)).alias("boxes"), F.count_if(is_late()).alias("late_boxes"))
    return agg.select("*", (F.col("late_boxes") / F.col("boxes")).alias("late_share"))


def late_restatements(history: DataFrame, workdays: DataFrame, warehouse: int = 3,
                      building: int = 2) -> DataFrame:
    """Training-table cells whose counts changed after the forecast morning.

    Morning and final counts come from one aggregation pass: the morning
    count only takes rows loaded before 06:00 UTC on their day.
    """
    rows = kept_history(history, warehouse, building)
    morning = F.col("loaded_at") < forecast_run_time("avail_date")
    cells = rows.groupBy(
        "avail_date", "equip",
        clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")).agg(
        F.count_if(morning).alias("morning_boxes"),
        F.count(F.lit(1)).alias("final_boxes"),
        F.sum(F.when(morning, F.col("cube_inch"))).cast("long").alias("morning_cube"),
        F.sum("cube_inch").cast("long").alias("final_cube"))
    changed = cells.where((F.col("morning_boxes") != F.col("final_boxes"))
                          | ~F.col("morning_cube").eqNullSafe(F.col("final_cube")))
    cal = workdays.select("work_date")
    return with_calendar(changed, cal, "avail_date").select(
        "work_date", "equip", "hour", "morning_boxes", "final_boxes",
        (F.col("final_boxes") - F.col("morning_boxes")).alias("late_boxes"),
        "morning_cube", "final_cube")


def hourly_volume_asof(history: DataFrame, workdays: DataFrame, cutoff,
                       warehouse: int = 3, building: int = 2) -> DataFrame:
    """The training table as it looked at ``cutoff``: rows loaded later are ignored."""
    seen = history.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp"))
    return hourly_volume(seen, workdays, warehouse, building)


def distinct_cases_by_month(history: DataFrame, precision: int = 14) -> DataFrame:
    """Rows and approximately distinct boxes per site and month, from one sketch per group.

    A sketch lists the hashes of a small group, so small counts come out exact; the standard error of large
    ones is about 1.04 / sqrt(2 ** ``precision``).
    """
    return history.where(F.col("avail_date").isNotNull()).groupBy(
        "warehouse", F.trunc("avail_date", "month").alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("case_id", F.lit(precision))).alias("distinct_cases"))


def box_size_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of box volume per equipment type."""
    rows = history.where(F.col("cube_inch").isNotNull())
    q = F.percentile_approx("cube_inch", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = rows.groupBy("equip").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("equip", "n", *[F.col("q")[i].cast("long").alias(name)
                                      for i, name in enumerate(["q25", "q50", "q75", "q99"])])


MOST_TIMES_TYPICAL = 1000


def repaired_history(history: DataFrame) -> DataFrame:
    """The history with ``reason`` and ``repaired_cube`` for boxes whose volume can't be right; both are null for others.

    The typical volume of an equipment type is the median of its positive volumes. Missing volumes, those of 0 or
    below, and those above a thousand times the typical one are to be replaced by it.
    """
    typical = history.where(F.col("cube_inch") > 0).groupBy(F.col("equip").alias("_equip")).agg(
        F.percentile("cube_inch", 0.5).alias("_typical"))
    rows = history.join(maybe_broadcast(typical), F.col("equip").eqNullSafe(F.col("_equip")), "left")
    reason = (F.when(F.col("cube_inch").isNull(), "missing").when(F.col("cube_inch") <= 0, "not positive")
              .when(F.col("cube_inch") > MOST_TIMES_TYPICAL * F.col("_typical"), "too large"))
    return rows.withColumn("reason", reason).withColumn(
        "repaired_cube", F.when(F.col("reason").isNotNull(), F.col("_typical"))).drop("_equip", "_typical")
