"""The published forecast table: merging, validating, auditing and scoring it.

The table is keyed by (warehouse, building, work_date, hour, equip). Incoming
rows carry ``produced_at``; per key the latest produced row wins, whichever
batch brought it, and rows already published count as older than any update.
Merges are expressed as one partial aggregate per key over the union of the
touched target rows and the updates, so they are order-independent and
idempotent by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.functions.columns import FORECAST_HOURS, HISTORY_HOURS, clamp_hour
from pickcast.operators.joins import maybe_broadcast
from pickcast.operators.volume import kept_history
from pickcast.schemas import FORECAST, KEY_COLUMNS

FORECAST_COLUMNS = [f.name for f in FORECAST.fields]
VALUE_COLUMNS = [c for c in FORECAST_COLUMNS if c not in KEY_COLUMNS]


def _rank(order_col: str):
    """Order value of a row; published rows that came from no update rank below every update."""
    return F.coalesce(F.col(order_col), F.timestamp_seconds(F.lit(0)))


class DuplicateKeys(ValueError):
    """Updates repeat a key and give no column to order the copies by."""


def latest_per_key(rows: DataFrame, keys=KEY_COLUMNS, order_col: str = "produced_at",
                   values=None) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    NULL in ``order_col`` ranks lowest. Rows tied on key and order value are
    identical by contract, so any of them may be returned.
    """
    values = values or [c for c in rows.columns if c not in keys]
    rank = _rank(order_col)
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def merge_forecasts(target: DataFrame, updates: DataFrame, keys=KEY_COLUMNS,
                    order_col: str | None = "produced_at", keep_minutes: bool = False) -> DataFrame:
    """Insert new keys, overwrite matching keys, keep the rest.

    ``target`` may carry ``order_col`` (earlier merges) or not (treated as
    older than every update). With ``keep_minutes`` an overwritten key keeps
    the published ``minute_forecast`` and a new key gets 0.
    """
    cols = list(FORECAST_COLUMNS)
    if order_col is None:
        if updates.groupBy(*keys).count().where("count > 1").limit(1).count() > 0:
            raise DuplicateKeys("updates repeat a key; pass an ordering column")
        updates = updates.withColumn("produced_at", F.lit(None).cast("timestamp"))
        order_col = "produced_at"
    tgt = target if order_col in target.columns else target.withColumn(order_col, F.lit(None).cast("timestamp"))
    tagged_t = tgt.select(*cols, order_col, F.lit(True).alias("_published"),
                          F.col("minute_forecast").alias("_published_minutes"))
    tagged_u = updates.select(*cols, order_col, F.lit(False).alias("_published"),
                              F.lit(None).cast("int").alias("_published_minutes"))
    both = tagged_t.unionByName(tagged_u)
    # On equal order values an update outranks the published row, whatever
    # order the partial aggregates meet in.
    rank = F.struct(_rank(order_col).alias("at"), (~F.col("_published")).alias("is_update"))
    values = [c for c in cols if c not in keys] + [order_col, "_published"]
    agg = both.groupBy(*keys).agg(
        F.max_by(F.struct(*values), rank).alias("_row"),
        F.max("_published_minutes").alias("_old_minutes"))
    out = agg.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], "_old_minutes")
    if keep_minutes:
        out = out.withColumn("minute_forecast", F.when(
            F.col("_published"), F.col("minute_forecast")).otherwise(
            F.coalesce(F.col("_old_minutes"), F.lit(0))).cast("int"))
    return out.select(*cols, order_col)


def conform_to_target(rows: DataFrame, target_schema=FORECAST) -> DataFrame:
    """Bind the i-th column of ``rows`` to the i-th target column and cast to its type.

    Extra trailing columns are dropped. Casts run in ANSI mode, so a value
    that cannot be converted raises instead of becoming NULL.
    """
    fields = target_schema.fields
    if len(rows.columns) < len(fields):
        raise ValueError(f"{len(rows.columns)} columns cannot fill {len(fields)} target columns")
    src = rows.columns
    return rows.select(*[F.col(src[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def update_conflicts(updates: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """Keys that arrive more than once, with run counts and whether copies disagree."""
    versions = updates.groupBy(*keys, "boxes", "cube_total", "minute_forecast").agg(
        F.count(F.lit(1)).alias("n"), F.max("produced_at").alias("p"))
    runs = updates.select(*keys, "run_id").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_runs"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.max("p").alias("latest_produced"))
    dup = per_key.where(F.col("n_rows") >= 2).join(runs, list(keys))
    return dup.select(*keys, "n_rows", "n_runs", (F.col("n_versions") > 1).alias("conflicting"),
                      "latest_produced")


def run_summary(updates: DataFrame, published: DataFrame, keys=KEY_COLUMNS) -> DataFrame:
    """Per incoming run: rows, keys, dates, and how many keys it adds or changes."""
    pub = published.select(*keys, *[F.col(c).alias(f"_pub_{c}") for c in
                                     ("boxes", "cube_total", "minute_forecast")],
                           F.lit(True).alias("_present"))
    differs = ~(F.col("boxes").eqNullSafe(F.col("_pub_boxes"))
                & F.col("cube_total").eqNullSafe(F.col("_pub_cube_total"))
                & F.col("minute_forecast").eqNullSafe(F.col("_pub_minute_forecast")))
    rows = updates.join(pub, list(keys), "left")
    per_key = rows.groupBy("run_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("_present").isNotNull()).alias("present"),
        F.max(F.col("_present").isNotNull() & differs).alias("changed"),
        F.max("produced_at").alias("p"))
    return per_key.groupBy("run_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min("work_date").alias("first_date"),
        F.max("work_date").alias("last_date"),
        F.max("p").alias("produced_at"),
        F.count_if(~F.col("present")).alias("new_keys"),
        F.count_if(F.col("changed")).alias("changed_keys"))


def daily_totals(forecast: DataFrame) -> DataFrame:
    """Daily forecast totals per site and equipment, negatives included."""
    return forecast.groupBy("warehouse", "building", "work_date", "equip").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum("boxes").alias("boxes"),
        F.sum("cube_total").alias("cube_total"),
        F.sum("minute_forecast").cast("long").alias("minutes"))


def labour_hours(forecast: DataFrame) -> DataFrame:
    """Labour hours that the forecast needs per site, day and equipment type.

    Rows with minutes above 0 need those. For the others, minutes are boxes times the equipment type's rate: all
    filled-in minutes over all boxes of those rows. A type without such rows has no rate, so its hours are null
    where boxes need one.
    """
    filled, some = F.col("minute_forecast") > 0, F.col("boxes") > 0
    rates = forecast.where(filled & some).groupBy("equip").agg((F.sum("minute_forecast") / F.sum("boxes")).alias("rate"))
    rows = forecast.join(maybe_broadcast(rates), "equip", "left")
    needed = F.when(filled, 0.0).when(some, F.col("rate") * F.col("boxes")).otherwise(0.0)
    sums = rows.groupBy("warehouse", "building", "work_date", "equip").agg(
        F.sum("boxes").alias("boxes"), (F.sum(F.when(filled, F.col("minute_forecast")).otherwise(0)) / 60).alias("filled_hours"),
        F.when(F.count(needed) == F.count("*"), F.sum(needed) / 60).alias("estimated_hours"))
    return sums.withColumn("hours", F.col("filled_hours") + F.col("estimated_hours"))


def coverage_gaps(forecast: DataFrame, sites: DataFrame, workdays: DataFrame, start, end,
                  hours: tuple[int, int] = FORECAST_HOURS) -> DataFrame:
    """Expected forecast cells of active sites that the table does not hold."""
    spark = forecast.sparkSession
    active = maybe_broadcast(sites.where(F.col("is_active") == 1).select("warehouse", "building"))
    days = workdays.where(F.col("work_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                          ).select("work_date")
    hour_list = spark.range(hours[0], hours[1] + 1).select(F.col("id").cast("int").alias("hour"))
    equips = maybe_broadcast(forecast.select("equip").distinct())
    expected = active.crossJoin(maybe_broadcast(days)).crossJoin(F.broadcast(hour_list)).crossJoin(equips)
    missing = expected.join(forecast.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti")
    return missing.select(*KEY_COLUMNS)


def ordered_export(forecast: DataFrame, start, end) -> DataFrame:
    """Published rows of a date range in (date, equipment, hour, site, building) order."""
    rows = forecast.where(F.col("work_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.select(*FORECAST_COLUMNS).orderBy("work_date", "equip", "hour", "warehouse", "building")


def actual_counts(history: DataFrame, cells: DataFrame) -> DataFrame:
    """Box counts of the history for given (warehouse, building, work_date, hour, equip) cells.

    The history is first narrowed to the (site, building, date) triples the
    cells name, by a semi-join whose small side is size-checked, and counted
    per cell with a partial aggregate; cells with no boxes count 0.
    """
    days = maybe_broadcast(cells.select("warehouse", "building", F.col("work_date").alias("avail_date"))
                           .distinct())
    rows = kept_history(history, None, None).join(days, ["warehouse", "building", "avail_date"], "left_semi")
    counts = rows.groupBy(
        "warehouse", "building", F.col("avail_date").alias("work_date"), "equip",
        clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")).agg(
        F.count(F.lit(1)).alias("actual"))
    return cells.join(counts, KEY_COLUMNS, "left").withColumn(
        "actual", F.coalesce("actual", F.lit(0)).cast("long"))


def accuracy_by_site(scored: DataFrame) -> DataFrame:
    """Error, bias and totals of forecasts against actual counts per site and equipment."""
    err = F.col("boxes") - F.col("actual")
    return scored.groupBy("warehouse", "equip").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("boxes").alias("total_forecast"),
        F.sum("actual").cast("long").alias("total_actual"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"))


def skill_against_baseline(forecast: DataFrame, baseline: DataFrame, warehouse: int = 3,
                           building: int = 2) -> DataFrame:
    """Model and baseline mean absolute error per equipment on shared cells."""
    fc = forecast.where((F.col("warehouse") == warehouse) & (F.col("building") == building)).select(
        "work_date", "hour", "equip", F.col("boxes").alias("forecast"))
    base = baseline.where(F.col("baseline").isNotNull()).select(
        "work_date", "hour", "equip", F.col("boxes").alias("actual"), "baseline")
    cells = fc.join(base, ["work_date", "hour", "equip"])
    agg = cells.groupBy("equip").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"))
    skill = F.when(F.col("baseline_mae") != 0, 1 - F.col("model_mae") / F.col("baseline_mae"))
    return agg.select("equip", "n", "model_mae", "baseline_mae", skill.alias("skill"))
