"""Structured Streaming jobs: the training table, forecast upserts, late-arrival alerts.

Each job reads files as they arrive in a folder, keeps its progress in a
checkpoint folder, and updates a keyed Parquet table per micro-batch through
``foreachBatch``. Aggregations run in update mode: each batch emits running
totals for the keys it touched, and the batch writer overwrites those keys,
so a batch replayed after a failure changes nothing. Restarting with the same
checkpoint resumes after the last committed batch.

``trigger_available_now`` processes everything present and stops (the way a
scheduled run consumes the day's arrivals); a continuously running query uses
a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.functions.columns import FORECAST_HOURS, HISTORY_HOURS, clamp_hour
from pickcast.operators.history import is_late
from pickcast.operators.volume import HOURLY_COLUMNS, calendar_features, kept_history
from pickcast.plans.publish import merge_into_published, published_view
from pickcast.schemas import CASE_HISTORY, FORECAST_UPDATES
from pickcast.streaming.keyed_table import create_table, read_table, upsert_batch
from pickcast.operators.joins import maybe_broadcast

VOLUME_SCHEMA = T.StructType([
    T.StructField("work_date", T.DateType()), T.StructField("equip", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    *[T.StructField(c, T.IntegerType()) for c in
      ["workday", "monthweek", "weekday", "monthday", "month", "year",
       "befvac", "aftvac", "befchrist", "aftchrist"]],
    T.StructField("boxes", T.LongType()), T.StructField("cube_total", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("warehouse", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("late_rows", T.LongType()),
    T.StructField("window_date", T.DateType()),
])


def _run(query_writer, available_now: bool):
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_hourly_volume(spark: SparkSession, source_dir: str, workdays: DataFrame, table_path: str,
                         checkpoint_path: str, warehouse: int = 3, building: int = 2,
                         files_per_batch: int = 1, available_now: bool = True):
    """Keep the training table current from history files as they arrive.

    No watermark: a box loaded days after its date still updates its cell.
    The aggregation state holds one running total per (date, equipment,
    hour) cell, which grows with the calendar, not with the boxes.
    """
    cal = maybe_broadcast(calendar_features(workdays))
    rows = (spark.readStream.schema(CASE_HISTORY).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    cells = kept_history(rows, warehouse, building).groupBy(
        "avail_date", "equip", clamp_hour("avail_hour", FORECAST_HOURS[0], HISTORY_HOURS[1]).alias("hour")).agg(
        F.count(F.lit(1)).alias("boxes"), F.sum("cube_inch").cast("long").alias("cube_total"))
    create_table(spark, table_path, VOLUME_SCHEMA, "work_date")

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        joined = batch.join(cal, batch["avail_date"] == cal["work_date"]).select(*HOURLY_COLUMNS)
        upsert_batch(spark, table_path, VOLUME_SCHEMA, joined, ["work_date", "equip", "hour"], "work_date")

    writer = (cells.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(write_batch))
    return _run(writer, available_now)


def read_stream_volume(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, VOLUME_SCHEMA).select(*HOURLY_COLUMNS)


def stream_forecast_updates(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                            files_per_batch: int = 1, available_now: bool = True):
    """Apply incoming forecast rows to the published table as they arrive.

    Per key the row with the latest ``produced_at`` wins across batches: the
    table stores ``produced_at``, and a row arriving later with an older
    ``produced_at`` loses the merge. The merge is stateless per batch.
    """
    updates = (spark.readStream.schema(FORECAST_UPDATES).option("maxFilesPerTrigger", files_per_batch)
               .parquet(source_dir))

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_into_published(spark, table_path, batch)

    writer = (updates.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(write_batch))
    return _run(writer, available_now)


def read_published_stream(spark: SparkSession, table_path: str) -> DataFrame:
    return published_view(spark, table_path)


def stream_late_alerts(spark: SparkSession, source_dir: str, table_path: str, checkpoint_path: str,
                       files_per_batch: int = 1, available_now: bool = True):
    """Per site and load hour: arriving rows, and those late for their availability date.

    No watermark: a row counts however late its file comes. The state holds one pair of
    counts per site and hour with arrivals, which grows with time, not with the boxes.
    """
    rows = (spark.readStream.schema(CASE_HISTORY).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    counts = (rows.groupBy("warehouse", F.window("loaded_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_late()).alias("late_rows")))
    create_table(spark, table_path, ALERT_SCHEMA, "window_date")

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        out = batch.select("warehouse", F.col("w.start").alias("window_start"), "rows", "late_rows",
                           F.to_date(F.col("w.start")).alias("window_date"))
        upsert_batch(spark, table_path, ALERT_SCHEMA, out, ["warehouse", "window_start"], "window_date")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(write_batch))
    return _run(writer, available_now)


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    return read_table(spark, table_path, ALERT_SCHEMA).select("warehouse", "window_start", "rows", "late_rows")
