"""Every value that a forecast cell ever had, with the period in which it was valid.

The history is stored as Parquet, partitioned by ``work_date``. Adding revisions rewrites the dates that they touch: each
version of a cell ends where the next one begins. Adding the same revisions again changes nothing. The store assumes a
single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.operators.forecasts import FORECAST_COLUMNS
from pickcast.schemas import FORECAST, KEY_COLUMNS
from pickcast.session import checkpoint_dir

PERIODS = [T.StructField("version", T.IntegerType()), T.StructField("run_id", T.LongType()),
           T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())]
STORED = T.StructType([*(f for f in FORECAST.fields if f.name != "work_date"), *PERIODS, FORECAST["work_date"]])
REVISION_COLUMNS = [*FORECAST_COLUMNS, *(f.name for f in PERIODS)]


def with_periods(rows: DataFrame) -> DataFrame:
    """Number each cell's versions by ``valid_from``, null first, and end each one where the next begins.

    Rows that share a cell and ``valid_from`` are one version.
    """
    order = Window.partitionBy(*KEY_COLUMNS).orderBy(F.col("valid_from").asc_nulls_first())
    return rows.dropDuplicates([*KEY_COLUMNS, "valid_from"]).withColumns({
        "version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order)}).select(*REVISION_COLUMNS)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path).select(*REVISION_COLUMNS)


def _write(rows: DataFrame, path: str) -> None:
    (rows.select(*STORED.names).repartition("work_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("work_date").parquet(path))


def start_revisions(forecast: DataFrame, path: str) -> None:
    """Begin a history with forecasts whose time and run are not known."""
    unknown = {"run_id": F.lit(None).cast("long"), "valid_from": F.lit(None).cast("timestamp")}
    _write(with_periods(forecast.withColumns(unknown)), path)


def add_revisions(spark: SparkSession, path: str, updates: DataFrame) -> DataFrame:
    """Add forecast rows with ``run_id`` and ``produced_at`` as versions; also ones older than those stored."""
    checkpoint_dir(spark)
    new = updates.withColumnRenamed("produced_at", "valid_from").select(*FORECAST_COLUMNS, "run_id", "valid_from")
    known = read_revisions(spark, path).join(new.select("work_date").distinct(), "work_date", "left_semi")
    _write(with_periods(known.select(*new.columns).unionByName(new)).checkpoint(), path)
    return read_revisions(spark, path)


def valid_at(revisions: DataFrame, moment) -> DataFrame:
    """The forecasts that planners saw at a moment."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    return revisions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))).select(*FORECAST_COLUMNS)
