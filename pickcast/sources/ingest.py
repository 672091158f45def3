"""Ingest of the raw box history: schema check, rejection rules, landing.

Accepted rows are landed partitioned by warehouse and month of availability.
A partition is one file, written by one task, unless it has many rows: those
are spread over as many files as they need, so that neither a large site's
tasks nor the number of files holds up the write. A rerun replaces the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.operators.joins import maybe_broadcast
from pickcast.schemas import CASE_HISTORY
from pickcast.sources.tables import check_schema

HISTORY_COLUMNS = [f.name for f in CASE_HISTORY.fields]
# Rows of a landed partition that one task writes to one file.
ROWS_PER_FILE = 1_000_000


def rejection_reason(known_site: F.Column) -> F.Column:
    """The first rule a history row breaks, or NULL when it is accepted."""
    return (F.when(F.col("avail_date").isNull(), F.lit("null_date"))
            .when(F.col("avail_hour").isNull() | ~F.col("avail_hour").between(0, 23), F.lit("bad_hour"))
            .when(~known_site, F.lit("unknown_site")))


def classify_history(history: DataFrame, sites: DataFrame) -> DataFrame:
    """History rows with ``reason``: NULL for accepted rows, else the first broken rule."""
    known = maybe_broadcast(sites.select("warehouse").distinct().withColumn("_known", F.lit(True)))
    rows = history.join(known, "warehouse", "left")
    return rows.select(*HISTORY_COLUMNS, rejection_reason(F.col("_known").isNotNull()).alias("reason"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def land_history(accepted: DataFrame, path: str) -> None:
    """Write accepted rows partitioned by warehouse and availability month, replacing ``path``."""
    parts = ["warehouse", "avail_month"]
    out = accepted.withColumn("avail_month", F.trunc("avail_date", "month"))
    files = out.groupBy(*parts).agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("_files"))
    large = maybe_broadcast(files.where("_files > 1"))
    salt = F.pmod(F.xxhash64(*HISTORY_COLUMNS), F.coalesce("_files", F.lit(1)))
    (out.join(large, parts, "left").withColumn("_file", salt).repartition(*parts, "_file").drop("_files", "_file")
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("warehouse", "avail_month").parquet(path))


def read_landed_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed history table back with its declared column types."""
    schema = T.StructType(CASE_HISTORY.fields + [T.StructField("avail_month", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS)


def ingest_history(spark: SparkSession, history: DataFrame, sites: DataFrame,
                   clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Check, classify and land the history; return (accepted, quarantined) as read back."""
    history = check_schema(history, CASE_HISTORY, "case_history")
    classified = classify_history(history, sites)
    land_history(accepted_rows(classified), clean_path)
    rejected_rows(classified).write.mode("overwrite").parquet(quarantine_path)
    return read_landed_history(spark, clean_path), spark.read.parquet(quarantine_path)
