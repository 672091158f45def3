"""A Parquet table updated in place by key, one micro-batch at a time.

Each batch carries complete new values for its keys (streaming aggregates in
update mode emit running totals), so writing a batch twice gives the same
table: replays after a restart are harmless. Only the partitions a batch
touches are read, merged and rewritten (dynamic partition overwrite); the
merged rows are checkpointed first so the rewrite never reads the files it
replaces. One writer per table is assumed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.session import checkpoint_dir


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> None:
    """Create an empty table at ``path`` unless one is already there (a restart)."""
    if not table_exists(spark, path, schema):
        spark.createDataFrame([], schema).write.partitionBy(partition_col).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def upsert_batch(spark: SparkSession, path: str, schema: T.StructType, batch: DataFrame,
                 keys: list[str], partition_col: str) -> None:
    """Replace the rows of ``batch``'s keys (and add new keys) in the table at ``path``.

    The batch is read three times, so it is kept meanwhile: a stream would aggregate its rows anew each time.
    """
    checkpoint_dir(spark)
    cols = [f.name for f in schema.fields]
    batch = batch.select(*cols).persist()
    touched = batch.select(partition_col).distinct()
    current = read_table(spark, path, schema).join(touched, partition_col, "left_semi")
    new = batch.select(*(F.col(k).alias(f"_{k}") for k in keys))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))  # a missing equipment type is a key too
    merged = current.join(new, same, "left_anti").unionByName(batch)
    merged = merged.checkpoint(eager=True)
    batch.unpersist()
    (merged.repartition(partition_col)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(path))
