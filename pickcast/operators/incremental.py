"""An hourly volume table that is kept current from new history rows alone.

Counts and sums add up, so the table is stored as parts: one for each batch of rows, by load time. A refresh aggregates the
rows loaded since the high mark into a new part and then writes the next version of the ledger, which lists the parts that count
and the new high mark. A part that no ledger lists has no effect, so a refresh that stopped anywhere is simply repeated. Once
there are ``MOST_PARTS`` parts, the next refresh adds them up into one. The state assumes a single writer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.operators.joins import with_calendar
from pickcast.operators.volume import HOURLY_COLUMNS, calendar_features, volume_by_cell

MOST_PARTS = 30
CELL = ["avail_date", "equip", "hour"]
PART_SCHEMA = "avail_date date, equip string, hour int, boxes long, cube_total long"
LEDGER_SCHEMA = "version long, high_mark timestamp, parts array<string>"


@dataclass(frozen=True)
class Ledger:
    """What a state holds: its version, the latest load time that it knows, and the parts that count."""

    version: int = 0
    high_mark: dt.datetime | None = None
    parts: tuple[str, ...] = ()


def read_ledger(spark: SparkSession, path: str) -> Ledger:
    """The latest ledger; an empty one if there is no state yet."""
    try:
        last = spark.read.schema(LEDGER_SCHEMA).parquet(f"{path}/ledger").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return Ledger(last["version"], last["high_mark"], tuple(last["parts"])) if last else Ledger()


def _write_ledger(spark: SparkSession, ledger: Ledger, path: str) -> None:
    row = (ledger.version, ledger.high_mark, list(ledger.parts))
    spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/ledger")


def _cells(spark: SparkSession, ledger: Ledger, path: str) -> DataFrame:
    """The sums of all parts that count."""
    parts = spark.read.schema(PART_SCHEMA).parquet(*(f"{path}/{p}" for p in ledger.parts)) if ledger.parts else \
        spark.createDataFrame([], PART_SCHEMA)
    return parts.groupBy(*CELL).agg(F.sum("boxes").alias("boxes"), F.sum("cube_total").alias("cube_total"))


def read_state(spark: SparkSession, workdays: DataFrame, path: str) -> DataFrame:
    """The training table that the state stands for."""
    cells = _cells(spark, read_ledger(spark, path), path)
    return with_calendar(cells, calendar_features(workdays), "avail_date").select(*HOURLY_COLUMNS)


def refresh_hourly_volume(spark: SparkSession, history: DataFrame, workdays: DataFrame, path: str,
                          warehouse: int = 3, building: int = 2) -> DataFrame:
    """Fold the history rows loaded after the state's high mark into it; return the training table.

    The first refresh takes all rows. The filter on the load time reaches the scan, which skips files and row groups
    of older loads.
    """
    known = read_ledger(spark, path)
    new_rows = history if known.high_mark is None else history.where(F.col("loaded_at") > F.lit(known.high_mark))
    mark = new_rows.agg(F.max("loaded_at")).first()[0]
    if mark is not None:
        part = f"part-{known.version + 1}-{uuid.uuid4().hex[:8]}"
        cells = volume_by_cell(new_rows.where(F.col("loaded_at") <= F.lit(mark)), warehouse, building)
        merged = len(known.parts) >= MOST_PARTS
        if merged:
            cells = _cells(spark, known, path).unionByName(cells).groupBy(*CELL).agg(
                F.sum("boxes").alias("boxes"), F.sum("cube_total").alias("cube_total"))
        cells.write.parquet(f"{path}/{part}")
        _write_ledger(spark, Ledger(known.version + 1, mark, (*(() if merged else known.parts), part)), path)
    return read_state(spark, workdays, path)
