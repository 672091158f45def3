"""Join helpers with an explicit size check before broadcasting.

Dimension tables (calendar, sites, hours, equipment types) are small by nature,
but "small" is checked, not assumed: a side is broadcast only after a bounded
count shows it holds at most ``max_rows`` rows. Otherwise the join is left to
Spark, which shuffles both sides (and AQE may still convert it at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined by shuffle, not broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its size check passes, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def with_calendar(df: DataFrame, workdays: DataFrame, date_col: str = "avail_date",
                  max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner-join rows to the business calendar on their date.

    Rows on dates missing from the calendar (weekends, holidays, out of span,
    NULL) are dropped. The calendar's own date column ``work_date`` replaces
    ``date_col``.
    """
    cal = maybe_broadcast(workdays, max_rows)
    left = df.withColumnRenamed(date_col, "_row_date")
    return left.join(cal, F.col("_row_date") == cal["work_date"], "inner").drop("_row_date")
