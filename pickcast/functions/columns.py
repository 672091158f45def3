"""Column expressions shared by the volume jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shipping cutoff groups the production history leaves out of the volume counts.
EXCLUDED_GROUPS = ("TRUCK", "COLGATE")

# The cutoff groups a clean extract is expected to contain.
KNOWN_GROUPS = ("PARCEL", "TRUCK", "COLGATE", "LTL", "WILL CALL")

# Production history keeps hours 1 to 16 and folds the early hours into 6.
HISTORY_HOURS = (1, 16)
FORECAST_HOURS = (6, 16)
NOTEBOOK_HOURS = (7, 16)

# Forecasts are produced at 06:00 UTC on the day they cover.
FORECAST_RUN_SECONDS = 6 * 3600


def clamp_hour(c: Column | str, lo: int = FORECAST_HOURS[0], hi: int = FORECAST_HOURS[1]) -> Column:
    """Move hours below ``lo`` up to ``lo`` and above ``hi`` down to ``hi``; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c).cast("int")


def fold_text(c: Column | str) -> Column:
    """Text as a case- and trailing-space-insensitive database compares it.

    Only U+0020 is removed, and only at the end; leading, inner and no-break
    spaces still make values differ.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def kept_group(c: Column | str, excluded=EXCLUDED_GROUPS, case_insensitive: bool = False) -> Column:
    """True when a cutoff group is present and not one of ``excluded``.

    Matches SQL ``NOT IN``: a NULL group is never kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    if case_insensitive:
        return c.isNotNull() & ~fold_text(c).isin([g.lower() for g in excluded])
    return c.isNotNull() & ~c.isin(list(excluded))


def unix_day_start(date_col: Column | str) -> Column:
    """Midnight UTC of a date as seconds since the epoch, independent of session zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(d).cast("long") * 86400


def forecast_run_time(date_col: Column | str, seconds: int = FORECAST_RUN_SECONDS) -> Column:
    """The forecast run instant (06:00 UTC) of a date, as a timestamp."""
    return F.timestamp_seconds(unix_day_start(date_col) + seconds)


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts_col: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def site_building(warehouse: Column | str) -> Column:
    """The building forecast at a site: 2 for warehouse 3, else 1."""
    w = F.col(warehouse) if isinstance(warehouse, str) else warehouse
    return F.when(w == 3, F.lit(2)).otherwise(F.lit(1)).cast("int")
