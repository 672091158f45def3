"""Runnable jobs over the hourly volume tables.

Every job takes a SparkSession and the folder holding the tables, plus its
own parameters with the production defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.operators import calendar as cal
from pickcast.operators import grid, reports, volume
from pickcast.operators.features import design_matrix as _design_matrix
from pickcast.operators.features import equipment_levels as _equipment_levels
from pickcast.operators.features import column_ranges
from pickcast.operators.split import stratified_split as _stratified_split
from pickcast.sources.tables import Tables

HOURLY_KEYS = ["work_date", "equip", "hour"]


def hourly_volume(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Production training table of one site: boxes and cube per working day, hour, equipment."""
    t = Tables(spark, base_dir)
    return volume.hourly_volume(t.case_history, t.workdays, warehouse, building)


def hourly_volume_case_insensitive(spark: SparkSession, base_dir: str, warehouse: int = 3,
                                   building: int = 2) -> DataFrame:
    """The training table with text compared ignoring case and trailing spaces."""
    t = Tables(spark, base_dir)
    return volume.hourly_volume(t.case_history, t.workdays, warehouse, building, case_insensitive=True)


def hourly_volume_all_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table of every active site, keyed by warehouse and building."""
    t = Tables(spark, base_dir)
    return volume.hourly_volume_sites(t.case_history, t.workdays, t.sites)


def equipment_volume(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2,
                     equip: str = "PALLETJACK") -> DataFrame:
    """Notebook training table: hourly boxes of one equipment type, hours 7-16."""
    t = Tables(spark, base_dir)
    return volume.equipment_volume(t.case_history, t.workdays, warehouse, building, equip)


def scoring_grid(spark: SparkSession, base_dir: str, start="2019-01-02", end=None) -> DataFrame:
    """Feature rows to forecast: working days x hours 6-16 x equipment types."""
    t = Tables(spark, base_dir)
    return grid.scoring_grid(t.workdays, t.forecast_hours, t.equipment_types, start, end)


def scoring_grid_all_sites(spark: SparkSession, base_dir: str, start="2019-01-02", end=None) -> DataFrame:
    """The scoring grid for every active site."""
    t = Tables(spark, base_dir)
    return grid.scoring_grid_sites(t.sites, t.workdays, t.forecast_hours, t.equipment_types, start, end)


def active_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites to forecast with the building each uses."""
    return grid.active_sites(Tables(spark, base_dir).sites)


def zero_filled_hourly_volume(spark: SparkSession, base_dir: str, warehouse: int = 3,
                              building: int = 2) -> DataFrame:
    """The training table with quiet cells filled in as zero-volume rows."""
    t = Tables(spark, base_dir)
    hv = volume.hourly_volume(t.case_history, t.workdays, warehouse, building)
    return volume.zero_filled_volume(hv, t.workdays)


def seasonal_naive_baseline(spark: SparkSession, base_dir: str, warehouse: int = 3,
                            building: int = 2, weeks: int = 4) -> DataFrame:
    """Mean boxes of the same weekday, hour and equipment over the previous four weeks."""
    return reports.seasonal_naive(zero_filled_hourly_volume(spark, base_dir, warehouse, building), weeks)


def weekday_hour_profile(spark: SparkSession, base_dir: str, warehouse: int = 3,
                         building: int = 2) -> DataFrame:
    """Average boxes per working day by weekday, hour and equipment."""
    return reports.weekday_hour_profile(zero_filled_hourly_volume(spark, base_dir, warehouse, building))


def equipment_share_by_hour(spark: SparkSession, base_dir: str, warehouse: int = 3,
                            building: int = 2) -> DataFrame:
    """Share of each equipment type in each hour's boxes."""
    return reports.equipment_share_by_hour(hourly_volume(spark, base_dir, warehouse, building))


def peak_hours(spark: SparkSession, base_dir: str, top: int = 3) -> DataFrame:
    """The three busiest hours per site, day and equipment."""
    return reports.peak_hours(hourly_volume_all_sites(spark, base_dir), top)


def monthly_site_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boxes and cube per site, equipment and month on working days."""
    return reports.monthly_site_volume(hourly_volume_all_sites(spark, base_dir))


def approx_hourly_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly boxes per site and equipment."""
    return reports.hourly_quantiles(hourly_volume_all_sites(spark, base_dir))


def build_calendar(spark: SparkSession, base_dir: str, start="2016-01-01", end="2019-12-31") -> DataFrame:
    """Business calendar derived from the holiday list."""
    return cal.build_calendar(spark, Tables(spark, base_dir).holidays, start, end)


def calendar_preview(spark: SparkSession, base_dir: str, start="2018-01-01") -> DataFrame:
    """The first six working days from ``start``."""
    return cal.calendar_preview(Tables(spark, base_dir).workdays, start)


def feature_ranges(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Minimum and maximum of every predictor and label of the training table."""
    cols = ["hour", "workday", "monthweek", "weekday", "monthday", "month", "year",
            "befvac", "aftvac", "befchrist", "aftchrist", "boxes", "cube_total"]
    return column_ranges(hourly_volume(spark, base_dir, warehouse, building), cols)


def design_matrix(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Feature vectors of the boosted models as plain arrays of doubles."""
    return _design_matrix(hourly_volume(spark, base_dir, warehouse, building))


def equipment_levels(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """Equipment categories of the training table, numbered in sorted order."""
    return _equipment_levels(hourly_volume(spark, base_dir, warehouse, building))


def stratified_split(spark: SparkSession, base_dir: str, p: float = 0.75, seed: int = 111) -> DataFrame:
    """The production training table split 75/25 within boxes quartile strata."""
    hv = hourly_volume(spark, base_dir)
    split = _stratified_split(hv, HOURLY_KEYS, "boxes", p, seed)
    return split.select("work_date", "equip", "hour", "boxes", "stratum", "is_train")


def equipment_mix_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per site and week, the distance between the week's equipment mix and that of all weeks before.

    Flags sites whose models should be retrained early. ``drift`` runs from 0 (same mix) to 1 (nothing in
    common) and is null in a site's first week.
    """
    t = Tables(spark, base_dir)
    return reports.weekly_mix_drift(volume.hourly_volume_sites(t.case_history, t.workdays, t.sites))


def recent_volume_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table of all active sites with each cell's recent volumes as known on the forecast morning."""
    t = Tables(spark, base_dir)
    table = volume.hourly_volume_sites(t.case_history, t.workdays, t.sites)
    return volume.with_recent_volume(table, volume.recent_counts(t.case_history, t.workdays, t.sites))


def ordered_hourly_volume(spark: SparkSession, base_dir: str, warehouse: int = 3, building: int = 2) -> DataFrame:
    """The production training table sorted by date, hour and equipment type, for export and review."""
    t = Tables(spark, base_dir)
    return volume.order_history(volume.hourly_volume(t.case_history, t.workdays, warehouse, building))
