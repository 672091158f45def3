"""Error metrics as aggregates: one pass, computed where the rows are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_summary(scored: DataFrame, label: str = "boxes", prediction: str = "prediction",
                  by: list[str] | None = None) -> DataFrame:
    """``n``, ``mse`` and ``rmse`` over rows with both values, optionally per group."""
    rows = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction)
    agg = (rows.groupBy(*by) if by else rows.groupBy()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"))
    return agg.withColumn("rmse", F.sqrt("mse"))


def compare_models(scored: DataFrame, label: str, prediction_cols: dict[str, str]) -> DataFrame:
    """Error of several models scored on the same rows: one row per model.

    The prediction columns are unpivoted into (model, prediction) and
    aggregated by model in one pass.
    """
    long = scored.unpivot([label], list(prediction_cols.values()), "column", "prediction")
    names = F.create_map(*[x for k, v in prediction_cols.items() for x in (F.lit(v), F.lit(k))])
    long = long.withColumn("model", names[F.col("column")])
    return error_summary(long, label, "prediction", ["model"])


def binned_residuals(scored: DataFrame, label: str = "boxes", prediction: str = "prediction",
                     width: int = 10) -> DataFrame:
    """Actual-versus-predicted summary per bin of the actual value: [width*b, width*(b+1))."""
    err = F.col(label).cast("double") - F.col(prediction)
    binned = scored.withColumn("bin", F.floor(F.col(label) / width).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(label).cast("double")).alias("mean_actual"),
        F.avg(prediction).alias("mean_predicted"),
        F.avg(err).alias("mean_residual"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
