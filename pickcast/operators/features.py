"""Feature preparation: ranges, min-max scaling and the design matrix.

Ranges are one global aggregate (one partial per partition, one tiny merge);
scaling applies them as column arithmetic against that broadcast one-row
table. Categorical equipment is encoded with ``pyspark.ml`` stages fitted once
on the training rows, so training and scoring share the same columns.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickcast.schemas import NUMERIC_PREDICTORS

# Rows per partition of a cached model-fitting table. Iterative fits (one
# distributed pass per tree level and boosting round) pay a scheduling cost per
# task, so a bounded training table is packed into as few tasks as its size
# allows rather than spread over every slot.
FIT_ROWS_PER_PARTITION = 250_000


def range_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with ``{c}_lo`` and ``{c}_hi`` for every column (non-null values)."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_lo"),
                 F.max(F.col(c).cast("double")).alias(f"{c}_hi")]
    return df.agg(*aggs)


def cached_for_fitting(df: DataFrame, rows_per_partition: int = FIT_ROWS_PER_PARTITION) -> DataFrame:
    """``df`` cached in ``ceil(rows / rows_per_partition)`` partitions.

    The table is computed once (cached), counted, and re-cached at the
    partition count its row count calls for; the first copy is released.
    """
    first = df.cache()
    n = first.count()
    parts = max(1, -(-n // rows_per_partition))
    current = first.rdd.getNumPartitions()
    sized = first.coalesce(parts) if parts <= current else first.repartition(parts)
    sized = sized.cache()
    sized.count()
    first.unpersist()
    return sized


def column_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name``, ``min_value``, ``max_value`` as doubles."""
    one = range_row(df, cols)
    entries = ", ".join(f"'{c}', `{c}_lo`, `{c}_hi`" for c in cols)
    return one.selectExpr(f"stack({len(cols)}, {entries}) as (column_name, min_value, max_value)")


def table_range(df: DataFrame, cols: list[str]) -> DataFrame:
    """One least and one greatest value over every cell (NULLs ignored)."""
    cells = [F.col(c).cast("double") for c in cols]
    return df.agg(F.min(F.least(*cells)).alias("min_value"),
                  F.max(F.greatest(*cells)).alias("max_value"))


def minmax_scale(df: DataFrame, ranges: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(x - lo) / (hi - lo)`` per column using a one-row ``range_row`` table.

    A constant column maps to 0.5; NULL stays NULL; values outside the range
    are not clipped.
    """
    keep = keep or []
    joined = df.crossJoin(F.broadcast(ranges))
    scaled = []
    for c in cols:
        lo, hi = F.col(f"{c}_lo"), F.col(f"{c}_hi")
        x = F.col(c).cast("double")
        scaled.append(F.when(x.isNull(), F.lit(None).cast("double"))
                      .when(hi == lo, F.lit(0.5))
                      .otherwise((x - lo) / (hi - lo)).alias(c))
    return joined.select(*keep, *scaled)


def minmax_unscale(c, lo, hi):
    """``x * (hi - lo) + lo``: back from the unit interval."""
    c = F.col(c) if isinstance(c, str) else c
    lo = F.col(lo) if isinstance(lo, str) else F.lit(lo)
    hi = F.col(hi) if isinstance(hi, str) else F.lit(hi)
    return c * (hi - lo) + lo


def feature_pipeline(numeric: list[str] = NUMERIC_PREDICTORS, category: str | None = "equip",
                     keep_unseen: bool = True, output: str = "features") -> Pipeline:
    """Indicator for every category level (none dropped) followed by numeric columns.

    Levels are numbered in ascending order. With ``keep_unseen`` a level not
    seen in training gets its own trailing slot, which trained trees never
    split on, so the other columns are unshifted.
    """
    stages = []
    inputs = []
    if category:
        invalid = "keep" if keep_unseen else "error"
        stages.append(StringIndexer(inputCol=category, outputCol=f"{category}_index",
                                    stringOrderType="alphabetAsc", handleInvalid=invalid))
        stages.append(OneHotEncoder(inputCols=[f"{category}_index"], outputCols=[f"{category}_onehot"],
                                    dropLast=False, handleInvalid=invalid))
        inputs.append(f"{category}_onehot")
    inputs += numeric
    stages.append(VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="keep"))
    return Pipeline(stages=stages)


def feature_names(model: PipelineModel, numeric: list[str] = NUMERIC_PREDICTORS,
                  category: str | None = "equip") -> list[str]:
    """Names of the vector slots: ``equip=LEVEL`` per level (plus the slot for
    unseen or missing levels when the encoder keeps them), then the numeric columns."""
    names = []
    if category:
        indexer = model.stages[0]
        names += [f"{category}={lvl}" for lvl in indexer.labelsArray[0]]
        if indexer.getHandleInvalid() == "keep":
            names.append(f"{category}=(other)")
    return names + list(numeric)


def design_matrix(volume: DataFrame, label: str = "boxes") -> DataFrame:
    """Rows with non-null equipment as (keys, features array, label)."""
    rows = volume.where(F.col("equip").isNotNull())
    model = feature_pipeline(keep_unseen=False).fit(rows)
    out = model.transform(rows)
    return out.select("work_date", "equip", "hour",
                      vector_to_array("features").alias("features"),
                      F.col(label).cast("double").alias("label"))


def equipment_levels(volume: DataFrame) -> DataFrame:
    """Distinct non-null equipment values numbered from 0 in ascending order, with cell counts."""
    counts = volume.where(F.col("equip").isNotNull()).groupBy("equip").agg(
        F.count(F.lit(1)).alias("n_cells"))
    # The level table has one row per category; a window over it is tiny.
    order = Window.orderBy("equip")
    return counts.select("equip", (F.row_number().over(order) - 1).cast("int").alias("level_index"),
                         "n_cells")
