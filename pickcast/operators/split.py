"""Exact-size random splits that do not depend on partitioning.

Each row gets a draw: the md5 of the seed and the row's identity. Within a
stratum the rows with the smallest draws go to training, exactly
``ceil(p * n)`` (stratified) or ``round_half_even(p * n)`` (plain) of them.

Ranking a whole stratum with one window would put it in one task. Instead the
draw's hex prefix buckets each stratum, bucket sizes become offsets with a
window over the small (stratum, bucket) count table, and rows are ranked only
within their bucket. Ordering by (bucket, draw) equals ordering by draw, so
the result is the same as one global ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pickcast.operators.joins import maybe_broadcast

# Hex digits of the draw used as the bucket: 16**3 = 4096 buckets per stratum.
BUCKET_DIGITS = 3


def seeded_draw(seed: int, cols: list) -> F.Column:
    """md5 of ``seed|col1|col2|...``; NULL values are written as ``\\N``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) if isinstance(c, str) else c
             for c in cols]
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *parts))


def rank_within(df: DataFrame, group_cols: list[str], draw_col: str = "draw",
                tie_cols: list[str] | None = None) -> DataFrame:
    """Add ``draw_rank`` (1-based, by draw) and ``group_n`` within each group."""
    tie_cols = tie_cols or []
    bucketed = df.withColumn("_bucket", F.substring(draw_col, 1, BUCKET_DIGITS))
    counts = bucketed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    group = Window.partitionBy(*group_cols)
    offsets = counts.select(
        *group_cols, "_bucket",
        (F.sum("_bn").over(group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"),
        F.sum("_bn").over(group).alias("group_n"))
    offsets = offsets.fillna(0, subset=["_offset"])
    in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(draw_col, *tie_cols)
    ranked = bucketed.join(offsets, [*group_cols, "_bucket"]).withColumn(
        "draw_rank", F.col("_offset") + F.row_number().over(in_bucket))
    return ranked.drop("_bucket", "_offset")


def quartile_strata(df: DataFrame, label: str = "boxes", by: list[str] | None = None) -> DataFrame:
    """Add ``stratum`` 0-3: the label's quartile bin, tied quartiles merging bins.

    Quartiles interpolate linearly between order statistics. Spark's exact
    ``percentile`` keeps a value-to-count map per group, so its buffer grows
    with the label's distinct values (box counts), not with rows.
    """
    by = by or []
    q = df.groupBy(*by).agg(F.min(label).alias("_q0"),
                            F.percentile(label, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*by, "_q0", F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q2"),
                 F.col("_q")[2].alias("_q3"))
    y = F.col(label)
    stratum = ((F.col("_q1") > F.col("_q0")) & (y > F.col("_q1"))).cast("int") \
        + ((F.col("_q2") > F.col("_q1")) & (y > F.col("_q2"))).cast("int") \
        + ((F.col("_q3") > F.col("_q2")) & (y > F.col("_q3"))).cast("int")
    joined = df.join(maybe_broadcast(q), by) if by else df.crossJoin(F.broadcast(q))
    return joined.withColumn("stratum", stratum.cast("int")).drop("_q0", "_q1", "_q2", "_q3")


def stratified_split(df: DataFrame, keys: list[str], label: str = "boxes", p: float = 0.75,
                     seed: int = 111, by: list[str] | None = None) -> DataFrame:
    """Add ``stratum`` and ``is_train``: exactly ``ceil(p * n)`` training rows per stratum.

    ``by`` splits independently per group (e.g. per site). The draw is the md5
    of the seed and the key columns, so it is reproducible anywhere.
    """
    by = by or []
    strata = quartile_strata(df, label, by).withColumn("draw", seeded_draw(seed, keys))
    ranked = rank_within(strata, [*by, "stratum"], "draw", keys)
    is_train = F.col("draw_rank") <= F.ceil(F.lit(p) * F.col("group_n"))
    return ranked.withColumn("is_train", is_train).drop("draw", "draw_rank", "group_n")


def random_split(df: DataFrame, p: float = 0.75, seed: int = 500) -> DataFrame:
    """Add ``is_train``: exactly ``round_half_even(p * n)`` rows drawn without replacement.

    Rows need no key. Identical rows are told apart by an occurrence number:
    rows are counted per distinct value (a partial aggregate) and expanded
    again, so each copy gets its own draw and copies may land on both sides.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    drawn = copies.withColumn("draw", seeded_draw(seed, [*cols, "_copy"])).withColumn("_all", F.lit(0))
    ranked = rank_within(drawn, ["_all"], "draw", [*cols, "_copy"])
    is_train = F.col("draw_rank") <= F.bround(F.lit(p) * F.col("group_n"), 0)
    return ranked.select(*cols, is_train.alias("is_train"))
