"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The table, written to the cluster's shared checkpoint folder so that lost executors cost no rework."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for each node of links ``a``-``b``.

    Each round ties every node's neighbours to the smallest of them, until all links lead
    straight to the smallest node of their component. Links never more than double, and only nodes with
    links appear. Self-links, repeated links and an empty table are fine.
    """
    stars = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = state
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        near = both.join(least, "a").select("least", "b").union(least.select("least", "a"))
        stars = saved(near.toDF("a", "b").filter("a < b").distinct())
