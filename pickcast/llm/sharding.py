"""Training shards that all carry the corpus's own mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one window group ranks on average. Groups are dealt by hash, so no source is a group of its own.
ROWS_PER_BUCKET = 20_000


def _running(counts: DataFrame, order: str, *within: str) -> DataFrame:
    """Add the rows before each bucket (``before``) and in all buckets together (``total``)."""
    group = Window.partitionBy(*within)
    return counts.withColumns({
        "before": F.coalesce(F.sum("n").over(
            group.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "total": F.sum("n").over(group)})


def interleave_shards(docs: DataFrame, n_shards: int, seed: int = 17, id_col: str = "doc_id",
                      text_col: str = "text", stratum_col: str = "source") -> DataFrame:
    """Deal documents into shards of equal row counts, each with every source in proportion.

    Rows are shuffled by a seeded hash and ranked within their source. Rank
    over source size, shifted by a seeded share of one row, spreads each source
    evenly over [0, 1); sorting all rows by it interleaves the sources, and
    the sorted rows are cut into ``n_shards`` pieces whose sizes differ by one
    row at most.

    Ranks come from bucket counts plus a rank within the bucket, so neither a
    source nor the whole table is ever sorted in one task. Texts stay at the scan:
    only id, source, size and checksum are shuffled.

    Returns id, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard from 0. A null text counts as empty,
    null sources form one source, repeated rows each get a slot of their own,
    and an empty table gives an empty result.
    """
    buckets = max(64, docs.count() // ROWS_PER_BUCKET)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text_col), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    ).withColumn("bucket", F.pmod("key", F.lit(buckets)))

    held = _running(rows.groupBy("stratum", "bucket").agg(F.count("*").alias("n")), "bucket", "stratum")
    place = F.row_number().over(Window.partitionBy("stratum", "bucket").orderBy("key", "doc_id", "text_crc32"))
    held = held.select(F.col("stratum").alias("of"), F.col("bucket").alias("at"), "before", "total")
    shift = (F.pmod(F.xxhash64(F.lit(seed), F.lit("shift"), "stratum"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    ranked = (rows.withColumn("place", place)
              .join(held, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
              .withColumn("share", (F.col("before") + F.col("place") - shift) / F.col("total"))
              .withColumn("stretch", F.floor(F.col("share") * buckets))
              .select("doc_id", "size", "text_crc32", "stratum", "key", "share", "stretch"))

    cuts = _running(ranked.groupBy("stretch").agg(F.count("*").alias("n")), "stretch")
    order = Window.partitionBy("stretch").orderBy("share", "stratum", "key", "doc_id", "text_crc32")
    position = F.col("before") + F.col("place") - 1
    return (ranked.withColumn("place", F.row_number().over(order)).join(cuts, "stretch")
            .withColumn("position", position)
            .withColumn("shard", F.expr(f"(({n_shards}L * (position + 1) - 1) div total)").cast("int"))
            .withColumn("slot", F.expr(f"position - ((shard * total) div {n_shards}L)"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
