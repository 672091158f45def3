"""Runnable jobs of the text operators: each takes ``(spark, base_dir)`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.llm.batches import fold
from pickcast.llm.bpe import encode_texts
from pickcast.llm.decontamination import find_passages
from pickcast.llm.infilling import fill_in_middle, restored_text
from pickcast.llm.language_id import fit_languages, identify_languages
from pickcast.llm.near_dedup import near_duplicates
from pickcast.llm.quality import document_statistics, fit_quality, score_quality
from pickcast.llm.sharding import interleave_shards
from pickcast.llm.suffix_dedup import remove_repeats
from pickcast.llm.toxicity import fit_toxicity, score_toxicity
from pickcast.llm.url_filter import filter_urls

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
SHARDS = 40
TOXIC = 0.7  # least score of a document that counts as toxic
GOOD = 0.5  # least score of a document that counts as good
VOCABULARY = "byte_bpe_50k.json"


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's URL."""
    return filter_urls(_read(spark, base_dir, "pages"), URL_RULES)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = find_passages(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def training_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, each shard with the corpus's mixture of sources."""
    dealt = interleave_shards(_read(spark, base_dir, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-identical documents that each document belongs to."""
    return near_duplicates(_read(spark, base_dir, "documents"), width=3, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _read(spark, base_dir, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    filters = fit_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters, ["doc_id", "held_out"])


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = encode_texts(_read(spark, base_dir, "documents"), path, ["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, with a digest of the others."""
    cut = remove_repeats(_read(spark, base_dir, "documents"), ["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _read(spark, base_dir, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    taught = ~F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_toxicity(docs.filter(~F.col("held_out")), _read(spark, base_dir, "labels").filter(taught))
    scored = score_toxicity(docs, model, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    rows = document_statistics(_read(spark, base_dir, "documents"), ["doc_id"]).checkpoint()
    model = fit_quality(rows, _read(spark, base_dir, "labels").filter(~held_out))
    scored = score_quality(rows, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Infilling form of every document, with digests of its output and of the text restored from it."""
    made = fill_in_middle(_read(spark, base_dir, "documents"), ["doc_id"])
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
