"""Cleans a document table for training and encodes it, one stage after the other.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickcast.llm.bpe import encode_texts
from pickcast.llm.decontamination import remove_passages
from pickcast.llm.jobs import TOXIC, VOCABULARY
from pickcast.llm.near_dedup import near_duplicates
from pickcast.llm.suffix_dedup import remove_repeats
from pickcast.llm.toxicity import fit_toxicity, score_toxicity
from pickcast.session import work_path

REPEATED_WORDS = 51  # at least 101 bytes with the spaces, so a search for strings of 100 bytes finds them all


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with ``n_chars`` counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("rest"), "text")
    kept = score_toxicity(rows, model, ["rest", "text"]).filter(F.col("score") < TOXIC)
    return kept.select("rest.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Repeated rows stay once."""
    others = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of over fifty words that an earlier document, or an earlier part of the same one, has."""
    cut = remove_repeats(docs, docs.columns, as_text=True, words=REPEATED_WORDS)
    return _measured(cut.withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept_text"))), docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _measured(remove_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), ["doc_id", "lang", "source"])
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [("toxicity", drop_toxic), ("near_dedup", drop_near_duplicates), ("suffix_dedup", cut_repeats),
          ("decontamination", cut_benchmarks), ("encoding", encode)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
