"""URL filter: listed host and path rules first, a character language model for the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts, utf8

# Symbols of the model: letters, one for all digits, the marks that shape a URL, one for the rest.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0:/.-_?=&%#+~"
BASE = len(SYMBOLS) + 2  # 0 stands before the start, the last one for any other byte
ORDER = 4  # longest run of symbols that is counted: BASE ** ORDER cells bound the model
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BINS = 2000  # of the score histogram that the threshold is read from


def with_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting ``rule`` (null if none) to rows with ``url``.

    A rule is a host with a path, as ``example.org/en/``; it fits the host, all its
    subdomains, and paths that start with its own.
    """
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rows = (urls.withColumn("_plain", F.regexp_extract(rest, r"(?s)^([^?#]*)", 1))
            .withColumn("host", F.regexp_extract("_plain", r"(?s)^([^/]*)", 1))
            .withColumn("path", F.expr("substring(_plain, length(host) + 1)"))
            .withColumn("host", F.translate("host", UPPER, LOWER)).drop("_plain"))
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (((F.col("host") == host) | F.col("host").endswith("." + host))
                & F.col("path").startswith(slash + path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return rows.withColumn("rule", found)


def _table() -> np.ndarray:
    table = np.full(256, BASE - 1, np.int64)
    for i, c in enumerate(SYMBOLS):
        table[ord(c)] = table[ord(c.upper())] = i + 1
    table[48:58] = SYMBOLS.index("0") + 1
    return table


def _grams(urls: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of every run of ORDER symbols that ends at a byte of the URLs, and each URL's length."""
    sizes = np.array([len(u) for u in urls], np.int64)
    pad = bytes(ORDER - 1)
    codes = table[np.frombuffer(b"".join(pad + u for u in urls), np.uint8)]
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER - 1)])[:-1]
    for i in range(ORDER - 1):
        codes[starts + i] = 0
    inside = np.ones(len(codes), bool)
    for i in range(ORDER - 1):
        inside[starts + i] = False
    run = np.zeros(len(codes), np.int64)
    for back in range(ORDER):
        run[back:] += codes[:len(codes) - back] * BASE ** back
    return run[inside], sizes


def count_grams(labelled: DataFrame) -> DataFrame:
    """Counts of symbol runs in rows of ``url`` and ``accepted``, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table()
        for batch in batches:
            accepted = batch.column("accepted").to_pylist()
            urls = utf8(batch.column("url"))
            for label in (False, True):
                grams, n = np.unique(_grams([u for u, a in zip(urls, accepted) if a is label], table)[0],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(grams), pa.bool_()), pa.array(grams), pa.array(n, pa.int64())],
                    names=["accepted", "gram", "n"])

    return (labelled.select("url", "accepted").mapInArrow(count, "accepted boolean, gram long, n long")
            .groupBy("accepted", "gram").agg(F.sum("n").alias("n")))


def log_probabilities(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-probability of each run's last symbol after the others, as a flat table.

    Every order is smoothed with the next shorter one by the number of different
    followers its context has, so a well-known context counts with all its
    symbols and an unknown one hands over to shorter contexts.
    """
    full = np.bincount(grams, counts, BASE ** ORDER).reshape([BASE] * ORDER)
    shorter = np.full(BASE, 1 / BASE)
    for order in range(1, ORDER + 1):
        n = full.sum(axis=tuple(range(ORDER - order)))
        kinds = (n > 0).sum(axis=-1, keepdims=True)
        seen = n.sum(axis=-1, keepdims=True)
        shorter = np.where(seen > 0, (n + kinds * shorter) / np.maximum(seen + kinds, 1), shorter)
    return np.log(shorter).ravel()


def score_urls(urls: DataFrame, ratio: np.ndarray, keep: list[str]) -> DataFrame:
    """Add ``score``: mean log-likelihood ratio per byte; 0 for null and empty URLs."""
    shared = urls.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))

    def make():
        table = _table()

        def score(rows: pa.RecordBatch) -> list:
            grams, sizes = _grams(utf8(rows.column("url")), table)
            sums = np.concatenate([[0.0], np.cumsum(shared.value[grams], dtype=np.float64)])
            ends = np.cumsum(sizes)
            return [(sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)]

        return score

    return map_texts(urls, make, [T.StructField("score", T.DoubleType())], keep, text_col="url")


def _threshold(bins: list, low: float, step: float) -> float:
    """The score that parts accepted from rejected held-out URLs with the best mean accuracy."""
    n = np.zeros((2, BINS))
    for row in bins:
        n[int(row["accepted"]), row["bin"]] = row["n"]
    if not n.sum(axis=1).all():
        return 0.0
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(n, axis=1)], axis=1) / n.sum(axis=1, keepdims=True)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return low + step * float(best[len(best) // 2])


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL: ``verdict`` is ``allow`` or ``block``.

    URLs that a rule fits take the rule's verdict and train two character
    models, one of accepted and one of rejected URLs. The rest are judged by
    the mean log-likelihood ratio per byte against a threshold calibrated on the
    fifth of the ruled URLs kept out of the counts. The counts cover all ruled
    URLs; the symbol set bounds the model, so its size is safe to broadcast.

    Null and empty URLs score 0. Without ruled URLs of both kinds, the threshold
    is 0 and the model has no evidence for the missing kind. Repeated rows are
    judged alike. Returns id, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.
    """
    rows = with_rules(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")), rules)
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    ruled = rows.filter(F.col("rule").isNotNull()).select("url", F.col("rule").isin(allowed).alias("accepted"))
    held_out = F.pmod(F.crc32("url"), F.lit(5)) == 0

    counts = count_grams(ruled.filter(~held_out)).toPandas()
    tables = [log_probabilities(counts["gram"][counts["accepted"] == kind].to_numpy(np.int64),
                                counts["n"][counts["accepted"] == kind].to_numpy(np.float64))
              for kind in (True, False)]
    ratio = tables[0] - tables[1]
    low, high = float(ratio.min()), float(ratio.max())
    step = max(high - low, 1e-9) / BINS
    bins = (score_urls(ruled.filter(held_out), ratio, ["accepted"])
            .withColumn("bin", F.least(F.lit(BINS - 1), F.floor((F.col("score") - low) / step)).cast("int"))
            .groupBy("accepted", "bin").agg(F.count("*").alias("n")).collect())
    cut = _threshold(bins, low, step)

    scored = score_urls(rows, ratio, ["page_id", "url", "host", "path", "rule"])
    by_rule = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    by_model = F.when(F.col("score") >= cut, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce(by_rule, by_model).alias("verdict"), "score")
