"""Language identification with bit-sliced Bloom filters of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts, slices

UNKNOWN = "und"
# A trigram belongs to a language that uses it at least this often, so a language has at most 1 / LEAST_SHARE.
LEAST_SHARE = 2e-4
HASHES = 3
BITS_PER_GRAM = 16
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _fold_table() -> np.ndarray:
    """Code points to lower-case letters; 0 for all that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        s = chr(c)
        if s.isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _trigrams(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter trigrams of the texts, word edges included, and the number of each one's text."""
    codes = table[np.frombuffer("".join(f"\0{t or ''}\0\0" for t in texts).encode("utf-32-le", "surrogatepass"),
                                np.uint32)].astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), [len(t or "") + 3 for t in texts])
    grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    inside = (codes[1:-1] > 0) & (owner[:-2] == owner[2:])
    return grams[inside], owner[:-2][inside]


@dataclass
class LanguageFilters:
    """One Bloom filter per language, stored as one word of language bits per position.

    ``slices[k, i]`` has bit ``j`` set if position ``i`` is set in the filter of language
    ``64 * k + j``; the AND over a trigram's positions names all languages that hold it.
    """

    languages: list[str]
    slices: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(members)
        largest = max((len(m) for m in members.values()), default=0)
        size = 1 << max(10, int(largest * BITS_PER_GRAM - 1).bit_length())
        filters = np.zeros(((len(languages) + 63) // 64 or 1, size), np.uint64)
        rate = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint64(1 << i % 64)
            for at in cls.positions(members[language], size):
                filters[i // 64][at] |= bit
            rate[i] = np.mean(filters[i // 64] & bit > 0) ** HASHES
        return cls(languages, filters, rate)

    @staticmethod
    def positions(grams: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (size - 1).bit_length())
        return [((grams ^ grams >> np.uint64(29)) * m >> shift).astype(np.int64) for m in MIX]

    def holding(self, grams: np.ndarray) -> np.ndarray:
        """Language words (slices x trigrams) of the languages that hold each trigram."""
        at = self.positions(grams, self.slices.shape[1])
        found = self.slices[:, at[0]]
        for more in at[1:]:
            found &= self.slices[:, more]
        return found

    def decide(self, grams: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Best language (-1 without trigrams) and its share of held trigrams for each of ``n`` texts."""
        total = np.bincount(owner, minlength=n)
        found = self.holding(grams)
        held = np.zeros((len(self.languages), n))
        for i, rate in enumerate(self.false_rate):
            bits = found[i // 64] >> np.uint64(i % 64) & np.uint64(1)
            hits = np.bincount(owner, bits, n)
            held[i] = np.clip((hits - rate * total) / (1 - rate), 0, None) if rate < 1 else 0
        best = held.argmax(axis=0) if len(held) else np.zeros(n, int)
        share = held.max(axis=0, initial=0) / np.maximum(total, 1)
        return np.where(total > 0, best, -1), np.clip(share, 0, 1)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Count every language's trigrams over all labelled rows and keep the frequent ones.

    Rows without text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _fold_table()
        for batch in batches:
            for part in slices(batch, "text"):
                langs = np.array(part.column("lang").to_pylist(), object)
                grams, owner = _trigrams(part.column("text").to_pylist(), table)
                of = langs[owner]
                for lang in dict.fromkeys(langs):
                    found, n = np.unique(grams[of == lang], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                         pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(total, "lang").filter(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "gram").toPandas()
    counts.unpersist()
    return LanguageFilters.build({lang: part["gram"].to_numpy().astype(np.uint64) for lang, part in kept.groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the kept columns, from the text alone.

    ``score`` is the share of the text's trigrams that the language holds, less the
    expected false ones. A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def make():
        table, model = _fold_table(), shared.value
        names = np.array([*model.languages, UNKNOWN], object)

        def identify(rows: pa.RecordBatch) -> list:
            grams, owner = _trigrams(rows.column(text_col).to_pylist(), table)
            best, share = model.decide(grams, owner, rows.num_rows)
            return [names[best], share]

        return identify

    return map_texts(docs, make, [T.StructField("lang_pred", T.StringType()),
                                  T.StructField("score", T.DoubleType())], keep, text_col)
