"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts

PRIME = (1 << 31) - 1
BASES = (1_000_003, 763_951_127)  # two hashes modulo the prime act as one of 62 bits
SPANS = 12, 3  # code points in the long and short spans that a fingerprint samples
SHORT_TEXT = 4 * SPANS[0]  # a text below this length is compared by its short spans, with texts of any length
REGISTERS = 64
REGISTER_BITS = 16
BLOCK = 1 << 16  # entries that the tables of powers grow by
LENGTH, WHOLE = 8, 16  # hex digits of a fingerprint's first two parts: the text's length and the hash of all of it


def _mod(x: np.ndarray) -> np.ndarray:
    """Values below 2**62 modulo the prime."""
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


class Powers:
    """Powers of the bases and of their inverses, made as far as texts need them."""

    def __init__(self):
        self.tables = [np.ones((2, 1), np.int64) for _ in BASES]

    def upto(self, n: int) -> list[np.ndarray]:
        while self.tables[0].shape[1] <= n:
            for i, base in enumerate(BASES):
                table = self.tables[i]
                more = min(table.shape[1], max(BLOCK, n))
                ahead = [pow(b, table.shape[1], PRIME) for b in (base, pow(base, -1, PRIME))]
                self.tables[i] = np.concatenate([table, _mod(table[:, :more] * np.array(ahead)[:, None])], axis=1)
        return self.tables


POWERS = Powers()


class PrefixHashes:
    """Hashes of all prefixes of a text; the hash of any span follows from two of them."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.size = len(codes)
        self.powers = POWERS.upto(self.size)
        self.sums = [np.append(0, _mod(np.cumsum(_mod(codes * p[0, :self.size])))) for p in self.powers]

    def every(self, width: int) -> np.ndarray:
        """Hashes of all spans of one width, by start."""
        n = self.size - width + 1
        high, low = (_mod(_mod(s[width:] - s[:n] + PRIME) * p[1, :n])
                     for s, p in zip(self.sums, self.powers, strict=True))
        return high << 31 | low

    def span(self, start: int, end: int) -> int:
        """Hash of one span."""
        high, low = ((int(s[end]) - int(s[start])) * int(p[1, start]) % PRIME
                     for s, p in zip(self.sums, self.powers, strict=True))
        return high << 31 | low


def common_extension(a: PrefixHashes, b: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
    """How many code points agree from the two starts on, by binary search over span lengths."""
    least, most = 0, min(a.size - start, b.size - other_start)
    while least < most:
        middle = (least + most + 1) // 2
        if a.span(start + least, start + middle) == b.span(other_start + least, other_start + middle):
            least = middle
        else:
            most = middle - 1
    return least


def _registers(hashes: PrefixHashes, width: int) -> np.ndarray:
    """The least hash of each class of spans, shortened; 0 marks a class without a span."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    if hashes.size:
        mixed = hashes.every(min(width, hashes.size)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        np.minimum.at(least, (mixed & np.uint64(REGISTERS - 1)).astype(np.intp), mixed ^ mixed << np.uint64(29))
    short = (least >> np.uint64(7)) % np.uint64((1 << REGISTER_BITS) - 1) + np.uint64(1)
    return np.where(least == np.iinfo(np.uint64).max, 0, short).astype(">u2")


def fingerprint(hashes: PrefixHashes) -> str:
    """The text's length and hash, then the least hash in each of 64 classes of long and of short spans, in hex.

    Equal texts have equal fingerprints. A text shorter than a span is one span; the
    empty text has none, and its registers are all 0.
    """
    registers = b"".join(_registers(hashes, width).tobytes() for width in SPANS)
    return f"{hashes.size:0{LENGTH}x}{hashes.span(0, hashes.size):0{WHOLE}x}{registers.hex()}"


def likeness(one: str, other: str) -> float:
    """Estimated share of the two texts that they have in common, from their fingerprints alone."""
    if one == other:
        return 1.0
    family = int(min(int(f[:LENGTH], 16) for f in (one, other)) < SHORT_TEXT)
    a, b = (np.frombuffer(bytes.fromhex(f[LENGTH + WHOLE:]), ">u2").reshape(len(SPANS), REGISTERS)[family] for f in (one, other))
    used = np.count_nonzero((a > 0) | (b > 0))
    same = np.count_nonzero((a == b) & (a > 0)) / used if used else 0.0
    return 2 * same / (1 + same)


def fingerprint_texts(df: DataFrame, texts: dict[str, str], pairs: dict[str, tuple[str, str]],
                      keep: list[str]) -> DataFrame:
    """Fingerprint several text columns of each row and compare pairs of them.

    ``texts`` names the fingerprint column of each text column. ``pairs`` names a likeness
    column (0 to 1) for two text columns; ``<name>_start`` beside it counts the code points on
    which both agree from their start. A null text counts as empty; equal texts, two
    empty ones included, have likeness 1. Repeated rows each get a result, an empty table gives an empty one,
    and a kept column named like a result gives way to it. Tasks hold a few arrays of a text's length.
    """
    columns = list(dict.fromkeys([*texts, *(t for pair in pairs.values() for t in pair)]))
    fields = [T.StructField(name, T.StringType()) for name in texts.values()]
    for name in pairs:
        fields += [T.StructField(name, T.DoubleType()), T.StructField(f"{name}_start", T.LongType())]

    def compare(row: tuple) -> list:
        hashes = {column: PrefixHashes(text or "") for column, text in zip(columns, row, strict=True)}
        prints = {column: fingerprint(h) for column, h in hashes.items()}
        made = [prints[column] for column in texts]
        for a, b in pairs.values():
            made += [likeness(prints[a], prints[b]), common_extension(hashes[a], hashes[b])]
        return made

    def make():
        def run(rows: pa.RecordBatch) -> list:
            return list(zip(*map(compare, zip(*(rows.column(c).to_pylist() for c in columns), strict=True)), strict=True))

        return run

    return map_texts(df, make, fields, keep, columns[0], read=columns[1:])
