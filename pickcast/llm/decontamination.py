"""Finds benchmark passages in documents with one FM-index per shard of text, and cuts them out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import ALNUM_WORDS, map_texts, utf8, words_of
from pickcast.llm.components import saved

WIDTH = 10  # words in a row that count as a copied passage
SAMPLED = 16  # every so many positions of the shard are kept to locate occurrences
SHARD_BYTES = 4 << 20  # text under one index
ITEM_BLOCK_BYTES = 4 << 20  # test items sent to the tasks at once, as phrases of some forty times their size; more items take more passes
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@dataclass
class Phrases:
    """Every different run of ``WIDTH`` words of the test items, and the items that hold it.

    ``backwards`` lists each phrase's word numbers from its last word to its first, then zeros.
    """

    numbers: dict[bytes, int]
    backwards: np.ndarray
    holders: list[list]

    @classmethod
    def of(cls, items: list[tuple[object, bytes]], width: int = WIDTH) -> Phrases:
        numbers: dict[bytes, int] = {}
        held: dict[tuple[int, ...], dict] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text, ALNUM_WORDS)]
            for i in range(max(len(words) - width, 0) + 1 if words else 0):
                held.setdefault(tuple(words[i:i + width]), {})[item] = None
        table = np.zeros((len(held), width), np.int64)
        for row, phrase in zip(table, held, strict=True):
            row[:len(phrase)] = phrase[::-1]
        return cls(numbers, table, [list(h) for h in held.values()])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    ``symbols`` ends with 0. Zeros end a comparison: suffixes that agree up to one keep
    their order in the text. Each round doubles the symbols that the order accounts for, and
    only touches suffixes that are still tied.
    """
    n = len(symbols)
    index_bits, symbol_bits = int(n).bit_length(), max(int(symbols.max()).bit_length(), 1)
    reach = max((63 - index_bits) // symbol_bits, 1)
    padded = np.concatenate([symbols, np.zeros(reach, np.int64)])
    keys, open_ = np.zeros(n, np.int64), np.ones(n, np.int64)
    for i in range(reach):
        keys = keys << symbol_bits | padded[i:i + n] * open_
        open_ &= padded[i:i + n] > 0
    keys = np.sort(keys << index_bits | np.arange(n))
    order, keys = keys & (1 << index_bits) - 1, keys >> index_bits
    new = np.append(True, keys[1:] != keys[:-1]) | (keys & (1 << symbol_bits) - 1 == 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        at = order[tied]
        keys = rank[at] * n + rank[at + reach]
        sort = np.argsort(keys, kind="stable")
        at, keys = at[sort], keys[sort]
        new = np.append(True, keys[1:] != keys[:-1])
        order[tied] = at
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        reach *= 2
    return order


class FmIndex:
    """Counts and locates phrases in a text of word numbers, read from their last word to the first."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]  # the symbol in front of each sorted suffix
        sampled = (order % SAMPLED == 0) | (before == 0)
        self.sampled, self.positions = np.append(0, np.cumsum(sampled, dtype=np.int32)), order[sampled]
        self.levels: list[tuple[int, int, np.ndarray]] = []
        for bit in reversed(range(int(largest).bit_length())):
            ones = before >> bit & 1 > 0
            self.levels.append((bit, len(ones) - int(ones.sum()), np.append(0, np.cumsum(ones, dtype=np.int32))))
            before = np.concatenate([before[~ones], before[ones]])
        smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=largest + 1)))[:-1]
        self.shift = np.zeros(largest + 1, np.int64)
        self.shift = smaller - self.step(np.arange(largest + 1), np.zeros(largest + 1, np.int64))

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rank of the symbol among the rows before ``row``, as the row of the suffix one symbol longer."""
        for bit, zeros, ones in self.levels:
            n = ones[row]
            row = np.where(symbol >> bit & 1 > 0, zeros + n, row - n)
        return row + self.shift[symbol]

    def back(self, row: np.ndarray) -> np.ndarray:
        """The rows of the suffixes that start one position earlier."""
        symbol = np.zeros(len(row), np.int64)
        for bit, zeros, ones in self.levels:
            n = ones[row]
            one = ones[row + 1] > n
            symbol |= one.astype(np.int64) << bit
            row = np.where(one, zeros + n, row - n)
        return row + self.shift[symbol]

    def search(self, backwards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows whose suffixes start with each phrase."""
        low = np.zeros(len(backwards), np.int64)
        high = np.full(len(backwards), self.sampled.size - 1, np.int64)
        alive = np.arange(len(backwards))
        for symbols in backwards.T:
            alive = alive[(symbols[alive] > 0) & (high[alive] > low[alive])]
            low[alive] = self.step(symbols[alive], low[alive])
            high[alive] = self.step(symbols[alive], high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of the given rows, by walking back to sampled ones."""
        found, todo, walked = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(todo):
            n = self.sampled[rows]
            at = self.sampled[rows + 1] > n
            found[todo[at]] = self.positions[n[at]] + walked
            todo, rows, walked = todo[~at], self.back(rows[~at]), walked + 1
        return found


def find_in_shard(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[list]]:
    """For each text of a shard: its number of words, the merged word spans of phrases, and their items."""
    number, parts, sizes = phrases.numbers.get, [], []
    for text in texts:
        words = words_of(text, ALNUM_WORDS)
        sizes.append(len(words))
        parts.append(np.fromiter((number(w, 0) for w in words), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[dict] = [{} for _ in texts]
    if not len(phrases.holders) or not texts:
        return sizes, spans, [[] for _ in texts]
    words = np.concatenate(parts)
    # Words that no phrase has only end comparisons, so one of them stands for a row of them.
    kept = np.flatnonzero((words > 0) | np.append(True, words[:-1] > 0))
    symbols = np.append(words[kept], 0)
    index = FmIndex(symbols, len(phrases.numbers))
    low, high = index.search(phrases.backwards)
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]
    start = kept[index.locate(rows)]
    starts = np.cumsum([0, *(s + 1 for s in sizes)])
    doc = np.searchsorted(starts, start, side="right") - 1
    length = (phrases.backwards > 0).sum(axis=1)[which]
    for i in np.argsort(start, kind="stable").tolist():
        d = int(doc[i])
        a = int(start[i] - starts[d])
        b = a + int(length[i])
        if spans[d] and a <= spans[d][-1][1]:
            spans[d][-1] = (spans[d][-1][0], max(b, spans[d][-1][1]))
        else:
            spans[d].append((a, b))
        items[d].update(dict.fromkeys(phrases.holders[which[i]]))
    return sizes, spans, [list(i) for i in items]


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    if not spans:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    edges = [0, *(edge for a, b in spans for edge in (words[a][0], words[b - 1][1])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, bytes]]]:
    """Test items, a bounded part at a time. The empty part at the end stands for an empty table."""
    part, size = [], 0
    for item, text in items.filter(F.col(text_col).isNotNull()).select(F.col(id_col), F.col(text_col)).toLocalIterator():
        part.append((item, text.encode()))
        size += len(text)
        if size >= ITEM_BLOCK_BYTES:
            yield part
            part, size = [], 0
    yield part


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    done: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if done and a <= done[-1][1]:
            done[-1] = (done[-1][0], max(b, done[-1][1]))
        else:
            done.append((a, b))
    return done


def find_passages(docs: DataFrame, items: DataFrame, keep: list[str], text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Add ``n_words``, ``spans`` (word positions of copied passages) and ``items`` to the kept columns.

    A passage is copied if ``width`` words in a row also stand in an item, or all words of a
    shorter item; words are compared without case and punctuation. Documents never
    leave their task. Null and empty texts have no words, items without words match nothing,
    and repeated rows are searched alike. All items without an id are listed as one null.
    Items beyond a bound are sent in further passes.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
              T.StructField("items", T.ArrayType(items.schema[item_col].dataType))]
    names = {f.name for f in fields}
    keep = [c for c in keep if c not in names]
    found = docs
    for i, block in enumerate(_blocks(items, item_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(Phrases.of(block, width))
        if i:
            found = saved(found.withColumnsRenamed({"spans": "_spans", "items": "_items"}))  # so only one block is in memory

        def make(shared=shared, again=i > 0):
            def find(rows: pa.RecordBatch) -> list:
                sizes, spans, held = find_in_shard(utf8(rows.column(text_col)), shared.value)
                if again:
                    old = [[(s["start"], s["end"]) for s in row] for row in rows.column("_spans").to_pylist()]
                    spans = [_joined(a + b) for a, b in zip(old, spans, strict=True)]
                    held = [list(dict.fromkeys(a + b)) for a, b in
                            zip(rows.column("_items").to_pylist(), held, strict=True)]
                return [sizes, spans, held]

            return find

        carried = [*dict.fromkeys([*keep, text_col])]  # for a next pass
        found = map_texts(found, make, fields, carried, text_col, read=["_spans", "_items"] if i else [],
                          most=SHARD_BYTES)
    return found.select(*keep, *(f.name for f in fields))


def remove_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """The documents with copied passages cut out of their texts; all rows and columns stay.

    The rules are those of ``find_passages``. A null text stays null.
    """
    rest = F.struct(*(c for c in docs.columns if c != text_col)).alias("rest")
    found = find_passages(docs.select(rest, text_col), items, ["rest", text_col], text_col, item_col, item_text_col, width)

    def make():
        def cut(rows: pa.RecordBatch) -> list:
            spans = rows.column("spans").to_pylist()
            return [[t and cut_words(t.encode(), [(s["start"], s["end"]) for s in of]).decode() if of else t
                     for t, of in zip(rows.column(text_col).to_pylist(), spans, strict=True)]]

        return cut

    cleaned = map_texts(found, make, [T.StructField(text_col, T.StringType())], ["rest"], text_col, read=["spans"])
    return cleaned.select("rest.*", text_col).select(docs.columns)
