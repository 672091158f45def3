"""Fill-in-the-middle texts: a part of each text moves to its end, so that a model learns to fill gaps.

A cut is drawn in units, such as words, but has to be made in the text's bytes. Each text is taken as blocks of fixed size
whose units and code points are counted into a Fenwick tree. A descent through the tree finds the block
of a cut, and only that block is looked at again.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts, utf8

BLOCK = 4096  # bytes
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SPACE, LINE_END = 32, 10


def _char_starts(data: np.ndarray, before: int) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray, before: int) -> np.ndarray:
    blank = np.append(before, data) <= SPACE
    return blank[:-1] & ~blank[1:]


def _line_starts(data: np.ndarray, before: int) -> np.ndarray:
    return np.append(before, data[:-1]) == LINE_END


# Which bytes of a block begin a unit, given the byte before the block. White space belongs to the word before it;
# at the start of a text it is a unit of its own.
UNITS = {"char": _char_starts, "word": _word_starts, "line": _line_starts}


class BlockCounts:
    """Units and code points in the blocks of a UTF-8 text, as a Fenwick tree. The first unit begins with the text."""

    def __init__(self, text: bytes, unit: str = "char"):
        self.data, self.starts = np.frombuffer(text, np.uint8), UNITS[unit]
        self.blocks = -(-len(text) // BLOCK)
        counts = [(np.count_nonzero(units), np.count_nonzero(chars)) for units, chars in map(self._block, range(self.blocks))]
        sums = np.cumsum([(0, 0), *counts], axis=0)
        at = np.arange(self.blocks + 1)
        self.tree = (sums - sums[at - (at & -at)]).tolist()
        self.units, self.chars = sums[-1].tolist()

    def _block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        start = block * BLOCK
        data = self.data[start:start + BLOCK]
        units = self.starts(data, self.data[start - 1] if start else LINE_END)
        if not start:
            units[0] = True
        return units, _char_starts(data, 0)

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and code points before unit number ``units``, counted from 0, or before the end."""
        if units >= self.units:
            return len(self.data), self.chars
        block = chars = 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if block + step <= self.blocks and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                chars += self.tree[block][1]
        inside, points = self._block(block)
        at = int(np.flatnonzero(inside)[units])
        return block * BLOCK + at, chars + int(np.count_nonzero(points[:at]))


def fill_in_middle(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", unit: str = "char",
                   seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Add each text's infilling form to the kept columns.

    ``n`` counts the text's units (``char``, ``word`` or ``line``). ``output`` is, by ``form``: ``psm``, prefix, suffix and
    middle; ``spm``, suffix, prefix and middle; ``plain``, the text as it is. Each part follows its mark.
    ``prefix_chars`` and ``middle_chars`` count code points; they are null for plain texts. Both cuts and the form are drawn from
    the SHA-256 of the seed and the id, so equal ids get equal draws, and a null id counts as an empty one.
    Texts that are empty, null or hold a mark stay plain. Repeated rows each get a result; an empty table gives an empty one.
    A kept column named like a result gives way to it. A task holds one text and its output at a time beside the batch.
    """
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def infill(key: object, text: bytes) -> tuple:
        counts = BlockCounts(text, unit)
        digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
        one, other, form, order = (int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
        if not text or form % 100 >= 100 - plain_percent or any(m.encode() in text for m in marks):
            return counts.units, "plain", None, None, text
        (start, before), (end, until) = map(counts.cut, sorted(x % (counts.units + 1) for x in (one, other)))
        prefix, middle, suffix = prefix_mark + text[:start], middle_mark + text[start:end], suffix_mark + text[end:]
        suffix_first = order % 100 < suffix_first_percent
        parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
        return counts.units, "spm" if suffix_first else "psm", before, until - before, b"".join(parts)

    def make():
        def run(rows: pa.RecordBatch) -> list:
            made = map(infill, rows.column(id_col).to_pylist(), utf8(rows.column(text_col)))
            *columns, output = zip(*made, strict=True)
            return [*columns, pa.array(output, pa.binary()).cast(pa.string())]

        return run

    fields = [T.StructField("n", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
              T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]
    return map_texts(docs, make, fields, keep, text_col, read=[id_col])


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
