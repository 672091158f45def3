"""Byte-pair encoding as a stream with bounded lookahead, and its inverse.

A token is final once the bytes that could still change it have been read. How
many that is follows from the merge list alone, so texts and even single
words of any length are encoded with constant working memory.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pickcast.llm.batches import keep_in_worker, map_texts

# How byte-level vocabularies split text before merging; merges never cross these pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space before more white space or the end: there, the pieces do not part at the space.
WIDE_GAP = re.compile(r" (?:\s|\Z)")
SETTLED = 3  # characters after a piece that fix its end
KEPT = 300_000  # strings whose tokens a task remembers
BLOCK = 1 << 16  # characters or tokens that the streams take at once
NO_MERGE = 1 << 62


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Memory(dict):
    """Remembers the results of a function, and starts anew when full."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairCoder:
    """Encodes text to token ids and back, as a byte-level vocabulary file defines it."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the text of a tokenizer file (JSON) with a byte-level BPE model."""
        spec = json.loads(vocabulary)
        names, vocab = byte_names(), spec["model"]["vocab"]
        as_bytes = {name: bytes(names[c] for c in name) for name in vocab}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: as_bytes[name] for name, i in vocab.items()}
        self.token_bytes |= {i: s.encode() for s, i in self.special.items()}
        self.byte_id = [0] * 256
        for i, b in self.token_bytes.items():
            if len(b) == 1:
                self.byte_id[b[0]] = i
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        # Rank and result of a merge in one number, so that the least one is the next to apply.
        self.pairs = {a << 32 | b: rank << 32 | made for rank, (a, b, made) in reversed([*enumerate(pairs)])}
        self.lookahead = self._sufficient_lookahead(pairs)
        self.window = 2 * self.lookahead + 2 * max(map(len, self.token_bytes.values()))
        self.any_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.longest_special = max(map(len, self.special), default=0)
        # Both remember tokens as packed 32-bit numbers, a fraction of what tuples take.
        self.piece_ids = _Memory(self._packed)
        self.spaced_ids = _Memory(self._packed_unit)

    def _sufficient_lookahead(self, pairs: list[tuple[int, int, int]]) -> int:
        """Bytes after a token's end that can decide whether it comes about.

        Whether a merge happens depends on its right part: how that part came about,
        and whether an earlier merge takes it away to the right. Both are known
        from earlier merges, so one pass in merge order finds the longest chain.
        """
        formed: dict[int, int] = {}  # token: bytes after its end that decide its making
        taken: dict[int, int] = {}  # token: bytes after its end that decide whether it is merged rightwards
        for left, right, made in pairs:
            after = max(formed.get(right, 0), taken.get(right, 0))
            formed[made] = max(after, formed.get(made, 0))
            taken[left] = max(taken.get(left, 0), len(self.token_bytes[right]) + after)
        return max(taken.values(), default=0)

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merges to a short run of bytes, the earliest in the list first."""
        ids, pairs = [self.byte_id[b] for b in data], self.pairs
        ranks = [pairs.get(a << 32 | b, NO_MERGE) for a, b in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i:i + 2] = [best & 0xFFFFFFFF]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = pairs.get(ids[i] << 32 | ids[i + 1], NO_MERGE)
            if i:
                ranks[i - 1] = pairs.get(ids[i - 1] << 32 | ids[i], NO_MERGE)
        return ids

    def _packed(self, piece: str) -> bytes:
        return np.array(self._whole(piece.encode()), np.int32).tobytes()

    def _packed_unit(self, unit: str) -> bytes:
        """Packed tokens of a space and the string after it. One that is a single piece is remembered as a unit only."""
        first, *rest = PIECES.findall(" " + unit)
        return b"".join(map(self.piece_ids.__getitem__, [first, *rest])) if rest else self._packed(first)

    def _settled(self, data: bytes, start: int) -> Iterator[int]:
        """Tokens from ``start`` on that no byte after the window can change."""
        end, limit = start, start + self.window - self.lookahead
        for token in self._merge(data[start:start + self.window]):
            end += len(self.token_bytes[token])
            if end > limit:
                return
            yield token

    def _whole(self, data: bytes) -> list[int]:
        """Tokens of one piece of any length."""
        ids: list[int] = []
        start = 0
        while len(data) - start > self.window:
            for token in self._settled(data, start):
                ids.append(token)
                start += len(self.token_bytes[token])
        return ids + self._merge(data[start:])

    def stream(self, chunks: Iterable[str], block: int = BLOCK) -> Iterator[np.ndarray]:
        """Token ids of the text that the chunks make up, each given out once it is final.

        At most ``block`` characters and one chunk wait at a time, or a few windows of the longest piece.
        """
        text = ""
        for chunk in chain(chunks, [None]):
            text += chunk or ""
            if chunk is not None and len(text) < block:
                continue
            while found := self.any_special.search(text):
                yield self._final(text[:found.start()])
                yield np.array([self.special[found[0]]], np.int32)
                text = text[found.end():]
            if chunk is None:
                yield self._final(text)
            elif end := self._last_border(text, len(text) - self.longest_special - SETTLED):
                yield self._final(text[:end])
                text = text[end:]
            elif len(text) > 4 * self.window + self.longest_special:
                ids, text = self._front(text)
                yield np.array(ids, np.int32)

    def _last_border(self, text: str, end: int) -> int:
        """The last place up to ``end`` where a piece begins whatever follows the text, or 0."""
        at = text.rfind(" ", 1, max(end, 1))
        if at > 0 and text[at - 1].isalnum() and text[at + 1].isalnum():
            return at
        border = 0
        for piece in PIECES.finditer(text, 0, max(end + SETTLED, 0)):
            if piece.end() > end:
                break
            border = piece.end()
        return border

    def _final(self, text: str) -> np.ndarray:
        """Token ids of text that ends where a piece does. Strings between spaces are remembered, if pieces part there."""
        if WIDE_GAP.search(text):
            packed = [*map(self.piece_ids.__getitem__, PIECES.findall(text))]
        else:
            first, *rest = text.split(" ")
            packed = [*map(self.piece_ids.__getitem__, PIECES.findall(first)), *map(self.spaced_ids.__getitem__, rest)]
        return np.frombuffer(b"".join(packed), np.int32)

    def _front(self, text: str) -> tuple[list[int], str]:
        """Final tokens at the front of one very long piece that has not ended, and the text after them."""
        keep = self.window + self.longest_special
        data, ids, start, done = text[:-keep].encode(), [], 0, (0, 0)
        while len(data) - start > self.window:
            for token in self._settled(data, start):
                ids.append(token)
                start += len(self.token_bytes[token])
                if start < len(data) and data[start] & 0xC0 != 0x80:  # not within a character
                    done = len(ids), start
        return ids[:done[0]], data[done[1]:].decode() + text[-keep:]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, which passes through the stream in blocks."""
        return np.concatenate([*self.stream(text[i:i + BLOCK] for i in range(0, len(text), BLOCK))])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids. A character's bytes may lie in several tokens; invalid ones become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [state.decode(b"".join(map(self.token_bytes.__getitem__, ids[i:i + BLOCK].tolist())))
                 for i in range(0, len(ids), BLOCK)]
        return "".join(parts) + state.decode(b"", True)


def encode_texts(docs: DataFrame, vocabulary_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``ids`` (token ids) and ``decoded`` (their text) to the kept columns.

    Null reads as the empty text, which has no tokens. ``vocabulary_path`` is read once, by
    this process, and its text is sent to the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        coder = _coder(shared.value)

        def run(rows: pa.RecordBatch) -> list:
            ids = [coder.encode(text or "") for text in rows.column(text_col).to_pylist()]
            return [ids, [coder.decode(i) for i in ids]]

        return run

    return map_texts(docs, make, [T.StructField("ids", T.ArrayType(T.IntegerType())),
                                  T.StructField("decoded", T.StringType())], keep, text_col)


def _coder(vocabulary: str) -> BytePairCoder:
    """One coder per vocabulary and worker process; later tasks find its remembered words, until other work needs the memory."""
    return keep_in_worker(("coder", hash(vocabulary)), lambda: BytePairCoder(vocabulary))
