"""Removes passages that occur earlier in the corpus, by merging sorted runs of suffixes.

Sorting every suffix of a large corpus moves each byte a hundred times. Here only suffixes
at anchors are sorted. The anchor of a string of ``length`` bytes is the place in it where a hash of
the next ``GRAM`` bytes is least, so equal strings have equal anchors, and neighbouring strings share
one. Anchors whose first bytes occur only once in the corpus can't repeat and drop out before any text
is exchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import map_texts, slices, small_batches, utf8
from pickcast.llm.rolling import span_hashes

GRAM = 20
SLICE_BYTES = 1 << 18  # text whose anchors are found at once; each byte takes some hundred bytes of memory
CONTEXTS = 10_000  # after so many, the strings in them are compared
RUN_STRINGS = 50_000  # strings that are sorted at once, over all parts
LAST = (1 << 63) - 1  # stands for a null id: such documents come after all others
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
KEY = ["order", "text_key"]
# Scripts without spaces between words.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes in the texts.

    Returns, for each anchor: its text, its place, the hash of the bytes there, and the first and last start of
    the strings that it stands for.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams = span_hashes(data, GRAM)
    bits = np.uint64(len(data).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    window, done = length - GRAM + 1, 1
    while done < window:  # least of ever longer stretches
        step = min(done, window - done)
        least = np.minimum(least[:len(least) - step], least[step:])
        done += step
    text = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[text])
    at = (least[starts] & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    new = np.append(True, (at[1:] != at[:-1]) | (text[starts[1:]] != text[starts[:-1]]))[:len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    owner = text[starts[first]]
    base = (ends - sizes)[owner]
    return owner, at[first] - base, grams[at[first]].astype(np.int64), starts[first] - base, starts[last] - base


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """What each sorted string shares with the one before, and the rest of it."""
    shared = [0, *map(common_prefix, strings, strings[1:])][:len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded sorted runs: yields run, place in it, string, and what it shares with the one before.

    A loser tree remembers for each waiting string what it shares with the last winner. The string that
    shares more is smaller; only ties are compared, and only beyond the shared part.
    """
    n = len(runs)
    place, shared = [0] * n, [0] * n
    current: list[bytes | None] = [rest[0] if rest else None for _, rest in runs]
    losers = [-1] * n

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        common = common_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[common:common + 1] <= y[common:common + 1] else (b, a)
        shared[loser] = common
        return winner, loser

    winner = 0
    for run in range(n):
        node, winner = (run + n) // 2, run
        while node:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            winner, losers[node] = first(winner, losers[node])
            node //= 2
    while n and current[winner] is not None:
        string = current[winner]
        yield winner, place[winner], string, shared[winner]
        place[winner] += 1
        prefixes, rests = runs[winner]
        if place[winner] < len(rests):
            shared[winner] = prefixes[place[winner]]
            current[winner] = string[:shared[winner]] + rests[place[winner]]
        else:
            current[winner] = None
        node = (winner + n) // 2
        while node:
            winner, losers[node] = first(winner, losers[node])
            node //= 2


def later_copies(contexts: list[tuple[bytes, int, tuple]], length: int) -> Iterator[tuple[tuple, int]]:
    """Place and number of string starts in the contexts that have an earlier copy in another one.

    A context is the text from the anchor on followed by the text before it, the size of the latter, and the
    place of its start in the corpus. Strings are compared by 64-bit hashes.
    """
    contexts.sort(key=lambda c: c[2])
    texts = [s[len(s) - left:] + s[:len(s) - left] for s, left, _ in contexts]
    sizes = np.array([len(t) for t in texts])
    number = sizes - length + 1
    context = np.repeat(np.arange(len(texts)), number)
    within = np.arange(len(context)) - (np.cumsum(number) - number)[context]
    strings = span_hashes(np.frombuffer(b"".join(texts), np.uint8), length)[(np.cumsum(sizes) - sizes)[context] + within]
    _, first, which = np.unique(strings, return_index=True, return_inverse=True)
    copied = np.flatnonzero(first[which] != np.arange(len(strings)))
    new = np.flatnonzero(np.append(True, (np.diff(copied) > 1) | (np.diff(context[copied]) > 0))[:len(copied)])
    for i, n in zip(copied[new].tolist(), np.diff(np.append(new, len(copied))).tolist(), strict=True):
        *doc, start = contexts[context[i]][2]
        yield (*doc, start + int(within[i])), n


def repeated(runs: list[tuple[list[int], list[bytes]]], about: list[tuple[Sequence[int], ...]],
             length: int) -> Iterator[tuple[tuple, int]]:
    """Place and number of string starts with an earlier copy, from all runs of some anchor hashes.

    ``about`` has the left sizes and the parts of the places of each run's strings. Contexts that are alike throughout are
    settled as they pass; those that share an anchor only are gathered, for many anchors at once.
    """
    waiting: list[tuple[bytes, int, tuple]] = []
    anchor = 0  # where the contexts of the current anchor begin
    same: dict[int, int] = {}  # of the current string, by left size: its number among those waiting
    before = b""
    for run, i, string, shared in merged(runs):
        left, *parts = [column[i] for column in about[run]]
        place = tuple(parts)
        if shared < GRAM:
            if len(waiting) == anchor + 1:
                waiting.pop()
            if len(waiting) >= CONTEXTS:
                yield from later_copies(waiting, length)
                waiting = []
            anchor, same = len(waiting), {}
        elif shared < len(string) or len(string) != len(before):
            same = {}
        before = string
        if left not in same:
            same[left] = len(waiting)
            waiting.append((string, left, place))
            continue
        known = waiting[same[left]][2]
        if place < known:
            waiting[same[left]] = (string, left, place)
        if place != known:
            yield max(place, known), len(string) - length + 1
    if waiting:
        yield from later_copies(waiting, length)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Keys of the documents whose whole text an earlier document has."""
    keys = docs.select(*KEY, F.xxhash64(F.lit(1), "text").alias("check"))
    first = keys.groupBy("text_key", "check").agg(F.min("order").alias("first"), F.max("order").alias("last"))
    return (keys.join(first.filter("first < last"), ["text_key", "check"]).filter("order > first")
            .select(*KEY, F.lit(True).alias("copy")).distinct())


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``order``, ``text_key`` and ``spans``: the bytes of each document that an earlier string covers.

    ``docs`` has ``order``, ``text_key``, ``text`` and ``copy``, which marks exact copies; they add
    no string that an earlier document lacks. Documents without repeated bytes are left out, as are those copies.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                owner, _, gram, _, _ = anchors(_originals(rows), length)
                keys = [rows.column(c).take(pa.array(owner)) for c in KEY]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(gram)], names=[*KEY, "gram"])

    grams = small_batches(docs).mapInArrow(list_grams, "order long, text_key long, gram long")
    twice = grams.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram")
    wanted = grams.join(twice, "gram").groupBy(*KEY).agg(F.collect_set("gram").alias("grams"))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}  # strings by part
        size = 0
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                texts = _originals(rows)
                owner, at, gram, first, last = anchors(texts, length)
                lists = rows.column("grams")
                known = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
                kept = np.flatnonzero(np.isin(_paired(owner, gram), _paired(known, lists.flatten().to_numpy())))
                places = list(zip(*(rows.column(c).to_pylist() for c in KEY), strict=True))
                for o, a, g, f, e in zip(*(x[kept].tolist() for x in (owner, at, gram, first, last)), strict=True):
                    text = texts[o]
                    found.setdefault(g % parts, []).append((text[a:e + length] + text[f:a], max(a - f, 0), *places[o], f))
                size += len(kept)
                if size >= RUN_STRINGS:
                    yield _runs(found)
                    found, size = {}, 0
        yield _runs(found)

    def merge_runs(table: pa.Table) -> pa.Table:
        rows = range(table.num_rows)
        about = [tuple(memoryview(table.column(c)[i].values.to_numpy()) for c in ("left", *KEY, "start")) for i in rows]
        runs = [tuple(table.column(c)[i].as_py() for c in ("shared", "rest")) for i in rows]
        found = [(*place, place[2] + n - 1 + length) for place, n in repeated(runs, about, length)]
        return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(SPAN_COLUMNS.items())})

    return (docs.join(wanted, KEY).mapInArrow(sort_runs, RUN_SCHEMA)
            .groupBy("part").applyInArrow(merge_runs, "order long, text_key long, start int, end int")
            .groupBy(*KEY).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))


def _runs(found: dict[int, list]) -> pa.RecordBatch:
    """One sorted, front-coded run for each part."""
    made = []
    for part, strings in found.items():
        strings.sort()
        text, left, order, key, start = zip(*strings, strict=True)
        made.append(dict(zip(RUN.names, (part, *front_coded(list(text)), left, order, key, start), strict=True)))
    return pa.RecordBatch.from_pylist(made, schema=RUN)


def _originals(rows: pa.RecordBatch) -> list[bytes]:
    """Texts, with exact copies left empty."""
    return [b"" if copy else text for text, copy in zip(utf8(rows.column("text")), rows.column("copy").to_pylist(), strict=True)]


def _paired(owner: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """One number for a text and an anchor hash in it."""
    return gram ^ owner * np.int64(0x9E3779B97F4A7C1)


SPAN_COLUMNS = {"order": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "end": pa.int32()}
RUN = pa.schema([("part", pa.int32()), ("shared", pa.list_(pa.int16())), ("rest", pa.list_(pa.binary())),
                 ("left", pa.list_(pa.int16())), ("order", pa.list_(pa.int64())), ("text_key", pa.list_(pa.int64())),
                 ("start", pa.list_(pa.int32()))])
RUN_SCHEMA = ("part int, shared array<smallint>, rest array<binary>, left array<smallint>, order array<long>, "
              "text_key array<long>, start array<int>")


def union_of(spans: list[dict], overlap: int = 0) -> list[tuple[int, int]]:
    """Sorted spans with those that touch, or share at least ``overlap`` bytes, made one."""
    done: list[list[int]] = []
    for span in spans or ():
        if done and span["start"] <= done[-1][1] - overlap:
            done[-1][1] = max(done[-1][1], span["end"])
        else:
            done.append([span["start"], span["end"]])
    return [(a, b) for a, b in done]


def whole_words(text: bytes, start: int, end: int) -> int:
    """Number of words that lie within the span; in scripts without spaces, each character is one."""
    near = [text[max(i - 4, 0):i].decode("utf-8", "ignore")[-1:] + text[i:i + 4].decode("utf-8", "ignore")[:1] for i in (start, end)]
    parted = sum(len(pair) == 2 and WORD.fullmatch(pair) is not None for pair in near)
    return len(WORD.findall(text[start:end].decode("utf-8", "ignore"))) - parted


def long_passages(text: bytes, spans: list[dict], length: int, words: int) -> list[tuple[int, int]]:
    """The repeated passages of at least ``words`` words, as sorted spans that don't touch.

    Every string of ``length`` bytes in a passage is repeated, so spans that only touch are two passages.
    """
    kept = [(a, b) for a, b in union_of(spans, length - 1) if whole_words(text, a, b) >= words]
    return union_of([{"start": a, "end": b} for a, b in kept])


def cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the spans."""
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, keep: list[str], length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text", as_text: bool = False, words: int = 0) -> DataFrame:
    """Add ``removed`` (byte spans) and ``kept_bytes`` (the other bytes) to the kept columns.

    With ``as_text``, the other bytes come as ``kept_text``, without characters that are cut in part.

    A byte is removed if a string of ``length`` bytes over it also starts earlier: in a document with a smaller
    id, or further up in the same one. With ``words``, only passages of at least so many words are removed. Strings don't cross documents, and all are judged on the given texts.
    Null and empty texts lose nothing. Documents without id come last; rows that repeat an id
    are ordered by a hash of their text, and exact repeats of a row are one document.
    """
    name, kind = ("kept_text", T.StringType()) if as_text else ("kept_bytes", T.BinaryType())
    keep = [c for c in keep if c not in ("removed", name)]
    rest = F.struct(*keep).alias("rest")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("order"),
                       F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"), rest)
    # Every step reads the texts from this one shuffle. None drops a column, or Spark would make another.
    rows = rows.repartition(*KEY).join(exact_copies(rows), KEY, "left")
    spans = repeated_spans(rows, length)

    def make():
        def cut(batch: pa.RecordBatch) -> list:
            texts = utf8(batch.column("text"))
            spans = [[{"start": 0, "end": len(t)}] if copy and len(t) >= length else s for t, copy, s in zip(
                texts, batch.column("copy").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            found = [long_passages(t, s, length, words) if words else union_of(s) for t, s in zip(texts, spans, strict=True)]
            left = map(cut_bytes, texts, found)
            return [found, [b.decode("utf-8", "ignore") for b in left] if as_text else list(left)]

        return cut

    return map_texts(rows.join(spans, KEY, "left"), make, [
        T.StructField("removed", SPANS), T.StructField(name, kind)],
        ["rest"], "text", read=["spans", "copy", *KEY]).select("rest.*", "removed", name)
