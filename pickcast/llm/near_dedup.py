"""Near-duplicate documents: HyperMinHash bands find candidates, full shingle sets decide."""

from __future__ import annotations

from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickcast.llm.batches import SPACED_WORDS, map_texts, utf8
from pickcast.llm.components import components, saved
from pickcast.llm.rolling import ODD, hashes_between, mix
from pickcast.operators.joins import maybe_broadcast

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS  # registers of a signature
MANTISSA_BITS = 10  # kept below the leading one of a bucket's least hash
MISSED = 1e-6  # chance that a pair right at the threshold shares no band
BLOCK = 256  # documents of one group that are compared in one task
PIVOTS = 16  # members of a large group, about, that every block of it is compared with
TEXT_BYTES = 1 << 18  # text that is hashed at once; each byte takes some fifty bytes of memory
SENT_IDS = 500_000  # ids that every task may get, to pick their texts where they lie
MARGIN = 0.2  # estimates this far below the threshold rule a pair out; over 5 standard errors
# Each empty bucket's order of preference among the others.
PREFERENCE = np.random.default_rng(5).permuted(np.tile(np.arange(BUCKETS, dtype=np.int16), (BUCKETS, 1)), axis=1)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``width`` words.

    Words are parted by ASCII white space and compared without case. A text of fewer words has
    one run with all of them; one without words has none.
    """
    part = np.cumsum([0, *map(len, texts)])[:-1] // TEXT_BYTES
    return [s for _, some in groupby(range(len(texts)), part.__getitem__) for s in _sets_of([texts[i] for i in some], width)]


def _sets_of(texts: list[bytes], width: int) -> list[np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]).translate(SPACED_WORDS) + b" ", np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = edges if not inside[0] else np.append(0, edges)
    starts, ends = edges[::2], edges[1::2]
    words = hashes_between(data, starts, ends)
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    last = np.repeat(bounds[1:], np.diff(bounds))
    padded = np.append(words, np.zeros(width, np.uint64))
    at, runs = np.arange(len(words)), np.zeros(len(words), np.uint64)
    for i in range(width):
        runs = mix(runs + np.where(at + i < last, padded[i:i + len(words)], np.uint64(i + 1)))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sets.append(np.unique(runs[a:max(b - width + 1, a + 1)]) if b > a else runs[:0])
    return sets


def registers(hashes: np.ndarray) -> np.ndarray:
    """One compressed register per bucket: leading zeros and the bits after the first one of its least hash.

    The top bits of a hash name its bucket, so the sorted set lists each bucket's least hash
    first. An empty bucket takes the register of the filled one that it prefers.
    """
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    filled, first = np.unique(buckets, return_index=True)
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) | np.uint64(1 << BUCKET_BITS - 1)
    exponent = np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]
    zeros = np.uint64(53) - exponent.astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    values = (np.minimum(zeros, np.uint64(62)) + np.uint64(1)) << np.uint64(MANTISSA_BITS) | mantissa
    if len(filled) == BUCKETS:
        return values.astype(np.uint16)
    source = PREFERENCE[:, filled].argmin(axis=1)
    source[filled] = np.arange(len(filled))
    return values[source].astype(np.uint16)


def rows_per_band(threshold: float) -> int:
    """The most registers per band with which pairs at the threshold still meet almost surely."""
    return max(r for r in range(1, 17) if r == 1 or (1 - threshold ** r) ** (BUCKETS // r) <= MISSED)


def band_keys(regs: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of registers."""
    n = BUCKETS // rows
    bands, keys = regs[:n * rows].reshape(n, rows).astype(np.uint64), np.arange(n, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * ODD + bands[:, i])
    return keys.astype(np.int64)


def estimated_similarity(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less those equal by chance.

    Different least hashes share a leading-zero count with probability 1/3 and then a mantissa with
    ``2 ** -MANTISSA_BITS``.
    """
    chance = 2.0 ** -MANTISSA_BITS / 3
    return np.clip((equal - chance) / (1 - chance), 0, 1)


def _links(sets: list[np.ndarray], percent: int, group: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all pairs with ``100 * intersection >= percent * union``.

    ``group`` numbers what is connected already. Nothing is compared within a group, and each link joins two of them.
    """
    n = len(sets)
    regs = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group, links = group.copy(), []
    for a in range(n - 1):
        later = np.arange(a + 1, n)
        later = later[(group[later] != group[a])
                      & (100 * np.minimum(sizes[later], sizes[a]) >= percent * np.maximum(sizes[later], sizes[a]))]
        likely = estimated_similarity((regs[later] == regs[a]).mean(axis=1)) >= percent / 100 - MARGIN
        for b in later[likely].tolist():
            if group[b] == group[a]:
                continue
            at = np.searchsorted(sets[a], sets[b])
            common = int(np.count_nonzero(sets[a][np.minimum(at, sizes[a] - 1)] == sets[b]))
            if 100 * common >= percent * (int(sizes[a] + sizes[b]) - common):
                links.append((a, b))
                group[group == group[b]] = group[a]
    return links


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more. ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document that has it.

    Documents with the same set are one class from the start, so a group of copies costs one
    row. Of each band that several classes share, the smallest becomes the hub; all classes that meet
    at a hub are compared there on their full sets. A large group is first compared in blocks that share some members,
    which connects most near copies at a cost that grows with the group. Then what is still apart from the group's largest
    component is compared with all of the group. So every pair that shares a band is decided or already connected, and no
    pairs are listed.

    Documents without words, or without an id, link to nothing; rows without id have a null component.
    Rows that repeat an id are judged together under that id.
    """
    rows = rows_per_band(percent / 100)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))

    def make():
        def sign(batch: pa.RecordBatch) -> list:
            sets = shingle_sets(utf8(batch.column("text")), width)
            return [[len(s) for s in sets],
                    [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    [band_keys(registers(s), rows) if len(s) else [] for s in sets]]

        return sign

    signed = saved(map_texts(texts, make, [
        T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))], ["doc_id", "text_key"]))
    usable = signed.filter(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    classes = saved(usable.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("of"), F.first("bands").alias("bands"))
        .select("set_key", "of.doc_id", "of.text_key", "bands"))

    banded = classes.select("doc_id", "text_key", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    groups = saved(banded.join(hubs, "band").select("hub", "doc_id", "text_key").distinct())
    sizes = groups.groupBy("hub").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    sized = groups.join(sizes, "hub")
    own, all_blocks = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)
    is_pivot = (F.col("doc_id") == F.col("hub")) | (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < PIVOTS)
    first = sized.select("hub", "doc_id", "text_key", F.lit(0).alias("one"), F.explode(
        F.when(is_pivot, all_blocks).otherwise(F.array(own))).alias("two"), F.col("doc_id").alias("component"))

    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(texts.dtypes)["doc_id"]]
    ends = T.StructType([T.StructField(c, texts.schema["doc_id"].dataType) for c in "ab"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        known = table.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
        found = _links(shingle_sets([t.encode() for t in table.column("text").to_pylist()], width), percent, known)
        return pa.table({"a": pa.array([ids[a] for a, _ in found], kind), "b": pa.array([ids[b] for _, b in found], kind)})

    def linked(dealt: DataFrame) -> DataFrame:
        return saved(dealt.join(texts, ["doc_id", "text_key"]).select("hub", "one", "two", "doc_id", "component", "text")
                     .groupBy("hub", "one", "two").applyInArrow(compare, ends))

    links = linked(first)
    found = components(links)
    large = sized.filter("blocks > 1").join(found, F.col("doc_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "doc_id")).drop("node")
    main = (large.groupBy("hub", "component").agg(F.count("*").alias("members")).groupBy("hub")
            .agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.sum("members").alias("n"), F.max("members").alias("most"))
            .filter("n > most").select("hub", "main", F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("apart")))
    open_ = saved(large.join(main, "hub"))
    if not open_.isEmpty():
        part = F.pmod(F.xxhash64("doc_id"), F.col("apart")).cast("int")
        apart = open_.filter("component != main").withColumn("one", part).withColumn("two", F.explode(all_blocks))
        others = open_.withColumn("two", own).withColumn("one", F.explode(F.sequence(F.lit(0), F.col("apart") - 1)))
        columns = ["hub", "doc_id", "text_key", "one", "two", "component"]
        again = saved(apart.select(columns).union(others.select(columns)).distinct())
        found = components(links.union(linked(maybe_broadcast(again, SENT_IDS))))  # few ids, as a rule: then no text is shuffled but theirs
    of_class = (classes.join(found, classes["doc_id"] == found["node"], "left")
                .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return (signed.join(of_class, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
