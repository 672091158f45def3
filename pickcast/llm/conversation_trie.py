"""Prefix trie of conversations: which ones start alike, and what sharing their common starts would save.

A conversation's path is the chain of its turns' digests. Sorted paths are cut into shards, and all conversations
below a node stand together, so a node lies in one shard unless it leads to the first path of a later one. Those first
paths, the splitters, form a small trie, the skeleton, that every task gets. A task finishes all other nodes by itself
in one pass over its sorted shard. For nodes of the skeleton it emits partial sums, which are then added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickcast.llm.batches import small_batches

DIGEST, LENGTH = 16, 4  # bytes of a turn's digest and of its text's length, which together are a step of a path
STEP = DIGEST + LENGTH
SHARD = 100_000  # conversations; a task holds the unfinished nodes of one shard
ROWS = 2_000  # nodes in an output batch
SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
FOUND = ("skeleton int, node long, parent long, parent_conv_id long, depth long, " + ", ".join(f"{c} long" for c in SUMS)
         + ", ends array<long>")


@dataclass
class Skeleton:
    """The trie of the splitters. Node 0 is the root, and parents come before their children."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    lengths: list[int] = field(default_factory=lambda: [0])
    children: dict[tuple[int, bytes], int] = field(default_factory=dict)

    def add(self, path: bytes) -> None:
        node = 0
        for at in range(0, len(path), STEP):
            step = path[at:at + STEP]
            child = self.children.get((node, step))
            if child is None:
                child = self.children[node, step] = len(self.parents)
                self.parents.append(node)
                self.depths.append(self.depths[node] + 1)
                self.lengths.append(_length(step))
            node = child


def _length(step: bytes) -> int:
    return int.from_bytes(step[DIGEST:])


class Open:
    """A node on the current path, with the sums of what has been closed below it."""

    __slots__ = ("skeleton", "number", "length", "ends", "waiting", "least", "convs", "children", "leaves", "saved")

    def __init__(self, skeleton: int | None, number: int, length: int):
        self.skeleton, self.number, self.length = skeleton, number, length
        self.ends: list[int] = []
        self.waiting: list[list] = []  # finished children, until this node's least member is known
        self.least: int | None = None
        self.convs = self.children = self.leaves = self.saved = 0

    def take(self, conv: int, convs: int) -> None:
        self.least = conv if self.least is None else min(self.least, conv)
        self.convs += convs


def _shard_nodes(rows: Iterator[tuple[bytes, int]], skeleton: Skeleton, first_number: int) -> Iterator[list]:
    """Rows of ``FOUND`` for one shard of sorted paths."""
    numbers = count(first_number)
    stack = [Open(0, -1, 0)]
    before = b""

    def close() -> Iterator[list]:
        node, depth = stack.pop(), len(stack)
        if node.skeleton is not None:
            yield [node.skeleton, None, None, None, depth, node.least, node.convs, node.children, node.leaves, node.saved, node.ends]
            return
        saved, leaves, parent = node.saved + (node.convs - 1) * node.length, max(node.leaves, 1), stack[-1]
        for child in node.waiting:
            child[3] = node.least
            yield child
        row = [None, node.number, parent.number, None, depth, node.least, node.convs, node.children, leaves, saved, node.ends]
        parent.take(node.least, node.convs)
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        if parent.skeleton is None:
            parent.waiting.append(row)
        else:
            yield row

    for path, conv in rows:
        at = 0
        while at < len(before) and before[at:at + STEP] == path[at:at + STEP]:
            at += STEP
        while len(stack) - 1 > at // STEP:
            yield from close()
        for start in range(at, len(path), STEP):
            step, parent = path[start:start + STEP], stack[-1]
            known = None if parent.skeleton is None else skeleton.children.get((parent.skeleton, step))
            stack.append(Open(known, next(numbers) if known is None else -1 - known, _length(step)))
        stack[-1].ends.append(conv)
        stack[-1].take(conv, 1)
        before = path
    while stack:
        yield from close()


def _add_up(skeleton: Skeleton, sums: dict[int, dict]) -> list[tuple]:
    """Final rows of the skeleton's nodes, from the leaves up."""
    for node in range(len(skeleton.parents) - 1, -1, -1):
        own = sums[node]
        own["n_leaves"] = max(own["n_leaves"], 1)
        own["saved_tokens"] += (own["n_convs"] - 1) * skeleton.lengths[node]
        if node:
            parent = sums[skeleton.parents[node]]
            parent["conv_id"] = min(c for c in (parent["conv_id"], own["conv_id"]) if c is not None)
            parent["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += own[name]
    return [(-1 - node, -1 - parent if node else None, sums[parent]["conv_id"] if node else None, skeleton.depths[node],
             *(sums[node][c] for c in SUMS)) for node, parent in enumerate(skeleton.parents)]


def conversation_paths(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, 20 bytes for each turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    step = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0"))
    steps = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), step.alias("step")).alias("at"))
    rows = steps.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")), allowMissingColumns=True)
    return rows.dropna(subset=["conv_id"]).groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: t["step"]), "")).alias("path"))


def conversation_trie(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``conversation_paths``, and the conversations that end at each.

    Each distinct start of a conversation is a node; the root is the empty start. Nodes have ``node``, ``parent``,
    ``depth``, ``conv_id`` (their smallest member), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of the subtree
    and ``saved_tokens``: code points of the subtree's turns that would not be stored again if each was stored once.
    The second table has ``node``, ``part`` and ``ends``, a rising list of conversations. The parts of a node that many
    conversations end at come from several shards and follow each other by ``part``.

    Turns are ordered by number, null first, then by content; null roles and texts are empty. Rows without a conversation
    id belong to none and are left out. Without conversations there are no nodes, not even a root. A conversation is
    one row, so its path has to fit in a task.
    """
    spark = paths.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), paths.count() // SHARD)
    ordered = small_batches(paths).repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    skeleton = Skeleton()
    firsts = ordered.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("path"))
    for i, row in enumerate(firsts.orderBy("shard").toLocalIterator()):
        if i:
            skeleton.add(bytes(row["path"]))
    shared = spark.sparkContext.broadcast(skeleton)
    columns = [f.strip().split(" ")[0] for f in FOUND.split(",")]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, conv) for batch in batches for path, conv in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        first = next(rows, None)
        made: list[list] = []
        if first:
            for row in _shard_nodes(_chain(first, rows), shared.value, TaskContext.get().partitionId() << 32):
                made.append(row)
                if len(made) == ROWS:
                    yield _batch(made)
                    made = []
        yield _batch(made)

    def _batch(made: list[list]) -> pa.RecordBatch:
        kinds = [pa.int32(), *[pa.int64()] * (len(columns) - 2), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in made], kind) for i, kind in enumerate(kinds)], names=columns)

    found = ordered.select("path", "conv_id").mapInArrow(finish, FOUND).checkpoint()
    partial = found.filter("skeleton is not null")
    sums = partial.groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS[1:]))
    totals = {r["skeleton"]: r.asDict() for r in sums.collect()}
    kept = ["node", "parent", "parent_conv_id", "depth", *SUMS]
    top = spark.createDataFrame(_add_up(skeleton, totals) if totals else [], ", ".join(f"{c} long" for c in kept))
    parents = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id")))
    nodes = (found.filter("skeleton is null").join(parents, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(kept).unionByName(top))
    ends = found.filter(F.size("ends") > 0).select(
        F.coalesce("node", -1 - F.col("skeleton").cast("long")).alias("node"), F.get("ends", F.lit(0)).alias("part"), "ends")
    return nodes, ends


def _chain(first: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rows


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined conversations: ``node`` and ``ends_sha256``, in hex.

    Parts stream through the digest one after the other, so a node of any size needs no more memory than a part.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for number, part in zip(batch.column("node").to_pylist(), batch.column("joined").to_pylist(), strict=True):
                if number != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = number, sha256(part.encode())
                else:
                    state.update(b"," + part.encode())
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    def _digests(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                          names=["node", "ends_sha256"])

    joined = ends.select("node", "part", F.array_join(F.col("ends").cast("array<string>"), ",").alias("joined"))
    return joined.repartition("node").sortWithinPartitions("node", "part").select("node", "joined").mapInArrow(
        digest, "node long, ends_sha256 string")
