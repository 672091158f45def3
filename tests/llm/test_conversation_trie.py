"""The trie of conversations against one built in plain Python, on made-up chat turns."""

import random
from hashlib import sha256

import pytest

from pickcast.llm.conversation_trie import conversation_paths, conversation_trie, digest_of_ends


def _expected(chats):
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            children.setdefault(node[:-1], []).append(node)
    ends = {node: sorted(c for c in m if len(chats[c]) == len(node)) for node, m in members.items()}
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children.get(node, [])), leaves[node],
                   saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest() if ends[node] else "") for node, m in members.items())


def _found(spark, chats):
    rows = [(conv, at, *turn) for conv, turns in chats.items() for at, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    nodes, ends = conversation_trie(conversation_paths(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")))
    got = nodes.join(digest_of_ends(ends), "node", "left").collect()
    return sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_children"],
                   r["n_leaves"], r["saved_tokens"], r["ends_sha256"] or "") for r in got)


def test_nodes_equal_a_plain_trie(spark):
    rng = random.Random(10)
    some = [("user", "hi"), ("bot", "hé"), ("user", ""), ("", "hi"), ("user", "1:x")]
    chats = {i: [rng.choice(some[:3 if i % 2 else 5]) for _ in range(rng.randint(0, 6))] for i in range(300)}
    chats |= {1000 + i: some[:4] for i in range(300)}  # one large group of copies, which several shards share
    chats |= {5000: some * 40, 5001: some * 40 + some[:1]}
    assert _found(spark, chats) == _expected(chats)


@pytest.mark.parametrize("chats", [{}, {7: []}, {7: [], 3: []}, {7: [("user", "a")]}])
def test_few_conversations(spark, chats):
    assert _found(spark, chats) == _expected(chats)


def test_null_fields_and_ids(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (None, 0, "user", "nobody's"), (2, 5, "", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes, _ = conversation_trie(conversation_paths(turns, turns.select("conv_id")))
    assert sorted((r["depth"], r["conv_id"], r["n_convs"]) for r in nodes.collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
