"""Near copies, repeated passages, benchmark passages and components, against brute force on made-up rows."""

import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from pickcast.llm import decontamination, near_dedup, suffix_dedup
from pickcast.llm.components import components
from pickcast.llm.near_dedup import near_duplicates, shingle_sets
from pickcast.llm.suffix_dedup import remove_repeats

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", "  \n", "One", "one ", "a b", "é" * 60, "x"]


def lowered(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def shingles(text, width):
    words = WORDS.findall(lowered(text))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def grouped(links, nodes):
    """Smallest node that each node reaches."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def table(spark, texts):
    """Rows with one more column, whose name an operator also uses."""
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans long").repartition(3)


def near_texts(rng):
    base = [f"w{rng.randint(0, 99)}" for _ in range(120)]
    texts = []
    for _ in range(80):
        words = list(base[:rng.choice([8, 40, 120, 120])])
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 999)}"
        texts.append(" ".join(words))
    return texts + texts[:10] + ODD_TEXTS


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 256), (5, 80, 256), (3, 85, 5)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    monkeypatch.setattr(near_dedup, "PIVOTS", block // 5)
    texts = near_texts(random.Random(width))
    sets = [shingles(t, width) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = grouped(links, range(len(texts)))
    got = near_duplicates(table(spark, texts), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in want}


def test_shingles_keep_control_characters_inside_words():
    texts = ["a\x00b c\td e", "a\x00b c d", "É é\x0bz", ""]
    assert [len(s) for s in shingle_sets([t.encode() for t in texts], 2)] == [len(shingles(t, 2)) for t in texts]


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    links = path + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def without_repeats(texts, length):
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                covered[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        left.append(bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return left


def test_repeats_are_removed_as_a_scan_of_all_strings_does(spark):
    rng = random.Random(4)
    piece = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [piece(n) for n in (60, 99, 100, 101, 150, 400)]
    texts = ["".join(rng.choice([*shared, piece(rng.randint(0, 80))]) for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += ["ab" * 200, "ab" * 90, texts[0], *ODD_TEXTS]
    got = {r["doc_id"]: bytes(r["kept_bytes"]) for r in remove_repeats(table(spark, texts), ["doc_id", "spans"]).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeats(texts, 100)


def test_the_pipeline_cuts_repeats_of_over_fifty_words_however_short(spark):
    import corpus_pipeline

    rng = random.Random(7)
    words = lambda n, size: " ".join("".join(rng.choices("abcdefghijklmnop", k=size)) for _ in range(n))
    short, few, han = words(51, 1), words(50, 7), "".join(map(chr, range(0x4e00, 0x4e00 + 60)))
    texts = [f"One {p} 1" for p in (short, few, han)] + [f"Two {p} 2" for p in (short, few, han)] + [few, few]
    docs = table(spark, texts).select("doc_id", "text", F.length("text").alias("n_chars"))
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert [got[i] for i in range(8)] == [*texts[:3], "Two2", texts[4], "Two2", few, few]


def test_runs_merge_in_order_and_know_shared_prefixes():
    rng = random.Random(5)
    for n in range(6):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 8))) for _ in range(rng.randint(0, 6))) for _ in range(n)]
        got = list(suffix_dedup.merged([suffix_dedup.front_coded(r) for r in runs]))
        strings = [g[2] for g in got]
        assert strings == sorted(s for r in runs for s in r)
        assert [g[3] for g in got][1:] == [*map(suffix_dedup.common_prefix, strings, strings[1:])]


def hits(text, items):
    windows = {}
    for item, content in items:
        words = ALNUM.findall(lowered(content))
        for i in range(max(len(words) - 10, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    words, hit, found = ALNUM.findall(lowered(text)), set(), set()
    for i in range(len(words)):
        for window, holders in windows.items():
            if tuple(words[i:i + len(window)]) == window:
                hit |= set(range(i, i + len(window)))
                found |= holders
    return len(words), len(hit), found


@pytest.mark.parametrize("block", [decontamination.ITEM_BLOCK_BYTES, 40])
def test_passages_of_items_are_found_in_one_pass_or_several(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block)
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choice(["A", "b", "ç", "d1", "x-y"]) for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([9, 10, 11, 14, 0])] + [(9, None)]
    texts = [words(rng.choice([0, 5, 30, 80])) for _ in range(20)] + [f"Q {t} end" for _, t in items if t] + ODD_TEXTS
    spark_items = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(table(spark, texts), spark_items, ["doc_id"]).collect()
    found = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), set(r["items"])) for r in got}
    assert found == {i: hits(t, [x for x in items if x[1]]) for i, t in enumerate(texts)}


def test_items_without_an_id_are_searched_too(spark):
    item = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(None, item), (2, None)], "item_id long, text string")
    docs = table(spark, [f"Before {item} after", "clean"])
    got = {r["doc_id"]: r for r in decontamination.find_passages(docs, items, ["doc_id"]).collect()}
    assert [tuple(s) for s in got[0]["spans"]] == [(1, 11)] and got[0]["items"] == [None] and got[1]["items"] == []
    assert {r["text"] for r in decontamination.remove_passages(docs, items).collect()} == {"Before  after", "clean"}


def test_passages_are_cut_and_other_text_stays(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}! After.", 5), (2, "Clean text.", 6), (3, None, 7)],
                                 "doc_id long, text string, items long")
    got = decontamination.remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert {r["doc_id"]: (r["text"], r["items"]) for r in got.collect()} == {
        1: ("Before, ! After.", 5), 2: ("Clean text.", 6), 3: (None, 7)}


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, ["x"]).filter(F.lit(False))
    assert near_duplicates(empty).count() == 0
    assert remove_repeats(empty, ["doc_id"]).count() == 0
    assert decontamination.find_passages(empty, spark.createDataFrame([], "item_id long, text string"), ["doc_id"]).count() == 0


def test_hashing_many_texts_takes_little_memory():
    # Made-up texts for the test, 6 MB in all.
    texts = [b" ".join(b"%d" % (i * 7 + n) for n in range(4_000)) for i in range(300)]
    shingle_sets(texts[:1], 5)
    tracemalloc.start()
    sets = shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1] - sum(s.nbytes for s in sets)
    tracemalloc.stop()
    assert peak < 50e6
    assert all((a == shingle_sets([t], 5)[0]).all() for a, t in zip(sets[::50], texts[::50], strict=True))
