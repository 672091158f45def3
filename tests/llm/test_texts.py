"""Fingerprints, tokens, languages, toxicity, URLs, shards and licences, on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickcast.llm.batches import keep_in_worker, task_function
from pickcast.llm.bpe import BytePairCoder, encode_texts
from pickcast.llm.fingerprints import PrefixHashes, common_extension, fingerprint, fingerprint_texts, likeness
from pickcast.llm.language_id import fit_languages, identify_languages
from pickcast.llm.licences import GNU_HEADER, TEMPLATES, licence_templates, scan_licences
from pickcast.llm.sharding import interleave_shards
from pickcast.llm.toxicity import fit_toxicity, score_toxicity
from pickcast.llm.url_filter import filter_urls

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_common_extension_equals_a_character_scan():
    rng = random.Random(1)
    for _ in range(300):
        a = "".join(rng.choices("abç", k=rng.randint(0, 30)))
        b = a[:rng.randint(0, 30)] + "".join(rng.choices("abç", k=5))
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        n = 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert common_extension(PrefixHashes(a), PrefixHashes(b), i, j) == n


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    text = words(400)
    edited, other = text[:1800] + words(100), words(400)
    prints = [fingerprint(PrefixHashes(t)) for t in (text, edited, other)]
    assert 0.55 < likeness(prints[0], prints[1]) < 0.95 and likeness(prints[0], prints[2]) < 0.1
    rows = spark.createDataFrame([(1, text, text), (2, None, ""), (3, "a", "b")], "id long, text string, other string")
    got = fingerprint_texts(rows, {"text": "print"}, {"alike": ("text", "other")}, ["id"]).collect()
    assert {r["id"]: (r["alike"], r["alike_start"]) for r in got} == {1: (1.0, len(text)), 2: (1.0, 0), 3: (0.0, 0)}


def test_likeness_has_no_step_at_any_length():
    rng = random.Random(12)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=60))
    prints = {n: fingerprint(PrefixHashes(text[:n])) for n in range(36, 61)}
    assert all(likeness(prints[n], prints[n - 9]) > 0.6 for n in range(45, 61))
    other = fingerprint(PrefixHashes("".join(rng.choices("0123456789", k=50))))
    assert all(likeness(p, other) == 0 for p in prints.values())


TEXTS = ["", "Hello  world!\n\n It's 2024, naïve café 漢字 🙂 <|endoftext|> x", " " * 50 + "a", "a" * 3000, "the " * 500,
         "\x00\x07 tab\tend ", "=" * 1200 + "é" * 700]


def test_tokens_equal_the_library_and_decode_back(spark):
    coder = Tokenizer.from_file(VOCABULARY)
    coder.no_truncation()
    want = [e.ids for e in coder.encode_batch(TEXTS, add_special_tokens=False)]
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in encode_texts(docs, VOCABULARY, ["doc_id"]).collect()}
    assert [got[i]["ids"] for i in range(len(TEXTS))] == want
    assert [got[i]["decoded"] for i in range(len(TEXTS))] == TEXTS
    assert got[99]["ids"] == [] and got[99]["decoded"] == ""


def test_streamed_tokens_do_not_depend_on_the_chunks():
    with open(VOCABULARY, encoding="utf-8") as file:
        coder = BytePairCoder(file.read())
    for text in TEXTS:
        for size in (1, 7, 1000):
            chunks = (text[i:i + size] for i in range(0, len(text), size))
            assert np.concatenate([*coder.stream(chunks, block=1)]).tolist() == coder.encode(text).tolist()


def test_languages_are_told_apart_by_their_trigrams(spark):
    rng = random.Random(3)
    kinds = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["quick", "brown", "fox"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k) for i, k in enumerate(["aa", "bb"] * 10)]
    docs = spark.createDataFrame([*rows, (50, None, "aa"), (51, "123 !?", "bb"), (52, "lorem dolor", None)],
                                 "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(docs, fit_languages(docs), ["doc_id"]).collect()}
    assert all(got[i][0] == k for i, _, k in rows) and got[52][0] == "aa"
    assert got[50] == ("und", 0.0) and got[51] == ("und", 0.0)


def test_toxic_words_raise_the_score_of_unseen_texts(spark):
    rng = random.Random(4)  # "badword" stands for an insult, made up for the test
    plain = lambda: " ".join(rng.choices(["tree", "house", "river", "stone", "cloud", "field"], k=12))
    rows = [(i, plain() + (" badword" if i % 5 == 0 else "")) for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    score = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model, ["doc_id"]).collect()}
    assert min(score[i] for i in range(200, 400, 5)) > max(score[i] for i in range(201, 400, 5))
    assert 0 <= score[900] == score[901] < 0.5
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0)), ["doc_id"]).agg(F.max("score")).first()[0] < 1e-9


def test_rules_judge_first_and_the_model_the_rest(spark):
    urls = [f"http://good{i}.org/path/{i}" for i in range(60)] + [f"http://bad.xyz/casino-win-{i}" for i in range(60)]
    odd = [None, "", "no-scheme/x", "HTTPS://Sub.BAD.xyz/CASINO?q#f", "http://new.net/casino-win", "http://good.net/path"]
    pages = spark.createDataFrame([*enumerate(urls + odd)], "page_id long, url string")
    got = [r for r in filter_urls(pages, {"org/": "allow", "bad.xyz/": "block"}).orderBy("page_id").collect()]
    assert {r["verdict"] for r in got[:60]} == {"allow"} and {r["verdict"] for r in got[60:120]} == {"block"}
    assert [(r["host"], r["path"], r["rule"]) for r in got[120:124]] == [
        ("", "", None), ("", "", None), ("", "", None), ("sub.bad.xyz", "/CASINO", "bad.xyz/")]
    assert [r["verdict"] for r in got[124:]] == ["block", "allow"]


def test_shards_are_level_and_carry_the_mixture(spark):
    rows = [(i, "x" * (i % 7), "big" if i % 3 else None) for i in range(1003)] + [(5, None, "small")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = interleave_shards(docs, 10).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(10)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {100, 101}
    rare = [sum(r["doc_id"] % 3 == 0 for r in got if r["shard"] == s) for s in range(10)]
    assert max(rare) - min(rare) <= 2
    assert interleave_shards(docs.limit(0), 10).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", TEMPLATES["MIT"]), ("a/b/COPYING.txt", f"Terms\n{TEMPLATES['GPL-3.0']}."), ("a/x.py", "code"),
             ("a/b/c/y.py", "code"), ("a/b/z.py", f"# {TEMPLATES['Apache-2.0']}\ncode"), ("other/w.py", "a license for birds"),
             ("v.py", None), (None, "code")]
    got = scan_licences(spark.createDataFrame(files, "path string, text string"), ["path"]).collect()
    assert {r["path"]: (r["licence"], r["from_folder"]) for r in got} == {
        "a/LICENSE": ("MIT", None), "a/b/COPYING.txt": ("GPL-3.0", None), "a/x.py": ("MIT", "a"),
        "a/b/c/y.py": ("GPL-3.0", "a/b"), "a/b/z.py": ("Apache-2.0", None), "other/w.py": (None, None),
        "v.py": (None, None), None: (None, None)}


def test_licence_files_headers_names_and_tags_are_told_apart(spark):
    whole = dict(reversed(licence_templates()))  # the full text, where there is one
    header = "#!/bin/sh\n# This program " + GNU_HEADER.format("General Public License", "2").replace(" under", "\n# under")
    files = {"BSD-3-Clause": whole["BSD-3-Clause"], "BSD-2-Clause": whole["BSD-2-Clause"], "GPL-2.0": whole["GPL-2.0"],
             "GPL-3.0": whole["GPL-3.0"], "AGPL-3.0": whole["AGPL-3.0"], "LGPL-2.1": whole["LGPL-2.1"],
             "Apache-2.0": whole["Apache-2.0"], "MIT": "Copyright (c) 2020 A. Writer\n" + whole["MIT"] + "code " * 500,
             "GPL-2.0 header": header, "MPL-2.0": "Mozilla Public License Version 2.0",
             "MIT tag": "// SPDX-License-Identifier: MIT\ncode", "MIT OR Apache-2.0": "/* SPDX-License-Identifier: MIT OR Apache-2.0 */",
             "MIT line": "a long line about rivers, stones and clouds that ends so: released under the MIT License.",
             "none": "GNU GENERAL PUBLIC LICENSE", "none too": "Licensed under the River License, Version 2.0"}
    rows = spark.createDataFrame([*files.items()], "path string, text string")
    got = {r["path"]: r["licence"] for r in scan_licences(rows, ["path"]).collect()}
    want = {"GPL-2.0 header": "GPL-2.0", "MIT tag": "MIT", "MIT line": "MIT", "none": None, "none too": None}
    assert got == {path: want.get(path, path) for path in files}


@pytest.mark.parametrize("empty", [True, False])
def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path, empty):
    import corpus_pipeline

    clean = "river stone cloud field " * 3
    rows = [] if empty else [(1, clean + "alpha", "en", "s", 0), (2, clean + "alpha", "en", "s", 0), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in docs.collect()) == ([] if empty else [1, 3])


def test_worker_lets_go_of_what_later_work_does_not_ask_for():
    made = []

    def coder():
        return keep_in_worker("coder", lambda: made.append(1) or object())

    first = task_function(coder)
    assert task_function(coder) is first
    task_function(lambda: None)
    assert task_function(coder) is not first and len(made) == 2
