"""Infilling forms against plain slicing, on made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from pickcast.llm import infilling
from pickcast.llm.infilling import BlockCounts, fill_in_middle, restored_text

PATTERNS = {"char": r"(?s).", "word": r"^[\0- ]+(?=[^\0- ])|^[\0- ]+$|[^\0- ]+[\0- ]*", "line": r"[^\n]*\n|[^\n]+$"}


@pytest.mark.parametrize("unit", PATTERNS)
def test_cuts_equal_a_scan_of_the_units(unit, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", 7)
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choices("ab é漢🙂\n ", k=rng.randint(1, 90)))
        units = re.findall(PATTERNS[unit], text)
        assert "".join(units) == text
        counts = BlockCounts(text.encode(), unit)
        assert (counts.units, counts.chars) == (len(units), len(text))
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert counts.cut(k) == (len(before.encode()), len(before))


def test_outputs_restore_the_text(spark):
    rng = random.Random(6)
    texts = ["", None, "a", "has <S> inside", "é" * 20_000, *("".join(rng.choices("ab <PSM>é🙂", k=40)) for _ in range(200))]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (7, texts[7])], "doc_id long, text string").withColumn("form", F.lit(1))
    made = fill_in_middle(docs, ["doc_id", "form", "text"])
    rows = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) + 2 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = r["text"] or ""
        assert r["restored"] == text and r["n"] == len(text)
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is None
        else:
            a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
            parts = ["<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]]
            assert r["output"] == "".join(parts if r["form"] == "psm" else [parts[1], parts[0], parts[2]])
    assert all(r["form"] == "plain" for r in rows if not r["text"] or "<S>" in r["text"])
    assert fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0
