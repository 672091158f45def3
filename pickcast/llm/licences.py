"""Licences of files: notices matched with templates, and licence files that hold for the folders below them."""

from __future__ import annotations

import math
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices as their licences ask for them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
# Names that state a licence, however the sentence around them goes.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "AGPL 3"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache-2.0 licensed"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "BSD-style license"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GPL 2"],
    "GPL-3.0": ["GNU General Public License version 3", "GPL 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "LGPL 3"],
    "MIT": ["MIT License", "MIT licensed", "License: MIT"],
    "MPL-1.1": ["Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# The header that the GNU licences ask for in each source file.
GNU_HEADER = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
GNU_HEADERS = {"AGPL-3.0": ("Affero General Public License", "3"), "GPL-2.0": ("General Public License", "2"),
               "GPL-3.0": ("General Public License", "3"), "LGPL-2.0": ("Library General Public License", "2"),
               "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3")}
# What the Affero licence has in place of section 13 of the GPL; the rest of the two is nearly the same.
AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network (if your version supports such interaction) an
opportunity to receive the Corresponding Source of your version by providing access to the Corresponding Source from a
network server at no charge, through some standard or customary means of facilitating copying of software.
"""
# Every template has some of these words, so a text without any of them holds no notice.
CUE = r"(?i)licen[cs]|copyright|permission|warrant|gpl|bsd|cc0|cc[ -]by|creative commons"
TAG = r"(?i)SPDX-License-Identifier:[ \t]*({0}(?:[ \t]+(?:and|or|with)[ \t]+{0})*)".format(r"[(]*[a-z0-9](?:[\w.+:-]*[\w+])?[)]*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)([.][^/]*)?$"
RUN = 3  # words in a row that are compared
SHORT = 20  # words; a notice up to this size must be there whole, as one other word can name another licence


def licence_templates() -> list[tuple[str, str]]:
    """Full texts, file headers, notices and names of licences, each with its identifier."""
    folder = resources.files("pickcast.llm") / "licence_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    before, _, after = texts["GPL-3.0"].partition("  13. Use with the GNU Affero")
    texts["AGPL-3.0"] = before + AFFERO + after[after.index("  14. "):]
    names = [(licence, name) for licence, some in NAMES.items() for name in some]
    for short, name in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names += [(f"CC-{short}-{version}", f"{n} {version}") for n in (f"CC {short}", f"Creative Commons {name}")]
    headers = [(licence, GNU_HEADER.format(*about)) for licence, about in GNU_HEADERS.items()]
    return [*sorted(texts.items()), *headers, *TEMPLATES.items(), *names]


def _words(text: Column) -> Column:
    """Words without case, marks and the word "version", so that "v2.0", "v. 2.0" and "Version 2.0" are alike."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "licence", "license"), r"\b([al]?gpl)?v(?=\d)", "$1 ")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: ~w.isin("", "v", "version"))


def _patterns(spark: SparkSession, templates: list[tuple[str, str]]) -> list[tuple[int, str, int, int, str]]:
    """Template, licence, number of words, place and words of each run that a template has once."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")
    made = []
    for template, licence, words in rows.select("template", "licence", _words(F.col("text"))).collect():
        size = min(RUN, len(words))
        runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
        times = Counter(runs)
        made += [(template, licence, len(words), i, run) for i, run in enumerate(runs) if times[run] == 1]
    return made


def match_notices(texts: DataFrame, total: int, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """The licence that most of each text speaks for: ``path`` and ``own`` with ``matched``, ``cosine`` and ``licence``.

    A template is compared with the stretch of text where its runs of words stand in their order: ``cosine`` is the
    TF-IDF cosine between the template and the runs that it shares with the stretch, so text around a notice
    doesn't count against it. Runs that few of the ``total`` files have weigh most. Of the templates that reach
    ``least``, the one with the most weight in common decides: a whole licence before a name in it.
    """
    spark = texts.sparkSession
    patterns = _patterns(spark, templates)
    runs = (texts.select("path", _words(F.col("text")).alias("words"))
            .select("path", F.explode(F.transform("words", lambda _, i: F.struct(
                i.alias("at"), *(F.concat_ws(" ", F.slice("words", i + 1, n)).alias(f"run{n}") for n in (2, RUN))))).alias("of"))
            .select("path", "of.at", F.explode(F.array("of.run2", f"of.run{RUN}")).alias("run")))
    known = spark.createDataFrame([(run,) for run in sorted({p[-1] for p in patterns})], "run string")
    held = dict(runs.join(F.broadcast(known), "run").select("path", "run").distinct().groupBy("run").count().collect())
    weight = {run: (math.log((1 + total) / (1 + held.get(run, 0))) + 1) ** 2 for *_, run in patterns}
    full, count = Counter(), Counter()
    for template, *_, run in patterns:
        full[template] += weight[run]
        count[template] += 1
    table = spark.createDataFrame(
        [(*p, weight[p[-1]], full[p[0]], count[p[0]]) for p in patterns if p[-1] in held],
        "template int, licence string, size int, place int, run string, weight double, full double, runs int")

    # Where the template would begin. Words added or left out move that, so long templates get some room.
    short = F.col("size") <= SHORT
    begin = F.floor((F.col("at") - F.col("place")) / F.when(short, 1).otherwise(F.col("size") / 4))
    about = ["path", "template", "licence", "full", "runs", "size"]
    return (runs.join(F.broadcast(table), "run")
            .select(*about, F.struct("place", "weight").alias("run"),
                    F.explode(F.when(short, F.array(begin)).otherwise(F.array(begin, begin + 1))).alias("begin"))
            .groupBy(*about, "begin").agg(F.array_sort(F.collect_set("run")).alias("shared"))
            .withColumn("matched", F.aggregate("shared", F.lit(0.0), lambda sum_, run: sum_ + run["weight"]))
            .withColumn("cosine", F.least(F.lit(1.0), F.sqrt(F.col("matched") / F.col("full"))))
            .filter(F.when(short, F.size("shared") == F.col("runs")).otherwise(F.col("cosine") >= least))
            .groupBy("path").agg(F.max(F.struct("matched", "cosine", "licence")).alias("own")))


def scan_licences(files: DataFrame, keep: list[str], templates: list[tuple[str, str]] | None = None, least: float = 0.8,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Add ``licence``, ``cosine`` and ``from_folder`` to the kept columns of each file.

    A file's own statement decides: its SPDX tag as it stands, or else the licence text, header, notice or name that
    it holds (``licence_templates`` if none are given). A file without one inherits from the
    licence file in the nearest folder above it, which ``from_folder`` names ("" is the top). Files with
    neither have nulls. A null text has no notice, a file without a path inherits nothing, and repeated rows
    get the same answer.
    """
    keep = [c for c in keep if c not in ("licence", "cosine", "from_folder")]
    path = F.col(path_col)
    rows = files.select(F.struct(*keep).alias("rest"), path.alias("path"), F.col(text_col).alias("text"))
    texts = rows.filter(F.col("path").isNotNull() & F.col("text").rlike(CUE)).select("path", "text")
    notices = match_notices(texts, rows.count(), licence_templates() if templates is None else templates, least)
    tag = F.struct(F.lit(math.inf).alias("matched"), F.lit(1.0).alias("cosine"), F.regexp_extract("text", TAG, 1).alias("licence"))
    tags = texts.filter(F.col("text").rlike(TAG)).select("path", tag.alias("own"))
    own = notices.unionByName(tags).groupBy("path").agg(F.max("own").alias("own"))

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    granted = (own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
               .agg(F.max("own").alias("given")))
    steps = F.split("folder", "/")
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(steps))
    inherited = (rows.filter(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
                 .select("folder", F.explode(F.sequence(F.lit(0), depth)).alias("depth"))
                 .withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/"))
                 .join(granted, "above").groupBy("folder")
                 .agg(F.max(F.struct("depth", "above", "given")).alias("nearest")))
    given = F.when(F.col("own").isNull(), F.col("nearest.given")).otherwise(F.col("own"))
    return (rows.select("rest", "path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("rest.*", given["licence"].alias("licence"), given["cosine"].alias("cosine"),
                    F.when(F.col("own").isNull(), F.col("nearest.above")).alias("from_folder")))
