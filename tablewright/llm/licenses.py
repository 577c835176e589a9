"""Licence notices and texts found by the Dice coefficient over word bigrams.

Windows of words slide over every text and are compared with licence templates.
Only texts with words that a template cannot lack are looked at closely, and a
running count gives the bigrams that each window shares with a template.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import shared_root

LEAST_DICE = 0.8

# Usual licence notices, the grant of the MIT license, and whole licence texts.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT (grant)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    **{f"{path.stem} (text)": path.read_text("utf-8")
       for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))},
}
_NUMBERED = {"version", "v", "by", "sa", "nc", "bsd"}      # words that a version number follows
_VERSION = 1 << 20                                         # what a template's version adds to a count of bigrams


def normal_words(text: Column) -> Column:
    """Lower-case words; everything but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def bigrams(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                      lambda a, b: F.concat_ws(" ", a, b))


def window_sizes(size: int, least: float) -> tuple[list[int], int]:
    """Numbers of bigrams that a passage similar to a template of ``size`` may have, and the step between them.

    Of more than 16 only every few are listed, the largest among them.
    """
    low, high = math.ceil(size * least / (2 - least) - 1e-9), math.floor(size * (2 - least) / least + 1e-9)
    step = 1 if high - low < 16 else -(-(high - low) // 7)
    return sorted({low, *([size] if low <= size <= high else []), *range(high, low, -step)}), step


def telling_words(grams: list[str], least: float, usual: Counter[str]) -> list[str]:
    """Words of a template of which every similar passage has at least one.

    Without them, more bigrams are missing than a similar passage may lack.
    """
    spare = len(grams) - math.ceil(len(grams) * least / (2 - least) - 1e-9)
    words = Counter(word for gram in grams for word in set(gram.split(" ")))
    chosen: set[str] = set()
    for word in sorted(words, key=lambda w: (len(w) < 6, -words[w] if len(w) >= 6 else usual[w], w)):
        chosen.add(word)
        if sum(not chosen.isdisjoint(gram.split(" ")) for gram in grams) > spare:
            break
    return sorted(chosen)


def _apart(matches: Column) -> Column:
    """The best matches that do not overlap; ``matches`` come best first."""
    return F.aggregate(matches, F.slice(matches, 1, 0), lambda taken, match: F.when(
        F.exists(taken, lambda other: (match["start"] < other["stop"]) & (other["start"] < match["stop"])), taken
    ).otherwise(F.concat(taken, F.array(match))))


def _windows(enough: DataFrame) -> DataFrame:
    """Bigrams that the windows of each of the ``widths`` share with a template, wherever that number changes."""
    # A bigram counts in the windows that hold it and fewer than ``most`` earlier uses of it.
    before = F.expr("""transform(places, (place, i) -> struct(
        greatest(place - width, if(i >= most, places[i - most], -width - 1)) + 1 AS first, place + 1 AS last))""")
    weight = F.lit(1) + F.when(F.col("is_version"), _VERSION).otherwise(0)
    window = ["key", "row", "license", "size", "versioned", "step", "width"]
    spans = (enough.withColumn("width", F.explode("widths")).withColumn("span", F.explode(before))
             .select(*window, F.explode(F.array(
                 F.struct(F.col("span.first").alias("start"), weight.cast("long").alias("change")),
                 F.struct(F.col("span.last").alias("start"), (-weight).cast("long").alias("change")))).alias("e"))
             .groupBy(*window, "e.start").agg(F.sum("e.change").alias("change")))
    held = F.sum("change").over(Window.partitionBy("row", "license", "width").orderBy("start"))
    return (spans.withColumn("held", held).where(~F.col("versioned") | (F.col("held") >= _VERSION))
            .withColumn("shared", F.col("held") % _VERSION)
            .withColumn("dice", 2.0 * F.col("shared") / (F.col("size") + F.col("width"))))


def _similar(enough: DataFrame, least: float) -> DataFrame:
    """Windows of any width whose Dice coefficient is ``least`` or more, for every text and template that have one.

    A window shares no more than a wider one around it.  So where no listed width
    is similar enough, the widths below one are tried only if its shared bigrams
    would be enough for the narrowest of them: first a few, then every one.
    """
    found = []
    for last in (False, False, True):
        windows = _windows(enough)
        if not last:
            windows = windows.checkpoint()                     # few rows: of likely texts and listed widths
        found.append(windows.where(F.col("dice") >= least))
        if last:
            break
        narrowest = F.col("size") + F.col("width") - F.col("step") + 1
        near = (windows.where(2.0 * F.col("shared") / narrowest >= least).select("row", "license", "width", "step")
                .distinct().join(found[-1].select("row", "license").distinct(), ["row", "license"], "left_anti"))
        finer = F.lit(1) if len(found) == 2 else F.ceil(F.sqrt("step")).cast("int")
        widths = F.sequence(F.col("width"), F.col("width") - F.col("step") + 1, -finer)
        near = (near.where("step > 1").select("row", "license", F.explode(widths).alias("width"), finer.alias("step"))
                .groupBy("row", "license", "step").agg(F.collect_set("width").alias("widths")))
        enough = enough.drop("widths", "step").join(near, ["row", "license"])
    return reduce(DataFrame.unionByName, found)


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = LEAST_DICE,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices and licence texts anywhere in a text.

    Returns one row per key and licence found: the key, ``license``, the best
    ``dice`` and ``passages``, the number of passages that match this licence
    best.  Where matches overlap, the one that shares most bigrams counts, ties
    go to the higher Dice and the first name.  A template that names a version
    matches only passages with that version.  Null, empty and unlicensed texts
    have no row; rows that repeat a key are reported together; other columns are
    ignored.  Templates need two words.
    """
    spark = docs.sparkSession
    known = {row["license"]: row["grams"] for row in
             spark.createDataFrame(sorted(templates.items()), "license string, text string")
             .select("license", bigrams(normal_words(F.col("text"))).alias("grams")).collect()}
    usual = Counter(gram.split(" ")[0] for grams in known.values() for gram in grams)
    rows, likely = [], {}
    for name, grams in known.items():
        version = next((gram for gram in grams if gram.split(" ")[0] in _NUMBERED and gram.split(" ")[1].isdigit()), None)
        rows += [(name, gram, count, len(grams), version is not None, gram == version, *window_sizes(len(grams), least))
                 for gram, count in Counter(grams).items()]
        shortest = 2 * window_sizes(len(grams), least)[0][0]             # a bigram adds a letter and a gap at least
        for word in telling_words(grams, least, usual):
            likely[word] = min(shortest, likely.get(word, shortest))
    table = spark.createDataFrame(rows, (
        "license string, gram string, most int, size int, versioned boolean, is_version boolean, widths array<int>, step int"))

    lower = docs.select(docs[key].alias("key"), F.monotonically_increasing_id().alias("row"),
                        F.lower(docs[text].cast("string")).alias("text"))
    words = (lower.where(reduce(or_, (F.col("text").contains(word) & (F.length("text") >= shortest)
                                      for word, shortest in sorted(likely.items()))))
             .select("key", "row", normal_words(F.col("text")).alias("words")))
    found = (words.select("key", "row", F.posexplode(bigrams(F.col("words"))).alias("place", "gram"))
             .join(F.broadcast(table), "gram")
             .groupBy("key", "row", "license", "gram", "most", "size", "versioned", "is_version", "widths", "step")
             .agg(F.sort_array(F.collect_list("place")).alias("places")))
    template = Window.partitionBy("row", "license")
    enough = (found.withColumn("shared", F.sum(F.least(F.size("places"), F.col("most"))).over(template))
              .withColumn("has_version", F.max("is_version").over(template) | ~F.col("versioned"))
              .where(F.col("has_version") & (F.col("shared") >= least / (2 - least) * F.col("size") - 1e-9)))

    shared_root(spark)                                            # makes sure a checkpoint folder is set
    matches = (_similar(enough.checkpoint(), least)
               .groupBy("key", "row", "license", "start")
               .agg(F.max(F.struct("shared", "dice", "width")).alias("best"))
               .groupBy("key", "row").agg(F.sort_array(F.collect_list(F.struct(
                   (-F.col("best.shared")).alias("order"), (-F.col("best.dice")).alias("unlike"), "license", "start",
                   (F.col("start") + F.col("best.width") + 1).alias("stop")))).alias("matches")))
    return (matches.select("key", F.explode(_apart(F.col("matches"))).alias("match"))
            .groupBy(F.col("key").alias(key), F.col("match.license").alias("license"))
            .agg(F.max(-F.col("match.unlike")).alias("dice"), F.count("*").alias("passages")))
