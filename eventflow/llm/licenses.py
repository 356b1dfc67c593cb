"""Which licence each file of a source tree is under.

Lines are compared with notices of one line, and whole files with full licence
texts and file headers, by the cosine of their TF-IDF vectors. Either may stand
inside other text: windows as long as the notice are compared too. A file
without a notice of its own is under the licence that the nearest directory
above it declares in a licence file.

Only expressions of Spark SQL are used. A text can reach the wanted cosine only
if it has one of the notice's heaviest words, and those few words sift the texts
before any is cut into words. Of the rest, only texts whose words make up enough
of a notice's vector are cut into windows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm import documents

#: Notices by SPDX identifier, in the wording that files carry.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
#: Full licence texts and the headers of source files, named by SPDX identifier.
TEXTS = Path(__file__).with_name("licence_texts")
SIMILARITY = 0.8
#: What a notice of one line must reach inside a longer line: prose speaks of licences in similar words, and a telling
#: word that is only repeated comes close too.
SIMILARITY_INSIDE = 0.95
#: Windows that begin within the length of a notice; those of short notices begin at every word.
WINDOWS = 16
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"

#: Words that most texts have; they sift lines only where a notice has too little else.
COMMON_WORDS = {"a", "and", "by", "is", "of", "the", "this", "to", "under", "use"}

#: Words left out where whole texts are compared: there they would outweigh all others.
FILLERS = COMMON_WORDS | set("""all an any are as at be been but can for from has have if in it its may must no not on
one only or other shall should such than that their them then there these they those was which will with without would
you your""".split())

_WORD = "[a-z0-9]+"


def known_notices() -> dict[str, list[str]]:
    """``NOTICES`` with the full texts and headers."""
    known = {name: list(own) for name, own in NOTICES.items()}
    for file in sorted(TEXTS.glob("*.txt")):
        known.setdefault(file.name.removesuffix(".txt").removesuffix(".header"), []).append(file.read_text("utf-8"))
    return known


def _vectors(notices: dict[str, list[str]], fillers: set[str]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """Unit vectors of the notices (licence, notice, word, weight), the words' weights, and that of other words."""
    texts = [(name, Counter(word for word in re.findall(_WORD, text.lower()) if word not in fillers))
             for name, own in notices.items() for text in own]
    found = Counter(word for _, words in texts for word in words)
    rarity = {word: math.log((1 + len(texts)) / (1 + n)) + 1 for word, n in found.items()}
    rows = []
    for k, (name, words) in enumerate(texts):
        length = math.sqrt(sum((n * rarity[word]) ** 2 for word, n in words.items()))
        rows += [(name, k, word, n * rarity[word] / length) for word, n in words.items()]
    return rows, rarity, math.log(1 + len(texts)) + 1


def _telling(rows: list[tuple[str, int, str, float]], similarity: float) -> set[str]:
    """Words of which a line must have one: without a notice's heaviest words the cosine stays too small.

    Common words come last, and of equally heavy ones the longer, which are rarer in other text, come first.
    """
    telling = set()
    for k in {k for _, k, _, _ in rows}:
        left = 1.0
        for _, _, word, weight in sorted((r for r in rows if r[1] == k), key=lambda r: (r[2] in COMMON_WORDS, -r[3], -len(r[2]))):
            if left < similarity**2:
                break
            telling.add(word)
            left -= weight**2
    return telling


def _words(fillers: set[str]) -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"({_WORD})"))
    return F.filter(words, lambda word: ~word.isin(sorted(fillers))) if fillers else words


def _compare(files: DataFrame, notices: dict[str, list[str]], similarity: float, lines: bool) -> DataFrame:
    """``path, licence, similarity`` for the notices that a file's text, or one of its ``lines``, is or has inside."""
    fillers = set() if lines else FILLERS
    inside = max(similarity, SIMILARITY_INSIDE) if lines else similarity
    rows, rarity, other = _vectors(notices, fillers)
    spark = files.sparkSession
    vectors = spark.createDataFrame(rows, "licence string, notice int, word string, weight double")
    weights = spark.createDataFrame(list(rarity.items()), "word string, rarity double")
    lengths = [len([word for word in re.findall(_WORD, text.lower()) if word not in fillers])
               for own in notices.values() for text in own]
    lengths = spark.createDataFrame(list(enumerate(lengths)), "notice int, length int")
    telling = "(?i)(?<![a-z0-9])(" + "|".join(sorted(_telling(rows, similarity))) + ")(?![a-z0-9])"
    texts = files.select("path", "text").where(F.col("text").rlike(telling))
    if lines:
        texts = texts.select("path", F.explode(F.split("text", "\n")).alias("text")).where(F.col("text").rlike(telling))
    texts = texts.withColumn("key", F.xxhash64("text"))
    distinct = texts.select("key", "text").dropDuplicates(["key"])
    # The notices are a parameter of some thousand words: the sides of these joins that are broadcast stay as small.
    near = (distinct.select("key", F.explode(F.array_distinct(_words(fillers))).alias("word"))
            .join(F.broadcast(vectors), "word").groupBy("key", "licence", "notice")
            .agg(F.sum(F.col("weight") * F.col("weight")).alias("share")).where(F.col("share") >= similarity**2 - 1e-9)
            .join(F.broadcast(lengths), "notice").drop("share"))
    more = F.size("words") - F.col("length")
    step = F.greatest(F.lit(1), F.floor(F.col("length") / WINDOWS).cast("int"))
    begins = F.when(more > 0, F.array_union(F.sequence(F.lit(0), more, step), F.array(more))).otherwise(
        F.array().cast("array<int>"))
    windows = (distinct.join(near, "key").withColumn("words", _words(fillers)).drop("text")
               .withColumn("begin", F.explode(F.concat(F.array(F.lit(-1)), begins)))
               .select("key", "licence", "notice", "begin", F.explode(
                   F.when(F.col("begin") < 0, F.col("words")).otherwise(
                       F.slice("words", F.col("begin") + 1, F.col("length")))).alias("word")))
    value = F.col("n") * F.coalesce("rarity", F.lit(other))
    alike = (windows.groupBy("key", "licence", "notice", "begin", "word").agg(F.count("*").alias("n"))
             .join(F.broadcast(weights), "word", "left")
             .join(F.broadcast(vectors.drop("licence")), ["notice", "word"], "left")
             .groupBy("key", "licence", "notice", "begin")
             .agg(F.round(F.sum(value * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(value * value)), 9)
                  .alias("similarity"))
             .where(F.col("similarity") >= F.when(F.col("begin") < 0, similarity).otherwise(inside))
             .groupBy("key", "licence").agg(F.max("similarity").alias("similarity")))
    return texts.select("path", "key").join(alike, "key").select("path", "licence", "similarity")


def find_notices(files: DataFrame, notices: dict[str, list[str]] | None = None,
                 similarity: float = SIMILARITY) -> DataFrame:
    """``path, licence, similarity``: the best notice of each file that has one; ties go to the first name.

    A notice of several lines says more than one of a single line, and comes first.
    """
    notices = notices or known_notices()
    found = []
    for rank, lines in enumerate((False, True)):
        own = {name: [text for text in texts if ("\n" in text.strip()) != lines] for name, texts in notices.items()}
        if any(own.values()):
            found.append(_compare(files, own, similarity, lines).withColumn("rank", F.lit(rank)))
    best = F.min(F.struct("rank", (-F.col("similarity")).alias("distance"), "licence"))
    return (reduce(DataFrame.unionByName, found).groupBy("path").agg(best.alias("best"))
            .select("path", "best.licence", (-F.col("best.distance")).alias("similarity")))


def _directory(path):
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, notices: dict[str, list[str]] | None = None,
                  similarity: float = SIMILARITY) -> DataFrame:
    """``path, licence, similarity, declared_in`` for every file.

    ``files`` has ``path`` and ``text``; further columns are left out.
    ``declared_in`` is the file's own path or the directory whose licence file
    counts, ``similarity`` that of the notice there. All three are null where no
    directory above declares a licence. A null or empty text has no notice, a
    null path no directory. If a directory has several licence files, the
    closest notice counts; rows with the same path count as one file's text.
    """
    own = documents.stored(find_notices(files, notices, similarity), "file-licences")
    declared = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
                .groupBy(_directory(F.col("path")).alias("above"))
                .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "licence")).alias("best")))
    # Every directory is resolved once, however many files it has.
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    directories = files.select(_directory(F.col("path")).alias("directory")).distinct().where("directory is not null")
    nearest = (directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(declared, "above")
               .groupBy("directory").agg(F.max_by(F.struct("above", "best"), F.length("above")).alias("nearest")))
    return (files.select("path", _directory(F.col("path")).alias("directory")).join(own, "path", "left")
            .join(nearest, "directory", "left")
            .select("path", F.coalesce("licence", "nearest.best.licence").alias("licence"),
                    F.coalesce("similarity", -F.col("nearest.best.distance")).alias("similarity"),
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.above"))
                    .alias("declared_in")))
