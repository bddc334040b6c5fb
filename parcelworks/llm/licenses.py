"""Licence notices and licence texts in documents, found by similarity to templates.

Templates are short notices, standard file headers and full licence texts.
Each line, each paragraph of several lines, and each run of words as long as a
template is normalised to lower-case words and compared with the template by
the Dice coefficient of their word bigrams.

To reach the threshold, a text must hold most of a template's bigrams. So a
text without any of a few telling words of each template is not read further;
the others meet the templates in a join on bigrams, and only pairs with enough
of them in common are compared. Runs are compared only where these bigrams
stand close together. None of this changes the result. Bigrams are compared by
64-bit hashes.

Defined results: every document gives one row; missing, empty or very short
texts have no notice; a notice repeated in the same words counts once, and a
run of words counts only if most of it is not in a notice counted already; of
equally similar templates the first by name is given.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import read_table, text_of, written

LEAST_DICE = 0.8
LONG = 400  # words; longer templates are looked for in long texts only
# Words of notices that are too common in any text to tell of a licence.
ORDINARY = set("a all and any are be but by can file for found from in is it not of or other that the this to under use with work you your".split())
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
    'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
    "either express or implied. See the License for the specific language governing permissions and limitations under the License."
)
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version. This program is distributed in "
    "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE. See the GNU {} Public License for more details."
)
# The usual notices and file headers of common licences, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", APACHE_HEADER),
    ("GPL-2.0", GNU_HEADER.format("General", "2", "General")),
    ("GPL-3.0", GNU_HEADER.format("General", "3", "General")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General", "2.1", "Lesser General")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General", "3", "Lesser General")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
# The full texts, without the line that names the copyright holder.
TEXTS = [(path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
TEMPLATES = NOTICES + TEXTS


def _words(text: Column) -> Column:
    """The words in lower case, without punctuation; an empty one may stand at either end."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    words = F.filter(_words(text), lambda w: w != "")
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), following, lambda a, b: F.xxhash64(a, b))


def word_bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(_pairs(text))


def _telling_words(notice: str, least: float) -> tuple[set[str], int]:
    """Words of which any similar text holds at least one, and the fewest bigrams it shares with ``notice``."""
    words = re.findall(r"[^\W_]+", notice.lower())
    left = set(zip(words, words[1:]))
    needed = math.ceil(len(left) * least / (2 - least) - 1e-9)
    telling = set()
    for word in sorted(set(words), key=lambda w: (w in ORDINARY, -len(w), w)):
        if len(left) < needed or not left:
            break
        telling.add(word)
        left = {pair for pair in left if word not in pair}
    return telling, needed


def _may_hold(text: Column, templates: list[tuple[str, str]], least: float) -> Column:
    """Whether a text has a telling word of a template that is not too long for it."""
    conditions = []
    for is_long in (False, True):
        found = [_telling_words(notice, least) for _, notice in templates if (len(notice.split()) > LONG) == is_long]
        telling = sorted(set().union(*(words for words, _ in found)))
        shortest = 2 * min((needed for _, needed in found), default=0)  # a word and a blank for each bigram
        conditions.append(lambda words, telling=telling, shortest=shortest: (F.length(text) >= shortest) & F.arrays_overlap(words, F.lit(telling or [None])))
    return F.exists(F.array(_words(text)), lambda words: F.coalesce(reduce(or_, [c(words) for c in conditions]), F.lit(False)))


def _dice(bigrams: Column) -> Column:
    return 2 * F.size(F.array_intersect(bigrams, F.col("template"))) / (F.size(bigrams) + F.size("template"))


def _best_run() -> Column:
    """Of the runs in ``pairs`` that are as long as the template and start with one of its bigrams, the most similar."""
    placed = F.transform("pairs", lambda pair, i: F.struct(i.alias("at"), pair.alias("pair")))
    hits = F.transform(F.filter(placed, lambda p: F.array_contains("template", p["pair"])), lambda p: p["at"])

    def close_together(hits: Column) -> Column:
        last = F.slice(hits, F.col("needed"), F.size(hits))
        return F.filter(F.zip_with(hits, last, lambda a, b: F.when(b - a < F.col("length"), a)), lambda at: at.isNotNull())

    def run(at: Column) -> Column:
        return F.array_distinct(F.slice("pairs", at + 1, F.col("length")))

    starts = F.transform(F.array(hits), close_together)[0]
    best = F.array_max(F.transform(starts, lambda at: F.struct(_dice(run(at)).alias("dice"), (-at).alias("before"))))
    return F.transform(F.array(best), lambda b: F.struct(b["dice"].alias("dice"), run(-b["before"]).alias("bigrams")))[0]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Each document's licences, its number of notices, and the best notice's licence and similarity."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "number int, license string, notice string")
    known = known.select("number", "license", word_bigrams(F.col("notice")).alias("template"), F.size(_pairs(F.col("notice"))).alias("length"))
    known = known.where(F.size("template") > 0).withColumn("needed", F.ceil(F.size("template") * least / (2 - least) - 1e-9).cast("int"))
    known = F.broadcast(known)  # a short fixed list

    texts = docs.select("doc_id", text_of(docs).alias("text")).where(_may_hold(F.col("text"), templates, least))
    texts = written(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", _pairs(F.col("text")).alias("pairs")), "license-texts")
    hits = texts.select("row", F.explode(F.array_distinct("pairs")).alias("bigram")).join(
        F.broadcast(known.select("number", "needed", F.explode("template").alias("bigram"))), "bigram"
    )
    similar = hits.groupBy("row", "number", "needed").count().where("count >= needed").select("row", "number")
    compared = texts.join(similar, "row").join(known, "number")

    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n[\x20\t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
    segments = compared.select("doc_id", "license", "template", "needed", F.explode(F.concat(lines, paragraphs)).alias("segment"))
    sized = segments.withColumn("bigrams", word_bigrams(F.col("segment"))).withColumn("n_bigrams", F.size("bigrams"))
    close = F.col("n_bigrams").between(F.col("needed"), F.floor(F.size("template") * (2 - least) / least + 1e-9))
    whole = sized.where(close).select("doc_id", "license", F.lit(True).alias("whole"), _dice(F.col("bigrams")).alias("dice"), "bigrams")
    runs = compared.select("doc_id", "license", F.lit(False).alias("whole"), F.explode(F.array(_best_run())).alias("run"))
    found = whole.union(runs.select("doc_id", "license", "whole", "run.dice", "run.bigrams")).where(F.col("dice") >= least)

    def add(counted: Column, run: Column) -> Column:
        known_already = F.exists(counted, lambda c: 2 * F.size(F.array_intersect(c, run["bigrams"])) > F.size(run["bigrams"]))
        return F.when(known_already, counted).otherwise(F.concat(counted, F.array(run["bigrams"])))

    by_document = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.collect_set(F.when(F.col("whole"), F.col("bigrams"))).alias("notices"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.struct((-F.col("dice")).alias("rank"), "bigrams")))).alias("runs"),
        F.min(F.struct((-F.col("dice")).alias("rank"), F.col("license"))).alias("best"),
    ).withColumn("n_notices", F.size(F.aggregate("runs", F.col("notices"), add)).cast("long"))
    return docs.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.col("best.license").alias("license"),
        (-F.col("best.rank")).alias("dice"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_licenses(read_table(spark, tables_dir, "documents"))
