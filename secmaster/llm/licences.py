"""Licence scan: runs of words in documents compared with licence templates by shared word pairs."""

from __future__ import annotations

import json
import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmaster.llm.tables import once

MIN_DICE = 0.8
BUCKETS = 1 << 16  # of the table in which telling word pairs are looked up

# Usual wording of licence notices and file headers, and full texts, by SPDX identifier; longer texts are in licence_texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]
_GNU_HEADER = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
               "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_GNU_WARRANTY = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                 "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.")
for _licence, *_names in [("GPL-2.0", "program", "General Public License", 2), ("GPL-3.0", "program", "General Public License", 3),
                          ("LGPL-3.0", "library", "Lesser General Public License", 3),
                          ("AGPL-3.0", "program", "Affero General Public License", 3)]:
    TEMPLATES += [(_licence, _GNU_HEADER.format(*_names)), (_licence, (_GNU_HEADER + _GNU_WARRANTY).format(*_names))]
_TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources.files(__package__).joinpath("licence_texts").iterdir()}
# Licences that differ from another one in name and a few clauses are found by the other's text under their name;
# the first of them has a preamble of its own, which is left out.
_TEXTS["AGPL-3.0"] = re.sub(r"(?i)gnu\s+general", "GNU Affero General", _TEXTS["GPL-3.0"][_TEXTS["GPL-3.0"].index("TERMS AND CONDITIONS"):])
_TEXTS["CC-BY-NC-4.0"] = _TEXTS["CC-BY-4.0"].replace("Attribution 4.0", "Attribution-NonCommercial 4.0")
TEMPLATES += sorted(_TEXTS.items())


def _words(text: Column) -> Column:
    """Normalised words: letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: str) -> Column:
    """Hash of each word with the one after it."""
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(words, i), w))


def _telling(templates: list, min_dice: float) -> dict[int, float]:
    """Word pairs without which no template matches, and the least share of the needed ones that each is.

    A match may lack some of a template's pairs. Of any larger choice of them it has the rest, so
    a document is worth comparing only if its shares add up to 1. Pairs of long words are chosen, being rarer.
    """
    shares: dict[int, float] = {}
    for t in templates:
        length = {p: (min(len(a), len(b)), len(a) + len(b)) for p, a, b in zip(t.pairs, t.words, t.words[1:])}
        lacking = len(length) - math.ceil(len(length) * min_dice / (2 - min_dice) - 1e-9)
        chosen = sorted(length, key=lambda p: (length[p], p), reverse=True)[:max(lacking + 1, len(length) // 2)]
        for pair in chosen:
            shares[pair] = max(shares.get(pair, 0.0), 1 / (len(chosen) - lacking))
    return shares


def _worth_comparing(pairs: str, shares: dict[int, float]) -> Column:
    known, most = [None] * BUCKETS, [0.0] * BUCKETS
    for pair, share in shares.items():
        known[pair % BUCKETS] = [*(known[pair % BUCKETS] or []), pair]
        most[pair % BUCKETS] = max(most[pair % BUCKETS], share)
    constant = lambda values, kind: F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")  # folded by the optimizer
    bucket = lambda p: p.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
    found = F.array_distinct(F.filter(pairs, lambda p: F.array_contains(F.get(constant(known, "array<bigint>"), bucket(p)), p)))
    return F.aggregate(found, F.lit(0.0), lambda total, p: total + F.get(constant(most, "double"), bucket(p))) > 0.999


def _best_run(start: Column, following: Column, min_dice: float) -> Column:
    """The run from ``start`` that shares most beyond the limit, from the places of shared pairs that follow."""
    def step(run: Column, x: Column) -> Column:
        new = F.when(x["before"] >= start, 0).otherwise(1)
        shared, size = run["shared"] + new, run["size"] + x["at"] - run["last"] - 1 + new
        surplus = 2 * shared - F.lit(min_dice) * (size + F.col("size"))
        end = F.struct(surplus.alias("surplus"), (2 * shared / (size + F.col("size"))).alias("dice"), x["at"].alias("end"))
        return F.struct(shared.alias("shared"), size.alias("size"), x["at"].alias("last"), F.greatest(run["best"], end).alias("best"))

    none = F.struct(F.lit(-1e9).alias("surplus"), F.lit(0.0).alias("dice"), start.alias("end"))
    begin = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("size"), (start - 1).alias("last"), none.alias("best"))
    return F.aggregate(following, begin, step, lambda run: run["best"])


def scan(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence texts and notices: one row (``id_col``, licence, dice, passages) per licence of a document.

    Passages are runs of neighbouring words, whatever lines or sentences they are in, of up to about 1.5 times a
    template's length. One matches when the Dice coefficient of its word pairs and the template's is at
    least ``min_dice``; shared pairs count once, others each time. Of matches that overlap, the one that shares most
    beyond the limit counts, ties going to the first licence in alphabetical order; ``dice`` is the best of
    those that count. Documents without a match, null texts among them, give no row; rows of one id
    are taken together, equal ones once. ``templates`` has (licence, text); add to ``TEMPLATES`` to find more.
    """
    spark = documents.sparkSession
    bound = (2 - min_dice) / min_dice
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, body string")
    known = once(once(known, {"words": _words(F.col("body"))}).drop("body"), {"pairs": _pairs("words")})
    telling = _telling(known.collect(), min_dice)
    facts = F.broadcast(known.select("template", "licence", F.size(F.array_distinct("pairs")).alias("size"),
                                     F.ceil(F.size("pairs") * bound).cast("int").alias("reach")))
    bodies = F.broadcast(known.select("template", F.explode(F.array_distinct("pairs")).alias("pair"))
                         .groupBy("pair").agg(F.collect_list("template").alias("templates")))

    texts = documents.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = once(once(texts, {"words": _words(F.col("text"))}).drop("text"), {"pairs": _pairs("words")}).drop("words")
    texts = texts.where(_worth_comparing("pairs", telling)).withColumn("key", F.xxhash64("pairs")).dropDuplicates(["id", "key"])
    places = texts.select("id", "key", F.posexplode("pairs").alias("at", "pair")).join(bodies, "pair")
    places = places.withColumn("before", F.lag("at").over(Window.partitionBy("id", "key", "pair").orderBy("at")))
    shared = (places.select("id", "key", "at", "before", F.explode("templates").alias("template")).groupBy("id", "key", "template")
              .agg(F.count_if(F.col("before").isNull()).alias("n"), F.sort_array(F.collect_list(F.struct("at", "before"))).alias("places"))
              .join(facts, "template").where(F.col("n") * bound >= F.col("size") - 1e-6))

    def run(x: Column, i: Column) -> Column:
        following = F.filter(F.slice("places", i + 1, F.col("reach")), lambda y: y["at"] < x["at"] + F.col("reach"))
        first = (i == 0) | (F.get("places", i - 1)["at"] < x["at"] - 1)  # a run is never worse for shared pairs before it
        return F.when(first, F.struct(_best_run(x["at"], following, min_dice).alias("best"), x["at"].alias("start")))

    runs = once(shared, {"runs": F.transform("places", run)}).select("id", "key", "licence", F.explode("runs").alias("run"))
    runs = runs.where(F.col("run.best.surplus") > -1e-6).groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("run.best.surplus")).alias("less"), "licence", "run.start", "run.best.end", "run.best.dice"))).alias("runs"))
    overlap = lambda kept, x: F.exists(kept, lambda k: (k["start"] <= x["end"]) & (x["start"] <= k["end"]))
    kept = F.aggregate("runs", F.slice("runs", 1, 0), lambda kept, x: F.when(overlap(kept, x), kept).otherwise(F.concat(kept, F.array(x))))
    return (runs.select("id", F.explode(kept).alias("run")).groupBy("id", "run.licence")
            .agg(F.max("run.dice").alias("dice"), F.count("*").alias("passages")).withColumnRenamed("id", id_col))
