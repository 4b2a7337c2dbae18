"""Licence notices in texts, by the Dice coefficient over word bigrams.

Templates are the full texts of common licences, their standard headers,
SPDX lines and the usual one-line notices. The lines of a text, its
paragraphs of several lines, the whole text if it has several paragraphs, and
runs of words anywhere in it are compared with them.

Two texts of a and b bigrams reach a Dice coefficient of t only if a lies
between b t / (2 - t) and b (2 - t) / t, and then they share at least
b t / (2 - t) bigrams. So whatever matches a template holds one of any
selection of its bigrams that leaves out fewer than that. Texts with none of
the selected ones, the longest and so mostly rare, are not looked at further.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectra.session import checkpointed

# Short notices by which works name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "All-Rights-Reserved": "All rights reserved.",
}

# Names by which notices refer to a licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-clause BSD license", "New BSD License", "BSD license"),
    "GPL-2.0": ("GNU General Public License v2.0", "GNU GPL version 2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License v3.0", "GNU GPL version 3", "GPLv3 license"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPLv2.1 license"),
    "LGPL-3.0": ("GNU Lesser General Public License v3.0", "GNU LGPL version 3", "LGPLv3 license"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3 license"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0 license"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "Unlicense": ("Unlicense",),
    "Artistic-1.0": ("Artistic License",),
}

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this program. If not, see https://www.gnu.org/licenses/."""

# The notices that licences ask to put at the start of each file.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": GNU_HEADER.format(name="General Public License", version="2"),
    "GPL-3.0": GNU_HEADER.format(name="General Public License", version="3"),
    "LGPL-2.1": GNU_HEADER.format(name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU_HEADER.format(name="Lesser General Public License", version="3"),
    "AGPL-3.0": GNU_HEADER.format(name="Affero General Public License", version="3"),
}

WORD = r"[\p{L}\p{N}]+"

# Runs are sought among stretches of up to so many times the size of a template, and up to the largest that can match.
REACHES = (1.0, 1.2)
# Places are scaled to this many units per template size, so that one window frame serves all templates.
UNITS = 1 << 20


@cache
def common_templates() -> dict[str, tuple[str, ...]]:
    """Full texts, standard headers, SPDX lines and usual notices by licence."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in (Path(__file__).parent / "licenses").glob("*.txt")}
    found = {}
    for name in sorted({*NOTICES, *NAMES, *HEADERS, *texts}):
        short = [f"Licensed under the {n}" for n in NAMES.get(name, ())]
        marks = [f"SPDX-License-Identifier: {name}"] if name in NAMES else []
        found[name] = tuple([*(t[name] for t in (NOTICES, HEADERS, texts) if name in t), *short, *marks])
    return found


def _bigrams(text: Column) -> Column:
    """Pairs of neighbouring words, in lower case; punctuation and line ends only separate words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    # The array around the words lets them be extracted once and used four times.
    return F.get(F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))), 0)


def _template_bigrams(docs: DataFrame, templates: Mapping[str, str | Sequence[str]], threshold: float) -> DataFrame:
    """``template``, ``license``, ``bigram``, ``times``, ``size``, bounds on the size of what can match, and ``selected``."""
    listed = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    rows = docs.sparkSession.createDataFrame(
        [(n, *row) for n, row in enumerate(listed)], "template int, license string, notice string")
    sized = rows.select("template", "license", _bigrams(F.col("notice")).alias("bigrams")).withColumn("size", F.size("bigrams"))
    known = sized.select("template", "license", "size", F.explode("bigrams").alias("bigram")).groupBy(
        "template", "license", "size", "bigram").agg(F.count("*").alias("times")).withColumns({
            "least": F.ceil(F.col("size") * threshold / (2 - threshold) - 1e-9),
            "most": F.floor(F.col("size") * (2 - threshold) / threshold + 1e-9)})
    longer = Window.partitionBy("template").orderBy(F.length("bigram").desc(), "bigram").rowsBetween(Window.unboundedPreceding, 0)
    return known.withColumn("selected", F.sum("times").over(longer) - F.col("times") <= F.col("size") - F.col("least"))


def find_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, threshold: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per part of a text that matches a template: ``id_col``, ``part``, ``place``, ``license``, ``dice``.

    ``part`` is line, paragraph, text or run. ``place`` counts such parts from
    0; for a run it is the number of words before it. A part is given the
    licence it is most like; equals go to the name that sorts first. A run is
    listed unless other parts, or runs that match more, take over half of its words.
    Repeated bigrams count as often as both sides have them. Null and
    empty texts match nothing; rows that repeat an id and text count once.
    ``templates`` has one or several texts of at least two words for each
    licence, by default those of ``common_templates``.
    """
    known = checkpointed(_template_bigrams(docs, common_templates() if templates is None else templates, threshold))
    # Bigrams hold letters, digits and a space only. As text, some thousand of them are planned much faster than as columns.
    selected = ", ".join(f"'{row.bigram}'" for row in known.where("selected").select("bigram").distinct().collect())
    suspects = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("content")).withColumn(
        "bigrams", _bigrams(F.col("content"))).where(f"exists(bigrams, b -> b in ({selected}))").drop("bigrams")
    suspects = checkpointed(suspects.distinct().withColumn("doc", F.monotonically_increasing_id()))
    parts = _matching_parts(suspects, known, threshold)
    runs = _matching_runs(suspects, known, threshold)
    matches = checkpointed(parts.unionByName(runs).withColumn("match", F.monotonically_increasing_id()))
    # Each word goes to a line, paragraph or text if one matches there, else to the run that matches most.
    words = matches.select("doc", "match", F.struct(F.col("part") != "run", "excess", -F.col("match")).alias("claim"),
                           F.explode(F.sequence("first", F.col("first") + F.col("own_size"))).alias("word"))
    owned = words.groupBy("doc", "word").agg(F.max_by("match", "claim").alias("match")).groupBy("match").agg(F.count("*").alias("owned"))
    kept = matches.join(owned, "match", "left").where((F.col("part") != "run") | (2 * F.col("owned") >= F.col("own_size") + 1))
    return kept.join(suspects.select("doc", "id"), "doc").select(F.col("id").alias(id_col), "part", "place", "license", "dice")


def _matching_parts(suspects: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Lines, paragraphs of several lines and whole texts that match, each with its most similar licence."""
    paragraphs = F.split("content", r"\n\s*\n")
    parts = F.concat(
        _places("line", F.split("content", "\n")), _places("paragraph", paragraphs),
        F.when(F.size(paragraphs) > 1, _places("text", F.array("content"))).otherwise(F.array()))
    before = Window.partitionBy("doc", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    words = F.regexp_count(F.lower("content"), F.lit(WORD))
    placed = suspects.select("doc", F.inline(parts)).withColumn("words", words).withColumn(
        "first", F.sum("words").over(before) - F.col("words")).where("part <> 'paragraph' or contains(content, '\n')")
    bigrams = placed.select("doc", "part", "place", "first", (F.col("words") - 1).alias("own_size"),
                            F.explode(_bigrams(F.col("content"))).alias("bigram"))
    # The bigrams of the curated templates: some ten thousand rows.
    met = bigrams.join(F.broadcast(known), "bigram").where("own_size between least and most")
    return _best(met, ["doc", "part", "place", "first", "own_size"], threshold)


def _matching_runs(suspects: DataFrame, known: DataFrame, threshold: float) -> DataFrame:
    """Runs of words that match, whatever lines they stand on.

    For each place where a template's bigram ends a stretch, the best start
    is sought by the plain number of bigrams found; the best of the stretches
    near each other is then compared exactly.
    """
    met = suspects.select("doc", F.posexplode(_bigrams(F.col("content"))).alias("at", "bigram")).join(F.broadcast(known), "bigram")
    by_template = Window.partitionBy("doc", "template")
    met = met.withColumn("found", F.count("*").over(by_template)).where("found >= least").withColumn(
        "scaled", (F.col("at") / F.col("size") * UNITS).cast("long"))
    in_order = by_template.orderBy("at")
    numbered = met.withColumn("number", F.row_number().over(in_order)).withColumn(
        "start", F.struct((2 * (F.col("number") - 1) - threshold * F.col("at")).alias("cost"), "at", "number"))

    def stretch(reach: float) -> Column:
        start = F.min("start").over(by_template.orderBy("scaled").rangeBetween(8 - int(reach * UNITS), 0))
        own_size = F.col("at") - start["at"] + 1
        shared = F.least(F.col("number") - start["number"] + 1, F.col("size"))
        return F.struct((2 * shared - threshold * (own_size + F.col("size"))).alias("excess"), -own_size, start["at"].alias("first"))

    ends = numbered.withColumn("run", F.greatest(*(stretch(reach) for reach in (*REACHES, (2 - threshold) / threshold))))
    rank = F.struct("run.excess", -F.col("at"))
    near = by_template.orderBy("scaled").rangeBetween(8 - UNITS, UNITS - 8)
    chosen = ends.withColumn("rank", rank).withColumn("highest", F.max("rank").over(near)).withColumn("end", F.when(
        (F.col("rank") == F.col("highest")) & (F.col("run.excess") >= -1e-9), F.struct(F.col("run.first").alias("first"), F.col("at").alias("last"))))
    following = in_order.rowsBetween(0, Window.unboundedFollowing)
    inside = chosen.withColumn("end", F.first("end", ignorenulls=True).over(following)).where("at >= end.first")
    return _best(inside.select(
        "doc", F.lit("run").alias("part"), F.col("end.first").alias("place"), F.col("end.first").cast("long").alias("first"),
        (F.col("end.last") - F.col("end.first") + 1).alias("own_size"), "template", "license", "size", "bigram", "times"),
        ["doc", "part", "place", "first", "own_size"], threshold)


def _best(met: DataFrame, part: list[str], threshold: float) -> DataFrame:
    """``part``, ``license``, ``dice`` and ``excess`` (shared bigrams beyond the threshold) of what reaches the threshold."""
    common = met.groupBy(*part, "template", "license", "size", "bigram", "times").agg(F.least(F.count("*"), "times").alias("common"))
    dice = common.groupBy(*part, "template", "license", "size").agg(F.sum("common").alias("common")).withColumns({
        "dice": 2 * F.col("common") / (F.col("own_size") + F.col("size")),
        "excess": 2 * F.col("common") - threshold * (F.col("own_size") + F.col("size"))}).where(F.col("dice") >= threshold)
    best = F.min_by(F.struct("license", "dice", "excess"), F.struct(-F.col("dice"), "license", -F.col("excess"))).alias("best")
    return dice.groupBy(*part).agg(best).select(*part, "best.*")


def _places(kind: str, parts: Column) -> Column:
    return F.transform(parts, lambda content, place: F.struct(
        F.lit(kind).alias("part"), place.alias("place"), content.alias("content")))
