"""Licences of the files of source trees.

Licence files, the comments at the head of a file and paragraphs that read like a notice are
compared with full licence texts and standard headers, single lines with short notices and
SPDX identifiers, each by the cosine of their TF-IDF vectors. A single line must also name
the licence, because a short notice consists mostly of common words. The weights come from all
files. A file has the licence of its own best passage, or else of its best line. Otherwise
it inherits that of the nearest directory above it that holds a licence file. Everything is
DataFrame operations.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Usual notices, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "Licensed under CC BY 4.0 Creative Commons Attribution",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} License as published by the "
    "Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the "
    "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
    "PURPOSE. See the GNU {0} License for more details. You should have received a copy of the GNU {0} License along with this program. "
    "If not, see <https://www.gnu.org/licenses/>."
)
# What the licences ask to be put at the head of each file.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
    "See the License for the specific language governing permissions and limitations under the License.",
    "GPL-2.0": GNU_HEADER.format("General Public", "2"),
    "GPL-3.0": GNU_HEADER.format("General Public", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser General Public", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser General Public", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}
# What a line must hold to speak of a family of licences, which is the first part of the
# identifier. Other families go by that part itself.
NAMES = {
    "Apache": r"(?i)\bapache\b",
    "BSD": r"(?i)\bbsd\b|source and binary forms",
    "CC": r"(?i)creative\s+commons|\bcc[ -]by\b",
    "CC0": r"(?i)\bcc0\b",
    "GPL": r"(?i)\bgnu general public\b|\bgpl",
    "LGPL": r"(?i)\blesser general public\b|\blibrary general public\b|\blgpl",
    "MIT": r"\bMIT\b|(?i)\bmit[ -]licen[cs]e",
    "MPL": r"(?i)\bmozilla public\b|\bmpl\b",
}
MENTION = r"(?i)licen[cs]e|redistribution|spdx"
NOTICE = MENTION + r"|permission\s+to\s+use|warrant(y|ies)"
# Comments before the first code, in the usual styles.
HEAD = r"(?s)\A\s*+(?:(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(?:#|//|--|;|%)[^\n]*+)\s*+)++"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def terms(text: Column) -> Column:
    """Lower-case words and version numbers; single full stops at the end don't count."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), 0)


def full_texts() -> list[tuple[str, str]]:
    """The licence texts of this package, by SPDX identifier."""
    folder = resources.files("quarry.llm") / "license_texts"
    return sorted((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in folder.iterdir())


def identifiers(names: list[str]) -> list[tuple[str, str]]:
    """SPDX identifiers as notices of their own; those of the GNU licences also say which versions hold."""
    return [(name, name + ending) for name in names for ending in (["", "-only", "-or-later"] if "GPL" in name else [""])]


def family(license: str) -> str:
    """The first part of an identifier: ``GPL`` for ``GPL-3.0``."""
    return license.split("-")[0]


def named_families(line: Column, licenses: list[str]) -> Column:
    """The families among the licences that a line names."""
    patterns = {name: NAMES.get(name, rf"(?i)\b{re.escape(name)}\b") for name in sorted({family(license) for license in licenses})}
    return F.array_compact(F.array(*[F.when(line.rlike(pattern), F.lit(name)) for name, pattern in patterns.items()]))


def _matches(files: DataFrame, passages: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """``path, license, score`` of the best pair of a passage and a notice, for each path.

    Takes ``path, passage, families``; only notices of those families count, or all if it is null.
    """
    known = files.sparkSession.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "notice int, license string, text string")
    damped = (1 + F.log(F.count("*"))).alias("tf")
    words = known.select("notice", "license", F.explode(terms(F.col("text"))).alias("term")).groupBy("notice", "license", "term").agg(damped)
    vocabulary = words.select("term").distinct()
    found = passages.select("path", "families", F.xxhash64("passage").alias("passage"), terms(F.col("passage")).alias("terms")).distinct()
    found = found.select("path", "families", "passage", F.explode("terms").alias("term")).groupBy("path", "families", "passage", "term").agg(damped)
    # How many files speak of a licence with each term; all files count, the others with none.
    spread = found.groupBy("term").agg(F.count_distinct("path").alias("df"))
    total = files.select(F.count("*").alias("files"))
    weights = vocabulary.join(spread, "term", "left").join(F.broadcast(total)).select("term", F.log((F.col("files") + 2) / (F.coalesce("df", F.lit(0)) + 1)).alias("idf"))
    template = words.join(F.broadcast(weights), "term").select("notice", "license", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("notice")))
    template = template.select("notice", "license", "term", (F.col("weight") / norm).alias("share"))

    inside = found.join(F.broadcast(weights), "term").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = inside.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    allowed = F.col("families").isNull() | F.array_contains("families", F.substring_index("license", "-", 1))
    products = inside.join(F.broadcast(template), "term").where(allowed).groupBy("path", "passage", "notice", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    scored = products.join(lengths, ["path", "passage"]).withColumn("score", F.col("product") / F.col("length")).where(F.col("score") >= least)
    return scored.groupBy("path").agg(F.max(F.struct("score", "license")).alias("best")).select("path", "best.*")


def scan(files: DataFrame, templates: dict[str, str] | None = None, least: float = 0.5) -> DataFrame:
    """Find the licence of every file: ``path, license, score, origin, license_path``.

    Takes ``path`` and ``text``. ``origin`` is ``own`` for a licence in the file itself,
    ``inherited`` for one from the nearest licence file above, which ``license_path`` names,
    and null if there is none. ``templates`` are the short notices for single lines. A
    passage or line needs a cosine of ``least`` with a notice, and a line must name the licence
    (``NAMES``). Null texts and paths count as
    empty. Rows that share a path are kept and get the same answer.
    """
    files = files.select(F.coalesce("path", F.lit("")).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    texts = full_texts()
    short = templates or TEMPLATES
    speaking = files.where(F.col("text").rlike(NOTICE))
    parts = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.concat(F.array(F.regexp_extract("text", HEAD, 0)), F.split("text", r"\n\s*\n")))
    passages = speaking.select("path", F.explode(parts).alias("passage")).where(F.col("passage").rlike(NOTICE))
    passages = passages.withColumn("families", F.lit(None).cast("array<string>"))
    notices = [*short.items(), *identifiers(sorted({*short, *dict(texts)}))]
    lines = speaking.select("path", F.explode(F.split("text", "\n")).alias("passage")).where(F.col("passage").rlike(MENTION))
    lines = lines.withColumn("families", named_families(F.col("passage"), [license for license, _ in notices])).where("size(families) > 0")
    by_text = _matches(files, passages, [*texts, *HEADERS.items()], least)
    by_line = _matches(files, lines, notices, least)
    # A licence text names other licences in single lines, so whole passages count first.
    ranked = by_text.withColumn("whole", F.lit(1)).unionByName(by_line.withColumn("whole", F.lit(0)))
    best = ranked.groupBy("path").agg(F.max(F.struct("whole", "score", "license")).alias("best")).select("path", "best.score", "best.license")

    # Each directory's licence file, then for each directory the nearest one at or above it.
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    holders = best.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "license", "score")).alias("holder"))
    folders = files.select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("a")).select("folder", "a.*")
    inherited = ancestors.join(holders, "above").groupBy("folder").agg(F.max(F.struct("depth", "holder")).alias("nearest"))
    inherited = inherited.select("folder", F.col("nearest.holder.license").alias("from_license"), F.col("nearest.holder.score").alias("from_score"), F.col("nearest.holder.path").alias("from_path"))

    joined = files.select("path", folder.alias("folder")).join(best, "path", "left").join(inherited, "folder", "left")
    own, passed = F.col("license").isNotNull(), F.col("from_license").isNotNull()
    return joined.select(
        "path",
        F.coalesce("license", "from_license").alias("license"),
        F.coalesce("score", "from_score").alias("score"),
        F.when(own, "own").when(passed, "inherited").alias("origin"),
        F.when(own, F.col("path")).otherwise(F.col("from_path")).alias("license_path"),
    )
