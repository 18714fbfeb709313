"""Finding licence notices and licence texts in documents.

Lines and whole texts are normalised and compared with licence templates by
the Dice coefficient of their word pairs.  A coefficient of ``d`` or more needs
sets of similar size, so a template is only looked at for texts with about as
many word pairs: an equality join on classes of that number.

Notices also run over several lines or stand among other words.  A window that
is near enough to a template holds one of any third of its word pairs, so the
third with the longest words tells where windows of its length are compared.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recibo.llm.columns import let
from recibo.operators.joins import bounded_broadcast

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    'the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT '
    "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
    "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
    "OTHER DEALINGS IN THE SOFTWARE."
)

_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_REST = (
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
    'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
    "the specific language governing permissions and limitations under the License."
)


def _gnu_grant(name: str, version: str) -> str:
    """The first sentence of :func:`_gnu_notice`, which alone names the version."""
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version."
    )


def _gnu_notice(name: str, version: str) -> str:
    """The notice that the GNU licences ask for at the start of each file."""
    return (
        f"{_gnu_grant(name, version)} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{name} for more details. You should have received a copy of the {name} along with this program. If not, see "
        "<https://www.gnu.org/licenses/>."
    )


def _full_texts() -> list[tuple[str, str]]:
    """The complete licence texts, from files named by SPDX identifier."""
    files = sorted(resources.files("recibo.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    return [(f.name.removesuffix(".txt"), " ".join(f.read_text("utf-8").split())) for f in files if f.name.endswith(".txt")]


# SPDX identifiers with the notices and texts by which works carry the licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", _MIT_GRANT),
    ("MIT", f"MIT License {_MIT_GRANT} {_MIT_REST}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", f"{_APACHE_NOTICE} {_APACHE_REST}"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *[
        (licence, notice(f"GNU {kind}General Public License", version))
        for licence, kind, version in (
            ("GPL-2.0", "", "2"),
            ("GPL-3.0", "", "3"),
            ("LGPL-2.1", "Lesser ", "2.1"),
            ("LGPL-3.0", "Lesser ", "3"),
            ("AGPL-3.0", "Affero ", "3"),
        )
        for notice in (_gnu_grant, _gnu_notice)
    ],
    *_full_texts(),
]


def licence_templates(spark: SparkSession) -> DataFrame:
    """:data:`TEMPLATES` as a table ``licence, template``."""
    return spark.createDataFrame(TEMPLATES, "licence string, template string")


def _pairs_in_order(text: Column, pair=lambda a, b: F.xxhash64(a, b)) -> Column:
    """``pair`` of all neighbouring words, whatever the case and punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))

    def pairs(words: Column) -> Column:
        after = F.slice(words, F.lit(2), F.size(words))
        before = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
        return F.zip_with(before, after, pair)

    return let(F.split(plain, " "), pairs)


def word_pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words.

    A single word pairs with nothing; a text without words has no pair.
    """
    return F.array_distinct(_pairs_in_order(text))


def _windows(docs: DataFrame, templates: DataFrame, least_dice: float, id: str, text: str) -> DataFrame:
    """``id, pairs`` of the windows that may hold a template among other words."""
    pair = _pairs_in_order(F.col("template"), lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), F.length(F.concat(a, b)).alias("chars")))
    known = templates.select(F.xxhash64("template").alias("of"), pair.alias("known"))
    first = (
        known.select("of", F.size("known").alias("length"), F.posexplode("known").alias("at", "k"))
        .groupBy("of", "length", "k.pair", "k.chars").agg(F.min("at").alias("at"))
    )
    # So many pairs of a template can be missing from a window, and one more.
    missing = F.floor(F.count(F.lit(1)).over(Window.partitionBy("of")) * (1 - least_dice / (2 - least_dice)))
    rank = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("chars"), "pair"))
    telling = first.withColumns({"rank": rank, "missing": missing}).filter("rank <= missing + 1").select("pair", "at", "length")
    # The text is hashed before its words become rows, not once for each of them.
    versions = docs.select(F.col(id).alias("_of"), F.xxhash64(text).alias("_version"), _pairs_in_order(F.col(text)).alias("pairs"))
    words = versions.select("_of", "_version", F.posexplode("pairs").alias("place", "pair"))
    starts = (
        words.join(bounded_broadcast(telling), "pair")
        .groupBy("_of", "_version", "length", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"))
        .agg(F.count(F.lit(1)).alias("met"))
    )
    # Windows that start within a sixteenth of their length are nearly the same.
    stretch = F.floor(F.col("start") / F.greatest(F.floor(F.col("length") / 16), F.lit(1)))
    best = starts.groupBy("_of", "_version", "length", stretch.alias("stretch")).agg(F.max(F.struct("met", (-F.col("start")).alias("minus_start"))).alias("best"))
    spans = best.groupBy("_of", "_version").agg(F.collect_set(F.struct((-F.col("best.minus_start")).alias("start"), "length")).alias("spans"))
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    held = rows.join(spans, F.col("id").eqNullSafe(F.col("_of")) & (F.xxhash64("text") == F.col("_version")))
    cut = let(
        _pairs_in_order(F.col("text")),
        lambda p: F.transform("spans", lambda s: F.array_distinct(F.slice(p, s["start"] + 1, s["length"]))),
    )
    return held.select("id", F.explode(cut).alias("pairs"))


def _size_class(pairs: Column) -> Column:
    """Class of a number of word pairs; each reaches a quarter further than the one before."""
    return F.floor(F.log(1.25, pairs)).cast("int")


def find_licences(
    docs: DataFrame, templates: DataFrame, least_dice: float = 0.8, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, licence, dice, places``: the licences that each document carries.

    Every line, and every text of several lines as a whole, counts for the
    licence of its nearest template if the Dice coefficient is ``least_dice`` or
    more (ties go to the first licence by name).  So does every window of a
    template's length, unless two licences are equally near.  ``dice`` is the best
    coefficient and ``places`` the number of lines and texts that the licence
    fills, 0 if it only stands among other words or over some of the lines.  Null and empty texts carry none.
    """
    known = templates.select("licence", word_pairs(F.col("template")).alias("known"))
    least, most = F.size("known") * (least_dice / (2 - least_dice)), F.size("known") * ((2 - least_dice) / least_dice)
    sized = known.filter("size(known) > 0").withColumns({"least": F.ceil(least).cast("int"), "most": F.floor(most).cast("int")})
    # A few rows for each template, however long it is.
    sized = sized.withColumn("size_class", F.explode(F.sequence(_size_class(F.col("least")), _size_class(F.col("most")))))
    lines = F.split(text, "\n")
    parts = F.when(F.size(lines) > 1, F.concat(lines, F.array(F.col(text)))).otherwise(lines)
    pairs = docs.select(F.col(id).alias("id"), F.explode(parts).alias("part")).select(
        "id", word_pairs(F.col("part")).alias("pairs"), F.lit(1).alias("whole")
    )
    pairs = pairs.unionByName(_windows(docs, templates, least_dice, id, text).withColumn("whole", F.lit(0)))
    # Each text meets the templates of its size as one list, and keeps the nearest.
    by_size = sized.groupBy("size_class").agg(F.collect_list(F.struct("licence", "known", "least", "most")).alias("candidates"))
    counted = pairs.withColumn("n", F.size("pairs")).filter("n > 0").withColumn("size_class", _size_class(F.col("n")))
    met = counted.join(bounded_broadcast(by_size), "size_class")

    def compared(candidate: Column) -> Column:
        shared = F.size(F.array_intersect(F.col("pairs"), candidate["known"]))
        dice = 2 * shared / (F.col("n") + F.size(candidate["known"]))
        sized = F.col("n").between(candidate["least"], candidate["most"])
        return F.struct(F.when(sized, -dice).otherwise(0.0).alias("minus_dice"), candidate["licence"].alias("licence"))

    def nearest(scored: Column) -> Column:
        # A window as near to another licence has cut off what tells them apart.
        best = F.array_min(scored)
        same = F.forall(scored, lambda c: (c["minus_dice"] > best["minus_dice"]) | (c["licence"] == best["licence"]))
        return F.when((F.col("whole") == 1) | same, best)

    found = met.select("id", "whole", let(F.transform("candidates", compared), nearest).alias("nearest"))
    return (
        found.filter(F.col("nearest.minus_dice") <= -least_dice)
        .groupBy("id", F.col("nearest.licence").alias("licence"))
        .agg((-F.min("nearest.minus_dice")).alias("dice"), F.sum("whole").alias("places"))
        .select(F.col("id").alias(id), "licence", "dice", "places")
    )
