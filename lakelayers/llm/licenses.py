"""Find licence notices and whole licences in documents, in DataFrame expressions only.

Stretches of a text's words, across line breaks, are compared with known
wordings by the Dice coefficient of their word pairs. A coefficient of at least
t takes t / (2 - t) of a wording's pairs, so most texts meet few wordings. A
neighbouring pair that the wording also has never makes a stretch less alike,
so only stretches are compared that begin and end where a run of such pairs does.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.syncmers import bound

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {kind} Public License for more details. You should have received a copy of the GNU {kind} Public License along
with this program. If not, see <https://www.gnu.org/licenses/>."""
GNU_VERSIONS = [
    ("GPL-2.0-or-later", "General", "2"),
    ("GPL-3.0-or-later", "General", "3"),
    ("LGPL-2.1-or-later", "Lesser General", "2.1"),
    ("LGPL-3.0-or-later", "Lesser General", "3"),
    ("AGPL-3.0-or-later", "Affero General", "3"),
]
#: Usual wordings of licence notices, file headers and whole licences, by SPDX identifier where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
     You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
     software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
     See the License for the specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
     this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((name, GNU_HEADER.format(kind=kind, version=version)) for name, kind, version in GNU_VERSIONS),
    *((file.stem, file.read_text("utf-8").strip()) for file in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
]


def words(text: Column) -> Column:
    """The words of a text, without case and punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(text: Column) -> Column:
    """A hash of each pair of neighbouring words, in order."""
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    before = lambda h: F.slice(h, 1, F.greatest(F.size(h) - 1, F.lit(0)))
    return bound(hashes, lambda h: F.zip_with(before(h), F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def alike(own: Column, wording: Column, least: float) -> Column:
    """The stretches of a text, given by its pairs, that have a Dice coefficient of ``least`` with a wording.

    They are up to (2 - ``least``) / ``least`` times as long as the wording.
    """
    known = wording["known"]

    def compared(start: Column, end: Column) -> Column:
        def scored(stretch: Column) -> Column:
            common = F.size(F.array_intersect(stretch, known))
            dice = 2 * common / (F.size(stretch) + F.size(known))
            return F.struct(
                (-common * dice).alias("rank"), wording["license"].alias("license"), start.alias("first"), (end + 1).alias("last"), dice.alias("dice")
            )

        return bound(F.array_distinct(F.slice(own, start, end - start + 1)), scored)

    def stretches(hits: Column) -> Column:
        by_pair = F.sort_array(F.transform(hits, lambda i: F.struct(F.element_at(own, i).alias("pair"), i.alias("place"))))
        edge = lambda all, step: F.transform(
            F.filter(all, lambda x, i: F.coalesce(F.get(all, i + step)["pair"] != x["pair"], F.lit(True))), lambda x: x["place"]
        )
        places = bound(by_pair, lambda all: F.struct(edge(all, -1).alias("first"), edge(all, 1).alias("last")))
        return bound(places, lambda places: between(hits, places["first"], places["last"]))

    def between(hits: Column, firsts: Column, lasts: Column) -> Column:
        """The stretches from a start to an end, given where each known pair stands first and last.

        Pairs that only stand before a start or after an end are missing. This rules most stretches out without a look at their words.
        """
        spare = F.size(firsts) - wording["needed"]
        counted = F.transform(hits, lambda x, i: F.struct(x.alias("place"), i.alias("before")))
        starts = F.filter(counted, lambda x, i: (i == 0) | (F.get(hits, i - 1) != x["place"] - 1))
        ends = F.filter(counted, lambda x, i: (i == F.size(hits) - 1) | (F.get(hits, i + 1) != x["place"] + 1))
        most = wording["length"] * ((2 - least) / least) + 1e-9

        def possible(edges: Column, missing) -> Column:
            told = F.transform(edges, lambda x: F.struct(x["place"].alias("place"), x["before"].alias("before"), F.size(missing(x["place"])).alias("missing")))
            return F.filter(told, lambda x: x["missing"] <= spare)

        starts = possible(starts, lambda place: F.filter(lasts, lambda last: last < place))
        ends = possible(ends, lambda place: F.filter(firsts, lambda first: first > place))

        def fits(s: Column, e: Column) -> Column:
            long_enough = e["before"] - s["before"] + 1 >= wording["needed"]
            return long_enough & (s["missing"] + e["missing"] <= spare) & (e["place"] - s["place"] + 1 <= most)

        def from_start(ends: Column):
            return lambda s: F.transform(F.filter(ends, lambda e: fits(s, e)), lambda e: compared(s["place"], e["place"]))

        return bound(ends, lambda ends: F.flatten(F.transform(starts, from_start(ends))))

    hits = F.filter(F.sequence(F.lit(1), F.size(own)), lambda i: F.array_contains(known, F.element_at(own, i)))
    return F.filter(bound(hits, stretches), lambda x: x["dice"] >= least)


def without_overlaps(found: Column) -> Column:
    """The best stretches of which no two share a word."""

    def add(kept: Column, one: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["first"] <= one["last"]) & (one["first"] <= k["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(one)))

    return bound(F.sort_array(found), lambda ranked: F.aggregate(ranked, F.slice(ranked, 1, 0), add))


def find_notices(
    docs: DataFrame, id_column: str, text_column: str, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8
) -> DataFrame:
    """The licence notices of all documents, one row for each.

    Columns: ``id_column``, ``line_no`` (where it begins, from 1), ``license``,
    ``dice`` and that ``line``. Where several wordings fit, the one with the
    most in common counts, then the first by name. Null and empty texts have none.
    """
    given = docs.sparkSession.createDataFrame(notices, "license string, notice string").select("license", pairs(F.col("notice")).alias("own"))
    known = F.array_distinct("own")
    needed = F.ceil(F.size(known) * least / (2 - least) - 1e-9)
    wording = F.struct("license", known.alias("known"), F.size("own").alias("length"), needed.alias("needed"))
    wordings = given.where(F.size("own") > 0).agg(
        F.collect_list(wording).alias("wordings"), F.array_distinct(F.flatten(F.collect_list(known))).alias("all known")
    )

    texts = docs.select(id_column, F.col(text_column).alias("text"), pairs(F.col(text_column)).alias("own"))
    # Most pairs of a text stand in no wording at all, so these go before it meets each one.
    of_known = lambda use: bound(F.array_intersect("own", "all known"), use)
    enough = lambda own: lambda w: (F.size(own) >= w["needed"]) & (F.size(F.array_intersect(own, w["known"])) >= w["needed"])
    met = texts.join(F.broadcast(wordings), of_known(lambda own: F.exists("wordings", enough(own))))
    likely = of_known(lambda own: F.filter("wordings", enough(own)))
    found = F.flatten(F.transform(likely, lambda w: alike(F.col("own"), w, least)))
    # A plain explode would have Spark work out the whole array once more, to filter out empty ones.
    rows = met.select(id_column, "text", F.explode_outer(without_overlaps(found)).alias("found")).where("found IS NOT NULL")

    lines = F.split("text", r"\r?\n")
    start = F.struct(F.lit(0).alias("words"), F.lit(1).alias("line"))

    def passed(at: Column, line: Column) -> Column:
        count = at["words"] + F.size(words(line))
        return F.struct(count.alias("words"), (at["line"] + (count < F.col("found.first")).cast("int")).alias("line"))

    line_no = F.aggregate(lines, start, passed, lambda at: at["line"])
    return rows.select(id_column, line_no.alias("line_no"), "found.license", "found.dice", lines.alias("lines")).select(
        id_column, "line_no", "license", "dice", F.element_at("lines", F.col("line_no")).alias("line")
    )
