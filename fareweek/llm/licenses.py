"""Licence texts and notices in documents, found by digests of their canonical form."""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, as in public licence matching guidelines.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licencing": "licensing",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "per cent": "percent",
    "organisation": "organization",
    "authorisation": "authorization",
    "favour": "favor",
    "fulfil": "fulfill",
    "wilful": "willful",
    "https": "http",
}

#: Texts of at least so many words are also found inside longer documents.
PASSAGE_WORDS = 25
#: By so many first words the places are found where such a text may stand.
OPENING_WORDS = 6

#: Notices and short licence texts by their identifiers. Longer ones are files in ``license_texts``.
KNOWN_TEXTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT
        OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
]


def plain(lowered: Column) -> Column:
    """The words of a lower-case line, joined by single spaces; empty for a copyright line.

    A copyright line starts with the copyright sign, "copyright" before "(c)", that sign or a year, or "(c)"
    before a year or "copyright", comment marks aside. Terms that go on with "copyright" or list item (c) are none.
    """
    mentioned = lowered.contains("copyright") | lowered.contains("(c)") | lowered.contains("©")
    notice = lowered.rlike(r"^[\s*#/;-]*(?:copyright\W*(?:c\)|\d{4}|year|yyyy|©)|\(c\)\W*(?:\d{4}|copyright)|©)")
    words = F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "))
    return F.when(mentioned & notice, "").otherwise(words)


def spelled(words: Column) -> Column:
    """Plain words with equivalent spellings replaced."""
    by_length = sorted(SPELLINGS, key=len, reverse=True)
    changed = reduce(lambda text, x: F.regexp_replace(text, rf"\b{x}\b", SPELLINGS[x]), by_length, words)
    return F.when(reduce(Column.__or__, [words.contains(x) for x in by_length]), changed).otherwise(words)


def plain_lines(text: str) -> Column:
    return F.transform(F.split(F.lower(text), "\n"), plain)


def whole(lines: Column) -> Column:
    """The canonical form of a text from its plain lines, wherever they were broken."""
    return spelled(F.array_join(F.array_remove(lines, ""), " "))


def license_texts() -> list[tuple[str, str]]:
    """All licence texts of the library: ``KNOWN_TEXTS`` and the files ``<license>.<part>.txt`` beside this module.

    Files hold the terms alone, as copies differ in what stands around them. Texts with a numbered list
    also count without the numbers.
    """
    found = sorted((f.name, f.read_text("utf-8")) for f in files(__package__).joinpath("license_texts").iterdir())
    texts = KNOWN_TEXTS + [(name.rsplit(".", 2)[0], text) for name, text in found]
    plain_lists = [(name, re.sub(r"(?m)^\s*\d+\.\s", "", text)) for name, text in texts]
    return list(dict.fromkeys(texts + plain_lists))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``license`` and ``text`` of the licences that the library knows, or of ``texts``."""
    return spark.createDataFrame(license_texts() if texts is None else texts, "license string, text string")


def passages(form: Column, known_passages: list[tuple[str, int]]) -> Column:
    """The parts of a canonical text that start like a known text and are as long, at word bounds.

    ``known_passages`` has the opening words and the length of each known text.
    """

    def cut(opening: str, length: int) -> Column:
        pattern = rf"(?<!\S)(?=({opening}.{{{length - len(opening)}}})(?!\S))"
        return F.when(form.contains(opening), F.regexp_extract_all(form, F.lit(pattern), F.lit(1)))

    none = F.array().cast("array<string>")
    if not known_passages:
        return none
    starts = [form.contains(opening) for opening in sorted({opening for opening, _ in known_passages})]
    cuts = F.flatten(F.array_compact(F.array(*[cut(*known) for known in known_passages])))
    return F.when(reduce(Column.__or__, starts), cuts).otherwise(none)


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Where documents hold a known licence: ``doc_id``, ``scope``, ``line_no`` and ``license``.

    A document matches as a whole (``scope`` "document"), by a line of its own ("line", with its number
    ``line_no`` counted from 0) or by a passage of any number of lines ("passage"), once for each place.
    Passages are looked up for known texts of ``PASSAGE_WORDS`` words or more; one that fills a line
    matches as both. Everything is brought to canonical form and joined by its digest, so texts are
    compared entirely, never in part. ``known`` has ``license`` and ``text``; the opening words and lengths of
    its texts go to the driver, as a table of licences has some hundred rows.

    Null and empty texts match nothing, nor do licences whose canonical form is empty. Repeated
    rows match as often as they occur. A text filed under several licences gives a row for each.
    An empty table on either side gives no rows. Other columns are ignored.
    """
    forms = known.select("license", whole(plain_lines("text")).alias("form")).filter("form <> ''")
    opening = F.substring_index("form", " ", OPENING_WORDS)
    long_forms = forms.filter(F.size(F.split("form", " ")) >= PASSAGE_WORDS)
    known_passages = sorted(tuple(r) for r in long_forms.select(opening, F.length("form")).distinct().collect())

    unit = "struct<scope:string,line_no:int,words:string>"
    document = F.struct(F.lit("document"), F.lit(None), F.col("form")).cast(unit)
    each_line = F.transform("lines", lambda line, i: F.struct(F.lit("line"), i, line).cast(unit))
    inner = F.filter(passages(F.col("form"), known_passages), lambda words: words != F.col("form"))
    each_passage = F.transform(inner, lambda words: F.struct(F.lit("passage"), F.lit(None), words).cast(unit))
    lines = F.when(F.size("lines") > 1, each_line).otherwise(F.array().cast(f"array<{unit}>"))
    words = F.when(F.col("u.scope") == "line", spelled(F.col("u.words"))).otherwise(F.col("u.words"))
    looked_up = (
        docs.select("doc_id", plain_lines("text").alias("lines"))
        .select("doc_id", "lines", whole(F.col("lines")).alias("form"))
        .select("doc_id", F.explode(F.concat(F.array(document), lines, each_passage)).alias("u"))
        .filter("u.words <> ''")
        .select("doc_id", "u.scope", "u.line_no", F.sha2(words, 256).alias("digest"))
    )
    digests = forms.select("license", F.sha2("form", 256).alias("digest")).distinct()
    return looked_up.join(digests, "digest").select("doc_id", "scope", "line_no", "license")
