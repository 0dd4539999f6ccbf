"""Licence scans: texts and lines that are, word for word, a known licence or licence notice.

Texts are brought to one canonical form (case, punctuation, copyright lines and equivalent spellings do
not count) and looked up whole by their digest, so a scan is one pass over the texts and one hash join.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, from the matching guidelines for licence lists.
EQUIVALENT = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("authorisation", "authorization"),
    ("centre", "center"), ("colour", "color"), ("copyright holder", "copyright owner"), ("fulfil", "fulfill"),
    ("initialise", "initialize"), ("licence", "license"), ("licenced", "licensed"), ("noncommercial", "non commercial"),
    ("organisation", "organization"), ("per cent", "percent"), ("recognise", "recognize"), ("sublicence", "sublicense"),
    ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
)

_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
    "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE."
)

#: Short licence texts and the usual one-line notices, by licence id. Longer texts lie in ``license_texts``.
KNOWN = (
    ("MIT", "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:\nThe above copyright notice and this permission notice shall be included in all copies or "
            f"substantial portions of the Software.\n{_WARRANTY}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.\n"
            f"{_ISC_WARRANTY}"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             f"hereby granted.\n{_ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("LicenseRef-reserved", "All rights reserved."),
)


#: Titles that stand above licence texts which have none of their own, or several.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
}
#: Where a text begins below its title, and where its terms end before instructions for its use.
_BODY = re.compile(r"^ *(?:TERMS AND CONDITIONS FOR USE|Copyright \(C\)|1\. Definitions|CC0 1\.0 Universal)", re.M)
_ENDS = (re.compile(r"^ *END OF TERMS AND CONDITIONS", re.M), re.compile(r"(?<=END OF TERMS AND CONDITIONS)\n"),
         re.compile(r"^Exhibit A - ", re.M | re.I))


def _bsd_texts(regents: str) -> list[tuple[str, str]]:
    """The BSD texts with three and two clauses, naming the university or the copyright holder."""
    regents = regents[regents.index("Redistribution and use"):]
    holder = regents.replace("name of the University", "name of the copyright holder").replace(
        "THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")
    three = [regents, holder]
    two = [re.sub(r"(?s)\n3\. Neither.*?permission\.", "", text) for text in three]
    found = [("BSD-3-Clause", text) for text in three] + [("BSD-2-Clause", text) for text in two]
    found += [(name, re.sub(r"(?m)^[1-3]\. ", "* ", text)) for name, text in found]
    return found + [(name, f"All rights reserved.\n{text}") for name, text in found]


def _long_texts() -> list[tuple[str, str]]:
    """The texts in ``license_texts``, with and without their titles and instructions for use."""
    found = []
    for file in files(__package__).joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        if name == "BSD-3-Clause":
            found += _bsd_texts(text)
            continue
        texts = [text, *(text[: end.start()] for pattern in _ENDS if (end := pattern.search(text)))]
        texts += [text[body.start():] for text in texts if (body := _BODY.search(text))]
        texts += [text.replace("https:", "http:") for text in texts] + [text.replace("http:", "https:") for text in texts]
        found += [(name, text) for text in texts]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in ``(license, text)`` table, each text in its usual forms."""
    bare = [(name, text.removeprefix("MIT License\n")) for name, text in KNOWN if "\n" in text] + _long_texts()
    titled = [(name, f"{title}\n{text}") for name, text in bare for title in TITLES.get(name, ())]
    return spark.createDataFrame(sorted({*KNOWN, *bare, *titled}), "license string, text string")


def canonical(text: Column) -> Column:
    """Lower-case words joined by one space, without copyright lines, in one spelling."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^a-z\n]*(?:copyright|\(c\)|©)(?=[^\n]*(?:\(c\)|©|[0-9]{4}))[^\n]*+$", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]++", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENT:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """``doc_id, text_license, notices`` for every document.

    ``text_license`` is the licence that the whole text is (null for none, the first by name if several have
    that text), and ``notices(line, license)`` lists the lines, counted from 0, that are a known text by
    themselves. ``licenses(license, text)`` defaults to :func:`known_licenses`; entries without a word are
    ignored, as are null and empty texts. Rows that repeat an id share their notices.
    """
    licenses = known_licenses(documents.sparkSession) if licenses is None else licenses
    digests = licenses.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
    digests = digests.groupBy(F.sha2("form", 256).alias("digest"), F.length("form").alias("length")).agg(
        F.min("license").alias("license"))
    texts = documents.select("doc_id", "text")
    whole = texts.select("doc_id", canonical(F.col("text")).alias("form")).select(
        "doc_id", F.lit(-1).alias("line"), F.sha2("form", 256).alias("digest"))
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "form")).select(
        "doc_id", "line", F.sha2(canonical(F.col("form")), 256).alias("digest"))
    found = whole.unionByName(lines).join(digests, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("line") < 0, F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(F.col("line") >= 0, F.struct("line", "license")))).alias("notices"))
    none = F.array().cast("array<struct<line:int,license:string>>")
    return texts.select("doc_id").join(found, "doc_id", "left").withColumn("notices", F.coalesce("notices", none))
