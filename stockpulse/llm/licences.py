"""Licence scan: digests of whole texts and of single lines in canonical form, looked up among known licences."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import table

#: Short licences and licence notices: SPDX identifier (or a name where there is none) and text. The long licences are the
#: files of ``licence_texts``, named by their SPDX identifiers.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    (
        "MIT",
        """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    ),
]

#: Headings that licences with a copyright line of their own are published under; many copies have none.
HEADINGS = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}
_COPYRIGHT = "Copyright (c) <year> <copyright holders>\n"
#: What may follow this line is advice on how to apply the licence, which many copies leave out.
_END = "END OF TERMS AND CONDITIONS"

#: Places where a licence names its holder or numbers its clauses, in canonical text, and what stands for them.
VARIED = [
    (r"(neither the name of) .{1,200}? (nor the names of)", "$1 holder $2"),
    (r"(software is provided by) .{1,200}? (as is)", "$1 holder $2"),
    (r"(in no event shall) .{1,200}? (be liable)", "$1 holder $2"),
    (r"\b[1-4] (redistributions of|redistributions in|neither the name)", "$1"),
]

#: Spellings that count as the same, in canonical (small-letter) text.
EQUIVALENT = [("https ", "http "), ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non infringement", "noninfringement"), ("merchantibility", "merchantability")]


def canonical(text: Column) -> Column:
    """``text`` in small letters without punctuation, copyright lines and blank lines; lines stay apart."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright|\(c\)|©)[^\n]*(\d{4}|<year>|\(c\)|©)[^\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in EQUIVALENT:
        text = F.replace(text, F.lit(other), F.lit(usual))
    for varied, usual in VARIED:
        text = F.regexp_replace(text, "(?s)" + varied.replace(" ", r"\s+"), usual)
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \n"))


def _digest(text: Column) -> Column:
    return F.sha2(F.replace(text, F.lit("\n"), F.lit(" ")), 256)


def licence_texts() -> list[tuple[str, str]]:
    """(licence, text) of ``KNOWN`` and of the files of ``licence_texts``."""
    files = sorted(resources.files("stockpulse.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [*KNOWN, *((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt"))]


def _forms(licence: str, text: str) -> Iterator[str]:
    """``text`` as it is published: with and without its heading, its reservation of rights and the advice at its end."""
    yield text
    terms, end, _ = text.partition(_END)
    if end:
        yield from (terms, terms + end)
    _, line, body = text.partition(_COPYRIGHT)
    if line:
        for heading in ("", *HEADINGS.get(licence, [])):
            yield from (f"{heading}\n{body}", f"{heading}\nAll rights reserved.\n{body}")


def known_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """(licence, digest) of the ``known`` texts (licence, text), by default those of :func:`licence_texts`."""
    forms = [(licence, form) for licence, text in (licence_texts() if known is None else known) for form in _forms(licence, text)]
    texts = spark.createDataFrame(forms, "licence string, text string")
    return texts.select("licence", _digest(canonical(F.col("text"))).alias("digest")).distinct()


def licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, licence and notices.

    ``licence`` names the known text that the whole document equals in canonical form, else null; ``notices`` lists, by
    name, those that one of its lines equals. If one text has several names, the first by name counts as ``licence``.
    Null and empty texts have neither. Equal doc_ids are treated as one document and give equal rows.
    """
    texts = docs.select("doc_id", canonical(F.col("text")).alias("text")).where("text <> ''")
    whole = F.struct(_digest(F.col("text")).alias("digest"), F.lit(True).alias("whole"))
    line = F.transform(F.array_distinct(F.split("text", "\n")), lambda x: F.struct(F.sha2(x, 256).alias("digest"), F.lit(False).alias("whole")))
    parts = texts.select("doc_id", F.explode(F.concat(F.array(whole), line)).alias("part")).select("doc_id", "part.*")
    found = parts.join(known, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of the ``documents`` table."""
    return licences(table(spark, data_dir, "documents"), known_digests(spark))
