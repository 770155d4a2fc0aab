"""License scan: whole texts are compared with known licenses by the digest of their canonical form.

The canonical form drops what copies of a license differ in: letter case,
punctuation, white space, copyright lines and equivalent spellings.  A document
is compared as a whole, line by line, since notices are one-line texts, and by
paragraphs, since the headers of source files are wrapped at any width.
The digests of the known texts are a fixed small table, so the hash join
broadcasts it.  Everything is a SQL expression.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("license_texts")
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "LicenseRef-all-rights-reserved": "All rights reserved.",
}
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}
#: What unchanged copies of a license differ in: the publisher's address, links, the guide after the terms, a filled-in year.
EDITIONS = [
    (r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    (r"59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"),
    (r"http://", "https://"),
    (r"https://", "http://"),
    (r"(?s)(END OF TERMS AND CONDITIONS).*", r"\1"),
    (r"(?s)END OF TERMS AND CONDITIONS.*", ""),
    (r"\[yyyy\]", "2000"),
]
COPYRIGHT_LINES = r"(?im)^[^\w\n]*copyright\b(?=.*(?:[0-9]{4}|\(c\)|©)).*$"
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non commercial": "noncommercial", "non infringement": "noninfringement",
    "merchantibility": "merchantability", "creative commons": "cc", "attribution": "by", "version ": "v", "released under": "licensed under",
    "this work is ": "", "this software is licensed": "licensed", "and or": "or", "copyright owner": "copyright holder",
}


def word_lines(text: Column) -> Column:
    """The lines of ``text`` with their words in lower case and single spaces; copyright lines are empty."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINES, ""))
    return F.transform(F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), "\n", -1), lambda line: F.trim(line))


def joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def one_spelling(words: Column) -> Column:
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def built_in_texts() -> list[tuple[str, str]]:
    """License and text of all notices, headers and full texts, in every edition.

    A file is named by its license, and by a further word where a license has several.
    """
    known = [*NOTICES.items()]
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text()
        editions = {text}
        if path.stem.endswith(" header"):
            editions.add(text.split("\n\n")[0])
        for pattern, other in EDITIONS:
            editions |= {re.sub(pattern, other, t) for t in editions}
        if path.stem in TITLES:
            editions |= {f"All rights reserved.\n{text}"}
            editions |= {f"{title}\n{t}" for title in TITLES[path.stem] for t in editions}
        known += [(path.stem, t) for t in sorted(editions)]
    return [(name.split(" ")[0], text) for name, text in known]


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """``digest`` and ``license`` (its SPDX identifier) of the given texts, or of the built-in texts and notices."""
    table = spark.createDataFrame(built_in_texts() if texts is None else [*texts.items()], "license string, text string")
    words = one_spelling(joined(word_lines(F.col("text"))))
    return table.groupBy(F.sha2(words, 256).alias("digest")).agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row for each license text in ``docs``: ``doc_id``, ``line`` (from 1; 0 is the whole text) and ``license``.

    A paragraph has the number of its first line.  Null and empty texts and
    texts without letters have none.  A document of one line or one paragraph
    is reported as a whole text and by its lines only.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), word_lines(F.col("text")).alias("lines"))
    edge = "filter(sequence(0, size(lines) - 1), i -> lines[i] <> '' AND coalesce(get(lines, i {} 1), '') = '')"
    edges = lines.withColumns({"first": F.expr(edge.format("-")), "last": F.expr(edge.format("+"))})
    part = lambda line, words: F.struct(line.cast("int").alias("line"), words.alias("part"))
    paragraphs = F.filter(F.arrays_zip("first", "last"), lambda p: (p["last"] > p["first"]) & (F.size("first") > 1))
    parts = F.concat(
        F.array(part(F.lit(0), joined(F.col("lines")))),
        F.when(F.size("lines") > 1, F.transform("lines", lambda line, i: part(i + 1, line))).otherwise(F.array()),
        F.transform(paragraphs, lambda p: part(p["first"] + 1, F.array_join(F.slice("lines", p["first"] + 1, p["last"] - p["first"] + 1), " "))),
    )
    texts = edges.select("doc_id", "row", F.inline(parts)).where("part <> ''")
    found = texts.withColumn("digest", F.sha2(one_spelling(F.col("part")), 256)).join(F.broadcast(known), "digest")
    return found.dropDuplicates(["row", "line", "license"]).select("doc_id", "line", "license")
