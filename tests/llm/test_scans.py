"""Scans and models over texts: brute-force versions, edited texts counted anew, held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import textwrap

from fleetgauge.llm import bpe, license_scan, personal_data, quality_classifier, token_counts
from pyspark.sql import functions as F
from test_pipeline_parts import ODD, PROSE, table, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(plain_digits(m)) <= 19 and luhn(plain_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(plain_digits(m)) <= 15),
}


def test_personal_data_equals_plain_patterns(spark):
    # Made-up fragments that join to addresses, numbers and near misses.
    bits = ["a", "Z9", "@", ".", "..", "_", "-", "+", "1", "255", "256", "00", "4111111111111111", "4111 1111-1111 1111",
            "+49 (170) 12345678", " ", "\n", "é", "😀", "x@y.zz", "1.2.3.4", "%"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 14))) for _ in range(4000)] + ODD + ["9" * 30_000, "1 " * 20_000, "a" * 50_000 + "@"]
    for row, text in zip(personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect(), texts, strict=True):
        found = [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in PLAIN]
        assert found == [(k, *m.span()) for k, (p, right) in PLAIN.items() for m in re.finditer(p, text or "") if right(m[0])]


def test_checksums_and_context(spark):
    texts = ["bank DE89 3704 0044 0532 0130 00 here", "bank DE88 3704 0044 0532 0130 00 here", "call 0170 1234567 now", "part 0170 1234567 now"]
    rows = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.personal_data] for r in rows] == [["iban"], [], ["national_phone"], []]


def test_licenses_in_other_spellings(spark):
    mit = (license_scan.TEXTS / "MIT.txt").read_text()
    texts = [
        "MIT Licence\n".replace("MIT Licence\n", "Copyright (c) 2020 A. Person\n\n") + mit.upper().replace(" ", "\n"),
        "prose\n * Licensed under the Apache Licence, version 2.0\nprose", mit + " More.", words(40), "released under the MIT license", *ODD,
    ]
    rows = license_scan.find_licenses(table(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.license) for r in rows} == {(0, 0, "MIT"), (1, 2, "Apache-2.0"), (4, 0, "MIT")}


def test_full_licenses_and_wrapped_headers(spark):
    full = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "BSD-3-Clause", "CC0-1.0"]
    texts = [(license_scan.TEXTS / f"{name}.txt").read_text() for name in full]
    texts[0] = texts[0].replace("[yyyy] [name of copyright owner]", "2021 A. Person")
    texts[6] = "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n\n" + texts[6]
    apache = (license_scan.TEXTS / "Apache-2.0 header.txt").read_text()
    gpl = (license_scan.TEXTS / "GPL-3.0-or-later header.txt").read_text()
    comment = lambda text, width: "".join(f" * {line}\n" for p in text.split("\n\n") for line in [*textwrap.wrap(p, width), ""])
    texts += [f"/*\n * Copyright 2021 A. Person\n *\n{comment(t, w)} */\nint x;\n\ncode" for t in (apache, gpl) for w in (50, 72, 110)]
    rows = license_scan.find_licenses(table(spark, texts)).collect()
    headers = [(8 + i, 4, "Apache-2.0" if i < 3 else "GPL-3.0-or-later") for i in range(6)]
    whole = [(i, 0, name) for i, name in enumerate(full)]
    assert sorted((r.doc_id, r.line, r.license) for r in rows if r.line == 0 or r.doc_id >= len(full)) == whole + headers


def test_counts_after_edits_equal_a_new_count(spark):
    draw = random.Random(8)
    bits = [*"ab \n\t's漢7!"] + [" river", "  ", "<|endoftext|>", " " + words(30, 5)]
    texts, edits = [], []
    for _ in range(300):
        texts.append("".join(draw.choices(bits, k=draw.randint(0, 90))))
        edits.append([(s := draw.randrange(400), s + draw.choice([0, 1, 40]), draw.choice([None, *bits])) for _ in range(5)])
    texts, edits = texts + ODD, edits + [[(3, 9, "new"), (None, 1, "x"), (0, 10**9, None), (0, 0, "end")]] * len(ODD)
    rows = [(i, t, e) for i, (t, e) in enumerate(zip(texts, edits))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,end:long,text:string>>")
    tokenizer = bpe.Tokenizer(spark, VOCABULARY)
    count = lambda t: len(tokenizer.automaton.value.encode(t)) // 4
    for row, text, own in zip(token_counts.count_edited(docs, tokenizer).orderBy("doc_id").collect(), texts, edits, strict=True):
        text = text or ""
        assert row.n_tokens_before == count(text)
        for start, end, new in own:
            text = text if start is None else text[:start] + (new or "") + text[max(start, end):]
        assert row.n_tokens == count(text)


def test_an_edit_encodes_its_surroundings_only():
    with open(VOCABULARY, encoding="utf-8") as f:
        counted = token_counts.CountedText(words(20_000), bpe.Automaton(f.read()))
    before = counted.encoded
    counted.edit(50_000, 50_010, "harbour")
    assert counted.encoded - before < 5 * token_counts.SEGMENT_CHARS


def test_quality_scores_on_held_out_texts(spark):
    texts = [words(60, i) if i % 3 else (words(60, i).upper().replace(" ", "!! ") if i % 2 else (PROSE[i % 11] + " ") * (20 + i % 30)) for i in range(400)]
    docs = table(spark, texts + ODD)
    labels = spark.createDataFrame([(i, min(1, i % 3)) for i in range(300)] + [(5, None), (None, 1), (9999, 0)], "doc_id long, label int")
    rows = quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels)).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in rows[300:400]) >= 97
    unlearned = quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels.where("false")))
    assert {r.score for r in unlearned.collect()} == {0.5}


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("doc_id < 0")
    assert personal_data.find_personal_data(docs).count() == 0
    assert license_scan.find_licenses(docs).count() == 0
    edited = docs.withColumn("edits", F.expr("array(named_struct('start', 0L, 'end', 0L, 'text', ''))"))
    assert token_counts.count_edited(edited, bpe.Tokenizer(spark, VOCABULARY)).count() == 0
