"""Corpus operators against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as LibraryTokenizer
from xxhash import xxh64_intdigest

from fleetgauge.llm import bpe, decontamination, near_duplicates, quality_rules, secret_scan

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, n_words string, kept string, items int, `_verdict` int"
# Made up for the tests: prose, odd rows and texts that repeat.
PROSE = ["tide", "amber", "stone", "river", "lantern", "of", "the", "quiet", "harbour", "Élan", "morning", "glass"]


def words(n: int, seed: int = 0) -> str:
    return " ".join(random.Random(seed).choices(PROSE, k=n))


ODD = [None, "", " \n\t", "one", "x" * 50_000, words(9000, 3), words(60, 4), words(60, 4), "a b\x1cc  d"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "own", None, None, 1) for i, t in enumerate(texts)], SCHEMA)


def test_encoding_equals_the_library_and_decodes(spark):
    draw = random.Random(5)
    bits = [*"ab \n\t'sé漢Ⅷ7!-\x1c\x85　😀"] + ["the", "  ", "<|endoftext|>", "'re"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(3000)] + ODD
    tokenizer = bpe.Tokenizer(spark, VOCABULARY)
    encoded = bpe.encode_documents(table(spark, texts), tokenizer)
    rows = bpe.decode_documents(encoded.withColumn("was", F.col("text")), tokenizer).orderBy("doc_id").collect()
    library = LibraryTokenizer.from_file(VOCABULARY)
    for row, text in zip(rows, texts, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.text == (text or "")


def repeated_words(text: str, size: int = 8) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + size]) for i in range(len(w) - size + 1)]
    return len({j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(i, i + size)})


def test_rule_measures_and_verdicts(spark):
    texts = [*ODD[:5], *ODD[6:], words(40) + "\n" + words(40) + "\nend", words(30, 1) + "\n\n" + words(30, 2), "BUY NOW!! " * 3 + words(30).upper()]
    found = quality_rules.apply_rules(table(spark, texts), measures=quality_rules.MEASURES).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated_words(text))
        assert tuple(row[m] for m in quality_rules.MEASURES) == expected
        assert not (row.kept and (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words))
    assert [r.kept for r in found][-3:] == [False, True, False]


def test_rule_order_changes_no_verdict(spark):
    docs = table(spark, [words(n, n) for n in range(10, 60)])
    expected = [not any(r.rejects(quality_rules.TextFacts(t.text)) for r in quality_rules.RULES) for t in docs.orderBy("doc_id").collect()]
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        assert [r.kept for r in quality_rules.apply_rules(docs, rules).orderBy("doc_id").collect()] == expected


def brute_fingerprint(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tree_size", [1000, 1], ids=["trees", "large shards"])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, tree_size):
    monkeypatch.setattr(near_duplicates, "TREE_SIZE", tree_size)
    draw, texts = random.Random(2), [*ODD]
    for seed in range(12):
        base = words(300, seed).split()
        for _ in range(8):
            base[draw.randrange(300)] = draw.choice(PROSE)
            texts.append(" ".join(base))
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.print % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == group
    kept = near_duplicates.drop_near_duplicates(table(spark, texts)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_one_id_on_two_texts_loses_neither(spark):
    first, second = words(80, 21), words(80, 22)
    rows = [(3, first), (5, first), (5, second), (5, second), (None, first), (None, words(80, 23)), (9, None), (8, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in spark.createDataFrame(
        [(3, first), (5, second), (None, words(80, 23)), (8, "")], "doc_id long, text string").collect())


@pytest.mark.parametrize("block_bytes", [8_000_000, 50], ids=["one block", "many blocks"])
def test_benchmark_hits_equal_a_scan_of_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [words(40, 71), words(13, 72), "Quiet; glass lantern", "zebra", None, "...", words(13, 72)]
    texts = [*ODD, words(50, 9) + " " + items[0].upper(), items[1] + "!" + words(600, 8), "the quiet glass lantern", "Zebra"]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontamination.find_benchmark(table(spark, texts), benchmark).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        w, hit, found = split(text), set(), set()
        for i, item in enumerate(map(split, items)):
            size = min(13, len(item))
            windows = {tuple(item[j : j + size]) for j in range(len(item) - size + 1)} if size else set()
            for j in range(len(w) - size + 1):
                if tuple(w[j : j + size]) in windows:
                    found.add(str(i))
                    hit.update(range(j, j + size))
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def credential(draw: random.Random, kind: int) -> tuple[str, bool]:
    """A made-up string beside the words that usually stand there, and whether it is a secret."""
    text = lambda chars, n: "".join(draw.choices(chars, k=n))
    capital, hexadecimal = "ABCDEFGHJKLMNPQRSTUVWXYZ234567", "0123456789abcdef"
    return [
        ("AKIA" + text(capital, 16), True),
        ("password=" + text(hexadecimal, 18), True),
        ('api_key: "' + text(hexadecimal, 40) + '"', True),
        ("sha256 checksum " + text(hexadecimal, 40), False),
        ("card " + text("0123456789", 16), False),
        ("chapter" + text("0123456789", 2) + " lanternstone" + text("0123456789", 3), False),
    ][kind]


def test_secrets_held_out_accuracy_and_redaction(spark):
    draw = random.Random(11)
    cases = [credential(draw, i % 6) for i in range(600)]
    texts = [f"{words(30, i)} {value} {words(20, i + 1)}" for i, (value, _) in enumerate(cases)]
    detector = secret_scan.train_detector(table(spark, texts[:300]))
    found = secret_scan.find_secrets(table(spark, texts[300:] + ODD), detector)
    rows = found.orderBy("doc_id").collect()
    right = sum(bool(r.secrets) == secret for r, (_, secret) in zip(rows, cases[300:]))
    assert right >= 0.97 * 300
    assert not any(r.secrets for r in rows[300:304])
    for row, clean in zip(rows, secret_scan.redact(found).orderBy("doc_id").collect(), strict=True):
        expected = row.text
        for s in reversed(row.secrets):
            expected = expected[: s.start] + secret_scan.MARK + expected[s.end :]
        assert clean.text == expected


def test_rare_secrets_in_a_large_table(spark):
    # Made-up credentials: one key and one password among 60,000 texts with harmless numbers.
    rare = {31_007: "AKIA" + "Q7RZ2MXK" * 2, 47_011: "password=9f3b7c21e8d04a65b1"}
    text = F.concat(F.lit("river card 4000"), F.lpad(F.col("id").cast("string"), 12, "0"), F.lit(" "))
    for doc, value in rare.items():
        text = F.when(F.col("id") == doc, F.lit(f"quiet harbour {value} morning")).otherwise(text)
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert {r.doc_id for r in secret_scan.find_secrets(docs).where("size(secrets) > 0").collect()} == {*rare}


def test_candidates_without_any_known_form(spark):
    # Made-up strings of which neither form nor name tells what they are.
    texts = [f"see x{i}b7-{i}kq9-lantern{i}w for more" for i in range(10, 40)]
    found = secret_scan.find_secrets(table(spark, texts))
    assert found.where("size(secrets) > 0").count() == 0
    assert found.count() == len(texts)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("doc_id < 0")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.apply_rules(docs).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert decontamination.find_benchmark(docs, benchmark).count() == 0
    assert decontamination.find_benchmark(table(spark, ["a b"]), benchmark).first().n_hit == 0
    assert secret_scan.redact(secret_scan.find_secrets(docs)).count() == 0
    assert bpe.encode_documents(docs, bpe.Tokenizer(spark, VOCABULARY)).count() == 0
