"""Secret scan: patterns propose credentials, a random forest removes the false ones.

Candidates are strings of twelve characters or more that hold a digit, strings
in the form of a well-known key, and values assigned to names such as
``password``.  The forest judges a candidate
by its length, by how its characters follow each other compared with the
corpus's own prose, by how much of it consists of common words, by the path of
its text and by the words next to it.

It learns from labelled findings.  Where a caller has none, the candidates of
all texts whose nature their form gives away are labelled, and a bounded sample
of each label is learned from, so that rare secrets count in a table of any size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches
from fleetgauge.llm.forest import Forest
from fleetgauge.session import cut_lineage

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}={0,2}")
ASSIGNED = re.compile(r"(?i:passw(?:or)?d|secret|token|api[_-]?key)[\"']?\s*[:=]\s*[\"']?([^\s\"',;]{6,})")
SECRET_NAMES = re.compile(r"(?i)passw|secret|token|credential|api[_-]?key|private")
HARMLESS_NAMES = re.compile(r"(?i)sha\d*\b|md5|checksum|digest|commit|uuid|example|phone|card|isbn|order")
SECRET_FORMS = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[A-Za-z0-9-]{10,}")
HARMLESS_FORMS = re.compile(r"[0-9-]+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[A-Za-z]+[0-9]{1,4}")
TEST_PATHS = re.compile(r"(?i)test|example|sample|fixture|doc")
CONTEXT_CHARS = 24
WORD = re.compile(r"[a-z]{3,}")
LONGEST_WORD = 16
COMMON_WORDS = 50_000
ROWS_PER_LABEL = 10_000
MARK = "[secret]"


def spans(text: str) -> list[tuple[int, int]]:
    """Candidates as code-point spans in order; where two overlap, the earlier and then longer one counts."""
    found = {m.span() for p in (CANDIDATE, SECRET_FORMS) for m in p.finditer(text)}
    found |= {m.span(1) for m in ASSIGNED.finditer(text)}
    out: list[tuple[int, int]] = []
    for start, end in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end))
    return out


class Prose:
    """What ordinary text of the corpus looks like: how often letters follow each other, and its most common words."""

    def __init__(self, pairs: dict[str, int], common: set[str]):
        self.common = common
        follows = np.ones((128, 128))
        for pair, n in pairs.items():
            follows[ord(pair[0]), ord(pair[1])] += n
        self.likely = np.log(follows / follows.sum(axis=1, keepdims=True))

    def transition(self, value: str) -> float:
        codes = np.frombuffer(value.lower().encode("ascii", "replace"), np.uint8)
        return float(self.likely[codes[:-1], codes[1:]].mean())

    def coverage(self, value: str) -> float:
        """The share of characters in common words, longest first from the left."""
        value, at, covered = value.lower(), 0, 0
        while at < len(value):
            size = next((n for n in range(min(LONGEST_WORD, len(value) - at), 2, -1) if value[at : at + n] in self.common), 0)
            covered, at = covered + size, at + max(1, size)
        return covered / len(value)

    def features(self, text: str, start: int, end: int, path: str) -> list[float]:
        value, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
        beside = before + " " + text[end : end + CONTEXT_CHARS]
        return [
            len(value),
            self.transition(value),
            self.coverage(value),
            sum(c.isdigit() for c in value) / len(value),
            sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:])) / len(value),
            bool(SECRET_NAMES.search(before)),
            bool(HARMLESS_NAMES.search(beside)),
            before.rstrip(" \"'")[-1:] in ("=", ":") and before != "",
            bool(TEST_PATHS.search(path)),
        ]


def read_prose(docs: DataFrame, common_words: int = COMMON_WORDS) -> Prose:
    """Count words and letter pairs over all whole texts.

    The driver gets the letter pairs, 676 at most, and the words that occur five
    times or more and make up at least one in ``common_words`` of all words, so
    there are no more than that.
    """
    schema = pa.schema([("part", pa.string()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(w for text in batch.column(0) for w in WORD.findall((text.as_py() or "").lower()))
            pairs: Counter = Counter()
            for word, n in words.items():
                for pair in map("".join, zip(word, word[1:])):
                    pairs[pair] += n
            parts = pairs | Counter({w: n for w, n in words.items() if len(w) <= LONGEST_WORD})
            yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.string()), pa.array(parts.values(), pa.int64())], schema=schema)

    counts = cut_lineage(in_small_batches(docs).select("text").mapInArrow(counted, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")))
    pairs = {r.part: r.n for r in counts.where("length(part) = 2").collect()}
    words = counts.where("length(part) > 2")
    total = words.agg(F.sum("n")).first()[0] or 0
    common = words.where((F.col("n") >= 5) & (F.col("n") * common_words >= total))
    return Prose(pairs, {r.part for r in common.collect()})


def form_label(text: str, start: int, end: int) -> int | None:
    """1 or 0 where the form of a candidate and its name tell what it is, else None."""
    value, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
    if SECRET_FORMS.fullmatch(value):
        return 1
    if HARMLESS_FORMS.fullmatch(value) or HARMLESS_NAMES.search(before):
        return 0
    return 1 if SECRET_NAMES.search(before) and before.rstrip(" \"'")[-1:] in ("=", ":") else None


def labelled_rows(docs: DataFrame, prose: Prose, per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """``features`` and ``label`` of at most ``per_label`` candidates of each label, out of all texts.

    The features' hash deals the candidates to ``per_label`` slots, and each slot
    keeps the least hash: the choice depends neither on the order of the rows nor
    on how often a text is copied.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prose)
    schema = pa.schema([("features", pa.list_(pa.float64())), ("label", pa.int32())])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"features": [*map(float, shared.value.features(text, start, end, path))], "label": label}
                for text, path in zip(*(c.to_pylist() for c in batch.columns)) if text
                for start, end in spans(text) if (label := form_label(text, start, end)) is not None
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = in_small_batches(docs).select("text", F.coalesce(path_of(docs), F.lit("")).alias("path"))
    rows = texts.mapInArrow(labelled, "features array<double>, label int").withColumn("hash", F.xxhash64("features"))
    return rows.groupBy("label", F.pmod("hash", F.lit(per_label))).agg(F.min_by("features", "hash").alias("features"))


class Detector:
    """A trained forest with the prose it compares candidates with.

    Strings in the form of a well-known key are secrets whatever the forest
    says.  Where all training rows have the same label, the forest has nothing
    to tell apart, and the form and name of a candidate decide.
    """

    def __init__(self, prose: Prose, rows: list[list[float]], labels: list[int]):
        self.prose = prose
        self.forest = Forest(np.array(rows, float), np.array(labels)) if len({*labels}) > 1 else None

    def score(self, text: str, start: int, end: int, path: str) -> float:
        if SECRET_FORMS.fullmatch(text, start, end):
            return 1.0
        if self.forest is None:
            return float(form_label(text, start, end) == 1)
        return self.forest.score(self.prose.features(text, start, end, path))

    def secrets(self, text: str | None, path: str | None) -> list[dict]:
        scored = [{"start": s, "end": e, "score": self.score(text, s, e, path or "")} for s, e in spans(text or "")]
        return [s for s in scored if s["score"] >= 0.5]


def train_detector(docs: DataFrame, findings=None) -> Detector:
    """A detector trained on the candidates of all texts, or on labelled ``findings`` (text, start, end, path, label)."""
    prose = read_prose(docs)
    if findings is None:
        known = sorted((r.features, r.label) for r in labelled_rows(docs, prose).collect())
    else:
        known = [(prose.features(text, start, end, path), label) for text, start, end, path, label in findings]
    return Detector(prose, [features for features, _ in known], [label for _, label in known])


def path_of(docs: DataFrame) -> Column:
    """The path of each text: column ``path``, else ``source``, else empty."""
    name = next((c for c in ("path", "source") if c in docs.columns), None)
    return (F.col(name).cast("string") if name else F.lit("")).alias("path")


def find_secrets(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """``docs`` with ``secrets``: spans in code points, end exclusive, with the forest's score; it replaces such a column.

    Null and empty texts have none.  The detector is a few hundred kB and sent
    to the executors once.
    """
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(detector or train_detector(docs))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("array<struct<start:bigint,end:bigint,score:double>>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, paths in batches:
            yield pa.array([shared.value.secrets(t.as_py(), p.as_py()) for t, p in zip(texts, paths)], pa.list_(span))

    return docs.withColumn("secrets", found(F.col("text"), path_of(docs)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` from ``find_secrets`` with ``MARK`` in place of each secret, and without the column ``secrets``."""
    clean = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("past")),
        lambda a, s: F.struct(
            F.concat(a["text"], F.substring(F.col("text"), a["past"] + 1, s["start"] - a["past"]), F.lit(MARK)).alias("text"),
            s["end"].alias("past"),
        ),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), a["past"] + 1, F.length("text"))),
    )
    return docs.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")
