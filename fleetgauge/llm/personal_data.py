"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a SQL expression.  Spark returns the matches of a pattern but
not where they are, so the text is also split at the same pattern: the lengths
of the pieces and of the matches add up to the positions.

The patterns use possessive repetition, and look back so that a run of
characters that failed is not tried again from its middle; their matches are
those of the plain patterns, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 30
KEPT_SCORE = 0.5


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """Whether 13 to 19 digits have a valid Luhn checksum."""
    number = F.reverse(digits(match))

    def add(total: Column, i: Column) -> Column:
        value = F.substring(number, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(value > 9, value - 9).otherwise(value)

    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add)
    return F.when(F.length(number).between(13, 19), total % 10 == 0).otherwise(False)


def small_parts(match: Column) -> Column:
    """Whether all parts between dots are at most 255."""
    value = lambda part: F.concat(F.lit("0"), F.ltrim(part, F.lit("0"))).try_cast("int")
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(value(part) <= 255, F.lit(False)))


def mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    code = F.concat(F.substring(code, 5, 99), F.substring(code, 1, 4))

    def append(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(code, i, F.lit(1)))
        return F.when(c < 65, rest * 10 + c - 48).otherwise(rest * 100 + c - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), append) == 1


class Kind(NamedTuple):
    """One kind of personal data; ``score`` holds without context, and a word of ``context`` before the span adds 0.3."""

    name: str
    hint: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


LOCAL = r"[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", small_parts, 0.6, r"\bip\b|host|server|address"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", luhn, 0.7, "card|visa|payment"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.6, "phone|tel|call|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", mod_97, 0.7, "iban|account|bank"),
    Kind("national_phone", "", r"(?<![0-9+./-])0[1-9][0-9]{1,3}[\x20/-][0-9]{5,8}(?![0-9])", lambda m: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: an array of kind, start, end (code points, end exclusive) and score."""
    nowhere = F.array().cast("array<struct<start:int,end:int,match:string>>")
    pieces, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def place(done: Column, pair: Column) -> Column:
        start = done["past"] + F.length(pair["piece"])
        past = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), past.alias("end"), pair["match"].alias("match"))
        return F.struct(past.alias("past"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(pieces.alias("piece"), matches.alias("match")), lambda p: p["match"].isNotNull())
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("past"), nowhere.alias("spans")), place, lambda done: done["spans"])
    found = F.when(F.contains(text, F.lit(kind.hint)) & F.regexp_like(text, F.lit(kind.pattern)), placed).otherwise(nowhere)

    def scored(span: Column) -> Column:
        from_ = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, from_ + 1, span["start"] - from_))
        score = F.lit(kind.score) + F.when(F.regexp_like(before, F.lit(kind.context)), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    confirmed = F.transform(F.filter(found, lambda span: kind.confirmed(span["match"])), scored)
    return F.filter(confirmed, lambda span: span["score"] >= KEPT_SCORE)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with ``personal_data``: spans by kind as listed, then by start; it replaces a column of that name.

    Null and empty texts have none.  Spans of different kinds may overlap.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("personal_data", F.concat(*(spans(text, kind) for kind in kinds)))
