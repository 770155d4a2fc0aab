"""User SQL predicates (alert rules) as Column expressions.

Rules are stored as Spark SQL text over report columns (and host
predicates over ``sources`` columns).  A rule is true when its text is
empty; otherwise its value is read as a truth: a boolean as is, a number
is true when it truncates toward zero to a non-zero integer (so 0.4 is
false), NULL is false.  Division by zero inside a rule gives NULL rather
than failing the job, as a database would.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDENT = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


@contextmanager
def lenient_arithmetic(spark: SparkSession):
    """Parse user expressions with NULL-on-error arithmetic (ANSI off while building them)."""
    prev = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", prev)


def truth(c: Column, dtype: T.DataType) -> Column:
    """A rule value read as a truth value; NULL is false."""
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dtype, (T.NumericType, T.StringType)):
        num = c.try_cast("double") if isinstance(dtype, T.StringType) else c
        return F.coalesce(F.abs(num) >= 1, F.lit(False))
    return F.lit(False)


def schema_probe(df: DataFrame) -> DataFrame:
    """An empty frame with ``df``'s schema: resolving expressions on it costs no plan analysis."""
    return df.sparkSession.createDataFrame([], df.schema)


def predicate(df: DataFrame, text: str | None, probe: DataFrame | None = None) -> Column | None:
    """The truth Column of ``text`` over ``df``; None when it does not resolve.

    The expression's type is resolved on ``probe`` (an empty frame with the
    same schema) rather than on ``df``, whose plan may be deep.
    """
    t = (text or "").strip()
    if not t:
        return F.lit(True)
    spark = df.sparkSession
    probe = probe if probe is not None else schema_probe(df)
    try:
        with lenient_arithmetic(spark):
            c = F.expr(t)
            dtype = probe.select(c.alias("_v")).schema["_v"].dataType
    except Exception:
        return None
    return truth(c, dtype)


def referenced_names(texts) -> set[str]:
    """Identifiers mentioned by rule texts (used to prune the report's columns)."""
    out: set[str] = set()
    for t in texts:
        out.update(IDENT.findall(t or ""))
    return {n.lower() for n in out}


def with_predicates(df: DataFrame, texts: dict[str, str | None], extra=()) -> tuple[DataFrame, dict[str, str]]:
    """``df`` plus one boolean column per ``{name: text}``, and ``{name: error}`` for texts that do not resolve.

    The projection is analysed with NULL-on-error arithmetic, which fixes
    the division semantics of the user expressions in the resulting plan.
    ``extra`` are further Columns (which may reference the new names' inputs)
    added in the same projection.
    """
    cols, errors = [], {}
    spark = df.sparkSession
    probe = schema_probe(df)
    for name, text in texts.items():
        c = predicate(df, text, probe)
        if c is None:
            errors[name] = "does not resolve"
            c = F.lit(False)
        cols.append(c.alias(name))
    with lenient_arithmetic(spark):
        out = df.select("*", *cols, *extra)
    return out, errors
