"""Ordered-neighbour operators over per-source time series, safe under skew.

A plain ``Window.partitionBy("source_id").orderBy("ts")`` sends every row
of a source to one task.  One busy source can hold a large share of all
rows, so these operators never partition a window by the source alone.
Rows are hash-partitioned by ``(source_id, chunk)`` where the chunk is the
UTC day (configurable) of the row's time.  Inside a chunk the neighbour
comes from an ordinary window; the first row of a chunk takes its
predecessor from a one-row-per-chunk summary (the last row of the previous
non-empty chunk), which is tiny: one row per source and day.

All windows, the chunk summary and the final join share the single
``(source_id, chunk)`` shuffle of the input; only the small summary is
shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_UNIT = "day"
_CHUNK = "_chunk"


def chunk_of(ts: Column | str, unit: str = CHUNK_UNIT) -> Column:
    return F.date_trunc(unit, F.col(ts) if isinstance(ts, str) else ts)


def _prepare(df: DataFrame, key: str, order: str, unit: str) -> DataFrame:
    """Rows with a key and an order value, hash-partitioned by ``(key, chunk)``.

    The explicit not-NULL filter keeps every branch built on this frame
    identical, so they share one shuffle (a row without a key or time is
    not part of any series).
    """
    df = df.filter(F.col(key).isNotNull() & F.col(order).isNotNull())
    if _CHUNK in df.columns:
        # Already chunked (e.g. the output of an earlier pass with keep_chunk):
        # the windows below reuse that partitioning instead of shuffling again.
        return df
    return df.withColumn(_CHUNK, chunk_of(order, unit)).repartition(key, _CHUNK)


def dedupe_in_chunks(d: DataFrame, key: str, order: str, tiebreak: str) -> DataFrame:
    """Keep the row with the least ``tiebreak`` per ``(key, order)``.

    Expects ``d`` prepared by ``_prepare``; rows with the same order value
    share a chunk, so this needs no further shuffle.
    """
    w = Window.partitionBy(key, _CHUNK).orderBy(order, tiebreak)
    prev = F.lag(order).over(w)
    return d.withColumn("_dup", F.coalesce(prev == F.col(order), F.lit(False))).filter(~F.col("_dup")).drop("_dup")


def _chunk_carry(rows: DataFrame, key: str, flag: str, value: str, direction: str) -> DataFrame:
    """Per (key, chunk): the boundary row value of the previous (or next) non-empty chunk.

    ``rows`` holds one boundary row per chunk (marked by ``flag``); the
    window over chunks is partitioned by the key alone but holds one row
    per chunk, so even a very busy key is a small partition.
    """
    b = rows.filter(F.col(flag)).select(key, _CHUNK, F.col(value).alias("_b"))
    wc = Window.partitionBy(key).orderBy(_CHUNK)
    shifted = F.lag("_b").over(wc) if direction == "prev" else F.lead("_b").over(wc)
    return b.select(key, _CHUNK, shifted.alias("_carry"))


def with_previous(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "source_id",
    order: str = "ts",
    tiebreak: Sequence[str] = (),
    dedupe_by: str | None = None,
    unit: str = CHUNK_UNIT,
    prefix: str = "prev_",
    keep_chunk: bool = False,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>`` from the previous row of the same key.

    Rows are ordered by ``order`` then ``tiebreak``.  With ``dedupe_by``
    set, rows repeating ``(key, order)`` are dropped first, keeping the least
    ``dedupe_by`` value.  The first row of a key gets NULLs.
    """
    cols = [c for c in cols if c != order]
    d = _prepare(df, key, order, unit)
    if dedupe_by is not None:
        d = dedupe_in_chunks(d, key, order, dedupe_by)
    w = Window.partitionBy(key, _CHUNK).orderBy(order, *tiebreak)
    carried = [order, *cols]
    lagged = d.select(
        "*",
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carried],
        F.lead(order).over(w).isNull().alias("_is_last"),
        F.struct(*carried).alias("_row"),
    )
    carry = _chunk_carry(lagged, key, "_is_last", "_row", "prev")
    joined = lagged.join(carry, [key, _CHUNK], "left")
    first = F.col(f"_lag_{order}").isNull()
    return joined.select(
        *[F.col(c) for c in d.columns if c != _CHUNK],
        *([F.col(_CHUNK)] if keep_chunk else []),
        *[
            F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for c in carried
        ],
    )


def with_next(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "source_id",
    order: str = "ts",
    unit: str = CHUNK_UNIT,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``next_<order>`` and ``next_<c>`` from the following row of the same key."""
    cols = [c for c in cols if c != order]
    d = _prepare(df, key, order, unit)
    w = Window.partitionBy(key, _CHUNK).orderBy(order)
    carried = [order, *cols]
    led = d.select(
        "*",
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in carried],
        F.lag(order).over(w).isNull().alias("_is_first"),
        F.struct(*carried).alias("_row"),
    )
    carry = _chunk_carry(led, key, "_is_first", "_row", "next")
    joined = led.join(carry, [key, _CHUNK], "left")
    last = F.col(f"_lead_{order}").isNull()
    return joined.select(
        *[F.col(c) for c in d.columns if c != _CHUNK],
        *[
            F.when(last, F.col(f"_carry.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"{prefix}{c}")
            for c in carried
        ],
    )


def running_last(
    df: DataFrame,
    cols: Sequence[str],
    key: str = "source_id",
    order: str = "ts",
    unit: str = CHUNK_UNIT,
    prefix: str = "last_",
    with_next_row: bool = False,
    next_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``last_<c>``: the latest non-NULL value of ``c`` at or before each row.

    With ``with_next_row``, the same pass also adds ``next_<order>`` and
    ``next_<c>`` for ``next_cols`` from the following row of the key, as
    ``with_next`` would, without a second shuffle.
    """
    nxt = [order, *[c for c in next_cols if c != order]]
    d = _prepare(df, key, order, unit)
    w = Window.partitionBy(key, _CHUNK).orderBy(order)
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    within = d.select(
        "*",
        *[F.last(c, ignorenulls=True).over(wr).alias(f"_in_{c}") for c in cols],
        *([F.lead(c).over(w).alias(f"_lead_{c}") for c in nxt] if with_next_row else []),
        F.lead(order).over(w).isNull().alias("_is_last"),
        F.lag(order).over(w).isNull().alias("_is_first"),
    )
    # The running value at a chunk's last row summarises the chunk; carry
    # the latest non-NULL summary of all earlier chunks.
    b = within.filter(F.col("_is_last")).select(key, _CHUNK, *[F.col(f"_in_{c}").alias(f"_cl_{c}") for c in cols])
    wc = Window.partitionBy(key).orderBy(_CHUNK)
    carry = b.select(
        key, _CHUNK,
        *[F.last(f"_cl_{c}", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_carry_{c}")
          for c in cols],
    )
    joined = within.join(carry, [key, _CHUNK], "left")
    if with_next_row:
        firsts = within.withColumn("_row", F.struct(*nxt))
        ncarry = _chunk_carry(firsts, key, "_is_first", "_row", "next").withColumnRenamed("_carry", "_ncarry")
        joined = joined.join(ncarry, [key, _CHUNK], "left")
    is_last = F.col(f"_lead_{order}").isNull() if with_next_row else None
    return joined.select(
        *[F.col(c) for c in d.columns if c != _CHUNK],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).alias(f"{prefix}{c}") for c in cols],
        *([F.when(is_last, F.col(f"_ncarry.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}") for c in nxt]
          if with_next_row else []),
    )
