"""Exact ratio and rounding helpers as Column expressions.

Rates and percentages are computed in decimal arithmetic and rounded half
away from zero, then cast to double at the output, so results do not
depend on binary floating point.  Every helper is NULL-safe: a NULL input
or a zero divisor gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(20,0)"      # holds any unsigned 64-bit counter exactly
WIDE = "decimal(22,0)"       # room for a counter scaled by 100


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c) -> Column:
    """An integer-valued column as an exact decimal."""
    return col(c).try_cast(EXACT)


def ratio(num, den, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places) as decimal; NULL when den is 0 or NULL."""
    n = exact(num)
    if scale != 1:
        n = (n * F.lit(scale)).try_cast(WIDE)
    return F.round(F.try_divide(n, exact(den)), places)


def pct(num, den, places: int = 1) -> Column:
    """round(100 * num / den, places) as double."""
    return ratio(num, den, places, 100).cast("double")


def inv_pct(num, den, places: int = 1) -> Column:
    """round(100 - 100 * num / den, places) as double."""
    q = F.try_divide(((exact(num) * F.lit(100)).try_cast(WIDE)), exact(den))
    return F.round(F.lit(100) - q, places).cast("double")


def rate(delta, seconds, places: int = 2) -> Column:
    """Per-second rate of a delta, rounded half away from zero, as double."""
    return ratio(delta, seconds, places).cast("double")


def mib(c) -> Column:
    """Bytes to MiB, unrounded."""
    return col(c).cast("double") / F.lit(1048576.0)


def round_double(c, places: int) -> Column:
    """Round a decimal-exact value half away from zero and return a double."""
    return F.round(col(c).cast("decimal(38,10)"), places).cast("double")


def null_if_any_null(value: Column, *inputs) -> Column:
    cond = None
    for i in inputs:
        c = col(i).isNull()
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit(None)).otherwise(value) if cond is not None else value
