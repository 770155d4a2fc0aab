"""Chart encodings as Column expressions.

Compact: one character per point, the index ``round(61·(v − lo)/(hi − lo))``
into ``A–Z a–z 0–9``; ``_`` marks a missing point or a flat/unknown scale.
Text: each point truncated toward zero to a number of decimals and
written in plain fixed-point (sign kept); ``_`` marks a missing point.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 62 compact symbols, index 0 to 61.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits
MISSING = "_"


def compact_char(v: Column, lo: Column, hi: Column) -> Column:
    idx = F.round(F.lit(61.0) * (v - lo) / (hi - lo)).cast("int")
    ok = v.isNotNull() & lo.isNotNull() & hi.isNotNull() & (hi != lo)
    return F.when(ok, F.substring(F.lit(ALPHABET), idx + 1, 1)).otherwise(F.lit(MISSING))


def compact_value(ch: Column, lo: Column, hi: Column) -> Column:
    """Decode one compact character back to a value (NULL for ``_``)."""
    i = F.instr(F.lit(ALPHABET), ch) - 1
    return F.when((ch != MISSING) & (i >= 0), lo + i.cast("double") / 61.0 * (hi - lo))


def truncated_text(v: Column, digits: Column) -> Column:
    """``v`` truncated toward zero to ``digits`` decimals, 12 at most, in fixed point; ``_`` when NULL."""
    digits = F.least(digits, F.lit(12))
    power = F.pow(F.lit(10), digits)
    coarse = v.cast("decimal(30,12)") * power.try_cast("decimal(7,0)")  # the products keep all 12 decimals
    fine = v.try_cast("decimal(24,12)") * power.try_cast("decimal(13,0)")  # only values of a narrow range have so many digits
    scaled = F.when(digits <= 6, coarse).otherwise(fine)
    t = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled))
    raw = F.abs(t).cast("string")
    mag = F.lpad(raw, F.greatest(F.length(raw), digits + 1), "0")
    n = F.length(mag)
    whole = F.substring(mag, F.lit(1), n - digits)
    frac = F.substring(mag, n - digits + 1, digits)
    body = F.when(digits > 0, F.concat(whole, F.lit("."), frac)).otherwise(whole)
    signed = F.concat(F.when(t < 0, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(v.isNull(), F.lit(MISSING)).otherwise(signed)
