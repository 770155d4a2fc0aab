"""Building blocks for the DuckDB reference SQL kept beside each job.

The reference SQL states what a job returns in plain window-function SQL
(one partition per server, no chunking) so tests can compare the Spark
plan with an independent engine.  Exact rounding uses integer arithmetic:
``round(n / d, k)`` half away from zero is
``sign(n)·sign(d)·((2·10^k·|n| + |d|) div (2·|d|)) / 10^k``.
"""

from __future__ import annotations

from collections.abc import Sequence


def rnd(n: str, d: str, places: int, scale: int = 1) -> str:
    """SQL for round(scale * n / d, places) as DOUBLE; NULL on a NULL input or zero divisor."""
    f = 10**places
    N = f"(CAST(({n}) AS HUGEINT) * {scale})"
    D = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {D} = 0 THEN NULL ELSE "
        f"CAST(sign({N}) * sign({D}) * ((2 * {f} * abs({N}) + abs({D})) // (2 * abs({D}))) AS DOUBLE) / {f} END)"
    )


def inv(a: str, b: str, places: int = 1) -> str:
    """SQL for round(100 - 100 * a / b, places)."""
    return rnd(f"CAST(({b}) AS HUGEINT) - CAST(({a}) AS HUGEINT)", b, places, 100)


def utc(ts: str) -> str:
    return f"({ts} AT TIME ZONE 'UTC')"


def bucket(ts: str, grain: str) -> str:
    """UTC bucket start of a TIMESTAMPTZ, returned as TIMESTAMPTZ."""
    return f"(date_trunc('{grain}', {utc(ts)}) AT TIME ZONE 'UTC')"


def samples_cte(extra_cols: Sequence[str] = ()) -> str:
    """CTE ``s``: snapshots without repeated (source_id, ts), least id kept."""
    return (
        "s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, ts ORDER BY id) AS rn_ "
        "FROM snapshots) WHERE rn_ = 1)"
    )


def paired_cte(metrics: Sequence[str]) -> str:
    """CTEs ``s`` and ``p``: deduplicated samples with their predecessor's values."""
    lags = ", ".join(f"lag({m}) OVER w AS prev_{m}" for m in metrics)
    lags = (", " + lags) if lags else ""
    return (
        samples_cte()
        + ", p0 AS (SELECT *, lag(ts) OVER w AS prev_ts"
        + lags
        + " FROM s WINDOW w AS (PARTITION BY source_id ORDER BY ts)), "
        "p AS (SELECT *, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS ts_diff_seconds FROM p0 WHERE prev_ts IS NOT NULL)"
    )


def counter(m: str) -> str:
    return f"(CASE WHEN {m} < prev_{m} THEN {m} ELSE {m} - prev_{m} END)"


def signed(m: str) -> str:
    return f"({m} - prev_{m})"


def rnd_int(n: str, d: str, places: int, scale: int = 1) -> str:
    """SQL for round(scale * n / d, places) * 10^places as HUGEINT (exact scaled integer)."""
    f = 10**places
    N = f"(CAST(({n}) AS HUGEINT) * {scale})"
    D = f"CAST(({d}) AS HUGEINT)"
    return f"(CASE WHEN {D} = 0 THEN NULL ELSE sign({N}) * sign({D}) * ((2 * {f} * abs({N}) + abs({D})) // (2 * abs({D}))) END)"


def delta(m: str, signed_names: Sequence[str] = ()) -> str:
    return signed(m) if m in signed_names else counter(m)
