"""Report rows: paired samples or rollup buckets plus the derived indicators.

``report_rows`` is the per-sample report that rules, charts and profiles
read: every stored column of the sample, ``<m>_diff`` and ``<m>_psec`` of
every counter and signed metric, and every derived indicator.  When a
caller needs only some indicators, ``family_report`` restricts the scan
to the metrics those formulas read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetgauge.functions import metrics as M
from fleetgauge.functions.rules import referenced_names
from fleetgauge.operators import deltas
from fleetgauge.operators.rollups import rollup
from fleetgauge.schema import MetricSchema


def _available(schema: MetricSchema, names: Sequence[str]) -> list[str]:
    known = set(schema.metrics)
    return [n for n in names if n in known]


def report_rows(snapshots: DataFrame, schema: MetricSchema | None = None, keep_chunk: bool = False) -> DataFrame:
    """The full per-sample report: stored values, deltas, rates and derived indicators."""
    schema = schema or MetricSchema.from_frame(snapshots)
    r = deltas.sample_rates(snapshots, schema, schema.differenced, passthrough=schema.metrics, keep_chunk=keep_chunk)
    derived = M.derived_metrics()
    return r.select("*", *[c.alias(n) for n, c in derived.items()])


def family_inputs(families: Sequence[str]) -> tuple[list[str], list[str]]:
    diffed: list[str] = []
    values: list[str] = []
    for f in families:
        d, v = M.FAMILY_INPUTS[f]
        diffed += d
        values += v
    return list(dict.fromkeys(diffed)), list(dict.fromkeys(values))


def family_report(snapshots: DataFrame, families: Sequence[str], keep_chunk: bool = False) -> DataFrame:
    """Paired samples with only the indicators of ``families`` (and the metrics they read)."""
    schema = MetricSchema.from_frame(snapshots)
    diffed, values = family_inputs(families)
    r = deltas.sample_rates(snapshots, schema, _available(schema, diffed), passthrough=_available(schema, values),
                            keep_chunk=keep_chunk)
    cols = {}
    for f in families:
        cols.update(getattr(M, f)())
    return r.select("*", *[c.alias(n) for n, c in cols.items()])


def rollup_report(rates: DataFrame, grain: str, diffed: Sequence[str], values: Sequence[str], families: Sequence[str]) -> DataFrame:
    """Roll paired samples up to ``grain`` and derive indicators from the bucket values."""
    r = rollup(rates, grain, values, diffed)
    cols = {}
    for f in families:
        cols.update(getattr(M, f)())
    return r.select("*", *[c.alias(n) for n, c in cols.items()])


def inputs_for_names(schema: MetricSchema, names) -> tuple[list[str], list[str], list[str]]:
    """The differenced metrics, stored values and indicator families that ``names`` need.

    ``names`` are identifiers found in user predicates.  Unknown ones (SQL
    keywords, functions) are ignored.
    """
    known = set(schema.metrics)
    derived_family = {n: f for f in M.FAMILY_INPUTS for n in getattr(M, f)()}
    diffed: list[str] = []
    values: list[str] = []
    families: list[str] = []
    for n in sorted(set(names)):
        if n in derived_family:
            families.append(derived_family[n])
        elif n in known:
            values.append(n)
        elif n.endswith("_psec") or n.endswith("_diff"):
            base = n[:-5]
            if base in known and schema.kind(base) != "parameter":
                diffed.append(base)
    families = list(dict.fromkeys(families))
    fd, fv = family_inputs(families)
    diffed = _available(schema, list(dict.fromkeys(diffed + fd)))
    values = _available(schema, list(dict.fromkeys(values + fv)))
    return diffed, values, families


def indicators_for_names(schema: MetricSchema, names: set[str]) -> tuple[list[str], list[str], dict[str, Column]]:
    """The differenced metrics and stored values that ``names`` need, and the derived indicators among them.

    Where samples are carried along as text, unused inputs cost time: those of
    other indicators of a family are left out.
    """
    diffed, values, families = inputs_for_names(schema, names)
    indicators = {n: c for f in families for n, c in getattr(M, f)().items() if n in names}
    used = names | referenced_names(str(c) for c in indicators.values())
    return [m for m in diffed if used & {f"{m}_diff", f"{m}_psec"}], [m for m in values if m in used], indicators


def with_families(rates: DataFrame, families: Sequence[str]) -> DataFrame:
    """``rates`` plus the derived indicators of ``families`` that it lacks."""
    cols = {}
    for f in families:
        cols.update(getattr(M, f)())
    return rates.select("*", *[c.alias(n) for n, c in cols.items() if n not in rates.columns])


def report_for_names(snapshots: DataFrame, names, keep_chunk: bool = False, grain: str | None = None) -> DataFrame:
    """The per-sample report, or the rollup report of ``grain``, restricted to what ``names`` reference.

    Stored metrics, ``<m>_diff`` / ``<m>_psec`` columns and derived indicators
    pull in exactly the inputs they need, so the Parquet scan reads those
    columns only.
    """
    schema = MetricSchema.from_frame(snapshots)
    diffed, values, families = inputs_for_names(schema, names)
    r = deltas.sample_rates(snapshots, schema, diffed, passthrough=values, keep_chunk=keep_chunk or grain is not None)
    if grain:
        r = rollup(r, grain, list(dict.fromkeys([*diffed, *values])), diffed)
    return with_families(r, families)
