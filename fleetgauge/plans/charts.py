"""Chart series, scales and encodings for every source and chart in one job.

The chart catalog is small configuration (one row per chart with its
metric list).  Series are the ten-minute means of report metrics over each
source's recent window; a chart's scale spans its metrics' values, and the
encodings turn each metric's gap-filled series into one string.  Every
per-series list is bounded by the window (24 hours of ten-minute points),
not by the sample volume of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.functions.encoding import compact_char, compact_value, truncated_text
from fleetgauge.operators import series as S
from fleetgauge.operators.rollups import downsample, round_digits
from fleetgauge.plans.report import report_for_names

STEP_SECONDS = 600


def chart_metric_rows(charts: DataFrame) -> DataFrame:
    """``alias, series_index, metric, from_zero, to_hundred``: one row per chart metric, in listed order."""
    return charts.select(
        "alias", "from_zero", "to_hundred", F.posexplode("metrics").alias("series_index", "metric")
    ).select("alias", F.col("series_index").cast("int"), "metric", "from_zero", "to_hundred")


def chart_metrics(charts: DataFrame) -> list[str]:
    """Distinct metric names of the catalog (collected: a small, fixed table)."""
    return sorted(r["m"] for r in charts.select(F.explode("metrics").alias("m")).distinct().collect())


def recent_ten_minute(snapshots: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Ten-minute means of ``metrics`` over each source's recent 24 hours.

    Only the recent rows (and each source's predecessor sample) are paired.
    Metrics unknown to the report are present as NULL.
    """
    days = S.recent_days(snapshots, S.sample_cutoff)
    report = S.from_cutoff(report_for_names(S.since_cutoff(snapshots, days), metrics), days)
    missing = [m for m in metrics if m not in report.columns]
    report = report.select("*", *[F.lit(None).cast("double").alias(m) for m in missing])
    return downsample(report, metrics)


def recent_buckets(snapshots: DataFrame, metrics: Sequence[str], grain: str) -> DataFrame:
    """Report values of each source's hours of the last ten days, or days of the last year; unknown metrics are NULL."""
    days = S.recent_days(snapshots, {"hour": S.hour_cutoff, "day": S.day_cutoff}[grain])
    report = S.from_cutoff(report_for_names(S.since_cutoff(snapshots, days), metrics, grain=grain), days)
    value = lambda m: (F.col(m) if m in report.columns else F.lit(None)).cast("double").alias(m)
    return report.select("source_id", "ts", *map(value, metrics))


def to_long(ten: DataFrame, metrics: Sequence[str]) -> DataFrame:
    cast = ten.select("source_id", "ts", *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(["source_id", "ts"], list(metrics), "metric", "value")


def metric_bounds(long: DataFrame) -> DataFrame:
    return long.groupBy("source_id", "metric").agg(F.min("value").alias("vmin"), F.max("value").alias("vmax"))


def chart_scale(bounds: DataFrame, rows: DataFrame) -> DataFrame:
    """One (lo, hi) per source and chart; metrics without values are ignored; optional 0 and 100 widening."""
    j = bounds.join(F.broadcast(rows), "metric")
    g = j.groupBy("source_id", "alias", "from_zero", "to_hundred").agg(
        F.min("vmin").alias("_lo"), F.max("vmax").alias("_hi")
    )
    lo = F.when(F.col("from_zero"), F.coalesce(F.least(F.lit(0.0), F.col("_lo")), F.lit(0.0))).otherwise(F.col("_lo"))
    hi = F.when(F.col("to_hundred"), F.coalesce(F.greatest(F.lit(100.0), F.col("_hi")), F.lit(100.0))).otherwise(F.col("_hi"))
    return g.select("source_id", "alias", lo.alias("lo"), hi.alias("hi"))


def grid_long(series: DataFrame, metrics: Sequence[str], grain: str = "10min") -> DataFrame:
    """Gap-filled grid of ``grain`` per source, long: ``source_id, k, ts, metric, value``."""
    g = S.fill_gaps(series, grain, list(metrics))
    cast = g.select("source_id", F.col("timeseries_key").alias("k"), F.col("timeseries_ts").alias("ts"),
                    *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(["source_id", "k", "ts"], list(metrics), "metric", "value")


def _ordered_join(items, sep: str):
    """Join ``struct(pos, s)`` items by ``sep`` in ``pos`` order."""
    return F.array_join(F.transform(F.sort_array(items), lambda x: x["s"]), sep)


def encode(grid: DataFrame, rows: DataFrame, scale: DataFrame, digits: DataFrame | None = None) -> DataFrame:
    """Per source and chart: the compact string (or, with ``digits``, the text string) of its series."""
    j = grid.join(F.broadcast(rows.select("alias", "series_index", "metric")), "metric").join(scale, ["source_id", "alias"])
    if digits is None:
        sym = compact_char(F.col("value"), F.col("lo"), F.col("hi"))
        inner, outer = "", ","
    else:
        j = j.join(digits, ["source_id", "metric"])
        sym = truncated_text(F.col("value"), F.col("digits"))
        inner, outer = ",", "|"
    per_metric = j.groupBy("source_id", "alias", "series_index").agg(
        _ordered_join(F.collect_list(F.struct(F.col("k").alias("p"), sym.alias("s"))), inner).alias("_part"),
        F.count(F.lit(1)).alias("points"),
    )
    return per_metric.groupBy("source_id", "alias").agg(
        _ordered_join(F.collect_list(F.struct(F.col("series_index").alias("p"), F.col("_part").alias("s"))), outer).alias("encoded"),
        F.max("points").cast("int").alias("points"),
    )


def text_digits(bounds: DataFrame, integer_metrics: Sequence[str]) -> DataFrame:
    """Decimals per source and metric: 0 for stored integer metrics, else max(1, ceil(-ln(max - min)))."""
    d = round_digits(F.col("vmin"), F.col("vmax"))
    return bounds.select(
        "source_id", "metric",
        F.when(F.col("metric").isin(*integer_metrics), F.lit(0)).otherwise(d).cast("int").alias("digits"),
    )


def integer_metrics(snapshots: DataFrame) -> list[str]:
    out = []
    for f in snapshots.schema.fields:
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType)) or (isinstance(t, T.DecimalType) and t.scale == 0):
            out.append(f.name)
    return out


def decode(compact: DataFrame, scale: DataFrame, first_ts: DataFrame) -> DataFrame:
    """Compact descriptors back to timed points: one row per (source, chart, series, position)."""
    parts = compact.select("source_id", "alias", F.posexplode(F.split("encoded", ",")).alias("series_index", "part"))
    chars = parts.select(
        "source_id", "alias", F.col("series_index").cast("int"),
        F.posexplode(F.split("part", "")).alias("k", "ch"),
    )
    j = chars.join(scale, ["source_id", "alias"]).join(first_ts, "source_id")
    return j.select(
        "source_id", "alias", "series_index", F.col("k").cast("int"),
        F.timestamp_seconds(F.col("_first").cast("long") + F.col("k") * STEP_SECONDS).alias("ts"),
        compact_value(F.col("ch"), F.col("lo"), F.col("hi")).alias("value"),
    )


def profile_encoding(profile: DataFrame, metric: str, key: Sequence[str] = ("source_id",)) -> DataFrame:
    """A weekly profile as a bubble grid: x from hour, y from weekday, size from the value."""
    g = profile.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("wd", "hr", F.col(metric).cast("double").alias("v")))).alias("_cells"),
        F.min(F.col(metric).cast("double")).alias("_min"),
        F.max(F.col(metric).cast("double")).alias("_max"),
    )
    b = F.least(F.lit(0.0), F.col("_min"))
    m = F.col("_max")

    def size(c):
        return F.when(c["v"].isNull() | (m == b) | m.isNull(), F.lit("_")).otherwise(
            F.round(F.lit(100.0) * (c["v"] - b) / (m - b)).cast("long").cast("string")
        )

    def pos(n, d):
        return F.round(F.lit(100) * n.cast("decimal(10,0)") / F.lit(d)).cast("long").cast("string")

    return g.select(
        *key,
        F.size("_cells").cast("int").alias("cells"),
        F.array_join(F.transform("_cells", lambda c: pos(c["hr"], 23)), ",").alias("xs"),
        F.array_join(F.transform("_cells", lambda c: pos(c["wd"], 6)), ",").alias("ys"),
        F.array_join(F.transform("_cells", size), ",").alias("sizes"),
    )
