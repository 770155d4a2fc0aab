"""Time filters, gap filling and reshaping of per-source series.

Recent windows are anchored on each source's own latest sample, not on
the clock, so a source that stopped reporting still shows its last day.
``since_cutoff`` restricts the raw samples *before* pairing: it keeps the
days with rows at or after each source's cutoff and the day of the sample just
before it (the predecessor the first recent sample needs), so a 24-hour report
over a year of history pairs two days of rows, not the whole year.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import materialize

GRAIN_SECONDS = {"10min": 600, "hour": 3600, "day": 86400}
GRAIN_INTERVAL = {"10min": "INTERVAL 10 MINUTES", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}


def floor_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(ts.cast("long") / seconds) * seconds)


def latest_per_source(snapshots: DataFrame) -> DataFrame:
    """``source_id, ts_latest``: each source's greatest stored ts (partial aggregate)."""
    return snapshots.groupBy("source_id").agg(F.max("ts").alias("ts_latest"))


def recent_days(snapshots: DataFrame, cutoff_of: Callable[[Column], Column]) -> DataFrame:
    """``source_id, _day, _cutoff``: the UTC days that hold each source's rows from its cutoff on, and the row before.

    Built from one row per source and day, so no sample is shuffled by its
    source alone; the result is materialized since several steps read it.
    """
    days = snapshots.groupBy("source_id", F.to_date("ts").alias("_day")).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    latest = days.groupBy("source_id").agg(F.max("_last").alias("ts_latest"))
    days = days.join(latest.select("source_id", cutoff_of(F.col("ts_latest")).alias("_cutoff")), "source_id")
    before = days.where("_first < _cutoff").groupBy("source_id").agg(F.max("_day").alias("_before"))
    wanted = days.join(before, "source_id", "left").where(F.col("_day") >= F.coalesce("_before", F.to_date("_cutoff")))
    return materialize(wanted.select("source_id", "_day", "_cutoff"))


def since_cutoff(snapshots: DataFrame, days: DataFrame) -> DataFrame:
    """Rows on ``days`` (see ``recent_days``): each source's rows from its cutoff on and at least the one before it.

    The oldest day becomes a plain filter on ``ts``, which reaches the scan.
    """
    oldest = days.agg(F.min("_day").cast("string")).first()[0]
    recent = snapshots.where(F.col("ts") >= F.lit(oldest).cast("timestamp")).withColumn("_day", F.to_date("ts"))
    return recent.join(days.select("source_id", "_day"), ["source_id", "_day"], "left_semi").drop("_day")


def from_cutoff(report: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of a paired report at or after each source's cutoff."""
    dated = report.withColumn("_day", F.to_date("ts")).join(days, ["source_id", "_day"])
    return dated.where(F.col("ts") >= F.col("_cutoff")).select(report.columns)


def sample_cutoff(latest: Column) -> Column:
    """Brief reports: latest floored to 10 minutes, minus 24 hours."""
    return floor_seconds(latest, 600) - F.expr("INTERVAL 24 HOURS")


def hour_cutoff(latest: Column) -> Column:
    return latest - F.expr("INTERVAL 10 DAYS")


def day_cutoff(latest: Column) -> Column:
    return latest - F.expr("INTERVAL 365 DAYS")


def fill_gaps(series: DataFrame, grain: str, value_cols: Sequence[str], key: str = "source_id") -> DataFrame:
    """A dense grid from each source's first to last bucket; gaps stay NULL.

    Adds ``timeseries_key`` (0-based) and ``timeseries_ts``.  The grid of a
    source is generated inside one row with ``sequence`` and exploded, then
    left-joined to the series on ``(source, ts)``.
    """
    bounds = series.groupBy(key).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    grid = bounds.select(
        key,
        F.posexplode(F.sequence("_lo", "_hi", F.expr(GRAIN_INTERVAL[grain]))).alias("timeseries_key", "timeseries_ts"),
    )
    vals = series.select(key, F.col("ts").alias("timeseries_ts"), *value_cols)
    return grid.join(vals, [key, "timeseries_ts"], "left").select(
        key, F.col("timeseries_key").cast("int").alias("timeseries_key"), "timeseries_ts", *value_cols
    )


def staleness(ts_max: Column, grain: str, as_of: Column) -> Column:
    """Stale when the newest point is more than 1 hour, 2 hours or 1 day before ``as_of``."""
    limit = {"sample": 3600, "hour": 7200, "day": 86400}[grain]
    return (as_of.cast("long") - ts_max.cast("long")) > limit


def to_long(rollup: DataFrame, measures: Sequence[str], keys: Sequence[str] = ("source_id", "id", "ts")) -> DataFrame:
    """One row per bucket and measure; every value stays under its own name."""
    casted = rollup.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    return casted.unpivot(list(keys), list(measures), "variable_name", "variable_value")


def collect_series(long: DataFrame) -> DataFrame:
    """Per (source, measure): least id, time range and the time-ordered points.

    The list length is bounded by the number of buckets in the history
    (hours of the retention span), not by the sample volume of a source.
    """
    return long.groupBy("source_id", "variable_name").agg(
        F.min("id").alias("id"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        F.sort_array(F.collect_list(F.struct(F.col("ts"), F.col("variable_value").alias("value")))).alias("points"),
    )
