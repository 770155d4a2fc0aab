"""Hour and day rollups, and the other grouped summaries of a series.

Rollups take paired samples (``sample_rates`` output).  A bucket keeps the
least id, the summed seconds, the maximum of each value and the sum of each
delta; its rate is the summed delta over the summed seconds (time
weighted), rounded half away from zero to 2 places.  Seconds of samples
whose delta is NULL still count.  Because min, max and sum are
associative, day rows can equally be merged from hour rows.

When the input still carries the pairing chunk (UTC day), the chunk is
added to the grouping keys: hours and days nest inside it, so the
aggregation reuses the pairing shuffle instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import exact, rate

GRAIN_INTERVAL = {"minute": "1 MINUTE", "hour": "1 HOUR", "day": "1 DAY"}


def bucket_of(ts: str | Column, grain: str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    if grain == "10min":
        return F.timestamp_seconds(F.floor(c.cast("long") / 600) * 600)
    return F.date_trunc(grain, c)


def bucket_end(bucket: Column, grain: str) -> Column:
    if grain == "10min":
        return bucket + F.expr("INTERVAL 10 MINUTES")
    return bucket + F.expr(f"INTERVAL {GRAIN_INTERVAL[grain]}")


def _group_keys(df: DataFrame, grain: str) -> list[Column]:
    keys = [F.col("source_id")]
    if "_chunk" in df.columns and grain != "day":
        keys.append(F.col("_chunk"))
    keys.append(bucket_of("ts", grain).alias("_bucket"))
    return keys


def rollup(
    rates: DataFrame,
    grain: str,
    values: Sequence[str],
    diffed: Sequence[str],
    rate_mode: str = "weighted",
) -> DataFrame:
    """Group paired samples into ``grain`` buckets (``hour``, ``day`` or ``10min``).

    ``values`` get their maximum; ``diffed`` metrics get ``<m>_diff`` (sum)
    and ``<m>_psec``.  ``rate_mode="mean"`` averages the per-sample rates
    instead of weighting by time.
    """
    aggs = [
        F.min("id").alias("id"),
        F.sum("ts_diff_seconds").alias("ts_diff_seconds"),
        F.count(F.lit(1)).alias("samples"),
    ]
    aggs += [F.max(v).alias(v) for v in values]
    aggs += [F.sum(f"{m}_diff").alias(f"{m}_diff") for m in diffed]
    if rate_mode == "mean":
        for m in diffed:
            per_sample = F.round(F.try_divide(exact(f"{m}_diff"), exact("ts_diff_seconds")), 2)
            aggs.append(F.sum(per_sample).alias(f"_s_{m}"))
            aggs.append(F.count(per_sample).alias(f"_n_{m}"))
    g = rates.groupBy(*_group_keys(rates, grain)).agg(*aggs)
    out = [
        F.col("source_id"),
        F.col("_bucket").alias("ts"),
        F.col("id"),
        bucket_end(F.col("_bucket"), grain).alias("end_ts"),
        F.col("ts_diff_seconds"),
        F.col("samples"),
    ]
    for v in values:
        out.append(F.col(v))
    for m in diffed:
        out.append(F.col(f"{m}_diff"))
        if rate_mode == "mean":
            mean = F.round(F.try_divide(F.col(f"_s_{m}"), F.col(f"_n_{m}")), 2).cast("double")
            out.append(mean.alias(f"{m}_psec"))
        else:
            out.append(rate(F.col(f"{m}_diff"), F.col("ts_diff_seconds")).alias(f"{m}_psec"))
    return g.select(*out)


def merge_rollup(finer: DataFrame, grain: str, values: Sequence[str], diffed: Sequence[str]) -> DataFrame:
    """Coarser buckets from finer rollup rows (e.g. days from hours)."""
    g = finer.groupBy("source_id", bucket_of("ts", grain).alias("_bucket")).agg(
        F.min("id").alias("id"),
        F.sum("ts_diff_seconds").alias("ts_diff_seconds"),
        F.sum("samples").alias("samples"),
        *[F.max(v).alias(v) for v in values],
        *[F.sum(f"{m}_diff").alias(f"{m}_diff") for m in diffed],
    )
    return g.select(
        "source_id",
        F.col("_bucket").alias("ts"),
        "id",
        bucket_end(F.col("_bucket"), grain).alias("end_ts"),
        "ts_diff_seconds",
        "samples",
        *values,
        *[c for m in diffed for c in (F.col(f"{m}_diff"), rate(F.col(f"{m}_diff"), F.col("ts_diff_seconds")).alias(f"{m}_psec"))],
    )


def missing_buckets(rates: DataFrame, existing: DataFrame, grain: str = "hour") -> DataFrame:
    """Buckets that hold paired samples but have no row in ``existing``."""
    have = rates.groupBy("source_id", bucket_of("ts", grain).alias("ts")).agg(F.count(F.lit(1)).alias("samples"))
    return have.join(existing.select("source_id", "ts"), ["source_id", "ts"], "left_anti")


def samples_to_fill(snapshots: DataFrame, existing: DataFrame, grain: str = "hour") -> DataFrame:
    """The samples needed to compute the buckets that ``existing`` lacks.

    These are the samples of every day with such a bucket, and the last one
    before it as their predecessor.  Only source and time are read to find the
    days, and samples meet them by source and day.  A server's first day comes
    up again each time if its first sample, which has no delta, is alone in its bucket.
    """
    key = ["source_id", "ts"]
    buckets = snapshots.groupBy("source_id", bucket_of("ts", grain).alias("ts")).agg(F.max("ts").alias("_last"))
    buckets = buckets.join(existing.select(*key, F.lit(True).alias("_stored")), key, "left")
    days = buckets.groupBy("source_id", F.to_date("ts").alias("_day")).agg(
        F.max("_last").alias("_last"), F.bool_or(F.col("_stored").isNull()).alias("_lacking"))
    following = F.lead("_lacking", 1, False).over(Window.partitionBy("source_id").orderBy("_day"))
    days = days.withColumn("_precedes", following).where("_lacking OR _precedes")
    found = snapshots.withColumn("_day", F.to_date("ts")).join(days, ["source_id", "_day"])
    return found.where(F.col("_lacking") | (F.col("ts") == F.col("_last"))).select(*snapshots.columns)


def weekly_profile(report: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Mean of each metric by weekday (Monday 0) and hour of day, per source."""
    wd = ((F.dayofweek("ts") + 5) % 7).alias("wd")
    hr = F.hour("ts").alias("hr")
    return report.groupBy("source_id", wd, hr).agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in metrics])


def downsample(report: DataFrame, metrics: Sequence[str], minutes: int = 10) -> DataFrame:
    """Floor ``ts`` to ``minutes``; keep the greatest id and the mean of each metric."""
    secs = minutes * 60
    b = F.timestamp_seconds(F.floor(F.col("ts").cast("long") / secs) * secs).alias("ts")
    return report.groupBy("source_id", b).agg(
        F.max("id").alias("id"), *[F.avg(F.col(m).cast("double")).alias(m) for m in metrics]
    )


def round_digits(lo: Column, hi: Column) -> Column:
    """Digits worth printing for a value range: max(1, ceil(-ln(hi - lo))), 1 for a flat range."""
    diff = hi - lo
    c = F.when(diff > 0, F.ceil(-F.log(diff))).otherwise(F.lit(0))
    return F.greatest(F.lit(1), F.coalesce(c, F.lit(0))).cast("int")


def series_bounds(series: DataFrame, metric: str, key: Sequence[str] = ("source_id",)) -> DataFrame:
    """Row count, time range, value range and printable digits of a series."""
    g = series.groupBy(*key).agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.min("ts").alias("ts_min"),
        F.max("ts").alias("ts_max"),
        F.min(F.col(metric).cast("double")).alias("min_value"),
        F.max(F.col(metric).cast("double")).alias("max_value"),
    )
    return g.select(
        *key,
        "count_rows",
        "ts_min",
        "ts_max",
        (F.col("ts_max").cast("long") - F.col("ts_min").cast("long")).alias("ts_diff_seconds"),
        "min_value",
        "max_value",
        round_digits(F.col("min_value"), F.col("max_value")).alias("round_digits"),
    )


def rebuild(existing: DataFrame, fresh: DataFrame, oldest: DataFrame) -> DataFrame:
    """A rollup table after raw samples were purged, with ``action`` for each bucket.

    ``fresh`` is the rollup of the remaining samples, ``oldest`` each source's
    ``oldest`` remaining sample.  A stored bucket that starts after it still has
    all its samples and is ``rebuilt``.  Earlier ones would lose samples or are
    gone from ``fresh``, so they are ``kept`` as stored.  Buckets without a stored
    row are ``added``.  A second run gives the same values.
    """
    key = ["source_id", "ts"]
    values = [c for c in existing.columns if c not in key]
    stored = existing.select(*key, F.struct(*values).alias("_stored"))
    both = stored.join(fresh.select(*key, F.struct(*values).alias("_fresh")), key, "full").join(oldest, "source_id", "left")
    action = F.when(F.col("_stored").isNull(), "added").when(F.col("ts") > F.col("oldest"), "rebuilt").otherwise("kept")
    chosen = both.select(*key, action.alias("action"), F.when(action == "kept", F.col("_stored")).otherwise(F.col("_fresh")).alias("_row"))
    return chosen.select(*key, "action", "_row.*")
