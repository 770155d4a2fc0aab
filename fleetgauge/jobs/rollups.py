"""Rollup tables and the series built on them (profiles, windows, grids, bounds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import pct
from fleetgauge.jobs.rates import RETENTION_DAYS, snapshots
from fleetgauge.jobs.sqlparts import bucket, counter, paired_cte, rnd, rnd_int, signed
from fleetgauge.operators import deltas, series
from fleetgauge.operators.rollups import bucket_of, missing_buckets, rebuild, rollup, samples_to_fill, series_bounds as bounds_of
from fleetgauge.operators.rollups import weekly_profile as profile_of
from fleetgauge.operators.rollups import downsample
from fleetgauge.operators.schema_evolution import add_to_rollup
from fleetgauge.schema import MetricSchema
from fleetgauge.session import materialize
from fleetgauge.sources.store import append_new, exists, replace_buckets, write_partitioned

AS_OF = "2026-03-08 00:00:00"


def paired_rates(snaps: DataFrame, diffed, values=(), keep_chunk=True) -> DataFrame:
    return deltas.sample_rates(snaps, MetricSchema.from_frame(snaps), list(diffed), passthrough=list(values),
                               keep_chunk=keep_chunk)


# --- hourly_rollup / daily_rollup ------------------------------------------

ROLLUP_DIFFED = ["questions", "threads_connected"]
ROLLUP_VALUES = ["questions", "threads_connected", "max_connections"]


def hourly_rollup_of(snaps: DataFrame) -> DataFrame:
    r = paired_rates(snaps, ROLLUP_DIFFED, ROLLUP_VALUES)
    return rollup(r, "hour", ROLLUP_VALUES, ROLLUP_DIFFED)


HOURLY_COLUMNS = [
    "source_id", "ts", "id", "end_ts", "ts_diff_seconds", "questions", "questions_diff", "questions_psec",
    "threads_connected", "threads_connected_diff", "threads_connected_psec", "max_connections",
]


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: maxima of values, sums of deltas and time-weighted rates."""
    return hourly_rollup_of(snapshots(spark, data_dir)).select(*HOURLY_COLUMNS)


def _rollup_sql(grain: str, with_tc_psec: bool) -> str:
    tc = f", {rnd('threads_connected_diff', 'ts_diff_seconds', 2)} AS threads_connected_psec" if with_tc_psec else ""
    interval = "INTERVAL 1 HOUR" if grain == "hour" else "INTERVAL 1 DAY"
    return (
        "WITH " + paired_cte(ROLLUP_VALUES)
        + f", g AS (SELECT source_id, {bucket('ts', grain)} AS ts, min(id) AS id, sum(ts_diff_seconds) AS ts_diff_seconds, "
        + "max(questions) AS questions, max(threads_connected) AS threads_connected, max(max_connections) AS max_connections, "
        + f"sum({counter('questions')}) AS questions_diff, sum({signed('threads_connected')}) AS threads_connected_diff "
        + "FROM p GROUP BY ALL) "
        + f"SELECT source_id, ts, id, ts + {interval} AS end_ts, ts_diff_seconds, questions, questions_diff, "
        + f"{rnd('questions_diff', 'ts_diff_seconds', 2)} AS questions_psec, threads_connected, threads_connected_diff{tc}, "
        + "max_connections FROM g"
    )


HOURLY_ROLLUP_SQL = _rollup_sql("hour", True)

DAILY_COLUMNS = [
    "source_id", "ts", "id", "end_ts", "ts_diff_seconds", "questions", "questions_diff", "questions_psec",
    "threads_connected", "threads_connected_diff", "max_connections",
]


def daily_rollup_of(snaps: DataFrame) -> DataFrame:
    r = paired_rates(snaps, ROLLUP_DIFFED, ROLLUP_VALUES)
    return rollup(r, "day", ROLLUP_VALUES, ROLLUP_DIFFED)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and UTC day: maxima, summed deltas and time-weighted rates (day = pairing chunk, no extra shuffle)."""
    return daily_rollup_of(snapshots(spark, data_dir)).select(*DAILY_COLUMNS)


DAILY_ROLLUP_SQL = _rollup_sql("day", False)


# --- hourly_rollup_mean_rate -----------------------------------------------

def hourly_rollup_mean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buckets whose rate is the mean of per-sample rates (the unweighted variant)."""
    r = paired_rates(snapshots(spark, data_dir), ["questions", "slow_queries"], ["questions"])
    h = rollup(r, "hour", ["questions"], ["questions", "slow_queries"], rate_mode="mean")
    return h.select("source_id", "ts", "id", "questions", "questions_psec", "slow_queries_psec")


_QP = rnd_int(counter("questions"), "ts_diff_seconds", 2)
_SP = rnd_int(counter("slow_queries"), "ts_diff_seconds", 2)
HOURLY_ROLLUP_MEAN_RATE_SQL = (
    "WITH " + paired_cte(["questions", "slow_queries"])
    + ", q AS (SELECT source_id, " + bucket("ts", "hour") + " AS ts, id, questions, "
    + f"{_QP} AS qp, {_SP} AS sp FROM p), "
    + "g AS (SELECT source_id, ts, min(id) AS id, max(questions) AS questions, sum(qp) AS sq, count(qp) AS nq, "
    + "sum(sp) AS ss, count(sp) AS ns FROM q GROUP BY ALL) "
    + f"SELECT source_id, ts, id, questions, {rnd('sq', 'nq * 100', 2)} AS questions_psec, "
    + f"{rnd('ss', 'ns * 100', 2)} AS slow_queries_psec FROM g"
)


# --- missing_hourly_buckets -------------------------------------------------

BACKFILL_BEFORE = "2026-03-05 00:00:00"


def missing_hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour buckets with paired samples but no rollup row: the backfill work list.

    The existing rollup is taken as the hourly rollup before 2026-03-05
    whose runs at 00-05 UTC failed.
    """
    snaps = snapshots(spark, data_dir)
    r = paired_rates(snaps, ROLLUP_DIFFED, ROLLUP_VALUES)
    existing = rollup(r, "hour", ROLLUP_VALUES, ROLLUP_DIFFED).filter(
        (F.col("ts") < F.lit(BACKFILL_BEFORE).cast("timestamp")) & (F.hour("ts") > 5)
    )
    return missing_buckets(r, existing, "hour").select("source_id", "ts", "samples")


MISSING_HOURLY_BUCKETS_SQL = (
    "WITH " + paired_cte([]) + ", h AS (SELECT source_id, " + bucket("ts", "hour") + " AS ts, count(*) AS samples FROM p GROUP BY ALL) "
    f"SELECT * FROM h WHERE NOT (ts < TIMESTAMPTZ '{BACKFILL_BEFORE}+00' AND hour(ts AT TIME ZONE 'UTC') > 5)"
)


# --- refresh_hourly_rollup --------------------------------------------------

REFRESH_CUT = "2026-03-07 00:00:00"
REFRESH_COLUMNS = [
    "source_id", "ts", "id", "end_ts", "ts_diff_seconds", "questions", "questions_diff", "questions_psec",
    "threads_connected", "threads_connected_diff",
]


def refreshed_buckets(store: DataFrame, batch: DataFrame, diffed, values) -> DataFrame:
    """Hourly rollup rows of the buckets a new batch touches, equal to full recomputation.

    Touched buckets hold a batch sample or a batch sample's successor.  Only
    the batch, the stored rows from the hour of each source's first batch
    sample onward, and the one stored row before that hour (its
    predecessor) are paired, so the work follows the batch size, not the
    store size.
    """
    cols = ["source_id", "id", "ts", *dict.fromkeys([*diffed, *values])]
    tagged = store.select(*cols).withColumn("b", F.lit(0)).unionByName(batch.select(*cols).withColumn("b", F.lit(1)))
    first = batch.groupBy("source_id").agg(F.date_trunc("hour", F.min("ts")).alias("_from"))
    anchor = (
        store.join(first, "source_id").filter(F.col("ts") < F.col("_from"))
        .groupBy("source_id").agg(F.max("ts").alias("_anchor"))
    )
    relevant = (
        tagged.join(first, "source_id")
        .join(anchor, "source_id", "left")
        .filter(F.col("ts") >= F.coalesce(F.col("_anchor"), F.col("_from")))
        .drop("_from", "_anchor")
    )
    schema = MetricSchema.from_frame(store.select(*cols))
    # One pairing pass carries the batch flag too: a bucket is touched when
    # it holds a batch sample or the successor of one.
    p = deltas.pair_samples(relevant, [*dict.fromkeys([*diffed, *values]), "b"], keep_chunk=True)
    r = p.select(
        "source_id", "ts", "id", "ts_diff_seconds", "_chunk", *dict.fromkeys(values),
        *[deltas.delta_column(schema, m).alias(f"{m}_diff") for m in diffed],
        ((F.col("b") == 1) | (F.col("prev_b") == 1)).alias("_touches"),
    )
    touched = r.filter("_touches").select("source_id", bucket_of("ts", "hour").alias("ts")).distinct()
    h = rollup(r, "hour", list(values), list(diffed))
    return h.join(touched, ["source_id", "ts"], "left_semi")


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute only the hours touched by samples at or after 2026-03-07 (the new batch)."""
    snaps = snapshots(spark, data_dir)
    cut = F.lit(REFRESH_CUT).cast("timestamp")
    store, batch = snaps.filter(F.col("ts") < cut), snaps.filter(F.col("ts") >= cut)
    return refreshed_buckets(store, batch, ROLLUP_DIFFED, ROLLUP_VALUES).select(*REFRESH_COLUMNS)


def refresh_table(spark: SparkSession, store: DataFrame, batch: DataFrame, path: str) -> int:
    """Bring the stored hourly rollup at ``path`` up to date with a new ``batch`` of samples; returns the hours replaced.

    ``store`` holds the samples before the batch.  Repeating the call writes
    the same rows again.
    """
    stored = spark.read.parquet(path).columns
    fresh = materialize(refreshed_buckets(store, batch, ROLLUP_DIFFED, ROLLUP_VALUES).select(*(c for c in STORED_ROLLUP if c in stored)))
    replace_buckets(spark, path, fresh)
    return fresh.count()


REFRESH_HOURLY_ROLLUP_SQL = (
    "WITH " + paired_cte(ROLLUP_VALUES)
    + f", t AS (SELECT DISTINCT source_id, {bucket('ts', 'hour')} AS ts FROM p "
    + f"WHERE ts >= TIMESTAMPTZ '{REFRESH_CUT}+00' OR prev_ts >= TIMESTAMPTZ '{REFRESH_CUT}+00'), "
    + f"g AS (SELECT source_id, {bucket('ts', 'hour')} AS ts, min(id) AS id, sum(ts_diff_seconds) AS ts_diff_seconds, "
    + "max(questions) AS questions, max(threads_connected) AS threads_connected, "
    + f"sum({counter('questions')}) AS questions_diff, sum({signed('threads_connected')}) AS threads_connected_diff "
    + "FROM p GROUP BY ALL) "
    + "SELECT g.source_id, g.ts, id, g.ts + INTERVAL 1 HOUR AS end_ts, ts_diff_seconds, questions, questions_diff, "
    + f"{rnd('questions_diff', 'ts_diff_seconds', 2)} AS questions_psec, threads_connected, threads_connected_diff "
    + "FROM g JOIN t USING (source_id, ts)"
)


# --- rebuild_rollups ----------------------------------------------------------

STORED_ROLLUP = [
    "source_id", "ts", "id", "end_ts", "ts_diff_seconds", "questions", "questions_diff", "questions_psec",
    "threads_connected", "threads_connected_diff", "max_connections",
]
ROLLUP_PARTITION = {"hour": "day", "day": "month"}


def rollup_table(snaps: DataFrame, grain: str) -> DataFrame:
    """The stored form of the hour or day rollup."""
    return rollup(paired_rates(snaps, ROLLUP_DIFFED, ROLLUP_VALUES), grain, ROLLUP_VALUES, ROLLUP_DIFFED).select(*STORED_ROLLUP)


def oldest_samples(snaps: DataFrame) -> DataFrame:
    return snaps.groupBy("source_id").agg(F.min("ts").alias("oldest"))


def rebuild_table(spark: SparkSession, snaps: DataFrame, grain: str, path: str) -> dict[str, int]:
    """Rebuild the rollup table stored at ``path`` from the remaining samples; returns how many buckets had each action.

    Only buckets whose values differ from the stored ones are written, so a
    second run writes nothing.  A table that does not exist yet is created.
    """
    by = ROLLUP_PARTITION[grain]
    fresh = rollup_table(snaps, grain)
    if not exists(spark, path):
        write_partitioned(fresh, path, by)
        return {"added": spark.read.parquet(path).count()}
    stored = spark.read.parquet(path).select(*STORED_ROLLUP)
    merged = materialize(rebuild(stored, fresh, oldest_samples(snaps)))
    changed = materialize(merged.select(*STORED_ROLLUP).exceptAll(stored))
    if changed.head(1):
        replace_buckets(spark, path, changed, by=by)
    return {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}


def filled_buckets(snaps: DataFrame, existing: DataFrame, grain: str, new_metrics=()) -> DataFrame:
    """The rollup rows that ``existing`` lacks, from the samples they need alone, with NULL columns for ``new_metrics``."""
    samples = samples_to_fill(snaps, existing, grain)
    return add_to_rollup(rollup_table(samples, grain).join(existing, ["source_id", "ts"], "left_anti"), new_metrics)


def fill_table(spark: SparkSession, snaps: DataFrame, grain: str, path: str, new_metrics=()) -> int:
    """Append the buckets that the rollup table at ``path`` lacks; returns how many.

    Stored rows and files stay as they are, so a second run appends nothing.
    The columns of ``new_metrics`` come with the new files: read the table with
    ``mergeSchema`` to have them for all rows.
    """
    missing = filled_buckets(snaps, spark.read.parquet(path).select("source_id", "ts"), grain, new_metrics)
    return append_new(spark, materialize(missing), path, ["source_id", "ts"], by=ROLLUP_PARTITION[grain])


def rebuild_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and day rollups after a purge, with what was done for each bucket.

    The stored rollups are taken as those of all samples up to three days
    before the newest one; samples older than the retention are gone.
    """
    snaps = snapshots(spark, data_dir)
    newest = F.lit(snaps.agg(F.max("ts")).first()[0])
    remaining = snaps.where(F.col("ts") >= newest - F.make_dt_interval(days=F.lit(RETENTION_DAYS)))
    tables = []
    for grain in ROLLUP_PARTITION:
        stored = rollup_table(snaps, grain).where(F.col("ts") < newest - F.expr("INTERVAL 3 DAYS"))
        merged = rebuild(stored, rollup_table(remaining, grain), oldest_samples(remaining))
        tables.append(merged.select("source_id", F.lit(grain).alias("grain"), "ts", "action", *STORED_ROLLUP[2:]))
    return tables[0].unionByName(tables[1])


def _rebuild_sql(grain: str) -> str:
    kept = f"(SELECT max(ts) FROM main.snapshots) - INTERVAL {RETENTION_DAYS} DAYS"
    whole = _rollup_sql(grain, False)
    rest = f"WITH snapshots AS (SELECT * FROM main.snapshots WHERE ts >= {kept}), " + whole.removeprefix("WITH ")
    pick = ", ".join(f"CASE WHEN action = 'kept' THEN e.{c} ELSE f.{c} END AS {c}" for c in STORED_ROLLUP[2:])
    return (
        f"SELECT source_id, '{grain}' AS grain, ts, action, {pick} FROM ("
        f"SELECT source_id, ts, CASE WHEN e.id IS NULL THEN 'added' WHEN ts > oldest THEN 'rebuilt' ELSE 'kept' END AS action, e, f "
        f"FROM (SELECT * FROM ({whole}) WHERE ts < (SELECT max(ts) FROM snapshots) - INTERVAL 3 DAYS) e "
        f"FULL JOIN ({rest}) f USING (source_id, ts) "
        f"LEFT JOIN (SELECT source_id, min(ts) AS oldest FROM snapshots WHERE ts >= {kept} GROUP BY source_id) USING (source_id))"
    )


REBUILD_ROLLUPS_SQL = _rebuild_sql("hour") + " UNION ALL " + _rebuild_sql("day")


# --- top_slow_sources_daily --------------------------------------------------

def top_slow_sources_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the five servers with the highest share of slow statements.

    The top-5 window per day is planned as a window group limit, so each
    task keeps at most five rows per day before the shuffle.
    """
    d = ["slow_queries", "queries", "questions"]
    r = paired_rates(snapshots(spark, data_dir), d)
    days = rollup(r, "day", [], d)
    share = days.select(
        F.col("ts").alias("day"), "source_id",
        pct(F.col("slow_queries_diff"), F.coalesce(F.col("queries_diff"), F.col("questions_diff"))).alias("slow_queries_percent"),
    ).filter(F.col("slow_queries_percent").isNotNull())
    w = Window.partitionBy("day").orderBy(F.desc("slow_queries_percent"), F.asc("source_id"))
    return share.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 5).select(
        "day", "rank", "source_id", "slow_queries_percent"
    )


TOP_SLOW_SOURCES_DAILY_SQL = (
    "WITH " + paired_cte(["slow_queries", "queries", "questions"])
    + f", g AS (SELECT source_id, {bucket('ts', 'day')} AS day, sum({counter('slow_queries')}) AS s, "
    + f"sum({counter('queries')}) AS dq, sum({counter('questions')}) AS dqs FROM p GROUP BY ALL), "
    + f"v AS (SELECT day, source_id, {rnd('s', 'coalesce(dq, dqs)', 1, 100)} AS slow_queries_percent FROM g), "
    + "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY slow_queries_percent DESC, source_id) AS INTEGER) AS rank "
    + "FROM v WHERE slow_queries_percent IS NOT NULL) SELECT day, rank, source_id, slow_queries_percent FROM r WHERE rank <= 5"
)


# --- weekly_profile / ten_minute_downsample ---------------------------------

def _report_qt(snaps: DataFrame) -> DataFrame:
    return paired_rates(snaps, ["questions"], ["threads_connected"], keep_chunk=False)


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A server's typical week: mean rate and threads by weekday (Monday 0) and hour."""
    p = profile_of(_report_qt(snapshots(spark, data_dir)), ["questions_psec", "threads_connected"])
    return p.select("source_id", F.col("wd").cast("int"), F.col("hr").cast("int"), "questions_psec", "threads_connected")


_QPSEC = rnd(counter("questions"), "ts_diff_seconds", 2)
WEEKLY_PROFILE_SQL = (
    "WITH " + paired_cte(["questions", "threads_connected"])
    + f", q AS (SELECT source_id, ts AT TIME ZONE 'UTC' AS t, {_QPSEC} AS qp, threads_connected FROM p) "
    + "SELECT source_id, CAST(isodow(t) - 1 AS INTEGER) AS wd, CAST(hour(t) AS INTEGER) AS hr, avg(qp) AS questions_psec, "
    + "avg(threads_connected) AS threads_connected FROM q GROUP BY ALL"
)


def ten_minute_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute buckets of the per-sample report: greatest id and the mean of each metric."""
    return downsample(_report_qt(snapshots(spark, data_dir)), ["questions_psec", "threads_connected"]).select(
        "source_id", "ts", "id", "questions_psec", "threads_connected"
    )


TEN_MINUTE_DOWNSAMPLE_SQL = (
    "WITH " + paired_cte(["questions", "threads_connected"])
    + f" SELECT source_id, to_timestamp(floor(epoch(ts) / 600) * 600) AS ts, max(id) AS id, avg({_QPSEC}) AS questions_psec, "
    + "avg(threads_connected) AS threads_connected FROM p GROUP BY ALL"
)


# --- series_bounds -----------------------------------------------------------

def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent of each server's hourly rate series: rows, time range, value range, digits."""
    h = hourly_rollup_of(snapshots(spark, data_dir))
    return bounds_of(h, "questions_psec")


SERIES_BOUNDS_SQL = (
    "WITH h AS (" + HOURLY_ROLLUP_SQL + "), b AS (SELECT source_id, count(*) AS count_rows, min(ts) AS ts_min, max(ts) AS ts_max, "
    "min(questions_psec) AS min_value, max(questions_psec) AS max_value FROM h GROUP BY source_id) "
    "SELECT *, CAST(epoch(ts_max) - epoch(ts_min) AS BIGINT) AS ts_diff_seconds, "
    "CAST(greatest(1, CASE WHEN max_value - min_value > 0 THEN ceil(-ln(max_value - min_value)) ELSE 0 END) AS INTEGER) AS round_digits FROM b"
)


# --- recent_samples ----------------------------------------------------------

def recent_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 24 hours (from each server's own latest sample, floored to 10 minutes) of paired samples."""
    snaps = snapshots(spark, data_dir).select("source_id", "id", "ts", "questions")
    days = series.recent_days(snaps, series.sample_cutoff)
    r = paired_rates(series.since_cutoff(snaps, days), ["questions"], keep_chunk=False)
    return series.from_cutoff(r, days).select("source_id", "ts", "id", "questions_psec")


RECENT_SAMPLES_SQL = (
    "WITH " + paired_cte(["questions"])
    + ", l AS (SELECT source_id, to_timestamp(floor(epoch(max(ts)) / 600) * 600) - INTERVAL 24 HOUR AS cutoff FROM snapshots GROUP BY source_id) "
    + f"SELECT p.source_id, ts, id, {_QPSEC} AS questions_psec FROM p JOIN l USING (source_id) WHERE ts >= cutoff"
)


# --- gap_filled_hourly_series -------------------------------------------------

def recent_hourly(snaps: DataFrame) -> DataFrame:
    """Hourly rollup rows with ts >= latest - 10 days, computed from the recent samples only."""
    s = snaps.select("source_id", "id", "ts", "questions")
    days = series.recent_days(s, series.hour_cutoff)
    r = paired_rates(series.since_cutoff(s, days), ["questions"], ["questions"])
    return series.from_cutoff(rollup(r, "hour", ["questions"], ["questions"]), days)


def gap_filled_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense hourly rate series over the last ten days per server; gaps stay NULL."""
    h = recent_hourly(snapshots(spark, data_dir))
    return series.fill_gaps(h, "hour", ["questions_psec"])


GAP_FILLED_HOURLY_SERIES_SQL = (
    "WITH h AS (" + HOURLY_ROLLUP_SQL + "), l AS (SELECT source_id, max(ts) - INTERVAL 10 DAY AS lim FROM snapshots GROUP BY source_id), "
    "r AS (SELECT h.* FROM h JOIN l USING (source_id) WHERE h.ts >= l.lim), "
    "b AS (SELECT source_id, min(ts) AS lo, max(ts) AS hi FROM r GROUP BY source_id), "
    "g AS (SELECT source_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timeseries_ts FROM b) "
    "SELECT g.source_id, CAST(row_number() OVER (PARTITION BY g.source_id ORDER BY g.timeseries_ts) - 1 AS INTEGER) AS timeseries_key, "
    "g.timeseries_ts, r.questions_psec FROM g LEFT JOIN r ON r.source_id = g.source_id AND r.ts = g.timeseries_ts"
)


# --- stale_series -------------------------------------------------------------

def stale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags series whose newest point is too old relative to 2026-03-08, per grain.

    The newest point of every grain is the bucket of the source's newest
    paired sample; a source is paired when it has two distinct times.  So
    this is one partially aggregated group-by, with no pairing at all.
    """
    snaps = snapshots(spark, data_dir)
    last = snaps.groupBy("source_id").agg(F.max("ts").alias("_max"), F.min("ts").alias("_min")).filter(
        F.col("_max") > F.col("_min")
    )
    as_of = F.lit(AS_OF).cast("timestamp")
    grains = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), b.alias("ts_max"))
            for g, b in [
                ("sample", series.floor_seconds(F.col("_max"), 600)),
                ("hour", F.date_trunc("hour", F.col("_max"))),
                ("day", F.date_trunc("day", F.col("_max"))),
            ]
        ]
    )
    rows = last.select("source_id", F.inline(grains))
    limit = F.when(F.col("grain") == "sample", 3600).when(F.col("grain") == "hour", 7200).otherwise(86400)
    return rows.select(
        "source_id", "grain", "ts_max", ((as_of.cast("long") - F.col("ts_max").cast("long")) > limit).alias("stale")
    )


STALE_SERIES_SQL = (
    "WITH " + paired_cte([]) + ", m AS (SELECT source_id, max(ts) AS mx FROM p GROUP BY source_id), "
    "g AS (SELECT source_id, 'sample' AS grain, to_timestamp(floor(epoch(mx) / 600) * 600) AS ts_max, 3600 AS lim FROM m "
    f"UNION ALL SELECT source_id, 'hour', {bucket('mx', 'hour')}, 7200 FROM m "
    f"UNION ALL SELECT source_id, 'day', {bucket('mx', 'day')}, 86400 FROM m) "
    f"SELECT source_id, grain, ts_max, epoch(TIMESTAMPTZ '{AS_OF}+00') - epoch(ts_max) > lim AS stale FROM g"
)


# --- rollup_to_long / collect_series ------------------------------------------

LONG_MEASURES = ["questions", "questions_diff", "questions_psec", "threads_connected", "threads_connected_diff", "threads_connected_psec"]


def rollup_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly rollup unpivoted to one row per bucket and measure (a true unpivot)."""
    h = hourly_rollup_of(snapshots(spark, data_dir))
    return series.to_long(h, LONG_MEASURES).select("source_id", "id", "ts", "variable_name", "variable_value")


ROLLUP_TO_LONG_SQL = (
    "WITH h AS (" + HOURLY_ROLLUP_SQL + ") "
    + " UNION ALL ".join(f"SELECT source_id, id, ts, '{m}' AS variable_name, CAST({m} AS DOUBLE) AS variable_value FROM h" for m in LONG_MEASURES)
)


def collect_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's hourly series per measure as one time-ordered list of points."""
    h = hourly_rollup_of(snapshots(spark, data_dir))
    return series.collect_series(series.to_long(h, LONG_MEASURES)).select(
        "source_id", "variable_name", "id", "ts_min", "ts_max", "points"
    )


# --- writing the tables ---------------------------------------------------------

def write_hourly_rollup(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the hourly rollup table partitioned by UTC day."""
    from fleetgauge.sources.store import write_partitioned

    write_partitioned(hourly_rollup(spark, data_dir), out, "day")


def write_daily_rollup(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the daily rollup table partitioned by UTC month."""
    from fleetgauge.sources.store import write_partitioned

    write_partitioned(daily_rollup(spark, data_dir), out, "month")


def write_deduplicated_store(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the sample store keyed by (source, time): the least id of each second kept, partitioned by day."""
    from fleetgauge.sources.store import write_partitioned

    snaps = snapshots(spark, data_dir)
    kept = deltas.dedupe_snapshots(snaps).drop("dropped")
    write_partitioned(kept, out, "day")
