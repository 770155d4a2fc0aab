"""Jobs over the raw sample history: pairing, deltas, rates and store scans.

Each job reads the tables it needs from a data directory and returns a
DataFrame; the operators it calls take DataFrames and can be reused on
any snapshot frame.  ``*_SQL`` constants state the same results in DuckDB
SQL over the tables registered as views, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import pct, ratio
from fleetgauge.jobs.sqlparts import bucket, counter, paired_cte, rnd, signed
from fleetgauge.operators import deltas
from fleetgauge.operators.rollups import rollup
from fleetgauge.schema import MetricSchema
from fleetgauge.session import ensure_utc
from fleetgauge.sources.store import purge_alert_log, purge_snapshots, write_partitioned
from fleetgauge.sources.tables import read_snapshots, read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "snapshots")


# --- sample_rates ---------------------------------------------------------

RATE_COUNTERS = ["questions", "com_select", "slow_queries", "bytes_sent"]
RATE_SIGNED = ["threads_connected", "seconds_behind_master", "innodb_buffer_pool_pages_flushed"]


def sample_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed seconds, restart-aware deltas and per-second rates per paired sample."""
    snaps = snapshots(spark, data_dir)
    schema = MetricSchema.from_frame(snaps)
    r = deltas.sample_rates(snaps, schema, RATE_COUNTERS + RATE_SIGNED)
    return r.select(
        "source_id", "ts", "id", "ts_diff_seconds",
        "questions_diff", "questions_psec", "com_select_diff", "com_select_psec",
        "slow_queries_diff", "slow_queries_psec", "bytes_sent_psec",
        "threads_connected_diff", "seconds_behind_master_diff", "innodb_buffer_pool_pages_flushed_diff",
    )


SAMPLE_RATES_SQL = (
    "WITH " + paired_cte(RATE_COUNTERS + RATE_SIGNED) + " SELECT source_id, ts, id, ts_diff_seconds, "
    + ", ".join(
        [
            f"{counter(m)} AS {m}_diff, {rnd(counter(m), 'ts_diff_seconds', 2)} AS {m}_psec"
            for m in ["questions", "com_select", "slow_queries"]
        ]
    )
    + f", {rnd(counter('bytes_sent'), 'ts_diff_seconds', 2)} AS bytes_sent_psec, "
    + ", ".join(f"{signed(m)} AS {m}_diff" for m in RATE_SIGNED)
    + " FROM p"
)


# --- hourly_query_rate ----------------------------------------------------

def hourly_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and hour: restart-aware query rate and the share of slow statements."""
    snaps = snapshots(spark, data_dir)
    schema = MetricSchema.from_frame(snaps)
    r = deltas.sample_rates(snaps, schema, ["questions", "queries", "slow_queries"], keep_chunk=True)
    h = rollup(r, "hour", [], ["questions", "queries", "slow_queries"])
    d = F.coalesce(F.col("queries_diff"), F.col("questions_diff"))
    return h.select(
        "source_id",
        F.col("ts").alias("hour"),
        "questions_psec",
        pct(F.col("slow_queries_diff"), d).alias("slow_queries_percent"),
    )


HOURLY_QUERY_RATE_SQL = (
    "WITH " + paired_cte(["questions", "queries", "slow_queries"])
    + ", h AS (SELECT source_id, " + bucket("ts", "hour") + " AS hour, sum(ts_diff_seconds) AS secs, "
    + f"sum({counter('questions')}) AS dq, sum({counter('queries')}) AS dqq, sum({counter('slow_queries')}) AS ds "
    + "FROM p GROUP BY ALL) "
    + f"SELECT source_id, hour, {rnd('dq', 'secs', 2)} AS questions_psec, "
    + f"{rnd('ds', 'coalesce(dqq, dq)', 1, 100)} AS slow_queries_percent FROM h"
)


# --- stride_pairing -------------------------------------------------------

def stride_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy pairing by auto-increment step: an id gap drops the next sample."""
    return deltas.stride_pairing(snapshots(spark, data_dir))


STRIDE_PAIRING_SQL = """
SELECT c.source_id, c.id, p.id AS prev_id, c.ts, p.ts AS prev_ts,
       CAST(epoch(c.ts) - epoch(p.ts) AS BIGINT) AS ts_diff_seconds
FROM snapshots c JOIN snapshots p
  ON p.source_id = c.source_id
 AND p.id = c.id - CASE WHEN c.auto_increment_increment >= 1 THEN CAST(c.auto_increment_increment AS BIGINT) ELSE 1 END
"""


# --- parameter_changes ----------------------------------------------------

def parameter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configuration change between consecutive samples of a server."""
    return deltas.parameter_changes(snapshots(spark, data_dir))


def parameter_changes_sql(params) -> str:
    unions = " UNION ALL ".join(
        f"SELECT source_id, ts, '{p}' AS variable_name, prev_{p} AS old_value, {p} AS new_value FROM p "
        f"WHERE prev_{p} IS NOT NULL AND {p} IS NOT NULL AND prev_{p} <> {p}"
        for p in params
    )
    return "WITH " + paired_cte(list(params)) + " " + unions


# The configuration columns (decimal(20,0)) of the fleet's sample store.
STORE_PARAMETERS = (
    "max_connections", "thread_cache_size", "table_open_cache", "table_cache", "table_definition_cache",
    "tmp_table_size", "max_heap_table_size", "innodb_buffer_pool_size", "innodb_flush_log_at_trx_commit",
    "key_buffer_size", "key_cache_block_size", "long_query_time", "max_binlog_size", "max_relay_log_size",
    "relay_log_space_limit", "auto_increment_increment", "query_cache_type", "delay_key_write",
    "concurrent_insert", "sync_binlog", "max_join_size",
)
PARAMETER_CHANGES_SQL = parameter_changes_sql(STORE_PARAMETERS)


# --- latest_sample --------------------------------------------------------

def latest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's most recent stored sample: the anchor for recent windows."""
    return deltas.latest_sample(snapshots(spark, data_dir), ["uptime", "questions"]).select(
        "source_id", "id_latest", "ts_latest", "uptime", "questions"
    )


LATEST_SAMPLE_SQL = """
SELECT source_id, id AS id_latest, ts AS ts_latest, uptime, questions FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY ts DESC, id ASC) AS rn FROM snapshots
) WHERE rn = 1
"""


# --- restart_events -------------------------------------------------------

def restart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server restarts detected as drops in uptime, with the implied start time."""
    return deltas.restart_events(snapshots(spark, data_dir))


RESTART_EVENTS_SQL = (
    "WITH " + paired_cte(["uptime"])
    + " SELECT source_id, ts, prev_ts, prev_uptime, uptime, ts - to_seconds(uptime) AS restarted_at FROM p "
    "WHERE uptime IS NOT NULL AND prev_uptime IS NOT NULL AND uptime < prev_uptime"
)


# --- dedupe_snapshots -----------------------------------------------------

def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the store by (source, time): the first stored sample of a second wins."""
    return deltas.dedupe_snapshots(snapshots(spark, data_dir).select("source_id", "ts", "id")).select(
        "source_id", "ts", "id", "dropped"
    )


DEDUPE_SNAPSHOTS_SQL = """
SELECT source_id, ts, min(id) AS id, count(*) - 1 AS dropped FROM snapshots GROUP BY source_id, ts
"""


# --- scan_snapshot_window -------------------------------------------------

SCAN_START = "2026-02-01 00:00:00"
SCAN_END = "2026-03-01 00:00:00"
SCAN_PREFIX = "fra1-"


def scan_snapshot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the sources named ``fra1-*`` in February 2026 (filters reach the scan)."""
    ensure_utc(spark)
    from fleetgauge.sources.tables import table_path

    return read_snapshots(
        spark,
        table_path(data_dir, "snapshots"),
        start=SCAN_START,
        end=SCAN_END,
        source_prefix=SCAN_PREFIX,
        columns=["id", "source_id", "ts", "questions", "threads_connected"],
    )


SCAN_SNAPSHOT_WINDOW_SQL = f"""
SELECT id, source_id, ts, questions, threads_connected FROM snapshots
WHERE ts >= TIMESTAMPTZ '{SCAN_START}+00' AND ts < TIMESTAMPTZ '{SCAN_END}+00' AND starts_with(source_id, '{SCAN_PREFIX}')
"""


# --- shift_history_weeks --------------------------------------------------

SHIFT_AS_OF = "2026-06-01 00:00:00"


def shift_weeks(snaps: DataFrame, as_of: str) -> DataFrame:
    """Move each source's history forward by whole weeks to just past ``as_of``.

    weeks = floor((as_of - last) / 7 days) + 1, so weekday and time of day
    are kept.  Rows meet their source's shift by source and day, so a busy
    source's history is spread over its days.
    """
    week = 7 * 86400
    day = F.coalesce(F.to_date("ts"), F.lit("1970-01-01").cast("date")).alias("_day")
    last = F.max("_last").over(Window.partitionBy("source_id"))
    weeks = F.floor((F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(last)) / week) + 1
    shifts = snaps.groupBy("source_id", day).agg(F.max("ts").alias("_last")).select("source_id", "_day", (weeks * week).alias("_shift"))
    moved = F.timestamp_seconds(F.unix_seconds("ts") + F.col("_shift"))
    return snaps.withColumn("_day", day).join(shifts, ["source_id", "_day"]).withColumn("ts", moved).drop("_day", "_shift")


def shift_history_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row moved forward by whole weeks so each source ends just past 2026-06-01."""
    return shift_weeks(snapshots(spark, data_dir).select("id", "source_id", "ts"), SHIFT_AS_OF).select(
        "id", "source_id", "ts"
    )


SHIFT_HISTORY_WEEKS_SQL = f"""
WITH l AS (SELECT source_id, max(ts) AS last FROM snapshots GROUP BY source_id)
SELECT s.id, s.source_id,
       s.ts + to_seconds(CAST((floor((epoch(TIMESTAMPTZ '{SHIFT_AS_OF}+00') - epoch(l.last)) / 604800) + 1) * 604800 AS BIGINT)) AS ts
FROM snapshots s JOIN l USING (source_id)
"""


# --- uptime_percent -------------------------------------------------------

def uptime_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each sample interval the server was up, capped at 100."""
    snaps = snapshots(spark, data_dir)
    r = deltas.sample_rates(snaps, MetricSchema.from_frame(snaps), ["uptime"])
    u = ratio(F.col("uptime_diff"), F.col("ts_diff_seconds"), 1, 100)
    return r.select(
        "source_id", "ts", "uptime",
        F.when(u.isNull(), None).otherwise(F.least(F.lit(100), u)).cast("double").alias("uptime_percent"),
    )


UPTIME_PERCENT_SQL = (
    "WITH " + paired_cte(["uptime"])
    + f" SELECT source_id, ts, uptime, CASE WHEN {counter('uptime')} IS NULL THEN NULL ELSE "
    + f"least(100.0, {rnd(counter('uptime'), 'ts_diff_seconds', 1, 100)}) END AS uptime_percent FROM p"
)


# --- retention_purge (report part) -----------------------------------------

RETENTION_DAYS = 182


def retention_report(snaps: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Per source: rows kept and deleted by retention, and the oldest kept sample.

    ``as_of`` is the store's newest sample, a scalar subquery (a cheap
    partially aggregated global maximum).
    """
    as_of = snaps.agg(F.max("ts")).scalar()
    cutoff = as_of - F.expr(f"INTERVAL {days} DAYS")
    j = snaps.select("source_id", "ts").withColumn("_keep", F.col("ts") >= cutoff)
    return j.groupBy("source_id").agg(
        F.count_if(F.col("_keep")).alias("rows_kept"),
        F.count_if(~F.col("_keep")).alias("rows_deleted"),
        F.min(F.when(F.col("_keep"), F.col("ts"))).alias("oldest_kept_ts"),
    )


def apply_retention(spark: SparkSession, store_path: str, log_path: str, out: str, days: int = RETENTION_DAYS) -> None:
    """Write the samples within the retention, and the alert log entries that still have theirs, below ``out``.

    Expired day folders are not read.  Rollups outlive the samples and are not
    touched.  Applying it to its own result changes nothing.
    """
    kept = purge_snapshots(spark, store_path, f"{out}/samples", days)
    write_partitioned(purge_alert_log(spark.read.parquet(log_path).drop("day"), kept), f"{out}/alert-log")


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 182-day retention keeps and deletes per source (the store rewrite is ``store.purge_snapshots``)."""
    return retention_report(snapshots(spark, data_dir))


RETENTION_PURGE_SQL = f"""
WITH a AS (SELECT max(ts) - INTERVAL {RETENTION_DAYS} DAY AS cutoff FROM snapshots)
SELECT source_id, count(*) FILTER (WHERE ts >= cutoff) AS rows_kept, count(*) FILTER (WHERE ts < cutoff) AS rows_deleted,
       min(ts) FILTER (WHERE ts >= cutoff) AS oldest_kept_ts
FROM snapshots, a GROUP BY source_id
"""
