"""Per-sample and hourly derived health indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions import metrics as M
from fleetgauge.functions.metrics import FAMILY_INPUTS, SELECT_KINDS, STATEMENT_KINDS
from fleetgauge.jobs.rates import snapshots
from fleetgauge.jobs.sqlparts import counter, inv, paired_cte, rnd, rnd_int, signed
from fleetgauge.operators import deltas
from fleetgauge.operators.rollups import rollup
from fleetgauge.plans.report import family_report
from fleetgauge.schema import MetricSchema

BP = "innodb_buffer_pool"


def _family(spark, data_dir, family, columns) -> DataFrame:
    r = family_report(snapshots(spark, data_dir), [family])
    return r.select("source_id", "ts", *columns)


def _paired_sql(family: str, body: str) -> str:
    d, v = FAMILY_INPUTS[family]
    return "WITH " + paired_cte(list(dict.fromkeys(d + v))) + f" SELECT source_id, ts, {body} FROM p"


def dq(m):
    return counter(m)


def psec_int(m):
    """Rate of m times 100, exact (SQL)."""
    return rnd_int(dq(m), "ts_diff_seconds", 2)


def pct_sql(a, b, places=1):
    return rnd(a, b, places, 100)


# --- buffer_pool_metrics --------------------------------------------------

def buffer_pool_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer pool fill, dirtiness and read hit ratio per sample."""
    return _family(spark, data_dir, "buffer_pool",
                   ["innodb_buffer_pool_used_percent", "innodb_buffer_pool_pages_dirty_percent", "innodb_read_hit_percent"])


BUFFER_POOL_METRICS_SQL = _paired_sql(
    "buffer_pool",
    f"{inv(f'{BP}_pages_free', f'{BP}_pages_total')} AS innodb_buffer_pool_used_percent, "
    f"{pct_sql(f'{BP}_pages_dirty', f'{BP}_pages_total')} AS innodb_buffer_pool_pages_dirty_percent, "
    f"{inv(dq(f'{BP}_reads'), dq(f'{BP}_read_requests'), 2)} AS innodb_read_hit_percent",
)


# --- storage_io_metrics ---------------------------------------------------

def storage_io_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-file write rate net of log and doublewrite writes; estimated redo MB per hour."""
    return _family(spark, data_dir, "storage_io", ["innodb_data_files_writes_psec", "innodb_estimated_log_mb_written_per_hour"])


STORAGE_IO_METRICS_SQL = _paired_sql(
    "storage_io",
    f"CAST({psec_int('innodb_data_writes')} - {psec_int('innodb_log_writes')} - {psec_int('innodb_dblwr_writes')} AS DOUBLE) / 100 "
    "AS innodb_data_files_writes_psec, "
    f"{rnd(psec_int('innodb_os_log_written') + ' * 3600', '104857600', 1)} AS innodb_estimated_log_mb_written_per_hour",
)


# --- network_key_cache_metrics --------------------------------------------

def network_key_cache_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network MiB per second and key cache use and hit ratios per sample."""
    return _family(spark, data_dir, "network_key_cache", [
        "mega_bytes_sent_psec", "mega_bytes_received_psec", "key_read_hits_psec", "key_write_hits_psec",
        "key_buffer_used_percent", "key_read_hit_percent", "key_write_hit_percent",
    ])


NETWORK_KEY_CACHE_METRICS_SQL = _paired_sql(
    "network_key_cache",
    f"CAST({psec_int('bytes_sent')} AS DOUBLE) / 100 / 1024 / 1024 AS mega_bytes_sent_psec, "
    f"CAST({psec_int('bytes_received')} AS DOUBLE) / 100 / 1024 / 1024 AS mega_bytes_received_psec, "
    f"CAST({psec_int('key_read_requests')} - {psec_int('key_reads')} AS DOUBLE) / 100 AS key_read_hits_psec, "
    f"CAST({psec_int('key_write_requests')} - {psec_int('key_writes')} AS DOUBLE) / 100 AS key_write_hits_psec, "
    f"{inv('CAST(key_blocks_unused AS HUGEINT) * CAST(key_cache_block_size AS HUGEINT)', 'key_buffer_size')} AS key_buffer_used_percent, "
    f"{inv(dq('key_reads'), dq('key_read_requests'))} AS key_read_hit_percent, "
    f"{inv(dq('key_writes'), dq('key_write_requests'))} AS key_write_hit_percent",
)


# --- statement_mix ----------------------------------------------------------

def statement_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each statement kind and of slow statements in the interval's query count."""
    return _family(spark, data_dir, "statement_mix", [f"{x}_percent" for x in STATEMENT_KINDS])


_TOTAL = f"coalesce({dq('queries')}, {dq('questions')})"
STATEMENT_MIX_SQL = _paired_sql(
    "statement_mix",
    ", ".join(f"{pct_sql(dq(x), _TOTAL)} AS {x}_percent" for x in STATEMENT_KINDS),
)


# --- access_pattern_metrics -----------------------------------------------

def access_pattern_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of selects that scanned, joined without an index or used ranges."""
    return _family(spark, data_dir, "access_patterns", [f"{x}_percent" for x in SELECT_KINDS])


ACCESS_PATTERN_METRICS_SQL = _paired_sql(
    "access_patterns", ", ".join(f"{pct_sql(dq(x), dq('com_select'))} AS {x}_percent" for x in SELECT_KINDS)
)


# --- table_lock_tmp_metrics -----------------------------------------------

def table_lock_tmp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lock waits, table cache sizing and use, and the share of on-disk temporary tables."""
    return _family(spark, data_dir, "table_lock_tmp", [
        "table_lock_waited_percent", "table_cache_size", "table_definition_cache_size",
        "table_cache_use_percent", "created_disk_tmp_tables_percent",
    ])


TABLE_LOCK_TMP_METRICS_SQL = _paired_sql(
    "table_lock_tmp",
    f"{pct_sql(dq('table_locks_waited'), dq('table_locks_waited') + ' + ' + dq('table_locks_immediate'))} AS table_lock_waited_percent, "
    "CAST(coalesce(table_cache, 0) + coalesce(table_open_cache, 0) AS DECIMAL(21,0)) AS table_cache_size, "
    "CAST(coalesce(table_definition_cache, 0) AS DECIMAL(20,0)) AS table_definition_cache_size, "
    f"{pct_sql('open_tables', 'coalesce(table_cache, 0) + coalesce(table_open_cache, 0)')} AS table_cache_use_percent, "
    f"{pct_sql(dq('created_tmp_disk_tables'), dq('created_tmp_tables'))} AS created_disk_tmp_tables_percent",
)


# --- connection_thread_metrics --------------------------------------------

def connection_thread_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness to the connection limit, connection failures and thread cache use."""
    return _family(spark, data_dir, "connections_threads", [
        "max_connections_used_percent", "aborted_connections_percent",
        "thread_cache_used_percent", "threads_connected_used_percent",
    ])


CONNECTION_THREAD_METRICS_SQL = _paired_sql(
    "connections_threads",
    f"{pct_sql('max_used_connections', 'max_connections')} AS max_connections_used_percent, "
    f"{pct_sql(dq('aborted_connects'), dq('connections'))} AS aborted_connections_percent, "
    f"{pct_sql('threads_cached', 'thread_cache_size')} AS thread_cache_used_percent, "
    f"{pct_sql('threads_connected', 'max_connections')} AS threads_connected_used_percent",
)


# --- replication_metrics --------------------------------------------------

def replication_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay log sizes and use, and the estimated catch-up time of a lagging replica."""
    return _family(spark, data_dir, "replication", [
        "relay_log_space_limit_mb", "relay_log_max_size_mb", "relay_log_space_mb",
        "relay_log_space_used_percent", "estimated_slave_catchup_seconds",
    ])


_LAG = rnd_int(signed("seconds_behind_master"), "ts_diff_seconds", 2)
REPLICATION_METRICS_SQL = _paired_sql(
    "replication",
    "CAST(relay_log_space_limit AS DOUBLE) / 1024 / 1024 AS relay_log_space_limit_mb, "
    "CAST(CASE WHEN max_relay_log_size = 0 THEN max_binlog_size ELSE max_relay_log_size END AS DOUBLE) / 1024 / 1024 AS relay_log_max_size_mb, "
    "CAST(relay_log_space AS DOUBLE) / 1024 / 1024 AS relay_log_space_mb, "
    f"{pct_sql('relay_log_space', 'relay_log_space_limit')} AS relay_log_space_used_percent, "
    f"CASE WHEN {_LAG} < 0 THEN CAST(floor(CAST(-seconds_behind_master AS HUGEINT) * 100 / CAST({_LAG} AS DOUBLE)) AS BIGINT) END "
    "AS estimated_slave_catchup_seconds",
)


# --- os_metrics -------------------------------------------------------------

def os_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host load, CPU utilisation, memory and swap in megabytes per sample."""
    return _family(spark, data_dir, "os_host", [
        "os_loadavg", "os_cpu_utilization_percent", "os_mem_total_mb", "os_mem_free_mb", "os_mem_active_mb",
        "os_mem_used_mb", "os_swap_total_mb", "os_swap_free_mb", "os_swap_used_mb",
    ])


_BUSY = f"({dq('os_cpu_user')} + {dq('os_cpu_nice')} + {dq('os_cpu_system')})"
OS_METRICS_SQL = _paired_sql(
    "os_host",
    f"{rnd('os_loadavg_millis', '1000', 2)} AS os_loadavg, "
    f"{pct_sql(_BUSY, _BUSY + ' + ' + dq('os_cpu_idle'))} AS os_cpu_utilization_percent, "
    f"{rnd('os_mem_total_kb', '1000', 1)} AS os_mem_total_mb, {rnd('os_mem_free_kb', '1000', 1)} AS os_mem_free_mb, "
    f"{rnd('os_mem_active_kb', '1000', 1)} AS os_mem_active_mb, {rnd('os_mem_total_kb - os_mem_free_kb', '1000', 1)} AS os_mem_used_mb, "
    f"{rnd('os_swap_total_kb', '1000', 1)} AS os_swap_total_mb, {rnd('os_swap_free_kb', '1000', 1)} AS os_swap_free_mb, "
    f"{rnd('os_swap_total_kb - os_swap_free_kb', '1000', 1)} AS os_swap_used_mb",
)


# --- hourly_report_metrics --------------------------------------------------

def hourly_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators derived after rolling up to hours (maxima, summed deltas, summed seconds)."""
    snaps = snapshots(spark, data_dir)
    schema = MetricSchema.from_frame(snaps)
    diffed = ["uptime", "slow_queries", "queries", "questions", f"{BP}_reads", f"{BP}_read_requests"]
    values = ["threads_connected", "max_connections"]
    rates = deltas.sample_rates(snaps, schema, diffed, passthrough=values, keep_chunk=True)
    h = rollup(rates, "hour", values, diffed)
    return h.select(
        "source_id", "ts",
        M.availability()["uptime_percent"].alias("uptime_percent"),
        M.statement_mix()["slow_queries_percent"].alias("slow_queries_percent"),
        M.connections_threads()["threads_connected_used_percent"].alias("threads_connected_used_percent"),
        M.buffer_pool()["innodb_read_hit_percent"].alias("innodb_read_hit_percent"),
    )


_H = ["uptime", "slow_queries", "queries", "questions", f"{BP}_reads", f"{BP}_read_requests"]
HOURLY_REPORT_METRICS_SQL = (
    "WITH " + paired_cte(_H + ["threads_connected", "max_connections"])
    + ", h AS (SELECT source_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS ts, sum(ts_diff_seconds) AS secs, "
    + "max(threads_connected) AS tc, max(max_connections) AS mc, "
    + ", ".join(f"sum({counter(m)}) AS d_{m}" for m in _H)
    + " FROM p GROUP BY ALL) SELECT source_id, ts, "
    + f"CASE WHEN d_uptime IS NULL THEN NULL ELSE least(100.0, {rnd('d_uptime', 'secs', 1, 100)}) END AS uptime_percent, "
    + f"{rnd('d_slow_queries', 'coalesce(d_queries, d_questions)', 1, 100)} AS slow_queries_percent, "
    + f"{rnd('tc', 'mc', 1, 100)} AS threads_connected_used_percent, "
    + f"{inv(f'd_{BP}_reads', f'd_{BP}_read_requests', 2)} AS innodb_read_hit_percent FROM h"
)

