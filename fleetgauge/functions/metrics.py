"""Derived health indicators as Column expressions.

One catalog of formulas serves every grain: per sample (values, deltas and
rates of a paired sample) and per hour or day (maxima of values, summed
deltas, summed seconds).  Rates used inside a formula are recomputed
exactly from ``<m>_diff / ts_diff_seconds`` rounded to 2 places, so the
result does not depend on how the rate column was stored.

Notation: ``Δx`` is ``x_diff``; ``pct(a, b) = round(100·a/b, 1)``;
``inv(a, b) = round(100 − 100·a/b, 1)``; both NULL when ``b`` is 0 or an
input is NULL; rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import exact, inv_pct, mib, pct, ratio

STATEMENT_KINDS = (
    "com_select", "com_insert", "com_insert_select", "com_update", "com_delete",
    "com_replace", "com_set_option", "com_commit", "slow_queries",
)
SELECT_KINDS = ("select_scan", "select_full_join", "select_range")


def d(m: str) -> Column:
    return F.col(f"{m}_diff")


def v(m: str) -> Column:
    return F.col(m)


def psec(m: str) -> Column:
    """Exact decimal rate of ``m`` (2 places)."""
    return ratio(d(m), F.col("ts_diff_seconds"), 2)


def z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def availability() -> dict[str, Column]:
    u = ratio(d("uptime"), F.col("ts_diff_seconds"), 1, 100)
    return {"uptime_percent": F.when(u.isNull(), None).otherwise(F.least(F.lit(100), u)).cast("double")}


def buffer_pool() -> dict[str, Column]:
    bp = "innodb_buffer_pool"
    return {
        "innodb_buffer_pool_used_percent": inv_pct(v(f"{bp}_pages_free"), v(f"{bp}_pages_total")),
        "innodb_buffer_pool_pages_dirty_percent": pct(v(f"{bp}_pages_dirty"), v(f"{bp}_pages_total")),
        "innodb_read_hit_percent": inv_pct(d(f"{bp}_reads"), d(f"{bp}_read_requests"), 2),
    }


def storage_io() -> dict[str, Column]:
    net = psec("innodb_data_writes") - psec("innodb_log_writes") - psec("innodb_dblwr_writes")
    log_mb = F.round(F.try_divide(psec("innodb_os_log_written") * F.lit(3600), F.lit(1048576)), 1)
    return {
        "innodb_data_files_writes_psec": net.cast("double"),
        "innodb_estimated_log_mb_written_per_hour": log_mb.cast("double"),
    }


def network_key_cache() -> dict[str, Column]:
    return {
        "mega_bytes_sent_psec": mib(psec("bytes_sent")),
        "mega_bytes_received_psec": mib(psec("bytes_received")),
        "key_read_hits_psec": (psec("key_read_requests") - psec("key_reads")).cast("double"),
        "key_write_hits_psec": (psec("key_write_requests") - psec("key_writes")).cast("double"),
        "key_buffer_used_percent": inv_pct(exact(v("key_blocks_unused")) * exact(v("key_cache_block_size")), v("key_buffer_size")),
        "key_read_hit_percent": inv_pct(d("key_reads"), d("key_read_requests")),
        "key_write_hit_percent": inv_pct(d("key_writes"), d("key_write_requests")),
    }


def statement_mix() -> dict[str, Column]:
    total = F.coalesce(d("queries"), d("questions"))
    return {f"{x}_percent": pct(d(x), total) for x in STATEMENT_KINDS}


def access_patterns() -> dict[str, Column]:
    return {f"{x}_percent": pct(d(x), d("com_select")) for x in SELECT_KINDS}


def table_lock_tmp() -> dict[str, Column]:
    cache = (z(v("table_cache")) + z(v("table_open_cache"))).cast("decimal(21,0)")
    return {
        "table_lock_waited_percent": pct(d("table_locks_waited"), d("table_locks_waited") + d("table_locks_immediate")),
        "table_cache_size": cache,
        "table_definition_cache_size": z(v("table_definition_cache")).cast("decimal(20,0)"),
        "table_cache_use_percent": pct(v("open_tables"), cache),
        "created_disk_tmp_tables_percent": pct(d("created_tmp_disk_tables"), d("created_tmp_tables")),
    }


def connections_threads() -> dict[str, Column]:
    return {
        "max_connections_used_percent": pct(v("max_used_connections"), v("max_connections")),
        "aborted_connections_percent": pct(d("aborted_connects"), d("connections")),
        "thread_cache_used_percent": pct(v("threads_cached"), v("thread_cache_size")),
        "threads_connected_used_percent": pct(v("threads_connected"), v("max_connections")),
    }


def replication() -> dict[str, Column]:
    max_size = F.when(v("max_relay_log_size") == 0, v("max_binlog_size")).otherwise(v("max_relay_log_size"))
    lag_rate = psec("seconds_behind_master")
    catchup = F.when(lag_rate < 0, F.floor(F.try_divide(-exact(v("seconds_behind_master")), lag_rate)))
    return {
        "relay_log_space_limit_mb": mib(v("relay_log_space_limit")),
        "relay_log_max_size": max_size,
        "relay_log_max_size_mb": mib(max_size),
        "relay_log_space_mb": mib(v("relay_log_space")),
        "relay_log_space_used_percent": pct(v("relay_log_space"), v("relay_log_space_limit")),
        "estimated_slave_catchup_seconds": catchup.cast("long"),
    }


def os_host() -> dict[str, Column]:
    busy = d("os_cpu_user") + d("os_cpu_nice") + d("os_cpu_system")

    def mb(c: Column) -> Column:
        return F.round(F.try_divide(exact(c), F.lit(1000)), 1).cast("double")

    return {
        "os_loadavg": F.round(F.try_divide(exact(v("os_loadavg_millis")), F.lit(1000)), 2).cast("double"),
        "os_cpu_utilization_percent": pct(busy, busy + d("os_cpu_idle")),
        "os_mem_total_mb": mb(v("os_mem_total_kb")),
        "os_mem_free_mb": mb(v("os_mem_free_kb")),
        "os_mem_active_mb": mb(v("os_mem_active_kb")),
        "os_mem_used_mb": mb(v("os_mem_total_kb") - v("os_mem_free_kb")),
        "os_swap_total_mb": mb(v("os_swap_total_kb")),
        "os_swap_free_mb": mb(v("os_swap_free_kb")),
        "os_swap_used_mb": mb(v("os_swap_total_kb") - v("os_swap_free_kb")),
    }


FAMILIES = (
    availability, buffer_pool, storage_io, network_key_cache, statement_mix, access_patterns,
    table_lock_tmp, connections_threads, replication, os_host,
)


def derived_metrics() -> dict[str, Column]:
    """Every derived column, in report order."""
    out: dict[str, Column] = {}
    for fam in FAMILIES:
        out.update(fam())
    return out


BP = "innodb_buffer_pool"

# Inputs of each family: (differenced metrics, stored values of the current sample).
FAMILY_INPUTS = {
    "availability": (["uptime"], []),
    "buffer_pool": ([f"{BP}_reads", f"{BP}_read_requests"], [f"{BP}_pages_free", f"{BP}_pages_total", f"{BP}_pages_dirty"]),
    "storage_io": (["innodb_data_writes", "innodb_log_writes", "innodb_dblwr_writes", "innodb_os_log_written"], []),
    "network_key_cache": (
        ["bytes_sent", "bytes_received", "key_read_requests", "key_reads", "key_write_requests", "key_writes"],
        ["key_blocks_unused", "key_cache_block_size", "key_buffer_size"],
    ),
    "statement_mix": (["queries", "questions", *STATEMENT_KINDS], []),
    "access_patterns": (["com_select", *SELECT_KINDS], []),
    "table_lock_tmp": (
        ["table_locks_waited", "table_locks_immediate", "created_tmp_disk_tables", "created_tmp_tables"],
        ["table_cache", "table_open_cache", "table_definition_cache", "open_tables"],
    ),
    "connections_threads": (
        ["aborted_connects", "connections"],
        ["max_used_connections", "max_connections", "threads_cached", "thread_cache_size", "threads_connected"],
    ),
    "replication": (
        ["seconds_behind_master"],
        ["max_relay_log_size", "max_binlog_size", "relay_log_space_limit", "relay_log_space", "seconds_behind_master"],
    ),
    "os_host": (
        ["os_cpu_user", "os_cpu_nice", "os_cpu_system", "os_cpu_idle"],
        ["os_loadavg_millis", "os_mem_total_kb", "os_mem_free_kb", "os_mem_active_kb", "os_swap_total_kb", "os_swap_free_kb"],
    ),
}
