"""Each job against its DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from fleetgauge.jobs import alerts as AJ
from fleetgauge.jobs import ingest as IJ
from fleetgauge.jobs import metrics as MJ
from fleetgauge.jobs import rates as R
from fleetgauge.jobs import rollups as RJ
from fleetgauge.schema import MetricSchema

CASES = [
    ("sample_rates", R.sample_rates, R.SAMPLE_RATES_SQL),
    ("hourly_query_rate", R.hourly_query_rate, R.HOURLY_QUERY_RATE_SQL),
    ("stride_pairing", R.stride_pairing, R.STRIDE_PAIRING_SQL),
    ("latest_sample", R.latest_sample, R.LATEST_SAMPLE_SQL),
    ("restart_events", R.restart_events, R.RESTART_EVENTS_SQL),
    ("dedupe_snapshots", R.dedupe_snapshots, R.DEDUPE_SNAPSHOTS_SQL),
    ("scan_snapshot_window", R.scan_snapshot_window, R.SCAN_SNAPSHOT_WINDOW_SQL),
    ("shift_history_weeks", R.shift_history_weeks, R.SHIFT_HISTORY_WEEKS_SQL),
    ("uptime_percent", R.uptime_percent, R.UPTIME_PERCENT_SQL),
    ("retention_purge", R.retention_purge, R.RETENTION_PURGE_SQL),
] + [
    (n, getattr(MJ, n), getattr(MJ, n.upper() + "_SQL"))
    for n in [
        "buffer_pool_metrics", "storage_io_metrics", "network_key_cache_metrics", "statement_mix",
        "access_pattern_metrics", "table_lock_tmp_metrics", "connection_thread_metrics",
        "replication_metrics", "os_metrics", "hourly_report_metrics",
    ]
] + [
    (n, getattr(RJ, n), getattr(RJ, n.upper() + "_SQL"))
    for n in [
        "hourly_rollup", "daily_rollup", "hourly_rollup_mean_rate", "missing_hourly_buckets",
        "refresh_hourly_rollup", "rebuild_rollups", "top_slow_sources_daily", "weekly_profile", "ten_minute_downsample",
        "series_bounds", "recent_samples", "gap_filled_hourly_series", "stale_series", "rollup_to_long",
    ]
] + [(n, getattr(AJ, n), getattr(AJ, n.upper() + "_SQL")) for n in ["process_summary", "unreachable_sources"]] + [
    (n, getattr(IJ, n), getattr(IJ, n.upper() + "_SQL"))
    for n in [
        "normalize_status_names", "capture_values_long", "capture_attributes", "replication_positions", "parse_loadavg",
        "parse_cpu_stat", "parse_meminfo", "parse_vmstat", "mount_usage_percent", "new_metric_columns",
        "late_capture_report",
    ]
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def test_parameter_changes(spark, sf001):
    params = MetricSchema.from_frame(spark.read.parquet(f"{sf001}/snapshots.parquet")).parameters
    assert set(params) == set(R.STORE_PARAMETERS)
    assert_same(R.parameter_changes(spark, sf001), duck(sf001, R.PARAMETER_CHANGES_SQL))
