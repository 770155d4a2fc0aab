"""Report tables and readable reports agree with the narrower jobs."""

from __future__ import annotations

from fleetgauge.jobs import metrics as MJ
from fleetgauge.jobs import reports as RP
from fleetgauge.jobs import rollups as RJ


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_hour_report_agrees_with_hourly_metrics(spark, sf001):
    cols = ["source_id", "ts", "uptime_percent", "slow_queries_percent", "threads_connected_used_percent", "innodb_read_hit_percent"]
    assert _rows(RP.hour_report(spark, sf001), cols) == _rows(MJ.hourly_report_metrics(spark, sf001), cols)


def test_day_report_has_one_row_per_daily_bucket(spark, sf001):
    cols = ["source_id", "ts", "questions_psec"]
    assert _rows(RP.day_report(spark, sf001), cols) == _rows(RJ.daily_rollup(spark, sf001), cols)


def test_text_report_marks_missing_values(spark, sf001):
    rows = RP.text_report(spark, sf001).limit(50).collect()
    assert rows and all(r.report.startswith("Report period: ") for r in rows)
    assert all("null" not in r.report for r in rows)


def test_days_equal_merged_hours(spark, sf001):
    from fleetgauge.jobs.rates import snapshots
    from fleetgauge.operators.rollups import merge_rollup

    snaps = snapshots(spark, sf001)
    hours = RJ.hourly_rollup_of(snaps)
    merged = merge_rollup(hours, "day", RJ.ROLLUP_VALUES, RJ.ROLLUP_DIFFED)
    cols = ["source_id", "ts", "id", "ts_diff_seconds", "questions", "questions_diff", "questions_psec",
            "threads_connected", "threads_connected_diff", "max_connections"]
    assert _rows(merged, cols) == _rows(RJ.daily_rollup(spark, sf001), cols)
