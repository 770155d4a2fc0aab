"""Values at the edge of what a rule includes: rounding, white space, last ticks, failing metrics, report columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from fleetgauge.functions.encoding import truncated_text
from fleetgauge.jobs import reports, rollups
from fleetgauge.operators import ingest, series


def test_values_are_rounded_once(spark):
    texts = ["0.4999999", "0.5", "-0.5", "12.49999999999999999999", "18446744073709551615", "10.000000", "x.5"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(ingest.normalize_value(F.lit("n"), F.col("v"))).collect()]
    assert [None if v is None else int(v) for v in got] == [0, 1, -1, 12, 18446744073709551615, 10, None]


def test_names_lose_all_white_space(spark):
    assert spark.range(1).select(ingest.clean_name(F.lit("\t Com_select \r\n"))).first()[0] == "com_select"


def test_text_points_are_truncated_not_rounded(spark):
    df = spark.createDataFrame([(0.29999999, 1), (-1.999, 2), (3.0, 0)], "v double, d int")
    assert [r[0] for r in df.select(truncated_text(F.col("v"), F.col("d"))).collect()] == ["0.2", "-1.99", "3"]


def test_the_last_weekly_tick_is_kept(spark):
    bounds = spark.createDataFrame([("a", datetime(2025, 1, 7), datetime(2026, 1, 12))], "source_id string, ts_min timestamp, ts_max timestamp")
    ticks = reports.axis_labels(bounds, "day", F.lit("2026-01-12").cast("timestamp"))
    column = next(c for c in ticks.columns if "tick" in c)
    assert ticks.agg(F.max(column)).first()[0] == datetime(2026, 1, 12)


def test_reports_have_every_column_once_at_every_grain(spark, sf001):
    tables = [f(spark, sf001) for f in (reports.sample_report, reports.hour_report, reports.day_report)]
    for df in tables:
        assert len(set(df.columns)) == len(df.columns)
    assert {c for c in tables[0].columns if c.endswith("_psec")} <= {*tables[1].columns} & {*tables[2].columns}
    assert all("threads_running" in t.columns and t.limit(5).count() == 5 for t in tables)


def test_recent_rows_filter_the_scan_and_join_by_day(spark, sf001):
    snaps = rollups.snapshots(spark, sf001).select("source_id", "id", "ts", "questions")
    plan = series.since_cutoff(snaps, series.recent_days(snaps, series.sample_cutoff))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(ts," in plan
    keys = [p.split(")")[0] for p in plan.split("hashpartitioning(")[1:]]
    assert all("_day" in k for k in keys)
