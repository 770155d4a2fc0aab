"""A hand-worked series: restart, NULL gaps, weighted and mean hourly rates, parameter changes."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from fleetgauge.operators import deltas
from fleetgauge.operators.rollups import rollup
from fleetgauge.schema import MetricSchema


def _frame(spark):
    # Made-up samples for the test; questions restarts at 00:10 and is unreported at 00:15.
    rows = [
        (1, "00:00", 1000, 10, 100), (2, "00:05", 1600, 7, 100), (3, "00:10", 150, 9, 200), (4, "00:15", None, 9, None),
        (5, "00:20", 900, 4, 300), (6, "00:50", 2700, 4, 300), (7, "01:00", 3000, 6, 300),
    ]
    data = [
        ("s", i, datetime(2026, 1, 1, int(t[:2]), int(t[3:])), q, tc, None if mc is None else Decimal(mc))
        for i, t, q, tc, mc in rows
    ]
    return spark.createDataFrame(
        data, "source_id string, id long, ts timestamp, questions long, threads_connected long, max_connections decimal(20,0)"
    )


def test_sample_deltas_and_rates(spark):
    df = _frame(spark)
    r = deltas.sample_rates(df, MetricSchema.from_frame(df), ["questions", "threads_connected"]).orderBy("ts").collect()
    got = [(x.id, x.ts_diff_seconds, x.questions_diff, x.questions_psec, x.threads_connected_diff) for x in r]
    assert got == [
        (2, 300, 600, 2.0, -3), (3, 300, 150, 0.5, 2), (4, 300, None, None, 0), (5, 300, None, None, -5),
        (6, 1800, 1800, 1.0, 0), (7, 600, 300, 0.5, 2),
    ]


def test_hourly_weighted_and_mean_rates(spark):
    df = _frame(spark)
    r = deltas.sample_rates(df, MetricSchema.from_frame(df), ["questions"], passthrough=["questions"], keep_chunk=True)
    w = rollup(r, "hour", ["questions"], ["questions"]).orderBy("ts").first()
    assert (w.id, w.ts_diff_seconds, w.questions, w.questions_diff, w.questions_psec) == (2, 3000, 2700, 2550, 0.85)
    m = rollup(r, "hour", ["questions"], ["questions"], rate_mode="mean").orderBy("ts").first()
    assert m.questions_psec == 1.17


def test_parameter_change_hidden_behind_null(spark):
    rows = deltas.parameter_changes(_frame(spark)).collect()
    assert [(r.ts, r.variable_name, int(r.old_value), int(r.new_value)) for r in rows] == [
        (datetime(2026, 1, 1, 0, 10), "max_connections", 100, 200)
    ]


def test_deltas_telescope_without_restart(spark):
    df = _frame(spark).filter("id >= 5")
    r = deltas.sample_rates(df, MetricSchema.from_frame(df), ["questions"])
    assert r.agg({"questions_diff": "sum"}).first()[0] == 3000 - 900
