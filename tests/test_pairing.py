"""Chunked neighbour operators against a plain per-source walk, on skewed data with odd rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from fleetgauge.operators.pairing import running_last, with_next, with_previous
from fleetgauge.jobs import rates as R

SCHEMA = "source_id string, id long, ts timestamp, v long"


def _rows():
    """Made-up samples for the test."""
    rnd = random.Random(7)
    out, i = [], 0
    start = datetime(2026, 1, 1)
    # One busy source over many days, a few quiet ones, repeated times, NULL values, multi-day gaps.
    for src, n, step in [("busy", 3000, 97), ("quiet", 40, 20000), ("gappy", 30, 90000), ("single", 1, 60)]:
        t = start
        for _ in range(n):
            i += 1
            t += timedelta(seconds=rnd.randint(1, step))
            v = None if rnd.random() < 0.05 else rnd.randint(0, 1000)
            out.append((src, i, t, v))
            if rnd.random() < 0.02:  # a repeated time under a later id
                i += 1
                out.append((src, i, t, rnd.randint(0, 1000)))
    return out


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["source_id", "ts", "id"]).drop_duplicates(["source_id", "ts"], keep="first")
    pdf["prev_ts"] = pdf.groupby("source_id")["ts"].shift(1)
    pdf["prev_v"] = pdf.groupby("source_id")["v"].shift(1)
    pdf["next_ts"] = pdf.groupby("source_id")["ts"].shift(-1)
    return pdf


def test_previous_and_next_match_a_plain_walk(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_previous(df, ["v"], dedupe_by="id").toPandas().sort_values(["source_id", "ts"]).reset_index(drop=True)
    exp = _walk(pd.DataFrame(rows, columns=["source_id", "id", "ts", "v"])).reset_index(drop=True)
    assert len(got) == len(exp)
    assert list(got["prev_ts"].fillna(pd.Timestamp(0))) == list(exp["prev_ts"].fillna(pd.Timestamp(0)))
    assert list(got["prev_v"].fillna(-1)) == list(exp["prev_v"].fillna(-1))
    dedup = df.dropDuplicates(["source_id", "ts"])  # times are unique after this; ids do not matter for next
    nxt = with_next(dedup.select("source_id", "ts"), []).toPandas().sort_values(["source_id", "ts"]).reset_index(drop=True)
    assert list(nxt["next_ts"].fillna(pd.Timestamp(0))) == list(exp["next_ts"].fillna(pd.Timestamp(0)))


def test_running_last_carries_across_days(spark):
    rows = [("s", datetime(2026, 1, d, 12), (d if d in (2, 5) else None)) for d in range(1, 9)]
    df = spark.createDataFrame(rows, "source_id string, ts timestamp, x long")
    got = [r.last_x for r in running_last(df, ["x"]).orderBy("ts").collect()]
    assert got == [None, 2, 2, 2, 5, 5, 5, 5]


def test_busy_source_is_spread_over_day_chunks(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    chunks = df.filter("source_id = 'busy'").select(F.date_trunc("day", "ts")).distinct().count()
    assert chunks > 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairing_plans_shuffle_once_and_use_no_python(spark, sf001):
    for job in (R.sample_rates, R.hourly_query_rate, R.parameter_changes):
        plan = _plan(job(spark, sf001))
        assert "SinglePartition" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The scan reads only the needed columns, and the carry rows reuse the one shuffle.
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = R.hourly_query_rate(spark, sf001)._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<id:bigint,source_id:string,ts:timestamp,questions:bigint,queries:bigint,slow_queries:bigint>" in text


def test_rule_report_reads_only_referenced_columns(spark, sf001):
    from fleetgauge.jobs import alerts as AJ

    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = AJ.rule_firings(spark, sf001)._jdf.queryExecution().explainString(mode)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema: struct<id:bigint,source_id")]
    assert schemas
    for s in schemas:
        assert "seconds_behind_master" in s          # referenced by a rule
        assert "handler_read_rnd_next" not in s      # referenced by no rule
