"""Chart payloads at every grain, axis ticks and report documents."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from urllib.parse import parse_qs

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import analysis, charts, documents, reports
from fleetgauge.session import materialize

STEPS = {"sample": 600, "hour": 3600, "day": 86400}


@pytest.fixture(scope="module")
def payloads(spark, sf001):
    return materialize(reports.chart_payloads(spark, sf001))


def test_payloads_hold_the_encoded_series_of_each_grain(spark, sf001, payloads):
    rows = {(r.source_id, r.alias, r.grain): r for r in payloads.collect()}
    assert {g for _, _, g in rows} == set(STEPS)
    for (_, _, grain), r in rows.items():
        fields = parse_qs(r.compact_payload, keep_blank_values=True)
        assert fields["tsstep"] == [str(STEPS[grain])] and " " not in r.compact_payload
        assert all(len(part) == r.points for part in fields["chd"][0].removeprefix("s:").split(","))
        assert all(len(part.split(",")) == r.points for part in parse_qs(r.text_payload)["chd"][0].removeprefix("t:").split("|"))
    for r in charts.compact_encoding(spark, sf001).collect():
        assert f"chd=s:{r.encoded}&" in rows[r.source_id, r.alias, "sample"].compact_payload
    for r in analysis.hourly_chart_encoding(spark, sf001).collect():
        hourly = rows[r.source_id, r.alias, "hour"]
        assert f"chd=s:{r.compact}&" in hourly.compact_payload and f"chd=t:{r.text}&" in hourly.text_payload
        assert f"tsstart={r.ts_min:%Y-%m-%d+%H:%M:%S}" in hourly.compact_payload


@pytest.mark.parametrize("grain,start,span,expected", [
    ("sample", datetime(2026, 3, 1, 21, 40), timedelta(hours=5), [(22, " ", 6.67), (23, "", 26.67), (0, "00:00", 46.67), (1, "", 66.67), (2, " ", 86.67)]),
    ("hour", datetime(2026, 2, 27, 12), timedelta(days=4), [(28, "28th", 12.5), (1, "1st", 37.5), (2, "2nd", 62.5), (3, "3rd", 87.5)]),
    ("day", datetime(2026, 2, 25), timedelta(days=14), [(2, "mar 2", 35.71), (9, "mar 9", 85.71)]),
])
def test_ticks_lie_on_the_calendar(spark, grain, start, span, expected):
    ends = spark.createDataFrame([("a", start, start + span)], "source_id string, ts_min timestamp, ts_max timestamp")
    ticks = reports.axis_labels(ends, grain, F.lit(start + span)).orderBy("tick_ts").collect()
    assert [(t.tick_ts.hour if grain == "sample" else t.tick_ts.day, t.label, t.position) for t in ticks] == expected
    assert {t.title for t in ticks} == {{"sample": "5 hours", "hour": "4 days", "day": "14 days"}[grain]}
    late = reports.axis_labels(ends, grain, F.lit(start + span + timedelta(days=2))).first()
    assert late.title.endswith("(stale)")


def test_documents_cover_every_layout(spark, sf001, payloads, tmp_path):
    found = materialize(documents.publish_reports(spark, sf001))
    pages = {(r.source_id, r.layout): r for r in found.collect()}
    aliases = {r.alias for r in payloads.select("alias").distinct().collect()}
    sources = {r.source_id for r in payloads.select("source_id").distinct().collect()}
    given = {(r.source_id, r.alias, r.grain): r for r in payloads.collect()}
    for source in sources:
        assert {layout for s, layout in pages if s == source} >= {"full", "brief", "weekly", "alerts", *(f"zoom:{a}" for a in aliases)}
        full = json.loads(pages[source, "full"].document)
        assert [s["title"] for s in full] == pages[source, "full"].navigation == list(documents.PERIODS.values())
        for section, grain in zip(full, STEPS):
            assert {i["name"]: i["content"] for i in section["items"]} == {a: r.compact_payload for (s, a, g), r in given.items() if (s, g) == (source, grain)}
        brief = json.loads(pages[source, "brief"].document)
        assert [s["title"] for s in brief if s["title"] != documents.CUSTOM] == list(documents.SUBJECTS)
        assert [i["name"] for i in brief[0]["items"]] == documents.SUBJECTS["statements"]
        assert len(json.loads(pages[source, "weekly"].document)[0]["items"]) == len(analysis.PROFILE_METRICS)
    path = str(tmp_path / "reports")
    for _ in range(2):
        documents.write_documents(found, path)
        assert spark.read.parquet(path).count() == len(pages)


def test_report_tables_have_every_column(spark, sf001):
    names = {"relay_log_max_size", "key_reads_diff", "key_read_requests_diff", "key_writes_diff", "key_write_requests_diff"}
    for job in (reports.sample_report, reports.hour_report, reports.day_report):
        assert names <= set(job(spark, sf001).columns)
