"""Availability and statement forms against plain walks over the rows."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timezone

import duckdb
from pyspark.sql import functions as F

from fleetgauge.jobs import operations as O


def month_of(second: int) -> datetime:
    return datetime.fromtimestamp(second, timezone.utc).replace(day=1, hour=0, minute=0, second=0, tzinfo=None)


def month_end(month: datetime) -> int:
    after = month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)
    return int(after.replace(tzinfo=timezone.utc).timestamp())


def availability(rows: list[tuple[int, int]]) -> dict:
    """Month: observed and down seconds, outages and the longest one, from ``(second, uptime)`` of one server."""
    spans = sorted((at - up, at) for at, up in rows if up)
    first, last = min(at for at, _ in rows), max(at for at, _ in rows)
    down, reached = [], first
    for start, end in spans:
        if start > reached:
            down.append((reached, start))
        reached = max(reached, end)
    down += [(reached, last)] if last > reached else []
    out = {}
    at = first
    while at < last:
        month, past = month_of(at), min(last, month_end(month_of(at)))
        begin = int(month.replace(tzinfo=timezone.utc).timestamp())
        cut = [min(e, past) - max(s, begin, first) for s, e in down if s < past and e > max(begin, first)]
        out[month] = (past - at, sum(cut), len(cut), max(cut, default=0))
        at = past
    return out


def report(spark, path):
    found = O.availability_report(spark, path).collect()
    assert all(abs(r.availability_percent - 100 * (r.observed_seconds - r.down_seconds) / r.observed_seconds) < 1e-9 for r in found)
    return {(r.source_id, r.month): (r.observed_seconds, r.down_seconds, r.outages, r.longest_outage_seconds) for r in found}


def test_availability_equals_a_walk_over_intervals(spark, sf001, tmp_path):
    stored = duckdb.sql(f"SELECT source_id, epoch(ts)::BIGINT, uptime FROM '{sf001}/snapshots.parquet' WHERE uptime >= 0").fetchall()
    # Made-up samples: never up between two of them, up across a gap in the sampling, a month's border, repeats.
    start = int(datetime(2026, 1, 31, 22, tzinfo=timezone.utc).timestamp())
    made = [("made", start + at, up) for at, up in [(0, 50), (600, 0), (1200, 0), (1800, 100), (90_000, 7_000), (90_000, 7_000), (95_000, 12_000), (400_000, 10), (400_600, 610)]]
    whole = spark.createDataFrame(stored + made + [("made", start + 5, -3), ("made", None, 4), ("once", start, 9)], "source_id string, at long, uptime long")
    whole.select("source_id", F.timestamp_seconds("at").alias("ts"), "uptime").write.parquet(str(tmp_path / "snapshots.parquet"))
    rows = defaultdict(list)
    for source, at, up in stored + made:
        rows[source].append((at, up))
    expected = {(source, month): values for source, own in rows.items() for month, values in availability(own).items()}
    assert report(spark, str(tmp_path)) == expected
    assert report(spark, sf001) == {k: v for k, v in expected.items() if k[0] != "made"}


def form(text: str) -> str:
    text = re.sub(r"/\*.*?\*/", " ", text, flags=re.S)
    text = re.sub("'[^']*'", "?", text)
    text = re.sub(r"[0-9]+", lambda m: m[0] if re.search("[A-Za-z_]", text[max(0, m.start() - 1) : m.start()] + text[m.end() : m.end() + 1]) else "?", text)
    text = re.sub(r"[?,. \t\n\r]+", lambda m: re.sub(r"\?.*\?", "?", m[0], flags=re.S), text)
    return re.sub(r"[ \t\n\r]+", " ", re.sub("[A-Z]", lambda m: m[0].lower(), text)).strip(" ")


def test_statement_forms(spark, sf001):
    texts = {"SELECT * FROM t1 WHERE a IN (1, 2.5,\n'x') AND É=''": "select * from t1 where a in (?) and É=?", "/* 7 */ a1 1a 10 /*": "a1 1a ? /*",
             "x = 'open": "x = 'open", "?, ?. ,": "?. ,", "": "", "a  \t b": "a  b"}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", O.statement_form(F.col("t")).alias("form")).collect()
    assert {r.t: r.form for r in found} == texts == {t: form(t) for t in texts}
    rows = duckdb.sql(f"SELECT DISTINCT ON (source_id, ts, id) source_id, time, info FROM '{sf001}/processes.parquet' WHERE info IS NOT NULL AND command <> 'Sleep'").fetchall()
    groups = defaultdict(list)
    for source, seconds, info in rows:
        groups[form(info)].append((source, seconds))
    expected = {f: (len(g), len({s for s, _ in g}), max((t for _, t in g if t is not None), default=None)) for f, g in groups.items()}
    assert {r.statement: (r.sightings, r.servers, r.longest_time) for r in O.statement_profile(spark, sf001).collect()} == expected
