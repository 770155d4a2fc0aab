"""Jobs that write tables: what they store, and that a repeated run changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import alerts as AJ
from fleetgauge.jobs import rates as R
from fleetgauge.jobs import rollups as RJ
from fleetgauge.operators.rollups import samples_to_fill
from fleetgauge.sources.store import write_partitioned
from fleetgauge.sources.tables import read_table


def rows(df):
    return sorted(df.collect(), key=str)


def test_retention_drops_old_samples_and_their_alerts(spark, sf001, tmp_path):
    store, log, out, again = (str(tmp_path / n) for n in ("store", "log", "out", "again"))
    snaps = R.snapshots(spark, sf001).select("source_id", "id", "ts", "questions")
    write_partitioned(snaps, store)
    firings = AJ.rule_firings(spark, sf001)
    assert AJ.record_firings(spark, firings, log) == firings.count() and AJ.record_firings(spark, firings, log) == 0
    R.apply_retention(spark, store, log, out)
    oldest = snaps.agg(F.max("ts") - F.expr("INTERVAL 182 DAYS")).first()[0]
    kept = snaps.where(F.col("ts") >= F.lit(oldest))
    assert rows(spark.read.parquet(f"{out}/samples").drop("day")) == rows(kept)
    first = {r.source_id: r.ts for r in kept.groupBy("source_id").agg(F.min("ts").alias("ts")).collect()}
    expected = [r for r in firings.collect() if r.source_id in first and r.ts >= first[r.source_id]]
    columns = ["source_id", "ts", "alert_condition_id", "id"]
    assert rows(spark.read.parquet(f"{out}/alert-log").select(columns)) == sorted(expected, key=str)
    R.apply_retention(spark, f"{out}/samples", f"{out}/alert-log", again)
    for name in ("samples", "alert-log"):
        assert rows(spark.read.parquet(f"{again}/{name}").select(*columns[:2])) == rows(spark.read.parquet(f"{out}/{name}").select(*columns[:2]))


def test_refresh_brings_the_stored_rollup_up_to_date(spark, sf001, tmp_path):
    path, snaps = str(tmp_path / "hours"), R.snapshots(spark, sf001)
    store, batch = (snaps.where(f"ts {sign} '2026-03-06 10:30:00'") for sign in ("<", ">="))
    write_partitioned(RJ.rollup_table(store, "hour"), path)
    for _ in range(2):
        assert RJ.refresh_table(spark, store, batch, path) > 0
        assert rows(spark.read.parquet(path).select(RJ.STORED_ROLLUP)) == rows(RJ.rollup_table(snaps, "hour"))


@pytest.mark.parametrize("grain", ["hour", "day"])
def test_missing_buckets_are_filled_from_few_samples(spark, sf001, tmp_path, grain):
    path, snaps = str(tmp_path / grain), R.snapshots(spark, sf001)
    whole = RJ.rollup_table(snaps, grain)
    source = whole.agg(F.max("source_id")).first()[0]
    lost = f"to_date(ts) IN ('2026-01-07', '2026-01-08') AND hour(ts) % 3 = 0 OR source_id = '{source}' AND ts >= '2026-02-01'"
    stored = whole.where(f"NOT ({lost})")
    write_partitioned(stored, path, RJ.ROLLUP_PARTITION[grain])
    assert samples_to_fill(snaps, stored, grain).count() < snaps.count() / 4
    assert RJ.fill_table(spark, snaps, grain, path, ["new_metric"]) == whole.where(lost).count() > 0
    assert RJ.fill_table(spark, snaps, grain, path, ["new_metric"]) == 0
    table = spark.read.option("mergeSchema", True).parquet(path)
    assert rows(table.select(whole.columns)) == rows(whole)
    assert table.where("new_metric IS NOT NULL OR new_metric_diff IS NOT NULL").count() == 0


def test_digest_board_and_history_agree_with_the_alerts(spark, sf001):
    state = AJ.state(spark, sf001)
    notices, firings = rows(state.notices()), rows(state.firings())
    messages = {(r.source_id, r.ts): r for r in AJ.alert_digest(spark, sf001).collect()}
    assert set(messages) == {(n.source_id, n.ts) for n in notices}
    for (source, ts), m in messages.items():
        own = [n for n in notices if (n.source_id, n.ts) == (source, ts)]
        opened, resolved = m.message.split("--")[0], m.message.split("--")[1]
        assert m.open_alerts == sum(n.kind == "firing" for n in own) == opened.count(" minutes, since ")
        assert m.resolved_alerts == len(own) - m.open_alerts == resolved.count("resolved: ")
    pending = {r.source_id for r in AJ.pending_alerts(spark, sf001).collect()}
    extra = {r.source_id: r.message for r in AJ.alert_digest(spark, sf001, force=True).collect() if (r.source_id, r.ts) not in messages}
    assert set(extra.values()) <= {"all clear: no open alerts"} and not pending & set(extra)
    latest = {(r.source_id, r.ts_latest) for r in R.latest_sample(spark, sf001).select("source_id", "ts_latest").collect()}
    assert set(extra) == {s for s, ts in latest if s not in pending and (s, ts) not in messages}

    board = AJ.alert_board(spark, sf001).collect()
    sources = {r.source_id for r in read_table(spark, sf001, "sources").collect()}
    assert {r.source_id for r in board if r.status == "ok"} == sources - pending
    assert {r.source_id for r in board if r.status != "ok"} == sources & pending
    history = sorted(AJ.alert_history(spark, sf001).collect(), key=lambda r: r.seq)
    assert [r.seq for r in history] == list(range(1, len(firings) + 1))
    assert [(r.ts, r.source_id, r.alert_condition_id) for r in history] == sorted((r.ts, r.source_id, r.alert_condition_id) for r in firings)
