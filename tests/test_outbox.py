"""Corrections of the notice outbox."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgauge.jobs import alerts as AJ
from fleetgauge.sources.tables import read_table

COLUMNS = ["source_id", "alert_condition_id", "ts", "kind", "ts_start", "elapsed_minutes", "error_level"]


def rows(df):
    return sorted(df.select(*COLUMNS).collect(), key=str)


def test_late_samples_correct_the_outbox_once(spark, sf001, tmp_path):
    snaps, rules, sources = (read_table(spark, sf001, n) for n in ("snapshots", "rules", "sources"))
    path = str(tmp_path / "outbox")
    early = AJ.evaluate(snaps.where("id % 20 <> 0"), rules, sources).notices()
    due = AJ.evaluate(snaps, rules, sources).notices()
    AJ.correct_outbox(spark, early, path)
    done = AJ.correct_outbox(spark, due, path)
    stored = spark.read.parquet(path)
    assert rows(stored.where("NOT withdrawn")) == rows(due)
    old, new = {r[:4] for r in rows(early)}, {r[:4] for r in rows(due)}
    assert {r[:4] for r in rows(stored.where("withdrawn"))} == old - new
    assert done["withdrawn"] == len(old - new) > 0 and done["added"] == len(new - old) > 0
    assert set(AJ.correct_outbox(spark, due, path)) == {"kept"}

    query = AJ.correct_alert_notices(spark, sf001)
    assert {r["status"]: r["count"] for r in query.groupBy("status").count().collect()} == done
    assert rows(query.where("status <> 'withdrawn'")) == rows(due)
    changed = query.where("status = 'changed'").join(early.withColumnsRenamed({"ts_start": "was", "elapsed_minutes": "minutes"}), COLUMNS[:4])
    assert changed.where(F.col("was").eqNullSafe(F.col("ts_start")) & F.col("minutes").eqNullSafe(F.col("elapsed_minutes"))).count() == 0
