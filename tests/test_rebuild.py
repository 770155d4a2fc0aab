"""Stored rollup tables rebuilt after a purge."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetgauge.jobs import rollups as RJ
from fleetgauge.jobs.rates import snapshots


def test_rebuild_keeps_purged_history_and_repeats_without_change(spark, sf001, tmp_path):
    snaps = snapshots(spark, sf001)
    newest = snaps.agg(F.max("ts")).first()[0]
    remaining = snaps.where(F.col("ts") >= F.lit(newest) - F.expr("INTERVAL 182 DAYS"))
    for grain in ("hour", "day"):
        path, whole = str(tmp_path / grain), RJ.rollup_table(snaps, grain)
        failed = F.col("ts") >= F.lit(newest) - F.expr("INTERVAL 3 DAYS")
        RJ.write_partitioned(whole.where(~failed), path, RJ.ROLLUP_PARTITION[grain])
        before = spark.read.parquet(path).count()
        done = RJ.rebuild_table(spark, remaining, grain, path)
        stored = spark.read.parquet(path).select(*RJ.STORED_ROLLUP)
        assert done["added"] and done["kept"] and done["kept"] + done["rebuilt"] == before
        assert not stored.exceptAll(whole).head(1) and not whole.exceptAll(stored).head(1)
        files = sorted((f.name, f.stat().st_mtime_ns) for f in (tmp_path / grain).rglob("*.parquet"))
        assert RJ.rebuild_table(spark, remaining, grain, path).get("added", 0) == 0
        assert files == sorted((f.name, f.stat().st_mtime_ns) for f in (tmp_path / grain).rglob("*.parquet"))
