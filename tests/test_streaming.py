"""The collection cycle fed in parts, with late samples, against the batch jobs over all samples."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import alerts as AJ
from fleetgauge.jobs import rates as R
from fleetgauge.jobs import rollups as RJ
from fleetgauge.plans.report import indicators_for_names
from fleetgauge.schema import MetricSchema
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming import changes, cycle, episodes, upserts

LATE = "id % 17 = 0"
RATE = ["source_id", "ts", "ts_diff_seconds", "questions_diff", "questions_psec"]


def rows(df, columns=None):
    df = df.select(*columns) if columns else df
    return sorted(df.collect(), key=str)


@pytest.fixture(scope="module")
def fed(spark, sf001, tmp_path_factory):
    """A store of the last weeks, fed in four runs; some samples of each part come with the next one."""
    root = str(tmp_path_factory.mktemp("cycle"))
    data = f"{root}/tables"
    snaps = R.snapshots(spark, sf001).where("ts >= '2026-02-14'")
    snaps.write.parquet(f"{data}/snapshots.parquet")
    for name in ("rules", "sources", "processes", "custom_queries"):
        read_table(spark, sf001, name).write.parquet(f"{data}/{name}.parquet")
    snaps, sessions = (read_table(spark, data, n) for n in ("snapshots", "processes"))
    job = cycle.Cycle(f"{root}/out", *(read_table(spark, data, n) for n in ("rules", "sources", "custom_queries")), lateness=9 * 86400)
    for table, folder in ((snaps, "samples"), (sessions, "sessions")):
        table.limit(0).write.parquet(f"{root}/{folder}")
    samples = spark.readStream.schema(snaps.schema).parquet(f"{root}/samples")
    lists = spark.readStream.schema(sessions.schema).parquet(f"{root}/sessions")
    cuts = ["2026-02-14", "2026-02-22", "2026-03-01", "2026-03-06", "2026-04-01", "2026-05-01"]
    withdrawn = 0
    for before, start, end in zip([cuts[0], *cuts], cuts, cuts[1:]):
        part = snaps.where((F.col("ts") >= start) & (F.col("ts") < end) & ~F.expr(LATE))
        part.union(snaps.where((F.col("ts") >= before) & (F.col("ts") < start) & F.expr(LATE))).write.mode("append").parquet(f"{root}/samples")
        sessions.where((F.col("ts") >= start) & (F.col("ts") < end)).write.mode("append").parquet(f"{root}/sessions")
        job.run(samples, lists)
    job.run(samples, lists)  # nothing new
    return job, data


def test_rates_and_rollups_equal_batch(spark, fed):
    job, data = fed
    assert rows(cycle.current_rates(spark, job.root), RATE) == rows(R.sample_rates(spark, data), RATE)
    buckets = cycle.current_rollups(spark, job.root).withColumnRenamed("bucket", "ts")
    assert rows(buckets.where("grain = 'hour'"), RATE) == rows(RJ.hourly_rollup(spark, data), RATE)
    assert rows(buckets.where("grain = 'day'"), RATE) == rows(RJ.daily_rollup(spark, data), RATE)


def test_episodes_and_notices_equal_batch(spark, fed):
    job, data = fed
    expected = AJ.state(spark, data)
    assert rows(cycle.current_episodes(spark, job.root)) == rows(expected.episodes())
    outbox = cycle.outbox(spark, job.root, job.rules)
    notices = ["source_id", "alert_condition_id", "ts", "kind", "ts_start", "elapsed_minutes", "error_level"]
    assert rows(outbox.where("NOT withdrawn"), notices) == rows(expected.notices(), notices)
    assert outbox.where("withdrawn").count() > 0
    firings = ["source_id", "ts", "alert_condition_id", "id"]
    assert rows(cycle.alert_log(spark, job.root), firings) == rows(expected.firings(), firings)


def test_store_keeps_the_retention_and_user_metrics(spark, fed):
    job, data = fed
    stored = cycle.stored_samples(spark, job.root)
    assert stored.count() == R.dedupe_snapshots(spark, data).count()
    newest = stored.agg(F.max("ts")).first()[0]
    recent = cycle.stored_samples(spark, job.root, 3)
    assert recent.where(F.col("ts") < F.lit(newest) - F.expr("INTERVAL 3 DAYS")).count() == 0 < recent.count()
    values = spark.read.parquet(f"{job.root}/user-metrics")
    assert values.count() == read_table(spark, data, "processes").select("source_id", "ts").distinct().count()
    assert values.where("custom_1 IS NOT NULL AND custom_1_time >= 0").count() > 0


def test_upserts_read_one_era(spark, tmp_path):
    path = str(tmp_path)
    for batch in range(7):
        changed = spark.createDataFrame([("all", batch), (f"k{batch}", batch)], "k string, v int")
        upserts.write_changed(changed, batch, path, ["k"], era=3)
        upserts.write_changed(changed, batch, path, ["k"], era=3)  # a repeated batch replaces itself
    assert rows(upserts.current(spark, path, ["k"])) == sorted([("all", 6), *((f"k{b}", b) for b in range(7))], key=str)
    assert upserts.newest_era(spark, path) == 2


class Saved:
    """The state of one source."""

    value = None
    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def update(self, value):
        self.value = value


def test_pairs_leave_a_busy_source_in_parts():
    """Made-up samples, a minute apart."""
    state, n = Saved(), 2 * changes.CHUNK + 5
    at = [60_000_000 * i for i in range(n)]
    new = pd.DataFrame({"source_id": "a", "id": range(n), "at": at, "sample": [json.dumps({"0": i}) for i in range(n)]})
    parts = list(changes.pairing(["questions"], 3600)(("a",), iter([new[n // 2:], new[:n // 2]]), state))
    assert max(map(len, parts)) <= changes.CHUNK
    found = pd.concat(parts)
    assert found["at"].tolist() == at[1:] and found["before"].tolist() == at[:-1] and set(found["change"]) == {1}

    late = pd.DataFrame({"source_id": "a", "id": [n], "at": [at[-1] - 1], "sample": ['{"1": 7}']})
    found = pd.concat(changes.pairing(["uptime", "questions"], 3600)(("a",), iter([late]), state))  # restarted with another metric
    assert found[["at", "before", "late", "sample", "earlier", "change"]].values.tolist() == [
        [at[-1], at[-2], False, json.dumps({"1": n - 1}), json.dumps({"1": n - 2}), -1],
        [at[-1] - 1, at[-2], True, '{"1": 7}', json.dumps({"1": n - 2}), 1],
        [at[-1], at[-1] - 1, False, json.dumps({"1": n - 1}), '{"1": 7}', 1],
    ]


def test_notices_leave_a_busy_source_in_parts():
    """Made-up report rows, on each of which a repetitive rule fires."""
    n = 2 * episodes.CHUNK + 5
    rows = pd.DataFrame({"at": [60_000_000 * i for i in range(n)], "fired": "[1]", "change": 1})
    parts = list(episodes.tracking({1: (0, True)}, 3600)(("a",), iter([rows]), Saved()))
    assert max(map(len, parts)) <= episodes.CHUNK
    found = pd.concat(parts)
    assert found["kind"].value_counts().to_dict() == {"firing": n, "episode": 1}
    assert found.loc[found["kind"] == "episode", "firings"].tolist() == [n]


def test_samples_carry_only_the_inputs_of_named_indicators(spark, sf001):
    schema = MetricSchema.from_frame(read_table(spark, sf001, "snapshots"))
    diffed, values, indicators = indicators_for_names(schema, {"os_loadavg", "created_disk_tmp_tables_percent", "questions_psec"})
    assert sorted(diffed) == ["created_tmp_disk_tables", "created_tmp_tables", "questions"]
    assert values == ["os_loadavg_millis"] and set(indicators) == {"os_loadavg", "created_disk_tmp_tables_percent"}
