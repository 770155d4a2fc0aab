"""Store writes: idempotent appends, bucket replacement, retention and schema evolution."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from fleetgauge.jobs.ingest import add_metric_columns
from fleetgauge.sources.store import append_new, purge_alert_log, purge_snapshots, replace_buckets, write_partitioned

# Made-up samples for the test.
SCHEMA = "source_id string, id long, ts timestamp, questions long"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_append_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "log")
    df = spark.createDataFrame(
        [("a", 1, datetime(2026, 1, 1, 0, 0), 10), ("a", 1, datetime(2026, 1, 1, 0, 0), 10), ("b", 2, datetime(2026, 1, 2), 5)],
        SCHEMA,
    )
    assert append_new(spark, df, path, ["source_id", "id"], by="day") == 2
    assert append_new(spark, df, path, ["source_id", "id"], by="day") == 0
    assert spark.read.parquet(path).count() == 2


def test_append_writes_its_rows_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="store-"), "samples")
    first = [("a", 5, datetime(2026, 1, 1), 1), ("a", 3, datetime(2026, 1, 1), 2), ("b", 4, datetime(2026, 1, 2), 3)]
    again = [("a", 1, datetime(2026, 1, 1), 4), ("b", 6, datetime(2026, 1, 2, 1), 5)]
    assert append_new(spark, spark.createDataFrame([], SCHEMA), path, ["source_id", "ts"], by="day") == 0
    assert append_new(spark, spark.createDataFrame(first, SCHEMA), path, ["source_id", "ts"], by="day") == 2
    assert append_new(spark, spark.createDataFrame(again, SCHEMA), path, ["source_id", "ts"], by="day") == 1
    assert _rows(spark.read.parquet(path), ["id", "questions"]) == [(3, 2), (4, 3), (6, 5)]
    assert os.listdir(os.path.dirname(path)) == ["samples"]  # no second copy was written beside the table


def test_replace_buckets_rewrites_only_touched_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rollup-"), "hourly")
    old = spark.createDataFrame(
        [("a", 1, datetime(2026, 1, 1, 0), 10), ("a", 2, datetime(2026, 1, 1, 1), 20), ("a", 3, datetime(2026, 1, 2, 0), 30)],
        SCHEMA,
    )
    write_partitioned(old, path, "day")
    untouched = os.path.join(path, "day=2026-01-02")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    fresh = spark.createDataFrame([("a", 9, datetime(2026, 1, 1, 1), 99)], SCHEMA)
    replace_buckets(spark, path, fresh)
    got = _rows(spark.read.parquet(path), ["source_id", "ts", "id", "questions"])
    assert got == [("a", datetime(2026, 1, 1, 0), 1, 10), ("a", datetime(2026, 1, 1, 1), 9, 99), ("a", datetime(2026, 1, 2, 0), 3, 30)]
    after = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    assert before == after


def test_purge_keeps_boundary_and_drops_expired_partitions(spark):
    base = tempfile.mkdtemp(prefix="purge-")
    store, out = os.path.join(base, "store"), os.path.join(base, "kept")
    rows = [("a", 1, datetime(2025, 1, 1), 1), ("a", 2, datetime(2025, 7, 5), 2), ("a", 3, datetime(2026, 1, 3), 3),
            ("b", 4, datetime(2025, 1, 2), 4)]
    write_partitioned(spark.createDataFrame(rows, SCHEMA), store, "day")
    kept = purge_snapshots(spark, store, out, days=182)
    # newest is 2026-01-03; the cutoff 2025-07-05 is kept (boundary kept).
    assert _rows(kept, ["id"]) == [(2,), (3,)]
    assert not any(d.startswith("day=2025-01") for d in os.listdir(out))
    log = spark.createDataFrame([("a", 1, 1, datetime(2025, 1, 1)), ("a", 1, 2, datetime(2025, 7, 5))],
                                "source_id string, alert_condition_id int, id long, ts timestamp")
    assert _rows(purge_alert_log(log, kept.drop("day")), ["id"]) == [(2,)]


def test_new_columns_are_added_never_dropped(spark):
    df = spark.createDataFrame([("a", 1, datetime(2026, 1, 1), 1)], SCHEMA)
    out = add_metric_columns(df, ["questions", "innodb_new_counter"])
    assert out.columns == ["source_id", "id", "ts", "questions", "innodb_new_counter"]
    assert out.select(F.col("innodb_new_counter").isNull()).first()[0]


def test_evolve_adds_drops_orphans_and_retypes(spark):
    from fleetgauge.operators.schema_evolution import evolve

    df = spark.createDataFrame([("a", 1, 5, 7, 8, 9)], "source_id string, id long, threads_connected int, custom_1 long, custom_2 long, custom_2_time long")
    out, changes = evolve(df, ["new_status"], custom_ids=[1])
    assert out.columns == ["source_id", "id", "threads_connected", "custom_1", "new_status"]
    assert changes == {"added": ["new_status"], "dropped": ["custom_2", "custom_2_time"], "retyped": ["threads_connected"]}
    assert dict(out.dtypes)["threads_connected"] == "bigint"


def test_a_store_of_two_releases_reads_as_one(spark, tmp_path):
    from fleetgauge.operators import schema_evolution as S

    old = spark.sql("SELECT 'a' source_id, timestamp'2026-01-01' ts, CAST(7 AS DECIMAL(20,0)) threads_running, 1L custom_2, 5L custom_8")
    new = spark.sql("SELECT 'b' source_id, timestamp'2026-02-01' ts, 9L threads_running")
    folders = [str(tmp_path / "old"), str(tmp_path / "new")]
    write_partitioned(old, folders[0])
    write_partitioned(new, folders[1])
    schema = S.upgraded_schema([old.schema, new.schema], ["com_new"], [2])
    after = S.upgrade_folders(spark, folders, schema, str(tmp_path / "again"))
    assert after[1] == folders[1] != after[0] and S.upgrade_folders(spark, after, schema, str(tmp_path / "again")) == after
    columns = ["source_id", "threads_running", "custom_2", "custom_2_time", "com_new"]
    assert _rows(S.read_folders(spark, after, schema), columns) == [("a", 7, 1, None, None), ("b", 9, None, None, None)]
    changes = {r.column_name: (r.action, r.column_type, r.filled) for r in S.describe_upgrade([old, new], schema).collect()}
    assert changes["threads_running"] == ("retyped", "bigint", 2) and changes["custom_8"] == ("dropped", None, None)
    assert changes["custom_2"] == ("kept", "bigint", 1) and changes["com_new"] == ("added", "bigint", 0)
    assert S.add_to_rollup(new, ["com_new"]).columns == [*new.columns, "com_new", "com_new_diff", "com_new_psec"]


def test_rollup_and_store_tables_round_trip(spark, sf001):
    from fleetgauge.jobs import rates as R
    from fleetgauge.jobs import rollups as RJ

    base = tempfile.mkdtemp(prefix="tables-")
    RJ.write_hourly_rollup(spark, sf001, os.path.join(base, "hourly"))
    RJ.write_daily_rollup(spark, sf001, os.path.join(base, "daily"))
    RJ.write_deduplicated_store(spark, sf001, os.path.join(base, "store"))
    assert any(d.startswith("day=") for d in os.listdir(os.path.join(base, "hourly")))
    assert any(d.startswith("month=") for d in os.listdir(os.path.join(base, "daily")))
    hourly = spark.read.parquet(os.path.join(base, "hourly")).drop("day")
    assert hourly.count() == RJ.hourly_rollup(spark, sf001).count()
    store = spark.read.parquet(os.path.join(base, "store"))
    assert store.count() == R.dedupe_snapshots(spark, sf001).count()
    # Deduplicating the written store again changes nothing.
    again = store.groupBy("source_id", "ts").count().filter("count > 1").count()
    assert again == 0


def test_append_keeps_the_first_stored_of_equal_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="first-"), "store")
    rows = [(f"s{k}", 10 * k + i, datetime(2026, 1, 1), 100 * i) for k in range(50) for i in (3, 1, 2)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert append_new(spark, df, path, ["source_id", "ts"], by="day") == 50
    assert append_new(spark, df, path, ["source_id", "ts"], by="day") == 0
    assert all(i % 10 == 1 for (i,) in _rows(spark.read.parquet(path), ["id"]))


def test_a_day_is_written_by_many_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="spread-"), "store")
    df = spark.range(20_000).selectExpr("'a' source_id", "id", "timestamp_seconds(1767225600 + id) ts", "id questions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_partitioned(df, path, "day")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len([f for f in os.listdir(os.path.join(path, "day=2026-01-01")) if f.endswith(".parquet")]) > 1
