"""Writing the sample store, rollup tables, alert log and outboxes as Parquet.

No table format is assumed, only partitioned Parquet directories:

* appends are idempotent: rows whose key already exists are dropped before
  ``mode("append")``, so a replay adds nothing;
* refreshes replace whole partitions with dynamic partition overwrite, and
  the replacement is first staged in the shared checkpoint folder so the
  job never reads a partition it is overwriting;
* purges write the surviving rows to a new location; expired day
  partitions are simply not read (partition pruning) and not written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

PARTITION_EXPR = {
    "day": lambda ts: F.date_format(ts, "yyyy-MM-dd"),
    "month": lambda ts: F.date_format(ts, "yyyy-MM"),
}


def with_partition(df: DataFrame, by: str, ts: str = "ts") -> DataFrame:
    return df.withColumn(by, PARTITION_EXPR[by](F.col(ts)))


def write_partitioned(df: DataFrame, path: str, by: str = "day", mode: str = "overwrite", ts: str = "ts") -> None:
    """Write ``df`` as Parquet partitioned by the UTC day or month of ``ts``.

    Rows are dealt out by ranges of time, so each task writes few files, and
    a day or month of the whole fleet spreads over many tasks.
    """
    out = with_partition(df, by, ts)
    out.repartitionByRange(by, ts).write.mode(mode).partitionBy(by).parquet(path)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str], by: str | None = None) -> int:
    """Append rows of ``df`` whose ``key`` is not yet stored; returns rows appended.

    A batch that repeats itself or a replay of an earlier batch adds nothing.
    Of rows with one key the least by ``id`` (by all columns where there is no ``id``) is kept.  With ``by`` (a day or
    month partition of ``ts``) and ``ts`` in the key, only the stored
    partitions the new rows fall into are read.

    The stored keys go through the same shuffle as the new rows, which also
    deals them out by time, so wide rows are moved and written once and each
    task writes few files.  ``df`` is read several times: a costly one should
    be materialized.
    """
    order = ["id"] if "id" in df.columns and "id" not in key else [c for c in df.columns if c not in key]
    rows, together = df.withColumn("_stored", F.lit(False)), list(key)
    dated = by is not None and "ts" in key
    if exists(spark, path):
        stored = spark.read.parquet(path)
        if dated:
            stored = stored.filter(F.col(by).isin([r[0] for r in with_partition(df.select("ts"), by).select(by).distinct().collect()]))
        rows = rows.unionByName(stored.select(*key).dropna().withColumn("_stored", F.lit(True)), allowMissingColumns=True)
    elif df.isEmpty():
        return 0
    if by:
        rows = with_partition(rows, by).repartitionByRange(by, "ts")
    if dated:
        together.append(by)  # the same groups, but the rows can stay where they are
    first = Window.partitionBy(*together).orderBy(F.desc("_stored"), *order or key)
    new = rows.withColumn("_n", F.row_number().over(first)).where("_n = 1 AND NOT _stored").drop("_n", "_stored")
    appended = Observation()
    writer = new.observe(appended, F.count(F.lit(1)).alias("n")).write.mode("append")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return appended.get["n"]


def _staging_path(path: str) -> str:
    """A fresh folder beside ``path`` (same shared storage) for staging a write."""
    return f"{path.rstrip('/')}.staging/{uuid.uuid4().hex}"


def _remove(spark: SparkSession, staged: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(staged)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def replace_buckets(spark: SparkSession, path: str, refreshed: DataFrame, key: Sequence[str] = ("source_id", "ts"),
                    by: str = "day") -> None:
    """Replace the rows of ``refreshed`` buckets in a partitioned rollup table.

    Only partitions that hold a refreshed bucket are rewritten (dynamic
    partition overwrite); every other partition keeps its files.  Inside a
    rewritten partition, untouched buckets are carried over unchanged.
    """
    fresh = with_partition(refreshed, by)
    touched = fresh.select(by).distinct()
    stored = spark.read.parquet(path)
    keep = stored.join(touched, by, "left_semi").join(fresh.select(*key), list(key), "left_anti")
    merged = keep.unionByName(fresh.select(*stored.columns))
    staged = _staging_path(path)
    merged.write.partitionBy(by).parquet(staged)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.read.parquet(staged).write.mode("overwrite").partitionBy(by).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    _remove(spark, staged)


def purge_snapshots(spark: SparkSession, store_path: str, out_path: str, days: int = 182) -> DataFrame:
    """Write the samples that retention keeps (``ts >= newest - days``) to ``out_path``.

    The store is partitioned by day, so the filter prunes expired day
    partitions at the scan and only the boundary day is filtered by row.
    Returns the kept rows as read back from ``out_path``.
    """
    if days < 1:
        raise ValueError("retention must keep at least one day")
    store = spark.read.parquet(store_path)
    as_of = store.agg(F.max("ts")).scalar()
    cutoff = as_of - F.expr(f"INTERVAL {days} DAYS")
    kept = store.filter((F.col("day") >= F.date_format(cutoff, "yyyy-MM-dd")) & (F.col("ts") >= cutoff)) \
        if "day" in store.columns else store.filter(F.col("ts") >= cutoff)
    cols = [c for c in kept.columns if c != "day"]
    write_partitioned(kept.select(*cols), out_path, "day")
    return spark.read.parquet(out_path)


def purge_alert_log(alert_log: DataFrame, kept_snapshots: DataFrame) -> DataFrame:
    """Alert log rows whose sample is not older than the source's oldest kept sample."""
    oldest = kept_snapshots.groupBy("source_id").agg(F.min("ts").alias("_oldest"))
    return alert_log.join(oldest, "source_id").filter(F.col("ts") >= F.col("_oldest")).drop("_oldest")
