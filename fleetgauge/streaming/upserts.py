"""A keyed table that a stream in update mode keeps current, as plain Parquet.

Each micro-batch writes its changed rows to a folder of its own, so a repeated
batch replaces itself.  After ``ERA`` batches a new era starts with the whole
table as it stands, and readers need no folder of an earlier era: what they
read does not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.sources.store import exists

ERA = 20
START = -1  # the batch number of an era's first table


def _folder(path: str, era: int, batch_id: int) -> str:
    return f"{path}/era={era}/batch={batch_id}"


def write_changed(rows: DataFrame, batch_id: int, path: str, key: Sequence[str], era: int = ERA) -> None:
    """Store the changed ``rows`` of one micro-batch."""
    spark, now = rows.sparkSession, batch_id // era
    if now and not exists(spark, f"{_folder(path, now, START)}/_SUCCESS"):
        current(spark, path, key, now - 1).write.mode("overwrite").parquet(_folder(path, now, START))
    rows.write.mode("overwrite").parquet(_folder(path, now, batch_id))


def newest_era(spark: SparkSession, path: str) -> int:
    """The last era whose first table is complete."""
    era = 0
    while exists(spark, f"{_folder(path, era + 1, START)}/_SUCCESS"):
        era += 1
    return era


def current(spark: SparkSession, path: str, key: Sequence[str], era: int | None = None) -> DataFrame:
    """The latest row of every key."""
    era = newest_era(spark, path) if era is None else era
    rows = spark.read.parquet(f"{path}/era={era}")
    values = [c for c in rows.columns if c not in (*key, "batch")]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("_row")).select(*key, "_row.*")
