"""Reading the stored tables.

Every table is one Parquet dataset under a data directory, named after the
table.  ``read_snapshots`` adds the usual scan restrictions (time range and
source selection) as plain filters so Catalyst pushes them into the Parquet
scan (row-group skipping, and partition pruning when the store is
partitioned by day).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(
    spark: SparkSession,
    location: str,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    sources: list[str] | None = None,
    source_prefix: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Stored samples of chosen sources in ``[start, end)``.

    ``location`` is a Parquet dataset (a file or a directory partitioned by
    day).  Filters are expressed on the raw columns so they reach the scan.
    """
    df = spark.read.parquet(location)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    if sources is not None:
        cond = cond & F.col("source_id").isin(list(sources))
    if source_prefix is not None:
        cond = cond & F.col("source_id").startswith(source_prefix)
    df = df.filter(cond)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_snapshots_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Stored samples from a relational database, read in parallel ranges of ``id``.

    ``lower_id``/``upper_id`` only set the stride of the ``partitions``
    range queries; rows outside them are still read by the edge partitions.
    """
    return spark.read.jdbc(
        url, table, column="id", lowerBound=lower_id, upperBound=upper_id, numPartitions=partitions,
        properties=properties or {},
    )
