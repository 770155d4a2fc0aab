"""Schema evolution of the sample store and its rollups.

New metrics are added as NULL columns; columns of user metrics
(``custom_N``, ``custom_N_time``) whose definition no longer exists are
dropped; signed metrics are retyped to signed 64-bit.  Other columns are
never dropped, so rollups only gain columns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.schema import SIGNED_METRICS
from fleetgauge.sources.store import write_partitioned

CUSTOM_COLUMN = re.compile(r"^custom_(\d+)(_time)?$")


def evolve(df: DataFrame, new_metrics: Sequence[str], custom_ids: Iterable[int]) -> tuple[DataFrame, dict]:
    """The evolved frame and the changes made: ``{"added": [...], "dropped": [...], "retyped": [...]}``."""
    keep_ids = {int(i) for i in custom_ids}
    dropped = [c for c in df.columns if (m := CUSTOM_COLUMN.match(c)) and int(m.group(1)) not in keep_ids]
    added = [m for m in dict.fromkeys(new_metrics) if m not in df.columns]
    retyped = [
        f.name for f in df.schema.fields
        if f.name in SIGNED_METRICS and not isinstance(f.dataType, (T.LongType, T.DecimalType))
    ]
    cols = []
    for c in df.columns:
        if c in dropped:
            continue
        cols.append(F.col(c).cast("long").alias(c) if c in retyped else F.col(c))
    out = df.select(*cols, *[F.lit(None).cast("long").alias(m) for m in added])
    return out, {"added": added, "dropped": dropped, "retyped": retyped}


def upgraded_schema(stored: Sequence[T.StructType], new_metrics: Iterable[str], custom_ids: Iterable[int]) -> T.StructType:
    """The schema that a store written with several ``stored`` schemas, oldest first, gets by an upgrade.

    Every column has the type of its newest files.  New metrics and the two
    columns of every user metric are added as bigint, and columns of user
    metrics that no longer exist are dropped.
    """
    keep_ids = {int(i) for i in custom_ids}
    types = {f.name: f.dataType for schema in stored for f in schema}
    types = {n: t for n, t in types.items() if not (m := CUSTOM_COLUMN.match(n)) or int(m.group(1)) in keep_ids}
    user_metrics = [f"custom_{i}{suffix}" for i in sorted(keep_ids) for suffix in ("", "_time")]
    for name in [*new_metrics, *user_metrics]:
        types.setdefault(name, T.LongType())
    return T.StructType([T.StructField(n, t) for n, t in types.items()])


def conform(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with exactly the columns and types of ``schema``; columns they lack are NULL."""
    have = set(rows.columns)
    return rows.select(*((F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


def describe_upgrade(generations: Sequence[DataFrame], schema: T.StructType) -> DataFrame:
    """What an upgrade to ``schema`` does to each column, its type afterwards, and how many stored rows fill it."""
    before: dict[str, set] = {}
    for rows in generations:
        for f in rows.schema:
            before.setdefault(f.name, set()).add(f.dataType)
    whole = reduce(DataFrame.unionByName, (conform(rows, schema) for rows in generations))
    counts = whole.agg(*(F.count(f.name).alias(f.name) for f in schema)).first()
    report = [
        (f.name, "added" if f.name not in before else "kept" if before[f.name] == {f.dataType} else "retyped", f.dataType.simpleString(), counts[f.name])
        for f in schema
    ]
    report += [(name, "dropped", None, None) for name in before if name not in schema.names]
    return whole.sparkSession.createDataFrame(report, "column_name string, action string, column_type string, filled long")


def upgrade_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType, rewritten: str) -> list[str]:
    """The folders to read the store from after an upgrade, by ``read_folders``.

    A missing or surplus column needs no new file.  Only a folder in which a
    column has another type is written again, below ``rewritten``; the next
    upgrade to the same schema writes nothing.
    """
    wanted, after = {f.name: f.dataType for f in schema}, []
    for folder in folders:
        rows = spark.read.parquet(folder)
        if any(wanted.get(f.name, f.dataType) != f.dataType for f in rows.schema):
            folder = f"{rewritten.rstrip('/')}/{uuid.uuid4().hex}"
            write_partitioned(conform(rows, schema), folder)
        after.append(folder)
    return after


def read_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    """All folders as one table; only the columns that a query asks for are read."""
    return reduce(DataFrame.unionByName, (spark.read.schema(schema).parquet(folder) for folder in folders))


def add_to_rollup(rollup: DataFrame, new_metrics: Iterable[str]) -> DataFrame:
    """A rollup table with the value, delta and rate of each new metric as NULL; it loses no column."""
    fields = [(f"{m}{suffix}", kind) for m in new_metrics for suffix, kind in (("", "long"), ("_diff", "long"), ("_psec", "double"))]
    return rollup.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in fields if name not in rollup.columns))
