"""Session settings the operators rely on.

Buckets (hour, day, weekday) are defined in UTC, so jobs pin the session
time zone.  Lineage cuts and staged rewrites go to the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; raises when the cluster names none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for lineage cuts")
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a staged table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetgauge-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable checkpoint)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def build_session(master: str = "local[*]", app: str = "fleetgauge", shuffle_partitions: int = 8,
                  checkpoint: str | None = None, extra: dict | None = None,
                  driver_memory: str = "4g") -> SparkSession:
    """A session with the settings the library expects (AQE on, UTC, UI off)."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint:
        b = b.config("spark.checkpoint.dir", checkpoint)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several branches of a job.

    With a shared checkpoint folder the result is checkpointed there (a
    reliable lineage cut that survives executor loss); without one it is
    persisted to executor memory and disk.
    """
    from pyspark import StorageLevel

    try:
        checkpoint_dir(df.sparkSession)
    except RuntimeError:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        return out
    return cut_lineage(df)
