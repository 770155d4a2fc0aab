"""Sample pairing, restart-aware deltas, rates and change detection.

A sample is paired with the previous sample of its server (by time, after
dropping repeated ``(source_id, ts)`` rows, the least id kept).  Deltas
belong to the later sample; a server's first sample has no predecessor and
is not output.  Counters use the restart rule (a drop means the server
restarted and the delta is the new value); signed metrics use a plain
difference.  A NULL on either side gives a NULL delta.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import rate
from fleetgauge.operators.pairing import with_previous
from fleetgauge.schema import MetricSchema


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the least id per ``(source_id, ts)``; adds ``dropped``, the rows removed for that key.

    The window is partitioned by the full key, so it spreads evenly even
    when one source is very busy.
    """
    w = Window.partitionBy("source_id", "ts")
    wo = w.orderBy("id")
    return (
        snapshots.withColumn("_rn", F.row_number().over(wo))
        .withColumn("dropped", F.count(F.lit(1)).over(w) - 1)
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def pair_samples(snapshots: DataFrame, metrics: Sequence[str], keep_chunk: bool = False) -> DataFrame:
    """Deduplicated samples with ``prev_ts``, ``ts_diff_seconds`` and ``prev_<m>``.

    Only ``metrics`` are carried, so the Parquet scan reads just those columns.
    """
    metrics = list(dict.fromkeys(metrics))
    base = snapshots.select("source_id", "id", "ts", *metrics)
    paired = with_previous(base, metrics, dedupe_by="id", keep_chunk=keep_chunk)
    return paired.filter(F.col("prev_ts").isNotNull()).withColumn(
        "ts_diff_seconds", F.col("ts").cast("long") - F.col("prev_ts").cast("long")
    )


def counter_delta(cur: Column, prev: Column) -> Column:
    """Restart-aware delta: the current value after a drop, else the difference."""
    return F.when(cur < prev, cur).otherwise(cur - prev)


def signed_delta(cur: Column, prev: Column) -> Column:
    return cur - prev


def delta_column(schema: MetricSchema, m: str) -> Column:
    cur, prev = F.col(m), F.col(f"prev_{m}")
    return counter_delta(cur, prev) if schema.kind(m) == "counter" else signed_delta(cur, prev)


def sample_rates(
    snapshots: DataFrame,
    schema: MetricSchema | None = None,
    metrics: Sequence[str] | None = None,
    passthrough: Sequence[str] = (),
    keep_chunk: bool = False,
) -> DataFrame:
    """Per paired sample: ``ts_diff_seconds``, ``<m>_diff`` and ``<m>_psec``.

    ``metrics`` selects the differenced metrics (default: all counters and
    signed metrics); ``passthrough`` adds stored columns (values and
    parameters) of the current sample.  One ``select`` builds every column.
    """
    schema = schema or MetricSchema.from_frame(snapshots)
    diffed = list(metrics) if metrics is not None else list(schema.differenced)
    diffed = [m for m in diffed if schema.kind(m) != "parameter"]
    values = list(dict.fromkeys([*diffed, *passthrough]))
    paired = pair_samples(snapshots, values, keep_chunk=keep_chunk)
    return rates_of_pairs(paired, schema, diffed, values, ["_chunk"] if keep_chunk else [])


def rates_of_pairs(paired: DataFrame, schema: MetricSchema, diffed: Sequence[str], values: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Deltas and rates of samples that already carry ``prev_<m>``; ``keep`` names further columns to pass on."""
    out = [F.col(c) for c in ("source_id", "ts", "id", "ts_diff_seconds", *keep, *values)]
    for m in diffed:
        d = delta_column(schema, m)
        out.append(d.alias(f"{m}_diff"))
        out.append(rate(d, F.col("ts_diff_seconds")).alias(f"{m}_psec"))
    return paired.select(*out)


def stride_pairing(snapshots: DataFrame) -> DataFrame:
    """Pair each stored row with the row one auto-increment step lower.

    The predecessor of a row is the row of the same source whose id is
    ``id - step`` (step = ``auto_increment_increment`` if at least 1, else 1),
    so an id gap drops the next sample.  An equi-join on ``(source_id, id)``:
    the key is fine-grained, so a busy source is spread over all tasks.
    """
    step = F.when(F.col("auto_increment_increment") >= 1, F.col("auto_increment_increment")).otherwise(1)
    cur = snapshots.select(
        "source_id", "id", "ts", (F.col("id") - step.cast("long")).alias("prev_id")
    )
    prev = snapshots.select("source_id", F.col("id").alias("prev_id"), F.col("ts").alias("prev_ts"))
    return cur.join(prev, ["source_id", "prev_id"], "inner").select(
        "source_id",
        "id",
        "prev_id",
        "ts",
        "prev_ts",
        (F.col("ts").cast("long") - F.col("prev_ts").cast("long")).alias("ts_diff_seconds"),
    )


def parameter_changes(snapshots: DataFrame, schema: MetricSchema | None = None) -> DataFrame:
    """``(source_id, ts, variable_name, old_value, new_value)`` per changed parameter.

    One pairing pass carries every parameter; an array of structs is then
    exploded and filtered, so there is one scan and one shuffle whatever the
    number of parameters.  Changes into or out of NULL are not reported.
    """
    schema = schema or MetricSchema.from_frame(snapshots)
    params = list(schema.parameters)
    paired = pair_samples(snapshots, params)
    changes = F.array(
        *[
            F.struct(
                F.lit(p).alias("variable_name"),
                F.col(f"prev_{p}").alias("old_value"),
                F.col(p).alias("new_value"),
            )
            for p in params
        ]
    )
    return (
        paired.select("source_id", "ts", F.inline(changes))
        .filter(F.col("old_value").isNotNull() & F.col("new_value").isNotNull() & (F.col("old_value") != F.col("new_value")))
    )


def latest_sample(snapshots: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Per source: ``ts_latest``, ``id_latest`` (least id at that ts) and chosen values.

    A grouped ``max_by`` with partial aggregation: each task reduces its
    rows before the shuffle, so a busy source costs one row per task.
    """
    order = F.struct(F.col("ts"), (-F.col("id")).alias("nid"))
    picked = F.max_by(F.struct("id", "ts", *columns), order)
    return snapshots.groupBy("source_id").agg(picked.alias("_l")).select(
        "source_id",
        F.col("_l.id").alias("id_latest"),
        F.col("_l.ts").alias("ts_latest"),
        *[F.col(f"_l.{c}").alias(c) for c in columns],
    )


def restart_events(snapshots: DataFrame) -> DataFrame:
    """Restarts seen as a drop in ``uptime`` between consecutive samples."""
    p = pair_samples(snapshots, ["uptime"])
    return p.filter(
        F.col("uptime").isNotNull() & F.col("prev_uptime").isNotNull() & (F.col("uptime") < F.col("prev_uptime"))
    ).select(
        "source_id",
        "ts",
        "prev_ts",
        F.col("prev_uptime"),
        "uptime",
        F.timestamp_seconds(F.col("ts").cast("long") - F.col("uptime")).alias("restarted_at"),
    )
