"""What happened on a server before an alert began, and on which other servers the same rule fires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.pairing import running_last, with_previous


def firing_servers(eps: DataFrame) -> DataFrame:
    """``alert_condition_id``, ``ts`` and ``servers``: on how many servers a rule fires, from each time that this number may change.

    Beginnings and ends are summed per second first, so a task holds at most
    one hour's seconds of a rule, however many servers there are.
    """
    end = F.coalesce("resolved_ts", F.col("ts_end") + F.expr("INTERVAL 1 MICROSECOND"))
    step = lambda ts, by: F.struct(ts.alias("ts"), F.lit(by).alias("step"))
    steps = eps.select("alert_condition_id", F.inline(F.array(step(F.col("ts_start"), 1), step(end, -1))))
    steps = steps.groupBy("alert_condition_id", "ts").agg(F.sum("step").alias("step")).withColumn("hour", F.date_trunc("hour", "ts"))
    earlier = Window.partitionBy("alert_condition_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("alert_condition_id", "hour").agg(F.sum("step").alias("step")).select(
        "alert_condition_id", "hour", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("step").over(Window.partitionBy("alert_condition_id", "hour").orderBy("ts"))
    return steps.withColumn("within", within).join(hours, ["alert_condition_id", "hour"]).select(
        "alert_condition_id", "ts", (F.col("before") + F.col("within")).alias("servers"))


def triage(eps: DataFrame, samples: DataFrame, ids: Sequence[int], parameters: Sequence[str], hours: int = 24) -> DataFrame:
    """One row per episode in ``eps`` with what preceded it on its server within ``hours``.

    ``samples`` are paired samples with ``uptime`` and ``parameters``; ``ids`` are
    the rules in ``eps``.  Only the latest restart, change of each parameter and
    start of each rule matter, so they are carried along the server's events in
    time order instead of joining every episode with all events before it.
    """
    changed, started = {p: f"changed_{p}" for p in sorted(parameters)}, {i: f"started_{i}" for i in sorted(ids)}
    restart = F.struct(F.col("ts").alias("at"), F.timestamp_seconds(F.unix_seconds("ts") - F.col("uptime")).alias("restarted_at"))
    events = samples.select(
        "source_id", "ts", F.when(F.col("uptime") < F.col("prev_uptime"), restart).alias("restart"),
        *(F.when(F.col(p) != F.col(f"prev_{p}"), F.col("ts")).alias(c) for p, c in changed.items()),
    ).where(F.coalesce("restart.at", *changed.values()).isNotNull())

    series = eps.select(F.struct("source_id", "alert_condition_id").alias("series"), "ts_start")
    start = F.struct(F.col("ts_start").alias("at"), F.col("prev_ts_start").alias("previous"))
    starts = with_previous(series, [], key="series", order="ts_start").groupBy(
        F.col("series.source_id").alias("source_id"), F.col("ts_start").alias("ts")
    ).agg(*(F.max(F.when(F.col("series.alert_condition_id") == i, start)).alias(c) for i, c in started.items()))

    seen = running_last(events.join(starts, ["source_id", "ts"], "full"), ["restart", *changed.values(), *started.values()])
    since = F.col("ts") - F.expr(f"INTERVAL {hours} HOURS")
    begun = F.array_compact(F.array(*(
        F.when(F.col(c).isNotNull(), F.struct(F.lit(i).cast("int").alias("alert_condition_id"), F.col(f"{c}.previous").alias("previous_start")))
        for i, c in started.items())))
    found = seen.select(
        "source_id", "ts", F.when(F.col("last_restart.at") >= since, F.col("last_restart.restarted_at")).alias("restarted_at"),
        F.array_compact(F.array(*(F.when(F.col(f"last_{c}") >= since, F.lit(p)) for p, c in changed.items()))).alias("changed_parameters"),
        F.array_compact(F.array(*(F.when(F.col(f"last_{c}.at") >= since, F.lit(i).cast("int")) for i, c in started.items()))).alias("alerts"),
        F.inline(begun),
    )
    return found.join(firing_servers(eps), ["alert_condition_id", "ts"]).select(
        "source_id", "alert_condition_id", F.col("ts").alias("ts_start"), "restarted_at", "changed_parameters",
        F.array_remove("alerts", F.col("alert_condition_id")).alias("earlier_alerts"), "previous_start",
        (F.col("servers") - 1).alias("other_servers"),
    )
