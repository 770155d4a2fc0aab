"""Jobs that look over the whole fleet or a long history: load, capacity, configuration, unusual hours, rule reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import inv_pct, pct, rate
from fleetgauge.functions.rules import predicate
from fleetgauge.jobs import alerts
from fleetgauge.jobs.charts import chart_state
from fleetgauge.jobs.rates import snapshots
from fleetgauge.jobs.rollups import paired_rates
from fleetgauge.jobs.sqlparts import counter, inv, paired_cte, rnd
from fleetgauge.operators import deltas, series
from fleetgauge.operators.rollups import weekly_profile
from fleetgauge.plans import charts
from fleetgauge.plans.report import report_for_names
from fleetgauge.schema import MetricSchema
from fleetgauge.session import materialize
from fleetgauge.sources.tables import read_table

NOISE = 1e-9
"""Differences and slopes below this are rounding errors of binary fractions."""

# --- fleet_hourly_load ------------------------------------------------------

LOAD_METRICS = ("questions", "bytes_sent", "bytes_received")


def fleet_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of the fleet per data centre, role and hour.

    A delta is spread evenly over the seconds it covers, so a sample taken
    just after the hour counts mostly for the hour before.
    """
    rates = paired_rates(snapshots(spark, data_dir), LOAD_METRICS).where("ts_diff_seconds > 0")
    end, hour = F.col("ts").cast("long"), F.col("hour")
    start = end - F.col("ts_diff_seconds")
    hours = F.sequence(F.floor(start / 3600), F.floor((end - 1) / 3600))
    spread = rates.select("*", F.explode(hours).alias("hour")).withColumn(
        "seconds", F.least(end, (hour + 1) * 3600) - F.greatest(start, hour * 3600)
    )
    share = lambda m: F.sum(F.col(f"{m}_diff").cast("double") * F.col("seconds") / F.col("ts_diff_seconds")).alias(m)
    servers = spread.groupBy("source_id", "hour").agg(F.sum("seconds").alias("seconds"), *map(share, LOAD_METRICS))
    known = read_table(spark, data_dir, "sources").select("source_id", "datacenter", "role", F.lit(True).alias("known"))
    place = [F.when(F.col("known"), F.col(c)).otherwise("unknown").alias(c) for c in ("datacenter", "role")]
    return servers.join(known, "source_id", "left").groupBy(*place, F.timestamp_seconds(hour * 3600).alias("ts")).agg(
        F.count("*").alias("servers"), F.sum("seconds").alias("covered_seconds"), *(F.sum(m).alias(m) for m in LOAD_METRICS)
    )


FLEET_HOURLY_LOAD_SQL = (
    "WITH " + paired_cte(LOAD_METRICS)
    + ", h AS (SELECT *, CAST(epoch(ts) AS BIGINT) AS e, unnest(range((CAST(epoch(prev_ts) AS BIGINT)) // 3600, "
    + "(CAST(epoch(ts) AS BIGINT) - 1) // 3600 + 1)) AS h FROM p)"
    + ", x AS (SELECT *, least(e, h * 3600 + 3600) - greatest(e - ts_diff_seconds, h * 3600) AS secs FROM h) "
    + "SELECT CASE WHEN o.source_id IS NULL THEN 'unknown' ELSE datacenter END AS datacenter, "
    + "CASE WHEN o.source_id IS NULL THEN 'unknown' ELSE role END AS role, to_timestamp(h * 3600) AS ts, "
    + "count(DISTINCT x.source_id) AS servers, CAST(sum(secs) AS BIGINT) AS covered_seconds, "
    + ", ".join(f"sum(CAST({counter(m)} AS DOUBLE) * secs / ts_diff_seconds) AS {m}" for m in LOAD_METRICS)
    + " FROM x LEFT JOIN sources o ON o.source_id = x.source_id GROUP BY 1, 2, 3"
)

# --- configuration_drift ----------------------------------------------------


def configuration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings on which active servers of one role disagree, with the servers that hold each value."""
    snaps = snapshots(spark, data_dir)
    parameters = MetricSchema.from_frame(snaps).parameters
    active = read_table(spark, data_dir, "sources").where("enabled AND retired_at IS NULL").select("source_id", "role")
    values = F.array(*(F.struct(F.lit(p).alias("variable_name"), F.col(p).alias("value")) for p in parameters))
    current = deltas.latest_sample(snaps, parameters).join(active, "source_id").select("source_id", "role", F.inline(values))
    held = current.where("value IS NOT NULL").groupBy("role", "variable_name", "value").agg(
        F.array_sort(F.collect_set("source_id")).alias("source_ids")
    )
    kinds = F.count("*").over(Window.partitionBy("role", "variable_name"))
    return held.withColumn("kinds", kinds).where("kinds > 1").select(
        "role", "variable_name", "value", F.size("source_ids").cast("long").alias("servers"), "source_ids"
    )


# --- capacity_forecast ------------------------------------------------------

RESOURCES = (
    "os_root_mountpoint_usage_percent", "os_datadir_mountpoint_usage_percent", "os_tmpdir_mountpoint_usage_percent",
    "threads_connected_used_percent",
)


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each server's disks and connections run full, by a straight line through the daily peaks of 30 days."""
    snaps = snapshots(spark, data_dir)
    days = series.recent_days(snaps, lambda latest: latest - F.expr("INTERVAL 30 DAYS"))
    report = series.from_cutoff(report_for_names(series.since_cutoff(snaps, days), RESOURCES), days)
    peaks = report.groupBy("source_id", F.to_date("ts").alias("day")).agg(*(F.max(F.col(r).cast("double")).alias(r) for r in RESOURCES))
    peaks = peaks.unpivot(["source_id", "day"], [*RESOURCES], "resource", "value").where("value IS NOT NULL")
    slope = F.regr_slope("value", F.unix_date("day").cast("double"))
    trend = peaks.groupBy("source_id", "resource").agg(
        F.count("*").cast("int").alias("days"), F.max("day").cast("timestamp").alias("last_day"), F.max_by("value", "day").alias("latest"),
        F.when(F.count("*") > 1, F.when(F.abs(slope) < NOISE, 0.0).otherwise(slope)).alias("slope_per_day"),
    )
    left = F.when(F.col("slope_per_day") > 0, F.greatest(F.lit(0.0), (100 - F.col("latest")) / F.col("slope_per_day")))
    return trend.withColumn("days_to_full", left)


# --- weekly_profile_all_metrics, unusual_hours ------------------------------

PROFILE_METRICS = (
    "innodb_read_hit_percent", "innodb_buffer_pool_reads_psec", "innodb_buffer_pool_pages_flushed_psec",
    "innodb_os_log_written_psec", "innodb_row_lock_time_psec", "mega_bytes_sent_psec", "mega_bytes_received_psec",
    "key_read_hit_percent", "key_write_hit_percent", "com_select_psec", "com_insert_psec", "com_delete_psec",
    "com_update_psec", "com_replace_psec", "com_set_option_percent", "com_commit_percent", "slow_queries_percent",
    "select_scan_psec", "select_full_join_psec", "select_range_psec", "table_locks_waited_psec", "opened_tables_psec",
    "created_tmp_tables_psec", "created_tmp_disk_tables_psec", "connections_psec", "aborted_connects_psec",
    "threads_created_psec", "seconds_behind_master", "os_loadavg", "os_cpu_utilization_percent", "os_mem_used_mb",
    "os_mem_active_mb", "os_swap_used_mb",
)


def weekly_profile_all_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typical week of every server: the mean of each metric by weekday and hour of day."""
    report = report_for_names(snapshots(spark, data_dir), PROFILE_METRICS)
    return weekly_profile(report, PROFILE_METRICS).unpivot(["source_id", "wd", "hr"], [*PROFILE_METRICS], "metric", "value").select(
        "source_id", "metric", "wd", "hr", "value"
    )


def middle(values: Column) -> Column:
    """The median of a sorted array; NULL if it is empty."""
    n = F.size(values)
    at = lambda i: F.get(values, F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour of a server's last week against the same weekday and hour of its earlier weeks.

    The score is the distance from their median in units of their median
    deviation.  A group holds one value a week, whatever the load.
    """
    snaps = snapshots(spark, data_dir)
    report = report_for_names(snaps, PROFILE_METRICS, grain="hour").join(series.latest_per_source(snaps), "source_id")
    hours = report.select(
        "source_id", "ts", (F.col("ts") >= F.col("ts_latest") - F.expr("INTERVAL 7 DAYS")).alias("recent"),
        *(F.col(m).cast("double").alias(m) for m in PROFILE_METRICS),
    ).unpivot(["source_id", "ts", "recent"], [*PROFILE_METRICS], "metric", "value").where("value IS NOT NULL")
    cells = hours.groupBy("source_id", "metric", F.weekday("ts"), F.hour("ts")).agg(
        F.array_sort(F.collect_list(F.when(~F.col("recent"), F.col("value")))).alias("earlier"),
        F.collect_list(F.when(F.col("recent"), F.struct("ts", "value"))).alias("hours"),
    )
    without_noise = lambda c: F.when(F.abs(c) < NOISE, 0.0).otherwise(c)
    cells = cells.where(F.size("hours") > 0).withColumn("expected", middle(F.col("earlier")))
    off = F.array_sort(F.transform("earlier", lambda v: without_noise(F.abs(v - F.col("expected")))))
    cells = cells.withColumn("spread", middle(off)).select(
        "source_id", "metric", F.size("earlier").alias("weeks"), "expected", "spread", F.inline("hours")
    )
    score = F.try_divide(without_noise(F.col("value") - F.col("expected")), "spread")
    return cells.select("source_id", "ts", "metric", "value", "weeks", "expected", "spread", score.alias("score"))


# --- slow_query_correlates --------------------------------------------------


def rank_correlation(pairs: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Spearman's rank correlation of ``x`` and ``y`` per group, with the ``hours`` it rests on.

    Equal values share the mean of their ranks; twice a rank's distance from
    the mean rank is a whole number, so the sums are exact.  NULL where ``x``
    or ``y`` has a single distinct value.
    """
    group = Window.partitionBy(*keys)

    def centred(value: str) -> Column:
        order = group.orderBy(value)
        ties = F.count("*").over(order.rangeBetween(Window.currentRow, Window.currentRow))
        return 2 * F.rank().over(order) + ties - F.count("*").over(group) - 2

    a, b = F.col("_a"), F.col("_b")
    sums = pairs.select(*keys, centred(x).alias("_a"), centred(y).alias("_b")).groupBy(*keys).agg(
        F.count("*").alias("hours"), F.sum(a * b).alias("_ab"), F.sum(a * a).alias("_aa"), F.sum(b * b).alias("_bb"))
    exact = F.try_divide(F.col("_ab").cast("double"), F.sqrt(F.col("_aa").cast("double") * F.col("_bb")))
    bounded = F.when(F.abs(exact) < NOISE, 0.0).when(exact.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact)))
    return sums.select(*keys, "hours", bounded.alias("correlation"))


def slow_query_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hourly metrics rise and fall with each server's share of slow statements.

    A group holds one row per hour of the history, whatever the load.
    """
    slow = "slow_queries_percent"
    others = [m for m in PROFILE_METRICS if m != slow]
    report = report_for_names(snapshots(spark, data_dir), PROFILE_METRICS, grain="hour").where(F.col(slow).isNotNull())
    hours = report.select("source_id", slow, *(F.col(m).cast("double").alias(m) for m in others))
    pairs = hours.unpivot(["source_id", slow], others, "metric", "value").where("value IS NOT NULL")
    return rank_correlation(pairs, ["source_id", "metric"], "value", slow)


# --- parameter_change_impact ------------------------------------------------

IMPACT_DAYS = 7
IMPACT_METRICS = ("questions", "queries", "slow_queries", "innodb_buffer_pool_reads", "innodb_buffer_pool_read_requests")


def parameter_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each configuration change did: workload and health in the week before and the week after.

    Changes meet samples by source and day, so a busy server's history is
    spread over its days.
    """
    snaps = snapshots(spark, data_dir)
    changes = materialize(deltas.parameter_changes(snaps))
    moments = changes.groupBy("source_id", "ts").agg(F.count("*").alias("changes"))
    span = F.expr(f"INTERVAL {IMPACT_DAYS} DAYS")
    days = F.sequence(F.to_date(F.col("ts") - span), F.to_date(F.col("ts") + span))
    around = moments.select("source_id", F.col("ts").alias("changed"), F.explode(days).alias("day"))
    within = F.col("ts").between(F.col("changed") - span, F.col("changed") + span)

    rates = paired_rates(snaps, IMPACT_METRICS).withColumn("day", F.to_date("ts"))
    sides = {"before": F.col("ts") < F.col("changed"), "after": F.col("ts") > F.col("changed")}
    sums = [
        F.sum(F.when(side, F.col(c))).alias(f"{name}_{c}")
        for name, side in sides.items() for c in ("ts_diff_seconds", *(f"{m}_diff" for m in IMPACT_METRICS))
    ]
    load = around.join(rates, ["source_id", "day"]).where(within).groupBy("source_id", "changed").agg(*sums)
    near = around.join(moments.withColumn("day", F.to_date("ts")), ["source_id", "day"]).where(within)
    near = near.groupBy("source_id", "changed").agg((F.sum("changes") - 1).alias("other_changes"))

    def figures(side: str) -> dict[str, Column]:
        total = lambda m: F.col(f"{side}_{m}_diff")
        return {
            f"{side}_seconds": F.coalesce(f"{side}_ts_diff_seconds", F.lit(0)),
            f"{side}_questions_psec": rate(total("questions"), F.col(f"{side}_ts_diff_seconds")),
            f"{side}_slow_queries_percent": pct(total("slow_queries"), F.coalesce(total("queries"), total("questions"))),
            f"{side}_read_hit_percent": inv_pct(total("innodb_buffer_pool_reads"), total("innodb_buffer_pool_read_requests"), 2),
        }

    found = near.join(load, ["source_id", "changed"], "left").withColumns(figures("before") | figures("after"))
    measures = ("seconds", "questions_psec", "slow_queries_percent", "read_hit_percent")
    return changes.join(found.withColumnRenamed("changed", "ts"), ["source_id", "ts"]).select(
        *changes.columns, *(f"{side}_{m}" for m in measures for side in sides), "other_changes"
    )


def _impact_sql(side: str, of: str) -> str:
    total = lambda m: f"(sum({counter(m)}) FILTER ({of}))"
    seconds = f"(sum(ts_diff_seconds) FILTER ({of}))"
    slow_of = f"coalesce({total('queries')}, {total('questions')})"
    return (
        f"CAST(coalesce({seconds}, 0) AS BIGINT) AS {side}_seconds, {rnd(total('questions'), seconds, 2)} AS {side}_questions_psec, "
        f"{rnd(total('slow_queries'), slow_of, 1, 100)} AS {side}_slow_queries_percent, "
        f"{inv(total('innodb_buffer_pool_reads'), total('innodb_buffer_pool_read_requests'), 2)} AS {side}_read_hit_percent"
    )


def parameter_change_impact_sql(changes_sql: str) -> str:
    """Reference SQL over the rows of ``changes_sql``, the configuration changes."""
    near = "BETWEEN c.ts - INTERVAL 7 DAY AND c.ts + INTERVAL 7 DAY"
    return (
        f"WITH c AS ({changes_sql}), " + paired_cte(IMPACT_METRICS)
        + ", o AS (SELECT c.source_id, c.ts, c.variable_name, count(*) - 1 AS other_changes FROM c JOIN c AS d "
        + f"ON d.source_id = c.source_id AND d.ts {near} GROUP BY ALL) "
        + "SELECT c.source_id, c.ts, c.variable_name, c.old_value, c.new_value, o.other_changes, "
        + _impact_sql("before", "p.ts < c.ts") + ", " + _impact_sql("after", "p.ts > c.ts")
        + f" FROM c JOIN o USING (source_id, ts, variable_name) LEFT JOIN p ON p.source_id = c.source_id AND p.ts {near} GROUP BY ALL"
    )


# --- alert_rule_review ------------------------------------------------------


def alert_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enabled alert rule over the whole history: whether its text is valid, how often and how long it fires.

    A rule whose condition or host condition cannot be evaluated is reported
    as not valid and never fires.
    """
    state = alerts.state(spark, data_dir)
    enabled = state.rules.where("enabled")
    hosts = enabled.select("alert_condition_id", "monitored_host_condition_eval").collect()
    broken = {*state.errors, *(r[0] for r in hosts if predicate(state.sources, r[1]) is None)}
    key = ["source_id", "alert_condition_id", "ts_start"]
    sent = state.notices().where("kind = 'firing'").groupBy(*key).agg(F.count("*").alias("notices"))
    minutes = (F.col("resolved_ts").cast("long") - F.col("ts_start").cast("long")) / 60
    found = state.episodes().join(sent, key, "left").groupBy("alert_condition_id").agg(
        F.count("*").alias("episodes"), F.countDistinct("source_id").alias("servers"), F.count_if(~F.col("resolved")).alias("open_episodes"),
        F.median(minutes).alias("median_minutes"), F.sum("notices").alias("firing_notices"),
        F.count_if(F.col("notices").isNull()).alias("silent_episodes"),
    )
    counts = ("episodes", "servers", "open_episodes", "firing_notices", "silent_episodes")
    review = enabled.select("alert_condition_id", (~F.col("alert_condition_id").isin(*broken)).alias("valid"))
    return review.join(found, "alert_condition_id", "left").fillna(0, [*counts]).select(
        "alert_condition_id", "valid", "episodes", "servers", "open_episodes", "median_minutes", "firing_notices", "silent_episodes"
    )


# --- hourly_chart_encoding --------------------------------------------------


def hourly_chart_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart's hourly series of the last ten days: its range, and its points in compact and in text form."""
    state = chart_state(spark, data_dir)
    hours = materialize(charts.recent_buckets(state.snaps, state.metrics, "hour"))
    bounds = charts.metric_bounds(charts.to_long(hours, state.metrics))
    scale, grid = charts.chart_scale(bounds, state.rows), charts.grid_long(hours, state.metrics, "hour")
    digits = charts.text_digits(bounds, charts.integer_metrics(state.snaps))
    compact = charts.encode(grid, state.rows, scale).withColumnRenamed("encoded", "compact")
    text = charts.encode(grid, state.rows, scale, digits).select("source_id", "alias", F.col("encoded").alias("text"))
    first = hours.groupBy("source_id").agg(F.min("ts").alias("ts_min"))
    return compact.join(text, ["source_id", "alias"]).join(scale, ["source_id", "alias"]).join(first, "source_id").select(
        "source_id", "alias", "ts_min", "points", "lo", "hi", "compact", "text"
    )
