"""Report jobs: chart axes, chart payloads, report tables, readable text reports, backfill."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import metrics as M
from fleetgauge.jobs import charts as CJ
from fleetgauge.jobs import ingest as IJ
from fleetgauge.jobs import rollups as RJ
from fleetgauge.jobs.rates import snapshots
from fleetgauge.operators import deltas
from fleetgauge.operators.rollups import rollup
from fleetgauge.plans import charts as C
from fleetgauge.plans.report import family_inputs, report_rows
from fleetgauge.schema import MetricSchema
from fleetgauge.session import materialize

AS_OF = "2026-03-08 00:00:00"

# Axis layout per grain: tick unit, origin truncation and staleness limit in seconds.
AXES = {
    "sample": ("1 HOUR", "hour", 3600),
    "hour": ("1 DAY", "day", 7200),
    "day": ("7 DAYS", "week", 86400),
}


def _ordinal(day: Column) -> Column:
    suffix = (
        F.when((day % 100).between(11, 13), "th").when(day % 10 == 1, "st").when(day % 10 == 2, "nd")
        .when(day % 10 == 3, "rd").otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def _label(grain: str, tick: Column) -> Column:
    if grain == "sample":
        h = F.hour(tick)
        return F.when(h % 4 == 0, F.date_format(tick, "HH:00")).when(h % 2 == 0, F.lit(" ")).otherwise(F.lit(""))
    if grain == "hour":
        return _ordinal(F.dayofmonth(tick))
    return F.lower(F.date_format(tick, "MMM d"))


def axis_labels(bounds: DataFrame, grain: str, as_of: Column) -> DataFrame:
    """Calendar-aligned ticks inside each series' time range, their percent positions and a title."""
    unit, trunc, stale_after = AXES[grain]
    origin = F.date_trunc(trunc, F.col("ts_min"))
    ticks = bounds.select(
        "source_id", "ts_min", "ts_max",
        F.posexplode(F.sequence(origin, F.col("ts_max"), F.expr(f"INTERVAL {unit}"))).alias("n", "tick_ts"),
    ).filter((F.col("tick_ts") >= F.col("ts_min")) & (F.col("tick_ts") <= F.col("ts_max")))
    span = F.col("ts_max").cast("long") - F.col("ts_min").cast("long")
    pos = F.round(F.try_divide((F.col("tick_ts").cast("long") - F.col("ts_min").cast("long")) * 100.0, span), 2)
    if grain == "sample":
        span_text = F.concat(F.round(span / 3600.0).cast("long").cast("string"), F.lit(" hours"))
    else:
        span_text = F.concat(F.round(span / 86400.0).cast("long").cast("string"), F.lit(" days"))
    stale = (as_of.cast("long") - F.col("ts_max").cast("long")) > stale_after
    title = F.concat(span_text, F.when(stale, F.lit(" (stale)")).otherwise(F.lit("")))
    return ticks.select(
        "source_id", F.lit(grain).alias("grain"), F.col("n").cast("int"), "tick_ts",
        _label(grain, F.col("tick_ts")).alias("label"), pos.alias("position"), title.alias("title"),
    )


def _bounds(df: DataFrame) -> DataFrame:
    return df.groupBy("source_id").agg(F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))


def time_axis_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick labels, positions and titles for the ten-minute, hourly and daily chart axes of every server."""
    as_of = F.lit(AS_OF).cast("timestamp")
    snaps = snapshots(spark, data_dir)
    st = CJ.chart_state(spark, data_dir)
    sample = _bounds(st.ten)
    hour = _bounds(RJ.recent_hourly(snaps))
    latest = snaps.groupBy("source_id").agg(F.max("ts").alias("_latest"))
    days = RJ.daily_rollup_of(snaps).join(latest, "source_id").filter(F.col("ts") >= F.col("_latest") - F.expr("INTERVAL 365 DAYS"))
    day = _bounds(days)
    return axis_labels(sample, "sample", as_of).unionByName(axis_labels(hour, "hour", as_of)).unionByName(
        axis_labels(day, "day", as_of)
    )


STEPS = {"sample": 600, "hour": 3600, "day": 86400}


def grain_payloads(state: CJ.ChartState, grain: str, as_of: Column) -> DataFrame:
    """Each server's charts of one grain, as compact and as extended descriptors."""
    series = state.ten if grain == "sample" else materialize(C.recent_buckets(state.snaps, state.metrics, grain))
    bounds = C.metric_bounds(C.to_long(series, state.metrics))
    scale, grid = C.chart_scale(bounds, state.rows), C.grid_long(series, state.metrics, "10min" if grain == "sample" else grain)
    compact = C.encode(grid, state.rows, scale)
    text = C.encode(grid, state.rows, scale, C.text_digits(bounds, C.integer_metrics(state.snaps)))
    ends = _bounds(series)
    tick = F.sort_array(F.collect_list(F.struct("n", "label", "position")))
    axis = axis_labels(ends, grain, as_of).groupBy("source_id").agg(tick.alias("_ticks"), F.first("title").alias("_title"))
    legends = state.charts.select("alias", F.array_join("metrics", "|").alias("_legend"))
    rows = compact.join(text.withColumnRenamed("encoded", "_text").drop("points"), ["source_id", "alias"]) \
        .join(scale, ["source_id", "alias"]).join(ends, "source_id").join(axis, "source_id", "left").join(F.broadcast(legends), "alias")

    def ticks(name: str, separator: str) -> Column:
        return F.coalesce(F.array_join(F.transform("_ticks", lambda t: t[name].cast("string")), separator), F.lit(""))

    def url(data: Column) -> Column:
        fields = {
            "cht": F.lit("lc"), "chs": F.lit("400x200"), "chd": data, "chds": F.concat_ws(",", *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lo", "hi"))),
            "chxt": F.lit("x,y"), "chxl": F.concat(F.lit("0:|"), ticks("label", "|")), "chxp": F.concat(F.lit("0,"), ticks("position", ",")),
            "chdl": F.col("_legend"), "chtt": F.coalesce("_title", F.lit("")),
            "tsstart": F.date_format("ts_min", "yyyy-MM-dd HH:mm:ss"), "tsstep": F.lit(str(STEPS[grain])),
        }
        return F.replace(F.concat_ws("&", *(F.concat(F.lit(f"{name}="), value) for name, value in fields.items())), F.lit(" "), F.lit("+"))

    return rows.select(
        "source_id", "alias", F.lit(grain).alias("grain"), "points",
        url(F.concat(F.lit("s:"), F.col("encoded"))).alias("compact_payload"), url(F.concat(F.lit("t:"), F.col("_text"))).alias("text_payload"),
    )


def chart_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server, chart and grain (ten minutes, hours, days): compact and extended descriptors in URL query form."""
    state, as_of = CJ.chart_state(spark, data_dir), F.lit(AS_OF).cast("timestamp")
    return reduce(DataFrame.unionByName, (grain_payloads(state, grain, as_of) for grain in STEPS))


# --- text_report ----------------------------------------------------------------

ALL_FAMILIES = list(M.FAMILY_INPUTS)


def _fmt(c: Column, pattern: str = "%.1f", unit: str = "") -> Column:
    return F.when(c.isNull(), F.lit("N/A")).otherwise(F.concat(F.format_string(pattern, c.cast("double")), F.lit(unit)))


def _uptime_text(seconds: Column) -> Column:
    s = seconds.cast("long")
    text = F.format_string("%d days %02d:%02d:%02d", F.floor(s / 86400), F.floor(s % 86400 / 3600), F.floor(s % 3600 / 60), s % 60)
    return F.when(s.isNull(), F.lit("N/A")).otherwise(text)


def report_text() -> Column:
    """A readable multi-section summary of one report row; every missing value reads N/A."""
    c = F.col
    lines = [
        F.concat(F.lit("Report period: "), F.date_format("ts", "yyyy-MM-dd HH:mm"), F.lit(" to "),
                 F.date_format("end_ts", "yyyy-MM-dd HH:mm"), F.lit(", sampled "), _fmt(c("ts_diff_seconds") / 60.0, "%.0f", " minutes")),
        F.concat(F.lit("Uptime: "), _uptime_text(c("uptime")), F.lit(" ("), _fmt(c("uptime_percent"), "%.1f", "% of the period up"), F.lit(")")),
        F.concat(F.lit("InnoDB: buffer pool used "), _fmt(c("innodb_buffer_pool_used_percent"), unit="%"),
                 F.lit(", dirty "), _fmt(c("innodb_buffer_pool_pages_dirty_percent"), unit="%"),
                 F.lit(", read hit "), _fmt(c("innodb_read_hit_percent"), "%.2f", "%")),
        F.concat(F.lit("Storage: data file writes "), _fmt(c("innodb_data_files_writes_psec"), "%.2f", "/s"),
                 F.lit(", redo log "), _fmt(c("innodb_estimated_log_mb_written_per_hour"), unit=" MB/hour")),
        F.concat(F.lit("Network: sent "), _fmt(c("mega_bytes_sent_psec"), "%.2f", " MB/s"),
                 F.lit(", received "), _fmt(c("mega_bytes_received_psec"), "%.2f", " MB/s")),
        F.concat(F.lit("Key cache: used "), _fmt(c("key_buffer_used_percent"), unit="%"),
                 F.lit(", read hit "), _fmt(c("key_read_hit_percent"), unit="%"),
                 F.lit(", write hit "), _fmt(c("key_write_hit_percent"), unit="%")),
        F.concat(F.lit("Statements: "), _fmt(c("questions_psec"), "%.2f", " questions/s"),
                 F.lit(", select "), _fmt(c("com_select_percent"), unit="%"),
                 F.lit(", insert "), _fmt(c("com_insert_percent"), unit="%"),
                 F.lit(", update "), _fmt(c("com_update_percent"), unit="%"),
                 F.lit(", delete "), _fmt(c("com_delete_percent"), unit="%"),
                 F.lit(", slow "), _fmt(c("slow_queries_percent"), unit="%")),
        F.concat(F.lit("Selects: full scans "), _fmt(c("select_scan_percent"), unit="%"),
                 F.lit(", full joins "), _fmt(c("select_full_join_percent"), unit="%"),
                 F.lit(", ranges "), _fmt(c("select_range_percent"), unit="%")),
        F.concat(F.lit("Locks and temporary tables: lock waits "), _fmt(c("table_lock_waited_percent"), unit="%"),
                 F.lit(", on-disk temporary tables "), _fmt(c("created_disk_tmp_tables_percent"), unit="%")),
        F.concat(F.lit("Table cache: size "), _fmt(c("table_cache_size"), "%.0f"),
                 F.lit(", used "), _fmt(c("table_cache_use_percent"), unit="%")),
        F.concat(F.lit("Connections: limit used "), _fmt(c("max_connections_used_percent"), unit="%"),
                 F.lit(", aborted "), _fmt(c("aborted_connections_percent"), unit="%"),
                 F.lit(", connected "), _fmt(c("threads_connected_used_percent"), unit="%")),
        F.concat(F.lit("Threads: cache used "), _fmt(c("thread_cache_used_percent"), unit="%")),
        F.concat(F.lit("Replication: relay log used "), _fmt(c("relay_log_space_used_percent"), unit="%"),
                 F.lit(", relay log "), _fmt(c("relay_log_space_mb"), "%.1f", " MB"),
                 F.lit(", catch-up ETA "), _fmt(c("estimated_slave_catchup_seconds"), "%.0f", " s")),
        F.concat(F.lit("Host: load "), _fmt(c("os_loadavg"), "%.2f"),
                 F.lit(", CPU "), _fmt(c("os_cpu_utilization_percent"), unit="%"),
                 F.lit(", memory used "), _fmt(c("os_mem_used_mb"), unit=" MB"),
                 F.lit(", swap used "), _fmt(c("os_swap_used_mb"), unit=" MB")),
    ]
    return F.concat_ws("\n", *lines)


def grain_report(snaps: DataFrame, grain: str = "hour", every_metric: bool = False) -> DataFrame:
    """Rollup rows of ``grain`` with every derived indicator (derived after rolling up).

    Only the metrics that indicators read are rolled up, or all stored ones with ``every_metric``.
    """
    schema = MetricSchema.from_frame(snaps)
    diffed, values = (schema.differenced, schema.metrics) if every_metric else family_inputs(ALL_FAMILIES)
    diffed = [m for m in dict.fromkeys([*diffed] + ["uptime", "questions"]) if m in schema.metrics]
    values = [m for m in dict.fromkeys([*values] + ["uptime"]) if m in schema.metrics]
    rates = deltas.sample_rates(snaps, schema, diffed, passthrough=values, keep_chunk=True)
    h = rollup(rates, grain, values, diffed)
    return h.select("*", *[col.alias(n) for n, col in M.derived_metrics().items()])


def hourly_report(snaps: DataFrame) -> DataFrame:
    return grain_report(snaps, "hour")


KEY_CACHE_DELTAS = [f"key_{x}_diff" for x in ("reads", "read_requests", "writes", "write_requests")]
REPORT_KEYS = ["source_id", "ts", "id", "ts_diff_seconds"]


def _report_columns(df: DataFrame, metrics: list[str]) -> list[str]:
    """Keys, derived indicators, stored values and rates, each name once: some indicators are rates too."""
    rates = sorted(c for c in df.columns if c.endswith("_psec"))
    wanted = [*REPORT_KEYS, "end_ts", *M.derived_metrics(), *metrics, *rates, *KEY_CACHE_DELTAS]
    return [c for c in dict.fromkeys(wanted) if c in df.columns]


def report_table(snaps: DataFrame, grain: str) -> DataFrame:
    """The report at any grain (``sample``, ``hour`` or ``day``) with all its columns."""
    report = report_rows(snaps) if grain == "sample" else grain_report(snaps, grain, every_metric=True)
    return report.select(*_report_columns(report, MetricSchema.from_frame(snaps).metrics))


def hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report table: every derived indicator, stored value and rate per server and hour."""
    return report_table(snapshots(spark, data_dir), "hour")


def day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report table: every derived indicator, stored value and rate per server and UTC day."""
    return report_table(snapshots(spark, data_dir), "day")


def sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-sample report table: every derived indicator, stored value and rate per paired sample."""
    return report_table(snapshots(spark, data_dir), "sample")


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable summary per sample, hour and day of a server: period, uptime, metric sections, replica catch-up."""
    snaps = snapshots(spark, data_dir)
    samples = report_rows(snaps).withColumn("end_ts", F.col("ts"))
    samples = samples.withColumn("ts", F.timestamp_seconds(F.col("end_ts").cast("long") - F.col("ts_diff_seconds")))
    reports = {"sample": samples, "hour": grain_report(snaps, "hour"), "day": grain_report(snaps, "day")}
    texts = [r.select("source_id", F.col("end_ts" if grain == "sample" else "ts").alias("ts"), F.lit(grain).alias("grain"), report_text().alias("report")) for grain, r in reports.items()]
    return texts[0].union(texts[1]).union(texts[2])


# --- deploy_and_backfill ----------------------------------------------------------------

def deploy_and_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour and day buckets that the rollups lack, with NULL columns for newly reported metrics.

    The existing rollups are taken as those before 2026-03-05 (hours whose
    runs at 00-05 UTC failed are missing too).  ``rollups.fill_table`` appends
    such rows to a stored rollup.
    """
    snaps = snapshots(spark, data_dir)
    new_names = [r["name"] for r in IJ.new_metric_columns(spark, data_dir).select("name").orderBy("name").collect()]
    before = F.col("ts") < F.lit(RJ.BACKFILL_BEFORE).cast("timestamp")
    filled = []
    for grain, ran in (("hour", before & (F.hour("ts") > 5)), ("day", before)):
        existing = RJ.rollup_table(snaps, grain).where(ran).select("source_id", "ts")
        filled.append(RJ.filled_buckets(snaps, existing, grain, new_names).select(F.lit(grain).alias("grain"), "*"))
    return filled[0].unionByName(filled[1])
