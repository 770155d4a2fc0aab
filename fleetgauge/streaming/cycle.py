"""The periodic collection cycle on live feeds, each step a stream of its own.

``Cycle.run`` processes all that has arrived since the last run:

1. samples are appended to the store; those past the retention are not;
2. session lists are turned into user metric values, stored with their run time;
3. samples are paired with their predecessors and the alert rules evaluated,
   as a table of changes (see ``changes``);
4. ten-minute windows of the query rate follow from the changes; the watermark
   drops windows older than the lateness from the state;
5. so do alert episodes and notices, which late samples may withdraw.

Every step keeps its own progress, so a stop between or within steps loses and
repeats nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.functions.numeric import rate
from fleetgauge.functions.rules import referenced_names
from fleetgauge.operators import alerts as A
from fleetgauge.operators.custom import definitions
from fleetgauge.operators.custom_history import evaluate_at_captures
from fleetgauge.operators.rollups import bucket_of
from fleetgauge.sources.store import append_new, exists
from fleetgauge.streaming.changes import LATENESS, report_changes, standing
from fleetgauge.streaming.episodes import alert_changes, fired_rules
from fleetgauge.streaming.upserts import current, write_changed

WINDOW = ["source_id", "bucket"]


@dataclass
class Cycle:
    """Settings of a collection cycle; ``root`` is a folder on shared storage that holds its tables and progress."""

    root: str
    rules: DataFrame
    sources: DataFrame
    custom_queries: DataFrame | None = None
    rate_metrics: Sequence[str] = ("questions", "threads_connected")
    retention_days: int = 182
    lateness: int = LATENESS

    def run(self, samples: DataFrame, sessions: DataFrame | None = None) -> None:
        """Process what has arrived on the streams of samples and session lists.

        The rows of one session list must arrive together.
        """
        self._finish("samples", samples.writeStream.foreachBatch(self._store))
        if sessions is not None and self.custom_queries is not None:
            self._finish("user-metrics", sessions.writeStream.foreachBatch(self._user_metrics))
        report = self._report(samples)
        self._finish("report", report.writeStream.format("parquet").option("path", f"{self.root}/report"))
        if not exists(samples.sparkSession, f"{self.root}/report"):
            return  # no sample has come yet
        changes = samples.sparkSession.readStream.schema(report.schema).parquet(f"{self.root}/report")
        self._finish("windows", self._windows(changes).writeStream.outputMode("update").foreachBatch(self._keep_windows))
        alerts = alert_changes(changes, A.enabled_rules(self.rules), self.lateness)
        self._finish("alerts", alerts.writeStream.format("parquet").option("path", f"{self.root}/alerts"))

    def _finish(self, step: str, stream: DataStreamWriter) -> None:
        stream.option("checkpointLocation", f"{self.root}/progress/{step}").trigger(availableNow=True).start().awaitTermination()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        oldest = retention_start(batch.sparkSession, f"{self.root}/samples", self.retention_days)
        kept = batch if oldest is None else batch.where(F.col("ts") >= F.lit(oldest))
        append_new(batch.sparkSession, kept, f"{self.root}/samples", ["source_id", "ts"], by="day")

    def _user_metrics(self, batch: DataFrame, batch_id: int) -> None:
        found = evaluate_at_captures(batch.sparkSession, definitions(self.custom_queries), batch)
        append_new(batch.sparkSession, found.samples, f"{self.root}/user-metrics", ["source_id", "ts"], by="day")

    def _report(self, samples: DataFrame) -> DataFrame:
        rules = A.enabled_rules(self.rules)
        rates = [f"{m}_{kind}" for m in self.rate_metrics for kind in ("diff", "psec")]
        report = report_changes(samples, referenced_names([r["condition_eval"] for r in rules]) | set(rates), self.lateness)
        flagged = fired_rules(report, rules, A.prepared_hosts(self.sources, rules))
        return flagged.select("source_id", "id", "ts", "ts_diff_seconds", *rates, "fired", "late", "change")

    def _windows(self, changes: DataFrame) -> DataFrame:
        delta, sign = F.col(f"{self.rate_metrics[0]}_diff"), F.col("change")
        windows = changes.withWatermark("ts", f"{self.lateness} seconds").groupBy("source_id", F.window("ts", "10 minutes")).agg(
            F.sum(sign).alias("samples"), F.sum(sign * F.col("ts_diff_seconds")).alias("ts_diff_seconds"),
            F.sum(sign * delta).alias("delta"), F.sum(F.when(delta.isNotNull(), sign)).alias("measured"))
        return windows.select("source_id", F.col("window.start").alias("bucket"), "samples", "ts_diff_seconds", "delta", "measured")

    def _keep_windows(self, batch: DataFrame, batch_id: int) -> None:
        write_changed(batch, batch_id, f"{self.root}/windows", WINDOW)


def retention_start(spark: SparkSession, store: str, days: int):
    """The time before which samples are past the retention, counted from the newest stored one; None without samples."""
    if not exists(spark, store):
        return None
    rows = spark.read.parquet(store)
    newest = rows.where(F.col("day") == rows.agg(F.max("day")).first()[0])  # the newest day's files only
    return newest.agg(F.max("ts") - F.make_dt_interval(days=F.lit(days))).first()[0]


def stored_samples(spark: SparkSession, root: str, retention_days: int = 182) -> DataFrame:
    """The samples within the retention; day folders before it are not read and can be deleted at any time."""
    rows = spark.read.parquet(f"{root}/samples")
    oldest = F.lit(retention_start(spark, f"{root}/samples", retention_days))
    return rows.where((F.col("day") >= F.to_date(oldest)) & (F.col("ts") >= oldest)).drop("day")


def current_rates(spark: SparkSession, root: str) -> DataFrame:
    """Deltas and rates of every sample, and whether it came late."""
    return standing(spark.read.parquet(f"{root}/report").drop("fired"))


def alert_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each report row and rule that fired."""
    rows = standing(spark.read.parquet(f"{root}/report").select("source_id", "id", "ts", "fired", "change"))
    return rows.select("source_id", "ts", F.explode("fired").alias("alert_condition_id"), "id")


def current_rollups(spark: SparkSession, root: str, metric: str = "questions") -> DataFrame:
    """Ten-minute, hour and day buckets; the longer ones are merged from the ten-minute windows."""
    windows = current(spark, f"{root}/windows", WINDOW).where("samples > 0")
    grains = F.array(*(F.struct(F.lit(g).alias("grain"), bucket_of("bucket", g).alias("start")) for g in ("10min", "hour", "day")))
    sums = [F.sum(c).alias(c) for c in ("samples", "ts_diff_seconds", "delta", "measured")]
    merged = windows.withColumn("to", F.explode(grains)).groupBy("source_id", F.col("to.grain").alias("grain"), F.col("to.start").alias("bucket")).agg(*sums)
    delta = F.when(F.col("measured") > 0, F.col("delta"))
    return merged.select("source_id", "grain", "bucket", "samples", "ts_diff_seconds", delta.alias(f"{metric}_diff"),
                         rate(delta, F.col("ts_diff_seconds")).alias(f"{metric}_psec"))


def current_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Alert episodes as all samples so far define them."""
    episodes = spark.read.parquet(f"{root}/alerts").where("kind = 'episode'")
    return standing(episodes.drop("elapsed_minutes")).select(
        "source_id", "alert_condition_id", "ts_start", "ts_end", "firings", F.col("ts").isNotNull().alias("resolved"), F.col("ts").alias("resolved_ts"))


def outbox(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Every notice ever due; ``withdrawn`` ones were made void by late samples."""
    notices = spark.read.parquet(f"{root}/alerts").where("kind <> 'episode'")
    key = ["source_id", "alert_condition_id", "ts", "kind", "ts_start", "elapsed_minutes"]
    found = notices.groupBy(*key).agg((F.sum("change") <= 0).alias("withdrawn"))
    return found.join(A.rule_attributes(rules).select("alert_condition_id", "error_level"), "alert_condition_id", "left").select(*key, "error_level", "withdrawn")
