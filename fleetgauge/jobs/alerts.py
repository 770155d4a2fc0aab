"""Alert jobs: firings, history, episodes, pending alerts, notices, receipts and boards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.rules import referenced_names
from fleetgauge.jobs.rates import snapshots
from fleetgauge.operators import alerts as A
from fleetgauge.operators.deltas import latest_sample, pair_samples
from fleetgauge.operators.ordering import global_row_number
from fleetgauge.operators.triage import triage
from fleetgauge.plans.report import report_for_names
from fleetgauge.schema import MetricSchema
from fleetgauge.session import ensure_utc, materialize
from fleetgauge.sources.store import append_new, exists, replace_buckets, write_partitioned
from fleetgauge.sources.tables import read_table

AS_OF = "2026-03-08 00:00:00"


@dataclass
class AlertState:
    rules: DataFrame
    sources: DataFrame
    flagged: DataFrame
    ids: list
    errors: dict

    def firings(self) -> DataFrame:
        return A.firings(self.flagged, self.ids)

    _rows: DataFrame | None = None

    def rows(self) -> DataFrame:
        """Firing rows with their episode start; computed once and reused by every branch.

        The narrow flag table is materialized first, keeping its (source, day)
        partitioning, so the episode passes plan against a short scan and
        need no further shuffle of the rows.
        """
        if self._rows is None:
            cols = ["source_id", "ts", *[c for c in ("_chunk",) if c in self.flagged.columns]]
            flags = materialize(self.flagged.select(*cols, *[A.flag(i) for i in self.ids]))
            self._rows = materialize(A.episode_rows(flags, self.ids))
        return self._rows

    def episodes(self) -> DataFrame:
        return A.episodes(self.rows())

    def notices(self) -> DataFrame:
        rows = self.rows()
        return A.notices(rows, A.episodes(rows), self.rules)


def evaluate(snaps: DataFrame, rules: DataFrame, sources: DataFrame) -> AlertState:
    """Evaluate every enabled rule on every report row.

    The report carries only the columns the rule texts reference, so the
    scan and the pairing shuffle stay narrow however wide the store is.
    """
    enabled = A.enabled_rules(rules)
    names = referenced_names([r["condition_eval"] for r in enabled])
    report = report_for_names(snaps, names, keep_chunk=True)
    flagged, ids, errors = A.evaluate_rules(report, enabled, sources)
    return AlertState(rules, sources, flagged, ids, errors)


def state(spark: SparkSession, data_dir: str) -> AlertState:
    ensure_utc(spark)
    return evaluate(snapshots(spark, data_dir), read_table(spark, data_dir, "rules"), read_table(spark, data_dir, "sources"))


def rule_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (report row, enabled rule) where the rule and its host predicate hold."""
    return state(spark, data_dir).firings()


def record_firings(spark: SparkSession, firings: DataFrame, log_path: str) -> int:
    """Append firings to the alert log; rows already logged are skipped, so a replay adds nothing."""
    return append_new(spark, materialize(firings), log_path, ["source_id", "ts", "alert_condition_id"], by="day")


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert log for people: rule text, description and severity, numbered in sample then rule order."""
    st = state(spark, data_dir)
    attrs = st.rules.select(
        "alert_condition_id", F.trim(F.col("condition_eval")).alias("condition_eval"), "description", "error_level"
    )
    h = st.firings().join(F.broadcast(attrs), "alert_condition_id")
    return global_row_number(
        h, [F.col("ts"), F.col("source_id"), F.col("alert_condition_id")], F.date_trunc("hour", F.col("ts"))
    ).select("source_id", "ts", "alert_condition_id", "condition_eval", "description", "error_level", "seq")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive firings of a rule on a server grouped into episodes that open, extend and resolve."""
    return state(spark, data_dir).episodes()


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people on call ask first about an alert.

    For every episode: restarts, changed settings and other alerts in the 24
    hours before it, its last occurrence, and on how many other servers the
    same rule fires at its start.
    """
    snaps = snapshots(spark, data_dir)
    parameters = MetricSchema.from_frame(snaps).parameters
    st = state(spark, data_dir)
    return triage(materialize(st.episodes()), pair_samples(snaps, ["uptime", *parameters]), st.ids, parameters)


def pending_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alerts at the end of the history, with elapsed minutes, delay status and display rank."""
    st = state(spark, data_dir)
    return A.pending(st.episodes(), st.rules).select(
        "source_id", "alert_condition_id", "ts_start", "ts_end", "elapsed_minutes", "in_error", "error_level", "rank"
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices to send: past the delay, repeated for repetitive rules, and once on resolution."""
    return state(spark, data_dir).notices()


def write_outbox(spark: SparkSession, notices: DataFrame, outbox_path: str) -> int:
    """Keep every notice in an outbox table; replays add nothing."""
    return append_new(spark, materialize(notices), outbox_path, ["source_id", "alert_condition_id", "ts", "kind"], by="day")


def correct_outbox(spark: SparkSession, notices: DataFrame, outbox_path: str) -> dict[str, int]:
    """Bring the stored outbox in line with the ``notices`` now due; returns how many had each status.

    Void notices stay, marked ``withdrawn``.  Only days with a correction are
    written, so a second run with the same notices writes nothing.
    """
    if not exists(spark, outbox_path):
        write_partitioned(notices.withColumn("withdrawn", F.lit(False)), outbox_path)
        return {"added": spark.read.parquet(outbox_path).count()}
    found = materialize(A.corrections(spark.read.parquet(outbox_path).where("NOT withdrawn"), notices))
    mended = found.where("status <> 'kept'").select(*A.NOTICE_KEY, *A.NOTICE_VALUES, (F.col("status") == "withdrawn").alias("withdrawn"))
    if mended.head(1):
        replace_buckets(spark, outbox_path, mended, A.NOTICE_KEY)
    return {r["status"]: r["count"] for r in found.groupBy("status").count().collect()}


def correct_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices sent before the late samples came, corrected by those due with all samples.

    Samples whose id 20 divides are taken as the late ones.
    """
    ensure_utc(spark)
    snaps, rules, sources = (read_table(spark, data_dir, name) for name in ("snapshots", "rules", "sources"))
    earlier = evaluate(snaps.where("id % 20 <> 0"), rules, sources).notices()
    return A.corrections(earlier, evaluate(snaps, rules, sources).notices()).select(
        *A.NOTICE_KEY, "status", *A.NOTICE_VALUES)


def mark_notified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes notified only when a delivery receipt confirms it; unconfirmed ones stay eligible for a retry."""
    st = state(spark, data_dir)
    rows = st.rows()
    eps = A.episodes(rows)
    notes = A.notices(rows, eps, st.rules)
    return A.mark_notified(notes, eps, read_table(spark, data_dir, "receipts"))


def alert_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's open alerts (notified, or awaiting with an ETA), or an OK row."""
    st = state(spark, data_dir)
    rows = st.rows()
    eps = A.episodes(rows)
    notes = A.notices(rows, eps, st.rules)
    marks = A.mark_notified(notes, eps, read_table(spark, data_dir, "receipts"))
    return A.alert_board(st.sources, A.pending(eps, st.rules), marks, st.rules)


def alert_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over the history, episodes, notices, and delivery confirmation, as one episode table.

    One row per episode: its extent and resolution, the notices it produced
    and whether a delivery receipt confirmed its firing notice.
    """
    st = state(spark, data_dir)
    rows = st.rows()
    eps = A.episodes(rows)
    notes = A.notices(rows, eps, st.rules)
    marks = A.mark_notified(notes, eps, read_table(spark, data_dir, "receipts"))
    key = ["source_id", "alert_condition_id", "ts_start"]
    counts = notes.groupBy(*key).agg(
        F.count_if(F.col("kind") == "firing").alias("firing_notices"),
        F.count_if(F.col("kind") == "resolved").alias("resolved_notices"),
    )
    return (
        eps.join(counts, key, "left").join(marks.select(*key, "ts_notified"), key, "left")
        .select(*key, "ts_end", "firings", "resolved", "resolved_ts",
                F.coalesce("firing_notices", F.lit(0)).alias("firing_notices"),
                F.coalesce("resolved_notices", F.lit(0)).alias("resolved_notices"),
                "ts_notified")
    )


def process_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture: active session ids (longest first), the longest time, and idle sessions."""
    ensure_utc(spark)
    return A.process_summary(read_table(spark, data_dir, "processes"))


PROCESS_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT ON (source_id, ts, id) * FROM processes ORDER BY source_id, ts, id)
SELECT source_id, ts,
       count(*) FILTER (WHERE command = 'Sleep') AS sleeping,
       count(*) FILTER (WHERE command <> 'Sleep') AS active,
       coalesce(list(id ORDER BY time DESC NULLS LAST, id) FILTER (WHERE command <> 'Sleep'), []) AS active_ids,
       max(time) FILTER (WHERE command <> 'Sleep') AS longest_time
FROM s GROUP BY source_id, ts
"""


def unreachable_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected servers with no sample in the last max(1 hour, 3 intervals) before 2026-03-08."""
    ensure_utc(spark)
    return A.unreachable(read_table(spark, data_dir, "sources"), snapshots(spark, data_dir), F.lit(AS_OF).cast("timestamp"))


UNREACHABLE_SOURCES_SQL = f"""
WITH e AS (SELECT source_id, greatest(3600, 3 * sample_interval_seconds) AS w FROM sources WHERE enabled AND retired_at IS NULL),
a AS (SELECT e.source_id, max(s.ts) AS last_ts,
             count(s.ts) FILTER (WHERE s.ts >= TIMESTAMPTZ '{AS_OF}+00' - to_seconds(e.w) AND s.ts <= TIMESTAMPTZ '{AS_OF}+00') AS n
      FROM e LEFT JOIN snapshots s USING (source_id) GROUP BY e.source_id)
SELECT source_id, last_ts, CAST(epoch(TIMESTAMPTZ '{AS_OF}+00') - epoch(last_ts) AS BIGINT) AS silent_seconds FROM a WHERE n = 0
"""


def all_clear(latest: DataFrame, pending: DataFrame) -> DataFrame:
    """A message for every server whose latest sample leaves no alert open."""
    clear = latest.join(pending.select("source_id"), "source_id", "left_anti")
    return clear.select("source_id", F.col("ts_latest").alias("ts"), F.lit(0).cast("long").alias("open_alerts"),
                        F.lit(0).cast("long").alias("resolved_alerts"), F.lit("all clear: no open alerts").alias("message"))


def alert_digest(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """One message per server and sample: open alerts, a separator, resolved alerts, and a session summary.

    The session summary is the process list captured with that sample, when
    one was captured and anything is open.  With ``force``, servers without an
    open alert get an all-clear for their latest sample, unless it has a
    message already.
    """
    st = state(spark, data_dir)
    notes = st.notices().join(
        F.broadcast(st.rules.select("alert_condition_id", "description")), "alert_condition_id", "left"
    )
    desc = F.coalesce(F.col("description"), F.lit("(no description)"))
    line = F.when(
        F.col("kind") == "firing",
        F.format_string("%s: %s for %d minutes, since %s", F.upper("error_level"), desc, F.col("elapsed_minutes"),
                        F.date_format("ts_start", "yyyy-MM-dd HH:mm:ss")),
    ).otherwise(F.concat(F.lit("resolved: "), desc))
    item = F.struct(
        (F.col("kind") == "resolved").alias("_resolved"),
        (-A.severity_rank(F.col("error_level"))).alias("_sev"),
        F.col("alert_condition_id").alias("_id"),
        line.alias("_line"),
    )
    g = notes.groupBy("source_id", "ts").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.count_if(F.col("kind") == "firing").alias("open_alerts"),
        F.count_if(F.col("kind") == "resolved").alias("resolved_alerts"),
    )
    procs = A.process_summary(read_table(spark, data_dir, "processes")).select(
        "source_id", "ts", F.format_string(
            "sessions: %d active, %d sleeping; longest %s s; active ids %s",
            F.col("active"), F.col("sleeping"), F.coalesce(F.col("longest_time").cast("string"), F.lit("NULL")),
            F.array_join(F.col("active_ids").cast("array<string>"), ","),
        ).alias("_sessions"),
    )
    j = g.join(procs, ["source_id", "ts"], "left")
    open_lines = F.transform(F.filter("_items", lambda x: ~x["_resolved"]), lambda x: x["_line"])
    done_lines = F.transform(F.filter("_items", lambda x: x["_resolved"]), lambda x: x["_line"])
    body = F.concat_ws(
        "\n",
        F.array_join(open_lines, "\n"),
        F.lit("--"),
        F.array_join(done_lines, "\n"),
        F.when(F.col("open_alerts") > 0, F.col("_sessions")),
    )
    messages = j.select("source_id", "ts", "open_alerts", "resolved_alerts", body.alias("message"))
    if not force:
        return messages
    clear = all_clear(latest_sample(snapshots(spark, data_dir)), A.pending(st.episodes(), st.rules))
    return messages.unionByName(clear.join(messages.select("source_id", "ts"), ["source_id", "ts"], "left_anti"))
