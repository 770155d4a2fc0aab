"""Alert rules over report rows: firings, episodes, pending alerts and notices.

The rule set is small configuration, read once on the driver to build one
boolean column per enabled rule; every rule is then evaluated in a single
projection over the report rows (one scan for all rules).  Host predicates
are evaluated once per source on the ``sources`` table and joined by
source.

Episodes are gaps-and-islands per ``(source, rule)``: a firing row whose
previous report row did not fire opens an episode, later firing rows
extend it, and the next non-firing report row resolves it.  The previous
row, the episode start (a running "last start") and the next row all come
from the chunked neighbour operators in ``pairing``, so a busy source is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetgauge.functions.rules import with_predicates
from fleetgauge.operators.pairing import running_last, with_previous

SEVERITIES = ("debug", "info", "warning", "error", "critical")  # ascending severity


def severity_rank(level: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), level)


def enabled_rules(rules: DataFrame) -> list[Row]:
    """The enabled rules, collected: a small, fixed configuration table."""
    return rules.filter(F.col("enabled")).orderBy("alert_condition_id").collect()


def flag(rule_id: int) -> str:
    return f"_fire_{rule_id}"


def host_flags(sources: DataFrame, rules: Sequence[Row]) -> tuple[DataFrame, list[int]]:
    """Per source, one boolean per rule that has a non-empty host predicate."""
    texts = {
        f"_host_{r['alert_condition_id']}": r["monitored_host_condition_eval"]
        for r in rules
        if (r["monitored_host_condition_eval"] or "").strip()
    }
    flagged, _ = with_predicates(sources.select("source_id", *[c for c in sources.columns if c != "source_id"]), texts)
    ids = [int(n.split("_")[-1]) for n in texts]
    return flagged.select("source_id", *texts.keys()), ids


def evaluate_rules(report: DataFrame, rules: Sequence[Row], sources: DataFrame,
                   hosts: tuple[DataFrame, list[int]] | None = None) -> tuple[DataFrame, list[int], dict]:
    """Report rows plus ``_fire_<id>`` per enabled rule (condition AND host predicate).

    Returns the frame, the evaluated rule ids, and ``{id: reason}`` for
    rules whose text does not resolve against the report (they never fire).
    ``hosts`` may pass host flags prepared once (``prepared_hosts``) for
    repeated evaluations, as a stream does per micro-batch.
    """
    hosts_df, host_ids = hosts if hosts is not None else prepared_hosts(sources, rules)
    df = report
    if host_ids:
        df = df.join(hosts_df, "source_id", "left")
    texts = {f"_cond_{r['alert_condition_id']}": r["condition_eval"] for r in rules}
    ids = [r["alert_condition_id"] for r in rules]
    fires = []
    for rid in ids:
        c = F.col(f"_cond_{rid}")
        if rid in host_ids:
            c = c & F.coalesce(F.col(f"_host_{rid}"), F.lit(False))
        fires.append(c.alias(flag(rid)))
    with_conds, errs = with_predicates(df, texts)
    errors = {int(k.split("_")[-1]): v for k, v in errs.items()}
    return with_conds.select(*report.columns, *fires), ids, errors


def prepared_hosts(sources: DataFrame, rules: Sequence[Row]) -> tuple[DataFrame, list[int]]:
    """Host flags per source."""
    hosts, host_ids = host_flags(sources, rules)
    return hosts, host_ids


def firings(flagged: DataFrame, ids: Sequence[int]) -> DataFrame:
    """One row per (report row, rule) that fired."""
    arr = F.array(*[F.struct(F.lit(i).cast("int").alias("alert_condition_id"), F.col(flag(i)).alias("_f")) for i in ids])
    return (
        flagged.select("source_id", "ts", "id", F.inline(arr))
        .filter(F.col("_f"))
        .select("source_id", "ts", "alert_condition_id", "id")
    )


def episode_rows(flagged: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Firing rows with their episode start and the next report row's time.

    Columns: ``source_id, alert_condition_id, ts, ts_start, next_ts``.
    """
    fl = [flag(i) for i in ids]
    chunk = ["_chunk"] if "_chunk" in flagged.columns else []
    base = flagged.select("source_id", "ts", *chunk, *fl)
    prev = with_previous(base, fl, keep_chunk=True)
    starts = prev.select(
        "source_id", "ts", "_chunk", *fl,
        *[F.when(F.col(f) & ~F.coalesce(F.col(f"prev_{f}"), F.lit(False)), F.col("ts")).alias(f"_start_{i}")
          for f, i in zip(fl, ids)],
    )
    nxt = running_last(starts, [f"_start_{i}" for i in ids], with_next_row=True)
    arr = F.array(*[
        F.struct(F.lit(i).cast("int").alias("alert_condition_id"), F.col(flag(i)).alias("_f"),
                 F.col(f"last__start_{i}").alias("ts_start"))
        for i in ids
    ])
    return (
        nxt.select("source_id", "ts", "next_ts", F.inline(arr))
        .filter(F.col("_f"))
        .select("source_id", "alert_condition_id", "ts", "ts_start", "next_ts")
    )


def episodes(rows: DataFrame) -> DataFrame:
    """Episodes: start, last firing, number of firings, and resolution.

    A partially aggregated group-by on the episode key: a long episode of a
    busy source is reduced in every task before the shuffle.
    """
    return rows.groupBy("source_id", "alert_condition_id", "ts_start").agg(
        F.max("ts").alias("ts_end"),
        F.count(F.lit(1)).alias("firings"),
        F.max_by("next_ts", "ts").alias("resolved_ts"),
    ).select(
        "source_id", "alert_condition_id", "ts_start", "ts_end", "firings",
        F.col("resolved_ts").isNotNull().alias("resolved"), "resolved_ts",
    )


def elapsed_minutes(ts: Column, ts_start: Column) -> Column:
    """Whole minutes from the episode start; 3 extra seconds absorb sampling jitter."""
    return F.floor((ts.cast("long") - ts_start.cast("long") + 3) / 60).cast("long")


def rule_attributes(rules: DataFrame) -> DataFrame:
    return F.broadcast(
        rules.select("alert_condition_id", "enabled", "description", "error_level", "alert_delay_minutes",
                     "repetitive_alert", "condition_eval")
    )


def notices(rows: DataFrame, eps: DataFrame, rules: DataFrame) -> DataFrame:
    """Notices to send, assuming every delivery succeeds.

    'firing' at the first row past the rule's delay, and at every later one
    for repetitive rules; 'resolved' at the resolving row of an episode
    that had a firing notice.  Episodes shorter than their delay end
    silently.
    """
    attrs = rule_attributes(rules)
    r = rows.join(attrs, "alert_condition_id").withColumn("elapsed_minutes", elapsed_minutes(F.col("ts"), F.col("ts_start")))
    in_err = r.filter(F.col("elapsed_minutes") >= F.col("alert_delay_minutes"))
    key = ["source_id", "alert_condition_id", "ts_start"]
    first = in_err.groupBy(*key).agg(F.min("ts").alias("ts"))
    first_rows = in_err.join(first, [*key, "ts"], "left_semi")
    repeats = in_err.filter(F.col("repetitive_alert")).join(first, [*key, "ts"], "left_anti")
    firing = first_rows.unionByName(repeats).select(
        "source_id", "alert_condition_id", "ts", F.lit("firing").alias("kind"), "ts_start", "elapsed_minutes", "error_level"
    )
    resolved = (
        eps.filter(F.col("resolved")).join(first.select(*key), key, "left_semi").join(attrs, "alert_condition_id")
        .select(
            "source_id", "alert_condition_id", F.col("resolved_ts").alias("ts"), F.lit("resolved").alias("kind"),
            "ts_start", F.lit(None).cast("long").alias("elapsed_minutes"), "error_level",
        )
    )
    return firing.unionByName(resolved)


NOTICE_KEY = ["source_id", "alert_condition_id", "ts", "kind"]
NOTICE_VALUES = ["ts_start", "elapsed_minutes", "error_level"]


def corrections(earlier: DataFrame, final: DataFrame) -> DataFrame:
    """What became of the notices in ``earlier`` now that those in ``final`` are due.

    ``status`` is ``withdrawn`` for a notice that is void, ``added`` for one that was
    missed, ``changed`` if its episode began at another time, else ``kept``.
    Withdrawn notices keep their old values, all others have the new ones.
    """
    old = earlier.select(*NOTICE_KEY, F.struct(*NOTICE_VALUES).alias("_old"))
    both = old.join(final.select(*NOTICE_KEY, F.struct(*NOTICE_VALUES).alias("_new")), NOTICE_KEY, "full")
    same = F.col("_old.ts_start").eqNullSafe(F.col("_new.ts_start")) & F.col("_old.elapsed_minutes").eqNullSafe(F.col("_new.elapsed_minutes"))
    status = F.when(F.col("_new").isNull(), "withdrawn").when(F.col("_old").isNull(), "added").when(same, "kept").otherwise("changed")
    return both.select(*NOTICE_KEY, status.alias("status"), F.coalesce("_new", "_old").alias("_row")).select(*NOTICE_KEY, "status", "_row.*")


def pending(eps: DataFrame, rules: DataFrame) -> DataFrame:
    """Open episodes with elapsed minutes, whether past their delay, and display rank per source."""
    p = eps.filter(~F.col("resolved")).join(rule_attributes(rules), "alert_condition_id")
    p = p.withColumn("elapsed_minutes", elapsed_minutes(F.col("ts_end"), F.col("ts_start"))).withColumn(
        "in_error", F.col("elapsed_minutes") >= F.col("alert_delay_minutes")
    )
    w = Window.partitionBy("source_id").orderBy(
        F.desc("in_error"), F.desc(severity_rank(F.col("error_level"))), F.desc("elapsed_minutes"), F.asc("alert_condition_id")
    )
    return p.withColumn("rank", F.row_number().over(w).cast("int"))


def mark_notified(notes: DataFrame, eps: DataFrame, receipts: DataFrame) -> DataFrame:
    """Episodes with a firing notice, notified only when a delivery receipt confirms it."""
    key = ["source_id", "alert_condition_id", "ts_start"]
    had = notes.filter(F.col("kind") == "firing").select(*key).distinct()
    got = receipts.groupBy(*key).agg(F.min("delivered_at").alias("ts_notified"))
    return (
        eps.select(*key).join(had, key, "left_semi").join(got, key, "left")
        .select(*key, "ts_notified", F.col("ts_notified").isNotNull().alias("notified"))
    )


def alert_board(sources: DataFrame, pend: DataFrame, marks: DataFrame, rules: DataFrame) -> DataFrame:
    """Per source: each open alert as 'notified' or 'awaiting' (with ETA), or one 'ok' row."""
    key = ["source_id", "alert_condition_id", "ts_start"]
    p = pend.join(marks.select(*key, "ts_notified"), key, "left")
    rows = p.select(
        "source_id",
        "alert_condition_id",
        F.when(F.col("ts_notified").isNotNull(), "notified").otherwise("awaiting").alias("status"),
        "error_level",
        F.when(
            F.col("ts_notified").isNull(),
            F.col("ts_start") + F.make_dt_interval(mins=F.col("alert_delay_minutes")),
        ).alias("eta"),
    )
    ok = sources.select("source_id").join(rows.select("source_id"), "source_id", "left_anti").select(
        "source_id",
        F.lit(None).cast("int").alias("alert_condition_id"),
        F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("error_level"),
        F.lit(None).cast("timestamp").alias("eta"),
    )
    listed = rows.join(sources.select("source_id"), "source_id", "left_semi")
    return listed.unionByName(ok)


def process_summary(processes: DataFrame) -> DataFrame:
    """Per capture: sessions doing work (longest first), their longest time, and idle sessions.

    Copies of a session in one capture count once.  The ordered id list of a
    capture is bounded by the server's connection limit.
    """
    s = processes.dropDuplicates(["source_id", "ts", "id"])
    active = F.col("command") != F.lit("Sleep")
    order_key = F.struct(
        F.col("time").isNull().alias("_tnull"), (-F.col("time")).alias("_tdesc"), F.col("id").alias("_id")
    )
    g = s.groupBy("source_id", "ts").agg(
        F.count_if(~active).alias("sleeping"),
        F.count_if(active).alias("active"),
        F.sort_array(F.collect_list(F.when(active, order_key))).alias("_ids"),
        F.max(F.when(active, F.col("time"))).alias("longest_time"),
    )
    return g.select(
        "source_id", "ts", "sleeping", "active",
        F.transform("_ids", lambda x: x["_id"]).alias("active_ids"), "longest_time",
    )


def unreachable(sources: DataFrame, snapshots: DataFrame, as_of: Column) -> DataFrame:
    """Expected sources with no sample in ``[as_of - window, as_of]``.

    window = greatest(3600, 3 * sample_interval_seconds).  Per-source
    aggregates are partial; the expected set is a small dimension.
    """
    exp = sources.filter(F.col("enabled") & F.col("retired_at").isNull()).select(
        "source_id", F.greatest(F.lit(3600), F.col("sample_interval_seconds") * 3).alias("_window")
    )
    s = snapshots.select("source_id", "ts").join(exp, "source_id")
    lo = as_of - F.make_dt_interval(secs=F.col("_window"))
    agg = s.groupBy("source_id").agg(
        F.max("ts").alias("last_ts"),
        F.count_if((F.col("ts") >= lo) & (F.col("ts") <= as_of)).alias("_recent"),
    )
    j = exp.join(agg, "source_id", "left").filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
    return j.select(
        "source_id", "last_ts", (as_of.cast("long") - F.col("last_ts").cast("long")).alias("silent_seconds")
    )
