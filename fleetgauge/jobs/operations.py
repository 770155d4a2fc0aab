"""Jobs for the people who run the fleet: how available it was, and what keeps it busy."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.jobs.rates import snapshots
from fleetgauge.operators.pairing import running_last, with_previous
from fleetgauge.session import ensure_utc
from fleetgauge.sources.tables import read_table


# --- availability_report --------------------------------------------------------

def outages(snaps: DataFrame) -> DataFrame:
    """``source_id``, ``down_from``, ``down_to`` (epoch seconds) and ``outage``, its start, of all times no sample shows a server up.

    A sample shows its server up for ``uptime`` seconds before it, so a later
    sample can tell that an earlier gap was one of the sampling only.  Samples
    are dealt by source and day; what later days show comes from one row a day.
    """
    up = snaps.where("uptime >= 0 AND ts IS NOT NULL").groupBy("source_id", "ts").agg(F.max("uptime").alias("uptime"))
    up = up.select("source_id", "ts", F.to_date("ts").alias("day"), F.unix_seconds("ts").alias("at"), (F.unix_seconds("ts") - F.col("uptime")).alias("since"))
    days = up.groupBy("source_id", "day").agg(F.min("since").alias("since"))
    later = F.min("since").over(Window.partitionBy("source_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing))
    days = days.select("source_id", "day", later.alias("later"))
    rest = F.min("since").over(Window.partitionBy("source_id", "day").orderBy("at").rowsBetween(0, Window.unboundedFollowing))
    shown = up.withColumn("rest", rest).join(days, ["source_id", "day"]).select("source_id", "ts", "at", F.least("rest", "later").alias("up_from"))
    gaps = with_previous(shown, ["at", "up_from"]).withColumn("down", F.coalesce(F.col("up_from") > F.col("prev_at"), F.lit(False)))
    whole = with_previous(gaps.select("source_id", "ts", "at", "up_from", "prev_at", "down", (F.col("down") & (F.col("up_from") == F.col("at"))).alias("whole")), ["whole"])
    starts = F.when(F.col("down") & ~F.coalesce("prev_whole", F.lit(False)), F.col("prev_at"))  # else the server never came up between
    found = running_last(whole.select("source_id", "ts", "prev_at", "up_from", "down", starts.alias("start")), ["start"])
    return found.where("down").select("source_id", F.col("prev_at").alias("down_from"), F.col("up_from").alias("down_to"), F.col("last_start").alias("outage"))


def by_month(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Time spans cut at the borders of UTC months, with their ``month`` and ``seconds``."""
    first, last = F.date_trunc("month", F.timestamp_seconds(start)), F.date_trunc("month", F.timestamp_seconds(F.col(end) - 1))
    months = spans.where(F.col(end) > F.col(start)).withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    past = F.unix_seconds(F.col("month") + F.expr("INTERVAL 1 MONTH"))
    return months.withColumn("seconds", F.least(end, past) - F.greatest(F.col(start), F.unix_seconds("month")))


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds observed and down, and outages, of every server and month; times without samples count as up if the uptime says so."""
    snaps = snapshots(spark, data_dir).select("source_id", "ts", "uptime")
    seen = snaps.where("uptime >= 0").groupBy("source_id").agg(F.min(F.unix_seconds("ts")).alias("first"), F.max(F.unix_seconds("ts")).alias("last"))
    observed = by_month(seen, "first", "last").select("source_id", "month", F.col("seconds").alias("observed_seconds"))
    each = by_month(outages(snaps), "down_from", "down_to").groupBy("source_id", "month", "outage").agg(F.sum("seconds").alias("seconds"))
    down = each.groupBy("source_id", "month").agg(F.sum("seconds").alias("down"), F.count("*").alias("n"), F.max("seconds").alias("longest"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return observed.join(down, ["source_id", "month"], "left").select(
        "source_id", "month", "observed_seconds", zero("down").alias("down_seconds"), zero("n").alias("outages"), zero("longest").alias("longest_outage_seconds"),
        (100.0 * (F.col("observed_seconds") - zero("down")) / F.col("observed_seconds")).alias("availability_percent"),
    )


# --- statement_profile ------------------------------------------------------------

FORM = [  # what makes statements of one form alike, in this order
    (r"(?s)/\*.*?\*/", " "),
    (r"'[^']*'", "?"),
    (r"(?<![0-9A-Za-z_])[0-9]+(?![0-9A-Za-z_])", "?"),
    (r"\?[?,. \t\n\r]*\?", "?"),
]


def statement_form(text: Column) -> Column:
    """A statement without its comments and values, in lower case and with single spaces."""
    for pattern, plain in FORM:
        text = F.regexp_replace(text, pattern, plain)
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(text, r"[ \t\n\r]+", " "))


def statement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statements of all session lists by their form: how often seen, on how many servers, and for how long at most."""
    ensure_utc(spark)
    running = read_table(spark, data_dir, "processes").where("info IS NOT NULL AND command <> 'Sleep'")
    sessions = running.select("source_id", "ts", "id", "time", statement_form(F.col("info")).alias("statement")).dropDuplicates(["source_id", "ts", "id"])
    servers = sessions.groupBy("statement", "source_id").agg(F.count("*").alias("n"), F.max("time").alias("longest"))
    return servers.groupBy("statement").agg(F.sum("n").alias("sightings"), F.count("source_id").alias("servers"), F.max("longest").alias("longest_time"))
