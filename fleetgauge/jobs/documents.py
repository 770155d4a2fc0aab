"""Report documents: what a page of a server's report shows, section by section.

Layouts: ``full`` (every chart at every grain), ``brief`` (the last 24 hours by
subject, and user metrics), ``weekly`` (bubble charts of the typical week),
``custom`` (all user metrics, with their labels), ``alerts`` (open alerts) and
``zoom:<chart>`` (one chart at every grain, with exact values).  A document lists
its sections for navigation, so a page can be drawn from it without a query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.alerts import alert_board
from fleetgauge.jobs.analysis import weekly_profile_all_metrics
from fleetgauge.jobs.custom import flatten_custom
from fleetgauge.jobs.reports import chart_payloads
from fleetgauge.plans.charts import profile_encoding
from fleetgauge.session import materialize

PERIODS = {"sample": "last 24 hours", "hour": "last 10 days", "day": "last year"}
SUBJECTS = {
    "statements": ["query rate", "statement shares", "slow share"],
    "buffer pool": ["buffer pool use", "buffer pool hit", "row activity"],
    "writes": ["log volume", "data file io"],
    "reads": ["scans", "handler reads", "sort passes"],
    "tables": ["table cache use", "disk tmp share", "table locks"],
    "connections": ["connections", "aborted", "threads"],
    "replication": ["replica lag", "relay space"],
    "host": ["cpu", "load", "memory", "disk use"],
}
CUSTOM = "user metrics"
ITEM = ["source_id", "layout", "section_no", "section", "item_no", "name", "content"]


def _items(rows: DataFrame, layout: Column | str, section_no: Column, section: Column, item_no: Column, name: Column, content: Column) -> DataFrame:
    layout = F.lit(layout) if isinstance(layout, str) else layout
    return rows.select("source_id", *(c.alias(n) for c, n in zip((layout, section_no, section, item_no.cast("long"), name, content), ITEM[1:])))


def _position(value: Column, listed: list[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, listed)), value).cast("int")


def report_items(payloads: DataFrame, profiles: DataFrame, custom: DataFrame, board: DataFrame) -> DataFrame:
    """Every item of every layout: its section, its place there, its name and what to show."""
    alias, grain, zero = F.col("alias"), F.col("grain"), F.lit(0)
    period = reduce(lambda c, g: c.when(grain == g, PERIODS[g]), PERIODS, F)
    period_no = _position(grain, list(PERIODS))
    subjects = [(no, subject, place, chart) for no, (subject, charts) in enumerate(SUBJECTS.items(), 1) for place, chart in enumerate(charts)]
    places = payloads.sparkSession.createDataFrame(subjects, "no int, subject string, place int, alias string")
    recent = payloads.where(grain == "sample").join(F.broadcast(places), "alias")
    own = custom.select("source_id", F.posexplode("custom_charts").alias("place", "chart")).select("source_id", "place", "chart.*")
    label = F.coalesce("description", F.concat(F.lit("custom_"), F.col("custom_query_id")))
    grid = F.concat_ws("\n", F.concat(F.lit("x="), "xs"), F.concat(F.lit("y="), "ys"), F.concat(F.lit("size="), "sizes"))
    alert = F.concat_ws(" ", "status", "error_level", F.date_format("eta", "yyyy-MM-dd HH:mm"))
    parts = [
        _items(payloads, "full", period_no, period, zero, alias, F.col("compact_payload")),
        _items(payloads, F.concat(F.lit("zoom:"), alias), period_no, period, zero, alias, F.col("text_payload")),
        _items(recent, "brief", F.col("no"), F.col("subject"), F.col("place"), alias, F.col("compact_payload")),
        _items(own.where("payload IS NOT NULL"), "brief", F.lit(len(SUBJECTS) + 1), F.lit(CUSTOM), F.col("place"), label, F.col("payload")),
        _items(own, "custom", F.lit(1), F.lit(CUSTOM), F.col("place"), label, F.col("payload")),
        _items(profiles, "weekly", F.lit(1), F.lit("typical week"), zero, F.col("metric"), grid),
        _items(board, "alerts", F.lit(1), F.lit("open alerts"), F.coalesce("alert_condition_id", zero), F.coalesce(F.col("alert_condition_id").cast("string"), F.lit("all")), alert),
    ]
    return reduce(DataFrame.unionByName, parts)


def assemble(items: DataFrame) -> DataFrame:
    """One row per source and layout: ``navigation`` lists the sections, ``document`` is the JSON of all of them."""
    item = F.struct("item_no", "name", "content")
    sections = items.groupBy("source_id", "layout", "section_no", "section").agg(F.sort_array(F.collect_list(item)).alias("items"))
    shown = F.transform("items", lambda i: F.struct(i["name"].alias("name"), i["content"].alias("content")))
    section = F.struct("section_no", F.col("section").alias("title"), shown.alias("items"))
    whole = sections.groupBy("source_id", "layout").agg(F.sort_array(F.collect_list(section)).alias("sections"))
    titled = F.transform("sections", lambda s: F.struct(s["title"].alias("title"), s["items"].alias("items")))
    return whole.select("source_id", "layout", F.transform("sections", lambda s: s["title"]).alias("navigation"), F.to_json(titled).alias("document"))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report documents of every server, one row for each layout; ``write_documents`` stores them."""
    profiles = profile_encoding(weekly_profile_all_metrics(spark, data_dir), "value", ["source_id", "metric"])
    payloads = materialize(chart_payloads(spark, data_dir))
    return assemble(report_items(payloads, profiles, flatten_custom(spark, data_dir), alert_board(spark, data_dir)))


def write_documents(documents: DataFrame, path: str) -> None:
    """Store documents in a folder for each source and layout, replacing those of the last run."""
    documents.repartition("source_id", "layout").write.mode("overwrite").partitionBy("source_id", "layout").parquet(path)
