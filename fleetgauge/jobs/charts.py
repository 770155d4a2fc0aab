"""Chart jobs: scales, encodings, decoding, profiles, exports, axes, payloads, reports."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs import rollups as RJ
from fleetgauge.jobs.rates import snapshots
from fleetgauge.plans import charts as C
from fleetgauge.session import materialize
from fleetgauge.sources.tables import read_table


@dataclass
class ChartState:
    snaps: DataFrame
    charts: DataFrame
    metrics: list
    rows: DataFrame
    _ten: DataFrame | None = field(default=None)

    @property
    def ten(self) -> DataFrame:
        """Recent ten-minute series of every chart metric, computed once per job."""
        if self._ten is None:
            self._ten = materialize(C.recent_ten_minute(self.snaps, self.metrics))
        return self._ten

    def bounds(self) -> DataFrame:
        return C.metric_bounds(C.to_long(self.ten, self.metrics))

    def scale(self) -> DataFrame:
        return C.chart_scale(self.bounds(), self.rows)

    def grid(self) -> DataFrame:
        return C.grid_long(self.ten, self.metrics)

    def first_ts(self) -> DataFrame:
        return self.ten.groupBy("source_id").agg(F.min("ts").alias("_first"))


def chart_state(spark: SparkSession, data_dir: str) -> ChartState:
    snaps = snapshots(spark, data_dir)
    charts = read_table(spark, data_dir, "charts")
    return ChartState(snaps, charts, C.chart_metrics(charts), C.chart_metric_rows(charts))


def chart_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertical range per server and chart over its recent ten-minute series."""
    return chart_state(spark, data_dir).scale()


def compact_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart's recent series as one character per ten-minute point."""
    st = chart_state(spark, data_dir)
    return C.encode(st.grid(), st.rows, st.scale()).select("source_id", "alias", "points", "encoded")


def text_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chart's recent series as numbers truncated to the digits that matter."""
    st = chart_state(spark, data_dir)
    digits = C.text_digits(st.bounds(), C.integer_metrics(st.snaps))
    return C.encode(st.grid(), st.rows, st.scale(), digits).select("source_id", "alias", "encoded")


def decode_compact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact chart descriptors turned back into timed points, as a chart reader does."""
    st = chart_state(spark, data_dir)
    scale = st.scale()
    compact = C.encode(st.grid(), st.rows, scale)
    return C.decode(compact, scale, st.first_ts())


def profile_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's weekly query-rate profile as a bubble grid (x from hour, y from weekday)."""
    return C.profile_encoding(RJ.weekly_profile(spark, data_dir), "questions_psec")


PROFILE_ENCODING_SQL = (
    "WITH p AS (" + RJ.WEEKLY_PROFILE_SQL + "), b AS (SELECT source_id, least(0, min(questions_psec)) AS b, "
    "max(questions_psec) AS m FROM p GROUP BY source_id) "
    "SELECT source_id, CAST(count(*) AS INTEGER) AS cells, "
    "string_agg(CAST(CAST(round(100 * CAST(hr AS DECIMAL(10,0)) / 23) AS BIGINT) AS VARCHAR), ',' ORDER BY wd, hr) AS xs, "
    "string_agg(CAST(CAST(round(100 * CAST(wd AS DECIMAL(10,0)) / 6) AS BIGINT) AS VARCHAR), ',' ORDER BY wd, hr) AS ys, "
    "string_agg(CASE WHEN questions_psec IS NULL OR m = b THEN '_' ELSE "
    "CAST(CAST(round(100.0 * (questions_psec - b) / (m - b)) AS BIGINT) AS VARCHAR) END, ',' ORDER BY wd, hr) AS sizes "
    "FROM p JOIN b USING (source_id) GROUP BY source_id"
)


def _gap_filled(spark, data_dir) -> DataFrame:
    return RJ.gap_filled_hourly_series(spark, data_dir)


def series_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's gap-filled hourly query rate as CSV text (header, then one line per hour)."""
    g = _gap_filled(spark, data_dir)
    line = F.concat(
        F.date_format("timeseries_ts", "yyyy-MM-dd HH:mm:ss"), F.lit(","),
        F.when(F.col("questions_psec").isNotNull(), F.format_string("%.2f", F.col("questions_psec"))).otherwise(F.lit("")),
    )
    per = g.groupBy("source_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("timeseries_key").alias("p"), line.alias("s")))).alias("_l")
    )
    return per.select(
        "source_id",
        F.concat(F.lit("Date,questions_psec\n"), F.array_join(F.transform("_l", lambda x: x["s"]), "\n")).alias("csv"),
    )


SERIES_CSV_EXPORT_SQL = (
    "WITH g AS (" + RJ.GAP_FILLED_HOURLY_SERIES_SQL + ") SELECT source_id, 'Date,questions_psec' || chr(10) || "
    "string_agg(strftime(timeseries_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ',' || "
    "coalesce(printf('%.2f', questions_psec), ''), chr(10) ORDER BY timeseries_key) AS csv FROM g GROUP BY source_id"
)


def series_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server's gap-filled hourly query rate as a JSON array of [minute offset, value]."""
    g = _gap_filled(spark, data_dir)
    per = g.groupBy("source_id").agg(
        F.min("timeseries_ts").alias("first_ts"),
        F.sort_array(F.collect_list(F.struct("timeseries_key", "timeseries_ts", "questions_psec"))).alias("_l"),
    )
    def point(x):
        return F.array(
            F.floor((x["timeseries_ts"].cast("long") - F.col("first_ts").cast("long")) / 60).cast("double"),
            F.round(x["questions_psec"], 2),
        )

    return per.select("source_id", "first_ts", F.to_json(F.transform("_l", point)).alias("json"))


SERIES_JSON_EXPORT_SQL = (
    "WITH g AS (" + RJ.GAP_FILLED_HOURLY_SERIES_SQL + ") SELECT source_id, min(timeseries_ts) AS first_ts, "
    "to_json(list([CAST(floor((epoch(timeseries_ts) - epoch(first_ts_)) / 60) AS DOUBLE), round(questions_psec, 2)] "
    "ORDER BY timeseries_key))::VARCHAR AS json FROM (SELECT *, min(timeseries_ts) OVER (PARTITION BY source_id) AS first_ts_ FROM g) "
    "GROUP BY source_id"
)
