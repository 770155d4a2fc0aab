"""Fleet analysis jobs against reference SQL, pandas versions and laws of their results."""

from __future__ import annotations

import numpy as np
import pandas as pd

from conftest import assert_same, duck
from fleetgauge.jobs import alerts, analysis, charts, metrics, rates


def test_fleet_load_matches_reference_sql(spark, sf001):
    assert_same(analysis.fleet_hourly_load(spark, sf001), duck(sf001, analysis.FLEET_HOURLY_LOAD_SQL))


def test_change_impact_matches_reference_sql(spark, sf001):
    sql = analysis.parameter_change_impact_sql(rates.PARAMETER_CHANGES_SQL)
    assert_same(analysis.parameter_change_impact(spark, sf001), duck(sf001, sql))


def test_drift_lists_each_value_of_disagreeing_servers(spark, sf001):
    latest = duck(sf001, "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY ts DESC, id) AS n FROM snapshots) "
                         "JOIN (SELECT source_id, role FROM sources WHERE enabled AND retired_at IS NULL) USING (source_id) WHERE n = 1")
    expected = {}
    for role, servers in latest.groupby("role"):
        for name in rates.STORE_PARAMETERS:
            values = servers.dropna(subset=[name]).groupby(name).source_id.apply(lambda s: sorted(s))
            if len(values) > 1:
                expected |= {(role, name, int(v)): ids for v, ids in values.items()}
    found = analysis.configuration_drift(spark, sf001).collect()
    assert {(r.role, r.variable_name, int(r.value)): r.source_ids for r in found} == expected
    assert expected and all(r.servers == len(r.source_ids) for r in found)


def test_forecast_fits_a_line_through_daily_peaks(spark, sf001):
    used = metrics.connection_thread_metrics(spark, sf001).select("source_id", "ts", "threads_connected_used_percent").toPandas()
    last = duck(sf001, "SELECT source_id, max(ts) AS last FROM snapshots GROUP BY 1")
    used = used.merge(last.assign(last=last["last"].dt.tz_convert("UTC").dt.tz_localize(None)), on="source_id").dropna()
    used = used[used.ts >= used["last"] - pd.Timedelta(days=30)]
    peaks = used.groupby(["source_id", used.ts.dt.floor("D")]).threads_connected_used_percent.max()
    found = {r.source_id: r for r in analysis.capacity_forecast(spark, sf001).where("resource = 'threads_connected_used_percent'").collect()}
    assert set(found) == set(peaks.index.get_level_values(0))
    for source, own in peaks.groupby(level=0):
        row, days = found[source], (own.index.get_level_values(1) - pd.Timestamp("2026-01-01")).days.to_numpy()
        assert (row.days, row.latest) == (len(own), own.iloc[-1])
        if len(own) > 1:
            slope = np.polyfit(days, own.to_numpy(), 1)[0]
            assert np.isclose(row.slope_per_day, slope, atol=1e-7)
            assert (row.days_to_full is None) == (row.slope_per_day <= 0)
        else:
            assert row.slope_per_day is None and row.days_to_full is None


def test_profile_is_the_mean_of_each_cell(spark, sf001):
    found = analysis.weekly_profile_all_metrics(spark, sf001).toPandas()
    assert set(found.groupby(["source_id", "wd", "hr"]).metric.nunique()) == {33}
    loads = metrics.os_metrics(spark, sf001).select("source_id", "ts", "os_loadavg").toPandas()
    means = loads.groupby(["source_id", loads.ts.dt.weekday.rename("wd"), loads.ts.dt.hour.rename("hr")]).os_loadavg.mean()
    own = found[found.metric == "os_loadavg"].set_index(["source_id", "wd", "hr"]).value
    assert len(own) == len(means) and np.allclose(own.loc[means.index], means, equal_nan=True)


def test_unusual_hours_compare_with_earlier_weeks(spark, sf001):
    hours = metrics.hourly_report_metrics(spark, sf001).select("source_id", "ts", "slow_queries_percent").toPandas().dropna()
    last = duck(sf001, "SELECT source_id, max(ts) AS last FROM snapshots GROUP BY 1")
    hours = hours.merge(last.assign(last=last["last"].dt.tz_convert("UTC").dt.tz_localize(None)), on="source_id")
    recent = hours.ts >= hours["last"] - pd.Timedelta(days=7)
    cell = [hours.source_id, hours.ts.dt.weekday, hours.ts.dt.hour]
    earlier = {k: v.to_numpy() for k, v in hours[~recent].groupby([c[~recent] for c in cell]).slow_queries_percent}
    found = analysis.unusual_hours(spark, sf001).where("metric = 'slow_queries_percent'").toPandas()
    assert len(found) == recent.sum() > 0
    for r in found.itertuples():
        values = earlier.get((r.source_id, r.ts.weekday(), r.ts.hour), np.zeros(0))
        assert r.weeks == len(values)
        if len(values):
            expected = np.median(values)
            spread = np.median(np.abs(values - expected))
            assert np.isclose([r.expected, r.spread], [expected, spread], atol=1e-9).all()
            assert np.isnan(r.score) if spread < 1e-9 else np.isclose(r.score, (r.value - expected) / spread)


def test_slow_statements_correlate_by_rank(spark, sf001):
    found = analysis.slow_query_correlates(spark, sf001).toPandas()
    assert found.metric.nunique() == 32 and found.correlation.dropna().between(-1, 1).all()
    hours = duck(sf001, metrics.HOURLY_REPORT_METRICS_SQL).dropna(subset=["slow_queries_percent", "innodb_read_hit_percent"])
    own = found[found.metric == "innodb_read_hit_percent"].set_index("source_id")
    assert set(own.index) == set(hours.source_id)
    for source, rows in hours.groupby("source_id"):
        ranks = rows[["slow_queries_percent", "innodb_read_hit_percent"]].astype(float).rank()
        single = (ranks.nunique() == 1).any()
        assert own.hours[source] == len(rows)
        assert np.isclose(own.correlation[source], np.nan if single else ranks.corr().iloc[0, 1], equal_nan=True)


def test_rank_correlation_of_ties_and_constants(spark):
    groups = {"up": ([1, 2, 3], [5, 6, 70]), "down": ([1, 2, 3], [3, 2, 1]), "ties": ([1, 1, 2, 3], [4, 1, 1, 9]), "level": ([1, 1], [1, 2]),
              "one": ([1], [1]), "none": ([1, 2, 3, 4], [1, -1, -1, 1])}
    rows = [(name, float(x), float(y)) for name, (xs, ys) in groups.items() for x, y in zip(xs, ys)]
    found = analysis.rank_correlation(spark.createDataFrame(rows, "g string, x double, y double"), ["g"], "x", "y").collect()
    ties = pd.Series(groups["ties"][0]).rank().corr(pd.Series(groups["ties"][1]).rank())
    assert {r.g: (r.hours, None if r.correlation is None else round(r.correlation, 12)) for r in found} == {
        "up": (3, 1.0), "down": (3, -1.0), "ties": (4, round(ties, 12)), "level": (2, None), "one": (1, None), "none": (4, 0.0)}


def test_rule_review_counts_episodes_and_notices(spark, sf001):
    found = analysis.alert_rule_review(spark, sf001).toPandas().set_index("alert_condition_id")
    episodes = alerts.alert_episodes(spark, sf001).toPandas()
    notices = alerts.alert_notifications(spark, sf001).where("kind = 'firing'").toPandas()
    assert found.episodes.sum() == len(episodes) and found.firing_notices.sum() == len(notices)
    told = notices[["source_id", "alert_condition_id", "ts_start"]].drop_duplicates()
    assert found.silent_episodes.sum() == len(episodes) - len(told)
    minutes = (episodes.resolved_ts - episodes.ts_start).dt.total_seconds() / 60
    for rule, median in minutes.groupby(episodes.alert_condition_id).median().items():
        assert np.isclose(found.median_minutes[rule], median, equal_nan=True)


def test_hourly_encodings_have_one_symbol_a_point(spark, sf001):
    found = analysis.hourly_chart_encoding(spark, sf001).collect()
    assert {r.alias for r in found} == {r.alias for r in charts.chart_state(spark, sf001).charts.collect()}
    for r in found:
        compact, text = r.compact.split(","), [part.split(",") for part in r.text.split("|")]
        assert len(compact) == len(text)
        for symbols, numbers in zip(compact, text):
            assert len(symbols) == len(numbers) == r.points
            assert [s == "_" for s in symbols] == [n == "_" for n in numbers] or r.lo == r.hi
