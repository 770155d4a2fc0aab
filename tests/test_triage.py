"""What preceded an alert, against a plain search through all events."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetgauge.jobs import alerts, rates
from fleetgauge.operators.triage import triage

DAY = timedelta(hours=24)


def expected(episodes, restarts, changes):
    """The triage rows of ``episodes``, found by comparing each with every other event."""
    out = {}
    for e in episodes:
        near = lambda ts: e.ts_start - DAY <= ts <= e.ts_start
        own = [o for o in episodes if o.source_id == e.source_id]
        before = [r for r in restarts if r.source_id == e.source_id and near(r.ts)]
        firing = {o.source_id for o in episodes if o.alert_condition_id == e.alert_condition_id and o.ts_start <= e.ts_start
                  and (o.resolved_ts > e.ts_start if o.resolved else o.ts_end >= e.ts_start)}
        out[e.source_id, e.alert_condition_id, e.ts_start] = (
            max(before, key=lambda r: r.ts).restarted_at if before else None,
            sorted({c.variable_name for c in changes if c.source_id == e.source_id and near(c.ts)}),
            sorted({o.alert_condition_id for o in own if o.alert_condition_id != e.alert_condition_id and near(o.ts_start)}),
            max((o.ts_start for o in own if o.alert_condition_id == e.alert_condition_id and o.ts_start < e.ts_start), default=None),
            len(firing - {e.source_id}),
        )
    return out


def by_episode(found):
    rows = found.collect()
    out = {(r.source_id, r.alert_condition_id, r.ts_start):
           (r.restarted_at, r.changed_parameters, r.earlier_alerts, r.previous_start, r.other_servers) for r in rows}
    assert len(out) == len(rows)
    return out


def test_triage_equals_a_search_through_all_events(spark, sf001):
    events = [job(spark, sf001).collect() for job in (alerts.alert_episodes, rates.restart_events, rates.parameter_changes)]
    found = by_episode(alerts.alert_triage(spark, sf001))
    assert found == expected(*events)
    assert all(any(row[i] for row in found.values()) for i in range(5))


def test_borders_of_the_span(spark):
    # Made-up episodes: equal starts, exactly and just over 24 hours apart, open ones that end at another's start.
    at = lambda hour, second=0: datetime(2026, 1, 5) + timedelta(hours=hour, seconds=second)
    episodes = spark.createDataFrame([
        ("a", 1, at(0), at(1), True, at(2)), ("a", 1, at(24), at(24), True, at(25)), ("a", 2, at(24), at(30), False, None),
        ("a", 2, at(0, -1), at(0), True, at(1)), ("b", 2, at(1), at(24), False, None), ("b", 1, at(2), at(2), False, None),
        ("c", 1, at(1), at(23), True, at(24)), ("c", 2, at(24, 1), at(26), False, None),
    ], "source_id string, alert_condition_id int, ts_start timestamp, ts_end timestamp, resolved boolean, resolved_ts timestamp")
    samples = spark.createDataFrame([
        ("a", at(0), 60, 900, 1, 2), ("a", at(0, -1), 30, 900, 5, None), ("a", at(30), 5, 60, 2, 1), ("b", at(0), 60, 90, None, 2), ("b", at(1), 7, 60, 2, 2),
    ], "source_id string, ts timestamp, uptime long, prev_uptime long, size int, prev_size int")
    found = by_episode(triage(episodes, samples, [1, 2, 3], ["size"]))
    assert found == {
        ("a", 1, at(0)): (at(0, -60), ["size"], [2], None, 0),
        ("a", 1, at(24)): (at(0, -60), ["size"], [2], at(0), 0),
        ("a", 2, at(24)): (at(0, -60), ["size"], [1], at(0, -1), 1),
        ("a", 2, at(0, -1)): (at(0, -31), [], [], None, 0),
        ("b", 2, at(1)): (at(1, -7), [], [], None, 0),
        ("b", 1, at(2)): (at(1, -7), [], [2], None, 1),
        ("c", 1, at(1)): (None, [], [], None, 1),
        ("c", 2, at(24, 1)): (None, [], [1], None, 1),
    }
    assert triage(episodes.limit(0), samples, [1, 2, 3], ["size"]).count() == 0
