"""Alert episodes and notices: a hand-worked case and a brute-force walk over real rule flags."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest

from fleetgauge.jobs import alerts as AJ
from fleetgauge.operators import alerts as A
from fleetgauge.functions.rules import with_predicates

RULE_SCHEMA = (
    "alert_condition_id int, enabled boolean, condition_eval string, monitored_host_condition_eval string, "
    "description string, error_level string, alert_delay_minutes int, repetitive_alert boolean"
)


def _ts(hms: str) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2026, 1, 5, h, m, s)


# Made-up rule flags for the test: the worked episode case.
HAND = [("00:00:00", False), ("00:05:00", True), ("00:10:00", True), ("00:14:58", True), ("00:20:00", True),
        ("00:25:00", None), ("00:30:00", True), ("00:35:00", False)]


def _hand_frames(spark, repetitive: bool):
    rows = [("s1", _ts(t), i + 1, f) for i, (t, f) in enumerate(HAND)]
    flagged = spark.createDataFrame(rows, "source_id string, ts timestamp, id long, _fire_1 boolean").selectExpr(
        "source_id", "ts", "id", "coalesce(_fire_1, false) AS _fire_1"
    )
    rules = spark.createDataFrame([(1, True, "x", "", "demo rule", "error", 10, repetitive)], RULE_SCHEMA)
    return flagged, rules


@pytest.mark.parametrize("repetitive", [False, True])
def test_hand_worked_episodes_and_notices(spark, repetitive):
    flagged, rules = _hand_frames(spark, repetitive)
    rows = A.episode_rows(flagged, [1])
    eps = A.episodes(rows).orderBy("ts_start").collect()
    assert [(e.ts_start, e.ts_end, e.firings, e.resolved, e.resolved_ts) for e in eps] == [
        (_ts("00:05:00"), _ts("00:20:00"), 4, True, _ts("00:25:00")),
        (_ts("00:30:00"), _ts("00:30:00"), 1, True, _ts("00:35:00")),
    ]
    notes = A.notices(rows, A.episodes(rows), rules).orderBy("ts", "kind").collect()
    got = [(n.ts, n.kind, n.elapsed_minutes) for n in notes]
    expected = [(_ts("00:14:58"), "firing", 10)]
    if repetitive:
        expected.append((_ts("00:20:00"), "firing", 15))
    expected.append((_ts("00:25:00"), "resolved", None))
    assert got == expected


def test_open_episode_is_pending(spark):
    flagged, rules = _hand_frames(spark, False)
    flagged = flagged.filter("ts < timestamp'2026-01-05 00:25:00'")
    eps = A.episodes(A.episode_rows(flagged, [1]))
    p = A.pending(eps, rules).collect()
    assert len(p) == 1 and p[0].elapsed_minutes == 15 and p[0].in_error and p[0].rank == 1


def _brute_force_episodes(flags: pd.DataFrame, ids) -> pd.DataFrame:
    out = []
    for sid, g in flags.sort_values("ts").groupby("source_id"):
        ts = list(g["ts"])
        for i in ids:
            f = list(g[f"_fire_{i}"])
            k = 0
            while k < len(f):
                if f[k]:
                    j = k
                    while j + 1 < len(f) and f[j + 1]:
                        j += 1
                    res = ts[j + 1] if j + 1 < len(f) else None
                    out.append((sid, i, ts[k], ts[j], j - k + 1, res is not None, res))
                    k = j + 1
                else:
                    k += 1
    return pd.DataFrame(out, columns=["source_id", "alert_condition_id", "ts_start", "ts_end", "firings", "resolved", "resolved_ts"])


def test_episodes_match_brute_force_walk(spark, sf001):
    st = AJ.state(spark, sf001)
    flags = st.flagged.select("source_id", "ts", *[A.flag(i) for i in st.ids]).toPandas()
    expected = _brute_force_episodes(flags, st.ids)
    got = st.episodes().toPandas()
    key = ["source_id", "alert_condition_id", "ts_start"]
    a = got.sort_values(key).reset_index(drop=True)
    b = expected.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    for c in ["source_id", "alert_condition_id", "ts_start", "ts_end", "firings", "resolved"]:
        assert list(a[c]) == list(b[c]), c
    assert list(a["resolved_ts"].isna()) == list(b["resolved_ts"].isna())
    # At most one open episode per (source, rule).
    assert not a[~a.resolved].duplicated(["source_id", "alert_condition_id"]).any()


def test_rule_truth_rules(spark):
    df = spark.createDataFrame([(0.4, 2, None), (1.5, 0, 3), (-1.0, 5, 1)], "x double, n long, m long")
    out, errors = with_predicates(df, {"num": " x ", "div": "m / n > 0", "empty": "", "bad": "no_such_column > 1"})
    rows = out.orderBy("x").collect()
    assert [r.num for r in rows] == [True, False, True]
    # Division by zero inside a rule is NULL, hence false, instead of an error.
    assert [r.div for r in rows] == [True, False, False]
    assert [r.empty for r in rows] == [True, True, True]
    assert errors == {"bad": "does not resolve"} and [r.bad for r in rows] == [False, False, False]


def test_mark_notified_uses_first_receipt_and_ignores_strays(spark):
    flagged, rules = _hand_frames(spark, False)
    rows = A.episode_rows(flagged, [1])
    eps = A.episodes(rows)
    notes = A.notices(rows, eps, rules)
    # Made-up delivery receipts for the test, one of them for an unknown episode.
    receipts = spark.createDataFrame(
        [("s1", 1, _ts("00:05:00"), _ts("00:16:00")), ("s1", 1, _ts("00:05:00"), _ts("00:15:30")),
         ("s1", 1, _ts("00:30:00"), _ts("00:31:00")), ("s9", 7, _ts("00:05:00"), _ts("00:15:00"))],
        "source_id string, alert_condition_id int, ts_start timestamp, delivered_at timestamp",
    )
    marks = A.mark_notified(notes, eps, receipts).collect()
    assert [(m.ts_start, m.ts_notified, m.notified) for m in marks] == [(_ts("00:05:00"), _ts("00:15:30"), True)]
