"""Chart scales and encodings against a brute-force pandas version over the same ten-minute series."""

from __future__ import annotations

import math
import string
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from conftest import assert_same, duck
from fleetgauge.jobs import charts as CJ
from fleetgauge.plans import charts as C

ALPHA = string.ascii_uppercase + string.ascii_lowercase + string.digits


def half_up(x: float) -> int:
    return int(Decimal(repr(float(x))).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def state(spark, sf001):
    st = CJ.chart_state(spark, sf001)
    ten = st.ten.toPandas()
    charts = st.charts.toPandas()
    return st, ten, charts


def _expected(ten: pd.DataFrame, charts: pd.DataFrame, integer_metrics):
    scale, compact, text = {}, {}, {}
    for sid, g in ten.groupby("source_id"):
        g = g.set_index("ts").sort_index()
        grid = pd.date_range(g.index.min(), g.index.max(), freq="10min")
        for _, ch in charts.iterrows():
            mets = list(ch["metrics"])
            vals = [g[m].dropna() for m in mets]
            mins = [v.min() for v in vals if len(v)]
            maxs = [v.max() for v in vals if len(v)]
            lo = min(mins) if mins else None
            hi = max(maxs) if maxs else None
            if ch["from_zero"]:
                lo = min(0.0, lo) if lo is not None else 0.0
            if ch["to_hundred"]:
                hi = max(100.0, hi) if hi is not None else 100.0
            scale[(sid, ch["alias"])] = (lo, hi)
            cparts, tparts = [], []
            for m, v in zip(mets, vals):
                series = g[m].reindex(grid)
                s = ""
                for x in series:
                    ok = not pd.isna(x) and lo is not None and hi is not None and hi != lo
                    s += ALPHA[half_up(61.0 * (x - lo) / (hi - lo))] if ok else "_"
                cparts.append(s)
                if m in integer_metrics:
                    d = 0
                elif len(v) and v.max() - v.min() > 0:
                    d = max(1, math.ceil(-math.log(v.max() - v.min())))
                else:
                    d = 1
                pts = []
                for x in series:
                    if pd.isna(x):
                        pts.append("_")
                    else:
                        q = Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-d), rounding=ROUND_DOWN)
                        txt = f"{abs(q):.{d}f}"
                        pts.append(("-" if q < 0 else "") + txt)
                tparts.append(",".join(pts))
            compact[(sid, ch["alias"])] = (len(grid), ",".join(cparts))
            text[(sid, ch["alias"])] = "|".join(tparts)
    return scale, compact, text


def test_scale_and_encodings_match_brute_force(state):
    st, ten, charts = state
    ints = C.integer_metrics(st.snaps)
    exp_scale, exp_compact, exp_text = _expected(ten, charts, ints)
    got_scale = {(r.source_id, r.alias): (r.lo, r.hi) for r in st.scale().collect()}
    assert got_scale.keys() == exp_scale.keys()
    for k, (lo, hi) in exp_scale.items():
        glo, ghi = got_scale[k]
        assert (glo is None) == (lo is None) and (glo is None or math.isclose(glo, lo, rel_tol=1e-12, abs_tol=1e-12)), k
        assert (ghi is None) == (hi is None) and (ghi is None or math.isclose(ghi, hi, rel_tol=1e-12, abs_tol=1e-12)), k
    got_c = {(r.source_id, r.alias): (r.points, r.encoded) for r in C.encode(st.grid(), st.rows, st.scale()).collect()}
    assert got_c == exp_compact
    digits = C.text_digits(st.bounds(), ints)
    got_t = {(r.source_id, r.alias): r.encoded for r in C.encode(st.grid(), st.rows, st.scale(), digits).collect()}
    assert got_t == exp_text
    for points, enc in got_c.values():
        assert all(len(p) == points for p in enc.split(","))


def test_decode_is_within_half_a_step(state):
    st, ten, charts = state
    scale = st.scale()
    dec = C.decode(C.encode(st.grid(), st.rows, scale), scale, st.first_ts()).toPandas()
    sc = scale.toPandas().set_index(["source_id", "alias"])
    rows = {r.alias: list(r.metrics) for r in charts.itertuples()}
    t = ten.set_index(["source_id", "ts"])
    checked = 0
    for r in dec.dropna(subset=["value"]).itertuples():
        lo, hi = sc.loc[(r.source_id, r.alias)]
        orig = t.loc[(r.source_id, r.ts), rows[r.alias][r.series_index]]
        assert abs(r.value - orig) <= (hi - lo) / 122 + 1e-9
        checked += 1
    assert checked > 0


def test_hand_worked_compact_case(spark):
    # The worked series 2.00, 0.50, -, -, -, 1.00, 0.50 on the scale 0..2.
    from pyspark.sql import functions as F
    from fleetgauge.functions.encoding import compact_char, truncated_text

    vals = [2.0, 0.5, None, None, None, 1.0, 0.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k int, v double")
    rows = df.orderBy("k").select(compact_char(F.col("v"), F.lit(0.0), F.lit(2.0)).alias("c"),
                                  truncated_text(F.col("v"), F.lit(1)).alias("t")).collect()
    assert "".join(r.c for r in rows) == "9P___fP"
    assert ",".join(r.t for r in rows) == "2.0,0.5,_,_,_,1.0,0.5"
    neg = spark.createDataFrame([(-2.39,), (-0.10,)], "v double").select(truncated_text(F.col("v"), F.lit(2)).alias("t"))
    assert [r.t for r in neg.collect()] == ["-2.39", "-0.10"]


@pytest.mark.parametrize("name", ["profile_encoding", "series_csv_export"])
def test_exports_match_reference_sql(spark, sf001, name):
    assert_same(getattr(CJ, name)(spark, sf001), duck(sf001, getattr(CJ, name.upper() + "_SQL")))


def test_json_export_matches_as_parsed_json(spark, sf001):
    import json

    a = {r.source_id: (r.first_ts, json.loads(r.json)) for r in CJ.series_json_export(spark, sf001).collect()}
    b = duck(sf001, CJ.SERIES_JSON_EXPORT_SQL)
    assert len(a) == len(b)
    for r in b.itertuples():
        assert a[r.source_id][1] == json.loads(r.json)
