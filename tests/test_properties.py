"""Property tests on random small frames: group fills and exact quantiles
against pandas and numpy, and the binned density's error bound."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.operators import impute, stats
from indicata.operators.quantiles import group_quantiles

keys = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(-50, 50).map(float),
                   st.floats(-1e3, 1e3, allow_nan=False).map(lambda v: round(v, 3)))
frames = st.lists(st.tuples(keys, values), min_size=1, max_size=40)


def _frame(spark, rows):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)],
                                 "id int, g string, v double").repartition(3)


@settings(max_examples=25, deadline=None)
@given(frames, st.sampled_from(["mean", "median"]))
def test_group_fill_against_pandas(spark, rows, stat):
    df = _frame(spark, rows)
    got = {r["id"]: r["v"] for r in impute.fill_from_groups(df, [("v", stat, ("g",))]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    per_group = pdf.groupby("g")["v"].agg(stat)
    for i, (g, v) in enumerate(rows):
        if v is not None:
            assert got[i] == v
        elif g is None or pd.isna(per_group.get(g, np.nan)):
            assert got[i] is None
        else:
            assert math.isclose(got[i], per_group[g], rel_tol=1e-9, abs_tol=1e-9)
    again = {r["id"]: r["v"] for r in impute.fill_from_groups(
        spark.createDataFrame([(i, rows[i][0], got[i]) for i in got], "id int, g string, v double"),
        [("v", stat, ("g",))]).collect()}
    assert again == got


@settings(max_examples=25, deadline=None)
@given(frames, st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_against_numpy(spark, rows, probs):
    df = _frame(spark, rows)
    got = {(r["g"], r["p"]): r["value"]
           for r in group_quantiles(df, ["g"], "v", probs).collect()}
    for g in {k for k, _ in rows if k is not None}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for p in probs:
            if len(vals) == 0:
                assert (g, float(p)) not in got
            else:
                assert math.isclose(got[(g, float(p))], float(np.quantile(vals, p)),
                                    rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(0, 100, allow_nan=False), min_size=3, max_size=200),
       st.lists(st.floats(1e4, 1e5, allow_nan=False), max_size=2))
def test_binned_density_bound(spark, body, far):
    df = spark.createDataFrame([(v,) for v in body + far], "v double")
    exact = {r["point"]: r["density"] for r in stats.kde(df, "v").collect()}
    binned = {r["point"]: r["density"] for r in stats.kde_binned(df, "v").collect()}
    assert exact.keys() == binned.keys()
    if exact:
        top = max(exact.values())
        assert all(abs(binned[p] - exact[p]) <= 0.001 * top for p in exact)
