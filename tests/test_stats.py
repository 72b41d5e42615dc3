"""Quantiles, fences, histograms, densities and fits on rows built here, plus
bound checks of the approximate operators against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicata.operators import profile, stats
from indicata.plans import health


def _values_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def test_quartiles_fences_and_whiskers(spark):
    df = _values_frame(spark, [1.0, 2.0, 3.0, 10.0, None])
    row = stats.box_stats(df, ["v"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert (row["lower_fence"], row["upper_fence"]) == (-2.75, 9.25)
    assert (row["lower_whisker"], row["upper_whisker"]) == (1.0, 3.0)
    assert row["outliers"] == 1


def test_describe_and_quantiles(spark):
    df = _values_frame(spark, [1.0, 2.0, 3.0, 10.0])
    d = profile.describe_numeric(df, ["v"]).first()
    assert d["n"] == 4 and d["mean"] == 4.0
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)
    assert math.isclose(d["std"], float(np.std([1, 2, 3, 10], ddof=1)))
    empty = profile.describe_numeric(_values_frame(spark, [None]), ["v"]).first()
    assert empty["n"] == 0 and empty["mean"] is None and empty["std"] is None


def test_flags_never_mark_nulls_or_fence_values(spark):
    rows = [(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None, 9.25])]
    df = spark.createDataFrame(rows, "id int, v double")
    flags = {r["id"]: r for r in stats.iqr_flags(df, ["v"], ["id"]).collect()}
    assert flags[4]["outlier"] is False
    assert all(not flags[i]["outlier"] for i in (0, 1, 2))


def test_histogram_counts(spark):
    df = _values_frame(spark, [-1.0, 0.0, 50.0, 100.0, 101.0, None])
    rows = stats.histogram(df, "v", [0, 50, 100]).orderBy("bin").collect()
    assert [(r["bin"], r["lo"], r["hi"], r["count"]) for r in rows] == [
        (0, 0.0, 50.0, 1), (1, 50.0, 100.0, 2)]


def test_histogram_keeps_empty_bins(spark):
    df = _values_frame(spark, [1.0])
    rows = stats.histogram(df, "v", [0, 10, 20, 30]).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0]


def test_fit_on_complete_pairs(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, None)], "x double, y double")
    row = stats.ols_one_vs_many(df, "y", ["x"]).first()
    assert (row["n"], row["slope"], row["intercept"], row["r2"]) == (3, 2.0, 1.0, 1.0)


def test_fit_undefined_cases(spark):
    const_x = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "x double, y double")
    row = stats.ols_one_vs_many(const_x, "y", ["x"]).first()
    assert row["n"] == 2 and row["slope"] is None and row["r2"] is None
    const_y = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0)], "x double, y double")
    row = stats.ols_one_vs_many(const_y, "y", ["x"]).first()
    assert row["slope"] == 0.0 and row["r2"] is None
    none = spark.createDataFrame([(1.0, None)], "x double, y double")
    row = stats.ols_one_vs_many(none, "y", ["x"]).first()
    assert row["n"] == 0 and row["slope"] is None


def test_band_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(40, 85, 60)
    y = 0.1 * x - 2 + rng.normal(0, 0.5, 60)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    rows = stats.ols_band(df, "y", "x", points=10).orderBy("point").collect()
    n = len(x)
    sxx = ((x - x.mean()) ** 2).sum()
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    syy = ((y - y.mean()) ** 2).sum()
    slope = sxy / sxx
    s = math.sqrt((syy - sxy ** 2 / sxx) / (n - 2))
    for r in rows:
        fit = y.mean() + slope * (r["x"] - x.mean())
        se = s * math.sqrt(1 / n + (r["x"] - x.mean()) ** 2 / sxx)
        assert math.isclose(r["fit"], fit, rel_tol=1e-9)
        assert math.isclose(r["ci_high"] - r["fit"], 1.96 * se, rel_tol=1e-9)
    assert rows[0]["x"] == x.min() and rows[-1]["x"] == x.max()


def test_band_needs_three_points(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    assert stats.ols_band(df, "y", "x").count() == 0


def _kde_numpy(values, points=200):
    v = np.asarray(values)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    grid = np.linspace(v.min(), v.max(), points)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return grid, dens


def test_kde_against_numpy(spark, sf001):
    h = spark.read.parquet(f"{sf001}/health.parquet")
    vals = [r[0] for r in h.select("life_expectancy").dropna().collect()]
    grid, dens = _kde_numpy(vals)
    rows = health.value_kde(spark, sf001).orderBy("point").collect()
    assert len(rows) == 200
    for r in rows:
        assert math.isclose(r["x"], grid[r["point"]], rel_tol=1e-12)
        assert math.isclose(r["density"], dens[r["point"]], rel_tol=1e-9, abs_tol=1e-15)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_binned_kde_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r["point"]: r for r in health.value_kde(spark, tables).collect()}
    binned = {r["point"]: r for r in health.value_kde_binned(spark, tables).collect()}
    top = max(r["density"] for r in exact.values())
    assert exact.keys() == binned.keys()
    for p, r in binned.items():
        assert r["x"] == exact[p]["x"]
        assert abs(r["density"] - exact[p]["density"]) <= 0.001 * top


def test_kde_of_constant_column_is_empty(spark):
    assert stats.kde(_values_frame(spark, [2.0, 2.0, 2.0]), "v").count() == 0
    assert stats.kde_binned(_values_frame(spark, [2.0]), "v").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    h = spark.read.parquet(f"{tables}/health.parquet")
    got = health.approx_quantiles(spark, tables).collect()
    cache = {}
    for r in got:
        col = r["column_name"]
        if col not in cache:
            cache[col] = np.sort(np.array([x[0] for x in h.select(F.col(col).cast("double")).dropna().collect()]))
        v = cache[col]
        n = len(v)
        assert r["value"] in set(v.tolist())
        below = int(np.searchsorted(v, r["value"], side="left"))
        at_or_below = int(np.searchsorted(v, r["value"], side="right"))
        assert below <= r["p"] * n + 0.01 * n
        assert at_or_below >= r["p"] * n - 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_median_fill_rank_bound(spark, request, which):
    from indicata.functions.parse import parse_percent_columns
    from indicata.plans import countries

    tables = request.getfixturevalue(which)
    base = parse_percent_columns(countries.integrated(spark, tables)).select(
        "country", "region", "status", "literacy")
    groups = {}
    for r in base.collect():
        if r["literacy"] is not None and r["region"] is not None and r["status"] is not None:
            groups.setdefault((r["region"], r["status"]), []).append(r["literacy"])
    original = {r["country"]: r for r in base.collect()}
    filled = {r["country"]: r for r in countries.group_median_impute_approx(spark, tables).collect()}
    per_group = {}
    for c, r in filled.items():
        o = original[c]
        if o["literacy"] is not None:
            assert r["literacy"] == o["literacy"]
            continue
        vals = groups.get((o["region"], o["status"]))
        if not vals:
            assert r["literacy"] is None
            continue
        m = r["literacy"]
        n = len(vals)
        assert sum(v < m for v in vals) <= n / 2 + 0.01 * n
        assert sum(v > m for v in vals) <= n / 2 + 0.01 * n
        per_group.setdefault((o["region"], o["status"]), set()).add(m)
    assert all(len(s) == 1 for s in per_group.values())


def test_joint_fit_equals_least_squares_in_any_unit(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(60, 3))
    y = 2 + x @ [1.0, -0.5, 0.0] + rng.normal(size=60) * 0.1
    rows = [(*map(float, r), float(v)) for r, v in zip(x * [1.0, 1e12, 1e-6], y)] + [(None, 1.0, 1.0, 5.0)]
    got = stats.joint_fit(spark.createDataFrame(rows, "a double, b double, c double, y double"), "y", ["a", "b", "c"]).collect()
    best, left = np.linalg.lstsq(np.c_[np.ones(60), x], y, rcond=None)[:2]
    np.testing.assert_allclose([r["coefficient"] * unit for r, unit in zip(got, (1.0, 1e12, 1e-6))], best[1:], rtol=1e-8)
    np.testing.assert_allclose([r["effect"] for r in got], best[1:] * x.std(0) / y.std(), rtol=1e-8)
    assert {r["n"] for r in got} == {60}
    assert got[0]["r2"] == pytest.approx(1 - left[0] / ((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("rows,known", [
    ([], (False, False)),
    ([(1.0, 2.0, 1.0), (2.0, 1.0, 5.0)], (False, False)),  # two rows leave many best fits
    ([(float(i), 7.0, float(i * i)) for i in range(9)], (False, False)),  # a constant factor
    ([(float(i), 3.0 * i + 1, float(i * i)) for i in range(9)], (False, False)),  # factors on one line
    ([(float(i), float(i * i), 4.0) for i in range(9)], (True, False)),  # a constant measure
])
def test_joint_fit_without_a_single_answer(spark, rows, known):
    for row in stats.joint_fit(spark.createDataFrame(rows, "a double, b double, y double"), "y", ["a", "b"]).collect():
        assert (row["coefficient"] is not None, row["effect"] is not None) == known
        assert row["r2"] is None and row["n"] == len(rows)
