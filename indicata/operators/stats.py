"""Distributions, outliers and least-squares fits: the numbers charts draw.

* IQR fences, box statistics, outlier flags and listings
* fixed-edge histograms
* Gaussian kernel density estimates, exact and pre-binned
* simple least-squares fits, one-vs-many fits and confidence bands
* group means with normal 95% intervals and side-by-side group means

Scalar statistics that a later row expression needs (fences, bandwidths,
fit coefficients) come from one aggregate. When their number is bounded by
the caller's parameters (one row per requested column) they are broadcast;
a single row of scalars is read back and applied as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.profile import to_long
from indicata.operators.quantiles import group_quantile_columns

Z95 = 1.96


# --------------------------------------------------------------------------
# Fences, box statistics and outliers
# --------------------------------------------------------------------------

def iqr_fences(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Per column of a long view: q1, median, q3 and the k·IQR fences."""
    q = group_quantile_columns(long, ["column_name"], "value",
                               {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_fence": F.col("q1") - F.lit(k) * iqr,
                          "upper_fence": F.col("q3") + F.lit(k) * iqr})


def _with_fences(long: DataFrame, fences: DataFrame) -> DataFrame:
    # One row per requested column: the size is bounded by the caller's column list.
    return long.join(F.broadcast(fences), "column_name", "left")


def box_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per column."""
    long = to_long(df, columns)
    fences = iqr_fences(long, k)
    v = F.col("value")
    inside_lo = v >= F.col("lower_fence")
    inside_hi = v <= F.col("upper_fence")
    agg = _with_fences(long, fences).groupBy("column_name").agg(
        F.min(F.when(inside_lo, v)).alias("lower_whisker"),
        F.max(F.when(inside_hi, v)).alias("upper_whisker"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(fences, "column_name", "left").join(agg, "column_name", "left").select(
        "column_name", "q1", "median", "q3", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("long").alias("outliers"))


def iqr_flags(df: DataFrame, columns: Sequence[str], ids: Sequence[str], k: float = 1.5) -> DataFrame:
    """One row per input row and column: ids, column_name, low, high, outlier.

    A null value is never an outlier; a value equal to a fence is not one.
    """
    long = to_long(df, columns, ids)
    fences = iqr_fences(long, k)
    v = F.col("value")
    low = F.coalesce(v < F.col("lower_fence"), F.lit(False))
    high = F.coalesce(v > F.col("upper_fence"), F.lit(False))
    return _with_fences(long, fences).select(
        *ids, "column_name", low.alias("low"), high.alias("high"), (low | high).alias("outlier"))


def iqr_outliers(df: DataFrame, column: str, ids: Sequence[str], side: str,
                 k: float = 1.5) -> DataFrame:
    """Rows strictly below the lower (``side='low'``) or above the upper fence."""
    long = to_long(df, [column], ids)
    fences = iqr_fences(long, k)
    v = F.col("value")
    cond = v < F.col("lower_fence") if side == "low" else v > F.col("upper_fence")
    return _with_fences(long, fences).filter(cond).select(*ids, "value")


# --------------------------------------------------------------------------
# Histograms and densities
# --------------------------------------------------------------------------

def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Counts per bin [lo, hi); the last bin is closed; empty bins are kept.

    Bins are assigned by a built-in expression, counted with one partial
    aggregate, and completed with the empty bins from a table of the bins
    (its size is the number of edges).
    """
    edges = [float(e) for e in edges]
    nbins = len(edges) - 1
    spark = df.sparkSession
    v = F.col(column).cast("double")
    in_range = v.isNotNull() & (v >= F.lit(edges[0])) & (v <= F.lit(edges[-1]))
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + F.when(v >= F.lit(e), 1).otherwise(0)
    counts = df.filter(in_range).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(nbins)], "bin int, lo double, hi double")
    return bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def _kde_setup(df: DataFrame, column: str):
    v = F.col(column).cast("double")
    row = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"),
                 F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    n, s, lo, hi = row["n"], row["s"], row["lo"], row["hi"]
    if n is None or n < 2 or s is None or s == 0:
        return None
    h = s * n ** (-0.2)
    return n, h, lo, hi


def _grid(points: int, lo: float, hi: float) -> list[float]:
    step = (hi - lo) / (points - 1)
    xs = [lo + i * step for i in range(points)]
    xs[-1] = hi
    return xs


def _empty_kde(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "point int, x double, density double")


def _kde_from_weights(weighted: DataFrame, n: int, h: float, xs: list[float]) -> DataFrame:
    """density(x_j) = Σ w_i φ((x_j − v_i)/h) / (n h) for every grid point x_j.

    The grid (a parameter-sized array literal) is exploded against each
    weighted value row, so the work is rows × points with no join.
    """
    grid = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(x).alias("x"))
                     for i, x in enumerate(xs)])
    exploded = weighted.select("v", "w", F.explode(grid).alias("g"))
    u = (F.col("g.x") - F.col("v")) / F.lit(h)
    contrib = F.col("w") * F.exp(-(u * u) / 2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return exploded.groupBy(F.col("g.point").alias("point"), F.col("g.x").alias("x")).agg(
        (F.sum(contrib) * F.lit(norm)).alias("density")).select(
        F.col("point").cast("int"), "x", "density")


def kde(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Exact Gaussian KDE with Scott's bandwidth s·n^(−1/5) on a min-to-max grid.

    Equal values are merged first (an exact rewrite), so the cost is distinct
    values × grid points.
    """
    setup = _kde_setup(df, column)
    if setup is None:
        return _empty_kde(df)
    n, h, lo, hi = setup
    v = F.col(column).cast("double")
    weighted = df.filter(v.isNotNull()).groupBy(v.alias("v")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    return _kde_from_weights(weighted, n, h, _grid(points, lo, hi))


def kde_binned(df: DataFrame, column: str, points: int = 200,
               bins_per_bandwidth: int = 64) -> DataFrame:
    """Gaussian KDE from linearly binned values.

    Each value splits its unit weight between the two nearest bin centres
    (spacing δ = h / ``bins_per_bandwidth``), which keeps the mean of every
    bin exact, so the error per grid point is at most δ²·max|φ''|/(8h³) —
    about 1.2e-5/h for the default spacing. The cost is the number of
    occupied bins × grid points, independent of the row count.
    """
    setup = _kde_setup(df, column)
    if setup is None:
        return _empty_kde(df)
    n, h, lo, hi = setup
    delta = h / bins_per_bandwidth
    v = F.col(column).cast("double")
    pos = (v - F.lit(lo)) / F.lit(delta)
    left = F.floor(pos)
    frac = pos - left
    sides = F.array(
        F.struct(left.alias("b"), (F.lit(1.0) - frac).alias("w")),
        F.struct((left + 1).alias("b"), frac.alias("w")))
    parts = df.filter(v.isNotNull()).select(F.explode(sides).alias("s"))
    weighted = parts.groupBy(F.col("s.b").alias("b")).agg(F.sum("s.w").alias("w")).select(
        (F.lit(lo) + F.col("b") * F.lit(delta)).alias("v"), "w")
    return _kde_from_weights(weighted, n, h, _grid(points, lo, hi))


# --------------------------------------------------------------------------
# Least squares
# --------------------------------------------------------------------------

def fit_columns(y: Column, x: Column) -> list[Column]:
    """Aggregates of a straight-line fit of y on x over complete pairs:
    n, slope, intercept, r2 (null when undefined)."""
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    ok = (n >= 2) & (sxx != 0)
    slope = F.when(ok, sxy / sxx)
    intercept = F.when(ok, F.regr_avgy(y, x) - (sxy / sxx) * F.regr_avgx(y, x))
    r2 = F.when(ok & (syy != 0), (sxy * sxy) / (sxx * syy))
    return [n.alias("n"), slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")]


def ols_fit(df: DataFrame, y: str, x: str) -> DataFrame:
    """One row: n, slope, intercept, r2 of y on x."""
    return df.agg(*fit_columns(F.col(y).cast("double"), F.col(x).cast("double")))


def ols_one_vs_many(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One separate fit of y on each x: x_name, n, slope, intercept, r2."""
    long = df.select(F.col(y).cast("double").alias("__y"),
                     *[F.col(x).cast("double").alias(x) for x in xs]).unpivot(
        ["__y"], list(xs), "x_name", "__x")
    res = long.groupBy("x_name").agg(*fit_columns(F.col("__y"), F.col("__x")))
    return res.select("x_name", F.col("n").cast("long"), "slope", "intercept", "r2")


def joint_fit(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One least-squares fit of y on all xs together: factor, n, coefficient, effect, r2.

    Rows that lack y or a factor are left out. ``effect`` is the coefficient in
    standard deviations of y for one standard deviation of the factor. All
    three results are null where the best fit is not unique, and effect and r2
    where y is constant. Spark gathers the covariances in one pass; only these
    few numbers are solved here, in units of standard deviations.
    """
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in (y, *xs)]).dropna()
    names = [*xs, y]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    n, *found = rows.agg(F.count(F.lit(1)), *[F.covar_pop(a, b) for a, b in pairs]).first()
    k, unique = len(xs), False
    if n > k:
        cov = np.zeros((k + 1, k + 1))
        for (a, b), value in zip(pairs, found, strict=True):
            i, j = names.index(a), names.index(b)
            cov[i, j] = cov[j, i] = value
        spread = np.sqrt(cov.diagonal())
        if (spread[:k] > 0).all():
            alike = cov[:k, :k] / np.outer(spread[:k], spread[:k])
            unique = np.linalg.matrix_rank(alike, tol=1e-10, hermitian=True) == k
    fits = [(x, n, None, None, None) for x in xs]
    if unique:
        slopes = np.linalg.solve(alike, cov[:k, k] / spread[:k])
        varies = spread[k] > 0
        effects = slopes / spread[k] if varies else slopes
        r2 = float(effects @ (cov[:k, k] / spread[:k] / spread[k])) if varies else None
        fits = [(x, n, float(slope / s), float(effect) if varies else None, r2)
                for x, slope, s, effect in zip(xs, slopes, spread, effects)]
    return df.sparkSession.createDataFrame(fits, "factor string, n bigint, coefficient double, effect double, r2 double")


def ols_band(df: DataFrame, y: str, x: str, points: int = 100, z: float = Z95) -> DataFrame:
    """Fitted line with a normal confidence band on an evenly spaced grid.

    SE(x) = s·√(1/n + (x − x̄)²/Sxx) with s² = (Syy − Sxy²/Sxx)/(n − 2).
    No rows when n < 3 or Sxx = 0.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    complete = xx.isNotNull() & yy.isNotNull()
    row = df.agg(F.regr_count(yy, xx).alias("n"), F.regr_sxx(yy, xx).alias("sxx"),
                 F.regr_syy(yy, xx).alias("syy"), F.regr_sxy(yy, xx).alias("sxy"),
                 F.regr_avgx(yy, xx).alias("mx"), F.regr_avgy(yy, xx).alias("my"),
                 F.min(F.when(complete, xx)).alias("lo"),
                 F.max(F.when(complete, xx)).alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, fit double, ci_low double, ci_high double, n bigint"
    n, sxx = row["n"], row["sxx"]
    if n is None or n < 3 or not sxx:
        return spark.createDataFrame([], schema)
    slope = row["sxy"] / sxx
    intercept = row["my"] - slope * row["mx"]
    s2 = (row["syy"] - row["sxy"] ** 2 / sxx) / (n - 2)
    s = math.sqrt(max(s2, 0.0))
    xs = _grid(points, row["lo"], row["hi"])
    grid = spark.createDataFrame(list(enumerate(xs)), "point int, x double")
    fit = F.lit(intercept) + F.lit(slope) * F.col("x")
    se = F.lit(s) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("x") - F.lit(row["mx"]), 2) / F.lit(sxx))
    return grid.select("point", "x", fit.alias("fit"), (fit - F.lit(z) * se).alias("ci_low"),
                       (fit + F.lit(z) * se).alias("ci_high"), F.lit(n).cast("long").alias("n"))


# --------------------------------------------------------------------------
# Group means
# --------------------------------------------------------------------------

def mean_ci_columns(c: Column, prefix: str = "", z: float = Z95) -> list[Column]:
    """Aggregates: n, mean, and mean ∓ z·s/√n (null when n < 2)."""
    n = F.count(c)
    mean = F.avg(c)
    half = F.lit(z) * F.stddev_samp(c) / F.sqrt(n)
    return [n.alias(f"{prefix}n"), mean.alias(f"{prefix}mean"),
            (mean - half).alias(f"{prefix}ci_low"), (mean + half).alias(f"{prefix}ci_high")]


def group_mean_ci(df: DataFrame, key: str, column: str) -> DataFrame:
    return df.groupBy(key).agg(*mean_ci_columns(F.col(column).cast("double")))


def compare_measures(df: DataFrame, key: str, a: str, b: str, names: tuple[str, str],
                     difference: str = "difference") -> DataFrame:
    """Two group means side by side and their difference (second minus first)."""
    res = df.groupBy(key).agg(F.avg(F.col(a)).alias(names[0]), F.avg(F.col(b)).alias(names[1]))
    return res.withColumn(difference, F.col(names[1]) - F.col(names[0]))


__all__ = [
    "box_stats", "compare_measures", "fit_columns", "group_mean_ci", "histogram",
    "iqr_fences", "iqr_flags", "iqr_outliers", "joint_fit", "kde", "kde_binned", "mean_ci_columns",
    "ols_band", "ols_fit", "ols_one_vs_many",
]
