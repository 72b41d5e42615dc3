"""Gap filling from group statistics.

A null cell is replaced by a statistic (mean, exact median or approximate
median) of the non-null values in its group. Groups are formed by exact key
equality; a null key never matches a group, and a group whose values are all
null has a null statistic, so such cells stay null. Non-null cells are never
changed, so filling is idempotent and independent of row order.

Plan shape: means are computed with one ``groupBy`` per distinct key set
(partial aggregation on the map side, so a group holding a large share of
the rows costs one small buffer per task), exact medians by distributed
selection, and both are joined back on the keys. The
statistics table has one row per group; adaptive execution broadcasts it when
its measured size is small and otherwise falls back to a skew-aware sort-merge
join. A window partitioned by the group keys is avoided on purpose: with few,
large groups it would put each whole group into a single task.

Statistics can be computed over a different population (``base``) than the
rows that are filled, which the cleaning pipeline needs because some steps
remove rows before later statistics are taken.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.quantiles import group_quantiles
from indicata.session import ensure_checkpoint_dir

DEFAULT_APPROX_ACCURACY = 10000


def statistic(column: Column, stat: str, accuracy: int = DEFAULT_APPROX_ACCURACY) -> Column:
    """Aggregate expression of a fill statistic over the non-null values."""
    c = column.cast("double")
    if stat == "mean":
        return F.avg(c)
    if stat == "approx_median":
        return F.percentile_approx(c, F.lit(0.5), F.lit(accuracy))
    raise ValueError(f"unknown statistic {stat!r}")


def group_medians(base: DataFrame, fills: Sequence[tuple[str, Sequence[str], Column]]) -> DataFrame:
    """Exact medians of several columns, each over groups of its own: fill, keys, value.

    ``fills`` holds (column, keys, condition of the rows that count). One
    selection serves all of them: a row gives one narrow entry for each, whose
    ``keys`` are the group's values as text. Groups with a null key are left out.
    """
    entries = [F.struct(F.lit(i).alias("fill"), F.array(*[F.col(k).cast("string") for k in keys]).alias("keys"),
                        F.when(counts, F.col(column)).cast("double").alias("value")) for i, (column, keys, counts) in enumerate(fills)]
    long = base.select(F.inline(F.array(*entries))).filter(~F.exists("keys", F.isnull))
    return group_quantiles(long, ["fill", "keys"], "value", [0.5]).select("fill", "keys", "value")


def fill_from_groups(df: DataFrame, fills: Iterable[tuple], base: DataFrame | None = None,
                     accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    """Fill nulls of several columns from group statistics.

    ``fills`` holds ``(column, statistic, keys)``, and may add a condition that
    says which rows count for the statistic. Means and approximate medians
    that share keys are computed in one aggregate, and all exact medians in one
    distributed selection, whatever their keys. With empty keys the statistic
    is taken over all of ``base`` and applied as a literal.
    """
    base = df if base is None else base
    columns, out = df.columns, df
    by_keys: OrderedDict[tuple, list[tuple[str, Column]]] = OrderedDict()
    medians = []
    for column, stat, keys, *counts in fills:
        counts = counts[0] if counts else F.lit(True)
        if stat == "median":
            medians.append((column, tuple(keys), counts))
        else:
            by_keys.setdefault(tuple(keys), []).append((column, statistic(F.when(counts, F.col(column)), stat, accuracy)))
    filled = lambda names: {c: F.coalesce(F.col(c).cast("double"), F.col(f"__fill_{c}")) for c in names}
    for keys, items in by_keys.items():
        aggregates = [stat.alias(f"__fill_{c}") for c, stat in items]
        if keys:
            out = out.join(base.groupBy(*keys).agg(*aggregates), on=list(keys), how="left")
        else:
            row = base.agg(*aggregates).first()
            out = out.withColumns({name: F.lit(value).cast("double") for name, value in row.asDict().items()})
        out = out.withColumns(filled([c for c, _ in items]))
    if medians:
        found = group_medians(base, medians)
        ensure_checkpoint_dir(df.sparkSession)
        found = found.checkpoint()
        for i, (column, keys, _) in enumerate(medians):
            own = found.filter(F.col("fill") == i).select(F.col("keys").alias("__keys"), F.col("value").alias(f"__fill_{column}"))
            out = out.withColumn("__own", F.array(*[F.col(k).cast("string") for k in keys])).join(
                own, F.col("__own") == F.col("__keys"), "left").drop("__own", "__keys")
        out = out.withColumns(filled([c for c, _, _ in medians]))
    return out.select(*columns)


def impute_global_mean(df: DataFrame, columns: Sequence[str], base: DataFrame | None = None) -> DataFrame:
    return fill_from_groups(df, [(c, "mean", ()) for c in columns], base)


def impute_group_mean(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
                      base: DataFrame | None = None) -> DataFrame:
    return fill_from_groups(df, [(c, "mean", keys) for c in columns], base)


def impute_group_median(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
                        base: DataFrame | None = None, approximate: bool = False,
                        accuracy: int = DEFAULT_APPROX_ACCURACY) -> DataFrame:
    stat = "approx_median" if approximate else "median"
    return fill_from_groups(df, [(c, stat, keys) for c in columns], base, accuracy)


def overwrite_from_cohort(df: DataFrame, columns: Sequence[str], target: Column,
                          cohort: Column, base: DataFrame | None = None) -> DataFrame:
    """Set the target rows of ``columns`` to the cohort's means, null or not.

    The cohort mean skips nulls and includes the target's own value when the
    target belongs to the cohort. It is one scalar per column, taken with a
    single aggregate and applied as a literal.
    """
    base = df if base is None else base
    row = base.agg(*[F.avg(F.when(cohort, F.col(c))).alias(c) for c in columns]).first()
    return df.withColumns({
        c: F.when(target, F.lit(row[c]).cast("double")).otherwise(F.col(c)) for c in columns})


def skew_choice(skewness: Column, threshold: float) -> Column:
    """'median' for a column whose absolute skewness exceeds ``threshold``, else 'mean'."""
    return F.when(F.abs(skewness) > F.lit(threshold), F.lit("median")).otherwise(F.lit("mean"))
