"""Estimates of one measure from the others, learned on some groups and checked on the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir


def fill_measures(df: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """``measures`` as doubles, gaps filled with the group's mean, else with the median over all rows, else with 0."""
    values = df.withColumns({c: F.col(c).cast("double") for c in measures})
    medians = values.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in measures]).first()
    means = values.groupBy(group).agg(*[F.avg(c).alias(f"__mean_{c}") for c in measures])
    filled = values.join(means, values[group].eqNullSafe(means[group])).drop(means[group])
    return filled.withColumns({c: F.coalesce(c, f"__mean_{c}", F.lit(medians[c] or 0.0)) for c in measures}).drop(
        *[f"__mean_{c}" for c in measures])


def estimate(df: DataFrame, target: str, group: str, measures: Sequence[str], withhold: float = 0.2,
             trees: int = 40, depth: int = 8, seed: int = 1) -> DataFrame:
    """Add ``estimate`` of ``target`` to every row, and ``withheld``.

    A random share of the groups, about ``withhold``, takes no part in
    learning, so the error on their rows is that on unseen groups. Missing
    measures are filled first (``fill_measures``); the target is never an input.
    Where no other group has a known target, the estimate is null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    draw = F.pmod(F.xxhash64(F.lit(seed), group), F.lit(1_000_000))
    filled = fill_measures(df, group, measures).withColumn("withheld", draw < int(withhold * 1_000_000))
    rows = VectorAssembler(inputCols=list(measures), outputCol="__inputs").transform(filled).drop(*measures).checkpoint()
    known = rows.where(~F.col("withheld") & F.col(target).isNotNull())
    if known.isEmpty():
        return rows.drop("__inputs").withColumn("estimate", F.lit(None).cast("double"))
    forest = RandomForestRegressor(featuresCol="__inputs", labelCol=target, predictionCol="estimate",
                                   numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(known).transform(rows).drop("__inputs")
