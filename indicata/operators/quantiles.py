"""Exact, linearly interpolated quantiles per group, by distributed selection.

For probability p over the n non-null values of a group, the quantile is
x[lo] + (pos − lo)·(x[hi] − x[lo]) with pos = (n − 1)·p, lo = ⌊pos⌋, hi = ⌈pos⌉
and x sorted ascending (0-based), which equals the usual interpolating
percentile.

Plan: equal values of a group are counted first, so a value that fills much of
a group becomes one row. The counts are range-partitioned and sorted by (group
keys, value), which splits a large group over many tasks, and then fixed by a
checkpoint, because the ranks depend on where each row lies. Running totals
inside a partition, on top of the totals of the partitions before it, give the
ranks that a value covers, and the values that cover a wanted rank are picked.
One method serves groups of any size, and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """keys..., p, value: one row per group with a non-null value and per p.

    Groups with a null key are left out; groups with no value give no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("__v")).dropna()
    counts = (v.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
              .repartitionByRange(*keys, "__v").sortWithinPartitions(*keys, "__v")
              .withColumn("__part", F.spark_partition_id()).checkpoint())
    group = Window.partitionBy(*keys)
    parts = counts.groupBy("__part", *keys).agg(F.sum("__c").alias("__rows")).select(
        "__part", *keys, F.sum("__rows").over(group).alias("__n"),
        (F.sum("__rows").over(group.orderBy("__part")) - F.col("__rows")).alias("__before"))
    upto = F.sum("__c").over(Window.partitionBy("__part", *keys).orderBy("__v"))
    covered = counts.withColumn("__upto", upto).join(parts, ["__part", *keys]).withColumns({
        "__last": F.col("__before") + F.col("__upto"),
        "__first": F.col("__before") + F.col("__upto") - F.col("__c")})
    pos = lambda p: (F.col("__n") - 1) * p
    covers = lambda rank: (rank >= F.col("__first")) & (rank < F.col("__last"))
    picked = covered.select(*keys, "__v", "__n", F.explode(F.filter(
        F.array(*[F.lit(float(p)) for p in probs]),
        lambda p: covers(F.floor(pos(p))) | covers(F.ceil(pos(p))))).alias("p"))
    # A quantile lies on one value or between two neighbours.
    part = pos(F.col("p")) - F.floor(pos(F.col("p")))
    return picked.groupBy(*keys, "p").agg(
        F.min("__v").alias("__lo"), F.max("__v").alias("__hi"), F.max(part).alias("__part")).select(
        *keys, "p", (F.col("__lo") + F.col("__part") * (F.col("__hi") - F.col("__lo"))).alias("value"))


def group_quantile_columns(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys..., one column per named probability (e.g. {"q1": 0.25, "q3": 0.75})."""
    long = group_quantiles(df, keys, value, list(probs.values()))
    return long.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in probs.items()])
