"""Relational building blocks: null-aware filters, lookups, period joins, top-n
per group and a distributed row position.

They are compositions of DataFrame operations, so Catalyst prunes columns and
pushes filters through them, and adaptive execution picks the join strategy
from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose value differs from ``value``; null rows are kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(value)))


def select_range(df: DataFrame, first: str, last: str) -> DataFrame:
    """Columns from ``first`` to ``last`` inclusive, in frame order."""
    cols = df.columns
    return df.select(*cols[cols.index(first): cols.index(last) + 1])


def join_periods(panel: DataFrame, key: str, period: str, current, base,
                 columns: Sequence[str], suffix: str) -> DataFrame:
    """The ``current`` period's rows with the ``base`` period's ``columns`` beside them.

    Base values arrive as ``<column><suffix>``; a missing base row gives nulls.
    """
    cur = panel.filter(F.col(period) == F.lit(current))
    old = panel.filter(F.col(period) == F.lit(base)).select(
        key, *[F.col(c).alias(f"{c}{suffix}") for c in columns])
    return cur.join(old, on=key, how="left")


def replace_from_lookup(df: DataFrame, lookup: DataFrame, on: str, column: str,
                        source_column: str) -> DataFrame:
    """Replace ``column`` by ``lookup[source_column]``; rows without a match are dropped."""
    right = lookup.select(F.col(on), F.col(source_column).cast("double").alias(column))
    return df.drop(column).join(right, on=on, how="inner")


def lookup_first(df: DataFrame, key: str, value: str, order_by: str | Column) -> DataFrame:
    """One row per key: the value of the row that sorts first by ``order_by``."""
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    return df.groupBy(key).agg(F.min_by(F.col(value), order).alias(value))


def append_rows(df: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    return df.unionByName(new, allowMissingColumns=True)


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                      rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, the first ``n`` by ``order``, numbered from 1.

    A ``row_number() <= n`` filter over a window lets Spark plan a partial
    window-group limit before the shuffle: every map task keeps only its
    first ``n`` rows per group, so a hot group (one key holding a large share
    of the rows) reaches the final task as at most ``n`` rows per map task.
    The order must be total (end it with a unique column) for a stable result.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                         start: int = 1) -> DataFrame:
    """Number all rows by ``order`` without a single-partition window.

    The frame is range-partitioned and sorted by ``order``; every row gets a
    partition-local number; the per-partition counts (one row per partition,
    a size bounded by the partition count) give each partition its offset.
    The sorted frame is checkpointed to the shared checkpoint folder first, so
    that the counts and the numbered rows come from one fixed copy and the job
    survives lost executors without recomputing the sort.
    """
    from indicata.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_df = df.orderBy(*order)
    numbered = sorted_df.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__local").alias("__first"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = numbered.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    pos = (F.col("__offset") + (F.col("__local") - F.col("__first")) + F.lit(start))
    return out.withColumn(name, pos).drop("__pid", "__local", "__offset", "__first")
