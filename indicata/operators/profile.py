"""Column profiling: missing values, summary statistics and quantiles.

Per-column statistics are computed on a long (``column_name``, ``value``)
view produced by ``unpivot``. Each column then becomes one aggregation group,
so the final merge of partial aggregates runs in parallel across columns
instead of in a single task, as a one-row wide aggregate would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.operators.quantiles import group_quantile_columns, group_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
            name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: ids, the column's name and its value as a double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name, value)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, null_count, row_count: one scan, one partial aggregate."""
    columns = list(columns or df.columns)
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = wide.unpivot(["__rows"], columns, "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("long"),
                       F.col("__rows").alias("row_count"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, linearly interpolated quartiles and max per column."""
    long = to_long(df, columns)
    v = F.col("value")
    agg = long.groupBy("column_name").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    q = group_quantile_columns(long, ["column_name"], "value",
                               {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    # One row per requested column: a parameter-sized table.
    return agg.join(F.broadcast(q), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def _quantile_rows(long: DataFrame, probs: Sequence[float], agg: Column) -> DataFrame:
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    res = long.groupBy("column_name").agg(agg.alias("__q"))
    res = res.select("column_name", F.arrays_zip(probs_arr.alias("p"),
                                                 F.col("__q").alias("value")).alias("__z"))
    return res.select("column_name", F.inline("__z"))


def _wanted(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, float(p)) for c in columns for p in probs],
                                           "column_name string, p double")


def quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles: column_name, p, value (null
    for a column without values)."""
    long = to_long(df, columns)
    got = group_quantiles(long, ["column_name"], "value", probs)
    return _wanted(df, columns, probs).join(got, ["column_name", "p"], "left")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     rank_error: float = 0.01) -> DataFrame:
    """Quantiles from a mergeable summary whose memory depends on the error, not the data.

    Each value is a data value whose rank is within ``rank_error * n`` of the
    requested rank, or null for a column without values. The summary is built with a tighter error than requested
    so that the bound holds with room to spare.
    """
    long = to_long(df, columns)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    accuracy = max(1, int(round(4.0 / rank_error)))
    got = _quantile_rows(long, probs, F.percentile_approx(F.col("value"), probs_arr, F.lit(accuracy)))
    return _wanted(df, columns, probs).join(got, ["column_name", "p"], "left")


def count_where(df: DataFrame, column: str, cond: Column) -> Column:
    """Aggregate: non-null values of ``column`` that meet ``cond``."""
    return F.count(F.when(cond, F.col(column)))


def drop_sparse(df: DataFrame, max_null_share: float, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns whose share of nulls exceeds ``max_null_share``.

    One aggregate pass counts the nulls of every column; its single row (one
    value per column) is read back to choose the columns.
    """
    counts = {r["column_name"]: (r["null_count"], r["row_count"])
              for r in null_counts(df).collect()}
    drop = [c for c, (nulls, rows) in counts.items()
            if rows and nulls / rows > max_null_share and c not in keep]
    return df.drop(*drop)
