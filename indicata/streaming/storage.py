"""Partition-level replacement for tables that incremental jobs keep current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def path_exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def replace_partitions(rows: DataFrame, path: str, partition_col: str,
                       bounded: bool = False) -> None:
    """Overwrite exactly the partitions present in ``rows``; others are untouched.

    Replaying the same rows gives the same table, so a micro-batch that runs
    again after a failure does no harm. With ``bounded`` (each partition's
    rows are few, such as a day of per-country results), every folder is
    written by one task as one file; otherwise the rows are rebalanced by the
    partition column, and adaptive execution gathers small folders and splits
    large ones over several tasks.
    """
    from indicata.sources.outputs import check_replaceable, mark_output

    spark = rows.sparkSession
    check_replaceable(spark, path)
    # The marker comes first: a run that stops while it writes can then be repeated.
    mark_output(spark, path)
    if bounded:
        rows = rows.repartition(partition_col)
    else:
        rows = rows.hint("rebalance", partition_col)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def read_partitions(spark, path: str, schema: str, partition_col: str, values: DataFrame):
    """Rows of the partitions whose values appear in ``values`` (empty if no table yet).

    The touched partition values of a micro-batch are few (the days it
    covers), so they are read back and applied as a static filter: the scan
    lists and reads only those partition folders.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    wanted = [r[0] for r in values.select(partition_col).distinct().collect()]
    if not wanted:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    return table.filter(F.col(partition_col).isin(wanted))


class stream_partitions:
    """Start a streaming query with ``n`` shuffle partitions, then restore the setting.

    A streaming query copies the session's settings when it starts, and a
    stateful query keeps its number of state partitions for its whole life
    (it is stored in the checkpoint). The default, the cluster's default
    parallelism, gives one state partition per core instead of a fixed
    number chosen for batch jobs.
    """

    def __init__(self, spark, n: int | None = None):
        self.spark = spark
        self.n = n or max(1, spark.sparkContext.defaultParallelism)
        self.old = None

    def __enter__(self):
        self.old = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.old)
        return False
