"""Numbers that tell rows apart, also where keys repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir

ROW = "_row"


def numbered(docs: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """``docs`` with a unique number ``_row`` in the order of the key, and whether that is the key itself.

    Rows of a repeated key follow one another, and rows without a key come
    last. Such tables are sorted and checkpointed, because every later read has
    to see the same numbers.
    """
    number = F.col(key).cast("long")
    keys = docs.select(number.alias("key")).groupBy("key").agg(F.count("*").alias("rows"))
    if keys.where("rows > 1 OR key IS NULL").isEmpty():
        return docs.withColumn(ROW, number), True
    ensure_checkpoint_dir(docs.sparkSession)
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    return (placed.orderBy(number.asc_nulls_last(), "_place").drop("_place")
            .withColumn(ROW, F.monotonically_increasing_id()).checkpoint()), False


def with_keys(found: DataFrame, rows: DataFrame, key: str, unique: bool, *references: str) -> DataFrame:
    """Put keys in place of the numbers in ``_row`` and in columns that refer to other rows."""
    if not unique:
        keys, columns = rows.select(F.col(ROW).alias("_number"), F.col(key).cast("long").alias("_key")), found.columns
        for column in (ROW, *references):
            found = (found.withColumnRenamed(column, "_number").join(keys, "_number")
                     .withColumnRenamed("_key", column).select(*columns))
    return found.withColumnRenamed(ROW, key)
