"""Access to the source tables stored as Parquet, one file or folder per table.

Every table is read by name from a folder given by the caller. Parquet keeps
the declared types, and Spark pushes filters and column selections of the
jobs down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_TABLES = ("survey_2015", "survey_2019", "health", "profile", "gdp_wide", "country_deliveries")
POST_TABLES = ("posts", "places", "lexicon", "post_ratings")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
