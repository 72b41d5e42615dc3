"""Jobs over the yearly indicators of all sources: one long table, an audit, and estimates."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.operators.regression import estimate
from indicata.plans.countries import distinct_health
from indicata.sources.csv import SURVEY_HEADERS, read_survey_csv
from indicata.sources.tables import read_table, read_tables

# The 2019 survey's columns under the names of the 2015 survey.
SURVEY_2019_INDICATORS = {
    "overall_rank": "happiness_rank", "score": "happiness_score", "gdp_per_capita": "economy_gdp_per_capita",
    "social_support": "family", "healthy_life_expectancy": "health_life_expectancy",
    "freedom_to_make_life_choices": "freedom", "generosity": "generosity",
    "perceptions_of_corruption": "trust_government_corruption",
}
GDP_INDICATOR = "gdp_per_capita"
GDP_ERROR_FACTOR = 10


def gdp_years(gdp_wide: DataFrame) -> dict[str, int]:
    """The year columns of the wide GDP table, and the year of each."""
    return {c: int(c[1:]) for c in gdp_wide.columns if re.fullmatch(r"y\d{4}", c)}


def filled_cells(columns: dict[str, tuple[Column, str]]) -> Column:
    """Array of (year, indicator, value) of those columns that are not null, given as column -> (year, indicator)."""
    cells = [F.struct(year.cast("int").alias("year"), F.lit(indicator).alias("indicator"), F.col(c).cast("double").alias("value"))
             for c, (year, indicator) in columns.items()]
    return F.filter(F.array(*cells), lambda cell: cell["value"].isNotNull())


def indicator_panel(survey_2015: DataFrame, survey_2019: DataFrame, health: DataFrame, gdp_wide: DataFrame) -> DataFrame:
    """country, region, year, source, indicator, value: every non-null yearly value of the 2015 survey's countries.

    Each source row becomes an array of its non-null cells where it is read, so
    that rows, not cells, are compared and joined, and missing values never move.
    """
    own = lambda frame, year, *skip: {c: (year, c) for c in frame.columns if c not in skip}
    sources = {
        "survey_2015": (survey_2015, "country", own(survey_2015, F.lit(2015), "country", "region")),
        "survey_2019": (survey_2019, "country_or_region", {c: (F.lit(2019), name) for c, name in SURVEY_2019_INDICATORS.items()}),
        "health": (health, "country", own(health, F.col("year"), "country", "year", "status")),
        "gdp_wide": (gdp_wide, "country_name", {c: (F.lit(year), GDP_INDICATOR) for c, year in gdp_years(gdp_wide).items()}),
    }
    rows = None
    for source, (frame, country, columns) in sources.items():
        cells = frame.select(F.col(country).alias("country"), F.lit(source).alias("source"), filled_cells(columns).alias("cells"))
        if source == "health":
            cells = cells.distinct()
        rows = cells if rows is None else rows.union(cells)
    return (rows.join(survey_2015.select("country", "region"), "country").select("country", "region", "source", F.inline("cells"))
            .select("country", "region", "year", "source", "indicator", "value"))


def country_indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yearly indicators of the surveyed countries, from four sources, in one long table."""
    return indicator_panel(**read_tables(spark, tables_dir, "survey_2015", "survey_2019", "health", "gdp_wide"))


def gdp_source_audit(spark: SparkSession, tables_dir: str, factor: float = GDP_ERROR_FACTOR) -> DataFrame:
    """GDP values of the health panel that the GDP table contradicts by more than ``factor``.

    country, year, health_gdp, trusted_gdp and ratio, for countries whose name is
    the same in both. The GDP table keeps one row a country: its years travel
    as a map, and each health row looks up its own.
    """
    tables = read_tables(spark, tables_dir, "health", "gdp_wide")
    years = [x for c, year in gdp_years(tables["gdp_wide"]).items() for x in (F.lit(year), F.col(c).cast("double"))]
    trusted = tables["gdp_wide"].select(F.col("country_name").alias("country"), F.create_map(*years).alias("by_year"))
    health = distinct_health(tables["health"].where("gdp IS NOT NULL"), ["gdp"])
    compared = health.join(trusted, "country").select(
        "country", "year", F.col("gdp").alias("health_gdp"), F.try_element_at("by_year", "year").alias("trusted_gdp"))
    return (compared.where("trusted_gdp > 0").withColumn("ratio", F.col("health_gdp") / F.col("trusted_gdp"))
            .where((F.col("ratio") < 1 / factor) | (F.col("ratio") > factor)))


def life_expectancy_estimate(spark: SparkSession, tables_dir: str, withhold: float = 0.2) -> DataFrame:
    """Life expectancy of every country and year, estimated from all other measures.

    A random fifth of the countries is withheld from learning; their known
    values tell how good the estimates are.
    """
    health = read_table(spark, tables_dir, "health").distinct()
    measures = [c for c in health.columns if c not in ("country", "year", "status", "life_expectancy")]
    inputs = health.withColumns({"developed": (F.col("status") == "Developed").cast("double"), "period": F.col("year").cast("double")})
    return estimate(inputs, "life_expectancy", "country", [*measures, "developed", "period"], withhold).select(
        "country", "year", "estimate", "withheld")


def survey_history(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """All yearly happiness surveys (CSV ``paths`` by year) in one table, one row per file row.

    Years whose file has no region take that of the latest earlier year that
    has one for exactly the same country name.
    """
    rows = reduce(DataFrame.union, [read_survey_csv(spark, path, year) for year, path in sorted(paths.items())])
    earlier = Window.partitionBy("country").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("region").isNotNull(), F.struct("year", "region"))).over(earlier)["region"]
    without = [year for year in paths if "region" not in SURVEY_HEADERS[year]]
    return rows.withColumn("region", F.when(F.col("year").isin(without), last).otherwise(F.col("region")))
