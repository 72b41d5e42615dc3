"""Analytical questions over the analysis rows of the country table.

Analysis rows are the integrated countries outside the excluded region that
have a GDP entry, with percents parsed and development features derived,
nothing imputed (``indicata.plans.countries.analysis_rows``). Each question
returns the table a chart would draw: regression coefficients, group means
with intervals, or paired group means. Regional means are unweighted means
over countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.parse import parse_percent_columns
from indicata.operators import stats
from indicata.operators.impute import impute_global_mean
from indicata.operators.relational import filter_not_equal, with_global_position
from indicata.plans import countries as C
from indicata.sources.tables import read_table

LITERACY_DRIVERS = ("life_expectancy", "hepatitis_b", "measles", "hiv_aids", "diphtheria", "polio")
INEQUALITY_MEASURES = ("gini", "unemployment")
UNEMPLOYMENT_DRIVERS = ("population", "gdp_per_capita")


def _fits(spark, tables_dir, y, xs) -> DataFrame:
    return stats.ols_one_vs_many(C.analysis(spark, tables_dir), y, xs)


def literacy_health_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literacy fitted on life expectancy and on each vaccine and disease measure."""
    return _fits(spark, tables_dir, "literacy", LITERACY_DRIVERS)


def happiness_inequality_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2015 happiness fitted on gini and on unemployment."""
    return _fits(spark, tables_dir, "happiness_score", INEQUALITY_MEASURES)


def area_population_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population fitted on land area."""
    return _fits(spark, tables_dir, "population", ("area",))


def unemployment_driver_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment fitted on population and on GDP per capita."""
    return _fits(spark, tables_dir, "unemployment", UNEMPLOYMENT_DRIVERS)


def happiness_longevity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2015 happiness fitted on life expectancy."""
    return _fits(spark, tables_dir, "happiness_score", ("life_expectancy",))


def regression_confidence_band(spark: SparkSession, tables_dir: str, points: int = 100) -> DataFrame:
    """Happiness on life expectancy with a 95% band on a 100-point grid."""
    return stats.ols_band(C.analysis(spark, tables_dir), "happiness_score", "life_expectancy", points)


def region_gdp_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GDP per capita and mean adult mortality per region with 95% intervals."""
    df = C.analysis(spark, tables_dir)
    return df.groupBy("region").agg(
        *stats.mean_ci_columns(F.col("gdp_per_capita"), "gdp_"),
        *stats.mean_ci_columns(F.col("adult_mortality"), "mortality_")).select(
        "region", F.col("gdp_n").cast("long"), "gdp_mean", "gdp_ci_low", "gdp_ci_high",
        F.col("mortality_n").cast("long"), "mortality_mean", "mortality_ci_low",
        "mortality_ci_high")


def status_schooling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean schooling per development status with a 95% interval."""
    return stats.group_mean_ci(C.analysis(spark, tables_dir), "status", "schooling")


def _region_mean_with_fit(df: DataFrame, measure: str, mean_name: str, y: str) -> DataFrame:
    """Per region: count and mean of ``measure``; beside it one fit of ``y``
    on ``measure`` over all rows.

    Both come from one aggregation with a grand-total grouping set: the
    per-region rows and the single total row share one scan and one shuffle.
    """
    x = F.col(measure).cast("double")
    yy = F.col(y).cast("double")
    agg = df.rollup("region").agg(
        F.grouping_id().alias("__g"), F.count(x).alias("n"), F.avg(x).alias(mean_name),
        *stats.fit_columns(yy, x))
    agg = agg.toDF("region", "__g", "n", mean_name, "fit_n", "slope", "intercept", "r2")
    # One row per region at most, and none if there are no countries.
    beside = agg.groupBy().agg(
        F.max(F.when(F.col("__g") == 1, F.struct("fit_n", "slope", "intercept", "r2"))).alias("fit"),
        F.collect_list(F.when(F.col("__g") == 0, F.struct("region", "n", mean_name))).alias("regions"))
    return beside.select("fit", F.inline("regions")).select(
        "region", F.col("n").cast("long"), mean_name, F.col("fit.fit_n").cast("long").alias("fit_n"),
        "fit.slope", "fit.intercept", "fit.r2")


def region_total_gdp_happiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total GDP per region beside the country-level fit of happiness on total GDP."""
    return _region_mean_with_fit(C.analysis(spark, tables_dir), "gdp_total", "mean_gdp_total",
                                 "happiness_score")


def region_density_measles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean density per region beside the country-level fit of measles on density."""
    return _region_mean_with_fit(C.analysis(spark, tables_dir), "population_density",
                                 "mean_density", "measles")


def region_gni_vs_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GNI per capita against mean GDP per capita per region."""
    return stats.compare_measures(C.analysis(spark, tables_dir), "region", "gdp_per_capita",
                                  "gni_per_capita",
                                  ("mean_gdp_per_capita", "mean_gni_per_capita"))


def region_happiness_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean happiness per region in 2015 and 2019 (filled 2019 scores count)."""
    t = C.load_country_sources(spark, tables_dir)
    integrated = C.integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    filled = impute_global_mean(integrated, ["happiness_2019"])
    rows = C.replace_gdp(filter_not_equal(filled, "region", C.EXCLUDED_REGION), t["gdp_wide"])
    return stats.compare_measures(rows, "region", "happiness_score", "happiness_2019",
                                  ("mean_2015", "mean_2019"))


def region_longevity_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean life expectancy per region in 2000 and 2015."""
    return stats.compare_measures(C.analysis(spark, tables_dir), "region",
                                  "life_expectancy_2000", "life_expectancy",
                                  ("mean_2000", "mean_2015"))


def top_happiest_countries(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n happiest survey countries: a top-k that never sorts the whole table."""
    survey = read_table(spark, tables_dir, "survey_2015")
    top = survey.orderBy(F.col("happiness_score").desc(), F.col("country").asc()).limit(n)
    # At most n rows remain, so numbering them in one partition is free.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("happiness_score").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).alias("position"), "country", "region",
                      "happiness_score")


def sorted_gdp_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis countries ranked by GDP per capita ascending, missing values last."""
    df = C.analysis(spark, tables_dir).select("country", "gdp_per_capita")
    ranked = with_global_position(
        df, [F.col("gdp_per_capita").asc_nulls_last(), F.col("country").asc()])
    return ranked.select(F.col("position").cast("long"), "country", "gdp_per_capita")


HAPPINESS_FACTORS = ("gini", "unemployment", "life_expectancy", "gdp_total")


def happiness_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each of four factors matters for 2015 happiness when all are considered together.

    Unemployment is read as a signed decimal, and nothing is filled.
    """
    t = C.load_country_sources(spark, tables_dir)
    rows = C.integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    rows = C.add_development_features(C.replace_gdp(parse_percent_columns(rows, corrected=True), t["gdp_wide"]))
    return stats.joint_fit(rows, "happiness_score", HAPPINESS_FACTORS)


# The research questions: (question, measures, factors). A measure is fitted on
# a numeric factor, and averaged over the groups of region or status.
RESEARCH_QUESTIONS = (
    (1, ("literacy",), LITERACY_DRIVERS),
    (2, ("happiness_score",), INEQUALITY_MEASURES),
    (3, ("gdp_per_capita", "adult_mortality"), ("region",)),
    (4, ("population",), ("area",)),
    (5, ("unemployment",), UNEMPLOYMENT_DRIVERS),
    (6, ("schooling",), ("status",)),
    (7, ("happiness_score",), ("life_expectancy",)),
    (8, ("gdp_total",), ("region",)),
    (8, ("happiness_score",), ("gdp_total",)),
    (9, ("population_density",), ("region",)),
    (9, ("measles",), ("population_density",)),
    (10, ("gni_per_capita", "gdp_per_capita"), ("region",)),
    (11, ("happiness_score", "happiness_2019"), ("region",)),
    (12, ("life_expectancy_2000", "life_expectancy"), ("region",)),
)
GROUPS = ("region", "status")


def answer_questions(countries: DataFrame, questions=RESEARCH_QUESTIONS) -> DataFrame:
    """question, measure, factor, level, n, mean, slope, intercept, r2 over a cleaned country table.

    Every country becomes one row for each pair of measure and factor, which
    the aggregation combines before its shuffle, so all questions are answered
    in a single pass. Fits are present without countries too.
    """
    pairs = [(q, m, f) for q, measures, factors in questions for m in measures for f in factors]
    cells = [F.struct(F.lit(q).alias("question"), F.lit(m).alias("measure"), F.lit(f).alias("factor"),
                      (F.col(f) if f in GROUPS else F.lit("all")).alias("level"), F.col(m).cast("double").alias("y"),
                      (F.lit(None) if f in GROUPS else F.col(f)).cast("double").alias("x")) for q, m, f in pairs]
    rows = countries.select(F.inline(F.array(*cells))).where("level IS NOT NULL")
    fits = countries.sparkSession.createDataFrame([(q, m, f, "all", None, None) for q, m, f in pairs if f not in GROUPS], rows.schema)
    n, slope, intercept, r2 = stats.fit_columns(F.col("y"), F.col("x"))
    fitted = F.col("level_kind") == "fit"
    found = rows.union(fits).withColumn("level_kind", F.when(F.col("factor").isin(*GROUPS), "group").otherwise("fit")).groupBy(
        "question", "measure", "factor", "level", "level_kind").agg(n.alias("pairs"), F.count("y").alias("values"), F.avg("y").alias("mean"),
                                                                    slope, intercept, r2)
    return found.select("question", "measure", "factor", "level", F.when(fitted, F.col("pairs")).otherwise(F.col("values")).alias("n"),
                        F.when(~fitted, F.col("mean")).alias("mean"), "slope", "intercept", "r2")


def research_questions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and integrate the country data, then answer all twelve research questions in one table."""
    return answer_questions(C.cleaned_feature_table(spark, tables_dir))
