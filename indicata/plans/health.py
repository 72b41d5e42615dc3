"""Profiling, validation and distribution jobs over the health panel.

The health panel has one row per country and year. Exact repeats occur;
rows that agree on country and year are copies. Jobs that describe the
delivery as it is ("every row as given") keep the repeats; jobs that describe
the panel collapse them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.operators import profile, stats
from indicata.operators.impute import skew_choice
from indicata.operators.quantiles import group_quantiles
from indicata.plans.countries import distinct_health
from indicata.sources.tables import read_table

# Parameters of the health jobs.
QUANTILE_COLUMNS = ("measles", "hiv_aids", "gdp", "adult_mortality")
QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
BOX_COLUMNS = ("hepatitis_b", "polio", "diphtheria", "measles", "hiv_aids", "adult_mortality", "gdp")
FLAG_COLUMNS = ("hepatitis_b", "polio", "diphtheria", "measles", "hiv_aids", "adult_mortality")
COVERAGE_COLUMNS = ("hepatitis_b", "polio", "diphtheria")
STATUSES = ("Developed", "Developing")
PANEL_YEARS = (2000, 2015)
HISTOGRAM_EDGES = tuple(float(e) for e in range(35, 95, 5))  # 35, 40, ..., 90
MAX_NULL_SHARE = 0.2
SKEW_THRESHOLD = 1.0
KEY_COLUMNS = ("country", "year")
# Measures that no country can have at 0: there it stands for a missing value.
ZERO_IS_MISSING = ("schooling", "income_composition_of_resources")


def _health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "health")


def _measures(df: DataFrame) -> list[str]:
    return profile.numeric_columns(df, exclude=("year",))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per health column, over every delivered row."""
    return profile.null_counts(_health(spark, tables_dir))


def drop_sparse_columns(spark: SparkSession, tables_dir: str,
                        max_null_share: float = MAX_NULL_SHARE) -> DataFrame:
    """Null share per health column and whether it exceeds ``max_null_share``;
    the key columns are never dropped."""
    counts = profile.null_counts(_health(spark, tables_dir))
    share = F.col("null_count") / F.col("row_count")
    dropped = (share > F.lit(max_null_share)) & ~F.col("column_name").isin(*KEY_COLUMNS)
    return counts.select("column_name", share.alias("null_share"),
                         F.coalesce(dropped, F.lit(False)).alias("dropped"))


def choose_imputer_by_skew(spark: SparkSession, tables_dir: str,
                           threshold: float = SKEW_THRESHOLD) -> DataFrame:
    """Population skewness of each numeric measure and the fill statistic it suggests."""
    df = _health(spark, tables_dir)
    long = profile.to_long(df, _measures(df))
    res = long.groupBy("column_name").agg(F.count("value").alias("n"),
                                          F.skewness("value").alias("skewness"))
    return res.select("column_name", "n", "skewness",
                      skew_choice(F.col("skewness"), threshold).alias("choice"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric measure."""
    df = _health(spark, tables_dir)
    return profile.describe_numeric(df, _measures(df))


def column_quantiles(spark: SparkSession, tables_dir: str, columns=QUANTILE_COLUMNS,
                     probs=QUANTILE_PROBS) -> DataFrame:
    """Exact interpolated quantiles of chosen measures."""
    return profile.quantiles(_health(spark, tables_dir), columns, probs)


def approx_quantiles(spark: SparkSession, tables_dir: str, columns=QUANTILE_COLUMNS,
                     probs=QUANTILE_PROBS, rank_error: float = 0.01) -> DataFrame:
    """Quantiles within a rank error, from bounded-memory summaries."""
    return profile.approx_quantiles(_health(spark, tables_dir), columns, probs, rank_error)


def zero_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year whose measles count is exactly zero, beside the non-null count."""
    df = _health(spark, tables_dir)
    return df.groupBy("year").agg(
        profile.count_where(df, "measles", F.col("measles") == 0).alias("zero_rows"),
        F.count("measles").alias("nonnull_rows"))


def value_histogram(spark: SparkSession, tables_dir: str, column: str = "life_expectancy",
                    edges=HISTOGRAM_EDGES) -> DataFrame:
    """Counts of life expectancy per fixed-width bin."""
    return stats.histogram(_health(spark, tables_dir), column, edges)


def value_kde(spark: SparkSession, tables_dir: str, column: str = "life_expectancy",
              points: int = 200) -> DataFrame:
    """Exact Gaussian density of life expectancy on a 200-point grid."""
    return stats.kde(_health(spark, tables_dir), column, points)


def value_kde_binned(spark: SparkSession, tables_dir: str, column: str = "life_expectancy",
                     points: int = 200) -> DataFrame:
    """Gaussian density of life expectancy from linearly binned values."""
    return stats.kde_binned(_health(spark, tables_dir), column, points)


def box_stats(spark: SparkSession, tables_dir: str, columns=BOX_COLUMNS, k: float = 1.5) -> DataFrame:
    """Box-plot numbers of coverage and mortality measures."""
    return stats.box_stats(_health(spark, tables_dir), columns, k)


def iqr_outlier_flags(spark: SparkSession, tables_dir: str, columns=FLAG_COLUMNS,
                      k: float = 1.5) -> DataFrame:
    """Low/high/outlier flags of every panel cell of the chosen measures."""
    df = distinct_health(_health(spark, tables_dir), columns)
    return stats.iqr_flags(df, columns, ["country", "year"], k)


def iqr_low_outliers(spark: SparkSession, tables_dir: str, column: str = "hepatitis_b",
                     k: float = 1.5) -> DataFrame:
    """Panel rows whose hepatitis B coverage is below the lower fence."""
    df = distinct_health(_health(spark, tables_dir), [column])
    return stats.iqr_outliers(df, column, ["country", "year"], "low", k)


def iqr_high_outliers(spark: SparkSession, tables_dir: str, column: str = "measles",
                      k: float = 1.5) -> DataFrame:
    """Panel rows whose measles cases are above the upper fence."""
    df = distinct_health(_health(spark, tables_dir), [column])
    return stats.iqr_outliers(df, column, ["country", "year"], "high", k)


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life expectancy (n, mean, exact median) and mean adult mortality per status and year."""
    df = distinct_health(_health(spark, tables_dir), ["status", "life_expectancy", "adult_mortality"])
    le = F.col("life_expectancy")
    means = df.groupBy("status", "year").agg(
        F.count(le).alias("n"), F.avg(le).alias("mean_life_expectancy"),
        F.avg("adult_mortality").alias("mean_adult_mortality"))
    medians = group_quantiles(df, ["status", "year"], "life_expectancy", [0.5]).select(
        "status", "year", F.col("value").alias("median_life_expectancy"))
    out = means.join(medians, ["status", "year"], "left")
    return out.select("status", "year", "n", "mean_life_expectancy", "median_life_expectancy",
                      "mean_adult_mortality")


# --------------------------------------------------------------------------
# Validation on load
# --------------------------------------------------------------------------

def validate_panel(health: DataFrame) -> DataFrame:
    """Distinct rows with ``valid`` and the first failing rule as ``reason``.

    Rules, in order: ``conflict`` (another distinct row shares country and
    year), ``year`` (outside the panel years), ``status`` (not a known
    status), ``coverage`` (a coverage percentage outside 0-100).
    """
    rows = health.distinct()
    per_key = rows.groupBy("country", "year").agg(F.count(F.lit(1)).alias("__versions"))
    rows = rows.join(per_key, ["country", "year"], "left")
    lo, hi = PANEL_YEARS
    bad_cov = F.lit(False)
    for c in COVERAGE_COLUMNS:
        bad_cov = bad_cov | F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False))
    reason = (F.when(F.col("__versions") > 1, "conflict")
              .when(F.col("year").isNull() | (F.col("year") < lo) | (F.col("year") > hi), "year")
              .when(F.col("status").isNull() | ~F.col("status").isin(*STATUSES), "status")
              .when(bad_cov, "coverage"))
    return rows.withColumn("reason", reason).drop("__versions").withColumn(
        "valid", F.col("reason").isNull())


def write_validated_panel(health: DataFrame, panel_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows as the panel table and quarantined rows with their reason.

    The checked rows are computed once. Both writes take the place of earlier
    output of this library (other content is refused), and the returned report
    is read back from what was written, so it reflects the stored tables.
    """
    from indicata.session import ensure_checkpoint_dir
    from indicata.sources.outputs import check_replaceable, replace_output

    spark = health.sparkSession
    for path in (panel_path, quarantine_path):
        check_replaceable(spark, path)
    ensure_checkpoint_dir(spark)
    checked = validate_panel(health).checkpoint()
    replace_output(spark, panel_path, checked.filter("valid").drop("valid", "reason").write.parquet)
    replace_output(spark, quarantine_path, checked.filter("NOT valid").drop("valid").write.parquet)
    panel = spark.read.parquet(panel_path).select(
        "country", "year", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    quarantine = spark.read.parquet(quarantine_path).select(
        "country", "year", F.lit(False).alias("valid"), "reason")
    return panel.unionByName(quarantine)


def health_panel_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the health panel, writing the panel and quarantine tables to
    fresh folders under the shared checkpoint folder."""
    from indicata.session import scratch_path

    base = scratch_path(spark, "health-panel")
    return write_validated_panel(_health(spark, tables_dir), f"{base}/panel",
                                 f"{base}/quarantine")


def region_health_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey region and panel year: countries with a panel row, and the
    unweighted country means of life expectancy, adult mortality and schooling.

    The panel (repeats collapsed) is joined to the 2015 survey's regions by
    exact country name; panel countries without a survey row are left out.
    """
    panel = distinct_health(_health(spark, tables_dir),
                            ["life_expectancy", "adult_mortality", "schooling"])
    regions = read_table(spark, tables_dir, "survey_2015").select("country", "region")
    rows = panel.join(regions, "country", "inner")
    return rows.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.avg("life_expectancy").alias("mean_life_expectancy"),
        F.avg("adult_mortality").alias("mean_adult_mortality"),
        F.avg("schooling").alias("mean_schooling"))


def fill_years(panel: DataFrame, measures: list[str], first: int, last: int, key: str = "country", year: str = "year") -> DataFrame:
    """Every key and year from ``first`` to ``last``, with gaps filled from the key's own other years.

    A missing value between two known ones lies on the straight line through
    the nearest of them; before the first and after the last it equals the
    nearest. ``filled`` counts the measures of a row that got a value. Rows
    that repeat a key and year count as one, with the smallest known value.

    The years of a key travel together as one map, so the empty years are made
    and filled without a further shuffle; a key never has more rows than years.
    """
    rows = panel.where(F.col(year).between(first, last)).groupBy(key, year).agg(
        *[F.min(F.col(m).cast("double")).alias(m) for m in measures])
    by_year = rows.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(year, F.struct(*measures)))).alias("known"))
    grid = by_year.select(key, "known", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(year)).select(
        key, year, F.try_element_at("known", F.col(year)).alias("now"))
    order = Window.partitionBy(key).orderBy(year)
    past, future = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    near = {}
    for m in measures:
        point = F.when(F.col("now")[m].isNotNull(), F.struct(F.col(year).alias("at"), F.col("now")[m].alias("value")))
        near[f"{m}_before"], near[f"{m}_after"] = F.last(point, True).over(past), F.first(point, True).over(future)

    def value(m: str):
        a, b = F.col(f"{m}_before"), F.col(f"{m}_after")
        line = a["value"] + (b["value"] - a["value"]) * (F.col(year) - a["at"]) / (b["at"] - a["at"])
        return F.coalesce(F.col("now")[m], F.when(a["at"] < b["at"], line), a["value"], b["value"])

    got = [(F.col("now")[m].isNull() & F.coalesce(F.col(f"{m}_before"), F.col(f"{m}_after")).isNotNull()).cast("int") for m in measures]
    return grid.withColumns(near).select(key, year, *[value(m).alias(m) for m in measures], sum(got, F.lit(0)).alias("filled"))


def complete_health_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The health panel without holes: every country in every panel year, gaps estimated from its other years."""
    health = _health(spark, tables_dir)
    known = health.withColumns({m: F.when(F.col(m) != 0, F.col(m)) for m in ZERO_IS_MISSING})
    return fill_years(known, [c for c in health.columns if c not in (*KEY_COLUMNS, "status")], *PANEL_YEARS)
