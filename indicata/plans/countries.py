"""Integration, cleaning and feature derivation of the country indicator tables.

Sources (one folder of tables):

* ``survey_2015``  2015 happiness survey, one row per country, with its region
* ``survey_2019``  2019 survey, keyed by ``country_or_region``
* ``health``       health panel, one row per country and year
* ``profile``      country profile whose percent columns are prose
* ``gdp_wide``     GDP per capita, one column per year

Country names are matched exactly everywhere: case, spaces, accents and
punctuation count. ``country_name_match_audit`` lists the names that fail so
that they can be fixed upstream.

The country tables are small next to the post tables, but every step is still
a plain distributed plan: joins are equi-joins on the country name whose
strategy adaptive execution chooses from measured sizes, and group statistics
are aggregates joined back (see ``indicata.operators.impute``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.functions import indices
from indicata.functions.parse import parse_percent_columns, to_numeric
from indicata.operators import impute
from indicata.operators.relational import filter_not_equal, join_periods, replace_from_lookup
from indicata.sources.tables import read_table

# Parameters of the cleaning, as the pipeline applies them by default.
CURRENT_YEAR = 2015
BASE_YEAR = 2000
EXCLUDED_REGION = "Northern Reach"
COHORT_REGION = "Southern Steppe"
COHORT_TARGET = "Dunmere"

SURVEY_2015_COLUMNS = [
    "country", "region", "happiness_rank", "happiness_score", "standard_error",
    "economy_gdp_per_capita", "family", "health_life_expectancy", "freedom",
    "trust_government_corruption", "generosity", "dystopia_residual",
]
HEALTH_MEASURES = [
    "life_expectancy", "adult_mortality", "infant_deaths", "alcohol",
    "percentage_expenditure", "hepatitis_b", "measles", "bmi", "under_five_deaths",
    "polio", "total_expenditure", "diphtheria", "hiv_aids", "gdp", "population",
    "thinness_1_19_years", "thinness_5_9_years", "income_composition_of_resources",
    "schooling",
]
# Health columns renamed on integration, so that they do not collide with the
# profile's population and the GDP table's value.
HEALTH_RENAMES = {"gdp": "health_gdp", "population": "health_population"}
PROFILE_COLUMNS = [
    "profile_region", "profile_subregion", "population", "area", "gini",
    "real_growth_rating", "literacy_rate", "inflation", "unemployment",
]
INTEGRATED_COLUMNS = (
    SURVEY_2015_COLUMNS + ["status"]
    + [HEALTH_RENAMES.get(c, c) for c in HEALTH_MEASURES]
    + PROFILE_COLUMNS + ["happiness_2019", "life_expectancy_2000"]
)
FEATURE_COLUMNS = [
    "gdp_per_capita", "gdp_total", "population_density", "life_expectancy_index",
    "schooling_index", "income_index", "gni_per_capita",
]


# --------------------------------------------------------------------------
# Frame-level steps
# --------------------------------------------------------------------------

def distinct_health(health: DataFrame, columns=None) -> DataFrame:
    """Collapse exact repeats of the health panel, keeping ``columns``.

    Rows that agree on country and year are copies of one another, so a
    ``distinct`` over the needed columns plus the key is exact: the scan reads
    only those columns, and the de-duplication is a hash aggregate over its
    keys with no buffer.
    """
    if columns is None:
        return health.distinct()
    keep = list(dict.fromkeys(["country", "year", *columns]))
    return health.select(*keep).distinct()


def integrate_sources(survey_2015: DataFrame, health: DataFrame, profile: DataFrame,
                      survey_2019: DataFrame, year: int = CURRENT_YEAR,
                      base_year: int = BASE_YEAR) -> DataFrame:
    """Survey ⋈ health(year) ⋈ profile, then left joins of the 2019 score and
    the base year's life expectancy. Nothing is parsed, filled or removed."""
    current = distinct_health(health.filter(F.col("year") == year),
                              ["status", *HEALTH_MEASURES]).select(
        "country", "status",
        *[F.col(c).alias(HEALTH_RENAMES.get(c, c)) for c in HEALTH_MEASURES])
    base = distinct_health(health.filter(F.col("year") == base_year), ["life_expectancy"]).select(
        "country", F.col("life_expectancy").alias("life_expectancy_2000"))
    prof = profile.select(
        F.col("name").alias("country"),
        F.col("region").alias("profile_region"),
        F.col("subregion").alias("profile_subregion"),
        "population", "area", "gini", "real_growth_rating", "literacy_rate",
        "inflation", "unemployment")
    s19 = survey_2019.select(F.col("country_or_region").alias("country"),
                             F.col("score").alias("happiness_2019"))
    joined = (survey_2015.select(*SURVEY_2015_COLUMNS)
              .join(current, "country", "inner")
              .join(prof, "country", "inner")
              .join(s19, "country", "left")
              .join(base, "country", "left"))
    return joined.select(*INTEGRATED_COLUMNS)


def gdp_lookup(gdp_wide: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """country -> GDP per capita of ``year`` from the wide GDP table."""
    return gdp_wide.select(F.col("country_name").alias("country"),
                           to_numeric(f"y{year}").alias("gdp_per_capita"))


def add_development_features(df: DataFrame) -> DataFrame:
    """Total GDP, density, the three indices and GNI per capita.

    Needs ``gdp_per_capita``, ``population``, ``area``, ``life_expectancy``,
    ``schooling`` and ``income_composition_of_resources``.
    """
    lo_le, hi_le = indices.LIFE_EXPECTANCY_GOALPOSTS
    lo_s, hi_s = indices.SCHOOLING_GOALPOSTS
    lo_g, hi_g = indices.GNI_PER_CAPITA_GOALPOSTS
    df = df.withColumns({
        "gdp_total": indices.total_from_per_capita("gdp_per_capita", "population"),
        "population_density": indices.density("population", "area"),
        "life_expectancy_index": indices.goalpost_index("life_expectancy", lo_le, hi_le),
        "schooling_index": indices.goalpost_index("schooling", lo_s, hi_s),
    })
    df = df.withColumn("income_index", indices.income_index(
        "income_composition_of_resources", "schooling_index", "life_expectancy_index"))
    return df.withColumn("gni_per_capita", indices.index_to_value("income_index", lo_g, hi_g))


def replace_gdp(df: DataFrame, gdp_wide: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Discard the health GDP and take the GDP table's value; unmatched rows drop."""
    return replace_from_lookup(df.drop("health_gdp"), gdp_lookup(gdp_wide, year), "country", "gdp_per_capita", "gdp_per_capita")


def analysis_rows(survey_2015, health, profile, survey_2019, gdp_wide,
                  excluded_region: str = EXCLUDED_REGION, parse: bool = True) -> DataFrame:
    """Integrated countries outside the excluded region with a GDP entry,
    percents parsed, development features added, nothing imputed."""
    df = integrate_sources(survey_2015, health, profile, survey_2019)
    df = filter_not_equal(df, "region", excluded_region)
    if parse:
        df = parse_percent_columns(df)
    df = replace_gdp(df, gdp_wide)
    return add_development_features(df)


def clean_indicators(integrated: DataFrame, gdp_wide: DataFrame,
                     excluded_region: str = EXCLUDED_REGION,
                     cohort_region: str = COHORT_REGION,
                     cohort_target: str = COHORT_TARGET) -> DataFrame:
    """The twelve ordered cleaning steps over the integrated table.

    1. 2019 happiness: mean over all integrated rows.
    2. unemployment: missing markers, first digits; mean per region.
    3. literacy: first digits; exact median per region and status.
    4. real growth: first digits; exact median per region and status.
    5. inflation: first signed decimal; mean per region and status.
    6. drop alcohol, total expenditure, the health population and the
       profile's own region columns.
    7. remove the excluded region (rows with a null region are kept).
    8. gini: mean per region and status.
    9. GDP: replaced from the GDP table; countries without an entry drop.
    10-11. thinness and BMI of the target country: the cohort region's means.
    12. hepatitis B: exact median per region, over the rows left after step 9.

    Steps 1-5 and 8 take their statistics over the parsed integrated rows;
    step 7 removes whole groups of step 8, so one base serves all of them. The
    GDP value is attached first, which tells the rows that steps 7 and 9 leave;
    step 12 counts only those, and all exact medians come from one selection.
    The table feeds all statistics, so it is checkpointed once to the shared
    checkpoint folder instead of being joined again for each.
    """
    from indicata.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(integrated.sparkSession)
    gdp = gdp_lookup(gdp_wide).withColumn("__listed", F.lit(True))
    parsed = parse_percent_columns(integrated).join(gdp, "country", "left").checkpoint()
    stays = F.col("__listed") & ~F.col("region").eqNullSafe(excluded_region)
    filled = impute.fill_from_groups(parsed, [
        ("happiness_2019", "mean", ()),
        ("unemployment", "mean", ("region",)),
        ("literacy", "median", ("region", "status")),
        ("real_growth", "median", ("region", "status")),
        ("inflation", "mean", ("region", "status")),
        ("gini", "mean", ("region", "status")),
        ("hepatitis_b", "median", ("region",), stays),
    ])
    left = filled.filter(stays).drop("alcohol", "total_expenditure", "health_population", "profile_region",
                                     "profile_subregion", "health_gdp", "__listed")
    cohort = F.col("region") == F.lit(cohort_region)
    target = F.col("country") == F.lit(cohort_target)
    return impute.overwrite_from_cohort(left, ["thinness_1_19_years", "thinness_5_9_years", "bmi"], target, cohort, base=parsed.filter(stays))


def load_country_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name)
            for name in ("survey_2015", "health", "profile", "survey_2019", "gdp_wide")}


def integrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_country_sources(spark, tables_dir)
    return integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])


def analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_country_sources(spark, tables_dir)
    return analysis_rows(t["survey_2015"], t["health"], t["profile"], t["survey_2019"],
                         t["gdp_wide"])


# --------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# --------------------------------------------------------------------------

def integrate_country_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrated country table: one row per survey country with a 2015
    health row and a profile row; the 2019 score and the 2000 life expectancy
    are attached where they exist."""
    return integrated(spark, tables_dir)


def percent_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile's four prose percent columns parsed as the legacy cleaning does."""
    profile = read_table(spark, tables_dir, "profile")
    return parse_percent_columns(profile).select(
        "row_index", "name", "real_growth", "literacy", "inflation", "unemployment")


def percent_text_parse_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile's prose percents parsed into signed decimals."""
    profile = read_table(spark, tables_dir, "profile")
    return parse_percent_columns(profile, corrected=True).select(
        "row_index", "name", "real_growth", "literacy", "inflation", "unemployment")


def happiness_2019_mean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 happiness of integrated countries, gaps filled with the overall mean."""
    df = integrated(spark, tables_dir).select("country", "happiness_2019")
    return impute.impute_global_mean(df, ["happiness_2019"])


def group_mean_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed unemployment of integrated countries, gaps filled with the region mean."""
    df = parse_percent_columns(integrated(spark, tables_dir)).select(
        "country", "region", "unemployment")
    return impute.impute_group_mean(df, ["unemployment"], ["region"])


def group_median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed literacy, gaps filled with the exact median of region and status."""
    df = parse_percent_columns(integrated(spark, tables_dir)).select(
        "country", "region", "status", "literacy")
    return impute.impute_group_median(df, ["literacy"], ["region", "status"])


def group_median_impute_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``group_median_impute`` with a bounded-memory approximate median
    (rank error 1/10000 of the group size), for very large groups."""
    df = parse_percent_columns(integrated(spark, tables_dir)).select(
        "country", "region", "status", "literacy")
    return impute.impute_group_median(df, ["literacy"], ["region", "status"], approximate=True)


def indicator_group_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning steps 2-5, 7 and 8: parsed percents and gini filled from survey
    region groups, excluded region removed."""
    parsed = parse_percent_columns(integrated(spark, tables_dir)).select(
        "country", "region", "status", "unemployment", "literacy", "real_growth",
        "inflation", "gini")
    filled = impute.fill_from_groups(parsed, [
        ("unemployment", "mean", ("region",)),
        ("literacy", "median", ("region", "status")),
        ("real_growth", "median", ("region", "status")),
        ("inflation", "mean", ("region", "status")),
        ("gini", "mean", ("region", "status")),
    ])
    return filter_not_equal(filled, "region", EXCLUDED_REGION)


def health_period_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's 2015 life expectancy with its 2000 value beside it."""
    health = distinct_health(read_table(spark, tables_dir, "health"), ["life_expectancy"])
    return join_periods(health, "country", "year", CURRENT_YEAR, BASE_YEAR, ["life_expectancy"], f"_{BASE_YEAR}").drop("year")


def gdp_lookup_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrated countries outside the excluded region, with the GDP table's
    2015 GDP per capita in place of the health panel's."""
    t = load_country_sources(spark, tables_dir)
    df = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    df = filter_not_equal(df, "region", EXCLUDED_REGION)
    return replace_gdp(df, t["gdp_wide"]).select("country", "region", "gdp_per_capita")


def _after_gdp_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_country_sources(spark, tables_dir)
    df = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    return replace_gdp(filter_not_equal(df, "region", EXCLUDED_REGION), t["gdp_wide"])


def cohort_mean_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thinness and BMI with the target country set to its cohort region's means."""
    df = _after_gdp_replacement(spark, tables_dir).select(
        "country", "region", "thinness_1_19_years", "thinness_5_9_years", "bmi")
    out = impute.overwrite_from_cohort(
        df, ["thinness_1_19_years", "thinness_5_9_years", "bmi"],
        F.col("country") == F.lit(COHORT_TARGET), F.col("region") == F.lit(COHORT_REGION))
    return out.select("country", "thinness_1_19_years", "thinness_5_9_years", "bmi")


def hepatitis_region_median_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hepatitis B coverage after GDP replacement, gaps filled with the region median."""
    df = _after_gdp_replacement(spark, tables_dir).select("country", "region", "hepatitis_b")
    return impute.impute_group_median(df, ["hepatitis_b"], ["region"])


def development_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Development features of integrated countries with a 2015 GDP entry,
    computed on uncleaned values."""
    t = load_country_sources(spark, tables_dir)
    df = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    df = add_development_features(replace_gdp(df, t["gdp_wide"]))
    return df.select("country", *FEATURE_COLUMNS)


def clean_country_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integrated table after the twelve cleaning steps."""
    t = load_country_sources(spark, tables_dir)
    df = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    return clean_indicators(df, t["gdp_wide"])


def cleaned_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table plus development features: the ETL's final table."""
    return add_development_features(clean_country_indicators(spark, tables_dir))


# --------------------------------------------------------------------------
# Name matching audit
# --------------------------------------------------------------------------

# Sources whose country names must match the 2015 survey's, and their name columns.
NAME_SOURCES = (("survey_2019", "country_or_region"), ("health", "country"),
                ("profile", "name"), ("gdp_wide", "country_name"))


def loose_name(c):
    """Lower-cased, trimmed, without a leading 'the ' or a trailing '.', '&' as 'and'."""
    s = F.regexp_replace(F.lower(c), r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"^the ", "")
    s = F.regexp_replace(s, r"\.$", "")
    return F.replace(s, F.lit("&"), F.lit("and"))


def name_match_audit(countries: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Countries whose exact name is missing from a source, with a near match.

    ``sources`` maps a source name to a one-column frame of its names. Every
    source is read once, for its distinct names. Each country meets the names
    that are loosely equal to its own, which tells whether the exact one is
    among them and which is the smallest.
    """
    names = None
    for source, frame in sources.items():
        part = frame.select(F.lit(source).alias("source"), F.col(frame.columns[0]).alias("name"))
        names = part if names is None else names.unionByName(part)
    names = names.filter(F.col("name").isNotNull()).distinct().withColumn("key", loose_name(F.col("name")))
    pairs = countries.select("country", loose_name(F.col("country")).alias("key"),
                             F.explode(F.array(*[F.lit(s) for s in sources])).alias("source")).distinct()
    exact = F.coalesce(F.max(F.col("name") == F.col("country")), F.lit(False))
    return pairs.join(names, ["source", "key"], "left").groupBy("country", "source").agg(
        F.min("name").alias("near_match"), exact.alias("exact")).filter(~F.col("exact")).select("country", "source", "near_match")


def country_name_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey countries whose exact name is missing from another source."""
    survey = read_table(spark, tables_dir, "survey_2015")
    sources = {name: read_table(spark, tables_dir, name).select(col)
               for name, col in NAME_SOURCES}
    return name_match_audit(survey, sources)


def same_name(c):
    """What spellings of one country's name have in common."""
    s = F.trim(F.lower(c))
    s = F.regexp_replace(s, r"\.$", "")
    s = F.regexp_replace(s, r"^the ", "")
    s = F.replace(s, F.lit("&"), F.lit("and"))
    return F.regexp_replace(s, r", republic of$", " rep")


def name_crosswalk(sources: dict[str, DataFrame], standard: str) -> DataFrame:
    """source, name, country, match: one common country name for every spelling in every source.

    ``sources`` maps a source name to a one-column frame of its names. The
    common name is the ``standard`` source's (match ``exact`` or ``spelling``),
    the smallest if it has several alike. A name that is not alike to any of them
    takes the smallest alike name of all sources (match ``none``).
    """
    names = None
    for source, frame in sources.items():
        part = frame.select(F.col(frame.columns[0]).alias("name"), F.lit(source).alias("source"))
        names = part if names is None else names.union(part)
    # One row for each spelling, so the groups of alike names stay small however long the sources are.
    spellings = names.where("name IS NOT NULL").groupBy("name").agg(F.collect_set("source").alias("sources"))
    listed = F.array_contains("sources", standard)
    alike = Window.partitionBy(same_name(F.col("name")))
    known = spellings.select("name", "sources", listed.alias("listed"), F.min("name").over(alike).alias("smallest"),
                             F.min(F.when(listed, F.col("name"))).over(alike).alias("standard"))
    return known.select(
        F.explode("sources").alias("source"), "name",
        F.when(F.col("listed"), F.col("name")).otherwise(F.coalesce("standard", "smallest")).alias("country"),
        F.when(F.col("listed"), "exact").when(F.col("standard").isNotNull(), "spelling").otherwise("none").alias("match"))


def country_name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source's spelling of a country beside one common name, to join sources without losing countries."""
    columns = (("survey_2015", "country"), *NAME_SOURCES)
    return name_crosswalk({name: read_table(spark, tables_dir, name).select(column) for name, column in columns}, "survey_2015")


# --------------------------------------------------------------------------
# CSV export and the end-to-end job
# --------------------------------------------------------------------------

EXPORT_SCHEMA = ("row_index bigint, country string, gdp_per_capita double, gdp_total double, "
                 "population_density double, life_expectancy_index double, "
                 "schooling_index double, income_index double, gni_per_capita double")


def export_csv(df: DataFrame, path: str, with_index: bool = False, index_order: str = "country",
               schema: str | None = None, foreign: bool = False) -> DataFrame:
    """Write ``df`` as a headed CSV folder in the place of ``path`` and return it read back.

    ``foreign`` allows to replace content that this library did not write.

    With ``with_index``, a leading ``row_index`` numbers rows 0, 1, 2, ... in
    ascending ``index_order``; numbering uses a range partitioning with
    per-partition offsets, never a single-partition window.
    """
    from indicata.operators.relational import with_global_position
    from indicata.sources.csv import read_written_csv, write_csv

    spark = df.sparkSession
    if with_index:
        df = with_global_position(df, [F.col(index_order).asc()], "row_index", start=0)
        df = df.select("row_index", *[c for c in df.columns if c != "row_index"])
    write_csv(df, path, foreign)
    if schema is None:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return read_written_csv(spark, path, schema)


def cleaned_table_csv_export(spark: SparkSession, tables_dir: str, with_index: bool = True) -> DataFrame:
    """Development features written as a headed CSV folder under the shared
    checkpoint folder, with a row index by country, read back."""
    from indicata.session import scratch_path

    df = development_features(spark, tables_dir)
    return export_csv(df, scratch_path(spark, "feature-csv"), with_index, schema=EXPORT_SCHEMA)


def run_country_etl(spark: SparkSession, tables_dir: str, output_path: str,
                    with_index: bool = False) -> DataFrame:
    """Read the five sources, integrate, clean, derive features, write one CSV folder."""
    table = cleaned_feature_table(spark, tables_dir)
    return export_csv(table, output_path, with_index)


def run_country_csv_etl(spark: SparkSession, paths: dict[str, str], output_path: str) -> DataFrame:
    """The same job from the five source CSV files (``paths`` by table name).

    The result equals that of ``run_country_etl`` on the same rows as tables.
    """
    from indicata.sources.csv import read_country_csvs

    t = read_country_csvs(spark, paths)
    merged = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"])
    return export_csv(add_development_features(clean_indicators(merged, t["gdp_wide"])), output_path)


def country_indicator_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-to-end job, writing to a fresh folder under the shared checkpoint folder."""
    from indicata.session import scratch_path

    return run_country_etl(spark, tables_dir, scratch_path(spark, "country-etl"))


# --------------------------------------------------------------------------
# Reports over the cleaning
# --------------------------------------------------------------------------

# Cleaning steps that fill gaps: (step, column, statistic, group keys).
FILL_STEPS = (
    (1, "happiness_2019", "mean", ()),
    (2, "unemployment", "mean", ("region",)),
    (3, "literacy", "median", ("region", "status")),
    (4, "real_growth", "median", ("region", "status")),
    (5, "inflation", "mean", ("region", "status")),
    (8, "gini", "mean", ("region", "status")),
    (10, "thinness_1_19_years", "cohort mean", ()),
    (10, "thinness_5_9_years", "cohort mean", ()),
    (11, "bmi", "cohort mean", ()),
    (12, "hepatitis_b", "median", ("region",)),
)


def imputation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filling step of the cleaning: the column, its statistic and groups,
    and the missing cells before and after, over the rows the cleaning keeps.

    Both counts come from one aggregate each over the rows before filling
    (parsed, excluded region removed, GDP replaced) and after cleaning. The
    sources are joined once for both.
    """
    from indicata.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    t = load_country_sources(spark, tables_dir)
    df = integrate_sources(t["survey_2015"], t["health"], t["profile"], t["survey_2019"]).checkpoint()
    before = replace_gdp(filter_not_equal(parse_percent_columns(df), "region", EXCLUDED_REGION),
                         t["gdp_wide"])
    after = clean_indicators(df, t["gdp_wide"])
    columns = [c for _, c, _, _ in FILL_STEPS]

    def nulls(frame, name):
        wide = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return wide.unpivot([], columns, "column_name", name)

    steps = spark.createDataFrame(
        [(s, c, stat, ", ".join(keys) or None) for s, c, stat, keys in FILL_STEPS],
        "step int, column_name string, statistic string, group_keys string")
    out = steps.join(F.broadcast(nulls(before, "nulls_before")), "column_name").join(
        F.broadcast(nulls(after, "nulls_after")), "column_name")
    return out.select("step", "column_name", "statistic", "group_keys",
                      F.col("nulls_before").cast("long"), F.col("nulls_after").cast("long"),
                      (F.col("nulls_before") - F.col("nulls_after")).cast("long").alias("filled"))


def country_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose status or survey region differs from the same source's last delivery that had one.

    One row per change, with the value before and after and when each was delivered.
    """
    deliveries = read_table(spark, tables_dir, "country_deliveries").select(
        "source", "country", "delivered_at", "status", "region").distinct()
    values = deliveries.unpivot(["source", "country", "delivered_at"], ["status", "region"], "attribute", "new_value")
    history = Window.partitionBy("source", "country", "attribute").orderBy("delivered_at")
    return values.where("new_value IS NOT NULL").select(
        "source", "country", "attribute", F.lag("new_value").over(history).alias("old_value"), "new_value",
        F.lag("delivered_at").over(history).alias("last_old_at"), F.col("delivered_at").alias("changed_at")
    ).where("old_value <> new_value")
