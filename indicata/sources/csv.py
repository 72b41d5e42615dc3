"""CSV layouts of the country sources, and the CSV export of the cleaned table.

Readers always declare their schema: no type inference, so a stray ``N/A``
cannot turn a numeric column into text, and a file of any size is read in
one pass. Quoted fields may hold commas and doubled quotes, and line breaks
where a reader allows them; empty fields are null. Leading and trailing spaces are kept in values and
in header names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.sources.outputs import finish_swap, replace_output

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# The profile file: an unnamed leading index column, then these headers.
PROFILE_SOURCE_HEADERS = [
    "", "name", "region", "subregion", "population", "area", "gini",
    "Real Growth Rating(%)", "Literacy Rate(%)", "Inflation(%)", "Unemployement(%)",
]
PROFILE_SCHEMA = (
    "_index bigint, name string, region string, subregion string, population bigint, "
    "area double, gini double, real_growth_rating string, literacy_rate string, "
    "inflation string, unemployment string"
)

# The health file's source headers, with their stray spaces, and our names and types.
HEALTH_SOURCE_COLUMNS = [
    ("Country", "country", "string"), ("Year", "year", "int"), ("Status", "status", "string"),
    ("Life expectancy ", "life_expectancy", "double"),
    ("Adult Mortality", "adult_mortality", "double"),
    ("infant deaths", "infant_deaths", "bigint"), ("Alcohol", "alcohol", "double"),
    ("percentage expenditure", "percentage_expenditure", "double"),
    ("Hepatitis B", "hepatitis_b", "double"), ("Measles ", "measles", "bigint"),
    (" BMI ", "bmi", "double"), ("under-five deaths ", "under_five_deaths", "bigint"),
    ("Polio", "polio", "double"), ("Total expenditure", "total_expenditure", "double"),
    ("Diphtheria ", "diphtheria", "double"), (" HIV/AIDS", "hiv_aids", "double"),
    ("GDP", "gdp", "double"), ("Population", "population", "double"),
    (" thinness  1-19 years", "thinness_1_19_years", "double"),
    (" thinness 5-9 years", "thinness_5_9_years", "double"),
    ("Income composition of resources", "income_composition_of_resources", "double"),
    ("Schooling", "schooling", "double"),
]

# The two happiness surveys' source headers, and our names and types.
SURVEY_2015_SOURCE_COLUMNS = [
    ("Country", "country", "string"), ("Region", "region", "string"),
    ("Happiness Rank", "happiness_rank", "int"), ("Happiness Score", "happiness_score", "double"),
    ("Standard Error", "standard_error", "double"),
    ("Economy (GDP per Capita)", "economy_gdp_per_capita", "double"), ("Family", "family", "double"),
    ("Health (Life Expectancy)", "health_life_expectancy", "double"), ("Freedom", "freedom", "double"),
    ("Trust (Government Corruption)", "trust_government_corruption", "double"),
    ("Generosity", "generosity", "double"), ("Dystopia Residual", "dystopia_residual", "double"),
]
SURVEY_2019_SOURCE_COLUMNS = [
    ("Country or region", "country_or_region", "string"), ("Overall rank", "overall_rank", "int"),
    ("Score", "score", "double"), ("GDP per capita", "gdp_per_capita", "double"),
    ("Social support", "social_support", "double"),
    ("Healthy life expectancy", "healthy_life_expectancy", "double"),
    ("Freedom to make life choices", "freedom_to_make_life_choices", "double"),
    ("Generosity", "generosity", "double"), ("Perceptions of corruption", "perceptions_of_corruption", "double"),
]

# The happiness survey's file of each year: its headers, under the names and types of the 2015 survey.
SURVEY_MEASURES = ("happiness_rank", "happiness_score", "economy_gdp_per_capita", "family", "health_life_expectancy",
                   "freedom", "trust_government_corruption", "generosity")
_SURVEY_2018_HEADERS = {
    "country": "Country or region", "happiness_rank": "Overall rank", "happiness_score": "Score",
    "economy_gdp_per_capita": "GDP per capita", "family": "Social support",
    "health_life_expectancy": "Healthy life expectancy", "freedom": "Freedom to make life choices",
    "trust_government_corruption": "Perceptions of corruption", "generosity": "Generosity",
}
_SURVEY_2015_HEADERS = {ours: source for source, ours, _ in SURVEY_2015_SOURCE_COLUMNS
                        if ours in ("country", "region", *SURVEY_MEASURES)}
SURVEY_HEADERS = {
    2015: _SURVEY_2015_HEADERS,
    2016: _SURVEY_2015_HEADERS,
    2017: {
        "country": "Country", "happiness_rank": "Happiness.Rank", "happiness_score": "Happiness.Score",
        "economy_gdp_per_capita": "Economy..GDP.per.Capita.", "family": "Family",
        "health_life_expectancy": "Health..Life.Expectancy.", "freedom": "Freedom",
        "trust_government_corruption": "Trust..Government.Corruption.", "generosity": "Generosity",
    },
    2018: _SURVEY_2018_HEADERS,
    2019: _SURVEY_2018_HEADERS,
}

# The GDP file has one column a year; the country job uses that of its own year.
GDP_SOURCE_COLUMNS = [("Country Name", "country_name", "string"), ("2015", "y2015", "double")]

PROFILE_SOURCE_COLUMNS = [(header, *field.split()) for header, field in
                          zip(PROFILE_SOURCE_HEADERS, PROFILE_SCHEMA.split(", "), strict=True) if header]

# The country job's sources by table name. Only profile fields hold line breaks.
COUNTRY_SOURCES = {
    "survey_2015": SURVEY_2015_SOURCE_COLUMNS, "survey_2019": SURVEY_2019_SOURCE_COLUMNS,
    "health": HEALTH_SOURCE_COLUMNS, "profile": PROFILE_SOURCE_COLUMNS, "gdp_wide": GDP_SOURCE_COLUMNS,
}


def csv_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headed CSV with a declared schema, matched by position."""
    return spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """The profile in its source layout: index column dropped, snake_case names.

    An empty file gives an empty table with these columns; a missing path is
    an error.
    """
    return csv_scan(spark, path, PROFILE_SCHEMA).drop("_index")


def read_csv_by_header(spark: SparkSession, path: str,
                       columns: list[tuple[str, str, str]], line_breaks: bool = False) -> DataFrame:
    """Read a headed CSV as text and pick columns by exact header name.

    ``columns`` holds (source header, our name, type). Every field is read as
    text (no inference) and converted to its declared type; a field that is
    not a number of that type becomes null. Set ``line_breaks`` if quoted
    fields may hold them: each file is then read by a single task.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", line_breaks).csv(path)
    present = set(raw.columns)
    missing = [src for src, _, _ in columns if src not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks the columns {missing}")
    return raw.select(*[F.col(f"`{src}`").try_cast(typ).alias(name) for src, name, typ in columns])


def read_health_csv(spark: SparkSession, path: str) -> DataFrame:
    """The health panel in its source layout, typed and renamed."""
    return read_csv_by_header(spark, path, HEALTH_SOURCE_COLUMNS)


def read_country_csvs(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The country job's five sources from their CSV files, by table name."""
    return {name: read_csv_by_header(spark, paths[name], columns, line_breaks=name == "profile")
            for name, columns in COUNTRY_SOURCES.items()}


def read_survey_csv(spark: SparkSession, path: str, year: int) -> DataFrame:
    """country, year, region (null where the year's file has none) and the measures of one yearly survey."""
    types = {"country": "string", "region": "string", "happiness_rank": "int"}
    found = read_csv_by_header(spark, path, [(source, ours, types.get(ours, "double")) for ours, source in SURVEY_HEADERS[year].items()])
    region = F.col("region") if "region" in found.columns else F.lit(None).cast("string")
    return found.select("country", F.lit(year).alias("year"), region.alias("region"), *SURVEY_MEASURES)


def write_csv(df: DataFrame, path: str, foreign: bool = False) -> None:
    """Write a headed UTF-8 CSV folder in the place of an earlier output there.

    Content that this library did not write is refused, or moved aside with
    ``foreign`` (``indicata.sources.outputs``).
    """
    replace_output(df.sparkSession, path, df.write.options(**WRITE_OPTIONS).csv, foreign)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a folder written by ``write_csv``."""
    finish_swap(spark, path)
    return csv_scan(spark, path, schema)
