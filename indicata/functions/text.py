"""Text and time expressions: tokens, UTC days, number rendering, log lines.

All are built-in Spark expressions (including higher-order array
functions), so they run on the JVM without moving rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Tokens are maximal runs of ASCII letters of the lower-cased text.
TOKEN_PATTERN = "[a-z]+"
MICROS_PER_DAY = 86_400_000_000


def tokens(text: Column) -> Column:
    """Array of the lower-cased text's runs of ASCII letters; everything else separates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start_micros(day: Column, offset_days: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC of ``day`` plus ``offset_days``."""
    return (F.unix_date(day).cast("long") + F.lit(offset_days)) * F.lit(MICROS_PER_DAY)


def day_bounds(ts: Column) -> Column:
    """struct(since, until): an instant's UTC day and the next day as yyyy-MM-dd,
    the half-open range ``[since, until)`` a daily run covers."""
    day = utc_day(ts)
    return F.struct(F.date_format(day, "yyyy-MM-dd").alias("since"),
                    F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("until"))


def utc_text(spark: SparkSession, ts: Column, fmt: str) -> Column:
    """An instant rendered as UTC wall-clock text, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


_SCI = r"^(-?)([0-9])(?:\.([0-9]*))?e([-+][0-9]+)$"
MAX_SIGNIFICANT_DIGITS = 17


def _positional(t: Column) -> Column:
    """Rewrite scientific text ``-d.ddde±XX`` in the common short notation."""
    sign = F.regexp_extract(t, _SCI, 1)
    lead = F.regexp_extract(t, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(t, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(t, _SCI, 4).cast("int")
    digits = F.concat(lead, frac)
    sci = F.concat(
        sign, lead, F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")), F.abs(exp).cast("string"))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_part = F.rpad(digits, exp + 1, "0")
    frac_part = F.substring(digits, exp + 2, 400)
    big = F.concat(sign, int_part, F.lit("."),
                   F.when(frac_part == "", F.lit("0")).otherwise(frac_part))
    return F.when((exp < -4) | (exp >= 16), sci).when(exp < 0, small).otherwise(big)


def _shortest_scientific(v: Column) -> Column:
    """First of the 1..17-significant-digit renderings that reads back as ``v``.

    A CASE chain evaluates its conditions in order and stops at the first
    match, so short values cost one or two renderings.
    """
    expr = F.format_string(f"%.{MAX_SIGNIFICANT_DIGITS - 1}e", v)
    for p in reversed(range(MAX_SIGNIFICANT_DIGITS - 1)):
        c = F.format_string(f"%.{p}e", v)
        expr = F.when(c.cast("double") == v, c).otherwise(expr)
    return expr


def shortest_decimal(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double.

    The fewest significant digits (1 to 17) whose scientific rendering parses
    back to ``x`` give the digits, written positionally for magnitudes in
    [1e-4, 1e16) and as ``<digits>e<sign><two or more exponent digits>``
    otherwise (0.3, 1e-05, 1.5e+16, -0.0, nan, inf). Each step is bound once
    as a lambda variable, so no rendering is repeated.
    """
    sci = F.transform(F.array(x), _shortest_scientific)
    text = F.transform(sci, _positional)[0]
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .when(x == 0, F.when(x.cast("string").startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
            .otherwise(text))


# Layout of a sentiment log line.
LOG_AVERAGE_LABEL = " Sentiment Average = "
LOG_WRITTEN_LABEL = "Written at : "
LOG_DATE_LABEL = "     date = "
LOG_PAD_WIDTH = 24
LOG_NO_AVERAGE = "unknown"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def format_log_line(spark: SparkSession, country: Column, average: Column, day: Column,
                    written_at: Column) -> Column:
    """``<country> Sentiment Average = <average><pad>Written at : <UTC time>     date = <day>``.

    The pad is max(1, 24 − characters of the country) spaces, so the write
    times line up for names shorter than 24 characters. A null average is
    written as ``unknown``.
    """
    pad = F.repeat(F.lit(" "), F.greatest(F.lit(1), F.lit(LOG_PAD_WIDTH) - F.char_length(country)))
    return F.concat(country, F.lit(LOG_AVERAGE_LABEL), F.coalesce(shortest_decimal(average), F.lit(LOG_NO_AVERAGE)), pad,
                    F.lit(LOG_WRITTEN_LABEL), utc_text(spark, written_at, LOG_TIME_FORMAT),
                    F.lit(LOG_DATE_LABEL), F.date_format(day, "yyyy-MM-dd"))
