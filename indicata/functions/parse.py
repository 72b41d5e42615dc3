"""Numbers written as prose, such as ``4.6% (2011 est.).`` or ``n.a.``.

Two families of parsers are offered.

* The *legacy* parsers reproduce the historical cleaning of the profile
  columns, quirks included: a first run of digits loses sign and fraction
  (``-14.5%`` gives 14, ``.7%`` gives 7), and the inflation parser takes the
  first run of digits, dots and hyphens, which is null when that run is not a
  number (``12.3.%`` or the lone dot of ``n.a.``).
* The *corrected* parser reads a signed decimal, maps typographic dashes to a
  minus sign and treats cells that start with an ``n.a.`` marker as missing.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never fail on bad text (``try_cast`` instead of ``cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell markers of a missing value in the unemployment column.
MISSING_TOKENS = ("N.A.", "n.a.", "NaN")

# First run of ASCII digits.
DIGITS_PATTERN = r"([0-9]+)"
# First maximal run of ASCII digits, dots and hyphens.
SIGNED_DECIMAL_PATTERN = r"([-0-9.]+)"
# Optional minus, then digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"(-?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))"
# The en dash and the minus sign, which stand for '-' in the source text.
DASHES = "–−"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Whole-cell missing-value markers become null; other cells are unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def extract_digits(c: Column | str) -> Column:
    """First run of digits as a double; sign and fraction are lost."""
    return F.regexp_extract(_col(c), DIGITS_PATTERN, 1).try_cast("double")


def extract_signed_decimal(c: Column | str) -> Column:
    """First run of digits, dots and hyphens as a double; null if not a number."""
    return F.regexp_extract(_col(c), SIGNED_DECIMAL_PATTERN, 1).try_cast("double")


def parse_percent_corrected(c: Column | str) -> Column:
    """Signed decimal of a prose percent, with missing markers and dashes handled."""
    text = F.translate(_col(c), DASHES, "--")
    missing = (
        text.isNull()
        | text.rlike(r"^\s*$")
        | (text == "NaN")
        | text.rlike(r"(?i)^\s*n\.a\.")
    )
    return F.when(~missing, F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double"))


def to_numeric(c: Column | str) -> Column:
    """Strict conversion to double: bad text is an error, as a strict cast."""
    return _col(c).cast("double")


# Parsers of the four prose percent columns, as the legacy cleaning applies them.
LEGACY_PERCENT_PARSERS = {
    "real_growth": lambda c: extract_digits(c),
    "literacy": lambda c: extract_digits(c),
    "inflation": lambda c: extract_signed_decimal(c),
    "unemployment": lambda c: extract_digits(nullify_tokens(c)),
}

# Source column of each parsed percent column of the profile.
PERCENT_SOURCE_COLUMNS = {
    "real_growth": "real_growth_rating",
    "literacy": "literacy_rate",
    "inflation": "inflation",
    "unemployment": "unemployment",
}


def parse_percent_columns(df, corrected: bool = False, keep_source: bool = False):
    """Add the four parsed percent columns of a profile-shaped frame."""
    exprs = {}
    for out, src in PERCENT_SOURCE_COLUMNS.items():
        parser = parse_percent_corrected if corrected else LEGACY_PERCENT_PARSERS[out]
        exprs[out] = parser(F.col(src))
    # Parsed values replace the text; with identical names the text is overwritten.
    df = df.withColumns(exprs)
    if not keep_source:
        drop = [src for out, src in PERCENT_SOURCE_COLUMNS.items() if src != out]
        df = df.drop(*drop)
    return df
