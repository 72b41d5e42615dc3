"""Prose percent parsing: the legacy parsers and the corrected one."""

from __future__ import annotations

import pytest

from indicata.functions import parse

# (text, first digits, first digit/dot/hyphen run, corrected decimal)
CASES = [
    ("3.1% (2013 est.).", 3.0, 3.1, 3.1),
    (".7% (2013 est.).", 7.0, 0.7, 0.7),
    ("-14.5%.", 14.0, -14.5, -14.5),
    ("-0.4%.", 0.0, -0.4, -0.4),
    ("–2.7%.", 2.0, 2.7, -2.7),
    ("–.2%.", 2.0, 0.2, -0.2),
    ("−3.5%.", 3.0, 3.5, -3.5),
    ("10.9.%.", 10.0, None, 10.9),
    ("15.5 % (2013).", 15.0, 15.5, 15.5),
    ("11.2 (2010).", 11.0, 11.2, 11.2),
    ("above 80% (2013 est.)", 80.0, 80.0, 80.0),
    ("59% in urban areas, 80% in rural", 59.0, 59.0, 59.0),
    ("n.a.", None, None, None),
    ("N.A.", None, None, None),
    ("n.a. (2011).", 2011.0, None, None),
    ("n.a.; note - probably 99%", 99.0, None, None),
    ("  N.a. (2009)", 2009.0, None, None),
    ("NaN", None, None, None),
    ("", None, None, None),
    ("   ", None, None, None),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(t,) for t, *_ in CASES], "t string")
    rows = df.select(
        "t",
        parse.extract_digits("t").alias("digits"),
        parse.extract_signed_decimal("t").alias("signed"),
        parse.parse_percent_corrected("t").alias("corrected"),
        parse.extract_digits(parse.nullify_tokens("t")).alias("unemployment"),
    ).collect()
    return {r["t"]: r for r in rows}


@pytest.mark.parametrize("text,digits,signed,corrected", CASES)
def test_parsers(parsed, text, digits, signed, corrected):
    row = parsed[text]
    assert row["digits"] == digits
    assert row["signed"] == signed
    assert row["corrected"] == corrected


def test_unemployment_markers(parsed):
    assert parsed["n.a."]["unemployment"] is None
    assert parsed["NaN"]["unemployment"] is None
    assert parsed["n.a. (2011)."]["unemployment"] == 2011.0


def test_parse_columns_keeps_row_count(spark, sf001):
    profile = spark.read.parquet(f"{sf001}/profile.parquet")
    out = parse.parse_percent_columns(profile)
    assert out.count() == profile.count()
    assert {"real_growth", "literacy", "inflation", "unemployment"} <= set(out.columns)
    assert "literacy_rate" not in out.columns
    assert dict(out.dtypes)["inflation"] == "double"
