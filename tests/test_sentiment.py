"""Polarity, place resolution and daily sentiment, against plain pandas
versions and on small posts built here."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicata.functions.text import format_log_line, shortest_decimal
from indicata.operators import sentiment as S
from indicata.plans import sentiment
from tests import sentiment_pandas as ref

# A small lexicon made up for these tests.
LEXICON = [("good", "term", 0.5), ("great", "term", 1.0), ("bad", "term", -0.8),
           ("very", "intensifier", 1.5), ("slightly", "intensifier", 0.5),
           ("not", "negator", -0.5), ("never", "negator", -0.5)]

# Texts made up for the test: (text, expected polarity or None to use the
# Python scorer, expected number of terms).
TEXT_CASES = [
    ("good", 0.5, 1),
    ("GOOD!!", 0.5, 1),
    ("very good", 0.75, 1),
    ("not good", -0.25, 1),
    ("not very good", -0.375, 1),
    ("very not good", -0.25, 1),
    ("never slightly bad", 0.2, 1),
    ("great great great", 1.0, 3),
    ("very great", 1.0, 1),
    ("good bad", -0.15000000000000002, 2),
    ("nothing here", 0.0, 0),
    ("", 0.0, 0),
    ("good\tbad\ngreat 😀 #good @bad https://x.invalid/good", None, 6),
    ("goodness", 0.0, 0),
    ("ungood", 0.0, 0),
    ("not\n\n  good", -0.25, 1),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, weight double")


def test_polarity_cases(spark, lexicon):
    posts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXT_CASES)],
                                  "post_id long, text string")
    by_join = {r["post_id"]: r for r in S.polarity_by_join(posts, lexicon).collect()}
    model = ref.LexiconModel(LEXICON)
    for i, (text, expected, n_terms) in enumerate(TEXT_CASES):
        want = model.score_text(text) if expected is None else expected
        assert math.isclose(by_join[i]["polarity"], want, abs_tol=1e-12), text
        assert by_join[i]["n_terms"] == n_terms, text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_post_polarity_against_python(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["post_id"]: r for r in sentiment.post_polarity(spark, tables).collect()}
    posts = ref.load(tables, "posts")
    posts = posts[posts.text.notna()].drop_duplicates("post_id")
    model = ref.LexiconModel([tuple(r) for r in ref.load(tables, "lexicon")[["word", "kind", "weight"]].itertuples(index=False)])
    assert len(got) == len(posts)
    for pid, text in zip(posts.post_id, posts.text):
        assert math.isclose(got[pid]["polarity"], model.score_text(text), abs_tol=1e-12)


def test_polarity_reads_the_posts_once(spark, sf001):
    plan = sentiment.post_polarity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("posts.parquet") == 1


def _compare_daily(got_df, want: pd.DataFrame):
    got = {(r["country"], r["day"]): r for r in got_df.collect()}
    assert len(got) == len(want) == got_df.count()
    for row in want.itertuples(index=False):
        g = got[(row.country, row.day)]
        assert math.isclose(g["average"], row.average, abs_tol=1e-12)
        assert g["n_posts"] == row.n_posts
        if pd.isna(row.mean_polarity):
            assert g["mean_polarity"] is None
        else:
            assert math.isclose(g["mean_polarity"], row.mean_polarity, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_sentiment_against_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    _compare_daily(sentiment.daily_country_sentiment(spark, tables), ref.daily(tables))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scheduled_runs_against_pandas(spark, request, which):
    tables = request.getfixturevalue(which)

    def visible(p):
        day = p.created_at.dt.tz_convert("UTC").dt.normalize()
        return p.received_at < day + pd.Timedelta(days=2)

    _compare_daily(sentiment.daily_sentiment_scheduled_runs(spark, tables),
                   ref.daily(tables, visible))


def test_daily_example(spark, lexicon):
    # A country, a place and posts made up for the test.
    utc = dt.timezone.utc
    places = spark.createDataFrame([("p1", "Aland", "country", None, 1)],
                                   "place_id string, name string, place_type string, contained_in string, match_rank int")
    survey = spark.createDataFrame([("Aland",)], "country string")
    posts = spark.createDataFrame([
        (1, dt.datetime(2020, 12, 30, 10, tzinfo=utc), dt.datetime(2020, 12, 30, 10, tzinfo=utc), "p1", "en", "good"),
        (2, dt.datetime(2020, 12, 30, 11, tzinfo=utc), dt.datetime(2020, 12, 30, 11, tzinfo=utc), "p1", "en", "great"),
        (2, dt.datetime(2020, 12, 30, 11, tzinfo=utc), dt.datetime(2021, 1, 2, 11, tzinfo=utc), "p1", "en", "great"),
        (3, dt.datetime(2020, 12, 31, 11, tzinfo=utc), dt.datetime(2020, 12, 31, 11, tzinfo=utc), "p1", "fr", "bad"),
        (4, dt.datetime(2021, 1, 1, 9, tzinfo=utc), dt.datetime(2021, 1, 1, 9, tzinfo=utc), "p1", "en", None),
        (5, dt.datetime(2021, 1, 1, 9, tzinfo=utc), dt.datetime(2021, 1, 1, 9, tzinfo=utc), "p1", "en", "bad"),
    ], "post_id long, created_at timestamp, received_at timestamp, place_id string, lang string, text string")
    resolved = S.resolve_places(survey, places)
    pmap = S.country_places(resolved, places)
    rows = {r["day"]: r for r in sentiment.daily_sentiment(posts, lexicon, resolved, pmap).collect()}
    assert sorted(rows) == [dt.date(2020, 12, 30), dt.date(2020, 12, 31), dt.date(2021, 1, 1)]
    d1 = rows[dt.date(2020, 12, 30)]
    assert math.isclose(d1["average"], 0.3) and d1["n_posts"] == 2 and math.isclose(d1["mean_polarity"], 0.75)
    d2 = rows[dt.date(2020, 12, 31)]
    assert d2["average"] == 0.0 and d2["n_posts"] == 0 and d2["mean_polarity"] is None


def test_day_grid_is_never_broadcast(spark):
    """The grid looks as small as its countries, also to a caller that keeps only days with posts."""
    day = dt.date(2021, 1, 2)
    grid = S.day_grid(spark.range(3).select(F.col("id").cast("string").alias("country")), dt.date(2021, 1, 1), day)
    daily = spark.createDataFrame([("1", day, 0.2, 1, 1.0)], "country string, day date, average double, n_posts long, mean_polarity double")
    table = S.complete_days(daily, grid)
    busy = table.filter("n_posts > 0")
    assert "Broadcast" not in busy._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in busy.collect()] == [("1", day, 0.2, 1, 1.0)] and table.count() == 6


def test_newest_five_with_hot_group(spark):
    # Posts made up for the test: one country holds most of them.
    rows = [("hot", dt.date(2021, 1, 1), i, dt.datetime(2021, 1, 1, 0, 0, i % 50)) for i in range(2000)]
    rows += [("cold", dt.date(2021, 1, 1), 5000 + i, dt.datetime(2021, 1, 1)) for i in range(3)]
    df = spark.createDataFrame(rows, "country string, day date, post_id long, created_at timestamp").withColumn("text", F.lit("x"))
    newest = S.newest_posts(df.union(df))  # every post is delivered twice
    plan = newest._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange")  # older posts go before the shuffle
    got = newest.collect()
    hot = sorted((r["rank"], r["post_id"]) for r in got if r["country"] == "hot")
    want = sorted(rows[:2000], key=lambda r: (r[3], r[2]), reverse=True)[:5]
    assert hot == [(i + 1, r[2]) for i, r in enumerate(want)]
    assert sorted(r["post_id"] for r in got if r["country"] == "cold") == [5000, 5001, 5002]


def test_resolve_places_ranks(spark):
    # Places made up for the test, with tied and missing ranks.
    places = spark.createDataFrame([
        ("b2", "X", "country", None, 2), ("a1", "X", "country", None, 1), ("c1", "X", "country", None, 1),
        ("z", "Y", "country", None, None), ("y", "Y", "country", None, None),
        ("w", "Z", "city", None, None), ("v", "x", "country", None, 1),
    ], "place_id string, name string, place_type string, contained_in string, match_rank int")
    survey = spark.createDataFrame([("X",), ("Y",), ("Z",), ("Q",)], "country string")
    got = {r["country"]: r["place_id"] for r in S.resolve_places(survey, places).collect()}
    assert got == {"X": "a1", "Y": "y"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sentiment_vs_happiness_against_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    want = ref.daily(tables).groupby("country").agg(
        days=("day", "count"), mean_average=("average", "mean"), posts=("n_posts", "sum")).reset_index()
    s19 = ref.load(tables, "survey_2019").sort_values("overall_rank").drop_duplicates("country_or_region")
    want = want.merge(s19[["country_or_region", "score"]], left_on="country",
                      right_on="country_or_region", how="left")
    got = {r["country"]: r for r in sentiment.sentiment_vs_happiness(spark, tables).collect()}
    assert len(got) == len(want)
    for row in want.itertuples(index=False):
        g = got[row.country]
        assert g["days"] == row.days and g["posts"] == row.posts
        assert math.isclose(g["mean_average"], row.mean_average, abs_tol=1e-12)
        assert (g["score_2019"] is None) if pd.isna(row.score) else math.isclose(g["score_2019"], row.score)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15),
                min_size=1, max_size=30))
def test_shortest_decimal_reads_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", shortest_decimal(F.col("x")).alias("s")).collect():
        assert r["s"] == repr(r["x"])


def test_log_line_layout(spark):
    df = spark.createDataFrame([
        ("Togo", dt.date(2021, 1, 2), 0.3), ("Switzerland", dt.date(2021, 1, 3), -0.125),
        ("A very long country name, indeed", dt.date(2021, 1, 4), 0.0),
        (" Spaced ", dt.date(2021, 1, 5), 1e-05),
    ], "country string, day date, average double")
    written = F.lit(dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc))
    lines = [r[0] for r in df.select(format_log_line(spark, F.col("country"), F.col("average"),
                                                     F.col("day"), written)).collect()]
    stamp = "Written at : 2021-04-01 00:00:00.000000     date = "
    assert lines[0] == "Togo Sentiment Average = 0.3" + " " * 20 + stamp + "2021-01-02"
    assert lines[1] == "Switzerland Sentiment Average = -0.125" + " " * 13 + stamp + "2021-01-03"
    assert lines[2] == "A very long country name, indeed Sentiment Average = 0.0 " + stamp + "2021-01-04"
    assert lines[3] == " Spaced  Sentiment Average = 1e-05" + " " * 16 + stamp + "2021-01-05"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_arrivals_against_pandas(spark, request, which):
    tables = request.getfixturevalue(which)
    posts = ref.load(tables, "posts")
    first = posts.groupby("post_id").agg(created_at=("created_at", "min"), received_at=("received_at", "min"))
    first["day"] = first.created_at.dt.tz_convert("UTC").dt.date
    cutoff = first.created_at.dt.tz_convert("UTC").dt.normalize() + pd.Timedelta(days=2)
    first["late"] = first.received_at >= cutoff
    first["delay"] = ((first.received_at - first.created_at).dt.total_seconds() // 1).astype("int64")
    want = first.groupby("day").agg(posts=("late", "size"), late_posts=("late", "sum"),
                                    max_delay_seconds=("delay", "max"))
    got = {r["day"]: r for r in sentiment.late_arrivals_per_day(spark, tables).collect()}
    assert len(got) == len(want)
    for day, row in want.iterrows():
        g = got[day]
        assert (g["posts"], g["late_posts"], g["max_delay_seconds"]) == (row.posts, row.late_posts, row.max_delay_seconds)


def test_day_bounds(spark):
    from indicata.functions.text import day_bounds

    utc = dt.timezone.utc
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 23, 59, 59, tzinfo=utc),)], "ts timestamp")
    row = df.select(day_bounds(F.col("ts")).alias("b")).first()["b"]
    assert (row["since"], row["until"]) == ("2020-12-31", "2021-01-01")


def test_period_bounds_log_and_history(spark, tmp_path):
    # A country, its places and posts made up for the test.
    def at(day, micro=0):
        return dt.datetime(2021, 1, day, microsecond=micro, tzinfo=dt.timezone.utc)

    posts = [(1, at(1), at(1), "p1", "en", "good"), (2, at(2), at(9), "p1", "en", "bad"), (2, at(2), at(3), "p1", "en", "good"),
             (3, at(3), at(3), "p1", "en", "good"), (4, at(2, 1), at(2), "p1", "fr", "good"), (5, at(2), at(2), "p1", "en", None),
             (6, at(2), at(2), "nowhere", "en", "good")]
    tables = {
        "posts": (posts, "post_id long, created_at timestamp, received_at timestamp, place_id string, lang string, text string"),
        "places": ([("p1", "Aland", "country", None, 1), ("p2", "Bland", "country", None, 1)],
                   "place_id string, name string, place_type string, contained_in string, match_rank int"),
        "survey_2015": ([("Aland",), ("Bland",), ("Noplace",)], "country string"),
        "lexicon": ([("good", "term", 0.5), ("bad", "term", -0.5)], "word string, kind string, weight double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def run(since, until):
        found = sentiment.country_sentiment_for_period(
            spark, str(tmp_path), dt.date(2021, 1, since), dt.date(2021, 1, until), f"{tmp_path}/out")
        return {r.country: (r.posts, r.mean_polarity) for r in found.collect()}

    assert run(1, 2) == {"Aland": (1, 0.5), "Bland": (0, None)}
    assert run(2, 3) == {"Aland": (1, 0.5), "Bland": (0, None)}
    assert run(1, 3) == {"Aland": (2, 0.5), "Bland": (0, None)}
    log = spark.read.text(f"{tmp_path}/out/log")
    assert log.where("value LIKE 'Bland Sentiment Average = unknown %'").count() == 3
    assert log.count() == spark.read.parquet(f"{tmp_path}/out/history").count() == 6
