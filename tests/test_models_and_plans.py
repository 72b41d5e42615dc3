"""The classifier's held-out quality bar, the model scorer, and plan shapes."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from indicata.operators import text_model
from indicata.operators.regression import estimate
from indicata.operators.text_model import RatedWords
from indicata.plans import countries, health, indicators, questions, sentiment


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_classifier_held_out_accuracy(spark, request, which):
    tables = request.getfixturevalue(which)
    posts, ratings, lexicon = [spark.read.parquet(f"{tables}/{n}.parquet")
                               for n in ("posts", "post_ratings", "lexicon")]
    english = sentiment.english_posts(posts)
    labelled = english.join(sentiment.earliest_ratings(ratings), "post_id")
    _, accuracy = text_model.train_classifier(labelled, lexicon, holdout=0.2, seed=7)
    assert accuracy >= 0.75


def test_classifier_labels_every_english_post(spark, sf001):
    out = sentiment.post_sentiment_classifier(spark, sf001)
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    n = posts.filter("lang = 'en' AND text IS NOT NULL").select("post_id").distinct().count()
    assert out.count() == n == out.select("post_id").distinct().count()
    assert {r[0] for r in out.select("predicted_label").distinct().collect()} <= {-1, 0, 1}


def test_model_scorer_uses_callers_model(spark, sf001):
    out = sentiment.score_posts_with_model(spark, sf001, model=lambda s: s.str.len().astype(float))
    row = out.join(spark.read.parquet(f"{sf001}/posts.parquet").select("post_id", "text"),
                   "post_id").first()
    assert row["score"] == float(len(row["text"]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_life_expectancy_of_withheld_countries(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = indicators.life_expectancy_estimate(spark, tables).toPandas()
    known = pd.read_parquet(f"{tables}/health.parquet").drop_duplicates(["country", "year"])
    assert len(rows) == len(known) and rows["estimate"].notna().all()
    assert (rows.groupby("country")["withheld"].nunique() == 1).all() and 0.1 < rows["withheld"].mean() < 0.3
    both = rows[rows["withheld"]].merge(known[["country", "year", "life_expectancy"]], on=["country", "year"])
    assert (both["estimate"] - both["life_expectancy"]).abs().mean() <= 3.3


def test_estimates_without_anything_to_learn(spark):
    # Invented rows: no known target, a measure without values, no group.
    rows = spark.createDataFrame([("a", None, 1, None), (None, None, None, None)], "g string, y double, x int, z int")
    got = estimate(rows, "y", "g", ["x", "z"]).collect()
    assert len(got) == 2 and all(r.estimate is None and r.withheld is not None for r in got)
    assert estimate(rows.limit(0), "y", "g", ["x", "z"]).count() == 0


def test_default_scorer_follows_ratings(spark, sf001):
    scores = sentiment.score_posts_with_model(spark, sf001)
    ratings = sentiment.earliest_ratings(spark.read.parquet(f"{sf001}/post_ratings.parquet"))
    means = {r.label: r.score for r in scores.join(ratings, "post_id").groupBy("label").agg({"score": "avg"}).toDF(
        "label", "score").collect()}
    assert means[-1] < means[0] < means[1]


def test_default_scorer_on_odd_texts(spark):
    # Invented ratings.
    rated = spark.createDataFrame([("Good day", 1), ("bad day", -1), (None, 1), ("good", None), ("", 0)], "text string, label int")
    scorer = RatedWords.fit(rated, caution=0)
    got = scorer(pd.Series(["GOOD!", "bad", "day", "unseen", "", None, "good bad"], index=range(3, 10)))
    assert got.tolist()[:5] == [1, -1, 0, 0, 0] and got.isna().tolist() == [False] * 5 + [True, False]
    assert list(got.index) == list(range(3, 10)) and len(scorer(pd.Series([], dtype=object))) == 0
    assert not RatedWords.fit(rated.limit(0)).weights.any()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [countries.clean_country_indicators, health.describe_numeric, health.box_stats,
              questions.region_total_gdp_happiness, questions.sorted_gdp_values,
              sentiment.daily_country_sentiment, sentiment.post_polarity,
              sentiment.latest_posts_per_country_day]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_plans_stay_on_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose partition list is empty (all rows in one task)."""
    out = []
    for line in plan.splitlines():
        line = line.strip().lstrip("+-: ")
        if not line.startswith("Window ["):
            continue
        depth, groups = 0, 0
        for ch in line[len("Window "):]:
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups += 1
        if groups < 3:
            out.append(line)
    return out


@pytest.mark.parametrize("job", [questions.sorted_gdp_values, sentiment.daily_country_sentiment,
                                 sentiment.latest_posts_per_country_day,
                                 countries.cleaned_table_csv_export])
def test_no_unpartitioned_window_over_rows(spark, sf001, job):
    for line in _unpartitioned_windows(_plan(job(spark, sf001))):
        assert "__pid" in line, line


def test_top_n_is_limited_before_the_shuffle(spark):
    from indicata.operators.relational import first_n_per_group

    rows = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 50).cast("string"))).alias("country"),
        F.date_add(F.lit("2021-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("day"),
        F.col("id").alias("post_id"),
        (F.col("id") % 977).alias("created_at")).repartition(6)
    out = first_n_per_group(rows, ["country", "day"],
                            [F.col("created_at").desc(), F.col("post_id").desc()], 5)
    plan = _plan(out)
    assert re.search(r"WindowGroupLimit \[country#\d+, day#\d+\].*Partial", plan)
    assert out.filter("country = 'hot'").count() == 5


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = _plan(health.zero_value_counts(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(x.split(":")[0] for x in schema.split(",")) == {"year", "measles"}
    posts_plan = _plan(sentiment.latest_posts_per_country_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(lang), IsNotNull(text), EqualTo(lang,en)" in posts_plan \
        or ("EqualTo(lang,en)" in posts_plan and "IsNotNull(text)" in posts_plan)
    assert not re.search(r"ReadSchema: struct<[^>]*author_id", posts_plan)
