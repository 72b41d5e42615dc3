"""Daily country sentiment from geotagged posts, as batch jobs.

Tables: ``posts`` (as delivered: copies and late deliveries included),
``places`` (place directory), ``survey_2015`` (the countries), ``lexicon``
(sentiment words) and ``survey_2019`` / ``post_ratings`` for comparisons.

A post belongs to a country when its place is the country's resolved
country place or a place inside it. Only English posts with text count, and
copies of a post count once. Days are UTC days of the creation time; the
daily grid starts on ``START_DAY`` and ends on the last day with a counted
post.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.functions.text import format_log_line, utc_day, utc_day_start_micros
from indicata.operators import sentiment as S
from indicata.operators.relational import lookup_first
from indicata.session import ensure_checkpoint_dir, scratch_path
from indicata.sources.tables import read_table

START_DAY = dt.date(2020, 12, 30)
# A day's scheduled run happens at 00:00 UTC this many days after the day.
RUN_OFFSET_DAYS = 2
# Write time used for reproducible log lines.
FIXED_WRITTEN_AT = dt.datetime(2021, 4, 1, tzinfo=dt.timezone.utc)


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def place_map(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(resolved country places, place_id -> country map)."""
    survey, places = _tables(spark, tables_dir, "survey_2015", "places")
    resolved = S.resolve_places(survey, places)
    return resolved, S.country_places(resolved, places)


def daily_sentiment(posts: DataFrame, lexicon: DataFrame, resolved: DataFrame, pmap: DataFrame,
                    visible=None, n: int = S.POSTS_PER_DAY, start=START_DAY) -> DataFrame:
    """Grid of country × day with average, n_posts and mean_polarity.

    ``visible`` optionally restricts the post copies that are scored (a
    scheduled run sees only what was delivered before it); the grid always
    spans the days of all counted posts.

    The newest posts of each day, at most ``n`` for a country, are
    checkpointed with their texts, and the scores read that copy.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    chosen = S.newest_posts(S.counted_posts(posts, pmap, visible), n).checkpoint()
    # Every day with a visible post has a newest one.
    counted = chosen if visible is None else S.counted_posts(posts, pmap)
    last = counted.agg(F.max("day").alias("d")).first()["d"]
    if last is None or last < start:
        return spark.createDataFrame(
            [], "country string, day date, average double, n_posts bigint, mean_polarity double")
    daily = S.daily_scores(S.score_chosen(chosen, lexicon), n)
    return S.complete_days(daily, S.day_grid(resolved, start, last))


# --------------------------------------------------------------------------
# Jobs of (spark, tables_dir)
# --------------------------------------------------------------------------

def resolve_country_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey country's best country-level place id."""
    resolved, _ = place_map(spark, tables_dir)
    return resolved


def post_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity of every distinct post with text."""
    posts, lexicon = _tables(spark, tables_dir, "posts", "lexicon")
    return S.post_polarity(posts, lexicon)


def latest_posts_per_country_day(spark: SparkSession, tables_dir: str,
                                 n: int = S.POSTS_PER_DAY) -> DataFrame:
    """The n newest English posts per country and day: the daily score's sample."""
    (posts,) = _tables(spark, tables_dir, "posts")
    _, pmap = place_map(spark, tables_dir)
    chosen = S.newest_posts(S.counted_posts(posts, pmap), n)
    return chosen.select("country", "day", "post_id", F.col("rank").cast("int"))


def daily_country_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sentiment of every country on every grid day, zeros for empty days."""
    posts, lexicon = _tables(spark, tables_dir, "posts", "lexicon")
    resolved, pmap = place_map(spark, tables_dir)
    return daily_sentiment(posts, lexicon, resolved, pmap)


def daily_sentiment_scheduled_runs(spark: SparkSession, tables_dir: str,
                                   run_offset_days: int = RUN_OFFSET_DAYS) -> DataFrame:
    """Daily sentiment as a run at 00:00 UTC two days after each day sees it."""
    posts, lexicon = _tables(spark, tables_dir, "posts", "lexicon")
    resolved, pmap = place_map(spark, tables_dir)
    return daily_sentiment(posts, lexicon, resolved, pmap,
                           visible=S.delivered_before_run(run_offset_days))


def late_arrivals_per_day(spark: SparkSession, tables_dir: str,
                          run_offset_days: int = RUN_OFFSET_DAYS) -> DataFrame:
    """Per created day: distinct posts, posts first delivered after that day's
    run, and the worst delivery delay in whole seconds."""
    (posts,) = _tables(spark, tables_dir, "posts")
    first = posts.groupBy("post_id").agg(F.min("created_at").alias("created_at"),
                                         F.min("received_at").alias("received_at"))
    day = utc_day(F.col("created_at"))
    late = F.unix_micros("received_at") >= utc_day_start_micros(day, run_offset_days)
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000))
    return first.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(late).alias("late_posts"),
        F.max(delay).cast("long").alias("max_delay_seconds"))


def sentiment_vs_happiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's mean daily sentiment beside its 2019 happiness score."""
    daily = daily_country_sentiment(spark, tables_dir)
    (s19,) = _tables(spark, tables_dir, "survey_2019")
    per_country = daily.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"), F.avg("average").alias("mean_average"),
        F.sum("n_posts").cast("long").alias("posts"))
    scores = lookup_first(s19, "country_or_region", "score", "overall_rank").toDF("country", "score_2019")
    return per_country.join(scores, "country", "left")


def log_lines(daily: DataFrame, written_at) -> DataFrame:
    """country, day, line for every row of a daily result."""
    spark = daily.sparkSession
    written = written_at if not isinstance(written_at, dt.datetime) else F.lit(written_at)
    return daily.select("country", "day", format_log_line(
        spark, F.col("country"), F.col("average"), F.col("day"), written).alias("line"))


def append_log(lines: DataFrame, path: str) -> None:
    """Append the lines to a text log folder; earlier lines are never rewritten."""
    lines.select("line").write.mode("append").text(path)


def sentiment_log_lines(spark: SparkSession, tables_dir: str,
                        written_at: dt.datetime = FIXED_WRITTEN_AT, log_dir: str | None = None) -> DataFrame:
    """Append the log lines of the days with counted posts to a text log, and return them.

    The lines are stamped with ``written_at``. Without ``log_dir`` the log is
    a fresh folder under the shared checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    daily = daily_country_sentiment(spark, tables_dir).filter(F.col("n_posts") > 0)
    lines = log_lines(daily, written_at).checkpoint()
    append_log(lines, log_dir or scratch_path(spark, "sentiment-log"))
    return lines


def country_sentiment_for_period(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2021, 2, 1),
                                 until: dt.date = dt.date(2021, 3, 1), output_dir: str | None = None) -> DataFrame:
    """Mean polarity of each country over all its English posts created in ``[since, until)``.

    Both bounds are UTC days. A post counts once, as its earliest delivered
    copy. Countries without posts have 0 posts and no mean, which the log calls
    unknown. One line for each country is appended to ``output_dir``/log and the results to
    ``output_dir``/history; without a folder, both go to a fresh one under the
    shared checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    posts, lexicon = _tables(spark, tables_dir, "posts", "lexicon")
    resolved, pmap = place_map(spark, tables_dir)
    first, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (since, until))
    copies = S.posts_in_period(posts, since=first, until=end).filter(F.col("text").isNotNull()).join(pmap, "place_id")
    counted = copies.groupBy("post_id").agg(F.min(F.struct("received_at", "country", "text")).alias("copy")).select(
        "post_id", "copy.country", "copy.text")
    scored = counted.select("post_id", "country").join(S.polarity_by_join(counted, lexicon), "post_id")
    means = scored.groupBy("country").agg(F.count("*").alias("posts"), F.avg("polarity").alias("mean_polarity"))
    result = resolved.select("country").join(means, "country", "left").select(
        "country", F.coalesce("posts", F.lit(0)).cast("long").alias("posts"), "mean_polarity").checkpoint()
    folder = output_dir or scratch_path(spark, "period-sentiment")
    logged = result.select("country", F.lit(since).alias("day"), F.col("mean_polarity").alias("average"))
    append_log(log_lines(logged, F.current_timestamp()), f"{folder}/log")
    result.withColumns({"since": F.lit(since), "until": F.lit(until), "written_at": F.current_timestamp()}).write.mode(
        "append").parquet(f"{folder}/history")
    return result


def weekly_sentiment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's mean polarity by week (from Monday, UTC), its change from the week before, and the change's standard error.

    All English posts of a country count, each once, as its earliest delivered
    copy. Copies are scored where they are read, so no text is shuffled.
    """
    posts, lexicon = _tables(spark, tables_dir, "posts", "lexicon")
    _, pmap = place_map(spark, tables_dir)
    copies = S.posts_in_period(posts).join(pmap, "place_id").select(
        F.struct("post_id", "received_at", "created_at", "country").alias("copy"), "text")
    first = S.polarity_by_join(copies, lexicon, key="copy").groupBy("copy.post_id").agg(
        F.min(F.struct("copy.received_at", "copy.created_at", "copy.country", "polarity")).alias("post"))
    weeks = first.groupBy(F.col("post.country").alias("country"), F.trunc(utc_day(F.col("post.created_at")), "week").alias("week")).agg(
        F.count("*").alias("posts"), F.avg("post.polarity").alias("mean_polarity"),
        (F.var_samp("post.polarity") / F.count("*")).alias("error2"))
    by_week = Window.partitionBy("country").orderBy("week")
    before = F.lag(F.struct("week", "mean_polarity", "error2")).over(by_week)
    return weeks.withColumn("before", before).withColumn(
        "before", F.when(F.col("before.week") == F.date_sub("week", 7), F.col("before"))).select(
        "country", "week", "posts", "mean_polarity", (F.col("mean_polarity") - F.col("before.mean_polarity")).alias("change"),
        F.sqrt(F.col("error2") + F.col("before.error2")).alias("change_error"))


# --------------------------------------------------------------------------
# Ratings and models
# --------------------------------------------------------------------------

SIGNS = (-1, 0, 1)


def sentiment_scorer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the lexicon score's sign is the label that people gave: posts and share for each pair of labels.

    A rated post counts once, with its earliest rating and its earliest
    delivered English copy. The posts are cut down to rated ones before their
    texts move. All nine pairs are present, also those without posts.
    """
    posts, ratings, lexicon = _tables(spark, tables_dir, "posts", "post_ratings", "lexicon")
    labels = earliest_ratings(ratings)
    rated = S.posts_in_period(posts).filter(F.col("text").isNotNull()).join(labels, "post_id").groupBy("post_id", "label").agg(
        F.min(F.struct("received_at", "text")).alias("copy")).select("post_id", "copy.text", "label")
    ensure_checkpoint_dir(spark)
    rated = rated.checkpoint()
    sign = F.when(F.abs("polarity") <= 1e-9, 0).otherwise(F.signum("polarity")).cast("int")
    counted = rated.drop("text").join(S.polarity_by_join(rated, lexicon), "post_id").groupBy(
        "label", sign.alias("scored_label")).agg(F.count("*").alias("posts"))
    pairs = spark.createDataFrame([(a, b) for a in SIGNS for b in SIGNS], "label int, scored_label int")
    table = pairs.join(counted, ["label", "scored_label"], "left").na.fill(0, ["posts"])
    of_label = F.sum("posts").over(Window.partitionBy("label"))
    return table.withColumn("share", F.when(of_label > 0, F.col("posts") / of_label))


def english_posts(posts: DataFrame) -> DataFrame:
    """post_id, text of English posts with text, copies included (they share
    their text); consumers de-duplicate narrow columns, never the text."""
    rows = posts.filter((F.col("lang") == S.ENGLISH) & F.col("text").isNotNull())
    return rows.select("post_id", "text")


def earliest_ratings(ratings: DataFrame) -> DataFrame:
    """post_id, label: each rated post's earliest rating (ties: smaller rater, then smaller label)."""
    return ratings.groupBy("post_id").agg(
        F.min(F.struct("rated_at", "rater", "sentiment_label"))["sentiment_label"].cast("int").alias("label"))


def post_sentiment_classifier(spark: SparkSession, tables_dir: str, holdout: float = 0.2,
                              seed: int = 7) -> DataFrame:
    """Label every English post -1, 0 or 1 with a classifier trained on ratings.

    The classifier is fitted on a random 80% of the rated English posts; its
    accuracy on the withheld 20% is logged.
    """
    from indicata.operators import text_model

    posts, ratings, lexicon = _tables(spark, tables_dir, "posts", "post_ratings", "lexicon")
    english = english_posts(posts)
    labelled = english.join(earliest_ratings(ratings), "post_id", "inner")
    model, accuracy = text_model.train_classifier(labelled, lexicon, holdout, seed)
    logging.getLogger(__name__).info("held-out accuracy of the post classifier: %s", accuracy)
    return text_model.predict_labels(model, english, lexicon)


def score_posts_with_model(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """post_id, score of every distinct post with text, from a caller's model.

    Without a model, one is learned from the rated posts (``text_model.RatedWords``).
    """
    from indicata.operators import text_model

    (posts,) = _tables(spark, tables_dir, "posts")
    if model is None:
        (ratings,) = _tables(spark, tables_dir, "post_ratings")
        model = text_model.RatedWords.fit(posts.select("post_id", "text").join(earliest_ratings(ratings), "post_id"))
    texts = posts.filter(F.col("text").isNotNull()).select("post_id", "text")
    # Copies share their text: score rows where they are read and keep one
    # score per post, so only ids and scores cross the shuffle.
    scored = text_model.score_with_model(texts, model).select("post_id", "score")
    return scored.dropDuplicates(["post_id"])


def region_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per survey region and grid day: countries, the unweighted mean of their
    daily averages (zeros of empty days included) and the posts counted."""
    daily = daily_country_sentiment(spark, tables_dir)
    (survey,) = _tables(spark, tables_dir, "survey_2015")
    rows = daily.join(survey.select("country", "region"), "country", "inner")
    return rows.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("countries"), F.avg("average").alias("mean_average"),
        F.sum("n_posts").cast("long").alias("posts"))
