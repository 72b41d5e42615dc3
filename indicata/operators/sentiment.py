"""Lexicon sentiment of posts and the daily per-country score.

Polarity of a text: the text is lower-cased and split into tokens (runs of
ASCII letters). A token whose lexicon kind is ``term`` contributes its
weight. If the token just before it is an ``intensifier``, the weight is
multiplied by the intensifier's weight; if the token before the term, or
before that intensifier, is a ``negator``, it is multiplied by the negator's
weight. Polarity is the mean of the contributions clamped to [-1, 1], 0 with
no term.

Tokens are exploded and joined to the lexicon, and only the matched tokens are
collected back per post (``polarity_by_join``). Explode and join run in
generated code, and the lexicon may have any size.

Daily score of a country: among its English posts of a UTC day (copies of a
post count once), the ``n`` newest by creation time (ties by larger id);
``average`` is their polarity sum divided by ``n`` even when fewer exist,
``n_posts`` the number taken and ``mean_polarity`` their mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.text import tokens, utc_day, utc_day_start_micros

POSTS_PER_DAY = 5
ENGLISH = "en"


# --------------------------------------------------------------------------
# Scoring
# --------------------------------------------------------------------------

def _polarity_from_values(values: Column) -> tuple[Column, Column]:
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    mean = total / n
    polarity = F.when(n == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean)))
    return polarity, n.cast("int")


def matched_terms(posts: DataFrame, lexicon: DataFrame, key: str = "post_id",
                  text: str = "text") -> DataFrame:
    """``key``, ``values`` (term contributions in text order), ``negators`` and
    ``intensifiers`` (counts) per key whose text is not null.

    Tokens are exploded with their positions and joined to the lexicon (a
    small table, broadcast when its measured size allows); only matched
    tokens (terms, intensifiers, negators) are grouped back per post, where
    the rule is applied to their positions: a token is "just before" a term
    when its position is one less. An empty token at position 0 stands for the
    post itself, so posts without a lexicon word keep a row and the posts are
    read once. Rows that repeat a key must repeat its text (copies of a post).
    """
    rows = posts.filter(F.col(text).isNotNull())
    toks = rows.select(key, F.posexplode(F.concat(F.array(F.lit("")), tokens(F.col(text)))).alias("pos", "word"))
    found = toks.join(lexicon.select("word", "kind", "weight"), "word", "left").filter((F.col("pos") == 0) | F.col("kind").isNotNull())
    entry = F.when(F.col("pos") > 0, F.struct("pos", F.struct("kind", "weight")))
    per_post = found.groupBy(key).agg(F.map_from_entries(F.array_distinct(F.collect_list(entry))).alias("m"))
    m = F.col("m")

    def at(p):
        return F.try_element_at(m, p)

    def value(e):
        pos = e["key"]
        k1, k2 = at(pos - 1)["kind"], at(pos - 2)["kind"]
        w1, w2 = at(pos - 1)["weight"], at(pos - 2)["weight"]
        mult = (F.when(k1 == "intensifier", w1 * F.when(k2 == "negator", w2).otherwise(F.lit(1.0)))
                .when(k1 == "negator", w1).otherwise(F.lit(1.0)))
        return F.when(e["value"]["kind"] == "term", e["value"]["weight"] * mult)

    entries = F.array_sort(F.map_entries(m))
    kinds = F.map_values(m)
    return per_post.select(
        key, F.filter(F.transform(entries, value), lambda v: v.isNotNull()).alias("values"),
        F.size(F.filter(kinds, lambda e: e["kind"] == "negator")).alias("negators"),
        F.size(F.filter(kinds, lambda e: e["kind"] == "intensifier")).alias("intensifiers"))


def polarity_by_join(posts: DataFrame, lexicon: DataFrame, key: str = "post_id",
                     text: str = "text") -> DataFrame:
    """``key``, ``polarity``, ``n_terms`` per distinct ``key`` with non-null text.

    Uses ``matched_terms``: everything but the short per-post arrays of
    matched words runs in generated code. Rows that repeat a key must repeat
    its text (copies of a post).
    """
    polarity, n_terms = _polarity_from_values(F.col("values"))
    return matched_terms(posts, lexicon, key, text).select(key, polarity.alias("polarity"), n_terms.alias("n_terms"))


def post_polarity(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct post with text: post_id, polarity, n_terms.

    Copies share their text, so each row is tokenized where it is read and
    only the matched tokens and the post ids cross a shuffle, never the text.
    """
    return polarity_by_join(posts.select("post_id", "text"), lexicon)


# --------------------------------------------------------------------------
# Places and posts of countries
# --------------------------------------------------------------------------

def resolve_places(countries: DataFrame, places: DataFrame) -> DataFrame:
    """country -> place_id of its best country-level place of the same name.

    Best: lowest match rank (null ranks last), then smallest place id. The
    places are reduced to one row per name before the join.
    """
    best = places.filter(F.col("place_type") == "country").groupBy("name").agg(F.min(F.struct(
        F.col("match_rank").isNull().alias("r0"), F.col("match_rank").alias("r1"),
        F.col("place_id").alias("place_id"))).alias("best"))
    return countries.select("country").join(
        best, countries["country"] == best["name"], "inner").select(
        "country", F.col("best.place_id").alias("place_id"))


def country_places(resolved: DataFrame, places: DataFrame) -> DataFrame:
    """place_id -> country: each resolved country place and the places inside it."""
    inner = places.filter(F.col("contained_in").isNotNull()).select(
        "place_id", F.col("contained_in").alias("parent")).join(
        resolved.select(F.col("place_id").alias("parent"), "country"), "parent", "inner")
    return resolved.select("place_id", "country").unionByName(inner.select("place_id", "country"))


def counted_posts(posts: DataFrame, place_map: DataFrame, extra: Column | None = None) -> DataFrame:
    """English posts with text that belong to a country, copies included:
    post_id, created_at, text, country, day.

    The filters and the columns in use reach the Parquet scan; the place
    map has one row per place and is joined by the strategy that adaptive
    execution picks from its measured size.
    """
    cond = (F.col("lang") == ENGLISH) & F.col("text").isNotNull()
    if extra is not None:
        cond = cond & extra
    rows = posts.filter(cond).select("post_id", "created_at", "place_id", "text")
    rows = rows.join(place_map, "place_id", "inner")
    return rows.select("post_id", "created_at", "text", "country", utc_day(F.col("created_at")).alias("day"))


def newest_posts(counted: DataFrame, n: int = POSTS_PER_DAY) -> DataFrame:
    """country, day, post_id, created_at, rank (1 = newest), text of the n newest posts per day.

    Copies of a post share a dense rank, so Spark drops older posts before
    the shuffle without having to remove copies first. They are merged
    afterwards, in the partitions that the ranking has made.
    """
    newest = Window.partitionBy("country", "day").orderBy(F.col("created_at").desc(), F.col("post_id").desc())
    ranked = counted.withColumn("rank", F.dense_rank().over(newest)).filter(F.col("rank") <= n)
    return ranked.groupBy("country", "day", "post_id", "created_at", "rank").agg(F.min("text").alias("text"))


def score_chosen(chosen: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the polarity of the chosen posts."""
    scores = polarity_by_join(chosen.select("post_id", "text"), lexicon).select("post_id", "polarity")
    return chosen.drop("text").join(scores, "post_id", "left")


def daily_scores(scored: DataFrame, n: int = POSTS_PER_DAY) -> DataFrame:
    """country, day, average (sum / n), n_posts, mean_polarity per country and day."""
    return scored.groupBy("country", "day").agg(
        (F.sum("polarity") / F.lit(float(n))).alias("average"),
        F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"))


def day_grid(countries: DataFrame, first_day, last_day) -> DataFrame:
    """Every country × every day from ``first_day`` to ``last_day`` inclusive."""
    days = F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return countries.select("country", F.explode(days).alias("day"))


def complete_days(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid rows with the day's scores; days without posts score 0 with 0 posts.

    The grid has a row for each country and day, but Spark estimates its size
    from the countries alone and would broadcast it once a caller keeps only
    days with posts. The merge join keeps it distributed.
    """
    return grid.join(daily.hint("merge"), ["country", "day"], "left").select(
        "country", "day", F.coalesce(F.col("average"), F.lit(0.0)).alias("average"),
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.col("mean_polarity"))


def delivered_before_run(run_offset_days: int) -> Column:
    """Row filter: the copy arrived before 00:00 UTC of (created day + offset)."""
    cutoff = utc_day_start_micros(utc_day(F.col("created_at")), run_offset_days)
    return F.unix_micros(F.col("received_at")) < cutoff


__all__ = [
    "complete_days", "counted_posts", "country_places", "daily_scores", "day_grid",
    "delivered_before_run", "matched_terms", "newest_posts", "polarity_by_join",
    "post_polarity", "resolve_places", "score_chosen",
]


def posts_in_period(posts: DataFrame, place_ids: DataFrame | None = None,
                    lang: str | None = ENGLISH, since=None, until=None) -> DataFrame:
    """Posts of the given places and language created in ``[since, until)``.

    ``since`` and ``until`` are instants (aware datetimes or timestamp
    columns); the comparisons reach the Parquet scan as pushed filters. The
    places are a one-column frame of place ids, semi-joined.
    """
    out = posts
    if lang is not None:
        out = out.filter(F.col("lang") == F.lit(lang))
    if since is not None:
        out = out.filter(F.col("created_at") >= F.lit(since))
    if until is not None:
        out = out.filter(F.col("created_at") < F.lit(until))
    if place_ids is not None:
        out = out.join(place_ids.select("place_id").distinct(), "place_id", "left_semi")
    return out
