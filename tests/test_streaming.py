"""Streaming jobs: the stream equals the batch job, restarts add no
duplicates, and landing gives the same tables however deliveries are split."""

from __future__ import annotations

import math
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from indicata.plans import sentiment
from indicata.streaming import posts_landing, sentiment_stream
from tests import sentiment_pandas as ref


def write_deliveries(spark, tables_dir, landing, slices, which):
    """Append the posts of the chosen arrival-time slices, one file per slice."""
    posts = spark.read.parquet(f"{tables_dir}/posts.parquet")
    b = posts.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                  F.max(F.unix_micros("received_at")).alias("hi")).first()
    span = (b["hi"] - b["lo"]) // slices + 1
    part = F.floor((F.unix_micros("received_at") - F.lit(b["lo"])) / F.lit(span))
    for i in which:
        posts.filter(part == i).orderBy("received_at").coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)


@pytest.fixture(scope="module")
def history(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, pmap = sentiment.place_map(spark, tiny)
    lexicon = spark.read.parquet(f"{tiny}/lexicon.parquet")
    args = dict(place_map=pmap, lexicon=lexicon, history_dir=f"{base}/history",
                log_dir=f"{base}/log", checkpoint_dir=f"{base}/ckpt")
    write_deliveries(spark, tiny, f"{base}/landing", 4, range(0, 2))
    sentiment_stream.update_history(spark, f"{base}/landing", **args)
    first = sentiment_stream.read_history(spark, f"{base}/history").count()
    write_deliveries(spark, tiny, f"{base}/landing", 4, range(2, 4))
    sentiment_stream.update_history(spark, f"{base}/landing", **args)
    sentiment_stream.update_history(spark, f"{base}/landing", **args)
    return base, first


def test_stream_equals_batch_across_restart(spark, tiny, history):
    base, first = history
    got = sentiment_stream.read_history(spark, f"{base}/history")
    rows = got.collect()
    keys = [(r["country"], r["day"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert 0 < first <= len(rows)
    want = ref.daily(tiny)
    want = want[want.n_posts > 0]
    assert len(rows) == len(want)
    by_key = {(r["country"], r["day"]): r for r in rows}
    for w in want.itertuples(index=False):
        g = by_key[(w.country, w.day)]
        assert g["n_posts"] == w.n_posts
        assert math.isclose(g["average"], w.average, abs_tol=1e-12)
        assert math.isclose(g["mean_polarity"], w.mean_polarity, abs_tol=1e-12)
        assert g["written_at"] is not None


def test_log_has_a_line_per_written_row(spark, history):
    base, _ = history
    lines = [r[0] for r in sentiment_stream.read_log(spark, f"{base}/log").collect()]
    assert lines and all(" Sentiment Average = " in x and "     date = " in x for x in lines)
    countries_days = {(x.split(" Sentiment Average = ")[0], x.rsplit("date = ", 1)[1]) for x in lines}
    hist = {(r["country"], str(r["day"])) for r in
            sentiment_stream.read_history(spark, f"{base}/history").collect()}
    assert countries_days == hist


def _landed_expected(tables_dir):
    posts = ref.load(tables_dir, "posts")
    places = set(ref.load(tables_dir, "places").place_id)
    posts = posts.sort_values(["received_at"], kind="stable")
    first = posts.groupby("post_id").head(1).set_index("post_id")
    copies = posts.groupby("post_id").size()
    out = {}
    for pid, r in first.iterrows():
        reason = ("unknown_place" if r.place_id not in places else
                  "no_text" if pd.isna(r.text) else "no_lang" if pd.isna(r.lang) else None)
        out[pid] = (r.received_at, int(copies[pid]), reason)
    return out


@pytest.mark.parametrize("slices,runs", [(1, [range(0, 1)]), (5, [range(0, 2), range(2, 5)])])
def test_landing_is_split_and_restart_invariant(spark, tiny, slices, runs):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    places = spark.read.parquet(f"{tiny}/places.parquet")
    for which in runs:
        write_deliveries(spark, tiny, f"{base}/landing", slices, which)
        posts_landing.land_posts(spark, f"{base}/landing", places, f"{base}/tables",
                                 f"{base}/ckpt", max_files_per_trigger=1)
    posts_landing.land_posts(spark, f"{base}/landing", places, f"{base}/tables", f"{base}/ckpt")
    got = {r["post_id"]: r for r in posts_landing.landed_posts(spark, f"{base}/tables").collect()}
    want = _landed_expected(tiny)
    assert got.keys() == want.keys()
    for pid, (first_received, copies, reason) in want.items():
        g = got[pid]
        assert g["copies"] == copies and g["reason"] == reason and g["valid"] == (reason is None)
        assert pd.Timestamp(g["first_received_at"]).tz_localize("UTC") == first_received


def test_lateness_and_redelivery(spark):
    """Posts made up for the test: a re-delivery in a later batch counts once, and a
    post created more than seven days behind the newest one seen is dropped."""
    import datetime as dt

    utc = dt.timezone.utc
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    places = spark.createDataFrame([("p1", "Aland", "country", None, 1)],
                                   "place_id string, name string, place_type string, contained_in string, match_rank int")
    survey = spark.createDataFrame([("Aland",)], "country string")
    from indicata.operators import sentiment as S

    resolved = S.resolve_places(survey, places)
    pmap = S.country_places(resolved, places)
    lexicon = spark.createDataFrame([("good", "term", 0.5)], "word string, kind string, weight double")
    schema = posts_landing.POSTS_SCHEMA

    def post(pid, created, received):
        return (pid, created, received, "p1", "en", 1, None, "good")

    def d(day, h=0):
        return dt.datetime(2021, 1, day, h, tzinfo=utc)

    batches = [
        [post(1, d(2), d(2, 1)), post(2, d(20), d(20, 1))],
        [post(1, d(2), d(21)), post(3, d(3), d(21)), post(4, d(15), d(21))],
    ]
    args = dict(place_map=pmap, lexicon=lexicon, history_dir=f"{base}/history",
                log_dir=f"{base}/log", checkpoint_dir=f"{base}/ckpt", max_files_per_trigger=1)
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)
        sentiment_stream.update_history(spark, landing, **args)
    got = {r["day"].day: r["n_posts"] for r in sentiment_stream.read_history(spark, f"{base}/history").collect()}
    assert got == {2: 1, 15: 1, 20: 1}


def test_stream_partitions_restores_the_setting(spark):
    from indicata.streaming.storage import stream_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_history_resumes_after_a_stop_behind_the_log(spark, tiny, monkeypatch):
    from pyspark.sql import DataFrameWriter

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _, pmap = sentiment.place_map(spark, tiny)
    args = dict(place_map=pmap, lexicon=spark.read.parquet(f"{tiny}/lexicon.parquet"), history_dir=f"{base}/history",
                log_dir=f"{base}/log", checkpoint_dir=f"{base}/ckpt")
    write_deliveries(spark, tiny, f"{base}/landing", 4, range(0, 1))
    write = DataFrameWriter.text

    def write_and_stop(self, *a, **k):
        write(self, *a, **k)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "text", write_and_stop)
        with pytest.raises(Exception, match="stopped"):
            sentiment_stream.update_history(spark, f"{base}/landing", **args)
    before = sentiment_stream.read_history(spark, f"{base}/history").drop("written_at").collect()
    sentiment_stream.update_history(spark, f"{base}/landing", **args)
    after = sentiment_stream.read_history(spark, f"{base}/history").drop("written_at").collect()
    assert before and sorted(before) == sorted(after)
    assert sentiment_stream.read_log(spark, f"{base}/log").count() == len(after)


def test_a_post_moves_when_its_place_becomes_known(spark):
    import datetime as dt

    # Posts and places made up for the test.
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    noon = dt.datetime(2021, 1, 2, 12, tzinfo=dt.timezone.utc)
    for post_id, places in ((1, ["p1"]), (2, ["p1", "p2"])):
        spark.createDataFrame([(post_id, noon, noon, "p2", "en", 1, None, "good")], posts_landing.POSTS_SCHEMA).write.mode(
            "append").parquet(f"{base}/landing")
        posts_landing.land_posts(spark, f"{base}/landing", spark.createDataFrame([(p,) for p in places], "place_id string"),
                                 f"{base}/tables", f"{base}/ckpt")
        landed = sorted((r.post_id, r.valid) for r in posts_landing.landed_posts(spark, f"{base}/tables").collect())
        assert landed == ([(1, False)] if post_id == 1 else [(1, True), (2, True)])


def test_each_text_is_written_once(spark):
    """A late copy adds no post row; an earlier one, and a repeated batch, replace what is read."""
    import datetime as dt

    # Posts made up for the test.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = lambda hour: dt.datetime(2021, 1, 2, hour, tzinfo=dt.timezone.utc)
    landing = posts_landing.PostLanding(spark.createDataFrame([("p1",)], "place_id string"), root)
    batches = [[(1, 12, "first"), (1, 12, "first"), (2, 13, None)], [(1, 15, "later"), (2, 14, "late text")], [(1, 11, "earlier")]]
    want = [{1: ("first", 2), 2: (None, 1)}, {1: ("first", 3), 2: (None, 2)}, {1: ("earlier", 4), 2: (None, 2)}]
    written = [2, 2, 3]
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame([(p, at(1), at(hour), "p1", "en", 1, None, text) for p, hour, text in rows], posts_landing.POSTS_SCHEMA)
        landing(frame, i)
        assert {r.post_id: (r.text, r.copies) for r in posts_landing.landed_posts(spark, root).collect()} == want[i]
        assert spark.read.parquet(f"{root}/posts").count() == written[i]
    landing(frame, i)
    found = posts_landing.landed_posts(spark, root).collect()
    assert len(found) == 2 and {r.post_id: (r.text, r.copies) for r in found} == want[2]


def test_posts_of_a_run_stay_spread_over_tasks(spark):
    stored, deliveries = (spark.createDataFrame([], schema) for schema in (posts_landing.STORED_SCHEMA, posts_landing.DELIVERIES_SCHEMA))
    plan = posts_landing.current_posts(stored, deliveries)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [run" in plan and "SortMergeJoin [run" not in plan
