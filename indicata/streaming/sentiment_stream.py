"""Daily country sentiment over arriving posts, with Structured Streaming.

Pipeline:

1. posts read as a stream (declared schema) from a landing folder;
2. English posts with text, joined to the static place -> country map;
3. an event-time watermark of 7 days on the creation time, repeated
   deliveries of a post id dropped within the watermark, and each post put
   in its one-day event-time window (its UTC day);
4. a ``foreachBatch`` sink that keeps, per (country, day), the five newest
   posts with their polarity in a table partitioned by day. Each micro-batch
   scores only its own posts, merges them into the stored top five of the
   days it touches, replaces those day partitions, and from them replaces
   the changed rows of the history table and writes one log line per
   written row.

The kept state is bounded by five posts per country and day, however many
posts a hot country sends, and all of it is built from JVM operators. A
micro-batch that runs again after a failure merges the same posts into the
same top five (post ids are de-duplicated in the merge) and overwrites the
same partitions and log folder, so replays add no duplicates. Days without
posts produce no rows here; the batch job adds those zeros.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.text import format_log_line, utc_day
from indicata.operators import sentiment as S
from indicata.operators.relational import first_n_per_group
from indicata.streaming.posts_landing import POSTS_SCHEMA
from indicata.sources.outputs import check_replaceable, mark_output
from indicata.streaming.storage import read_partitions, replace_partitions, stream_partitions

LATENESS = "7 days"
RESULT_COLUMNS = ["country", "day", "average", "n_posts", "mean_polarity"]
TOP_SCHEMA = "country string, post_id bigint, created_at timestamp, polarity double, day date"
HISTORY_SCHEMA = ("country string, average double, n_posts bigint, mean_polarity double, "
                  "written_at timestamp, day date")
START_DAY = dt.date(2020, 12, 30)


def counted_post_stream(posts: DataFrame, place_map: DataFrame,
                        start_day: dt.date = START_DAY, lateness: str = LATENESS) -> DataFrame:
    """Counted posts of a stream: country, day, post_id, created_at, text."""
    start = F.lit(dt.datetime.combine(start_day, dt.time(), dt.timezone.utc))
    counted = posts.filter((F.col("lang") == S.ENGLISH) & F.col("text").isNotNull()
                           & (F.col("created_at") >= start))
    # The place map grows with the places table, so the planner's size
    # estimate decides between a broadcast and a shuffled join.
    counted = counted.select("post_id", "created_at", "place_id", "text").join(
        place_map, "place_id", "inner")
    counted = counted.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(
        ["post_id"])
    window = F.window("created_at", "1 day")
    return counted.select("country", utc_day(window.start).alias("day"), "post_id",
                          "created_at", "text")


class HistorySink:
    """foreachBatch handler keeping the top-five table, history and log current.

    The micro-batch (which runs the stream's de-duplication state) and its
    scored posts are cached for the steps that read them; empty batches, run
    only to move the watermark, do nothing;
    the tables that are read and then replaced are checkpointed to the
    shared checkpoint folder first, so a replacement never reads its own
    half-written output.
    """

    def __init__(self, lexicon: DataFrame, root: str, history_dir: str, log_dir: str,
                 n: int = S.POSTS_PER_DAY):
        self.lexicon = lexicon
        self.top_dir = f"{root}/top_posts"
        self.history_dir = history_dir
        self.log_dir = log_dir
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.cache()
        if batch.isEmpty():
            batch.unpersist()
            return
        scores = S.polarity_by_join(batch.select("post_id", "text"), self.lexicon)
        new = batch.select("country", "day", "post_id", "created_at").join(
            scores.select("post_id", "polarity"), "post_id", "inner").cache()
        held = read_partitions(spark, self.top_dir, TOP_SCHEMA, "day", new)
        merged = held.unionByName(new.select(*held.columns)).dropDuplicates(["post_id"])
        order = [F.col("created_at").desc(), F.col("post_id").desc()]
        top = first_n_per_group(merged, ["country", "day"], order, self.n).drop("rank")
        top = top.checkpoint(eager=True)
        replace_partitions(top, self.top_dir, "day", bounded=True)

        changed = new.select("country", "day").distinct()
        results = top.join(changed, ["country", "day"], "left_semi").groupBy("country", "day").agg(
            (F.sum("polarity") / F.lit(float(self.n))).alias("average"),
            F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"))
        written = results.withColumn("written_at", F.current_timestamp())
        old = read_partitions(spark, self.history_dir, HISTORY_SCHEMA, "day", changed)
        kept = old.join(changed, ["country", "day"], "left_anti")
        merged_history = kept.unionByName(written.select(*kept.columns)).checkpoint(eager=True)
        replace_partitions(merged_history, self.history_dir, "day", bounded=True)

        lines = merged_history.join(changed, ["country", "day"], "left_semi").select(
            format_log_line(spark, F.col("country"), F.col("average"), F.col("day"),
                            F.col("written_at")).alias("line"))
        check_replaceable(spark, self.log_dir)
        mark_output(spark, self.log_dir)
        (lines.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").text(self.log_dir))
        new.unpersist()
        batch.unpersist()


def update_history(spark: SparkSession, landing_dir: str, place_map: DataFrame,
                   lexicon: DataFrame, history_dir: str, log_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = 2,
                   start_day: dt.date = START_DAY, lateness: str = LATENESS,
                   n: int = S.POSTS_PER_DAY, state_partitions: int | None = None) -> None:
    """Process every delivery not processed yet into the history, then stop.

    The stream checkpoint holds the progress and the de-duplication state,
    and the top-five table lives beside it, so a later call resumes where
    this one stopped. Posts created before ``start_day`` are ignored, and so
    are posts created more than ``lateness`` behind the newest creation time
    seen so far. Each day scores its ``n`` newest posts. The
    de-duplication state is split into ``state_partitions`` partitions
    (default: the cluster's default parallelism), fixed at the first start.
    """
    from indicata.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counted = counted_post_stream(reader.parquet(landing_dir), place_map, start_day, lateness)
    sink = HistorySink(lexicon, checkpoint_dir + "_state", history_dir, log_dir, n)
    with stream_partitions(spark, state_partitions):
        query = (counted.writeStream.foreachBatch(sink)
                 .option("checkpointLocation", checkpoint_dir)
                 .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_dir).select(
        *RESULT_COLUMNS, "written_at")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.text(log_dir).select("value")
