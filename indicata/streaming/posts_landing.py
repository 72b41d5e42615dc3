"""Landing raw post deliveries into a clean posts table and a quarantine table.

Deliveries are Parquet files in a landing folder, read as a stream with a
declared schema. The same post may be delivered several times (exact repeats,
and re-deliveries days later). Its fields are those of its earliest delivered
copy. Two tables keep them apart from the deliveries:

* ``posts/state=clean`` and ``posts/state=quarantine``, by created day: the
  fields of each post, written once, with the first failing rule if it is
  invalid. Every run of a micro-batch adds files under a name of its own.
* ``deliveries``, by created day and batch: narrow rows that say how often and
  when a batch delivered a post, and which run stored its fields. This table is
  written last and commits the run, and a batch that is repeated replaces its
  own rows. Files of runs that it does not name are ignored.

A later copy therefore adds one narrow row and no text. Fields are written again
only if an earlier copy turns up, or if a post's place has become known; then
it moves from the quarantine to the clean posts.

Progress is kept in the stream checkpoint, so a stopped job resumes with the
next unprocessed delivery and adds no duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.text import utc_day
from indicata.sources.outputs import check_replaceable, mark_output
from indicata.streaming.storage import path_exists, read_partitions, stream_partitions

POSTS_SCHEMA = ("post_id bigint, created_at timestamp, received_at timestamp, place_id string, "
                "lang string, author_id bigint, in_reply_to bigint, text string")
STORED_SCHEMA = ("post_id bigint, created_at timestamp, place_id string, lang string, text string, "
                 "first_received_at timestamp, copies bigint, reason string, state string, day date, run string")
DELIVERIES_SCHEMA = "post_id bigint, received_at timestamp, copies bigint, run string, day date, batch_id bigint"
CLEAN, QUARANTINE = "clean", "quarantine"
LANDED_COLUMNS = ["post_id", "created_at", "place_id", "lang", "text", "first_received_at",
                  "copies", "valid", "reason"]


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per post id: the earliest copy's fields, its delivery time and the number of copies."""
    first = F.min(F.struct("received_at", "created_at", "place_id", "lang", "text"))
    return rows.groupBy("post_id").agg(first.alias("f"), F.count("*").alias("copies")).select(
        "post_id", "f.created_at", "f.place_id", "f.lang", "f.text", F.col("f.received_at").alias("first_received_at"), "copies")


def validate_posts(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: unknown_place, no_text, no_lang (first failing rule)."""
    known = places.select("place_id").distinct().withColumn("__known", F.lit(True))
    checked = posts.join(known, "place_id", "left")
    reason = (F.when(F.col("__known").isNull(), "unknown_place")
              .when(F.col("text").isNull(), "no_text")
              .when(F.col("lang").isNull(), "no_lang"))
    return checked.withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()).drop("__known")


class PostLanding:
    """foreachBatch handler keeping the stored posts and their deliveries current."""

    def __init__(self, places: DataFrame, root: str):
        self.places = places
        self.posts, self.deliveries = f"{root}/posts", f"{root}/deliveries"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, run = batch.sparkSession, f"{batch_id}-{uuid.uuid4().hex[:12]}"
        if batch.isEmpty():
            return
        for path in (self.posts, self.deliveries):
            check_replaceable(spark, path)
            mark_output(spark, path)
        created = utc_day(F.col("created_at"))
        days = batch.select(created.alias("day")).distinct()
        earlier = read_partitions(spark, self.deliveries, DELIVERIES_SCHEMA, "day", days).filter(F.col("batch_id") != batch_id)
        known = earlier.groupBy("post_id").agg(F.min("received_at").alias("known_at"))
        fresh = earliest_copies(batch).join(known, "post_id", "left").filter(
            F.col("known_at").isNull() | (F.col("first_received_at") < F.col("known_at"))).drop("known_at")
        waiting = current_posts(read_partitions(spark, self.posts, STORED_SCHEMA, "day", days), earlier).filter(
            F.col("reason") == "unknown_place").join(self.places.select("place_id").distinct(), "place_id", "left_semi")
        # An earlier copy in this batch takes the place of a waiting one.
        found = waiting.join(fresh.select("post_id"), "post_id", "left_anti").select(*fresh.columns)
        checked = validate_posts(fresh.unionByName(found), self.places).withColumns({
            "state": F.when(F.col("valid"), CLEAN).otherwise(QUARANTINE), "day": created, "run": F.lit(run)}).drop("valid")
        checked.hint("rebalance", "state", "day").write.mode("append").partitionBy("state", "day", "run").parquet(self.posts)
        stored = read_partitions(spark, self.posts, STORED_SCHEMA, "day", days).filter(F.col("run") == run).select(
            "post_id", F.col("first_received_at").alias("received_at"), F.lit(0).cast("long").alias("copies"), "run", "day")
        delivered = batch.groupBy("post_id").agg(F.min(F.struct("received_at", created.alias("day"))).alias("f"), F.count("*").alias("copies"))
        rows = stored.union(delivered.select("post_id", "f.received_at", "copies", F.lit(None).cast("string"), "f.day"))
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.deliveries))


def current_posts(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The stored posts as they stand after ``deliveries``: one row per post id, with all copies counted.

    Most posts come in one batch and are stored once. Only the others are looked up.
    The runs are few, one for each batch, so they are sent to the posts: joined by a
    shuffle, all posts of a run would meet in one task.
    """
    runs = deliveries.filter(F.col("run").isNotNull()).select("run").distinct()
    stores = F.col("run").isNotNull()
    several = deliveries.groupBy("post_id").agg(
        F.count_if(stores).alias("stores"), F.count_if(~stores).alias("batches"), F.sum("copies").alias("all_copies"),
        F.min(F.when(stores, F.struct("received_at", -F.col("batch_id"), "run")))["run"].alias("last_run")).filter(
        "stores > 1 OR batches > 1").drop("stores", "batches")
    return (stored.join(F.broadcast(runs), "run", "left_semi").join(several, "post_id", "left")
            .filter(F.col("last_run").isNull() | (F.col("last_run") == F.col("run")))
            .withColumn("copies", F.coalesce("all_copies", "copies")).drop("all_copies", "last_run"))


def land_posts(spark: SparkSession, landing_dir: str, places: DataFrame, root: str,
               checkpoint_dir: str, max_files_per_trigger: int | None = None,
               partitions: int | None = None) -> None:
    """Process every delivery not yet processed, then stop (resumable).

    Micro-batches shuffle into ``partitions`` partitions (default: the
    cluster's default parallelism).
    """
    from indicata.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    with stream_partitions(spark, partitions):
        query = (stream.writeStream.foreachBatch(PostLanding(places, root))
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """All clean and quarantined posts, one row per post id."""
    schemas = {"posts": STORED_SCHEMA, "deliveries": DELIVERIES_SCHEMA}
    stored, deliveries = (spark.read.schema(schema).parquet(f"{root}/{name}") if path_exists(spark, f"{root}/{name}")
                          else spark.createDataFrame([], schema) for name, schema in schemas.items())
    return current_posts(stored, deliveries).withColumn("valid", F.col("state") == CLEAN).select(*LANDED_COLUMNS)
