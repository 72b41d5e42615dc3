"""Fingerprints against full shingle sets."""

import pytest
from pyspark.sql import functions as F

from indicata.llm import text_fingerprints as prints

A = [f"word{i}" for i in range(3000)]
B = A[:1500] + [f"other{i}" for i in range(1500)]


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.fixture(scope="module")
def signed(spark):
    # Invented texts, long and odd ones.
    texts = [" ".join(A), " ".join(B), " ".join(A[:300]), None, "", " \n", "one two", "ONE\ttwo ", " ".join(A)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return docs.select("id", "text", prints.fingerprint("text").alias("print")).cache()


def test_equal_texts_and_short_ones(signed):
    got = {r.id: r["print"] for r in signed.collect()}
    assert got[0] == got[8] and len(got[0]) == prints.SIZE and got[0] == sorted(set(got[0]))
    assert got[3] == got[4] == got[5] == [] and got[6] == got[7] and len(got[6]) == 1


def test_estimates(signed):
    one, other = (signed.select(F.col("id").alias(f"id{i}"), F.col("print").alias(f"print{i}")) for i in (1, 2))
    pairs = one.where("id1 in (0, 2, 3)").join(other, F.col("id2").isin(1, 0, 4) & (F.col("id2") != F.col("id1")))
    got = {(r.id1, r.id2): r for r in pairs.select(
        "id1", "id2", prints.resemblance("print1", "print2").alias("alike"), prints.containment("print1", "print2").alias("inside"),
        prints.set_size("print1").alias("size")).collect()}
    a, b, part = shingles(A), shingles(B), shingles(A[:300])
    assert abs(got[0, 1].alike - len(a & b) / len(a | b)) < 0.15 and abs(got[0, 1].inside - len(a & b) / len(a)) < 0.2
    assert abs(got[2, 0].inside - 1) < 0.3 and abs(got[2, 0].size / len(part) - 1) < 0.3 and abs(got[0, 1].size / len(a) - 1) < 0.3
    assert (got[3, 4].alike, got[3, 4].inside, got[3, 4].size) == (1, 1, 0) and got[0, 4].alike == 0


def test_merged_parts_equal_the_whole(spark, signed):
    halves = signed.where("id in (0, 1, 4)")
    whole = sorted({x for r in signed.where("id in (0, 1)").collect() for x in r["print"]})[:prints.SIZE]
    assert prints.merge_groups(halves.withColumn("all", F.lit(1)), "print", "all").first()["print"] == whole
    assert prints.merge_groups(halves.where("id = 4"), "print", "id").first()["print"] == []
    assert prints.merge_groups(halves.limit(0), "print", "id").count() == 0
