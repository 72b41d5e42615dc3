"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint is the sorted array of a set's k smallest 64-bit hashes. Those of
two parts merge into that of their union, so a corpus can be fingerprinted in
parts. Two fingerprints estimate resemblance and containment of their sets, and
one estimates its set's size. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
SIZE = 128


def shingle_hashes(text: Column | str, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words, lower-cased; a shorter text is one run, one without words has none."""
    split = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    # The outer array binds the words once for all runs.
    runs = F.transform(F.array(split), lambda own: F.when(F.size(own) == 0, F.array().cast("array<long>")).when(
        F.size(own) < words, F.array(F.xxhash64(own))).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(own) - words), lambda i: F.xxhash64(*[own[i + j] for j in range(words)]))))
    return F.coalesce(runs[0], F.array().cast("array<long>"))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column | str, words: int = WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text; empty for null and for texts without words."""
    return smallest(shingle_hashes(text, words), size)


def merge(one: Column | str, other: Column | str, size: int = SIZE) -> Column:
    """Fingerprint of the union of two sets."""
    return smallest(F.concat(one, other), size)


def merge_groups(rows: DataFrame, fingerprint: str, *by: str, size: int = SIZE) -> DataFrame:
    """Fingerprint of the union of all sets of a group, however large the group is."""
    each = rows.select(*by, F.explode_outer(fingerprint).alias("_hash")).distinct()
    order = Window.partitionBy(*by).orderBy(F.asc_nulls_last("_hash"))
    return (each.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size)
            .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint)))


def resemblance(one: Column | str, other: Column | str, size: int = SIZE) -> Column:
    """Estimated share of the union of two sets that both have; 1 for two empty sets, exact for small ones."""
    both = F.array_intersect(one, other)
    union = merge(one, other, size)
    return F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, both)) / F.size(union))


def set_size(fingerprint: Column | str, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, exact below ``size``."""
    share = (F.element_at(fingerprint, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(fingerprint) < size, F.size(fingerprint).cast("double")).otherwise((size - 1) / share)


def containment(part: Column | str, whole: Column | str, size: int = SIZE) -> Column:
    """Estimated share of the first set that the second one has; 1 if the first is empty."""
    shared = resemblance(part, whole, size) * set_size(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / set_size(part, size)))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as one string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")
