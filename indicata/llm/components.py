"""Connected components of a graph that no machine can hold."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component_id).

    ``links`` has the columns a and b. Every round points each id, and the
    larger neighbours of it, at its smallest neighbour, until all links are
    stars around the smallest id. Rounds grow with the logarithm of a
    component's size. Only minima of neighbours are aggregated, never lists,
    and each round ends in a checkpoint, so a lost executor costs one round.
    Links with a null end, and loops, say nothing; ids without links are
    absent from the result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        # Every id's larger neighbours move to its smallest neighbour.
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        # Every id's smaller neighbours move to the smallest of them.
        least = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        # All links are stars when no id has two smaller neighbours, or a smaller and a larger one.
        ends = near.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            near.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return near.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                near.select("b", "b").distinct())
        links = near


def linked_roots(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Smallest linked id of each row of a group in memory, found without comparing all pairs.

    ``linked(row, others)`` says which other rows a row links with. Each row is
    compared only with rows that nothing has reached yet, so a dense group
    costs little more than one comparison a row.
    """
    root, rest = ids.copy(), np.arange(len(ids))
    while len(rest):
        members, queue, rest = [rest[0]], [rest[0]], rest[1:]
        while queue and len(rest):
            near = linked(queue.pop(), rest)
            found, rest = rest[near], rest[~near]
            members.extend(found)
            queue.extend(found)
        root[members] = ids[members].min()
    return root
