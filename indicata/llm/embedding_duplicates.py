"""Near-duplicate vectors: spherical k-means cells, cosines in blocks within them.

Each vector lives in the cell of its nearest centroid. Where two vectors at
distance d or less lie on different sides of the plane between two centroids,
one of them is within d / 2 of that plane. A vector therefore visits the cells
whose planes are that near, and no link is lost. A link that both ends find
counts once.
Cells that grow beyond one block are compared block by block in parallel tasks.
Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.components import smallest_reachable
from indicata.session import ensure_checkpoint_dir, ship_python_code


def spherical_means(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of unit vectors."""
    draw = np.random.default_rng(11)
    means = vectors[draw.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = (vectors @ means.T).argmax(1)
        sums = np.zeros_like(means)
        np.add.at(sums, own, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), means)
    return means


def block_roots(rows: np.ndarray, columns: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id reachable over links given as positions in ``ids``."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, rows, root[columns])
        np.minimum.at(least, columns, least[rows])
        if (least == root).all():
            return root
        root = least


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.98, cell_rows: int = 4000, block: int = 2048,
                         sample: int = 10_000, key: str = "vec_id", vector: str = "embedding",
                         label: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is ``cosine`` or more.

    One row per vector: key, n_links (other vectors linked directly),
    component_id (smallest key reachable, its own included) and kept (key =
    component_id). Rows with a null label, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing. Vectors of
    different lengths are not compared. The centroids are fitted on about
    ``sample`` random vectors; every vector is placed and compared. Keys must
    be unique integers.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_python_code()
    value = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), value.alias("x"))
    plain = ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("x").isNotNull() & plain & F.exists("x", lambda c: c != 0))
    classes = usable.groupBy("label", "x").agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    sizes = classes.groupBy("label", F.size("x").alias("size")).agg(F.count("*").alias("n"))
    total, largest = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    drawn = classes.where(F.pmod(F.xxhash64("first"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample / max(total, 1)))) \
        .select("x").toPandas()["x"]
    means = {}
    for size in drawn.map(len).unique():
        own = np.stack(drawn[drawn.map(len) == size].to_numpy())
        own = own / np.abs(own).max(1, keepdims=True)
        means[int(size)] = spherical_means(own / np.linalg.norm(own, axis=1, keepdims=True), -(-largest // cell_rows))
    # Distances of unit centroids, from their products.
    apart = {size: np.sqrt(np.maximum(2 - 2 * own @ own.T, 0)) for size, own in means.items()}
    reach = np.sqrt(2 - 2 * cosine) / 2 + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("x")
            lengths = np.diff(lists.offsets.to_numpy())
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                own = batch.take(pa.array(at))
                x = own.column("x").flatten().to_numpy().reshape(-1, size)
                x = x / np.abs(x).max(1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                centres = means.get(int(size), np.eye(1, size))
                near = x @ centres.T
                home = near.argmax(1)
                between = apart.get(int(size), np.zeros((1, 1)))[home]
                row, cell = np.nonzero(near.max(1, keepdims=True) - near <= reach * between + 1e-7)
                ends, cell = np.r_[0, np.cumsum(np.bincount(row, minlength=len(at)))], cell.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [own.column("label"), pa.array(np.full(len(at), size, np.int32)), own.column("first"), own.column("copies"),
                     pa.array(home.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(cell)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(x.ravel()))],
                    ["label", "size", "id", "copies", "home", "visits", "x"])

    placed = classes.select("label", "x", "first", "copies").mapInArrow(
        place, "label string, size int, id long, copies long, home int, visits array<int>, x array<double>").checkpoint()
    cell = ["label", "size", "cell"]
    residents = placed.withColumn("cell", F.col("home"))
    blocks = residents.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("to_blocks"))
    visitors = placed.withColumn("cell", F.explode("visits")).join(blocks, cell)
    crowds = visitors.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("of_blocks"))
    # A visitor meets each block of residents; residents meet each block of visitors.
    tile = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    nowhere = F.array().cast("array<int>")
    met = visitors.join(crowds, cell).select(
        *cell, "id", "copies", "home", nowhere.alias("visits"), "x", tile("of_blocks").alias("of"), every("to_blocks").alias("to"),
        F.lit(False).alias("resident")).union(
        residents.join(blocks, cell).join(crowds, cell).select(
            *cell, "id", "copies", "home", "visits", "x", every("of_blocks"), tile("to_blocks"), F.lit(True)))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, resident, home = (table[c].to_numpy() for c in ("id", "copies", "resident", "home"))
        x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        row, column = np.flatnonzero(~resident), np.flatnonzero(resident)
        r, c = np.nonzero(x[row] @ x[column].T >= cosine)
        r, c = row[r], column[c]
        # Where the resident visits the visitor's cell as well, the link counts where the smaller id visits.
        visits = table["visits"].combine_chunks()
        towards = np.repeat(np.arange(len(ids)), np.diff(visits.offsets.to_numpy())) << 32 | visits.flatten().to_numpy()
        counts = (ids[r] < ids[c]) | (ids[r] != ids[c]) & ~np.isin(c << 32 | home[r], towards)
        r, c = r[counts], c[counts]
        links = (np.bincount(r, copies[c], len(ids)) + np.bincount(c, copies[r], len(ids))).astype(np.int64)
        names, position = np.unique(ids, return_inverse=True)
        root = block_roots(position[r], position[c], names)[position]
        some = (links > 0) | (root != ids)
        return pa.table({"id": ids[some], "links": links[some], "root": root[some]})

    found = met.groupBy(*cell, "of", "to").applyInArrow(compare, "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = smallest_reachable(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (classes.join(links.withColumnRenamed("id", "first"), "first", "left")
             .join(components.withColumnRenamed("id", "first"), "first", "left")
             .select("label", "x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first").alias("component_id")))
    return (rows.join(known, ["label", "x"], "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
