"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles. Equal sets form a class,
and only one member of each class goes on. Signatures are sorted in several
orders (trees); documents with a common prefix in one of them form a region.
Where a region is crowded, its prefix grows until few enough documents share
it. A document that nothing follows to a longer prefix meets representatives of
the crowded region instead, in blocks of bounded size, so it stays connected to
a large group of near copies. Signature estimates join neighbours in a region to
candidate groups, and within these the links are confirmed on the full sets.

With the default 24 trees of 4 values, a pair of similarity 0.8 shares no region
with probability 3e-6. Where regions are crowded, two documents that are alike
but like few others can part at a longer prefix in every tree. Documents of
crowded regions are therefore compared by their rarest shingles as well: two sets
that overlap enough share one of them (``rare_regions``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.buffers import SpanHasher, mix, text_blocks, word_spans
from indicata.llm.components import linked_roots, smallest_reachable
from indicata.llm.row_keys import ROW, numbered, with_keys
from indicata.llm.sequence_model import packed, unpacked
from indicata.session import ensure_checkpoint_dir, ship_python_code

TREES, DEPTH = 24, 4
VALUES = TREES * DEPTH
REGION_ROWS = 2000
BUNDLE_ROWS = 10_000
REPRESENTATIVES = 32
# Five standard deviations below the wanted similarity.
ESTIMATE_MARGIN = 0.2


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's set begins."""
    start, end, first = word_spans(data, offsets)
    word = hasher.load(data).spans(start, end)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    length = np.minimum(count, words)
    last = np.repeat(first[1:] - length, count)
    at = np.flatnonzero(np.arange(len(word)) <= last)
    size = length[text[at]]
    shingle = np.zeros(len(at), np.uint64)
    for i in range(words):
        inside = i < size
        shingle[inside] = mix(shingle[inside] * np.uint64(31) + word[at[inside] + i])
    order = np.lexsort((shingle, text[at]))
    shingle, owner = shingle[order], text[at][order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=len(count)))]


def signatures(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """id, n_shingles, two set fingerprints and the MinHash signature of each document."""
    ship_python_code()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        factors = np.random.default_rng(7).integers(1, 1 << 32, VALUES, np.uint32) | np.uint32(1)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                sets, first = shingle_sets(data, offsets, words, hasher)
                n = np.diff(first)
                some = np.flatnonzero(n)
                prints, signature = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), VALUES), np.uint32)
                if len(some):
                    begins, short = first[:-1][some], (sets >> np.uint64(32)).astype(np.uint32)
                    prints[0, some], prints[1, some] = np.add.reduceat(sets, begins), np.add.reduceat(mix(sets), begins)
                    for i, factor in enumerate(factors):
                        signature[some, i] = np.minimum.reduceat(short * factor, begins)
                flat = pa.array(signature.ravel().view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n), *(pa.array(p.view(np.int64)) for p in prints),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * VALUES, pa.int32()), flat)],
                    ["id", "n_shingles", "print1", "print2", "signature"])

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        sign, "id long, n_shingles long, print1 long, print2 long, signature array<int>")


def rare_regions(docs: DataFrame, signed: DataFrame, words: int, percent: int, most: int, key: str, text: str) -> DataFrame:
    """(region, id, signature) of documents that share one of their rarest shingles with 1 to ``most`` - 1 others.

    In one order of all shingles, from rare to frequent, two sets of the wanted
    similarity share a shingle among the first n - percent * n / 100 + 1 of each.
    Shingles with the same documents form one region.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                shingle, first = shingle_sets(data, offsets, words, hasher)
                yield packed((shingle % np.uint64(buckets)).astype(np.int64), buckets, shingle=shingle,
                             id=np.repeat(rows.column(0).to_numpy(), np.diff(first)))

    def count(table: pa.Table) -> pa.Table:
        shingle, ids = unpacked(table, "shingle", np.uint64), unpacked(table, "id", np.int64)
        order = np.argsort(shingle)
        shingle, ids = shingle[order], ids[order]
        run = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        times = np.diff(np.r_[run, len(ids)])
        members = np.add.reduceat(mix(ids.view(np.uint64)), run)
        return pa.Table.from_batches([packed(ids % buckets, buckets, shingle=shingle, id=ids, times=np.repeat(times, times),
                                             members=np.repeat(members, times))])

    def choose(table: pa.Table) -> pa.Table:
        shingle, ids, times, members = (unpacked(table, c, kind) for c, kind in (
            ("shingle", np.uint64), ("id", np.int64), ("times", np.int64), ("members", np.int64)))
        order = np.lexsort((shingle, times, ids))
        ids, times, members = ids[order], times[order], members[order]
        run = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        size = np.diff(np.r_[run, len(ids)])
        rare = np.arange(len(ids)) - np.repeat(run, size) <= np.repeat(size * (100 - percent) // 100, size)
        some = rare & (times > 1) & (times <= most)
        return pa.table({"region": members[some], "id": ids[some]})

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(signed.select("id"), "id", "left_semi")
    found = (texts.mapInArrow(spread, "bucket int, shingle binary, id binary").groupBy("bucket")
             .applyInArrow(count, "bucket int, shingle binary, id binary, times binary, members binary").groupBy("bucket")
             .applyInArrow(choose, "region long, id long").distinct())
    return found.join(signed, "id").select("region", "id", "signature").checkpoint()


def regions(signed: DataFrame, most: int = REGION_ROWS) -> Iterator[DataFrame]:
    """(region, id, signature) rows of regions with 2 to ``most`` documents, deeper where they are crowded.

    The last rows are blocks of documents that ended up alone below a crowded
    region, each block with the same representatives of that region.
    """
    value = lambda tree, i: F.element_at("signature", F.pmod(tree * DEPTH + i, F.lit(VALUES)).cast("int") + 1)
    block = lambda region, number: F.xxhash64(F.lit("block"), region, number)
    blocks = lambda rows: F.ceil(F.col(rows) / most)
    tree, met = F.col("tree"), None
    placed = (signed.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .select(F.xxhash64("tree", *[value(tree, i) for i in range(DEPTH)]).alias("region"), "tree", "id",
                      F.lit(0).cast("long").alias("above"), F.lit(0).cast("long").alias("rows_above")))
    for depth in range(DEPTH, VALUES + 1):
        sizes = placed.groupBy("region").agg(F.count("*").alias("rows")).where(F.lit(depth > DEPTH) | (F.col("rows") > 1))
        shared = placed.join(sizes, "region").join(signed.select("id", "signature"), "id").checkpoint()
        yield shared.where(F.col("rows").between(2, most)).select("region", "id", "signature")
        crowded = shared.where(F.col("rows") > most)
        last = depth == VALUES or crowded.isEmpty()
        alone = F.when(F.col("rows") == 1, F.array(block(F.col("above"), F.pmod(F.xxhash64("id"), blocks("rows_above")))))
        chosen = (F.col("rows") > most) & (F.pmod(F.xxhash64("region", "id"), F.col("rows")) < REPRESENTATIVES)
        if not last:
            alone = alone.when(chosen, F.transform(F.sequence(F.lit(0).cast("long"), blocks("rows") - 1),
                                                   lambda number: block(F.col("region"), number)))
        if depth > DEPTH or not last:
            meeting = shared.select(F.explode(alone).alias("region"), "id", "signature")
            met = meeting if met is None else met.union(meeting)
        if last:
            # Signatures that are equal throughout have no order among them: each region links to its first.
            first = crowded.groupBy("region").agg(F.min("id").alias("first"))
            yield crowded.join(first, "region").select(
                F.xxhash64("region", "id").alias("region"), F.explode(F.array("id", "first")).alias("id"), "signature")
            if met is not None:
                yield met
            return
        placed = crowded.select(F.xxhash64("region", value(tree, depth)).alias("region"), "tree", "id",
                                F.col("region").alias("above"), F.col("rows").alias("rows_above"))


def all_regions(signed: DataFrame, docs: DataFrame, words: int, percent: int, most: int, key: str, text: str) -> Iterator[DataFrame]:
    """The regions of the forest and, for documents of crowded ones, those of rare shingles."""
    forest = regions(signed, most)
    yield next(forest)
    # Only documents of crowded regions have deeper ones.
    deeper = None
    for region in forest:
        yield region
        own = region.select("id")
        deeper = own if deeper is None else deeper.union(own)
    crowded = signed.select("id", "signature").join(deeper.distinct(), "id", "left_semi").checkpoint()
    if not crowded.isEmpty():
        yield rare_regions(docs, crowded, words, percent, most, key, text)


def region_links(region: DataFrame, least: float) -> DataFrame:
    """Links (a, b) from documents to the smallest id they resemble, by estimate, in their region."""
    bundles = max(1, region.count() // BUNDLE_ROWS)

    def link(table: pa.Table) -> pa.Table:
        ids, group = table["id"].to_numpy(), table["region"].to_numpy()
        values = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, VALUES)
        order = np.argsort(group, kind="stable")
        ids, values, group = ids[order], values[order], group[order]
        bounds = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        root = ids.copy()
        pair = bounds[:-1][np.diff(bounds) == 2]
        alike = pair[(values[pair] == values[pair + 1]).mean(1) >= least]
        root[alike] = root[alike + 1] = np.minimum(ids[alike], ids[alike + 1])
        for i in np.flatnonzero(np.diff(bounds) > 2):
            own = values[bounds[i]:bounds[i + 1]]
            root[bounds[i]:bounds[i + 1]] = linked_roots(
                ids[bounds[i]:bounds[i + 1]], lambda row, rest: (own[rest] == own[row]).mean(1) >= least)
        found = ids != root
        return pa.table({"a": ids[found], "b": root[found]})

    return (region.withColumn("bundle", F.pmod("region", F.lit(bundles))).groupBy("bundle")
            .applyInArrow(link, "a long, b long"))


def confirmed_links(cells: DataFrame, docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """Links (a, b) confirmed on full shingle sets among the documents of each cell."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                shingles, first = shingle_sets(data, offsets, words, hasher)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first * 8), pa.py_buffer(shingles)]).cast(pa.binary())],
                    ["id", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        size = np.array([len(x) for x in own])
        first = np.r_[0, np.cumsum(size)]
        names, number = np.unique(np.concatenate(own), return_inverse=True)
        marked = np.zeros(len(names), bool)

        def linked(row: int, rest: np.ndarray) -> np.ndarray:
            mine = number[first[row]:first[row + 1]]
            marked[mine] = True
            spans = np.repeat(first[rest] - np.r_[0, np.cumsum(size[rest])[:-1]], size[rest]) + np.arange(size[rest].sum())
            both = np.add.reduceat(marked[number[spans]], np.r_[0, np.cumsum(size[rest])[:-1]], dtype=np.int64)
            marked[mine] = False
            return 100 * both >= percent * (size[row] + size[rest] - both)

        root = linked_roots(ids, linked)
        found = ids != root
        return pa.table({"a": ids[found], "b": root[found]})

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    members = texts.join(cells.select("id").distinct(), "id", "left_semi").mapInArrow(sets, "id long, shingles binary")
    return cells.join(members, "id").groupBy("cell").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                    region_rows: int = REGION_ROWS) -> DataFrame:
    """Group documents whose word shingles overlap by ``percent`` of their union or more.

    One row per document: key, n_shingles, component_id (smallest key
    reachable over links, its own included) and kept (key = component_id).
    Words are runs without white space, A-Z in lower case. A text with fewer
    words than a shingle has its whole word sequence as its one shingle; texts
    without words, null ones included, have none and link with nothing. Keys
    are integers. Of rows with the same key, or without one, each counts as a
    document; those without a key come last, and only one of a group is kept.
    ``region_rows`` bounds how many documents are compared at once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs, unique = numbered(docs, key)
    signed = signatures(docs, words, ROW, text).checkpoint()
    some = signed.where("n_shingles > 0")
    classes = some.groupBy("n_shingles", "print1", "print2").agg(F.min("id").alias("first")).checkpoint()
    single = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    least = percent / 100 - ESTIMATE_MARGIN
    links, places = None, None
    for region in all_regions(single, docs, words, percent, region_rows, ROW, text):
        found, own = region_links(region, least), region.select("region", "id")
        links, places = (found, own) if links is None else (links.union(found), places.union(own))
    groups = smallest_reachable(links)
    crowded = groups.groupBy("component_id").agg(F.count("*").alias("rows"))
    sized = groups.join(crowded, "component_id").checkpoint()
    # Small groups are compared as a whole, crowded ones region by region.
    cells = sized.where(F.col("rows") <= region_rows).select(F.xxhash64(F.lit("group"), "component_id").alias("cell"), "id").union(
        places.join(sized.where(F.col("rows") > region_rows).select("id"), "id", "left_semi").select(F.col("region").alias("cell"), "id"))
    components = smallest_reachable(confirmed_links(cells, docs, words, percent, ROW, text))
    roots = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select(
        "n_shingles", "print1", "print2", F.coalesce("component_id", "first").alias("component_id"))
    found = (signed.drop("signature").join(roots, ["n_shingles", "print1", "print2"], "left")
             .select(F.col("id").alias(ROW), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
             .withColumn("kept", F.col(ROW) == F.col("component_id")))
    return with_keys(found, docs, key, unique, "component_id")
