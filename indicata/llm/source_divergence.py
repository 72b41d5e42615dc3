"""How the word use of each source departs from the other sources of its language.

Terms are counted in numpy, by length. Terms of up to 8 or 16 bytes are packed
into one or two 64-bit numbers, which radix passes sort and whose runs are the
counts. Longer terms are sorted as bytes, in buckets of similar length. Spark adds
up the counts of all blocks. Shares and differences are whole numbers, so the
result does not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.llm.buffers import text_blocks, word_spans
from indicata.session import ensure_checkpoint_dir, ship_python_code

# Terms are runs of letters: A-Z, a-z and every character outside ASCII.
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PACKED_BYTES = 16
CELLS = 1 << 20


def radix_order(words: np.ndarray) -> np.ndarray:
    """Stable order of rows of 64-bit numbers, the first column counting most."""
    order = np.arange(len(words))
    for column in reversed(range(words.shape[1])):
        for shift in range(0, 64, 16):
            # numpy sorts 16-bit numbers by radix.
            digit = (words[order, column] >> np.uint64(shift)).astype(np.uint16)
            if (digit != digit[0]).any():
                order = order[np.argsort(digit, kind="stable")]
    return order


def equal_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The terms in order, one length bucket after another: (positions, which of them differ from the one before)."""
    length = end - start
    bucket = np.maximum(np.frexp(length - 1.0)[1], 3)
    for power in np.unique(bucket):
        width, at = 1 << int(power), np.flatnonzero(bucket == power)
        padded = np.r_[data, np.zeros(width, np.uint8)]
        names = np.lib.stride_tricks.sliding_window_view(padded, width)[start[at]]
        names[np.arange(width) >= length[at, None]] = 0
        if width <= PACKED_BYTES:
            names = names.view(">u8").astype(np.uint64)
            order = radix_order(names)
            names = names[order]
            differs = (names[1:] != names[:-1]).any(1)
        else:
            names = names.view(f"S{width}").ravel()
            order = np.argsort(names, kind="stable")
            names = names[order]
            differs = names[1:] != names[:-1]
        yield at[order], np.r_[True, differs]


def term_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The given spans of UTF-8 bytes as strings."""
    offsets = np.r_[0, np.cumsum(end - start)]
    flat = data[np.repeat(start - offsets[:-1], end - start) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat))


def count_terms(texts: DataFrame) -> DataFrame:
    """Occurrences of each term in each (lang, source), and the documents that have it."""
    ship_python_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                names = pd.MultiIndex.from_arrays([rows.column(0).to_pandas(), rows.column(1).to_pandas()])
                group, named = names.factorize()
                data = LOWER[data]
                start, end, first = word_spans(data, offsets, LETTERS)
                text = np.repeat(np.arange(len(rows)), np.diff(first))
                by_group = np.argsort(group[text], kind="stable")
                start, end, text = start[by_group], end[by_group], text[by_group]
                for at, differs in equal_terms(data, start, end):
                    document, own = text[at], group[text[at]]
                    differs[1:] |= own[1:] != own[:-1]
                    run = np.flatnonzero(differs)
                    differs[1:] |= document[1:] != document[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(named.get_level_values(level).take(own[run]), pa.string()) for level in (0, 1)]
                        + [term_strings(data, start[at[run]], end[at[run]]), pa.array(np.diff(np.r_[run, len(at)])),
                           pa.array(np.add.reduceat(differs, run, dtype=np.int64))],
                        ["lang", "source", "term", "times", "documents"])

    return (texts.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, times long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")))


def smoothed_shares(times: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (times + 1) / (total + terms)), by long division, exact up to 9 * 10^15 occurrences."""
    whole, rest = np.divmod(times + 1, total + terms)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total + terms)
        whole = whole * 1000 + more
    return whole + 1


def excess(share: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over the second one, rounded down."""
    return (share - other) ** 2 // other


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200, text: str = "text",
                      language: str = "lang", source: str = "source") -> DataFrame:
    """Compare each source with the others of its language, and with the language as a whole.

    Only terms in ``least_documents`` documents of a language count there. A
    term's share in a source is smoothed by one occurrence and given in parts of
    10^9. The result has the columns lang, source, part, item, value and rank:

    * part ``pair``: item is another source of the language, and value adds up
      the ``excess`` of this source's shares over those of the other;
    * part ``term``: item is one of the ``top`` terms that this source uses more
      than the language does, and value is its excess.

    Ranks fall with the value; ties go to the smaller item. Null texts,
    languages and sources count as empty ones, and repeated rows as documents of
    their own. A source without terms has pairs only, and so has every source of
    a language without terms in enough documents, with value 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(*[F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name)
                          for column, name in ((language, "lang"), (source, "source"), (text, "text"))])
    kept = (count_terms(texts).groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("times").alias("times"),
                 F.collect_list(F.struct("source", "times")).alias("sources"))
            .where(F.col("documents") >= least_documents).drop("documents").checkpoint())
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("times").alias("all"))
    used = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
              .na.fill(0, ["total", "terms", "all"]).checkpoint())
    # One row for each source of a language. The result holds all pairs of them, so this table is small beside it.
    table = {name: rows.reset_index(drop=True) for name, rows in groups.orderBy("lang", "source").toPandas().groupby("lang")}
    shared = spark.sparkContext.broadcast(table)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pd.DataFrame, pa.RecordBatch, np.ndarray]]:
        """Terms of one language, and how often each of its sources has them."""
        for batch in batches:
            names = batch.column("lang").to_pandas()
            for name, at in names.groupby(names).indices.items():
                own = shared.value[name]
                step = max(1, CELLS // len(own))
                for part in (batch.take(pa.array(at[i:i + step])) for i in range(0, len(at), step)):
                    lists = part.column("sources")
                    source, times = lists.flatten().flatten()
                    found = np.zeros((len(part), len(own)), np.int64)
                    row = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                    found[row, pd.Index(own["source"]).get_indexer(source.to_pandas())] = times.to_numpy()
                    yield name, own, part, found

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for name, own, _, times in counts(batches):
            share = smoothed_shares(times, own["total"].to_numpy(), int(own["terms"][0]))
            total = sums.setdefault(name, np.zeros((len(own),) * 2, np.int64))
            for i in range(len(own)):
                total[i] += excess(share[:, i:i + 1], share).sum(0)
        for name, total in sums.items():
            sources = shared.value[name]["source"].to_numpy()
            this, other = np.nonzero(~np.eye(len(sources), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(this), pa.string()), pa.array(sources[this], pa.string()),
                 pa.array(sources[other], pa.string()), pa.array(total[this, other])], ["lang", "source", "item", "value"])

    def compare_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, own, part, times in counts(batches):
            terms = int(own["terms"][0])
            share = smoothed_shares(times, own["total"].to_numpy(), terms)
            usual = smoothed_shares(part.column("times").to_numpy(), int(own["all"][0]), terms)[:, None]
            term, this = np.nonzero((times > 0) & (share > usual))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(term), pa.string()), pa.array(own["source"].to_numpy()[this], pa.string()),
                 part.column("term").take(pa.array(term)), pa.array(excess(share, usual)[term, this])],
                ["lang", "source", "item", "value"])

    row = "lang string, source string, item string, value long"
    others = groups.select("lang", F.col("source").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source <> item")
             .union(kept.mapInArrow(compare_sources, row)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", ranks).withColumn("part", F.lit("pair"))
            .unionByName(kept.mapInArrow(compare_terms, row).withColumn("rank", ranks).where(F.col("rank") <= top)
                         .withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
