"""Removal of long passages that repeat anywhere in a corpus, by fingerprints.

Two places hold the same passage if the suffixes of the corpus that start there
share a prefix of its length. Prefixes are compared by hash, first short ones and
then longer ones, and only places that still have a rival go on. Three things make that affordable for every byte of a corpus:

* Prefixes only have to be told apart, not sorted, so a hash names a prefix.
* The first round ranks one place in about 35 bytes: the smallest 32-byte prefix
  in each window of the wanted length. Equal windows choose the same place, so
  a window whose place has no rival is unique.
* The second round ranks the whole stretch of windows that chose a place. A
  stretch that stood earlier is removed at once. Only where stretches differ
  around the same prefix, at the ends of a repeated passage, does the last
  round rank the single windows at full length.

Records of a round travel packed, by the hash of their 32-byte prefix. Of equal
records in one block of texts only the first has to be ranked; the others are
known repeats, and are dealt out by document. So a passage that stands in a
large part of all documents does not fill one task. Texts move once, for the
last round and the cuts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indicata.llm.buffers import SpanHasher, text_blocks
from indicata.llm.row_keys import ROW, numbered, with_keys
from indicata.llm.sequence_model import packed, unpacked
from indicata.session import ensure_checkpoint_dir, ship_python_code

PREFIX = 32
BUCKETS_PER_PARTITION = 4
# Stands for the hash of a record that is known to repeat an earlier one.
KNOWN = np.uint64(0)


def known_repeats(ids: np.ndarray, start: np.ndarray, *names: np.ndarray) -> np.ndarray:
    """Which records have the names of one that stands earlier in the same block."""
    order = np.lexsort((start, ids, *names))
    same = np.logical_and.reduce([name[order][1:] == name[order][:-1] for name in names])
    repeats = np.zeros(len(ids), bool)
    repeats[order[1:][same]] = True
    return repeats


def chosen_places(data: np.ndarray, offsets: np.ndarray, length: int, hasher: SpanHasher) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that choose the same place.

    Returns the prefix hash at the place, the hash of the stretch's bytes, the
    first window and the number of windows.
    """
    grams = hasher.load(data).windows(PREFIX)
    inside = np.zeros(len(data), bool)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        inside[begin:max(begin, end - length + 1)] = True
    window = np.flatnonzero(inside)
    if not len(window):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - PREFIX + 1, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    start, windows = window[first], np.diff(np.r_[first, len(window)])
    return grams[place[first]], hasher.spans(start, start + windows - 1 + length), start, windows


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                   carry: Column | None = None) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller key, or before it in the same
    document; strings are judged on the input and never cross documents. One
    row per document: key, n_bytes, n_removed, n_spans (removed runs) and kept
    (the other bytes, which may split a character at a cut). A column given as
    ``carry`` goes along as carried, so that it need not be joined again. Null texts are
    empty. ``length`` is at least 32 bytes. Keys are integers. Of rows with the
    same key, or without one, each counts as a document, and those without a
    key come last.
    """
    if length < PREFIX:
        raise ValueError(f"repeated passages have at least {PREFIX} bytes")
    ensure_checkpoint_dir(docs.sparkSession)
    ship_python_code()
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs, unique = numbered(docs, key)
    # The filter holds for all rows. With it, both joins of the texts read one shuffle.
    texts = docs.select(F.col(ROW).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        (F.lit(True) if carry is None else carry).alias("carried")).where("id IS NOT NULL")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                prefix, stretch, start, windows = chosen_places(data, offsets, length, hasher)
                own = np.searchsorted(offsets, start, "right") - 1
                ids = rows.column(0).to_numpy()[own]
                known = known_repeats(ids, start, stretch, prefix)
                bucket = np.where(known, ids % buckets, (prefix % np.uint64(buckets)).astype(np.int64))
                stretch[known] = KNOWN
                # Half a hash will do: places that share it by chance are only looked at more closely.
                yield packed(bucket, buckets, prefix=(prefix >> np.uint64(32)).astype(np.uint32), stretch=stretch, id=ids,
                             start=(start - offsets[own]).astype(np.int32), windows=windows.astype(np.int16))

    def rank_stretches(table: pa.Table) -> pa.Table:
        prefix, stretch, ids, start, windows = (unpacked(table, c, kind) for c, kind in (
            ("prefix", np.uint32), ("stretch", np.uint64), ("id", np.int64), ("start", np.int32), ("windows", np.int16)))
        order = np.lexsort((start, ids, stretch, prefix))
        prefix, stretch = prefix[order], stretch[order]
        new_prefix = np.r_[True, prefix[1:] != prefix[:-1]]
        first = new_prefix | np.r_[True, stretch[1:] != stretch[:-1]]
        first &= stretch != KNOWN
        group = np.cumsum(new_prefix) - 1
        rivals = np.bincount(group, first)[group] > 1
        some = ~first | rivals
        bucket = table["bucket"][0].as_py()
        return pa.table({"id": ids[order][some], "start": start[order][some].astype(np.int64),
                         "windows": windows[order][some].astype(np.int64),
                         "bucket": np.where(first[some], bucket, -1).astype(np.int32)})

    ranked = (texts.select("id", "text").mapInArrow(
        places, "bucket int, prefix binary, stretch binary, id binary, start binary, windows binary")
        .groupBy("bucket").applyInArrow(rank_stretches, "id long, start long, windows long, bucket int")).checkpoint()
    open_places = ranked.where("bucket >= 0").groupBy("id").agg(F.collect_list(F.struct("bucket", "start", "windows")).alias("places"))

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, 1):
                lists = rows.column("places")
                bucket, start, windows = (x.to_numpy() for x in lists.flatten().flatten())
                own = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                each = np.repeat(np.arange(len(start)), windows)
                at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
                place = offsets[own[each]] + at
                window, ids = hasher.load(data).spans(place, place + length), rows.column(0).to_numpy()[own[each]]
                known = known_repeats(ids, at, window)
                window[known] = KNOWN
                yield packed(np.where(known, ids % buckets, bucket[each]), buckets, window=window, id=ids, start=at.astype(np.int32))

    def rank_windows(table: pa.Table) -> pa.Table:
        window, ids, start = (unpacked(table, c, kind) for c, kind in (("window", np.uint64), ("id", np.int64), ("start", np.int32)))
        order = np.lexsort((start, ids, window))
        later = order[(window[order] == KNOWN) | np.r_[False, window[order][1:] == window[order][:-1]]]
        later = later[np.lexsort((start[later], ids[later]))]
        ids, start = ids[later], start[later].astype(np.int64)
        run = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + 1)][:len(ids)])
        return pa.table({"id": ids[run], "start": start[run], "windows": np.diff(np.r_[run, len(ids)])})

    ends = (texts.join(open_places, "id").mapInArrow(full_windows, "bucket int, window binary, id binary, start binary")
            .groupBy("bucket").applyInArrow(rank_windows, "id long, start long, windows long"))
    cuts = (ranked.where("bucket < 0").select("id", "start", "windows").union(ends)
            .groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, 1):
                kept, counts = [], np.zeros((len(rows), 2), np.int64)
                for i, own in enumerate(rows.column("cuts")):
                    raw = data[offsets[i]:offsets[i + 1]]
                    if own.is_valid:
                        start, windows = (x.to_numpy() for x in own.values.flatten())
                        depth = np.bincount(start, minlength=len(raw) + 1) - np.bincount(start + windows - 1 + length, minlength=len(raw) + 1)
                        gone = np.cumsum(depth)[:-1] > 0
                        counts[i] = gone.sum(), gone[0] + (gone[1:] > gone[:-1]).sum()
                        raw = raw[~gone]
                    kept.append(raw.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(offsets)), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(kept, pa.binary()),
                     rows.column("carried")], ["id", "n_bytes", "n_removed", "n_spans", "kept", "carried"])

    schema = StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept binary").add(texts.schema["carried"])
    found = texts.join(cuts, "id", "left").mapInArrow(cut, schema)
    found = found.drop("carried") if carry is None else found
    return with_keys(found.withColumnRenamed("id", ROW), docs, key, unique)


def as_text(kept: Column | str) -> Column:
    """Kept bytes as text, without the remains of characters that a cut has split."""
    text = F.col(kept).cast("string") if isinstance(kept, str) else kept.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
