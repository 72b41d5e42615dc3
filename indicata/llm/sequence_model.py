"""Text probabilities under a hidden Markov model of word classes.

A word's class follows from its last letters, so the model has a fixed size for
any vocabulary. Latent states emit classes; within a class, a word has its
smoothed share of the training corpus. The probability of a text is therefore
the likelihood of its class sequence, by the scaled forward recursion, times
the shares of its words.

Two things are gathered from the training texts: the counts of all words, and
the expected counts of Baum-Welch, summed over partitions. Frequent words are
few and travel to all tasks. The counts of the others meet the documents that
use them in a shuffle, packed as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.buffers import SpanHasher, segment_sums, text_blocks, word_spans
from indicata.llm.row_keys import ROW, numbered, with_keys
from indicata.session import ship_python_code

CLASSES, END = 4096, 0
STATES = 8
STRETCH = 512
# The recursions take one step a token for all texts of a block at once, so larger blocks are faster.
TRAINING_BYTES = 4 << 20
FREQUENT_WORDS = 20_000


@dataclass
class Model:
    """Start, transition and emission (class by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of the exact probability of each sequence ``classes[first[i]:first[i + 1]]``."""
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        begin, length, total = first[:-1][order], length[order], np.zeros(len(order))
        ahead = np.tile(self.start, (len(order), 1))
        for t in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -t, "left"))
            ahead = ahead[:n] * self.emit[classes[begin[:n] + t]]
            scale = ahead.sum(1)
            total[:n] += np.log10(scale)
            ahead = (ahead / scale[:, None]) @ self.move
        out = np.zeros(len(order))
        out[order] = total
        return out

    def passages(self, classes: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Per stretch, the weight of each state behind it by the state before it (each matrix up to a factor)."""
        order = np.argsort(-length, kind="stable")
        begin, length, k = begin[order], length[order], len(self.start)
        through = np.tile(np.eye(k), (len(order), 1, 1))
        for t in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -t, "left"))
            step = ((through[:n] * self.emit[classes[begin[:n] + t]][:, None]).reshape(-1, k) @ self.move).reshape(n, k, k)
            through[:n] = step / step.sum((1, 2), keepdims=True)
        out = np.empty_like(through)
        out[order] = through
        return out

    def boundaries(self, classes: np.ndarray, begin: np.ndarray, length: np.ndarray, nth: np.ndarray, last: np.ndarray) \
            -> tuple[np.ndarray, np.ndarray]:
        """For each stretch, the states expected from what stands before it, and the weight that what follows gives to each.

        ``nth`` is a stretch's place in its text; ``last`` marks those that end one.
        """
        enter, leave = np.tile(self.start, (len(begin), 1)), np.ones((len(begin), len(self.start)))
        cut = np.flatnonzero((nth > 0) | ~last)
        through = np.empty((len(begin), *self.move.shape))
        through[cut] = self.passages(classes, begin[cut], length[cut])
        by_place = np.argsort(nth[cut], kind="stable")
        places = np.split(cut[by_place], np.flatnonzero(np.diff(nth[cut][by_place])) + 1) if len(cut) else []
        for at in places[1:]:
            ahead = np.einsum("ni,nij->nj", enter[at - 1], through[at - 1])
            enter[at] = ahead / ahead.sum(1, keepdims=True)
        for at in reversed(places[1:]):
            behind = np.einsum("nij,nj->ni", through[at], leave[at])
            leave[at - 1] = behind / behind.sum(1, keepdims=True)
        return enter, leave

    def expected_counts(self, classes: np.ndarray, first: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, transitions and emissions of equal states over all sequences.

        The recursions take one step a token for all sequences at once. So that
        a few long ones do not set the number of steps, sequences are read in
        stretches side by side, each from the exact states at its two ends.
        """
        pieces = -(-np.diff(first) // stretch)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = np.repeat(first[:-1], pieces) + nth * stretch
        end = np.minimum(begin + stretch, np.repeat(first[1:], pieces))
        last = end == np.repeat(first[1:], pieces)
        enter, leave = self.boundaries(classes, begin, end - begin, nth, last)
        order = np.argsort(begin - end, kind="stable")
        begin, length, nth, last, leave = begin[order], (end - begin)[order], nth[order], last[order], leave[order]
        active = [int(np.searchsorted(-length, -t, "left")) for t in range(int(length.max(initial=0)))]
        ahead, scales, state = [], [], enter[order]
        for t, n in enumerate(active):
            state = state[:n] * self.emit[classes[begin[:n] + t]]
            scales.append(state.sum(1))
            state = state / scales[-1][:, None]
            ahead.append(state)
            state = state @ self.move
        move, emit = np.zeros_like(self.move), np.zeros_like(self.emit)
        behind, start, seen, weight = np.ones((0, len(self.start))), np.zeros(len(self.start)), [], []
        for t in reversed(range(len(active))):
            n, m = active[t], len(behind)
            next_ = leave[:n].copy()
            if m:
                next_[:m] = behind * self.emit[classes[begin[:m] + t + 1]] / scales[t + 1][:, None]
            back = next_ @ self.move.T
            ends = last[m:n]
            next_[m:][ends], back[m:][ends] = 0, 1
            scale = (ahead[t][m:] * back[m:]).sum(1, keepdims=True)
            next_[m:], back[m:] = next_[m:] / scale, back[m:] / scale
            move += ahead[t].T @ next_
            seen.append(classes[begin[:n] + t])
            weight.append(ahead[t] * back)
            behind = back
        if seen:
            start, seen, weight = weight[-1][nth == 0].sum(0), np.concatenate(seen), np.concatenate(weight)
            emit = np.stack([np.bincount(seen, weight[:, k], len(self.emit)) for k in range(len(self.start))], 1)
        return start, move * self.move, emit


def tokens(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and word classes of all texts, and the first word of each text."""
    start, end, first = word_spans(data, offsets)
    word = hasher.load(data).spans(start, end)
    ending = hasher.spans(np.maximum(start, end - 3), end)
    return word, (END + 1 + ending % np.uint64(CLASSES - 1)).astype(np.int64), first


def with_ends(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the end token behind each text's classes."""
    return np.insert(classes, first[1:], END), first + np.arange(len(first))


def packed(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its part of every column as raw numbers."""
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    some = np.flatnonzero(np.diff(bounds))
    arrays = [pa.array(some.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in some], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["bucket", *columns])


def unpacked(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def count_words(texts: DataFrame, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and distinct words of each class, and the most frequent words with their counts."""
    top = -(-FREQUENT_WORDS // buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                word, kind, _ = tokens(data, offsets, hasher)
                word, at, times = np.unique(word, return_index=True, return_counts=True)
                yield packed((word % np.uint64(buckets)).astype(np.int64), buckets, word=word,
                             kind=kind[at].astype(np.int32), times=times)

    def merge(table: pa.Table) -> pa.Table:
        word, at, own = np.unique(unpacked(table, "word", np.uint64), return_index=True, return_inverse=True)
        times = np.bincount(own, unpacked(table, "times", np.int64)).astype(np.int64)
        kind = unpacked(table, "kind", np.int32)[at]
        some = np.unique(kind)
        often = np.argsort(-times, kind="stable")[:top]
        return pa.table({"word": np.r_[np.zeros(len(some), np.int64), word[often].view(np.int64)],
                         "kind": np.r_[some, np.full(len(often), -1)].astype(np.int32),
                         "times": np.r_[np.bincount(kind, times)[some].astype(np.int64), times[often]],
                         "distinct": np.r_[np.bincount(kind)[some], np.ones(len(often), np.int64)]})

    found = (texts.mapInArrow(count, "bucket int, word binary, kind binary, times binary").groupBy("bucket")
             .applyInArrow(merge, "word long, kind int, times long, distinct long")
             .groupBy("kind", "word").agg(F.sum("times").alias("times"), F.sum("distinct").alias("distinct")).toPandas())
    classes = found[found["kind"] >= 0]
    tokens_of, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens_of[classes["kind"]], distinct[classes["kind"]] = classes["times"], classes["distinct"]
    frequent = found[found["kind"] < 0].sort_values("word")
    return tokens_of, distinct, frequent["word"].to_numpy(np.int64), frequent["times"].to_numpy(np.int64)


def train(texts: DataFrame, draw: Column, tokens_of: np.ndarray, rounds: int = 7) -> Model:
    """Baum-Welch, with the expected counts of all texts in the last round.

    ``draw`` is a uniform whole number below 2^20 for each text. The rounds
    before the last take growing shares of the texts, which makes good starting
    values cheap.
    """
    random = np.random.default_rng(3)
    share = (tokens_of + 1.0) / (tokens_of + 1.0).sum()
    emit = share[:, None] * random.gamma(4.0, 0.25, (CLASSES, STATES))
    model = Model(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES), emit / emit.sum(0))
    session = texts.sparkSession
    edges = [0, *[(1 << 20) >> i for i in reversed(range(rounds))]]
    for low, high in [*zip(edges, edges[1:-1]), (0, 1 << 20)]:
        shared = session.sparkContext.broadcast((model.start, model.move, model.emit))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, hasher = Model(*shared.value), SpanHasher(fold_case=True)
            total = np.zeros(now.start.size + now.move.size + now.emit.size)
            for batch in batches:
                for _, data, offsets in text_blocks(batch, size=TRAINING_BYTES):
                    _, classes, first = tokens(data, offsets, hasher)
                    classes, first = with_ends(classes, first)
                    total += np.concatenate([part.ravel() for part in now.expected_counts(classes, first)])
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "expected"])

        counts = np.zeros(model.start.size + model.move.size + model.emit.size)
        found = (texts.where((draw >= low) & (draw < high)).select("text").mapInArrow(expect, "cell long, expected double")
                 .groupBy("cell").agg(F.sum("expected").alias("expected")).toPandas())
        counts[found["cell"]] = found["expected"]
        start, move, emit = np.split(counts, [STATES, STATES + STATES * STATES])
        emit = emit.reshape(CLASSES, STATES) + 20 * share[:, None]
        move = move.reshape(STATES, STATES) + 0.1
        model = Model((start + 1) / (start + 1).sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the documents that are not held out, and score all of them.

    One row per document: key, held_out, n_tokens (words and one end token),
    n_known (those that training has), train_tokens, base_score and score.
    Words are runs without white space, A-Z in lower case. ``base_score`` is
    the log10 probability under word frequencies with one added to each count
    and one more word for all unknown ones. ``score`` is that of this model,
    where each class has one unknown word. Null texts are empty. Keys are
    integers; rows with the same key, or without one, are scored each on its own.
    """
    ship_python_code()
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs, unique = numbered(docs, key)
    rows = docs.select(F.col(ROW).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    training = rows.where(~F.col("held_out"))
    tokens_of, distinct, frequent, times = count_words(training.select("text"), buckets)
    tokens_of[END] = training.count()
    distinct[END] = min(1, tokens_of[END])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    model = train(training, draw, tokens_of)
    total = int(tokens_of.sum())
    in_class = np.log10(tokens_of + distinct + 1.0)
    in_class[END] = 0
    shared = spark.sparkContext.broadcast((model.start, model.move, model.emit, in_class, frequent.view(np.uint64), times))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, move, emit, in_class, frequent, times = shared.value
        model, hasher = Model(start, move, emit), SpanHasher(fold_case=True)
        for batch in batches:
            classes, length, known, words = [np.zeros(0, np.int16)], [], [], []
            for _, data, offsets in text_blocks(batch):
                word, kind, first = tokens(data, offsets, hasher)
                count = look_up(word, frequent, times)
                known.append(segment_sums(count > 0, first))
                words.append(segment_sums(np.log10(count + 1.0), first))
                kind, first = with_ends(kind, first)
                classes.append(kind.astype(np.int16))
                length.append(np.diff(first))
            if not length:
                continue
            classes, first = np.concatenate(classes), np.r_[0, np.cumsum(np.concatenate(length))]
            structure = model.likelihood(classes, first) - segment_sums(in_class[classes], first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(np.concatenate(known)), pa.array(np.concatenate(words)),
                 pa.array(structure)], ["id", "n_tokens", "n_known", "words", "structure"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hasher = shared.value[4], SpanHasher(fold_case=True)
        for batch in batches:
            for part, data, offsets in text_blocks(batch):
                word, _, first = tokens(data, offsets, hasher)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                rare = look_up(word, frequent, np.ones(len(frequent), np.int64)) == 0
                word, text = word[rare], text[rare]
                # Held-out documents ask for counts but add nothing to them.
                code = part.column(0).to_numpy() * 2 + part.column(1).to_numpy(zero_copy_only=False)
                yield packed((word % np.uint64(buckets)).astype(np.int64), buckets, word=word, code=code[text])

    def rare_counts(table: pa.Table) -> pa.Table:
        word, code = unpacked(table, "word", np.uint64), unpacked(table, "code", np.int64)
        _, own = np.unique(word, return_inverse=True)
        count = np.bincount(own, code % 2 == 0)[own]
        ids, text = np.unique(code >> 1, return_inverse=True)
        return pa.Table.from_batches([packed(ids % buckets, buckets, id=ids, n_known=np.bincount(text, count > 0),
                                             words=np.bincount(text, np.log10(count + 1.0)))])

    def rare_sums(table: pa.Table) -> pa.Table:
        ids, text = np.unique(unpacked(table, "id", np.int64), return_inverse=True)
        return pa.table({"id": ids, "n_known": np.bincount(text, unpacked(table, "n_known", np.float64)).astype(np.int64),
                         "words": np.bincount(text, unpacked(table, "words", np.float64))})

    by_text = rows.select("id", "text").mapInArrow(score, "id long, n_tokens long, n_known long, words double, structure double")
    rare = (rows.select("id", "held_out", "text").mapInArrow(rare_words, "bucket int, word binary, code binary")
            .groupBy("bucket").applyInArrow(rare_counts, "bucket int, id binary, n_known binary, words binary")
            .groupBy("bucket").applyInArrow(rare_sums, "id long, n_known long, words double"))
    sums = by_text.unionByName(rare, allowMissingColumns=True).groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "words", "structure")])
    end = float(np.log10(tokens_of[END] + 1.0))
    unit = float(np.log10(total + distinct.sum() + 1.0))
    found = sums.join(rows.select("id", "held_out"), "id").select(
        F.col("id").alias(ROW), "held_out", "n_tokens", (F.col("n_known") + int(tokens_of[END] > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("words") + end - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("words") + F.col("structure")).alias("score"))
    return with_keys(found, docs, key, unique)


def look_up(word: np.ndarray, names: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each word by sorted-or-not names; 0 for others."""
    if not len(names):
        return np.zeros(len(word), np.int64)
    order = np.argsort(names)
    names, values = names[order], values[order]
    at = np.minimum(np.searchsorted(names, word), len(names) - 1)
    return np.where(names[at] == word, values[at], 0)
