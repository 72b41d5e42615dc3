"""Language identification with Bloom filters that answer for all languages at once.

Training keeps, for each language, the byte n-grams that are typical of it. The
filter is an array of bit masks with one bit a language (a Bloom filter for
each language, stored side by side), so the AND of an n-gram's positions is the
set of languages that have it. Further arrays hold the languages after the 64th. A text's language is the one with the largest
share of its n-grams, corrected for the share that the filter lets through by
chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.buffers import SpanHasher, segment_sums, text_blocks
from indicata.session import ship_python_code

GRAM_BYTES = 5
HASHES = 2
WORD_BITS = 64
UNDETERMINED = "und"


@dataclass
class LanguageFilter:
    """Bit masks by position, one row for every 64 languages, and the language of each bit."""

    languages: list[str]
    masks: np.ndarray

    def positions(self, grams: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(self.masks.shape[1])
        return [((grams >> np.uint64(28 * i)) & np.uint64(0xFFFFFFF)) % size for i in range(HASHES)]

    def add(self, grams: np.ndarray, language: int) -> None:
        for at in self.positions(grams):
            self.masks[language // WORD_BITS, at] |= self.masks.dtype.type(1 << language % WORD_BITS)

    def bits(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """For each language, 0 or 1 at every place of ``words`` (rows as in the masks)."""
        for language in range(len(self.languages)):
            yield (words[language // WORD_BITS] >> words.dtype.type(language % WORD_BITS)) & words.dtype.type(1)

    def chance(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that pass."""
        return np.array([own.mean() ** HASHES for own in self.bits(self.masks)])

    def shares(self, data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> np.ndarray:
        """For each text and language, the corrected share of the text's n-grams that the language has."""
        grams = hasher.load(data).windows(GRAM_BYTES)
        first, last = (np.minimum(x, len(grams)) for x in (offsets[:-1], np.maximum(offsets[1:] - GRAM_BYTES + 1, offsets[:-1])))
        found = None
        for at in self.positions(grams):
            found = self.masks[:, at] if found is None else found & self.masks[:, at]
        bounds = np.stack([first, last], 1).ravel()
        total = np.maximum(last - first, 1)
        share = np.stack([segment_sums(own, bounds)[::2] / total for own in self.bits(found)], 1)
        chance = self.chance()
        return np.clip((share - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def gram_counts(texts: DataFrame, language: str, text: str) -> DataFrame:
    """How often each hashed n-gram stands in the texts of each language."""
    ship_python_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, 1):
                grams = hasher.load(data).windows(GRAM_BYTES)
                names, of = np.unique(np.array(rows.column(0).to_pylist(), dtype=object), return_inverse=True)
                inside = np.repeat(np.arange(len(of)), np.diff(offsets))[:len(grams)]
                whole = np.arange(len(grams)) + GRAM_BYTES <= offsets[1:][inside]
                for i, name in enumerate(names):
                    values, times = np.unique(grams[whole & (of[inside] == i)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(times)],
                        ["language", "gram", "times"])

    return (texts.select(F.col(language), spaced(text)).mapInArrow(count, "language string, gram long, times long")
            .groupBy("language", "gram").agg(F.sum("times").alias("times")))


def train(docs: DataFrame, per_language: int = 400, least_times: int = 3, typical: float = 0.2,
          positions: int = 1 << 20, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageFilter:
    """Fit the filter on a random sample of about ``per_language`` documents of each language.

    An n-gram belongs to a language if the sample has it ``least_times`` and at
    ``typical`` times the rate of the language where it is most frequent. Rows
    without a language or text are ignored. Without any language, every text is
    undetermined.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {name: n for name, n in labelled.groupBy(language).count().collect()}
    languages = sorted(sizes)
    width = next((kind for kind in (np.uint8, np.uint16, np.uint32) if len(languages) <= kind().itemsize * 8), np.uint64)
    model = LanguageFilter(languages, np.zeros((max(1, -(-len(languages) // WORD_BITS)), positions), width))
    if not languages:
        return model
    draw = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, min(1_000_000, per_language * 1_000_000 // n + 1))])[F.col(language)]
    counts = gram_counts(labelled.where(draw < share), language, text).where(F.col("times") >= least_times).toPandas()
    counts["rate"] = counts["times"] / counts.groupby("language")["times"].transform("sum")
    counts = counts[counts["rate"] >= typical * counts.groupby("gram")["rate"].transform("max")]
    for name, own in counts.groupby("language"):
        model.add(own["gram"].to_numpy().view(np.uint64), languages.index(name))
    return model


def predict(text: Column | str, model: LanguageFilter) -> Column:
    """Struct of the most likely language and its corrected share of the text's n-grams (0 to 1).

    Texts without a letter, null and empty ones are ``und`` with score 0. Ties
    go to the first language in alphabetical order.
    """
    ship_python_code()
    from pyspark.sql import SparkSession

    shared = SparkSession.getActiveSession().sparkContext.broadcast((model.languages, model.masks))

    @F.arrow_udf("struct<lang:string,score:double>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, masks = shared.value
        known, hasher = LanguageFilter(languages, masks), SpanHasher(fold_case=True)
        for texts in batches:
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = [], []
            for _, data, offsets in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"])) if languages else ():
                shares = known.shares(data, offsets, hasher)
                best.append(shares.argmax(1))
                score.append(shares.max(1))
            found = lettered & bool(languages)
            names = pa.array([*languages, UNDETERMINED], pa.string())
            at = np.where(found, np.concatenate(best), len(languages)) if best else np.full(len(texts), len(languages))
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(at)), pa.array(np.where(found, np.concatenate(score), 0.0) if score else np.zeros(len(texts)))],
                ["lang", "score"])

    return label(spaced(text))


def spaced(text: Column | str) -> Column:
    """Text between two spaces, so that n-grams mark where words begin and end, also in one-word texts."""
    return F.concat(F.lit(" "), text, F.lit(" "))


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced."""
    found = docs.withColumn("lang_pred", predict(text, model))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
