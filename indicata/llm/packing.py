"""Training sequences that never cross documents, by powers of two.

A document's token count is written as full sequences plus a sum of smaller
powers of two, and the document is cut into pieces of these lengths, longest
first. Each piece is one sequence. Pieces of equal length form a bucket, so
every batch drawn from a bucket is rectangular without padding, and no token
attends to another document. Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.llm.buffers import VISIBLE, text_blocks
from indicata.session import ship_python_code

# What the bytes of a text are to the tokenizer's split pattern. Plain words have ASCII characters and Latin-1
# letters only: their lower case and normal form need no library. Any other character makes its whole word rare,
# and so does the vertical bar, which each special token has. 0xFF, which UTF-8 never uses, ends a text.
SPACE, LETTER, SYMBOL, SINGLE, RARE = range(5)
END = 0xFF
KINDS = np.full(256, RARE, np.uint8)
KINDS[33:127] = SYMBOL
KINDS[[*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]] = LETTER
KINDS[[ord("|"), "×".encode()[1], "÷".encode()[1]]] = RARE
KINDS[[*b"0123456789", END]] = SINGLE
KINDS[~VISIBLE] = SPACE
LOWER = np.arange(256, dtype=np.uint8)
LOWER[[*range(65, 91), *range(0x80, 0x9F)]] += 32
WORD_END = "</w>"
KEPT_PARTS = 500_000
# The library's results take about 100 bytes a token, so few are held at a time.
PARTS_AT_ONCE = 256
# Most parts of words repeat within so much text.
BYTES_AT_ONCE = 4 << 20


def word_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the split pattern makes of texts that each end in 0xFF: their bytes without white space, and where parts start.

    Plain words are in lower case and cut into runs of letters, single digits,
    runs of symbols and endings such as 's. Rare words and ends are one part each.
    """
    kind, lower = KINDS[data], LOWER[data]
    gaps = np.flatnonzero((kind == SPACE) | (data == END))
    first = np.append(0, gaps[:-1] + 1)
    rare = np.repeat(np.maximum.reduceat(kind, first) == RARE, gaps + 1 - first)
    rare[gaps] = False
    kind[rare] = RARE
    data = np.where(rare, data, lower)
    starts = kind != SPACE
    starts[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == SINGLE)
    quotes = np.flatnonzero(starts & (data == ord("'")) & (kind == SYMBOL))
    after, second = data[quotes + 1], data[np.minimum(quotes + 2, len(data) - 1)]
    short = np.isin(after, [*b"stmd"])
    long = np.isin(after, [*b"rv"]) & (second == ord("e")) | (after == ord("l")) & (second == ord("l"))
    for at, length in (quotes[short], 2), (quotes[long], 3):
        starts[at + 1] = False
        starts[at + length] |= kind[at + length] == LETTER
    seen = kind != SPACE
    return data[seen], np.flatnonzero(starts[seen])


class WordEncoder:
    """Ids of texts, each followed by ``end_id``, with each distinct part of a word encoded once.

    The tokenizer drops white space and never merges across it or across the
    parts into which it cuts words. It marks the last id of each part, so many
    parts are encoded in one call and told apart afterwards. Words with rarer
    characters go through the whole tokenizer one by one. The table of parts is
    emptied when it has grown large.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(tokenizer_file)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.parts_only = Tokenizer(self.whole.model)
        self.parts_only.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.whole.get_vocab_size(), bool)
        self.last[[i for token, i in self.whole.get_vocab().items() if token.endswith(WORD_END)]] = True
        if not self.last.any():
            raise ValueError("the tokenizer must mark the ends of words")
        self.is_rare = re.compile(b"[" + re.escape(np.flatnonzero(KINDS == RARE).astype(np.uint8).tobytes()) + b"]").search
        self.end = {bytes([END]): np.uint32(end_id).tobytes()}
        self.known = self.end.copy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit numbers. Null texts are empty."""
        kind = pa.large_binary()
        ended = pc.binary_join_element_wise(texts.cast(kind), pa.scalar(bytes([END]), kind), pa.scalar(b"", kind),
                                            null_handling="replace", null_replacement="")
        data, starts = word_parts(np.frombuffer(ended.buffers()[2], np.uint8, pc.sum(pc.binary_length(ended)).as_py()))
        parts = pa.Array.from_buffers(kind, len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        ids = pa.array(self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), kind).take(parts.indices)
        _, offsets, values = ids.buffers()
        stops = np.frombuffer(offsets, np.int64)[np.append(0, np.flatnonzero(data[starts] == END) + 1)]
        return pa.Array.from_buffers(kind, len(texts), [None, pa.py_buffer(stops), values])

    def _look_up(self, parts: list[bytes]) -> list[bytes]:
        if len(self.known) > KEPT_PARTS:
            self.known = self.end.copy()
        found = list(map(self.known.get, parts))
        plain, rare = [], []
        for part, ids in zip(parts, found):
            if ids is None:
                (rare if self.is_rare(part) else plain).append(part)
        for new, encode in (plain, self._plain_ids), (rare, self._rare_ids):
            for at in range(0, len(new), PARTS_AT_ONCE):
                some = new[at:at + PARTS_AT_ONCE]
                self.known.update(zip(some, encode(some), strict=True))
        return [ids or self.known[part] for part, ids in zip(parts, found)]

    def _plain_ids(self, parts: list[bytes]) -> list[bytes]:
        ids = np.array(self.parts_only.encode_batch_fast([b" ".join(parts).decode()], add_special_tokens=False)[0].ids, "<u4")
        stops, data = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist(), ids.tobytes()
        return [data[start:stop] for start, stop in zip([0, *stops], stops)]

    def _rare_ids(self, words: list[bytes]) -> list[bytes]:
        found = self.whole.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        return [np.array(tokens.ids, "<u4").tobytes() for tokens in found]


def token_ids(text: Column | str, tokenizer_file: str, end_id: int) -> Column:
    """A text's token ids and ``end_id``, as little-endian unsigned 32-bit numbers.

    Ids are those of the ``tokenizers`` library without added special tokens,
    for a lower-casing BPE tokenizer with word ends. A null or empty text has
    ``end_id`` alone.
    """
    ship_python_code()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Tasks fill the cores already; the library's own threads would only compete with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(tokenizer_file, end_id)
        for texts in batches:
            for rows, _, _ in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]), size=BYTES_AT_ONCE):
                yield encoder.encode(rows.column(0)).cast(pa.binary())

    return encode((F.col(text) if isinstance(text, str) else text).cast("binary"))


def binary_pieces(tokens: Column, longest: int) -> Column:
    """Cut a token count into (start, length): full sequences, then its smaller powers of two."""
    full = (tokens / longest).cast("long")
    rest = tokens % longest
    powers = [1 << k for k in reversed(range(longest.bit_length() - 1))]
    whole = F.when(full > 0, F.transform(
        F.sequence(F.lit(0).cast("long"), full - 1),
        lambda i: F.struct((i * longest).alias("start"), F.lit(longest).cast("long").alias("length"))))
    small = F.array(*[F.when(rest.bitwiseAND(F.lit(p).cast("long")) > 0, F.struct(
        (tokens - rest % (2 * p)).alias("start"), F.lit(p).cast("long").alias("length"))) for p in powers])
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    return F.concat(F.coalesce(whole, none), F.filter(small, lambda piece: piece.isNotNull()))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document into sequences whose lengths are powers of two.

    One row per piece: key, start (tokens of the document before it), length
    (which names its bucket), ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id (one piece each) and offset (0). ``longest`` must be a power
    of two. Repeated rows are packed each on its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    tokens = (docs.select(F.col(key), token_ids(text, tokenizer_file, end_id).alias("ids"))
              .withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long")))
    pieces = tokens.select(key, "ids", "doc_tokens", F.explode(binary_pieces(F.col("doc_tokens"), longest)).alias("piece"))
    return pieces.select(
        key, F.col("piece.start").alias("start"), F.col("piece.length").alias("length"),
        F.substring(F.col("ids"), (F.col("piece.start") * 4 + 1).cast("int"),
                    (F.col("piece.length") * 4).cast("int")).alias("ids"),
        "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
