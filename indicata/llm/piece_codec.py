"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A merge never crosses from one word to the next, so texts are cut into words
(leading spaces included) and each distinct word is encoded once per task. All
new words form one flat array of symbols. In every round each word finds the
best piece that two neighbouring symbols can form, its leftmost places are
merged in all words at once, and the array is compacted. A word leaves when no
pair is left.

Merging several places of a word in one round gives what one merge at a time
gives only while no merge creates a pair that should go first. The rounds check
this, and leave the places behind such a pair for later.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.buffers import text_blocks
from indicata.session import ship_python_code

SPACE = "▁"
KEPT_WORDS = 200_000
NO_PAIR = np.iinfo(np.int32).max


class PieceTable:
    """Pieces of a model and, for every pair that forms a piece, that piece and its rank."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.size = size
        self.byte_id = np.zeros(256, np.int32)
        self.texts = [b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for i in range(size):
            if model.is_byte(i):
                value = int(names[i][3:5], 16)
                self.byte_id[value], self.texts[i] = i, bytes([value])
        pieces = {name: i for i, name in enumerate(names) if not special[i]}
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        if any(SPACE in name.lstrip(SPACE) for name in pieces):
            raise ValueError("the model has pieces that span words")
        single = sorted((ord(name), i) for name, i in pieces.items() if len(name) == 1)
        self.characters = np.array([c for c, _ in single], np.int64)
        self.character_ids = np.array([i for _, i in single], np.int32)
        pairs = sorted((pieces[name[:cut]] * size + pieces[name[cut:]], i) for name, i in pieces.items()
                       for cut in range(1, len(name)) if name[:cut] in pieces and name[cut:] in pieces)
        self.pairs = np.array([key for key, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int32)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Piece ids of characters; -1 - code for those that the model lacks."""
        at = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        return np.where(self.characters[at] == codes, self.character_ids[at], -1 - codes)

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair forms, and its rank (NO_PAIR if none)."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        piece = self.merged[at]
        return piece, np.where(found, self.rank[piece], NO_PAIR)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit numbers. Words are not empty and have spaces only in front."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_words = [], []
        symbol = self.symbols(codes)
        piece, rank = self._pairs(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat(rank, first)
            live = np.repeat(best < NO_PAIR, length)
            if not live.all():
                done_symbols.append(symbol[~live])
                done_words.append(word[~live])
                symbol, word, piece, rank = symbol[live], word[live], piece[live], rank[live]
                length, best = length[best < NO_PAIR], best[best < NO_PAIR]
                if not len(symbol):
                    break
            hit = self._merges(symbol, word, piece, rank, np.repeat(best, length))
            symbol[hit] = piece[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            symbol, word, piece, rank = symbol[keep], word[keep], piece[keep], rank[keep]
            changed = np.r_[at[at > 0] - 1, at]
            piece[changed], rank[changed] = self._pairs(symbol, word, changed)
        return self._by_word(np.concatenate([np.zeros(0, np.int64), *done_symbols]),
                             np.concatenate([np.zeros(0, np.int64), *done_words]), len(words))

    def _pairs(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and rank of the pairs that start at the given places."""
        after = np.minimum(at + 1, len(symbol) - 1)
        piece, rank = self.join(symbol[at], symbol[after])
        rank[(word[at] != word[after]) | (after == at)] = NO_PAIR
        return piece, rank

    def _merges(self, symbol: np.ndarray, word: np.ndarray, piece: np.ndarray, rank: np.ndarray,
                best: np.ndarray) -> np.ndarray:
        """Places to merge now: the leftmost best pairs, up to one that creates a better pair."""
        hit = np.flatnonzero(rank == best)
        run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
        hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
        if len(hit) < 2 or not (word[hit[1:]] == word[hit[:-1]]).any():
            return hit
        merged, own, last = piece[hit].astype(np.int64), best[hit], len(symbol) - 1
        before, after = np.maximum(hit - 1, 0), np.minimum(hit + 2, last)
        left = symbol[before]
        joined = np.flatnonzero(np.diff(hit) == 2) + 1
        left[joined] = merged[joined - 1]
        earlier = np.where((hit > 0) & (word[before] == word[hit]), self.join(left, merged)[1], NO_PAIR)
        later = np.where((hit + 2 <= last) & (word[after] == word[hit]), self.join(merged, symbol[after])[1], NO_PAIR)
        stop = np.minimum(earlier, later) <= own
        passed = np.cumsum(stop) - stop
        first = np.flatnonzero(np.r_[True, word[hit[1:]] != word[hit[:-1]]])
        return hit[passed == np.repeat(passed[first], np.diff(np.r_[first, len(hit)]))]

    def _by_word(self, symbol: np.ndarray, word: np.ndarray, words: int) -> list[bytes]:
        """Ids in word order, with characters that the model lacks as their UTF-8 bytes."""
        order = np.argsort(word, kind="stable")
        symbol, word = symbol[order], word[order]
        code = -1 - symbol
        width = np.where(symbol >= 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
        ids = np.repeat(symbol, width)
        lacking = np.flatnonzero(symbol < 0)
        if len(lacking):
            data = "".join(map(chr, code[lacking])).encode("utf-8", "surrogatepass")
            ids[np.repeat(symbol < 0, width)] = self.byte_id[np.frombuffer(data, np.uint8)]
        ends = np.cumsum(np.bincount(word, width, words).astype(np.int64))
        data, ends = ids.astype("<i4").tobytes(), (4 * ends).tolist()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


class PieceCodec:
    """Encodes and decodes texts, each distinct word once until KEPT_WORDS are known."""

    def __init__(self, model_file: str):
        self.table, self.known = PieceTable(model_file), {}
        self.split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = [word for word in set().union(*words) if word not in self.known]
        if new:
            self.known.update(zip(new, self.table.encode_words(new)))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, own)), "<i4") for own in words]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.texts.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


def round_trip(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text and decode it again: key, ids, decoded.

    Ids are those of the sentencepiece library without begin or end ids, for a
    BPE model with byte fallback whose file every executor can read. Decoding
    joins the pieces, reads byte pieces as UTF-8 (with replacement characters
    where they are none) and drops the added first space. Null and empty texts
    have no ids and decode to an empty text. Repeated rows are coded each on its own.
    """
    ship_python_code()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for batch in batches:
            for rows, _, _ in text_blocks(batch):
                ids = codec.encode(rows.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(map(codec.decode, ids), pa.string())], ["key", "ids", "decoded"])

    rows = docs.select(F.col(key).alias("key"), F.col(text))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(code, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
