"""Token operators against the tokenizer libraries, on odd texts and whole documents."""

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicata.llm import packing, piece_codec, token_counts


def test_token_counts_equal_the_library(odd_docs, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, path, limit=10).collect()}
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 10)


def test_packing_keeps_every_token_once(odd_docs, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, got = Tokenizer.from_file(path), {}
    rows = packing.pack(odd_docs, path, 2, longest=64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = got.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length <= 64 and r.length & (r.length - 1) == 0 and r.offset == 0
        ids.extend(np.frombuffer(r.ids, "<u4").tolist())
        assert len(ids) == r.start + r.length
    for i, text in enumerate(odd_texts):
        assert got[i] == library.encode(text or "", add_special_tokens=False).ids + [2]


def test_words_are_cut_as_the_library_cuts_them(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(8)
    # Made up for the test: quotes before all kinds of letters, and neighbours of the plain characters.
    signs = [*"''''''stmdrevlLSVE19.-_|~", " ", "\n", "\x1f", "\x7f", "é", "É", "Þ", "ß", "ÿ", "×", "÷", "ª", "\u0331", "H", "Ā", "İ"]
    texts = [None, "", *("".join(draw.choices(signs[:draw.choice([12, 24, len(signs)])], k=draw.randint(1, 12))) for _ in range(20000))]
    got = packing.WordEncoder(path, 2).encode(pa.array(texts)).to_pylist()
    for text, ids, tokens in zip(texts, got, library.encode_batch([text or "" for text in texts], add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokens.ids + [2], text


def test_words_of_known_parts_need_no_encoding(tokenizers_dir):
    encoder = packing.WordEncoder(os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2)
    encoder.encode(pa.array(["one two , !"]))
    known = dict(encoder.known)
    encoder.encode(pa.array([f"{a}{mark}{b}" for a in ("one", "One", "TWO") for mark in ",!" for b in ("two", "ONE", "")]))
    assert encoder.known == known and len(known) == 5


def test_pieces_equal_the_library_and_decode(odd_docs, odd_texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in piece_codec.round_trip(odd_docs, path).collect():
        ids = library.encode(odd_texts[r.doc_id] or "")
        assert (r.ids, r.decoded) == (ids, library.decode(ids))


def test_empty_tables(spark, tokenizers_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, os.path.join(tokenizers_dir, "word_bpe_49k.json"), 2).where(F.col("length") > 0).count() == 0
    assert piece_codec.round_trip(none, os.path.join(tokenizers_dir, "piece_bpe_32k.model")).count() == 0
