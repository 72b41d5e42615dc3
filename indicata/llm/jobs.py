"""The operators over whole tables, as jobs of (session, folder of tables).

Jobs report sizes and digests in place of texts and ids, so that results of two
runs can be compared at any size. Tokenizer files are read from the folder in
``tokenizers``, by default the one that the environment variable TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import (embedding_duplicates, embedding_whitening, language_id, near_duplicates, packing, piece_codec,
                          repeated_passages, sequence_model, source_divergence, token_counts, top_k, url_filter)
from indicata.sources.tables import read_table

URL_RULES = {"com/": url_filter.ALLOW, "example.com/en/": url_filter.BLOCK, "www.example.com/en/": url_filter.ALLOW,
             "net/es/": url_filter.BLOCK, "net/fr/": url_filter.BLOCK}
QUERY_EVERY = 50


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of each document, learned from six of seven folds."""
    return sequence_model.score_texts(read_table(spark, tables, "documents"), fold("doc_id", 7) == 2)


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated 100-byte passages takes from each document."""
    cut = repeated_passages.remove_repeats(read_table(spark, tables, "documents"), 100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of nearly equal vectors of the same label, and which vector represents each."""
    return embedding_duplicates.embedding_duplicates(read_table(spark, tables, "embeddings"), 0.98)


def piece_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Each document encoded to pieces and decoded again."""
    coded = piece_codec.round_trip(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to crawl or skip by their address."""
    return url_filter.judge(read_table(spark, tables, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document cut into training sequences of up to 4096 tokens."""
    return digests(packing.pack(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), 2))


def digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", top_k.quantize("embedding").alias("vector"))
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), 5)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"), words=4, percent=80)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    docs = read_table(spark, tables, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_word_use(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words are from those of the other sources, and which words set it apart."""
    return source_divergence.source_divergence(read_table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the eight directions in which the vectors vary most."""
    return embedding_whitening.whiten(read_table(spark, tables, "embeddings"))
