"""Repeated and missing keys: every row is a document of its own."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from indicata.llm.near_duplicates import near_duplicates
from indicata.llm.repeated_passages import remove_repeats
from indicata.llm.sequence_model import score_texts

# Invented texts of 100 bytes and more.
A, B, C, D = (" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "blue", "green", "grey"))
ROWS = [(None, B), (1, A), (None, C), (1, A), (2, D), (2, B)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(key, text, len(text)) for key, text in ROWS], "doc_id long, text string, n_chars int").repartition(3)


def ordered(rows):
    return sorted(rows, key=str)


def test_passages_stay_in_one_row(docs):
    got = [(r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs).collect()]
    assert ordered(got) == ordered([(1, A), (1, ""), (2, D), (2, B), (None, ""), (None, C)])


def test_one_row_of_a_group_is_kept(docs):
    got = [(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()]
    assert ordered(got) == ordered([(1, 1, True), (1, 1, False), (2, 2, True), (2, 2, True), (None, 2, False), (None, None, True)])


def test_scores_of_each_row(docs):
    got = score_texts(docs, F.col("doc_id") == 2).collect()
    assert ordered((r.doc_id, r.held_out, r.n_tokens) for r in got) == ordered((key, key == 2, 41) for key, _ in ROWS)


def test_corpus_stages_lose_no_text(spark, docs):
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert ordered((r.doc_id, r.text) for r in cut.collect()) == ordered([(1, A), (1, ""), (2, D), (2, B), (None, ""), (None, C)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert ordered((r.doc_id, r.text) for r in kept.collect()) == ordered([(1, A), (2, D), (2, B), (None, C)])
