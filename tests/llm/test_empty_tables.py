"""Tables without rows give results without rows."""

from pyspark.sql import functions as F

from indicata.llm import language_id, sequence_model, source_divergence, top_k, url_filter


def test_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert sequence_model.score_texts(docs, F.lit(False)).count() == 0
    assert language_id.identify(docs.select("doc_id", "text"), language_id.train(docs)).count() == 0
    assert source_divergence.source_divergence(docs).count() == 0


def test_pages(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), {"com/": "allow"}).count() == 0


def test_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.top_k(vectors, vectors).count() == 0
