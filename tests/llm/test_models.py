"""Learned operators: exact parts against plain versions, the rest by held-out accuracy."""

import collections
import itertools
import math
import random
import re

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F

from indicata.llm import language_id, sequence_model, top_k, url_filter


def test_likelihood_sums_over_all_state_paths():
    draw = np.random.default_rng(0)
    start, move, emit = draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 5, 3).T
    seen = np.array([4, 0, 2, 2])
    total = sum(start[p[0]] * emit[seen[0], p[0]] * np.prod([move[a, b] * emit[o, b] for a, b, o in zip(p, p[1:], seen[1:])])
                for p in itertools.product(range(3), repeat=4))
    got = sequence_model.Model(start, move, emit).likelihood(np.r_[seen, seen[:1]], np.array([0, 4, 4, 5]))
    assert np.allclose(got, [np.log10(total), 0, np.log10((start * emit[4]).sum())])


def test_expected_counts_sum_over_all_state_paths():
    draw = np.random.default_rng(1)
    start, move, emit = draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 5, 3).T
    texts = [draw.integers(0, 5, n) for n in (7, 1, 6, 0, 3, 4)]
    starts, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in filter(len, texts):
        paths = list(itertools.product(range(3), repeat=len(text)))
        odds = np.array([start[p[0]] * emit[text[0], p[0]] * np.prod([move[a, b] * emit[o, b] for a, b, o in zip(p, p[1:], text[1:])])
                         for p in paths])
        for path, share in zip(paths, odds / odds.sum()):
            starts[path[0]] += share
            np.add.at(emits, (text, path), share)
            np.add.at(moves, (path[:-1], path[1:]), share)
    first = np.cumsum([0, *map(len, texts)])
    for stretch in (1, 2, 3, 100):
        got = sequence_model.Model(start, move, emit).expected_counts(np.concatenate(texts), first, stretch)
        for a, b in zip(got, (starts, moves, emits)):
            np.testing.assert_allclose(a, b, atol=1e-12)


def test_training_does_not_depend_on_partitions(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).alias("draw"), "text")
    tokens_of = sequence_model.count_words(texts.select("text"), 4)[0]
    one, many = (sequence_model.train(texts.repartition(n), F.col("draw"), tokens_of, rounds=3) for n in (1, 16))
    np.testing.assert_allclose(one.move, many.move, rtol=1e-6)
    np.testing.assert_allclose(one.emit, many.emit, rtol=1e-6, atol=1e-12)


def test_base_scores_equal_plain_counts(spark, odd_docs, odd_texts):
    def words(text):
        return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
                for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]

    counts = collections.Counter(w for i, text in enumerate(odd_texts) if i % 5 != 2 for w in words(text))
    total = counts.total()
    for row in sequence_model.score_texts(odd_docs, F.col("doc_id") % 5 == 2).collect():
        own = words(odd_texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(row.base_score, want, rel_tol=1e-9)


def test_scores_of_odd_texts(odd_docs, odd_texts):
    got = {r.doc_id: r for r in sequence_model.score_texts(odd_docs, F.col("doc_id") % 5 == 2).collect()}
    assert len(got) == len(odd_texts)
    assert got[0].n_tokens == got[1].n_tokens == 1
    assert all(r.score < 0 and r.base_score < 0 and 0 < r.n_known <= r.n_tokens for r in got.values())


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.train(docs.where("doc_id % 4 <> 2"))
    found = language_id.identify(docs.where("doc_id % 4 = 2"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the",)], "text string")
    rows = language_id.identify(odd, model).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in rows)


def test_more_languages_than_bits_of_a_word(spark):
    """Invented languages, each with words of its own."""
    rows = [(10 * i + j, f"l{i:03}", " ".join([f"{i:03}word", f"ab{i:03}cd"] * 3)) for i in range(130) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_id.identify(docs, language_id.train(docs))
    assert found.where("lang = lang_pred").count() == len(rows)


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "12 !?", None), (3, None, None), (4, "\u4e2d\u6587", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 4}


def test_last_training_round_counts_all_texts(spark):
    """One word stands only in texts that the starting values are drawn from."""
    texts = spark.createDataFrame([(i << 10, "early" if i < 512 else "later") for i in range(1024)], "draw long, text string")
    tokens_of, _, frequent, times = sequence_model.count_words(texts.select("text"), 4)
    model = sequence_model.train(texts, F.col("draw"), tokens_of)
    assert sorted(times) == [512, 512]
    assert all(model.emit[kind].max() > 0.2 for kind in np.flatnonzero(tokens_of))


def test_url_rules_and_missing_addresses(spark):
    rules = {"com/": "allow", "example.com/en/": "block"}
    urls = ["http://A.example.com/en/1?x=1", "http://example.com/fr", "http://badexample.com/en/", "http://x.org/en/#a?b", "http://x.com", "nothing", None]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.example.com", "/en/1", "example.com/en/"), ("example.com", "/fr", "com/"), ("badexample.com", "/en/", "com/"),
        ("x.org", "/en/", None), ("x.com", "", None), ("", "", None), ("", "", None)]
    assert [r.verdict for r in rows[:3]] == ["block", "allow", "allow"] and {r.verdict for r in rows} <= {"allow", "block"}


def test_url_rules_equal_plain_parsing(spark):
    """Invented addresses, most of them malformed."""
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    parts = ["http", "://", "://", "www.", "EXAMPLE.com", "example.com", "a.net", "net", ".", "/", "/en/", "/es/", "?", "#", "\n", "\u00c9", "x"]
    draw = random.Random(2)
    urls = ["".join(draw.choices(parts, k=draw.randint(0, 7))) for _ in range(2000)]

    def parse(url):
        _, found, rest = url.partition("://")
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith(r[r.index("/"):])]
        return host, path, max(fits, key=len, default=None)

    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in got} == {i: parse(url) for i, url in enumerate(urls)}
    assert all(r.verdict == rules[r.rule] for r in got if r.rule)


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-9, 9, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1, None] * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_k.top_k(frame, frame.where("vec_id % 50 = 0"), 5, block=64, query_block=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((i, int(vectors[i] @ vectors[q])) for i in range(300) if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 300, 50)}
    assert got == want
