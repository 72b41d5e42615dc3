"""De-duplication against brute force on small tables that the tests build."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indicata.llm.components import smallest_reachable
from indicata.llm.embedding_duplicates import embedding_duplicates
from indicata.llm.near_duplicates import near_duplicates, regions, signatures
from indicata.llm.repeated_passages import remove_repeats


def groups(links, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def copied_texts():
    """Invented word salad with exact copies, near copies, shared lines and odd rows."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    line = " ".join(draw.choices(words, k=40))
    texts = [None, "", "one", "One", "one two", " \n ", "x" * 700, "é" * 150]
    for _ in range(25):
        text = draw.choices(words, k=draw.randint(5, 120))
        texts.append(" ".join(text))
        for _ in range(draw.randint(0, 4)):
            near = list(text)
            for _ in range(draw.randint(0, 2)):
                near[draw.randrange(len(near))] = draw.choice(words)
            texts.append(" ".join(near) + draw.choice(["", "\n" + line]))
    return texts


@pytest.fixture(scope="module")
def copies(spark):
    texts = copied_texts()
    return texts, spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int").repartition(4)


def test_near_duplicates(copies):
    texts, docs = copies
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = groups(links, range(len(sets)))
    got = {r.doc_id: r for r in near_duplicates(docs, words=4).collect()}
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_crowded_regions_lose_no_document(spark):
    """Every copy has an edit of its own, and all pairs share over 80% of their shingles."""
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join([*words[:i % 80], f"edit{i}", *words[i % 80 + 1:]]) for i in range(3000)]
    signed = signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, "doc_id", "text").checkpoint()
    links = [(r.first, r.id) for region in regions(signed, most=60)
             for r in region.withColumn("first", F.min("id").over(Window.partitionBy("region"))).select("first", "id").collect()]
    assert {i for link in links for i in link} == set(range(3000))
    assert set(groups(links, range(3000)).values()) == {0}


def test_pairs_within_a_crowd_are_found(spark):
    """Invented pages of one template: pairs share 82% of their shingles, all others 75%."""
    own = lambda name, n: " ".join(f"{name}w{i}" for i in range(n))
    texts = [f"{own('template', 400)} {own(f'pair{i // 2}', 20)} {own(f'page{i}', 40)}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = near_duplicates(docs, words=4, region_rows=50).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i in range(600)}


def test_repeated_passages(copies):
    texts, docs = copies
    got, seen = {r.doc_id: r for r in remove_repeats(docs, 100).collect()}, set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            gone[at:at + 100] |= raw[at:at + 100] in seen
            seen.add(raw[at:at + 100])
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(raw), gone.sum(), spans)
        assert bytes(got[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()


def test_embedding_duplicates(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + draw.normal(size=8) * 0.12).tolist(), i % 3 if i % 17 else None) for i in range(240)]
    vectors += [(240, vectors[5][1], 2), (241, None, 1), (242, [0.0] * 8, 1), (243, [1.0, None] * 4, 1), (244, [float("nan")] * 8, 1),
                (245, [], 1), (246, [1.0, 2.0], 1)]
    usable = {i: (np.array(x) / np.linalg.norm(x), label) for i, x, label in vectors if label is not None and (i < 241 or i == 246)}
    links = [(a, b) for a, (x, k) in usable.items() for b, (y, m) in usable.items() if a != b and k == m and len(x) == len(y) and x @ y >= 0.98]
    root = groups(links, [v[0] for v in vectors])
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(frame, cell_rows=20, block=16).collect()}
    assert links and got == {i: (sum(a == i for a, _ in links), root[i], root[i] == i) for i, _, _ in vectors}


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 90), (None, 3)]
    got = {r.id: r.component_id for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert remove_repeats(docs).count() == 0
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
