"""Word use of sources against a plain version."""

import random
import re
from collections import Counter

from indicata.llm.source_divergence import source_divergence

TERM = "[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Invented terms of all packed and unpacked lengths, some alike in their first bytes.
TERMS = ["a", "B", "abcdefgh", "abcdefghi", "abcdefghij" * 2, "abcdefghij" * 2 + "x", "é", "日本語", "x" * 400, "ÄÖ", "zz", "Zz"]


def folded(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain(rows, least, top):
    out = set()
    for lang in {r[1] or "" for r in rows}:
        own = [(source or "", re.findall(TERM, folded(text))) for text, name, source in rows if (name or "") == lang]
        seen = Counter(term for _, terms in own for term in set(terms))
        kept = [term for term in seen if seen[term] >= least]

        def share(times):
            total = sum(times[term] for term in kept)
            return [1 + 10**9 * (times[term] + 1) // (total + len(kept)) for term in kept]

        times = {source: Counter(t for s, terms in own if s == source for t in terms) for source, _ in own}
        usual = share(Counter(t for _, terms in own for t in terms))
        for source, count in times.items():
            p = share(count)
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, share(times[o]))), o) for o in times if o != source]
            terms = [(-((a - b) ** 2 // b), t) for a, b, t in zip(p, usual, kept) if count[t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_plain_version(spark):
    draw = random.Random(6)
    rows = [(" 1-".join(draw.choices(TERMS[i % 3:], k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "", None, "s3"]))
            for i in range(120)]
    rows += [(None, "en", "s4"), ("", "fr", "s1"), ("once", "fr", "s2"), *[rows[0]] * 3]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, term int, times int").repartition(4)
    got = source_divergence(docs, top=5).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 3, 5)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
