"""Source divergence against plain counting with Python's whole numbers."""

import re
from collections import Counter

import pytest

from jobscope.llm.source_divergence import source_divergence


def by_counting(rows, least=3, top=200):
    terms = [(r.lang or "", r.source or "", Counter(
        re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))) for r in rows]
    found = []
    for lang in {t[0] for t in terms}:
        docs = Counter(w for a, _, c in terms if a == lang for w in c)
        kept = {w for w, n in docs.items() if n >= least}
        groups = {s: Counter() for a, s, _ in terms if a == lang}
        for a, s, c in terms:
            if a == lang:
                groups[s].update({w: n for w, n in c.items() if w in kept})

        def rates(counts):
            total = sum(counts.values()) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        whole, rate = rates(sum(groups.values(), Counter())), {s: rates(c) for s, c in groups.items()}
        for s, p in rate.items():
            pair = [(o, sum((p[w] - q[w]) ** 2 // q[w] for w in kept)) for o, q in rate.items() if o != s]
            term = [(w, (p[w] - whole[w]) ** 2 // whole[w]) for w in kept if groups[s][w] and p[w] > whole[w]]
            for part, items, most in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("top", [200, 3])
def test_equals_counting(spark, sf001, top):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert sorted(map(tuple, source_divergence(docs, top_terms=top).collect())) == by_counting(docs.collect(), top=top)


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "if(doc_id < 8, kept, null) as lang", "1 as p", "2 as term")
    found = source_divergence(docs, least_documents=2)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == by_counting(docs.collect(), least=2)
    assert source_divergence(docs.where("false")).count() == 0
    empty = spark.createDataFrame([("a", "x", None), ("a", "y", "1 2"), ("b", None, "")], "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence(empty).collect())) == [("a", "x", "pair", "y", 0, 1), ("a", "y", "pair", "x", 0, 1)]
