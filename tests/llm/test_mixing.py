"""Mixing: permutations, targets by repeated resharing, and words taken near the targets."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from jobscope.llm.mixing import mix_documents, permuted, source_targets, words_taken


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, spare = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    open_ = list(names)
    while spare > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += spare * weight[s] / total
        spare = sum(max(0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = [s for s in open_ if target[s] < most * sizes[s]]
    return target


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        rows = spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(4)).alias("p")).collect()
        assert sorted(r.p for r in rows) == list(range(n))


def test_targets_match_resharing(spark):
    rng = random.Random(2)
    sizes = {f"s{i}": rng.randrange(1, 5000) for i in range(17)} | {None: 900, "": 30, "big": 60000}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = reshared(sizes)
    assert len(rows) == len(sizes)
    assert all(abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target) for r in rows)


def make_docs(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice("ab cd ef".split()) for _ in range(rng.randrange(0, 900))),
             rng.choice(["x", "x", "x", "y", "z", None])) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_taken_is_near_target_and_bounded(spark):
    docs = make_docs(spark)
    rows = words_taken(docs).collect()
    assert len(rows) == 300
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] += r.taken
    for (size, target), n in taken.items():
        assert abs(n - target) <= 256
    assert sorted(rows) == sorted(words_taken(docs).collect())


def test_mixed_documents_hold_the_taken_words(spark):
    docs = make_docs(spark)
    taken = {r.doc_id: r.taken for r in words_taken(docs).collect() if r.taken}
    texts = {r.doc_id: r.text.split() for r in docs.collect()}
    words = Counter()
    for r in mix_documents(docs).collect():
        found = re.findall(r"\S+", r.text)
        words[r.doc_id] += len(found)
        rest = iter(texts[r.doc_id])
        assert all(w in rest for w in found)  # in order
    assert words == taken


def test_odd_rows(odd_docs):
    rows = words_taken(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mix_documents(odd_docs).columns == odd_docs.columns
    names = "spans", "whole", "row", "uses", "taken_id", "text_hash", "size", "low"
    clashing = odd_docs.select("*", *[F.lit(7).alias(c) for c in names])
    mixed = mix_documents(clashing)
    assert mixed.columns == clashing.columns
    assert sorted(map(str, mixed.select(odd_docs.columns).collect())) == sorted(map(str, mix_documents(odd_docs).collect()))
    assert mixed.where("spans = 7 and whole = 7 and row = 7").count() == mixed.count() > 0
    assert words_taken(odd_docs.where("false")).count() == 0
    assert mix_documents(odd_docs.where("false")).count() == 0
