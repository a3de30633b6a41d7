"""The classifier chain: held-out accuracy on made-up texts, and odd rows."""

import random

import numpy as np

from jobscope.llm.toxicity import classify, drop_flagged, fit_chain, learn_chain, toxicity_chain


def made_up(n, seed):
    """Random syllables, made up for the test; toxic ones hold mild insults, bad ones runs of signs."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic, bad = rng.random() < 0.3, rng.random() < 0.3
        words = ["".join(rng.choice(["ra", "lo", "mi", "ten", "su"]) for _ in range(3)) for _ in range(rng.randrange(20, 400))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["Dunce,", "dunce", "blockhead", "zwadling", "zwadoof"]))
        for _ in range(4 * bad):
            words.insert(rng.randrange(len(words)), "%%%")
        rows.append((i, " ".join(words), int(not bad), int(toxic)))
    return rows


def test_held_out_accuracy(spark, odd_docs):
    schema = "doc_id long, text string, quality int, toxic int"
    train, test = spark.createDataFrame(made_up(600, 1), schema), spark.createDataFrame(made_up(300, 2), schema)
    labels = train.select("doc_id", "quality", "toxic").union(spark.sql("select 5L, null, null union all select null, 1, 1"))
    chain = toxicity_chain(train, labels)
    truth = {r.doc_id: (r.toxic, 1 - r.quality) for r in test.collect()}
    found = classify(test, chain).collect()
    assert len(found) == 300
    assert sum(r.toxic == bool(truth[r.doc_id][0]) for r in found) >= 0.98 * 300
    assert sum((r.low_quality_probability > 0.5) == bool(truth[r.doc_id][1]) for r in found) >= 0.95 * 300
    left = drop_flagged(test, chain)
    assert left.columns == test.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in found if not r.toxic}
    assert classify(odd_docs, chain).count() == odd_docs.count()
    assert drop_flagged(odd_docs.where("false"), chain).count() == 0


def test_later_categories_use_earlier_ones():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 2, (900, 6)).astype(np.float32)
    first = ((x[:, 0] + x[:, 1]) > 1).astype(float)
    _, links, _ = fit_chain(x, np.stack([first, first], axis=1))
    assert links[0, 1] > 0.5 and links[1, 0] == 0


def test_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert not any(r.toxic for r in classify(odd_docs, learn_chain(odd_docs, labels, ["toxic"])).collect())
