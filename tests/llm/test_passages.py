"""Repeated passages: chains against all orders of matches, and planted passages."""

import random
from itertools import combinations

import pyarrow as pa

from jobscope.llm.passages import GAP_COST, SEED_WORDS, WINDOW, chains, pairs_with_passages, repeated_passages, seeds_of


def words(rng, n):
    """Random words, made up for the test."""
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(4)) for _ in range(n)]


def test_equal_passages_keep_equal_seeds():
    rng = random.Random(1)
    shared = words(rng, SEED_WORDS + WINDOW - 1)
    texts = [" ".join(words(rng, n) + shared + words(rng, m)) for n, m in ((0, 0), (7, 90), (300, 1))]
    owner, _, seed, _, _ = seeds_of(pa.array(texts + ["", "too short"]))
    found = [set(seed[owner == n].tolist()) for n in range(5)]
    assert found[0] and found[0] & found[1] & found[2] and not found[3] and not found[4]


def value(chain):
    return SEED_WORDS * len(chain) - GAP_COST * sum(c[0] - b[0] + c[1] - b[1] for b, c in zip(chain, chain[1:]))


def test_best_chain_matches_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        matches = list({(rng.randrange(60), rng.randrange(60)) for _ in range(8)})
        rising = [c for n in range(1, 9) for c in combinations(sorted(matches), n)
                  if all(p[0] < q[0] and p[1] < q[1] for p, q in zip(c, c[1:]))]
        best = max(map(value, rising))
        found = chains(matches)
        assert (value(found[0]) if found else SEED_WORDS) >= best - 1e-9


def test_planted_passages(spark):
    rng = random.Random(3)
    exact, fuzzy, short = words(rng, 60), words(rng, 120), words(rng, 30)
    docs = {i: words(rng, 200) for i in range(40)}
    for i in range(0, 10):
        docs[i][50:50] = exact
    for i in range(10, 20):
        changed = list(fuzzy)
        for at in range(5 + 3 * (i % 7), 120, 45):
            changed[at] = words(rng, 1)[0]
        del changed[40 + i]
        docs[i][i:i] = changed
    for i in range(20, 30):
        docs[i][80:80] = short
    docs[30] = docs[31]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()] + [(50, None), (51, ""), (51, "")],
                                  "doc_id long, text string")
    rows = repeated_passages(table).collect()
    assert {r.doc_id for r in rows} == {*range(1, 10), *range(11, 20), 31}
    assert {r.other_id for r in rows if r.doc_id < 10} == {0}
    assert all((r.start, r.end, r.same_words) == (50, 110, 60) for r in rows if r.doc_id < 10)
    assert all(r.end - r.start >= 100 for r in rows if 10 < r.doc_id < 20 and r.other_id == 10)
    assert [(r.start, r.end) for r in rows if r.doc_id == 31] == [(0, 200)]


def test_white_space_around_a_text_moves_no_position(spark):
    rng = random.Random(4)
    shared = words(rng, 80)
    texts = [" ".join(words(rng, 30) + shared), "\n " + " ".join(shared + words(rng, 30)) + " \n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.start, r.end, r.other_start) for r in repeated_passages(table).collect()] == [(1, 0, 80, 30)]


def test_common_phrases_in_smaller_documents_hide_no_passage(spark):
    rng = random.Random(5)
    shared = words(rng, 60)
    phrases = [words(rng, 20) + shared[at:at + 8] + words(rng, 20) for at in range(0, 56, 3) for _ in range(12)]
    rng.shuffle(phrases)
    docs = phrases + [words(rng, 40) + shared + words(rng, 40), words(rng, 10) + shared]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    rows = repeated_passages(table).collect()
    assert [(r.doc_id, r.other_id, r.start, r.end) for r in rows] == [(len(docs) - 1, len(docs) - 2, 10, 70)]


def test_changed_passages_of_50_to_70_words(spark):
    rng = random.Random(6)
    docs = []
    for n in range(400):
        shared = words(rng, 54 + n % 17)
        changed = list(shared)
        for at in rng.sample(range(2, len(shared) - 2), int(len(shared) * (0.1, 0.15, 0.19)[n % 3])):
            changed[at] = words(rng, 1)[0]
        docs += [words(rng, 50) + shared + words(rng, 50), words(rng, 20) + changed + words(rng, 90)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in repeated_passages(table).collect()}
    assert found <= {(n + 1, n) for n in range(0, 800, 2)}
    for kind, least in enumerate((0.99, 0.97, 0.9)):
        assert sum((2 * n + 1, 2 * n) in found for n in range(kind, 400, 3)) >= least * len(range(kind, 400, 3)), kind


def test_odd_rows(spark, odd_docs):
    assert {r.doc_id for r in repeated_passages(odd_docs).collect()} == set()
    assert repeated_passages(odd_docs.where("false")).count() == 0


def test_texts_travel_only_for_pairs_with_a_passage(spark):
    rng = random.Random(7)
    exact, changed, phrase = words(rng, 60), words(rng, 80), words(rng, 30)
    other = [w if n % 12 else "x" for n, w in enumerate(changed, 1)]
    docs = [words(rng, 60) + part + words(rng, 60) for part in (exact, exact, changed, other, phrase, phrase)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    pairs = spark.createDataFrame([(n + 1, n, [(60 + 12 * k, 60 + 12 * k) for k in range(2)]) for n in (0, 2, 4)],
                                  "doc_id long, other_id long, matches array<struct<at: int, other_at: int>>")
    found = pairs_with_passages(pairs, table.unionByName(table.where("doc_id = 1")))
    assert sorted((r.doc_id, r.other_id) for r in found.collect()) == [(1, 0), (3, 2)]
