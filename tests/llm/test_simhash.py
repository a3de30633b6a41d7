"""SimHash groups against a bit-by-bit fingerprint and all pairs."""

import random

import numpy as np
import xxhash

from jobscope.llm.hamming import within
from jobscope.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(ids, near):
    label = dict(zip(range(len(ids)), ids))
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return [label[i] for i in range(len(ids))]


def made_up_docs():
    """Random texts, made up for the test, with exact copies and small edits."""
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(rng.choice([2, 5, 300]))) for _ in range(120)]
    for i in range(80):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "Changed"
        texts += [" ".join(words), texts[i].upper()]
    return texts + [None, "", " \n", "É\x85a b\x1cc  d E"]


def test_fingerprint():
    assert all(fingerprint(t) == plain_fingerprint(t) for t in made_up_docs())


def test_groups_match_all_pairs(spark):
    texts = made_up_docs()
    ids = random.Random(1).sample(range(10_000), len(texts))
    rows = near_duplicates(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    prints = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(ids)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = set(zip(ids, (f"{p:016x}" for p in prints), least_reachable(ids, near)))
    assert {tuple(r) for r in rows} == expected and len(rows) == len(ids)


def test_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 300, np.uint64)
    near = centres[rng.integers(0, 20, 1500)] ^ (np.uint64(1) << rng.integers(0, 12, 1500).astype(np.uint64))
    for points in (np.unique(np.concatenate([centres, near])), np.arange(2000, dtype=np.uint64)):
        number = {int(p): i for i, p in enumerate(points)}
        a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4)
        links = [(number[int(x)], number[int(y)]) for xs, ys in within(points, 4) for x, y in zip(xs, ys)]
        ids = list(range(len(points)))
        keep = [(x, y) for x, y in zip(a.tolist(), b.tolist()) if y < x]
        assert least_reachable(ids, links) == least_reachable(ids, keep)


def test_odd_rows(odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (4, 5, 6)} == {4}
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates(odd_docs.where("false")).count() == 0
