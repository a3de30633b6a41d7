"""Connected components against a plain union-find."""

import random

from jobscope.operators.graph import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    found = {r.node: r.component for r in rows}
    assert len(found) == len(rows)
    return found


def test_random_graph(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    assert components(spark, pairs) == union_find(pairs)


def test_long_chain_is_one_component(spark):
    order = list(range(1500))
    random.Random(3).shuffle(order)
    pairs = list(zip(order, order[1:]))
    assert set(components(spark, pairs).values()) == {0}


def test_no_links(spark):
    assert components(spark, []) == {}
    assert components(spark, [(4, 4)]) == {}
