"""Vector search against sorting all scores."""

import math
import random

from pyspark.sql import functions as F

from jobscope.llm import vector_search


def test_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_TILE", 5)  # many tiles, so that lists are merged twice
    monkeypatch.setattr(vector_search, "QUERY_TILE", 3)
    monkeypatch.setattr(vector_search, "MERGED", 8)
    rng = random.Random(8)
    vectors = [[rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(4)] for _ in range(400)]
    vectors[7] = vectors[8] = vectors[9] = vectors[0]
    rows = list(enumerate(vectors)) + [
        (500, None), (600, [1.0, None, 0.0, 0.0]), (601, [float("nan")] * 4), (700, [float("inf"), 0.0, 0.0, 0.0]),
        (800, [1e12, -1e3, 0.0, 0.5]), (900, [1.0, 2.0]), (901, [3.0, 4.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score)
             for r in vector_search.nearest(table, F.col("vec_id") % 100 == 0).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = {}
    for q in whole:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                            if i != q and len(v) == len(whole[q]))
            expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:10], 1)}
    assert found == expected
    assert vector_search.nearest(table.where("false"), F.lit(True)).count() == 0


def test_repeated_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest(table, F.col("vec_id") == 0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in rows) == [(0, 1, 1), (0, 2, 1)]
