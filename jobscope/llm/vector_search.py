"""Exact search for the vectors with the highest inner products.

Vectors are scaled to whole numbers, so scores are exact and ties are real.
Queries and candidates are cut into tiles; a task multiplies one tile of
queries with one tile of candidates and keeps the best of each query, and
these short lists are merged level by level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.session import saved
from jobscope.sources.tables import read_table

SCALE = 1024
BEST = 10
QUERY_EVERY = 100
QUERY_TILE = 4096
CANDIDATE_TILE = 16384
MERGED = 64  # lists of a query that are merged together


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, width``: components times 1024, rounded down; unusable vectors left out."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform(values, lambda x: F.floor(x * SCALE)).alias("vector"),
                    F.size("embedding").alias("width")))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point serves while it is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if most < 2 ** 53:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def best_of_tile(queries: pd.DataFrame, candidates: pd.DataFrame, best: int) -> pd.DataFrame:
    """The ``best`` candidates of each query within one tile, ties to smaller ids."""
    columns = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(candidates):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    matrix = np.stack(candidates["vector"].to_numpy())
    found = []
    for at in range(0, len(queries), 256):
        own = query_ids[at:at + 256]
        scores = products(np.stack(queries["vector"].iloc[at:at + 256].to_numpy()), matrix)
        for query, row in zip(own, scores):
            other = np.flatnonzero(ids != query)
            row = row[other]
            if len(row) > best:  # all that reach the last place, so that ties go by id
                top = np.flatnonzero(row >= np.partition(row, -best)[-best])
                top = top[np.argsort(-row[top], kind="stable")][:best]
            else:
                top = np.argsort(-row, kind="stable")
            found.append((np.full(len(top), query), ids[other[top]], row[top]))
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))


def tile_of(size: int, rows: int) -> tuple[Column, int]:
    """An even deal of vectors to tiles of about ``size``, and their number."""
    tiles = -(-rows // size) or 1
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(tiles)).cast("int"), tiles


def each_of(tiles: int) -> Column:
    """One row for each tile of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))


def nearest(vectors: DataFrame, is_query: Column, best: int = BEST) -> DataFrame:
    """The ``best`` other vectors of each query by inner product of whole numbers.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller
    ``vec_id``, and a query with fewer candidates gets them all. Vectors that
    are null or hold a null or non-finite component take no part, and only
    vectors of equal length are compared. All rows with the query's ``vec_id``
    count as its own; if they differ, the smallest vector is the query. Other
    repeated rows are candidates each.
    """
    usable = saved(whole_vectors(vectors), "whole-vectors")
    asked = usable.where(is_query).groupBy("vec_id").agg(F.min_by(F.struct("vector", "width"), "vector").alias("q"))
    asked = saved(asked.select("vec_id", "q.vector", "q.width"), "query-vectors")
    query_tile, query_tiles = tile_of(QUERY_TILE, asked.count())
    tile, tiles = tile_of(CANDIDATE_TILE, usable.count())
    left = asked.withColumn("query_tile", query_tile).withColumn("tile", each_of(tiles))
    right = usable.withColumn("tile", tile).withColumn("query_tile", each_of(query_tiles))
    keys = ["width", "query_tile", "tile"]

    def search(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(queries, candidates, best).assign(tile=key[2])

    lists = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score long, tile int")
    order = [F.desc("score"), "vec_id"]
    while tiles > MERGED:
        tiles = -(-tiles // MERGED)
        lists = lists.withColumn("tile", F.pmod("tile", F.lit(tiles)))
        merged = Window.partitionBy("query_id", "tile").orderBy(*order)
        lists = lists.withColumn("rank", F.row_number().over(merged)).where(F.col("rank") <= best).drop("rank")
    final = Window.partitionBy("query_id").orderBy(*order)
    return (lists.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten best matches of every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
