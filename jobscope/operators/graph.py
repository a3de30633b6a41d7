"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, in any direction and with
    repeats. Returns ``node, component`` for every node that has a link to
    another node; the component's own smallest node is included.

    Alternates two steps that hang neighbours on ever smaller nodes until each
    component is a star around its smallest node. The number of steps grows
    with the logarithm of the longest path, and the loop ends only when
    nothing changes. Both sides of each join come from written tables, so
    adaptive execution can split a node with very many links.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    edges, before = _settled(edges)
    while before[0]:
        edges, _ = _settled(_hang_larger(edges))
        edges, now = _settled(_hang_smaller(edges))
        if now == before:
            break
        before = now
    roots = edges.select("lo").distinct()
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(roots.select(F.col("lo").alias("node"), F.col("lo").alias("component"))))


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with their number and a checksum of their content."""
    edges = saved(edges, "edges")
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return edges, tuple(row)


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("m")).unionByName(
        edges.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
    least = saved(both.groupBy("n").agg(F.min("m").alias("least"))
                  .select("n", F.least("n", "least").alias("least")), "least")
    return (edges.join(least, edges.lo == least.n)
            .select("hi", F.col("least").alias("lo")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = saved(edges.groupBy(F.col("hi").alias("n")).agg(F.min("lo").alias("least")), "least")
    moved = edges.join(least, edges.hi == least.n).where("lo != least").select(F.col("lo").alias("hi"), "least")
    own = least.select(F.col("n").alias("hi"), "least")
    return moved.unionByName(own).withColumnRenamed("least", "lo").distinct()
