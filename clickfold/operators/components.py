"""Connected components of an edge list, in rounds that grow with the logarithm of the longest chain.

Alternates two steps until the edges stop changing. The large-star step links
every neighbour that is larger than a node to the smallest node next to it;
the small-star step does the same for the smaller neighbours. Each step is
an aggregation and a join keyed by node. The minimum is combined before the
shuffle and written before the join, so that the join reads both sides from
shuffles and adaptive execution can split the rows of a popular node over
several tasks. The driver receives two numbers per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.sources.storage import remove_scratch, save_scratch


def _linked_to_smallest(edges: DataFrame, made: list[str]) -> DataFrame:
    """Rows (u, v, m) of a list of directed edges u -> v, with m the smallest of u and its neighbours.

    The folder of the minima is added to ``made``.
    """
    smallest, path = save_scratch(edges.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    made.append(path)
    return edges.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame, made: list[str]) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _linked_to_smallest(both, made).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v").distinct()


def _small_star(edges: DataFrame, made: list[str]) -> DataFrame:
    smallest = _linked_to_smallest(edges, made)
    own = smallest.select("u", F.col("m").alias("v"))
    others = smallest.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return own.unionByName(others).filter("u > v").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge, the component being its smallest node.

    Edges with a null end and edges from a node to itself are ignored, so a
    node without any other edge is absent; callers treat it as its own
    component. Works for any ordered type of node.
    """
    spark = edges.sparkSession
    a, b = F.col(left), F.col(right)
    current, path = save_scratch(
        edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges"
    )
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        # The second step reads its edges twice, so the first is written too.
        middle, middle_path = save_scratch(_large_star(current, made := []), "edges")
        following, new_path = save_scratch(_small_star(middle, made), "edges")
        for old in (path, middle_path, *made):
            remove_scratch(spark, old)
        current, path = following, new_path
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
