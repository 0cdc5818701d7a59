"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import written

ROUNDS_BY_ID = 3


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, same type).

    A component is named after its smallest node. In each round every node
    moves to its first neighbour, then edges are drawn between the places
    moved to. "First" means smallest at the start, which settles stars at once,
    then smallest hash, so that long chains shrink by a constant factor too.
    """
    edges = written(edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    places, number = None, 0
    while places is None or not edges.isEmpty():
        def rank(node: Column) -> Column:
            order = node if number < ROUNDS_BY_ID else F.xxhash64(node)
            return F.struct(order.alias("order"), node.alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = written(both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("near")).select(
            F.col("a").alias("place"), F.least("near", rank(F.col("a")))["node"].alias("to")), "moves")
        if places is None:
            places = moves.withColumnRenamed("place", "node")
        else:
            onward = moves.withColumnRenamed("to", "next")
            places = written(places.join(onward, F.col("to") == F.col("place"), "left").select(
                "node", F.coalesce("next", "to").alias("to")), "places")
        for end in ("a", "b"):
            edges = edges.join(moves, F.col(end) == F.col("place")).drop("place", end).withColumnRenamed("to", end)
        edges = written(edges.filter("a != b").select("a", "b").distinct(), "edges")
        number += 1
    names = written(places.groupBy("to").agg(F.min("node").alias("component")), "component-names").withColumnRenamed("to", "at")
    return places.join(names, F.col("to") == F.col("at")).select("node", "component")
