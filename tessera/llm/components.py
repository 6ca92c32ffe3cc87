"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.shared import written


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node it is connected to, itself left out) for edges `a`, `b`.

    In each round every node moves to its smallest neighbour and the edges follow, so
    the graph shrinks until no edge is left.  Node numbers should be hashes: then a
    few rounds do, whatever the shape.  Nothing is collected.
    """
    edges = written(_tidy(edges), "edges")
    moves = []
    while not edges.isEmpty():
        step = written(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to")), "moves")
        moves.append(step)
        moved = edges
        for end in ("a", "b"):
            moved = (moved.join(step.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("to", end)).drop("to"))
        edges = written(_tidy(moved), "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop().select("node", F.col("to").alias("root"))
    for step in reversed(moves):
        onward = step.join(roots.select(F.col("node").alias("to"), "root"), "to", "left").select("node", F.coalesce("root", "to").alias("root"))
        roots = written(onward.unionByName(roots.join(step, "node", "left_anti")), "roots")
    return roots


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller to the larger node, without loops."""
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
