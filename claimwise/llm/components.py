"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.llm.staging import staged


def connect(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its smallest node.

    Every round sends each node, twice in a row, to the neighbour (or itself)
    that comes first in a random order and maps the edges along, which keeps
    what is connected connected and leaves a fraction of the nodes. Groups of any size take few
    rounds, and no task or driver holds a whole component.
    """
    edges = staged(edges.select("a", "b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        place = F.xxhash64(F.lit(len(steps)), "near")
        both = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("near")))).alias("e")).select("e.*")
        near = both.groupBy("node").agg(F.min(F.struct(place.alias("place"), "near"))["near"].alias("to"))
        near = staged(near, "nearest")
        moves = staged(near.toDF("node", "via").join(near.toDF("via", "to"), "via").select("node", "to"), "moves")
        steps.append(moves)
        edges = staged(
            edges.join(moves.toDF("a", "x"), "a").join(moves.toDF("b", "y"), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not steps:
        return edges.toDF("node", "component")
    found = steps[0].toDF("node", "root")
    for moves in steps[1:]:
        found = (found.join(moves.toDF("root", "next"), "root", "left")
                 .select("node", F.coalesce("next", "root").alias("root")))
    found = staged(found, "roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return staged(found.join(smallest, "root").select("node", "component"), "components")
