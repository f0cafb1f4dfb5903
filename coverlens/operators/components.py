"""Connected components of a graph that is too large for one machine.

Every round hooks each node's larger neighbours, then its smaller ones, to the
smallest node it can see. Edges only ever shrink towards the component's smallest
node, so long chains halve instead of passing a label along one step at a time.
Each round is stored in the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.session import stored


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node that is not the smallest of its component.

    ``edges`` has two columns of one type, the ends of each edge. Edges with a null end, loops and repeated
    edges change nothing.
    """
    edges = edges.toDF("a", "b").where("a <> b")
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, state = stored(ends.distinct(), "components"), None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        current = stored(_hook_smaller(_hook_larger(current)), "components")
