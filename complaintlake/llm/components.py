"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from complaintlake.llm.stages import stored


def _rewire(edges: DataFrame, small: bool) -> DataFrame:
    """One star step over edges ``(node, other)`` with ``node > other``.

    Each node finds the smallest node among its neighbours and itself.  The
    large star moves its larger neighbours there, the small star its smaller
    neighbours and the node itself.  The minimum is a partial aggregate, so a
    hub with very many neighbours is combined before the shuffle.
    """
    if small:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = near.groupBy(F.col("node").alias("hub")).agg(F.least("hub", F.min("other")).alias("root"))
    moved = near.join(least, near["node"] == least["hub"])
    if small:
        own = least.select(F.col("hub").alias("node"), F.col("root").alias("other"))
        moved = moved.select(F.col("other").alias("node"), F.col("root").alias("other")).unionByName(own)
    else:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.where("node > other").distinct()


def connected_components(spark: SparkSession, links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored.  An empty link table gives an empty result.
    """
    known = links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    ends = known.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
    edges = stored(spark, ends.where("node > other").distinct(), "components")
    state = None
    while True:
        edges = stored(spark, _rewire(_rewire(edges, small=False), small=True), "components")
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(roots)
