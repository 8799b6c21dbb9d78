"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction step: neighbours of each node are linked to the smallest of them.

    The large step moves the greater neighbours, the small step the smaller ones and the node
    itself.  Minima are aggregated before the join, so no neighbourhood is gathered anywhere.
    """
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    pairs = links.unionByName(back) if large else links
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    if large:
        moved = pairs.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
    else:
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for the nodes of ``links`` (two columns of one type); root is the smallest node.

    Alternates large and small star contraction until every node points at its root, which
    takes a number of rounds that grows with the logarithm of the graph's size.
    Links with a null end are ignored, and roots themselves have no row.
    """
    a, b = links.columns
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    ends = whole.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current = stored(ends.where("a <> b").distinct(), "components")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        current = stored(_star(_star(current, large=True), large=False), "components")
