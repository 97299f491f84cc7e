"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _to_smallest(neighbours: DataFrame, keep_self: bool) -> DataFrame:
    """Link every neighbour ``v`` of each node ``u`` to the smallest node around ``u``."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    joined = neighbours.join(smallest, "u")
    if keep_self:
        links = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(smallest.select("u", "m"))
    else:
        links = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return links.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of one orderable type; direction does not matter
    and repeated or self links are allowed. Returns ``(node, root)``, one row
    per node that has a link to another node; no links give no rows.

    Each pass stores its links in the shared job folder. Nodes of a component
    end as a star around its smallest node after a number of passes that grows
    with the logarithm of the component's size.
    """
    a, b = links.columns
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _to_smallest(both, keep_self=False)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = stored(_to_smallest(down, keep_self=True), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    stars = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
