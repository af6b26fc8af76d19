"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize_numbers


def _nearest(links: DataFrame) -> DataFrame:
    """Add to every link (node, other) the smallest id among the node and its others, as ``least``."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(least, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest one; links may repeat."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _nearest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    found = _nearest(links)
    up = found.select("node", F.col("least").alias("other"))
    across = found.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return up.unionByName(across).distinct()


def _all_on_roots(links: DataFrame) -> bool:
    """Whether each node has a single link, to one that has none itself."""
    ends = F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("up")), F.struct(F.col("other").alias("id"), F.lit(0).alias("up"))))
    roles = links.select(ends.alias("end")).groupBy("end.id").agg((F.sum("end.up") + F.max(1 - F.col("end.up"))).alias("roles"))
    return (roles.agg(F.max("roles")).first()[0] or 0) <= 1


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: rows of (node, component), the smallest node reachable.

    ``links`` has two id columns, in any order and direction; links of a node
    with itself and null ids are ignored. Large-star and small-star steps
    alternate until every node hangs on its component's smallest one.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    current = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    current = materialize_numbers(current, "component_links")
    while not _all_on_roots(current):
        current = materialize_numbers(_small_star(_large_star(current)), "component_links")
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionByName(roots)
