"""Connected components by alternating large and small stars.

Links are rows, never collected. In a large star every node hands its smallest
neighbour to its larger neighbours; in a small star it hands it to the smaller
ones. Both keep the components and pull every node towards the smallest node of
its component, so a chain of n nodes takes about log n rounds rather than n.
Members of one group (identities that list the same account) are linked to the
group's smallest member only, so a hot group costs one link per member and never
all pairs. Each round is checkpointed: the lineage does not grow, and a lost
executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import checkpoint_dir


def star_links(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Link every member of a group to the group's smallest member, as ``node, other``."""
    smallest = memberships.groupBy(group).agg(F.min(node).alias("other"))
    linked = memberships.select(node, group).join(smallest, group)
    return linked.where(F.col(node) != F.col("other")).select(F.col(node).alias("node"), "other")


def linked_components(links: DataFrame) -> DataFrame:
    """The smallest node of the component of every linked node.

    ``links`` holds pairs of different nodes in its columns ``node`` and
    ``other``, in any order. Returns ``node, label`` for every node that is not
    the smallest of its component.
    """
    checkpoint_dir(links.sparkSession)
    edges = _downwards(links).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            return edges.withColumnRenamed("other", "label")
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest node around it."""
    below = edges.groupBy("node").agg(F.min("other").alias("least"))
    hub = below.withColumnRenamed("node", "other")
    return edges.join(hub, "other", "left").select("node", F.coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node itself, to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    sides = edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return sides.where("node != other").unionByName(least.withColumnRenamed("least", "other")).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", group: str = "group"
) -> DataFrame:
    """Label every distinct node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``group``
    columns (membership of a node in a group). Returns ``node, label``.
    """
    found = linked_components(star_links(edges.distinct(), node, group)).withColumnRenamed("node", node)
    return nodes.select(node).distinct().join(found, node, "left").select(node, F.coalesce("label", node).alias("label"))
