"""Connected components over a node table and an edge table.

Nodes sharing a value are linked to the least node of that value's group
(a star), so a value held by many nodes adds one edge per node instead of
one per pair. Components are then found by min-label propagation with
pointer jumping: each round every node takes the least label among itself
and its neighbours, then the label of its label. Rounds are joins plus
partial aggregations; each round's labels are written to the shared folder
so that lineage stays short and a lost executor only recomputes the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlake.session import materialize


def star_edges(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Edges (src, dst) from every member of a group to the group's least member."""
    m = memberships.where(F.col(node).isNotNull() & F.col(group).isNotNull()).select(node, group).distinct()
    hubs = m.groupBy(group).agg(F.min(node).alias("__hub"))
    return (
        m.join(hubs, group)
        .where(F.col(node) != F.col("__hub"))
        .select(F.col(node).alias("src"), F.col("__hub").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """(node, component) where component is the least node of its component.

    Every node carries a label, at first itself. In each round the label at
    one end of an edge is sent to the node at the other end and to the node
    which that end's label names, so that whole chains are hooked onto each
    other at once; then each label is replaced by the label of its label.
    The number of rounds grows with the logarithm of the longest chain. The
    loop ends with the first round that changes nothing.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    both = materialize(both)
    labels = materialize(nodes.select(F.col(node).alias("node"), F.col(node).alias("label")).distinct())
    while True:
        near = labels.select(F.col("node").alias("src"), F.col("label").alias("__sent"))
        far = labels.select(F.col("node").alias("dst"), F.col("label").alias("__root"))
        sent = both.join(near, "src").groupBy("dst").agg(F.min("__sent").alias("__sent")).join(far, "dst").select(
            F.explode(F.array("dst", "__root")).alias("node"), F.col("__sent").alias("label"),
            F.lit(None).cast(labels.schema["label"].dataType).alias("__own"),
        )
        own = labels.select("node", "label", F.col("label").alias("__own"))
        least = materialize(own.unionByName(sent).groupBy("node").agg(
            F.min("label").alias("label"), F.min("__own").alias("__old")
        ))
        hop = least.select(F.col("node").alias("__l"), F.col("label").alias("__ll"))
        jumped = materialize(least.join(hop, least["label"] == hop["__l"], "left").select(
            "node", F.least("label", F.coalesce("__ll", "label")).alias("label"), "__old",
        ))
        labels = jumped.select("node", "label")
        if jumped.where("label < __old").limit(1).count() == 0:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
