"""Connected components of a large, sparse graph with DataFrames.

Nodes are named by struct-valued labels compared by their fields (so a component is
named by its least node). Links come in as (node, value) memberships: every node
sharing a value is linked. Members of one value are joined to the value's least
member only (a star), never pairwise, so a value shared by millions of nodes adds
that many edges, not their square.

Components are found by min-label propagation with pointer jumping: every round each
node takes the least label among itself and its neighbours, then the label of its
label. Rounds stop when no label changes. Every round's labels are checkpointed
(computed once) to the shared checkpoint folder, which cuts the lineage: a lost
executor recomputes one round, not all of them.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.session import cut_lineage


def star_edges(memberships: DataFrame, node: str, value: str) -> DataFrame:
    """Edges (src, dst) from every member of a value to its least member, both ways."""
    hub = memberships.groupBy(value).agg(F.min(node).alias("_hub"))
    star = memberships.join(hub, value).where(F.col(node) != F.col("_hub"))
    both = F.explode(
        F.array(
            F.struct(F.col(node).alias("src"), F.col("_hub").alias("dst")),
            F.struct(F.col("_hub").alias("src"), F.col(node).alias("dst")),
        )
    )
    return star.select(both.alias("_e")).select("_e.src", "_e.dst")


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    node: str = "node",
) -> DataFrame:
    """(node, label) where label is the least node of the node's component.

    ``nodes`` has the column ``node``; ``edges`` has ``src`` and ``dst`` of its type.
    Each round's labels are checkpointed to the shared checkpoint folder.
    """
    loops = nodes.select(F.col(node).alias("src"), F.col(node).alias("dst"))
    edges = cut_lineage(edges.where(F.col("src") != F.col("dst")).unionByName(loops).distinct())
    labels = cut_lineage(loops.select(F.col("src").alias("node"), F.col("dst").alias("label")).distinct())
    while True:
        # Self-loops make every node offer its own label as well as its neighbours'.
        offered = edges.join(labels, edges["dst"] == labels["node"]).select(
            edges["src"].alias("node"), labels["label"].alias("label")
        )
        best = offered.groupBy("node").agg(F.min("label").alias("label"))
        parent = best.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = best.join(parent, best["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        )
        new_labels = cut_lineage(jumped)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels
