"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes are linked when they share a hub (for example account codes sharing a
description).  Nodes with one label form a group.  In each round every group
finds the smallest label among all groups that share a hub with any of its
members, then takes that group's own finding, so chains shorten from all sides
at once and the rounds grow with the logarithm of a chain's length.  Labels only
decrease and always name a node of the same component; when no group finds a
smaller one, every node carries its component's smallest node.  Each round's
labels are written to the shared work folder, which keeps lineage short and lets
a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored


def connected_components(edges: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """(node, component) for every node of ``edges``, component being the
    smallest node linked to it directly or through a chain of shared hubs."""
    named = edges.select(F.col(node).alias("node"), F.col(hub).alias("hub"))
    links = stored(named.where(F.col("node").isNotNull() & F.col("hub").isNotNull()).distinct(), "links")
    labels = links.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        labelled = links.join(labels, "node").select("hub", "label")
        nearest = labelled.groupBy("hub").agg(F.min("label").alias("seen"))
        found = stored(labelled.join(nearest, "hub").groupBy("label").agg(F.min("seen").alias("seen")), "nearest")
        if found.where("seen < label").isEmpty():
            return labels.withColumnRenamed("label", "component")
        onward = found.select(F.col("label").alias("seen"), F.col("seen").alias("next"))
        moves = found.join(onward, "seen").select("label", "next")
        labels = stored(labels.join(moves, "label").select("node", F.col("next").alias("label")), "labels")


def code_description_groups(pairs: DataFrame, code: str, description: str) -> DataFrame:
    """Codes linked through shared descriptions, directly or in chains.

    One row per code appearing in a (code, description) pair with both
    non-null: group_id (smallest code of its group), group_size (codes in the
    group) and description_count (distinct descriptions of the group).
    """
    links = pairs.where(F.col(code).isNotNull() & F.col(description).isNotNull()).select(
        F.col(code).alias("node"), F.col(description).alias("hub")
    ).distinct()
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    descriptions = (
        links.join(components, "node")
        .select("component", "hub")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("description_count"))
    )
    return (
        components.join(sizes, "component")
        .join(descriptions, "component")
        .select(
            F.col("node").alias(code),
            F.col("component").alias("group_id"),
            "group_size",
            "description_count",
        )
    )
