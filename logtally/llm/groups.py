"""Group near duplicates into connected components, each represented by its minimum member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.operators.graph import connected_components
from logtally.operators.skew import salted_join, salt_bitmask, with_salt


def with_component_leader(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` in the connected component of each ``node``, given edges ``(a, b)``.

    ``nodes`` must have one row per node. Only nodes with edges enter the graph computation, and very large
    components are salted to avoid skew.
    """
    connected_nodes = materialize(
        nodes.select("node", "first").join(connected_components(edges), "node"),
        "linked",
    )
    members = with_salt(connected_nodes, "node")
    components = members.groupBy("component").agg(
        F.min("first").alias("leader"), salt_bitmask()
    )
    leaders = salted_join(members, components, ["component"]).select("node", "leader")
    return nodes.join(leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )
