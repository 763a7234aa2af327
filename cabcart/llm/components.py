"""Distributed connected components using iterative hooking and shortcutting.

Every edge points from a ``node`` to a smaller ``parent``. Each iteration redirects a node's minimum
edge to its grandparent and rewrites each of its other edges to connect the two ancestors. The edge
count never grows and path lengths halve, so even long chains converge in few iterations (Liu and
Tarjan, 2019).
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabcart.operators.joins import lookup_join
from cabcart.workspace import ScratchDir


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    ``input_edges`` has two columns of the same orderable type. Self-loops, duplicate edges and null
    endpoints are allowed.
    """
    edges = scratch.save(_orient_edges(input_edges))
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        grandparents = min_parents.toDF("parent", "grandparent")
        joined = lookup_join(
            lookup_join(edges, min_parents, "node"),
            grandparents,
            "parent",
            "left",
            edges,
        )

        is_min_parent = F.col("parent") == F.col("lowest")
        observation = Observation()
        n_updates = F.count_if(~is_min_parent | F.col("grandparent").isNotNull())
        updated_edges = joined.observe(observation, n_updates.alias("moves")).select(
            F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest")),
            F.coalesce("grandparent", "parent"),
        )
        edges = scratch.save(_orient_edges(updated_edges))
        if not observation.get["moves"]:
            return min_parents.toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
