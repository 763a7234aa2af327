"""Connected components of records linked, directly or transitively, by shared keys.

This is the alternating large-star and small-star method of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of edges never grows, and path lengths halve with every
iteration. Each edge points from a ``node`` to a smaller ``parent``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcart.operators.joins import lookup_join
from cabcart.workspace import ScratchDir, materialize


def find_connected_components(
    records: DataFrame, link_keys: Sequence[Column]
) -> DataFrame:
    """Return ``id`` and ``group_id``, the component's minimum ID, omitting the record with that ID.

    Two records are linked if any of the string keys is equal and not null. Records that share a key
    link to the minimum ID among them, so a hot key costs one edge per record, not one per pair.
    """
    with ScratchDir(records.sparkSession, "components") as scratch:
        edges = scratch.save(_edges_by_key(records, link_keys))
        while not _is_star_forest(edges):
            edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
        return materialize(edges.toDF("id", "group_id"), "groups")


def _edges_by_key(records: DataFrame, link_keys: Sequence[Column]) -> DataFrame:
    keyed = (
        records.select("id", F.posexplode(F.array(*link_keys)).alias("kind", "value"))
        .filter(F.col("value").isNotNull())
        .select(F.col("id").alias("node"), F.struct("kind", "value").alias("key"))
    )
    shared_keys = (
        keyed.groupBy("key")
        .agg(F.min("node").alias("parent"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    edges = lookup_join(keyed, shared_keys, "key").filter(
        F.col("node") != F.col("parent")
    )
    return edges.select("node", "parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent", "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _min_parents(edges), "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("uses") > 1)).isEmpty()
