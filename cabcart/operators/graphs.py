"""PageRank and shortest paths over a table of weighted edges, using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcart.operators.sizing import fits_broadcast, spread
from cabcart.workspace import ScratchDir, materialize

_STEPS_PER_CHECKPOINT = 11


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` holds distinct rows of ``source``, ``target`` and a positive ``weight``. A dangling
    node distributes its score over all nodes. The scores sum to 1, and their L1 distance from the
    fixed point is at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )

    with ScratchDir(edges.sparkSession, "pagerank") as scratch:
        transitions = scratch.save(_transition_probabilities(scratch.save(edges)))
        initial_score = F.lit(1 / (1 - damping)).alias("score")
        scores = transitions.select(
            F.col("source").alias("node"), initial_score
        ).distinct()
        while True:
            scores = scratch.save(_run_power_iterations(scores, transitions, damping))
            delta = F.col("score") - F.col("before")
            stats = scores.agg(F.sum("score"), F.sum(F.abs(delta)), F.avg(delta))
            total, l1_delta, mean_delta = stats.first()
            if (
                total is None
                or 2 * l1_delta * damping / (1 - damping) <= tolerance * total
            ):
                normalized = (F.col("score") / F.lit(total)).alias("score")
                return materialize(scores.select("node", normalized), "pagerank")
            # The total converges slowest, so rescale the scores to cancel its drift.
            scores = scores.select(
                "node", (F.col("before") / (1 - mean_delta)).alias("score")
            )


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source, adding zero-weight self-loops so no node is dropped."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    nodes = transitions.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    return transitions.union(nodes.select("node", "node", F.lit(0.0)))


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run several power iterations, also keeping each node's score ``before`` the last one.

    The uniform contribution from teleportation and dangling nodes is fixed at 1 per node. This
    only rescales the fixed point, and avoids a global sum in every iteration.
    """
    if fits_broadcast(transitions):
        transitions = F.broadcast(transitions)
    new_score = 1 + damping * F.sum(F.col("score") * F.col("share"))
    previous_score = F.max(F.when(F.col("source") == F.col("target"), F.col("score")))
    for _ in range(_STEPS_PER_CHECKPOINT):
        contributions = scores.withColumnRenamed("node", "source").join(
            transitions, "source"
        )
        by_target = contributions.groupBy(F.col("target").alias("node"))
        scores = by_target.agg(new_score.alias("score"), previous_score.alias("before"))
    return scores


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from each ``source`` to every other reachable ``target``.

    Edges must be distinct with positive costs. Each iteration extends only the paths improved by
    the previous one, appending the best known paths, so the path length covered doubles each time.
    """
    with ScratchDir(edges.sparkSession, "paths") as scratch:
        paths = edges.select("source", "target", "cost", F.lit(True).alias("improved"))
        while not paths.filter("improved").isEmpty():
            frontier = spread(paths.filter("improved"), "source").alias("head")
            extended = frontier.join(
                paths.alias("tail"), F.col("head.target") == F.col("tail.source")
            )
            candidates = extended.filter(
                F.col("head.source") != F.col("tail.target")
            ).select(
                "head.source", "tail.target", F.expr("head.cost + tail.cost AS cost")
            )
            known = paths.select(
                "source", "target", "cost", F.col("cost").alias("known")
            )
            paths = scratch.save(
                known.unionByName(candidates, allowMissingColumns=True)
                .groupBy("source", "target")
                .agg(
                    F.min("cost").alias("cost"),
                    (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
                )
            )
        return materialize(paths.drop("improved"), "paths")
