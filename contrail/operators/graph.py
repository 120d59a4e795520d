"""Iterative graph algorithms on edge tables with `source` and `target` columns.

Each algorithm runs to convergence and materializes intermediate state, which truncates lineage and
limits recomputation after an executor failure to one pass. Edges are materialized as tables so that
Spark has size statistics to choose a join strategy and can split partitions skewed by hot nodes.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from contrail.sources.scratch import checkpoint, materialize

# Number of iterations between checkpoints.
_ITERATIONS_PER_PASS = 6


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the outgoing `weight` and PageRank `score` of each `node`. Edges must be distinct.

    A node distributes its score in proportion to edge `weight`; a dangling node distributes it
    uniformly over all nodes. Iteration stops when the L1 change over a pass is below `tolerance`.

    Uniformly distributed score only rescales the fixed point. Each iteration therefore sets a score
    to 1 plus its incoming contributions, avoiding a global sum, and normalization happens last.
    """
    edges = materialize(edges)
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    nodes = materialize(endpoints.groupBy("source").agg(F.sum("weight").alias("total")))
    transitions = edges.join(nodes, "source").select(
        "source", "target", (damping * col("weight") / col("total")).alias("share")
    )
    # Add a self-loop with a null share to each node so that no iteration drops the node.
    links = materialize(transitions.union(nodes.select("source", "source", lit(None))))

    score = col("score")
    start_score = col("start")
    target_node = col("target").alias("source")
    new_score = (1 + coalesce(F.sum(score * col("share")), lit(0.0))).alias("score")
    carried_start = F.max(when(isnull("share"), start_score)).alias("start")
    scores = nodes.withColumn("score", lit(1 / (1 - damping)))
    prev_delta = None
    while True:
        scores = scores.withColumn("start", score)
        for _ in range(_ITERATIONS_PER_PASS):
            scores = (
                scores.join(links, "source")
                .groupBy(target_node)
                .agg(new_score, carried_start)
            )
        scores = materialize(scores)
        total, delta = scores.agg(
            F.sum(score), F.sum(F.abs(score - start_score))
        ).first()
        if total is None or delta < tolerance * total:
            ranks = nodes.join(scores, "source").select(
                "source", "total", score / total
            )
            return ranks.toDF("node", "weight", "score")
        if prev_delta is None:
            prev_delta = delta
        else:
            # Aitken extrapolation: deltas shrink geometrically, so two passes estimate the limit.
            ratio = min(delta / prev_delta, damping**_ITERATIONS_PER_PASS, 0.5)
            scores = scores.withColumn(
                "score", score + (score - start_score) * (ratio / (1 - ratio))
            )
            prev_delta = None


def compute_shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute the minimum `hops` from each `source` to every other reachable `target`.

    Runs a breadth-first search from all nodes at once. Each iteration expands only the frontier,
    then deduplicates the resulting pairs and anti-joins them against those already visited.
    """
    pair_cols = ["source", "target"]
    edges = materialize(edges.select(pair_cols).where("source != target").distinct())
    next_edges = edges.toDF("target", "next")
    frontier = visited = edges.withColumn("hops", lit(1))
    for hops in count(2):
        reached = (
            frontier.join(next_edges, "target")
            .select("source", "next")
            .toDF(*pair_cols)
        )
        new_pairs = (
            reached.where("source != target")
            .distinct()
            .join(visited, pair_cols, "left_anti")
        )
        frontier = materialize(new_pairs.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if hops % _ITERATIONS_PER_PASS**2 == 0:
            visited = checkpoint(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the smallest connected node.

    Each pass labels a node with the minimum-hash node among itself and its neighbours, then
    contracts nodes that share a label. Hashing shrinks any graph by a constant factor, even a long
    path. See Bögeholz et al., "In-database connected component analysis" (2020).
    """
    edge_cols = ("source", "target")
    pairs = [
        struct(col(a).alias("node"), col(b).alias("near"))
        for a in edge_cols
        for b in edge_cols
    ]
    links = materialize(edges.select(*edge_cols))
    label_history = []
    while not (label_history and links.isEmpty()):
        min_hash_label = min_by(
            "near", xxhash64("near", lit(len(label_history)))
        ).alias("label")
        labels = materialize(
            links.select(inline(array(*pairs))).groupBy("node").agg(min_hash_label)
        )
        label_history.append(labels)
        relabelled = links.join(labels.toDF("source", "a"), "source")
        relabelled = relabelled.join(labels.toDF("target", "b"), "target").where(
            "a != b"
        )
        contracted = relabelled.select(least("a", "b"), greatest("a", "b")).toDF(
            *edge_cols
        )
        links = materialize(contracted.distinct())

    def compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
        joined = earlier_labels.join(
            later_labels.toDF("label", "last"), "label", "left"
        )
        return joined.select("node", coalesce("last", "label").alias("label"))

    node_labels = materialize(reduce(compose_labels, reversed(label_history)))
    components = materialize(
        node_labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return node_labels.join(components, "label").drop("label")
