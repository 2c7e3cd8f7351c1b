"""Iterative graph algorithms over edge tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokeflow.scaling.joins import Lookup, Spread, join_lookup
from spokeflow.sources.scratch import ScratchSpace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to `root`, the smallest node in its component.

    Root nodes are excluded from the output. Alternating large-star and small-star steps (Kiveris
    et al., 2014) shorten paths geometrically, so even long paths converge in few iterations.
    """
    scratch = ScratchSpace(input_edges.sparkSession, "components")
    edges = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = scratch.table(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(scratch.table(_large_star(edges))))
        scratch.keep_only(edges)
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    violation_flags = endpoints.groupBy("member").agg(
        F.expr("count(*) > 1 AND any(points) AS tangled")
    )
    return violation_flags.filter("tangled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its current root, if that root has one."""
    min_parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    joined = join_lookup(edges, min_parents, ["root"], "left")
    return joined.selectExpr("node", "nvl(onward, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        join_lookup(edges, min_roots, ["node"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank `score` per `node` from weighted edges (`source`, `target`, `weight`).

    Teleport and dangling-node mass is distributed uniformly over all nodes. This base score is
    derived from a metric observed while each iteration is materialized, and is passed to the next
    as a literal. High-degree nodes are salted when the scores are too large to broadcast.
    """
    scratch = ScratchSpace(edges.sparkSession, "ranks")
    edges = scratch.table(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, 0D) AS (source, weight)"
    )
    nodes = Lookup.of(endpoints.groupBy("source").agg(F.expr("sum(weight) AS outflow")))
    node_count = max(nodes.rows.count(), 1)
    share_sql = f"{damping}D * weight / outflow AS share"
    transitions = scratch.table(
        nodes.join(edges, ["source"]).selectExpr("source", "target", share_sql)
    )
    salting = (
        None
        if nodes.small
        else Spread.of(transitions.groupBy("source").count(), ["source"])
    )

    # Scores have at most one row per node, so the node table's size decides every join strategy.
    def with_scores(df: DataFrame, contributions: DataFrame) -> DataFrame:
        if salting is None:
            return df.join(F.broadcast(contributions), "source", "left")
        return salting.join(df, contributions, "left")

    contributions, base_score = (
        nodes.rows.selectExpr("source", "0D AS received"),
        1 / node_count,
    )
    for _ in range(iterations):
        contribution_sum = F.expr(
            f"sum(share * (nvl(received, 0) + {base_score!r}D)) AS received"
        )
        sums = (
            with_scores(transitions, contributions)
            .groupBy(F.col("target").alias("source"))
            .agg(contribution_sum)
        )
        observation = Observation()
        contributions = scratch.table(
            sums.observe(observation, F.expr("nvl(sum(received), 0) AS followed"))
        )
        base_score = (1 - observation.get["followed"]) / node_count
        scratch.keep_only(transitions, contributions)

    scratch.keep_only(contributions)
    return with_scores(nodes.rows, contributions).selectExpr(
        "source AS node", f"nvl(received, 0) + {base_score!r}D AS score"
    )
