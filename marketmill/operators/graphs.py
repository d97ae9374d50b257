"""Graph algorithms built on iterative joins. Each pass is materialized to the shared folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.operators.joins import null_safe_join
from marketmill.session import materialize

# More pointer jumps mean more joins per pass, but fewer passes to materialize.
JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame, scope_keys: Sequence[str] = ()) -> DataFrame:
    """Return ``root`` and ``depth`` for every ``node`` that has a ``parent`` and reaches a root.

    Nodes in or leading into a cycle are excluded. Node IDs are scoped by ``scope_keys``.
    Pointer jumping multiplies the distance covered in each pass. If a pass resolves no nodes,
    all remaining nodes are cyclic.
    """
    unresolved = edges.selectExpr(
        *scope_keys, "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    resolved = unresolved.filter("arrived")
    while True:
        pointers = resolved.unionByName(unresolved).select(
            *scope_keys,
            F.col("node").alias("root"),
            F.struct("root", "depth", "arrived").alias("next"),
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = null_safe_join(
                unresolved, pointers, [*scope_keys, "root"], "left"
            ).selectExpr(
                *scope_keys,
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.arrived, true) AS arrived",
            )
        updated = materialize(unresolved)
        newly_resolved = updated.filter("arrived")
        unresolved = updated.filter("NOT arrived")
        resolved = resolved.unionByName(newly_resolved)
        if unresolved.isEmpty() or newly_resolved.isEmpty():
            return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the graph with edges (``a``, ``b``).

    A component is labelled by its smallest node, which is itself omitted from the result.
    Each pass links nodes to their smallest neighbour and contracts the resulting trees into
    their roots. The number of passes is logarithmic in the size of the graph.
    """
    assignments = edges.selectExpr("a AS node", "b AS root").filter("false")
    while True:
        edges = materialize(
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return materialize(assignments).withColumnRenamed("root", "component")
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        assignments = _relabel_nodes(assignments, "root", roots).unionByName(roots)
        edges = _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = null_safe_join(df, roots.toDF(column, "_new_name"), [column], "left")
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Compute weighted PageRank over the edges (``source``, ``target``, ``weight``).

    Returns each ``node`` with its ``in_weight``, ``out_weight`` and ``score``. The scores sum
    to 1 and are within about ``tolerance`` of the fixed point in L1 distance.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, came, went)"
        )
        .groupBy("node")
        .agg(F.sum("came").alias("in_weight"), F.sum("went").alias("out_weight"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    transitions = materialize(_moves(edges, nodes, uniform_prob))
    teleport_prob = F.when(F.col("node").isNull(), 0.0).otherwise(
        (1 - damping) * uniform_prob
    )

    scores = nodes.select("node", F.lit(uniform_prob).alias("score")).unionByName(
        edges.sparkSession.range(1).selectExpr("NULL AS node", "0D AS score")
    )
    contraction, error = damping**steps_per_pass, 2.0
    while error > tolerance:
        previous_scores = scores
        for _ in range(steps_per_pass):
            scores = (
                null_safe_join(
                    transitions, scores.withColumnRenamed("node", "source"), ["source"]
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
                .select(
                    "node", (teleport_prob + damping * F.col("received")).alias("score")
                )
            )
        scores = materialize(scores)
        error = contraction * min(
            error, _l1_distance(previous_scores, scores) / (1 - contraction)
        )

    ranked = nodes.join(scores, "node")
    total = ranked.agg(F.sum("score")).first()[0]
    return ranked.withColumn("score", F.col("score") / F.lit(total))


def _moves(edges: DataFrame, nodes: DataFrame, uniform_prob: float) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``.

    Dangling nodes link to a virtual node with a null ID, which distributes its score uniformly.
    This only rescales the other scores and avoids a global sum in every iteration.
    """
    sources = nodes.select(F.col("node").alias("source"), "out_weight")
    transition_dfs = [
        null_safe_join(edges, sources, ["source"]).selectExpr(
            "source", "target", "weight / out_weight"
        ),
        nodes.filter("out_weight = 0").selectExpr("node", "NULL", "1D"),
        nodes.select(F.lit(None), "node", F.lit(uniform_prob)),
        edges.sparkSession.range(1).selectExpr("NULL", "NULL", "0D"),
    ]
    return reduce(DataFrame.union, transition_dfs).toDF("source", "target", "share")


def _l1_distance(previous_scores: DataFrame, scores: DataFrame) -> float:
    signed_scores = scores.unionByName(
        previous_scores.withColumn("score", -F.col("score"))
    )
    deltas = signed_scores.groupBy("node").agg(F.abs(F.sum("score")).alias("change"))
    return deltas.agg(F.sum("change")).first()[0]
