"""PageRank of the graph in which two members are neighbours if they share a group."""

from __future__ import annotations

from math import ceil, log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join, union_all
from shelfspark.scratch import discard, materialize, temporary_tables

LARGE_GROUP_THRESHOLD = 64
# Maximum number of iterations between convergence checks.
_UNCHECKED_STEPS = 6


class NeighbourAggregator:
    """Sums a value over the distinct neighbours of each node, without self-joining large groups.

    A group is large if it has more than ``crowd_size`` nodes. Nodes with the same large groups
    (the ``crowds`` column) form an equivalence class. A node's neighbours in large groups are
    pre-aggregated in disjoint *parts*: its largest group, then the nodes that the second largest
    adds, and so on. Each part consists of whole classes, and its sum is shared by all nodes whose
    sorted large groups have the same prefix. Only the remaining neighbours go in an edge list.

    For a fixed set of large groups, the row count is linear in the number of nodes. It is quadratic
    in the number of classes only when nearly every node has a unique combination of large groups.
    """

    def __init__(self, members: DataFrame, crowd_size: int = LARGE_GROUP_THRESHOLD):
        group_sizes = members.groupBy("group").count().filter(F.col("count") > 1)
        members = materialize(skew_join(members, group_sizes, "group"))
        small_groups = members.filter(F.col("count") <= crowd_size)
        edges = skew_join(
            small_groups,
            small_groups.select("group", F.col("node").alias("other")),
            "group",
        )
        edges = (
            edges.filter(F.col("node") != F.col("other"))
            .select("node", "other")
            .distinct()
        )
        self.tables: dict[str, DataFrame] = {}

        if not (large_groups := members.filter(F.col("count") > crowd_size)).isEmpty():
            groups_by_size = F.sort_array(
                F.collect_list(F.struct("count", "group")), asc=False
            )["group"]
            node_groups = materialize(
                large_groups.groupBy("node").agg(groups_by_size.alias("crowds"))
            )
            self._add_parts(node_groups)
            edges = skew_join(edges, node_groups, "node", "left")
            edges = skew_join(
                edges, node_groups.toDF("other", "other_crowds"), "other", "left"
            )
            edges = edges.filter(
                ~F.arrays_overlap("crowds", "other_crowds").eqNullSafe(True)
            )
        self.tables["listed"] = materialize(edges.select("node", "other"))

    def _add_parts(self, node_groups: DataFrame) -> None:
        memberships = node_groups.select(
            "*", F.posexplode("crowds").alias("place", "group")
        ).withColumns(
            {
                "class": F.xxhash64("crowds"),
                "ahead": F.slice("crowds", 1, F.col("place")),
            }
        )
        memberships = memberships.withColumn("part", F.xxhash64("ahead", "group"))
        parts = memberships.select("part", "group", "ahead").distinct()
        classes = memberships.select("class", "group", "crowds").distinct()
        part_classes = skew_join(parts, classes, "group").filter(
            ~F.arrays_overlap("ahead", "crowds")
        )
        self.tables["homes"] = materialize(
            memberships.select("node", "class", "part", "place")
        )
        self.tables["residents"] = materialize(part_classes.select("part", "class"))

    def terms(self, values: DataFrame) -> DataFrame:
        """Map (node, value) rows to (node, value) terms that add up to each node's neighbour sum."""
        terms = [
            skew_join(self.tables["listed"], values.toDF("other", "value"), "other")
        ]
        if (node_parts := self.tables.get("homes")) is not None:
            total = F.sum("value").alias("value")
            self_values = values.join(node_parts.filter("place = 0"), "node")
            parts = skew_join(
                self.tables["residents"],
                self_values.groupBy("class").agg(total),
                "class",
            )
            terms.append(
                skew_join(node_parts, parts.groupBy("part").agg(total), "part")
            )
            terms.append(self_values.withColumn("value", -F.col("value")))
        return union_all(term.select("node", "value") for term in terms)


def pagerank(
    members: DataFrame,
    group_col: str,
    member_col: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
    crowd_size: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return (member, degree, score) for each member that has a neighbour. Scores average 1.

    Iteration stops once every score's relative error is guaranteed to be within ``tolerance``.
    Chebyshev acceleration, which suits an undirected graph, converges in about a quarter of the
    steps of plain power iteration.
    """
    members = members.select(group_col, member_col).toDF("group", "node")
    with temporary_tables(members.sparkSession) as keep:
        graph = NeighbourAggregator(members.distinct(), crowd_size)
        ones = members.select("node", F.lit(1).alias("value")).distinct()
        degrees = graph.terms(ones).groupBy("node").agg(F.sum("value").alias("degree"))
        scores = _iterate_until_converged(
            graph, degrees, damping, allowed=tolerance / (1 + tolerance)
        )
        return keep(materialize(scores.toDF(member_col, "degree", "score")))


def _iterate_until_converged(
    graph: NeighbourAggregator, degrees: DataFrame, damping: float, allowed: float
) -> DataFrame:
    """Iterate until the error bound is at most ``allowed``; return each node's degree and score."""
    state = materialize(
        degrees.withColumns({"score": F.lit(1.0), "previous": F.lit(1.0)})
    )
    convergence_rate = damping / (1 + sqrt(1 - damping**2))
    weight, num_steps = None, 1
    while True:
        for _ in range(num_steps):
            weight = _next_weight(weight, damping)
            previous_state = state
            state = materialize(_step(graph, state, damping, weight))
            discard(previous_state)
        error = _error_bound(state, damping)
        if error <= allowed:
            return state.select("node", "degree", "previous")
        num_steps = min(ceil(log(allowed / error, convergence_rate)), _UNCHECKED_STEPS)


def _error_bound(state: DataFrame, damping: float) -> float:
    """Compute a bound on the relative error of the ``previous`` scores from their residuals.

    If no residual exceeds ``(1 - damping) * (a + b * degree)``, then no score is off by more than
    ``a * exact + b * degree``. The degree term keeps high-degree nodes from prolonging the loop.
    """
    max_degree_ratio = state.select(
        F.max(F.try_divide("degree", F.abs("previous")))
    ).scalar()
    scaled_residuals = state.select(
        F.col("residual") / (1 + F.col("degree") / max_degree_ratio)
    ).toDF("share")
    return 2 * (scaled_residuals.agg(F.max("share")).first()[0] or 0.0) / (1 - damping)


def _next_weight(weight: float | None, damping: float) -> float:
    if weight is None:
        return 1.0
    return 1 / (1 - damping**2 * (0.5 if weight == 1.0 else weight / 4))


def _step(
    graph: NeighbourAggregator, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Compute the next scores, keeping the current ones as ``previous`` with their ``residual``."""
    contributions = state.select(
        "node", (F.col("score") / F.col("degree")).alias("value")
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("degree", "score", "previous")
    ]
    implied_score = (1 - damping + damping * F.sum("value")).alias("implied")
    return (
        union_all([state, graph.terms(contributions)])
        .groupBy("node")
        .agg(implied_score, *passthrough_aggs)
        .select(
            "node",
            "degree",
            (weight * F.col("implied") + (1 - weight) * F.col("previous")).alias(
                "score"
            ),
            F.col("score").alias("previous"),
            F.abs(F.col("implied") - F.col("score")).alias("residual"),
        )
    )
