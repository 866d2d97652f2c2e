"""Test the generic operators against brute-force results, with data spanning partition boundaries."""

import random
from itertools import combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.operators import graph, ordering, pairs
from shelfspark.operators.division import divide
from shelfspark.operators.joins import not_in
from shelfspark.operators.pagerank import pagerank
from shelfspark.operators.winners import deduplicate_new_rows
from tests.helpers import assert_same_rows, make_df

MEMBERS_SCHEMA = "team string, person string"


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    rows = [
        (random.Random(n).choice(["hot", "hot", "hot", "a", "z", None]), n)
        for n in range(500)
    ]
    input_df = make_df(spark, "k string, n int", rows)
    numbered_df, last_id = ordering.number_rows(input_df, ["k", "n"], "id", after=2**40)
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    assert_same_rows(
        numbered_df,
        [(*row, row_id) for row_id, row in enumerate(sorted_rows, 2**40 + 1)],
    )
    assert last_id == 2**40 + 500


def test_nearest_non_null_fills_across_all_null_partitions(spark):
    choice = random.Random(0).choice
    rows = [
        (choice("aab"), position, choice([position] + [None] * 9))
        for position in range(-150, 150)
    ]

    def find_first_non_null(key, candidates):
        return next((v for k, _, v in candidates if k == key and v is not None), None)

    expected = [
        (
            *row,
            find_first_non_null(row[0], rows[:i][::-1]),
            find_first_non_null(row[0], rows[i + 1 :]),
        )
        for i, row in enumerate(rows)
    ]
    input_df = make_df(spark, "k string, place bigint, v int", rows)
    value = F.col("v")
    actual_df = ordering.with_nearest_non_null(
        input_df, "k", "place", 3, {"before": value}, {"after": value}
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("longest_run", [2, 150])
def test_collapse_runs_merges_across_partitions(spark, many_partitions, longest_run):
    rng = random.Random(longest_run)
    rows, expected = [], []
    for key, length in (("a", 1), ("hot", 400), ("z", 30)):
        values = []
        while len(values) < length:
            values += [rng.choice([1, 2, None])] * rng.randint(1, longest_run)
        rows += [(key, time, value) for time, value in enumerate(values)]
        starts = [
            next(run) for _, run in groupby(enumerate(values), lambda item: item[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        runs = enumerate(zip(starts, ends), 1)
        expected += [
            (key, version, value, start, end) for version, ((start, value), end) in runs
        ]
    input_df = make_df(spark, "k string, time int, v int", rows)
    assert_same_rows(ordering.collapse_runs(input_df, "k", "time", "v"), expected)


def test_deduplicate_keeps_entire_first_row_per_new_key(spark):
    rows = [("new", 2, "later"), ("new", 1, None), ("held", 0, "offer")]
    incoming_df = make_df(spark, "k string, n int, v string", rows)
    existing_df = make_df(spark, "k string", [("held",)])
    assert_same_rows(
        deduplicate_new_rows(incoming_df, existing_df, "k", "n"), [("new", 1, None)]
    )


@pytest.mark.parametrize(
    ("excluded", "left"),
    [([], [1, 2, None]), ([1, 1], [2]), ([1, None], []), ([None], [])],
)
def test_not_in_follows_sql_null_semantics(spark, excluded, left):
    input_df = make_df(spark, "n int", zip([1, 2, None]))
    excluded_df = make_df(spark, "n int", zip(excluded))
    assert_same_rows(not_in(input_df, excluded_df, "n"), zip(left))


@pytest.mark.parametrize(
    ("people", "teams"), [("", "xyz"), ("a", "xy"), ("ab", "x"), ("aq", "")]
)
def test_relational_division(spark, people, teams):
    members_df = make_df(
        spark, MEMBERS_SCHEMA, map(tuple, ["xa", "xb", "xc", "ya", "zc"])
    )
    divisor_df = make_df(spark, "person string", zip(people))
    assert_same_rows(divide(members_df, divisor_df, "team", "person"), zip(teams))


def test_tiled_joins_emit_each_pair_exactly_once(spark):
    people = [f"p{n:02d}" for n in range(30)]
    members_df = make_df(
        spark,
        MEMBERS_SCHEMA,
        [("big", person) for person in people] + [("lone", "p00")],
    )
    expected = [("big", *pair) for pair in combinations(people, 2)]
    assert_same_rows(pairs.pairs_within(members_df, "team", "person", side=4), expected)

    numbers = [1, 1, *range(10)]
    left_df = make_df(spark, "n int", zip(numbers))
    right_df = make_df(spark, "person string", zip(people))
    assert_same_rows(
        pairs.tiled_cross_join(left_df, right_df, side=4), product(numbers, people)
    )


def test_repeat_rows_produces_exact_counts(spark):
    counts = [1, 2, 3, 4, 9, 10, 100]
    input_df = make_df(spark, "n int, times bigint", zip(counts, counts))
    expected = [(n,) for n in counts for _ in range(n)]
    assert_same_rows(pairs.repeat_rows(input_df, "times", side=3), expected)


def chain(prefix: str, length: int) -> list[tuple]:
    """Return (team, person) rows for two-person teams forming a path graph of `length` nodes."""
    teams = range(length - 1)
    return [
        (f"{prefix}{n}", f"{prefix}{n + offset:04d}")
        for n in teams
        for offset in (0, 1)
    ]


@pytest.mark.parametrize("edges_at_once", [50, 1_000_000])
def test_connected_components_of_long_chain_and_large_group(
    spark, many_partitions, configure, edges_at_once
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rows = (
        chain("a", 2000)
        + [("crowd", f"b{n:04d}") for n in range(1500)]
        + [("lone", "c")] * 2
    )
    expected = [(f"a{n:04d}", "a0000", 2000) for n in range(2000)]
    expected += [(f"b{n:04d}", "b0000", 1500) for n in range(1500)]
    actual_df = graph.connected_components(
        make_df(spark, MEMBERS_SCHEMA, rows), "team", "person", edges_at_once
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("n_edges", [0, 900])
def test_graph_is_contracted_before_coalescing_to_one_partition(
    spark, many_partitions, monkeypatch, n_edges
):
    rows = [(n // 9, 1000 + n) for n in range(n_edges)]
    edges_df = make_df(spark, "a bigint, b bigint", rows)
    original_coalesce = type(edges_df).coalesce
    coalesced_counts = []

    def spy_coalesce(df, num_partitions):
        if num_partitions == 1:
            coalesced_counts.append(df.count())
        return original_coalesce(df, num_partitions)

    monkeypatch.setattr(type(edges_df), "coalesce", spy_coalesce)
    expected = {(node, hub) for hub, leaf in rows for node in (hub, leaf)}
    assert_same_rows(graph.component_roots(edges_df), list(expected))
    assert sum(coalesced_counts) <= 0.75 * n_edges


def test_shortest_distances_in_cycle_graph(spark):
    cycle = [*chain("a", 25), ("closing", "a0000"), ("closing", "a0024")]
    members_df = make_df(spark, MEMBERS_SCHEMA, [*cycle, *chain("b", 3), ("lone", "c")])
    expected = [(f"a{n:04d}", min(n, 25 - n)) for n in range(25)]
    assert_same_rows(
        graph.shortest_distances(members_df, "team", "person", "a0000"), expected
    )
    assert_same_rows(
        graph.shortest_distances(members_df, "team", "person", "c"), [("c", 0)]
    )
    assert_same_rows(
        graph.shortest_distances(members_df, "team", "person", "nobody"), []
    )


def test_resolve_pointers_follows_long_chains_and_returns_null_for_cycles(spark):
    rows = [(n, n + 1) for n in range(300)] + [(-1, -2), (-2, -3), (-3, -4), (-4, -2)]
    expected = [(n, 300, 300 - n) for n in range(300)] + [
        (-n, None, None) for n in range(1, 5)
    ]
    assert_same_rows(
        graph.resolve_pointers(make_df(spark, "node int, target int", rows)), expected
    )


def test_traverse_paths_visits_only_reachable_nodes(spark):
    pointers_df = make_df(
        spark, "k string, node int, target int", [("a", n, n + 3) for n in range(200)]
    )
    start_nodes_df = make_df(spark, "k string, node int", [("a", 1), ("b", 7)])
    expected = [("a", n) for n in range(1, 203, 3)] + [("b", 7)]
    assert_same_rows(graph.traverse_paths(pointers_df, start_nodes_df, "k"), expected)


@pytest.mark.parametrize("crowd_size", [3, 64])
def test_pagerank_is_within_one_percent_of_exact_solution(spark, crowd_size):
    rng = random.Random(crowd_size)
    teams = [rng.sample(range(60), rng.choice([1, 2, 2, 3, 9, 20])) for _ in range(25)]
    teams += [teams[0], [200]] + [[100, leaf] for leaf in range(101, 180)]
    adjacency = np.zeros((201, 201))
    for team in teams:
        adjacency[np.ix_(team, team)] = 1
    np.fill_diagonal(adjacency, 0)
    degrees = adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(201) - 0.85 * adjacency / degrees.clip(1), np.full(201, 0.15)
    )

    rows = [(team_id, person) for team_id, team in enumerate(teams) for person in team]
    members_df = make_df(spark, "team int, person int", rows)
    actual = sorted(
        pagerank(members_df, "team", "person", crowd_size=crowd_size).collect()
    )
    assert [row[:2] for row in actual] == [
        (n, degrees[n]) for n in np.flatnonzero(degrees)
    ]
    assert [row.score for row in actual] == pytest.approx(
        exact_scores[degrees > 0], rel=0.01
    )
