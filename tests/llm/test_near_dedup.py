"""Test near-duplicate detection against all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfspark.llm import near_dedup
from shelfspark.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    documents,
    replace_words,
    find_component_roots,
    generate_text,
)


def brute_force_near_dedup(
    rows: list[tuple], width: int, threshold_pct: int = 80
) -> Counter:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = find_component_roots(shingles, edges)
    return Counter((i, len(shingles[i]), roots[i], roots[i] == i) for i, _ in rows)


def collect_near_duplicates(spark, rows: list[tuple], width: int, **options) -> Counter:
    return Counter(
        map(
            tuple,
            find_near_duplicates(documents(spark, rows), width, **options).collect(),
        )
    )


def assign_random_ids(texts: list[str]) -> list[tuple]:
    return list(zip(random.Random(0).sample(range(-5, 10**6), len(texts)), texts))


@pytest.mark.parametrize("width, percent", [(2, 80), (5, 80), (3, 50)])
def test_matches_brute_force_around_threshold(spark, width, percent):
    texts = []
    for cluster_id, length in enumerate([3, 12, 30, 60, 70, 200, 900] * 6):
        base = generate_text(cluster_id, length)
        edit_rate = (100 - percent) / (100 + percent) / width
        edit_counts = [
            round(length * edit_rate * factor) for factor in (0, 0.7, 1, 1.1, 1.5)
        ]
        texts += [
            base.upper(),
            *(
                replace_words(base, n, (cluster_id, i))
                for i, n in enumerate(edit_counts)
            ),
        ]
        texts.append(" ".join(base.split()[: length * percent // 100 + 1]))
    rows = assign_random_ids(texts)
    assert collect_near_duplicates(
        spark, rows, width, threshold=percent / 100
    ) == brute_force_near_dedup(rows, width, percent)


def test_matches_brute_force_when_groups_exceed_block_size(spark, many_partitions):
    tight_base = generate_text("tight", 120)
    loose_base = generate_text("loose", 120)
    boilerplate = generate_text("shared", 60)
    texts = [replace_words(tight_base, 2, i) for i in range(400)]
    texts += [
        loose_base,
        *(replace_words(loose_base, 5 + i % 4, i) for i in range(150)),
    ]
    texts += [f"{boilerplate} {generate_text(i, 2 + i % 40)}" for i in range(300)]
    chain_words = generate_text("chain", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    rows = assign_random_ids(texts)
    assert collect_near_duplicates(
        spark, rows, 2, block_documents=40
    ) == brute_force_near_dedup(rows, 2)


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "One"),
        (6, " one\r\n"),
        (7, "É"),
    ]
    rows += [
        (8, "é"),
        (9, "a\xa0b"),
        (10, "a b"),
        (11, long_text),
        (12, replace_words(long_text, 4000, 1)),
    ]
    rows += [
        (13, f"{long_text[:5000]} {generate_text('other', 5000)}"),
        (6, " one\r\n"),
        (11, long_text),
    ]
    # This pair shares four of five shingles, which is exactly at the threshold.
    rows += [(14, "p q r s t u"), (15, "p q r s t")]
    null_id_result = Counter({(None, 1, None, True): 1})
    assert (
        collect_near_duplicates(spark, [*rows, (None, "one")], 2)
        == brute_force_near_dedup(rows, 2) + null_id_result
    )


def test_bounded_input_gives_same_result_with_broadcast_joins(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base = generate_text("base", 120)
    rows = [
        (1, None),
        (2, ""),
        (3, base),
        (3, base),
        (4, base),
        (5, replace_words(base, 2, 1)),
    ]
    rows += [
        (None, base),
        (6, generate_text("one", 50)),
        (6, generate_text("two", 50)),
        (7, generate_text("two", 50)),
    ]
    expected = collect_near_duplicates(spark, rows, 2)
    original_materialize = near_dedup.materialize
    plans = {}

    def materialize_spy(df):
        plans[tuple(df.columns)] = df._jdf.queryExecution().sparkPlan().toString()
        return original_materialize(df)

    monkeypatch.setattr(near_dedup, "materialize", materialize_spy)
    assert collect_near_duplicates(spark, rows, 2, bounded=True) == expected
    assert "BroadcastHashJoin" in plans["node", "text", "group", "weight"]
    assert (
        "BroadcastHashJoin"
        in plans["fingerprint", "n_shingles", "sketch", "bitmap", "node"]
    )


def test_empty_input(spark):
    assert not collect_near_duplicates(spark, [], 5)
    assert not collect_near_duplicates(spark, [], 5, bounded=True)
