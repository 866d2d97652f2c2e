"""Test patience diff properties, and line dedup against hand-written and brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfspark.llm import queries
from shelfspark.llm.line_dedup import patience_diff, remove_repeated_blocks
from tests.llm.corpus import documents, generate_text

A, B, C, D = (generate_text(name, 60) for name in "ABCD")
SHORT_LINES = ["roses are red", "violets are blue", "", "short lines add up"]


def run_line_dedup(spark, texts: list[list[str]], **options) -> list[list[str]]:
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    deduped = (
        remove_repeated_blocks(documents(spark, rows), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [row.text.split("\n") if row.text else [] for row in deduped]


def brute_force_line_dedup(texts: list[list[str]], min_chars: int) -> list[list[str]]:
    """Deduplicate by comparing every block of lines with every block in all earlier texts."""
    seen, deduped = set(), []
    for lines in texts:
        blocks = {
            (a, b): tuple(lines[a:b]) for a, b in combinations(range(len(lines) + 1), 2)
        }
        duplicate_indices = {
            i
            for bounds, block in blocks.items()
            if block in seen
            and block[0]
            and block[-1]
            and sum(map(len, block)) >= min_chars
            for i in range(*bounds)
        }
        deduped.append(
            [line for i, line in enumerate(lines) if i not in duplicate_indices]
        )
        seen.update(blocks.values())
    return [lines if lines != [""] else [] for lines in deduped]


@given(st.text("abcde"), st.text("abcde"))
def test_alignment_pairs_equal_lines_in_order(a, b):
    pairs = patience_diff(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
    assert bool(pairs) == bool(set(a) & set(b))
    assert len(patience_diff(a, a)) == len(a)


def test_unique_lines_anchor_the_alignment():
    # The longest common subsequence would be the three braces.
    assert patience_diff("}}}xy", "xy}}}") == [(3, 0), (4, 1)]


def test_removes_duplicate_blocks_from_later_documents(spark):
    texts = [
        [A, *SHORT_LINES, B, C],
        ["intro", *SHORT_LINES, "outro"],
        ["roses are red", D, "violets are blue"],
        [C, "between", f"  {B}\r", A],
        [A, "once", A, "twice", D],
        [A, *SHORT_LINES, B, C],
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        ["intro", "outro"],
        texts[2],
        ["between"],
        ["once", "twice"],
        [],
    ]


def test_aligns_candidate_with_rarest_line_first(spark):
    rows = [(1, A), (2, A), (3, f"{A}\n{B}"), (4, f"own\n{A}\n{B}")]
    deduped = remove_repeated_blocks(documents(spark, rows)).collect()
    blocks = {row.doc_id: row.removed_blocks for row in deduped}
    assert blocks == {1: [], 2: [(0, 1, 1)], 3: [(0, 1, 1)], 4: [(1, 2, 3)]}


def test_keeps_line_only_in_first_document_without_min_block_size(
    spark, many_partitions
):
    rng = random.Random(3)
    texts = [
        [f"line {int(rng.paretovariate(0.3))}" for _ in range(rng.randint(1, 25))]
        for _ in range(400)
    ]
    seen, expected = set(), []
    for lines in texts:
        expected.append([line for line in lines if line not in seen])
        seen.update(lines)
    assert run_line_dedup(spark, texts, min_block_chars=1) == expected


def test_removes_block_whose_lines_first_appeared_separately(spark):
    texts = [
        *([line] for line in SHORT_LINES if line),
        ["first", *SHORT_LINES],
        ["second", *SHORT_LINES],
    ]
    assert run_line_dedup(spark, texts) == [*texts[:-1], ["second"]]


@pytest.mark.parametrize("min_chars", [12, 40])
def test_matches_brute_force_on_low_cardinality_lines(
    spark, many_partitions, min_chars
):
    rng = random.Random(min_chars)
    lines = [
        "",
        "",
        "}",
        "else",
        "return x",
        "the next line",
        "a somewhat longer line",
        A,
    ]
    texts = [rng.choices(lines, k=rng.randint(1, 30)) for _ in range(300)]
    assert run_line_dedup(
        spark, texts, min_block_chars=min_chars
    ) == brute_force_line_dedup(texts, min_chars)


def test_deduplicates_reversed_long_document(spark):
    lines = [generate_text(i, 20) for i in range(30_000)]
    assert run_line_dedup(spark, [lines, [*lines[::-1], "end"]]) == [lines, ["end"]]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(i, 12) for i in range(20_000))
    rows = [(None, A), (1, None), (2, ""), (3, "\n\n"), (4, "\n\n"), (5, long_text)]
    rows += [
        (6, f"{A}\n{B}"),
        (6, f"{A}\n{B}"),
        (7, f"{long_text}\nend"),
        (8, C),
        (8, D),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_repeated_blocks(
        docs_df.withColumn("removed_blocks", docs_df.doc_id)
    )
    assert deduped_df.columns == [*docs_df.columns, "removed_blocks"]
    expected = [*rows[:6], (6, B), (6, B), (7, "end"), (8, C), (8, D)]
    actual = deduped_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {row.gone for row in actual} == {"other"}
    assert remove_repeated_blocks(documents(spark, [])).collect() == []


def test_removes_only_repeated_passages_from_sample(spark, sample_dir):
    source_rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    deduped = {
        row.doc_id: row
        for row in queries.deduplicated_lines(spark, sample_dir).collect()
    }
    seen = set()
    for row in source_rows:
        lines, remaining = row.text.split("\n"), deduped[row.doc_id].text.split("\n")
        unseen_lines = [line for line in lines if line and line.strip() not in seen]
        assert [
            line for line in remaining if line and line.strip() not in seen
        ] == unseen_lines
        assert not [
            line
            for line in remaining
            if line.strip() in seen and len(line.strip()) >= 40
        ]
        seen.update(map(str.strip, lines))
    assert sum(row.n_removed_lines for row in deduped.values()) > 100
