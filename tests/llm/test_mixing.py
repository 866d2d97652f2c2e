"""Test the sampling exponent against its definition, and the mix against its token budgets."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfspark.llm import queries
from shelfspark.llm.mixing import (
    choose_exponent,
    sample_blocks,
    mix_sources,
    source_weights,
)
from tests.helpers import make_df
from tests.llm.corpus import with_conflicting_columns

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def counted(spark, rows, num_partitions=3):
    rows = make_df(spark, "doc_id bigint, source string, n_tokens bigint", rows)
    return with_conflicting_columns(rows.repartition(num_partitions))


def compute_expected_weights(exponent: float) -> np.ndarray:
    return SIZES**exponent / (SIZES**exponent).sum()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 90 + [""] * 60
    return [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_entropy_target():
    weights = compute_expected_weights(
        choose_exponent(SIZES, ONE_EACH, 0.9, math.inf, 10_000)
    )
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9 * math.log(3))


def test_max_epochs_takes_precedence_over_entropy_target():
    weights = compute_expected_weights(choose_exponent(SIZES, ONE_EACH, 1.0, 4, 10_000))
    assert (10_000 * weights / SIZES).max() == pytest.approx(4)


def test_exponent_is_one_when_entropy_target_already_met():
    assert choose_exponent(SIZES, ONE_EACH, 0.1, 4, 10_000) == 1
    assert choose_exponent(np.array([50.0]), np.array([7.0]), 1.0, 4, 350) == 1


def test_samples_each_source_evenly_to_its_token_budget(spark, rows):
    docs_df = counted(spark, rows)
    weights_df = source_weights(docs_df, target_entropy=0.99, max_epochs=3)
    mix = sample_blocks(docs_df, weights_df, block_tokens=300).collect()
    sources = weights_df.collect()
    assert len(sources) == 4 and sum(row.weight for row in sources) == pytest.approx(1)

    epochs_by_doc = defaultdict(list)
    for row in mix:
        epochs_by_doc[row.doc_id].append(row.epoch)
    assert all(
        sorted(epochs) == list(range(len(epochs))) for epochs in epochs_by_doc.values()
    )
    for source in sources:
        samples = sorted(
            (row.progress, row.n_tokens) for row in mix if row.source == source.source
        )
        cumulative_tokens = np.cumsum([0, *(n_tokens for _, n_tokens in samples)])
        assert [progress for progress, _ in samples] == pytest.approx(
            cumulative_tokens[:-1] / source.source_budget
        )
        assert abs(cumulative_tokens[-1] - source.source_budget) <= 20
        epoch_counts = {
            len(epochs_by_doc[doc_id])
            for doc_id, name, _ in rows
            if name == source.source
        }
        assert max(epoch_counts) - min(epoch_counts) <= 1 and max(epoch_counts) <= 3
    assert {row.origin for row in mix} == {"other"}


def test_sampling_depends_on_seed_not_partitioning(spark, rows):
    def collect_mix(num_partitions: int, seed: int) -> set:
        mix_df = mix_sources(
            counted(spark, rows, num_partitions), block_tokens=300, seed=seed
        )
        return set(mix_df.select("doc_id", "epoch", "progress").collect())

    assert collect_mix(1, seed=0) == collect_mix(5, seed=0) != collect_mix(5, seed=1)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (None, "a", 5),
        (3, "a", 10**10),
        (4, "a", 5),
        (4, "a", 5),
    ]
    mix_df = mix_sources(counted(spark, rows), budget=2 * (10**10 + 15))
    assert Counter(row.doc_id for row in mix_df.collect()) == {None: 2, 3: 2, 4: 4}
    assert mix_sources(counted(spark, [])).collect() == []


def test_rejects_infeasible_budget(spark):
    with pytest.raises(ValueError, match="passes"):
        mix_sources(counted(spark, [(1, "a", 10)]), max_epochs=2, budget=21)


def test_job_token_counts_match_packing(spark, tiny_dir, ids_of):
    texts = dict(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    mix = queries.source_mix(spark, tiny_dir).collect()
    assert all(row.n_tokens == len(ids_of(texts[row.doc_id])) for row in mix)
    total_tokens = sum(len(ids_of(text)) for text in texts.values())
    assert sum(row.n_tokens for row in mix) == pytest.approx(total_tokens, rel=0.05)
