"""Test the dedup jobs with their production settings against all-pairs reference SQL."""

import numpy as np
import pyarrow.parquet as pq

from shelfspark.llm import queries
from tests.helpers import assert_matches_sql
from tests.llm.corpus import embeddings


def test_duplicate_documents(spark, sample_dir):
    assert_matches_sql(spark, queries.duplicate_documents, sample_dir)


def test_duplicate_embeddings(spark, tmp_path):
    rng = np.random.default_rng(7)
    # This noise level puts pairs within a cluster on both sides of the similarity threshold.
    clustered = np.repeat(rng.normal(size=(60, 16)), 6, axis=0) + rng.normal(
        0, 0.27, (360, 16)
    )
    invalid = [
        None,
        [0.0] * 16,
        *([value] + [1.0] * 15 for value in (None, np.nan, np.inf)),
    ]
    rows = list(enumerate([*clustered, *clustered[:20], *invalid, *invalid]))
    pq.write_table(embeddings(spark, rows).toArrow(), tmp_path / "embeddings.parquet")
    assert_matches_sql(spark, queries.duplicate_embeddings, str(tmp_path))
