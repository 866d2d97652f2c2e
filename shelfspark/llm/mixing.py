"""Temperature sampling: compute a token budget for each source and sample documents to fill it.

A source's weight is its share of the tokens raised to an exponent, normalised. An exponent of 1
keeps the natural distribution, and 0 weights all sources equally.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize

# Cap the blocks per source, since a single task sorts them. Larger sources get larger blocks.
_MAX_BLOCKS = 1 << 20


def mix_sources(
    documents: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> DataFrame:
    """Build a training mix from (doc_id, source, n_tokens) rows, with one row per sampled copy.

    See ``source_weights`` for how weights are chosen and ``sample_blocks`` for the output schema.
    Both read ``documents``, so it should be materialized.
    """
    weights = source_weights(documents, target_entropy, max_epochs, budget)
    return sample_blocks(documents, weights, block_tokens, seed)


def source_weights(
    documents: DataFrame,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
) -> DataFrame:
    """Return (source, source_tokens, exponent, weight, source_budget) for each source.

    Uses the highest exponent at which the weights' entropy is at least ``target_entropy`` times
    that of uniform weights, increased if needed to keep every source within ``max_epochs`` epochs.
    ``budget`` is the size of the mix in tokens and defaults to the corpus size. A budget that
    exceeds ``max_epochs`` even under the natural distribution raises ``ValueError``. Null is
    treated as a regular source. Rows with no tokens or a null token count are ignored.
    """
    if not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must be between 0 and 1")
    sources = documents.filter(F.col("n_tokens") > 0).groupBy("source")
    sources = materialize(sources.agg(F.sum("n_tokens").alias("source_tokens")))
    # Safe to collect for any number of sources: t tokens allow fewer than sqrt(2t) distinct sizes.
    histogram = sorted(sources.groupBy("source_tokens").count().collect())
    sizes, counts = np.array(histogram, float).reshape(-1, 2).T
    total_tokens = sizes @ counts
    budget = int(total_tokens) if budget is None else budget
    if total_tokens and budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens need more than {max_epochs} passes over {total_tokens:.0f}"
        )

    exponent = choose_exponent(sizes, counts, target_entropy, max_epochs, budget)
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ counts)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "source_budget": F.round(weight * budget).cast("long"),
        }
    )


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    target_entropy: float,
    max_epochs: float,
    budget: int,
) -> float:
    """Choose the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    """
    if counts.sum() < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            < target_entropy * np.log(counts.sum()) - 1e-12
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the lowest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def sample_blocks(
    documents: DataFrame, weights: DataFrame, block_tokens: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """Sample documents up to each source's token budget, in blocks that are permuted every epoch.

    Documents are hashed into blocks of about ``block_tokens``, so no task sorts a whole source.
    A document is sampled if its midpoint falls within the budget. Each source is therefore within
    half a document of its budget, and its documents' sample counts differ by at most one.

    Returns the input columns and adds or replaces: the source's ``weight``; the zero-based
    ``epoch``; and ``progress``, the fraction of the source's budget consumed before this row.
    Ordering by ``progress`` interleaves the sources in proportion to their weights. Rows with no
    tokens or a null token count are never sampled. Duplicate rows count as separate documents, and
    a null ``doc_id`` is treated as a regular id. Empty input returns no rows.
    """
    # Wrap the source in a struct for a null-safe join key, so the null source gets its weight.
    source_key = F.struct("source").alias("origin")
    n_blocks = F.least(
        F.ceil(F.col("source_tokens") / block_tokens), F.lit(_MAX_BLOCKS)
    )
    sources = weights.select(
        source_key, n_blocks.alias("blocks"), *weights.drop("source").columns
    )
    keyed_docs = documents.filter(F.col("n_tokens") > 0).select(
        source_key,
        "n_tokens",
        F.xxhash64(F.lit(seed), "doc_id", "n_tokens").alias("draw"),
        F.struct("*").alias("row"),
    )
    keyed_docs = skew_join(keyed_docs, sources.select("origin", "blocks"), "origin")
    keyed_docs = keyed_docs.withColumn("block", F.pmod("draw", "blocks"))

    last_epoch = F.floor(F.col("source_budget") / F.col("source_tokens")).cast("int")
    epoch_window = Window.partitionBy("origin", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"
    )
    block_start = F.sum("size").over(epoch_window) - F.col("size")
    schedule = (
        keyed_docs.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .join(sources, "origin")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block_start", F.col("epoch") * F.col("source_tokens") + block_start
        )
        .filter(F.col("block_start") < F.col("source_budget"))
        .select("origin", "block", "epoch", "block_start", "weight", "source_budget")
    )

    block_window = Window.partitionBy("origin", "block").orderBy("draw")
    cumulative_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    token_offset = F.col("block_start") + F.col("before")
    new_columns = {
        "weight": F.col("weight"),
        "epoch": F.col("epoch"),
        "progress": token_offset / F.col("source_budget"),
    }
    return (
        keyed_docs.withColumn("before", cumulative_tokens - F.col("n_tokens"))
        .join(schedule, ["origin", "block"])
        .filter(2 * token_offset + F.col("n_tokens") <= 2 * F.col("source_budget"))
        .select(
            *(
                F.col("row")[name].alias(name)
                for name in documents.drop(*new_columns).columns
            ),
            *(column.alias(name) for name, column in new_columns.items()),
        )
    )
