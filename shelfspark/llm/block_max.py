"""Exact top-k cosine search over sparse vectors with a block-max inverted index.

Query terms are processed in descending order of maximum score contribution, until the remaining
terms together cannot raise an unseen row to the current k-th score (MaxScore; Turtle and Flood,
1995). Rows are split into blocks, and each term with more postings than there are blocks stores its
maximum weight per block. Those maxima give an upper bound on the scores in a block, so blocks below
the threshold are skipped (Ding and Suel, SIGIR 2011). Postings are only used to bound scores, so
their weights are quantized to 16 bits. The remaining candidates are then rescored over all terms
with their exact weights.
"""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

import numpy as np

from shelfspark.llm.arrays import (
    offsets_from_sizes,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_by_weight,
)

# Allows for rounding error when a bound is summed in a different order or precision.
_ROUNDING_FACTOR = 1 - 1e-6
# A weight quantized to 16 bits is at least this fraction of the exact weight.
_QUANTIZATION_FACTOR = 1 - 2**-8
_MIN_SCORE = np.finfo(float).smallest_subnormal
_POSTINGS_PER_BATCH = 1 << 17


class Weights(Protocol):
    """An array of weights, or any object that computes them for an array of indices."""

    def __getitem__(self, indices: np.ndarray, /) -> np.ndarray: ...


class BlockMaxIndex:
    """An index of CSR rows: ``bounds[i]:bounds[i + 1]`` selects row ``i``'s terms and weights.

    Weights must be positive. Posting lists are built lazily on the first search, so only the rows
    are serialized when an index is sent to tasks. Searches share a buffer and are not thread-safe.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: Weights,
        bounds: np.ndarray,
        n_terms: int,
        block_rows: int = 64,
    ):
        self._terms = terms
        self._weights = weights
        self._bounds = bounds
        self._n_terms = n_terms
        self._block_rows = block_rows

    def row(self, row_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of one row."""
        indices = np.arange(self._bounds[row_id], self._bounds[row_id + 1])
        return self._terms[indices], self._weights[indices]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows matching a term and their scores; ties go to the lower row."""
        posting_lists = self._lists
        weights = weights.astype(float, copy=False)
        max_scores = weights * posting_lists.highest.take(terms)
        order = (-max_scores).argsort()[: np.count_nonzero(max_scores)]
        if not len(order):
            return np.zeros(0, np.int64), np.zeros(0)
        terms = terms[order].astype(np.int64)
        weights = weights[order]
        max_remaining = np.zeros(len(order) + 1)
        max_scores[order[::-1]].cumsum(out=max_remaining[-2::-1])
        cum_postings = (
            posting_lists.bounds[terms + 1] - posting_lists.bounds[terms]
        ).cumsum()

        # The threshold is a lower bound on the k-th score. Continuing until the remaining terms
        # can add less than half of it leaves few candidates to rescore.
        threshold = _MIN_SCORE
        n_read = 0
        posting_budget = 4096
        partial_scores = np.zeros(posting_lists.n_blocks * self._block_rows)
        while n_read < len(terms) and max_remaining[n_read] >= threshold / 2:
            term_limit = np.count_nonzero(max_remaining > threshold / 5)
            batch = slice(
                n_read,
                min(
                    term_limit,
                    max(n_read + 1, cum_postings.searchsorted(posting_budget)),
                ),
            )
            n_read = batch.stop
            posting_lists.add(
                partial_scores,
                terms[batch],
                weights[batch],
                (threshold - max_remaining[n_read]) * _QUANTIZATION_FACTOR,
            )
            top_scores = partial_scores[partial_scores >= threshold]
            if len(top_scores) >= k:
                top_scores.partition(-k)
                threshold = max(threshold, top_scores[-k] * _ROUNDING_FACTOR)
            posting_budget = 4 * max(posting_budget, cum_postings[n_read - 1])

        (candidates,) = (
            partial_scores
            >= max(
                (threshold - max_remaining[n_read]) * _QUANTIZATION_FACTOR, _MIN_SCORE
            )
        ).nonzero()
        scores = self._full_scores(candidates, terms, weights)
        top_k = np.lexsort((candidates, -scores))[:k]
        return candidates[top_k], scores[top_k]

    def _full_scores(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        starts = self._bounds[rows]
        stops = self._bounds[rows + 1]
        indices = concat_ranges(starts, stops)
        self._query[terms] = weights
        products = self._query.take(self._terms.take(indices))
        self._query[terms] = 0
        (matches,) = (products > 0).nonzero()
        products[matches] *= self._weights[indices[matches]]
        return np.add.reduceat(products, indices.searchsorted(starts))

    @cached_property
    def _query(self) -> np.ndarray:
        return np.zeros(self._n_terms)

    @cached_property
    def _lists(self) -> _InvertedLists:
        rows = self._terms, self._weights, self._bounds
        return _InvertedLists(*rows, self._n_terms, self._block_rows)


class _InvertedLists:
    """Posting lists sorted by row, with offsets in ``bounds`` and max weights in ``highest``."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: Weights,
        bounds: np.ndarray,
        n_terms: int,
        block_rows: int,
    ):
        n_rows = len(bounds) - 1
        self.n_blocks = n_rows // block_rows + 1
        # Process in batches to avoid temporary arrays that span all postings.
        batches = list(slice_by_weight(np.diff(bounds), _POSTINGS_PER_BATCH))
        sizes = np.zeros(n_terms, np.int64)
        for batch in batches:
            np.add.at(sizes, terms[bounds[batch.start] : bounds[batch.stop]], 1)
        self.bounds = offsets_from_sizes(sizes)
        self._long_terms = np.flatnonzero(sizes > self.n_blocks)

        self.highest = np.zeros(n_terms, np.float32)
        self._rows = np.empty(len(terms), np.min_scalar_type(n_rows))
        self._weights = np.empty(len(terms), np.uint16)
        for batch in batches:
            indices = np.arange(bounds[batch.start], bounds[batch.stop])
            batch_terms = terms[indices].astype(np.int64)
            batch_weights = weights[indices].astype(np.float32)
            np.maximum.at(self.highest, batch_terms, batch_weights)
            by_term = np.sort(batch_terms << 32 | np.arange(len(indices))) & 0xFFFFFFFF
            runs = run_offsets(batch_terms[by_term])
            distinct_terms = batch_terms[by_term[runs[:-1]]]
            counts = np.diff(runs)
            write_offsets = self.bounds[distinct_terms + 1] - sizes[distinct_terms]
            sizes[distinct_terms] -= counts
            write_indices = concat_ranges(write_offsets, write_offsets + counts)
            self._rows[write_indices] = (
                batch.start + segment_ids(bounds[batch.start : batch.stop + 1])[by_term]
            )
            self._weights[write_indices] = _quantize(batch_weights[by_term])

        # For each long posting list, store every block's start offset and maximum weight.
        self._block_bounds = np.empty(
            (len(self._long_terms), self.n_blocks + 1), self._rows.dtype
        )
        self._maxima = np.zeros((len(self._long_terms), self.n_blocks), np.uint16)
        block_starts = np.arange(self.n_blocks + 1) * block_rows
        for term, offsets, maxima in zip(
            self._long_terms, self._block_bounds, self._maxima
        ):
            indices = slice(self.bounds[term], self.bounds[term + 1])
            offsets[:] = self._rows[indices].searchsorted(block_starts)
            non_empty = offsets[1:] > offsets[:-1]
            maxima[non_empty] = np.maximum.reduceat(
                self._weights[indices], offsets[:-1][non_empty]
            )

    def add(
        self,
        scores: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        min_score: float,
    ) -> None:
        """Accumulate these terms into ``scores`` in every block that may reach ``min_score``."""
        starts = self.bounds[terms]
        stops = self.bounds[terms + 1]
        sizes = stops - starts
        # Block pruning scans every row, so it is only worthwhile when there are many postings.
        if (
            min_score > 0
            and 2 * sizes.sum() > len(scores)
            and (is_long := sizes > self.n_blocks).any()
        ):
            self._add_postings(
                scores, starts, np.where(is_long, starts, stops), weights
            )
            list_ids = self._long_terms.searchsorted(terms[is_long])
            weights = weights[is_long]
            required_scores = min_score - (
                weights[:, None] * _dequantize(self._maxima[list_ids])
            ).sum(0)
            is_candidate = np.zeros(self.n_blocks + 2, bool)
            is_candidate[1:-1] = (
                scores.reshape(self.n_blocks, -1) >= required_scores[:, None]
            ).any(1)
            # Merge adjacent candidate blocks into a single range.
            (boundaries,) = (is_candidate[1:] != is_candidate[:-1]).nonzero()
            offsets = (
                starts[is_long, None] + self._block_bounds[list_ids].take(boundaries, 1)
            ).ravel()
            starts = offsets[::2]
            stops = offsets[1::2]
            weights = weights.repeat(len(boundaries) // 2)
        self._add_postings(scores, starts, stops, weights)

    def _add_postings(
        self,
        scores: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        sizes = stops - starts
        fits_one_batch = sizes.sum() <= _POSTINGS_PER_BATCH
        for batch in (
            [slice(None)]
            if fits_one_batch
            else slice_by_weight(sizes, _POSTINGS_PER_BATCH)
        ):
            postings = concat_ranges(starts[batch], stops[batch])
            products = _dequantize(self._weights.take(postings)).astype(float)
            products *= weights[batch].repeat(sizes[batch])
            np.add.at(scores, self._rows.take(postings).astype(np.intp), products)


def _quantize(weights: np.ndarray) -> np.ndarray:
    """Truncate positive 32-bit floats to their exponent and 8 mantissa bits."""
    return (weights.view(np.uint32) >> 15).astype(np.uint16)


def _dequantize(quantized: np.ndarray) -> np.ndarray:
    return (quantized.astype(np.uint32) << 15).view(np.float32)
