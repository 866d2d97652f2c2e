"""Licence notice detection in full texts, using a positional inverted index of rare words.

A first pass computes the document frequency of each template word. Each template is then indexed by
its highest-IDF words only, so common words add no cost. More words are indexed than a match may
omit, so every match has at least one index hit. Each hit votes for the template start position it
implies, and each candidate position is verified against the full template and its key phrases.
Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfspark.llm.arrays import Batches, to_list_array, concat_ranges, run_offsets
from shelfspark.llm.license_templates import TEMPLATES, Template
from shelfspark.llm.terms import inverse_document_frequencies, encode_terms
from shelfspark.llm.words import (
    ALPHANUMERIC,
    Words,
    split_words,
    chunk_text_batches,
    translate_bytes,
)

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_POSITIONS_PER_BATCH = 4096


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    slack: int = 2,
) -> DataFrame:
    """Scan for licence notices and return (doc_id, n_words, matches) for every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    template matches if its key phrases appear verbatim and at least ``min_coverage`` of its words
    are within ``slack`` words of their expected positions. A template without key phrases matches
    every exact occurrence of its word sequence. ``matches`` lists (start, template, label,
    coverage), sorted by zero-based start word and then by template index.

    A null or empty text has no words and no matches. Null ids and duplicate rows are preserved, and
    empty input returns no rows.
    """
    documents = documents.select("doc_id", "text")
    vocabulary = _extract_words(
        pa.array([template.text for template in templates], pa.string())
    ).words.unique()
    idf = inverse_document_frequencies(documents, vocabulary, _extract_words)
    patterns = [
        EncodedTemplate(template, vocabulary, min_coverage, slack)
        for template in templates
    ]
    index = TemplateIndex(patterns, idf)

    def scan_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            words = _extract_words(chunk["text"])
            match_rows = sorted(
                index.matches(encode_terms(words, vocabulary), words.bounds)
            )
            offsets = np.searchsorted(
                [match[0] for match in match_rows], np.arange(len(chunk) + 1)
            )
            matches = to_list_array(
                pa.array([match[1:] for match in match_rows], _MATCH_TYPE), offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "matches": matches,
                }
            )

    return documents.mapInArrow(
        scan_batches,
        f"{documents.select('doc_id').schema.toDDL()}, n_words bigint, "
        "matches array<struct<start: bigint, template: int, label: string, coverage: double>>",
    )


def _extract_words(texts: pa.Array) -> Words:
    return split_words(translate_bytes(texts, ALPHANUMERIC))


class EncodedTemplate:
    """A template encoded as term ids. ``spare`` is the number of words a match may omit."""

    def __init__(
        self, template: Template, vocabulary: pa.Array, min_coverage: float, slack: int
    ):
        def encode_text(text: str) -> list[int]:
            return encode_terms(_extract_words(pa.array([text])), vocabulary).tolist()

        term_ids = encode_text(template.text)
        self.label = template.label
        self.codes = np.array(term_ids, np.int64)
        self.slack = slack if template.key_phrases else 0
        self.spare = (
            int((1 - min_coverage) * len(term_ids) + 1e-9)
            if template.key_phrases
            else 0
        )
        self._phrases = []
        for phrase in map(encode_text, template.key_phrases or [template.text]):
            starts = [
                i
                for i in range(len(term_ids))
                if term_ids[i : i + len(phrase)] == phrase
            ]
            if not (phrase and starts):
                raise ValueError(
                    f"a key phrase of {template.label} is empty or not in its text"
                )
            self._phrases.append(slice(starts[0], starts[0] + len(phrase)))

    def coverage(
        self, term_ids: np.ndarray, starts: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of template words matched at each start, or 0 for a non-match.

        The two rows of ``text_bounds`` hold the start and end offsets of each candidate's text.
        """
        positions = starts[:, None] + np.arange(
            -self.slack, len(self.codes) + self.slack
        )
        in_text = (positions >= text_bounds[0][:, None]) & (
            positions < text_bounds[1][:, None]
        )
        windows = np.where(in_text, term_ids.take(positions, mode="clip"), -1)
        # The axes are (start, shift, word).
        is_equal = sliding_window_view(windows, len(self.codes), axis=1) == self.codes
        n_matched = is_equal.any(axis=1).sum(axis=1)
        is_match = n_matched >= len(self.codes) - self.spare
        for phrase in self._phrases:
            is_match &= is_equal[:, :, phrase].all(axis=2).any(axis=1)
        return is_match * n_matched / len(self.codes)


class TemplateIndex:
    """Inverted index of (word, template, position) postings for each template's rarest words."""

    def __init__(self, patterns: list[EncodedTemplate], idf: np.ndarray):
        self._patterns = patterns
        postings = sorted(
            (pattern.codes[position], template_id, position)
            for template_id, pattern in enumerate(patterns)
            for position in np.argsort(-idf[pattern.codes], stable=True)[
                : pattern.spare + 1
            ]
        )
        term_ids, self._template, self._position = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._bounds = np.searchsorted(term_ids, np.arange(len(idf) + 1))
        # The trailing sentinel handles out-of-vocabulary words (term id -1).
        self._indexed = np.append(np.diff(self._bounds) > 0, False)

    def matches(self, term_ids: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, start, template, label, coverage) for each match in a text chunk."""
        hits = np.flatnonzero(self._indexed[term_ids])
        posting_starts = self._bounds[term_ids[hits]]
        posting_stops = self._bounds[term_ids[hits] + 1]
        postings = concat_ranges(posting_starts, posting_stops)
        hits = np.repeat(hits, posting_stops - posting_starts)
        text_ids = np.searchsorted(offsets, hits, "right") - 1
        alignments = np.stack(
            [self._template[postings], text_ids, hits - self._position[postings]], 1
        )
        candidates, votes = np.unique(alignments, axis=0, return_counts=True)

        for low, high in pairwise(run_offsets(candidates[:, 0])):
            template_id = int(candidates[low, 0])
            pattern, (_, text_ids, starts) = (
                self._patterns[template_id],
                candidates[low:high].T,
            )
            text_bounds = offsets[[text_ids, text_ids + 1]]
            coverage = np.zeros(len(starts))
            for batch_start in range(0, len(starts), _POSITIONS_PER_BATCH):
                batch = slice(batch_start, batch_start + _POSITIONS_PER_BATCH)
                coverage[batch] = pattern.coverage(
                    term_ids, starts[batch], text_bounds[:, batch]
                )
            # Inserted or deleted words give one notice several nearby starts; keep only the best.
            ranking = np.lexsort((-coverage, -votes[low:high]))
            suppressed, radius = set(), 2 * pattern.slack
            for i in ranking[coverage[ranking] > 0]:
                text_id, start = int(text_ids[i]), int(starts[i] - text_bounds[0, i])
                if (text_id, start) not in suppressed:
                    suppressed.update(
                        (text_id, pos)
                        for pos in range(start - radius, start + radius + 1)
                    )
                    yield text_id, max(start, 0), template_id, pattern.label, float(
                        coverage[i]
                    )
