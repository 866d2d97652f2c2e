"""Line-level deduplication: remove blocks of lines that also occur in an earlier document.

Candidate pairs are found by joining on line hashes. A short line is too common to be a selective
join key, so it is hashed with just enough adjacent lines to reach the minimum block size; a long
line, or such a run, is a *seed*. Each document is paired only with the earliest document containing
the seed, so the number of pairs is linear in the seed's frequency rather than quadratic. Every
shared block is covered by its seeds, so no relevant match is missed, however often it is repeated.

Each document is aligned with these earlier documents, its *partners*, using patience diff. The
partner sharing the rarest seed goes first, as it is the most likely source of the text. Python
workers receive only line hashes; the lines are removed from the text with Spark expressions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import filterfalse, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.llm.arrays import (
    Batches,
    offsets_from_sizes,
    segment_ids,
    slice_by_weight,
)
from shelfspark.operators.joins import skew_join
from shelfspark.scratch import materialize

_ROWS_PER_BATCH = 512
_LINES_PER_BATCH = 1 << 18
# Lines of context aligned around the seeds, so a block is attributed to one partner where possible.
_CONTEXT_LINES = 32
# Must be odd to be invertible modulo 2^64.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_blocks(
    documents: DataFrame, min_block_chars: int = 40
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add or replace the ``removed_blocks`` column.

    A block is a run of consecutive lines that also occurs in a document with a lower ``doc_id`` and
    neither starts nor ends with a blank line. Lines are compared after trimming spaces, tabs and
    carriage returns. A line is removed if and only if it is in a block of at least
    ``min_block_chars`` characters, so short coincidental matches are kept. ``removed_blocks`` lists
    (start, lines, partner_id) for each run matched to one partner, with zero-based line numbers.

    All rows and columns are preserved, and the earliest document containing a line always keeps it.
    Null and empty texts are unchanged, and a full duplicate that is long enough keeps only its
    leading and trailing blank lines. Rows with the same id and text are treated as one document and
    get the same result. Different texts with the same id are ordered arbitrarily but
    deterministically, and null ids sort first. Empty input returns no rows.
    """
    lines = F.split("text", "\n")
    trimmed_lines = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r")))
    hashed_docs = materialize(
        documents.where(F.col("text").isNotNull())
        .select(_document_key(), trimmed_lines.alias("lines"))
        .select(
            "key",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("chars"),
        )
        .distinct()
    )
    partners = _find_alignment_candidates(
        hashed_docs, _extract_seeds(hashed_docs, max(min_block_chars, 1))
    )
    removals = _align_documents(hashed_docs.join(partners, "key"), min_block_chars)

    deduped_text = F.array_join(
        F.filter(lines, lambda _, line_idx: ~F.col("gone")[line_idx]), "\n"
    )
    empty_blocks = F.array().cast(removals.schema["blocks"].dataType)
    output_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("gone").isNull(), F.col("text")).otherwise(deduped_text),
        )
        .withField("removed_blocks", F.coalesce("blocks", empty_blocks))
    )
    keyed_docs = documents.select(
        _document_key(), "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    # Use a shuffle hash join to avoid sorting the texts.
    joined = keyed_docs.join(removals.hint("shuffle_hash"), "key", "left")
    return joined.select(output_row.alias("row")).select("row.*")


def _document_key() -> Column:
    """Return a join key that sorts by id and identifies a document even with a null or reused id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def _extract_seeds(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (key, start, stop, seed) with the line range and hash of each document's seeds."""

    def compute_seeds(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes, line_lengths = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("hashes", "chars")
        )
        offsets = offsets_from_sizes(pc.list_value_length(rows["chars"]).to_numpy())
        starts, stops = _seed_bounds(line_lengths, min_chars)
        row_idx = segment_ids(offsets)[starts]
        within_doc = stops <= offsets[row_idx + 1]
        row_idx = row_idx[within_doc]
        starts = starts[within_doc]
        stops = stops[within_doc]
        return pa.record_batch(
            {
                "key": rows["key"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "stop": (stops - offsets[row_idx]).astype(np.int32),
                "seed": _rolling_hashes(hashes, starts, stops),
            }
        )

    def generate_seed_batches(batches: Batches) -> Batches:
        for batch in batches:
            n_lines = pc.list_value_length(batch["chars"]).to_numpy()
            yield from (
                compute_seeds(batch[chunk])
                for chunk in slice_by_weight(n_lines, _LINES_PER_BATCH)
            )

    key_type = hashed_docs.schema["key"].dataType.simpleString()
    return hashed_docs.mapInArrow(
        generate_seed_batches, f"key {key_type}, start int, stop int, seed bigint"
    )


def _seed_bounds(
    line_lengths: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the shortest runs reaching ``min_chars`` that start or end at a line, or span blanks."""
    char_offsets = offsets_from_sizes(line_lengths)
    non_blank = np.flatnonzero(line_lengths)
    short_lines = non_blank[line_lengths[non_blank] < min_chars]
    backward_starts = (
        np.searchsorted(
            char_offsets, char_offsets[short_lines + 1] - min_chars, "right"
        )
        - 1
    )
    forward_stops = np.searchsorted(char_offsets, char_offsets[non_blank] + min_chars)
    prev_lines = non_blank[:-1]
    next_lines = non_blank[1:]
    spans_gap = (next_lines > prev_lines + 1) & (
        line_lengths[prev_lines] + line_lengths[next_lines] >= min_chars
    )
    starts = np.concatenate([non_blank, backward_starts, prev_lines[spans_gap]])
    stops = np.concatenate([forward_stops, short_lines + 1, next_lines[spans_gap] + 1])
    in_bounds = (starts >= 0) & (stops <= len(line_lengths))
    return starts[in_bounds], stops[in_bounds]


def _rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each range of line hashes, of any length, using prefix sums."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(len(hashes), pow(_ROLLING_HASH_BASE, exponent, 1 << 64), np.uint64)
        )
        for exponent in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers))
    return ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _find_alignment_candidates(hashed_docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return (key, partners): the earlier documents to align with, ordered by rarest shared seed.

    Each partner includes only the ``hashes`` around the shared seeds, starting at its line
    ``first``. Each entry in ``seeds`` holds the seed's line range in the document and its start
    line in the partner (``there``).
    """
    shared_seeds = (
        seeds.groupBy("seed")
        .agg(
            F.min(F.struct("key", "start")).alias("earliest"),
            F.count("*").alias("frequency"),
        )
        .where("frequency > 1")
    )
    partner_start = F.col("earliest.start")
    candidate_pairs = (
        skew_join(seeds, shared_seeds, "seed")
        .where(F.col("earliest.key") != F.col("key"))
        .groupBy("key", F.col("earliest.key").alias("partner"))
        .agg(
            F.min("frequency").alias("frequency"),
            F.greatest(F.min(partner_start) - _CONTEXT_LINES, F.lit(0)).alias("first"),
            (
                F.max(partner_start + F.col("stop") - F.col("start")) + _CONTEXT_LINES
            ).alias("end"),
            F.collect_list(
                F.struct("start", "stop", partner_start.alias("there"))
            ).alias("seeds"),
        )
    )
    partner = F.struct(
        "frequency",
        F.col("partner.doc_id").alias("doc_id"),
        F.sort_array("seeds").alias("seeds"),
        "first",
        F.slice("hashes", F.col("first") + 1, F.col("end") - F.col("first")).alias(
            "hashes"
        ),
    )
    return (
        skew_join(
            candidate_pairs,
            hashed_docs.select(F.col("key").alias("partner"), "hashes"),
            "partner",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(partner)).alias("partners"))
    )


def _align_documents(candidates: DataFrame, min_block_chars: int) -> DataFrame:
    """Return (key, gone, blocks) for documents with removed lines; ``gone`` is a per-line mask."""
    key_type = candidates.schema["key"].dataType
    block_type = f"struct<start: int, lines: int, partner_id: {key_type['doc_id'].dataType.simpleString()}>"
    schema = f"key {key_type.simpleString()}, gone array<boolean>, blocks array<{block_type}>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def find_removals(rows: list[dict]) -> Iterator[dict]:
        for row in rows:
            aligner = DocumentAligner(row["hashes"], row["chars"], min_block_chars)
            for partner in row["partners"]:
                aligner.remove_common(partner)
            if aligner.lost_to:
                yield {
                    "key": row["key"],
                    "gone": aligner.gone(),
                    "blocks": aligner.blocks(),
                }

    def align_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch[start : start + _ROWS_PER_BATCH].to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(find_removals(rows)), arrow_schema
                )

    return candidates.mapInArrow(align_batches, schema)


class DocumentAligner:
    """Aligns a document's line hashes and tracks which partner each removed line matched."""

    def __init__(
        self, line_hashes: list[int], line_lengths: list[int], min_block_chars: int
    ):
        self._lines = line_hashes
        self._chars = line_lengths
        self._min_chars = min_block_chars
        self.lost_to: dict[int, Hashable] = {}

    def remove_common(self, partner: dict) -> None:
        """Remove the blocks that align with an earlier document.

        An alignment preserves order and matches each line at most once. Unmatched seeds belong to
        moved or repeated blocks and are aligned separately, so reordering never needs a second pass.
        """
        seeds = partner["seeds"]
        partner_hashes = partner["hashes"]
        partner_id = partner["doc_id"]
        if all(map(self._is_gone, seeds)):
            return
        start = max(seeds[0]["start"] - _CONTEXT_LINES, 0)
        self._align(
            start, seeds[-1]["stop"] + _CONTEXT_LINES, partner_hashes, partner_id
        )
        for seed in filterfalse(self._is_gone, seeds):
            start = seed["start"]
            stop = seed["stop"]
            offset = seed["there"] - partner["first"]
            self._align(
                start, stop, partner_hashes[offset : offset + stop - start], partner_id
            )

    def gone(self) -> list[bool]:
        return [line_idx in self.lost_to for line_idx in range(len(self._lines))]

    def blocks(self) -> list[tuple[int, int, Hashable]]:
        """Return (start, lines, partner_id) for each run of removed lines matched to one partner."""
        removed = sorted(self.lost_to.items())
        runs = groupby(
            range(len(removed)), lambda i: (removed[i][0] - i, removed[i][1])
        )
        runs = [(list(run), partner_id) for (_, partner_id), run in runs]
        return [(removed[run[0]][0], len(run), partner_id) for run, partner_id in runs]

    def _is_gone(self, seed: dict) -> bool:
        return all(
            line_idx in self.lost_to for line_idx in range(seed["start"], seed["stop"])
        )

    def _align(
        self, start: int, stop: int, partner_hashes: list[int], partner_id: Hashable
    ) -> None:
        pairs = patience_diff(self._lines[start:stop], partner_hashes)
        for block in _matching_blocks([(start + i, j) for i, j in pairs]):
            non_blank = [line_idx for line_idx in block if self._chars[line_idx]]
            if (
                non_blank
                and sum(self._chars[block.start : block.stop]) >= self._min_chars
            ):
                for line_idx in range(non_blank[0], non_blank[-1] + 1):
                    self.lost_to.setdefault(line_idx, partner_id)


def patience_diff(
    a: Sequence[Hashable], b: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs (i, j) with ``a[i] == b[j]``, increasing in both i and j.

    Lines that occur exactly once on each side are anchors. The longest increasing subsequence of
    anchors is kept, and the gaps between them are aligned in the same way. If no shared line is
    unique, first occurrences are used as anchors instead.
    """
    pairs = []
    pending_ranges = [(0, len(a), 0, len(b))]
    while pending_ranges:
        a_start, a_stop, b_start, b_stop = pending_ranges.pop()
        while a_start < a_stop and b_start < b_stop and a[a_start] == b[b_start]:
            pairs.append((a_start, b_start))
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_stop and b_start < b_stop and a[a_stop - 1] == b[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            pairs.append((a_stop, b_stop))

        a_index, b_index = _index_line_positions(
            a, range(a_start, a_stop)
        ), _index_line_positions(b, range(b_start, b_stop))
        common = [
            (positions, b_index[line])
            for line, positions in a_index.items()
            if line in b_index
        ]
        unique = [
            (a_pos, b_pos) for a_pos, b_pos in common if len(a_pos) == len(b_pos) == 1
        ]
        if anchors := _longest_increasing_subsequence(
            [(a_pos[0], b_pos[0]) for a_pos, b_pos in unique or common]
        ):
            pairs += anchors
            boundaries = [(a_start - 1, b_start - 1), *anchors, (a_stop, b_stop)]
            pending_ranges += [
                (i + 1, k, j + 1, m)
                for (i, j), (k, m) in pairwise(boundaries)
                if k > i + 1
            ]
    return sorted(pairs)


def _index_line_positions(
    lines: Sequence[Hashable], line_range: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for line_idx in line_range:
        positions[lines[line_idx]].append(line_idx)
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence of pairs with increasing second elements, by patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _matching_blocks(pairs: list[tuple[int, int]]) -> Iterator[range]:
    """Yield the left-side index range of each run of pairs that is consecutive on both sides."""
    for _, run in groupby(
        range(len(pairs)), lambda i: (pairs[i][0] - i, pairs[i][1] - i)
    ):
        run = list(run)
        yield range(pairs[run[0]][0], pairs[run[-1]][0] + 1)
