"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows and a remainder (Ding et
al., "Fewer Truncations Improve Language Modeling", ICML 2024). Pieces are hashed into pools of a
few thousand. Each pool is a representative sample of the length distribution, so it packs about as
efficiently as the whole corpus would, regardless of source sizes.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.arrays import Batches
from shelfspark.llm.tokens import ID_BYTES, token_count, tokenize
from shelfspark.session import get_shuffle_partitions

# Bit offset of the pool id within a sequence id.
_POOL_SHIFT = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    documents_per_pool: int = 2048,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    Each document is encoded as its tokens followed by ``end_id``. ``start`` is the piece's token
    offset in its document, and ``offset`` is its token offset in its sequence. Sequences have no
    gaps and at most ``window`` tokens. Sequence ids are unique but not consecutive, and do not
    depend on the input's partitioning.

    Null or empty text is encoded as just ``end_id``. Duplicate rows are each packed, and a null
    ``doc_id`` is preserved. Pieces of equal length are placed in order of ``doc_id`` and ``start``.
    Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    num_pools = documents.count() // documents_per_pool + 1
    pieces = _split_documents(
        tokenize(documents.select("doc_id", "text"), tokenizer_file, end_id), window
    )

    def assign_sequences(batches: Batches) -> Batches:
        current_pool, open_windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    open_windows = OpenWindows(window)
                window_id, offset = open_windows.place(length)
                sequence_ids.append(pool << _POOL_SHIFT | window_id)
                offsets.append(offset)
            yield (
                batch.drop_columns("pool")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    pool_id = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_pools)).cast("int")
    # Assign pools to partitions round-robin; hash partitioning would cause skew through collisions.
    return (
        pieces.withColumn("pool", pool_id)
        .repartitionById(
            min(num_pools, get_shuffle_partitions(documents.sparkSession)),
            F.col("pool"),
        )
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            assign_sequences,
            f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence: sequence_id, ``ids`` padded to ``window``, n_tokens and offsets.

    ``offsets`` holds the start position of each piece, for attention masks and position resets.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(
        ids, window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .withColumns({"ids": padded_ids, "offsets": F.col("parts.offset")})
        .select("sequence_id", "ids", "n_tokens", "offsets")
    )


def _split_documents(tokenized: DataFrame, window: int) -> DataFrame:
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    first_byte = (start * ID_BYTES + 1).cast("int")
    return (
        tokenized.withColumn("doc_tokens", token_count("ids"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
        )
        .select(
            "doc_id",
            "start",
            F.least(doc_tokens - start, F.lit(window)).alias("length"),
            "doc_tokens",
            F.substring("ids", first_byte, window * ID_BYTES).alias("ids"),
        )
    )


class OpenWindows:
    """The open windows (bins) of one pool, in a segment tree indexed by remaining capacity.

    Leaf ``r`` is set if some window has remaining capacity ``r``, and an internal node is set if
    either child is. A best-fit lookup therefore takes O(log window) time, regardless of how many
    windows are open.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << window.bit_length()
        self._tree = bytearray(2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit window, or a new one, and return (window id, offset)."""
        capacity = self._tightest(length)
        if capacity is None:
            capacity, window_id = self._window, self._opened
            self._opened += 1
        else:
            window_id = self._with_room[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._update(capacity - length)
        return window_id, self._window - capacity

    def _tightest(self, length: int) -> int | None:
        tree, node = self._tree, self._first_leaf + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _update(self, capacity: int) -> None:
        tree = self._tree
        node = self._first_leaf + capacity
        tree[node] = bool(self._with_room[capacity])
        while node := node >> 1:
            tree[node] = tree[2 * node] | tree[2 * node + 1]
