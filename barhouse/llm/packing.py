"""Pack tokenized documents into fixed-length training sequences with little splitting or padding.

Uses best-fit-decreasing bin packing as in Ding et al., "Fewer Truncations Improve Language
Modeling" (2024). Only documents longer than a sequence are split. Segments are hash-partitioned
into groups of bounded size, and each group is packed independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    xxhash64,
)

from barhouse.llm.pieces import PieceEncoder, PieceModel
from barhouse.llm.texts import (
    Texts,
    list_array_from_offsets,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from barhouse.sources.storage import create_writer

# Used only to estimate the number of groups.
BYTES_PER_TOKEN = 3
# Per-segment overhead in tokens, which bounds the number of tiny segments in a group.
SEGMENT_TOKENS = 32
ROW_GROUP_BYTES = 32 * 1024**2

_SEQUENCE_SCHEMA = (
    "pack_group long, sequence long, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


class CapacityTree:
    """Segment tree that indexes open sequences by their remaining capacity."""

    def __init__(self, length: int):
        self._n_leaves = 1 << length.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._sequences: dict[int, list[int]] = {}

    def put(self, sequence_id: int, capacity: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences.setdefault(capacity, []).append(sequence_id)
        self._update(capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `size` as (id, capacity), or return None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        capacity = node - self._n_leaves
        sequence_id = self._sequences[capacity].pop()
        self._update(capacity)
        return sequence_id, capacity

    def _update(self, capacity: int) -> None:
        max_capacity = self._most_room
        node = self._n_leaves + capacity
        max_capacity[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            max_capacity[node] = max(max_capacity[2 * node], max_capacity[2 * node + 1])


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """Assign each segment a zero-based sequence id, longest first, with ties in input order."""
    tree = CapacityTree(length)
    assignments = np.zeros(len(sizes), np.int64)
    n_sequences = 0
    order = np.argsort(-sizes, kind="stable")
    for segment_idx, size in zip(order.tolist(), sizes[order].tolist()):
        sequence_id, capacity = tree.take(size) or (n_sequences, length)
        assignments[segment_idx], n_sequences = sequence_id, max(
            n_sequences, sequence_id + 1
        )
        if capacity > size:
            tree.put(sequence_id, capacity - size)
    return assignments


@dataclass(frozen=True)
class SequencePacker:
    """Packs token ids from `model` into sequences of `length`, about `group_tokens` at a time.

    Each sequence is one row, keyed by `pack_group` and `sequence`. Its `input_ids` and
    `position_ids` are matrix rows of `length` little-endian `dtype` integers. Segment `i` occupies
    the slice `cu_seqlens[i]:cu_seqlens[i + 1]` and holds the tokens of document `doc_ids[i]`
    starting at `doc_offsets[i]`. Position ids restart at 0 for each segment. Both arrays are
    zero-padded after `n_tokens` entries.
    """

    model: PieceModel
    length: int = 2048
    group_tokens: int = 4 * 1024**2

    def __post_init__(self) -> None:
        if min(self.length, self.group_tokens) < 1:
            raise ValueError("sequences and groups hold at least one token")

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype: uint16, or uint32 if token ids or positions would overflow it."""
        return np.dtype(
            "<u2" if max(len(self.model.widths), self.length) <= 2**16 else "<u4"
        )

    def pack(self, documents: DataFrame) -> DataFrame:
        """Return sequences containing every token once. Shuffles token ids rather than text.

        The result does not depend on the input's partitioning. A null or empty text becomes a
        segment with only the end token. Rows with a null or duplicate `doc_id` are packed like any
        other. Other columns are ignored, and empty input returns no sequences.
        """

        def encode_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
            encoder = PieceEncoder(self.model)
            for texts in batches:
                parts = [
                    self._cut(ids.astype(self.dtype)) for ids in encoder.ids(texts)
                ]
                yield pa.array(parts, pa.list_(pa.binary()))

        row_bytes = (
            coalesce(octet_length("text"), lit(0)) + BYTES_PER_TOKEN * SEGMENT_TOKENS
        )
        n_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
        n_groups = 1 + n_bytes // (BYTES_PER_TOKEN * self.group_tokens)
        parts = map_texts(col("text"), encode_batches, "array<binary>")
        segments = (
            documents.select(col("doc_id").cast("long"), parts.alias("parts"))
            # `parts` is never empty. The outer explode stops Spark encoding twice to check that.
            .select(
                "doc_id", posexplode_outer("parts").alias("part", "ids")
            ).withColumn(
                "pack_group", pmod(xxhash64("doc_id", "part", "ids"), lit(n_groups))
            )
        )
        sorted_segments = segments.repartition("pack_group").sortWithinPartitions(
            "pack_group", "doc_id", "part", "ids"
        )
        return sorted_segments.mapInArrow(self._pack_partition, _SEQUENCE_SCHEMA)

    def write(self, documents: DataFrame, path: str) -> DataFrame:
        """Pack the documents into a new Parquet table at `path`, and return that table."""
        options = {"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}
        create_writer(self.pack(documents), "errorifexists").options(**options).parquet(
            path
        )
        return documents.sparkSession.read.schema(_SEQUENCE_SCHEMA).parquet(path)

    def matrix(self, rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode `input_ids` or `position_ids`, as read by a data loader, into a matrix."""
        return np.frombuffer(b"".join(rows.to_pylist()), self.dtype).reshape(
            -1, self.length
        )

    def _cut(self, ids: np.ndarray) -> list[bytes]:
        return [
            ids[start : start + self.length].tobytes()
            for start in range(0, len(ids), self.length)
        ]

    def _pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Pack one group at a time, flushing early when duplicate rows make a group oversized."""
        buffer: list[dict] = []
        bytes_per_id = self.dtype.itemsize
        buffered_tokens = 0
        n_sequences = 0
        for segment in (row for batch in batches for row in batch.to_pylist()):
            group_ended = (
                bool(buffer) and segment["pack_group"] != buffer[0]["pack_group"]
            )
            if group_ended or buffered_tokens >= 4 * self.group_tokens:
                yield (packed := self._sequences(buffer, n_sequences))
                buffer = []
                buffered_tokens = 0
                n_sequences = 0 if group_ended else n_sequences + len(packed)
            buffer.append(segment)
            buffered_tokens += len(segment["ids"]) // bytes_per_id + SEGMENT_TOKENS
        if buffer:
            yield self._sequences(buffer, n_sequences)

    def _sequences(
        self, segments: list[dict], first_sequence_id: int
    ) -> pa.RecordBatch:
        sizes = (
            np.array([len(segment["ids"]) for segment in segments])
            // self.dtype.itemsize
        )
        assignments = best_fit_decreasing(sizes, self.length)
        order = np.lexsort([-sizes, assignments])
        segments, sizes = [segments[idx] for idx in order], sizes[order]
        counts = np.bincount(assignments)
        sequence_offsets = lengths_to_offsets(counts)
        token_offsets = lengths_to_offsets(sizes)
        n_tokens = np.diff(token_offsets[sequence_offsets])
        token_mask = np.arange(self.length) < n_tokens[:, None]

        def build_padded_rows(parts: list[bytes]) -> pa.Array:
            matrix = np.zeros(token_mask.shape, self.dtype)
            matrix[token_mask] = np.frombuffer(b"".join(parts), self.dtype)
            return pa.array([row.tobytes() for row in matrix])

        positions = np.arange(self.length, dtype=self.dtype)
        cu_seqlens = token_offsets[concat_ranges(sequence_offsets[:-1], counts + 1)]
        cu_seqlens -= np.repeat(token_offsets[sequence_offsets[:-1]], counts + 1)
        doc_ids = pa.array([segment["doc_id"] for segment in segments], pa.int64())
        doc_offsets = np.array([segment["part"] for segment in segments]) * self.length
        return pa.record_batch(
            {
                "pack_group": np.full(len(counts), segments[0]["pack_group"]),
                "sequence": first_sequence_id + np.arange(len(counts)),
                "n_tokens": n_tokens.astype(np.int32),
                "input_ids": build_padded_rows(
                    [segment["ids"] for segment in segments]
                ),
                "position_ids": build_padded_rows(
                    [positions[:size].tobytes() for size in sizes]
                ),
                "cu_seqlens": list_array_from_offsets(
                    cu_seqlens.astype(np.int32), lengths_to_offsets(counts + 1)
                ),
                "doc_ids": list_array_from_offsets(doc_ids, sequence_offsets),
                "doc_offsets": list_array_from_offsets(doc_offsets, sequence_offsets),
            }
        )
