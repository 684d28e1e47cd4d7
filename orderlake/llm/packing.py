"""Bin-pack documents into training sequences: pair up large pieces, then place small ones by best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size depends only on
the capacity. Spark numbers the pieces of each length and joins them to their placements in the plan. The result is
equivalent to running a single packer over the whole corpus, with no extra padding at partition boundaries.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from orderlake.llm import arrays
from orderlake.llm.documents import doc_id, text_or_empty
from orderlake.llm.tokenizing import (
    SLICE_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from orderlake.operators.split_window import SplitWindow
from orderlake.session import create_local_dataframe
from orderlake.storage.scratch import materialize


class Placement(NamedTuple):
    """Assigns consecutive pieces of one length to consecutive, equally full sequences, ``per_sequence`` to each."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class PackingPlan:
    """Computes the ``placements`` for a histogram of piece lengths, and the number of ``sequences`` required."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        if any(length is None or not 0 < length <= capacity for length in histogram):
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._histogram = histogram
        self._waiting = Counter(histogram)
        self._gaps: list[int] = []
        self._sequences_by_gap: dict[int, list[range]] = defaultdict(list)

        lengths = sorted(histogram, reverse=True)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in lengths:
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Pair the largest remaining piece with the largest that fits. A sequence holds at most two large pieces."""
        available = large_lengths[::-1]
        for length in large_lengths:
            while remaining := self._waiting[length]:
                gap = self._capacity - length
                cutoff = bisect_left(available, gap + 1)
                candidates = [
                    size
                    for size in available[max(0, cutoff - 2) : cutoff]
                    if size != length or remaining > 1
                ]
                if not candidates:
                    self._offer(
                        self._place(length, self._open(remaining), self._capacity), gap
                    )
                    continue
                match_len = candidates[-1]
                pairs = self._open(
                    remaining // 2
                    if match_len == length
                    else min(remaining, self._waiting[match_len])
                )
                self._place(length, pairs, self._capacity)
                self._offer(self._place(match_len, pairs, gap), gap - match_len)
                if match_len != length and not self._waiting[match_len]:
                    available.remove(match_len)
            if available and available[-1] == length:
                available.pop()

    def _best_fit(self, length: int) -> None:
        """Fill the smallest sufficient gap with as many pieces as fit, since it remains the best fit as it shrinks."""
        while remaining := self._waiting[length]:
            gap_index = bisect_left(self._gaps, length)
            gap = (
                self._gaps[gap_index] if gap_index < len(self._gaps) else self._capacity
            )
            per_sequence = min(gap // length, remaining)
            sequences = (
                self._open(remaining // per_sequence)
                if gap == self._capacity
                else self._take(gap, remaining // per_sequence)
            )
            self._offer(
                self._place(length, sequences, gap, per_sequence),
                gap - per_sequence * length,
            )

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _place(
        self, length: int, sequences: range, gap: int, per_sequence: int = 1
    ) -> range:
        n_placed = self._histogram[length] - self._waiting[length]
        n_pieces = len(sequences) * per_sequence
        self.placements.append(
            Placement(
                length,
                n_placed,
                n_pieces,
                sequences.start,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._waiting[length] -= n_pieces
        return sequences

    def _offer(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            if not self._sequences_by_gap[gap]:
                insort(self._gaps, gap)
            self._sequences_by_gap[gap].append(sequences)

    def _take(self, gap: int, max_count: int) -> range:
        sequences = self._sequences_by_gap[gap].pop()
        if not self._sequences_by_gap[gap]:
            self._gaps.remove(gap)
        self._offer(sequences[max_count:], gap)
        return sequences[:max_count]


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row's full text, append ``end_id``, and return its pieces as ``doc_id, piece, start, length, ids``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text produces only ``end_id``. Rows with a
    null or duplicate id are processed normally, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.batch_slices(batches, SLICE_BYTES):
            ids, offsets = get_worker_encoder(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            sizes = np.diff(offsets)
            counts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(batch)), counts)
            piece_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
            ends = sizes[rows] - (counts[rows] - 1 - piece_indices) * capacity
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": arrays.binary_array(
                        ids, arrays.lengths_to_offsets(ends - starts)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, contiguous from 0, replacing any columns with those names.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through. Pieces of equal length are placed in id
    order, nulls first, and duplicate rows are placed separately. Empty input returns no rows.
    """
    materialized = materialize(
        pieces.select(
            "length",
            "doc_id",
            "piece",
            monotonically_increasing_id().alias("tie_breaker"),
            struct("*").alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    plan = PackingPlan(
        dict(materialized.groupBy(valid_length).count().collect()), capacity
    )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    placements = create_local_dataframe(pieces.sparkSession, plan.placements, schema)

    length_window = SplitWindow(
        materialized, ["doc_id", "piece", "tie_breaker"], partition_by="length"
    )
    numbered = length_window.select(
        "length", "row", (length_window.row_number() - 1).alias("number")
    )
    index = col("number") - col("first_piece")
    assigned = numbered.join(broadcast(placements), "length").filter(
        (index >= 0) & (index < col("pieces"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", index, col("per_sequence")
    )
    offset = col("first_offset") + index % col("per_sequence") * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence: its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
