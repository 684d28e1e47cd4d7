import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from orderlake.llm import queries
from orderlake.llm.packing import (
    PackingPlan,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from orderlake.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def reference_bin_packing(lengths, capacity):
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidate_items := [n for n in large_items if n + bins[-1][0] <= capacity]:
            large_items.remove(candidate_items[-1])
            bins[-1].append(candidate_items[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return sorted(map(sum, bins))


def sequence_token_counts(placements):
    """Return sorted per-sequence token counts, asserting the ``(sequence, offset, length)`` rows are contiguous."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == token_counts[sequence]
        token_counts[sequence] += length
    return sorted(token_counts.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*reference_token_ids(queries.TRAINING_TOKENIZER, text), 2], "<u4"
        )
        for piece_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 40))
def test_plan_matches_reference_bin_packing(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    plan = PackingPlan(Counter(lengths), capacity)
    placements = [
        (
            first_sequence + n // per_sequence,
            first_offset + n % per_sequence * length,
            length,
        )
        for length, _, piece_count, first_sequence, per_sequence, first_offset in plan.placements
        for n in range(piece_count)
    ]
    assert sorted(placement[2] for placement in placements) == sorted(lengths)
    assert sequence_token_counts(placements) == reference_bin_packing(
        lengths, capacity
    ) and plan.sequences == len(sequence_token_counts(placements))


def test_plan_size_is_bounded_for_large_corpus():
    histogram = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**10, 1024).tolist(), start=1)
    )
    assert len(PackingPlan(histogram, 1024).placements) < 10_000
    with pytest.raises(ValueError, match="length"):
        PackingPlan({1025: 1}, 1024)


def test_packs_edge_case_rows_without_truncation(spark):
    rows = make_edge_case_rows(
        [random_text(1, 20_000), *EDGE_CASE_TEXTS, *["tie"] * 150]
    )
    path = tokenizer_path(queries.TRAINING_TOKENIZER)
    pieces_df = split_into_pieces(
        frame(spark, rows, partitions=2, clashing=True), path, 64, end_id=2
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("old"), "row": lit(1), "number": lit(2)}),
        64,
    )
    actual = packed_df.collect()
    assert as_multiset((*row[:4], bytes(row.ids)) for row in actual) == as_multiset(
        expected_pieces(rows, 64)
    )
    lengths = [row.length for row in actual]
    assert sequence_token_counts(
        (row.sequence_id, row.offset, row.length) for row in actual
    ) == reference_bin_packing(lengths, 64)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        for row in actual
    )
    assert (
        pack_pieces(
            split_into_pieces(frame(spark, []), path, 64, end_id=2), 64
        ).collect()
        == []
    )


def test_query_packs_sample_with_high_utilization(spark, data_dir):
    actual = queries.packed_sequences(spark, str(data_dir / "sf0.001")).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(read_sample_rows(data_dir), 1024)
    ]
    token_counts = sequence_token_counts(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert as_multiset(row[:5] for row in actual) == as_multiset(expected)
    assert max(token_counts) <= 1024 and sum(token_counts) > 0.97 * 1024 * len(
        token_counts
    )
