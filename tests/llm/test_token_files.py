import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.errors import DataError
from orderlake.llm import queries
from orderlake.llm.huffman import CanonicalCode, code_lengths
from orderlake.llm.token_files import (
    parse_frames,
    read_canonical_code,
    read_token_files,
    write_token_files,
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


def expected_ids(text):
    return np.array(
        [*reference_token_ids(queries.TRAINING_TOKENIZER, text), 0], "<u4"
    ).tobytes()


@settings(max_examples=60, deadline=None, database=None)
@given(
    counts=st.lists(st.sampled_from([1, 1, 2, 3, 8, 50, 1000]), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).tolist()
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    ]
    assert (
        tuple(lengths) in valid_lengths
        and np.dot(counts, lengths) == np.dot(valid_lengths, counts).min()
    )


def test_codes_are_canonical():
    bits, checkpoints = CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), block_size=2
    )
    assert bits == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    ids=st.lists(st.integers(0, 29), min_size=1, max_size=200),
    block_size=st.integers(1, 40),
    max_bits=st.sampled_from([5, 12, 25]),
)
def test_blocks_decode_independently(ids, block_size, max_bits):
    counts = np.bincount(ids)
    code = CanonicalCode(
        code_lengths(np.where(counts, 3 ** np.arange(len(counts)), 0), max_bits)
    )
    bits, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(bits, checkpoints, block_size)[: len(ids)].tolist() == ids
    last_block = ids[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(bits, checkpoints[-1:], block_size)[: len(last_block)].tolist()
        == last_block
    )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path):
    rows = make_edge_case_rows([random_text(1, 300) * 1200, *EDGE_CASE_TEXTS])
    path = tmp_path / "tokens"
    docs_df = frame(spark, rows, clashing=True)
    write_token_files(
        docs_df,
        str(path),
        tokenizer_path(queries.TRAINING_TOKENIZER),
        end_id=0,
        shards=3,
    )
    actual = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert as_multiset((row.doc_id, bytes(row.ids)) for row in actual) == as_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual)]
    )[:-1].tolist()

    contents = b"".join(
        file.read_bytes() for file in sorted(path.glob("shard=*/part-*.tokens"))
    )
    stored_doc_ids = [
        doc_id
        for token_frame in parse_frames(contents)
        for doc_id in token_frame.doc_ids.to_pylist()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in actual]
        == [None, None, *sorted(doc_id for doc_id, _ in rows if doc_id is not None)]
    )
    assert len(contents) < 1.3 * sum(row.n_tokens for row in actual)

    largest_frame = max(
        parse_frames(contents), key=lambda token_frame: token_frame.sizes.sum()
    )
    all_token_ids = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    assert (
        largest_frame.ids(read_canonical_code(spark, str(path)), 1000, 1300)
        == all_token_ids[largest_frame.start :][1000:1300]
    ).all()
    # Deliberately corrupted copies of the files.
    for corrupted in (
        contents[:-9],
        contents[:50] + bytes([contents[50] ^ 1]) + contents[51:],
        b"x" + contents,
    ):
        with pytest.raises(DataError):
            list(parse_frames(corrupted))


def test_empty_input_produces_empty_dataset(spark, tmp_path):
    write_token_files(
        frame(spark, []),
        str(tmp_path / "none"),
        tokenizer_path(queries.TRAINING_TOKENIZER),
        0,
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_query_round_trips_sample(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(data_dir)):
        ids = expected_ids(text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert as_multiset(
        queries.token_file_round_trip(spark, str(data_dir / "sf0.001"))
    ) == as_multiset(expected)
