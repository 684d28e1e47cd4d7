"""Test cached encoding and rank-synchronous BPE token counting against the ``tokenizers`` library on full texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, tokenizing
from orderlake.llm.token_counts import MergeTable, TokenCounter, count_tokens
from orderlake.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    reference_token_ids,
    loaded,
    make_edge_case_rows,
    get_executed_plan,
    random_text,
    read_sample_rows,
)

TOKENIZER_FILES = [queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER]
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    " ",
    "a",
    "aa",
    "Th",
    "é",
    "\u0301",
    "'s",
    "'",
    "1",
    "!",
    "語",
    "😀",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "Σ",
    "\x1f",
    ".",
    ",",
    "İ",
    "Я",
    "\x00",
    "Ā",
    "×",
    "÷",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None)
@given(texts=TEXTS)
def test_ids_and_counts_match_reference_tokenizer(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    ids, offsets = loaded(Encoder, name).encode(pa.array(texts), end_id=7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*token_ids, 7] for token_ids in expected
    ]
    assert loaded(TokenCounter, name).count(pa.array(texts)).tolist() == [
        len(token_ids) for token_ids in expected
    ]


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 400)
    for seed in (1, 2, 1):
        ids, _ = loaded(Encoder, TOKENIZER_FILES[0]).encode(
            pa.array([random_text(seed, 50)]), end_id=0
        )
        assert ids[:-1].tolist() == reference_token_ids(
            TOKENIZER_FILES[0], random_text(seed, 50)
        )


def test_overlapping_pairs_merge_left_to_right():
    table = MergeTable(np.array([(0, 0, 2), (2, 2, 3), (0, 1, 4)]))
    sequences = [[0, 0, 0], [0] * 5, [0, 0, 0, 1], [1], [1, 0]]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert table.surviving_symbols(np.concatenate(sequences), offsets).tolist() == [
        2,
        2,
        2,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="ranks before"):
        MergeTable(np.array([(2, 0, 3), (0, 0, 2)]))


def test_counts_tokens_in_edge_case_rows(spark):
    rows = make_edge_case_rows([random_text(1, 300) * 1200, *EDGE_CASE_TEXTS])
    path = tokenizer_path(TOKENIZER_FILES[1])
    counts_df = count_tokens(frame(spark, rows, partitions=2, clashing=True), path)
    assert as_multiset(counts_df) == as_multiset(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(TOKENIZER_FILES[1], text)),
        )
        for doc_id, text in rows
    )
    assert count_tokens(frame(spark, []), path).collect() == []


def test_query_counts_sample_tokens_without_shuffle(spark, data_dir):
    counts_df = queries.document_token_counts(spark, str(data_dir / "sf0.001"))
    expected = [
        (doc_id, len(text.encode()), len(reference_token_ids(TOKENIZER_FILES[1], text)))
        for doc_id, text in read_sample_rows(data_dir)
    ]
    assert as_multiset(counts_df) == as_multiset(
        (*row, row[2] > 2048) for row in expected
    )
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and get_executed_plan(counts_df).count("ArrowEvalPython") == 1
    )
