import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.lyndon_sort import suffix_array
from orderlake.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def reference_substring_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ), deduplicated


def collect_results(df):
    return as_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(0, 1), max_size=9).map(lambda pattern: pattern * 7)
)
def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(("length", "group_tiles"), [(9, 4096), (29, 3)])
def test_repeats_in_skewed_groups_match_brute_force(
    large_table_spark, length, group_tiles
):
    rng = random.Random(length)
    passage = random_text(1, 12)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randint(0, 25)))

    rows = [
        (
            n,
            generate_noise()
            + passage[rng.randint(0, 30) :][: rng.randint(0, 40)]
            + generate_noise(),
        )
        for n in range(250)
    ]
    result_df = remove_repeated_substrings(
        frame(large_table_spark, rows), length, group_tiles
    )
    assert collect_results(result_df) == as_multiset(
        reference_substring_dedup(rows, length)
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 25_000)
    boundary_text = random_text(2, 99)
    texts = [
        long_text,
        f"<{long_text[32_600:33_000]}>{long_text[-200:]}",
        f"<{boundary_text[:199]}>",
        f"[{boundary_text[:199]}]",
        boundary_text[250:350],
        boundary_text[350:450],
        boundary_text[250:450],
        "ab" * 100,
        "ab" * 100 + "c",
        "xy" * 101,
        *EDGE_CASE_TEXTS,
    ]
    rows = make_edge_case_rows(texts)
    assert collect_results(
        remove_repeated_substrings(frame(spark, rows, clashing=True))
    ) == as_multiset(reference_substring_dedup(rows, 200))
    assert remove_repeated_substrings(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, deduplicated in reference_substring_dedup(
            read_sample_rows(data_dir), 200
        )
    )
    assert as_multiset(
        queries.deduplicated_substrings(spark, str(data_dir / "sf0.001"))
    ) == as_multiset(expected)
