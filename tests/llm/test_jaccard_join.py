import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.divide_skip import NEVER, InvertedLists
from orderlake.llm.jaccard_join import (
    _SimilarityJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from orderlake.llm.shingles import Similarity
from orderlake.storage.scratch import Scratch
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def make_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(set_a & set_b)) and 100 * overlap >= 75 * (
            len(set_a) + len(set_b) - overlap
        ):
            yield a, b, overlap / (len(set_a) + len(set_b) - overlap)


def expected_duplicate_groups(rows, width=5):
    shingle_sets, labels = [make_shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, other in zip(rows, labels, strict=True)
            if other == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicates():
    """Generate small-vocabulary texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(3)
    vocabulary = random_text(1, 60).split()
    texts = [vocabulary[:24], vocabulary[15:45]]
    while len(texts) < 260:
        words = rng.choice(texts)
        texts.append(
            rng.sample(words, len(words) - rng.randint(0, 4))
            + rng.sample(vocabulary, 3)
        )
    return [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(texts + [texts[7]] * 120)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    data=st.data(),
    sets=st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    query=st.sets(st.integers(0, 17), min_size=1),
)
def test_divide_skip_matches_brute_force_overlap_counts(data, sets, query):
    thresholds = [data.draw(st.integers(3, 7) | st.just(NEVER)) for _ in sets]
    # Expand each token into 20 so that the thresholds are large enough to trigger skipping in the merge.
    index = InvertedLists(
        [
            np.array([20 * token + i for token in tokens for i in range(20)])
            for tokens in sets
        ]
    )
    result = index.search(
        np.array([20 * token + i for token in query for i in range(20)]),
        np.array([min(20 * threshold, NEVER) for threshold in thresholds]),
    )
    assert list(result) == [
        (i, 20 * len(tokens & query))
        for i, tokens in enumerate(sets)
        if len(tokens & query) >= thresholds[i]
    ]


def test_shingle_sets_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["A b\x0bC", " a B c ", "É b c", "é b c", "a b c d e a b c d e", "x " * 9]
    result = Similarity().sets(pa.array(texts))
    assert [len(shingles) for shingles in result] == [
        len(make_shingles(text)) for text in texts
    ]
    assert result[-6] == result[-5] and result[-4] != result[-3]


def test_groups_across_many_blocks_match_brute_force(large_table_spark):
    rows = make_near_duplicates()
    result = near_duplicate_groups(
        frame(large_table_spark, rows), Similarity(words=1), block_load=2500
    )
    expected = list(expected_duplicate_groups(rows, width=1))
    assert (
        as_multiset(result) == as_multiset(expected)
        and len({row[2] for row in expected}) > 2
    )


def test_similar_pairs_match_brute_force(spark):
    rows = make_near_duplicates()
    pairs, members = similar_pairs(
        frame(spark, rows), Similarity(words=1), block_load=9000
    )
    min_id_by_shingles = {
        make_shingles(text, 1): doc_id for doc_id, text in reversed(rows)
    }
    ids = list(min_id_by_shingles.values())
    assert as_multiset(pairs) == as_multiset(
        (*sorted([ids[a], ids[b]]), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(list(min_id_by_shingles))
    )
    assert as_multiset(members) == as_multiset(
        (doc_id, min_id_by_shingles[make_shingles(text, 1)]) for doc_id, text in rows
    )


def test_templated_pages_that_cannot_match_are_pruned_before_search(spark):
    template = random_text(0, 164)
    excerpt = random_text(0, 100)
    texts = [
        f"{template} {random_text(seed, n_words)}"
        for seed, n_words in enumerate([20, 33, *[34, 40, 50] * 200], start=1)
    ]
    rows = list(enumerate([*texts, excerpt]))
    with Scratch(spark) as scratch:
        join = _SimilarityJoin(frame(spark, rows), Similarity(), 2500, scratch)
        assert as_multiset(join.members.select("size")) == as_multiset([(180,), (193,)])
        expected = [
            pair[2:]
            for pair in brute_force_similar_pairs(
                [make_shingles(text) for _, text in rows]
            )
        ]
        assert (
            as_multiset(join.all_links().select("jaccard")) == as_multiset(expected)
            and len(expected) == 1
        )


def test_handles_edge_case_rows(spark):
    at_threshold = [random_text(2, 44), random_text(2, 34)]
    below_threshold = [random_text(3, 45), random_text(3, 34)]
    rows = make_edge_case_rows(
        [
            random_text(1, 60_000),
            random_text(1, 50_000),
            *at_threshold,
            *below_threshold,
            "A",
            *EDGE_CASE_TEXTS,
        ]
    )
    docs = frame(spark, rows, clashing=True)
    expected = list(expected_duplicate_groups(rows))
    assert [row[2] for row in expected[:6]] == [0, 0, 2, 2, 4, 5]
    assert as_multiset(near_duplicate_groups(docs)) == as_multiset(expected)
    deduplicated_rows = {
        row for row, group in zip(rows, expected, strict=True) if row[0] == group[2]
    }
    assert as_multiset(drop_near_duplicates(docs)) == as_multiset(
        (*row, *COLLIDING_COLUMN_NAMES) for row in deduplicated_rows
    )
    assert drop_near_duplicates(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    result = queries.near_duplicate_components(spark, str(data_dir / "sf0.001"))
    assert as_multiset(result) == as_multiset(
        expected_duplicate_groups(read_sample_rows(data_dir))
    )
