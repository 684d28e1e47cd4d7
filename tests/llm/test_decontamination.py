import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import decontamination, queries
from orderlake.llm.decontamination import (
    LeakRule,
    PassageIndex,
    decontaminate,
    find_leaks,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    make_edge_case_rows,
    get_executed_plan,
    random_text,
    read_sample_rows,
)

ITEM = random_text(1, 40)[:100].strip()
OTHER_ITEM = random_text(2, 90)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP matrix."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return frame(spark, rows, partitions=1).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None, database=None)
@given(
    passages=st.lists(st.text("ab", min_size=3, max_size=16), min_size=1, max_size=3),
    texts=st.lists(st.text("abc", max_size=50), max_size=4),
    percent=st.sampled_from([0, 13, 25]),
    q=st.integers(2, 3),
)
def test_qgram_filter_matches_full_alignment(passages, texts, percent, q):
    rule = LeakRule(passage_chars=16, min_chars=3, error_percent=percent, q=q)
    for text, leaks in zip(
        texts, PassageIndex(list(enumerate(passages)), rule).leaks(texts), strict=True
    ):
        distances = {
            item_id: min_substring_edit_distance(passage, text)
            for item_id, passage in enumerate(passages)
        }
        expected = {
            i: edits
            for i, edits in distances.items()
            if edits <= rule.edit_budget(len(passages[i]))
        }
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected
        assert all(
            min_substring_edit_distance(passages[leak["item_id"]], text[: leak["end"]])
            == leak["edits"]
            for leak in leaks
        )


def test_closer_match_in_previous_document_does_not_mask_leak():
    index = PassageIndex(
        [(0, "aaaa")], LeakRule(passage_chars=16, min_chars=3, error_percent=25, q=2)
    )
    assert [
        [leak["edits"] for leak in leaks]
        for leaks in index.leaks(["aaaa", "aaa", "aaa"])
    ] == [[0], [1], [1]]


@settings(max_examples=200, deadline=None, database=None)
@given(
    items=st.lists(st.text("ab", min_size=3, max_size=30), min_size=1, max_size=3),
    texts=st.lists(st.text("abc", max_size=40), max_size=3),
    percent=st.sampled_from([0, 13, 25]),
    q=st.integers(2, 3),
    per_section=st.sampled_from([1, 5, 99]),
)
def test_long_items_match_full_alignment_at_every_offset(
    items, texts, percent, q, per_section
):
    def min_passage_distance(item, text):
        return min(
            min_substring_edit_distance(item[start : start + 12], text)
            for start in range(max(1, len(item) - 11))
        )

    rule = LeakRule(passage_chars=12, min_chars=3, error_percent=percent, q=q)
    index = PassageIndex(
        [
            (i, section)
            for i, item in enumerate(items)
            for section in rule.sections(item, per_section)
        ],
        rule,
    )
    for text, leaks in zip(texts, index.leaks(texts), strict=True):
        distances = {
            item_id: min_passage_distance(item, text)
            for item_id, item in enumerate(items)
        }
        expected = {
            i: edits
            for i, edits in distances.items()
            if edits <= rule.edit_budget(min(12, len(items[i])))
        }
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected
        assert all(
            min_passage_distance(items[leak["item_id"]], text[: leak["end"]])
            == leak["edits"]
            for leak in leaks
        )


@pytest.mark.parametrize(
    ("rule", "length", "budget"),
    [(LeakRule(), 80, 6), (LeakRule(passage_chars=128), 128, 10)],
)
def test_finds_excerpt_at_every_offset(spark, rule, length, budget):
    def embed_excerpt(start, n_edits):
        # Inject synthetic typos.
        excerpt = enumerate(item[start : start + length])
        return (
            "zzz"
            + "".join(
                "#" if i % 11 == 5 and i < 11 * n_edits else char for i, char in excerpt
            )
            + "zzz"
        )

    item = OTHER_ITEM[:300].replace(" ", "_")
    cases = [
        (start, n_edits)
        for start in range(len(item) - length + 1)
        for n_edits in (0, budget, budget + 1)
    ]
    docs = frame(spark, [(i, embed_excerpt(*case)) for i, case in enumerate(cases)], 1)
    result = find_leaks(docs, benchmark(spark, [(1, item)]), rule).select(
        "doc_id", "leaks.edits"
    )
    assert dict(result.collect()) == {
        i: [n_edits] if n_edits <= budget else []
        for i, (_, n_edits) in enumerate(cases)
    }


@pytest.mark.parametrize(
    ("rule", "item"), [(LeakRule(), ITEM[:80]), (LeakRule(passage_chars=128), ITEM)]
)
def test_edit_budget_is_exact_and_matches_do_not_span_documents(
    monkeypatch, rule, item
):
    def add_typos(n_edits):
        # Inject synthetic typos.
        return "".join(
            "#" if i % 11 == 5 and i < 11 * n_edits else char
            for i, char in enumerate(item)
        )

    budget = rule.edit_budget(len(item))
    index = PassageIndex([(7, item)], rule)
    result = index.leaks(
        [add_typos(budget), add_typos(budget + 1), item[:50], item[50:]]
    )
    assert [[leak["edits"] for leak in leaks] for leaks in result] == [
        [budget],
        [],
        [],
        [],
    ]
    monkeypatch.setattr(decontamination, "_MAX_HITS", 1)
    for offset in range(0, 999, 37):
        assert index.leaks(["z" * offset + item + "z" * 900])[0][0][
            "end"
        ] == offset + len(item)
    with pytest.raises(ValueError, match="every q-gram"):
        LeakRule(error_percent=20)


def test_handles_edge_case_rows_with_benchmark_split_across_indexes(spark):
    reformatted_item = ITEM.upper().replace(" ", " \n\t")
    rows = make_edge_case_rows(
        [
            *EDGE_CASE_TEXTS,
            f"{random_text(3, 300) * 700} {OTHER_ITEM[150:350]}",
            random_text(4, 99),
            f"é {reformatted_item} é",
        ]
    )
    items = benchmark(
        spark, [(5, ITEM), (6, ITEM), (8, OTHER_ITEM), (9, None), (None, ""), (10, "a")]
    )
    expected_leaks = {rows[-7][1]: [8], f"é {reformatted_item} é": [5, 6]}
    docs = frame(spark, rows, partitions=2, clashing=True)
    result = find_leaks(docs, items, index_passages=5).collect()
    assert as_multiset(
        (row.doc_id, *(leak.item_id for leak in row.leaks)) for row in result
    ) == as_multiset((doc_id, *expected_leaks.get(text, [])) for doc_id, text in rows)
    assert as_multiset(decontaminate(docs, items)) == as_multiset(
        (*row, *COLLIDING_COLUMN_NAMES) for row in rows if row[1] not in expected_leaks
    )
    assert decontaminate(docs, benchmark(spark, [])).count() == len(rows)
    assert find_leaks(frame(spark, []), items).collect() == []


def test_item_split_across_indexes_is_deduplicated_to_closest_match(spark):
    item = OTHER_ITEM[:191] + "x"
    result = find_leaks(
        frame(spark, [(1, f"###{item[3:]}")], 1),
        benchmark(spark, [(None, item)]),
        index_passages=1,
    )
    assert [tuple(leak) for leak in result.first().leaks] == [(None, len(item), 0)]


def test_query_flags_contaminated_documents_without_shuffle(spark, data_dir):
    result = queries.benchmark_leaks(spark, str(data_dir / "sf0.01"))
    items = pa.compute.utf8_lower(
        pq.read_table(data_dir / "sf0.01" / "benchmark.parquet")["text"]
    ).to_pylist()
    exact_match_ids = {
        doc_id
        for doc_id, text in read_sample_rows(data_dir, "sf0.01")
        if any(item in text.lower() for item in items)
    }
    flagged_ids = {row.doc_id for row in result.collect() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_executed_plan(result)
