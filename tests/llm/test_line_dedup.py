import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa

from orderlake.llm import queries
from orderlake.llm.line_dedup import MIN_CHARS, MIN_LINES, dedup_lines
from orderlake.llm.prefix_doubling import common_prefixes, suffix_array
from orderlake.storage.scratch import Scratch
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    get_executed_plan,
    random_text,
    read_sample_rows,
    split_words,
)


def reference_line_dedup(rows, min_lines, min_chars, min_words=2, min_documents=20):
    """Deduplicate lines by brute force, comparing each suffix with all earlier ones that share its first line."""
    documents = {doc_id: tuple(text.split("\n")) for doc_id, text in sorted(rows)}
    doc_freqs = Counter(line for lines in documents.values() for line in set(lines))
    seen_suffixes, deleted = defaultdict(list), set()
    for doc_id, lines in documents.items():
        for start, line in enumerate(lines):
            run = max(
                (
                    commonprefix([lines[start:], suffix])
                    for suffix in seen_suffixes[line]
                ),
                key=len,
                default=(),
            )
            word_doc_freqs = [
                doc_freqs[run_line]
                for run_line in run
                for word in split_words(run_line)
                if any(map(str.isalnum, word))
            ]
            is_boilerplate = (
                len(word_doc_freqs) >= min_words
                or max(word_doc_freqs, default=0) >= min_documents
            )
            if len(run) >= min_lines and (
                is_boilerplate
                or sum(len(run_line) + 1 for run_line in run) >= min_chars
            ):
                deleted |= {(doc_id, start + offset) for offset in range(len(run))}
            seen_suffixes[line].append(lines[start:])
    return {
        doc_id: "\n".join(
            line for index, line in enumerate(lines) if (doc_id, index) not in deleted
        )
        for doc_id, lines in documents.items()
    }


def test_suffix_array_and_common_prefixes_match_naive_sort(spark):
    sequences = ["banana", "ananas", "aaaaaaaa", "banana", "b"]
    rows = [
        {"sequence": n, "offset": offset, "symbol": symbol}
        for n, text in enumerate(sequences)
        for offset, symbol in enumerate(text)
    ]
    sorted_suffixes = sorted(
        (sequences[row["sequence"]][row["offset"] :], row["sequence"], row["offset"])
        for row in rows
    )
    with Scratch(spark) as scratch:
        suffixes_df = suffix_array(
            spark.createDataFrame(pa.Table.from_pylist(rows)), scratch
        )
        ranks_df = suffixes_df.select("rank", "sequence", "offset")
        assert as_multiset(ranks_df) == as_multiset(
            (rank, *suffix[1:]) for rank, suffix in enumerate(sorted_suffixes)
        )
        lcp_lengths = enumerate(
            (len(commonprefix([a[0], b[0]])) for a, b in pairwise(sorted_suffixes)),
            start=1,
        )
        assert as_multiset(common_prefixes(suffixes_df, scratch)) == as_multiset(
            entry for entry in lcp_lengths if entry[1]
        )


def test_random_runs_match_brute_force(large_table_spark):
    rng = random.Random(5)
    texts = [
        "\n".join(rng.choices(["", "a", "bb", "cccc", "d" * 7, f"only {n}"], k=n % 12))
        for n in range(50)
    ]
    rows = list(enumerate(texts + [texts[23]] * 25))
    result_df = dedup_lines(
        frame(large_table_spark, rows), min_lines=2, min_chars=9
    ).select("row.doc_id", "text")
    assert dict(result_df.collect()) == reference_line_dedup(rows, 2, 9)


def test_random_short_runs_match_brute_force(spark):
    rng = random.Random(6)
    lines = [
        "",
        "",
        "}",
        "* * *",
        "a",
        "a",
        "a",
        "b",
        "c",
        "d",
        "é 1",
        "e - f",
        "g h i",
    ]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"only{n}"], k=n % 12))) for n in range(60)
    ]
    result_df = dedup_lines(frame(spark, rows), min_words=3, min_documents=30).select(
        "row.doc_id", "text"
    )
    assert dict(result_df.collect()) == reference_line_dedup(
        rows, MIN_LINES, MIN_CHARS, 3, 30
    )


def test_removes_short_boilerplate_but_keeps_blanks_punctuation_and_infrequent_words(
    spark,
):
    boilerplate = {
        "Shared under the open licence.": 300,
        "Read more": 2,
        "Advertisement": 20,
    }
    preserved = {"": 300, "}": 300, "* * *": 300, "Yes.": 19}
    rows, expected = [], []
    for line, doc_count in (boilerplate | preserved).items():
        for copy_index in range(doc_count):
            n = len(rows)
            rows.append((n, f"top {n}\n{line}\nend {n}"))
            expected.append(
                (n, f"top {n}\nend {n}")
                if copy_index and line in boilerplate
                else rows[-1]
            )
    # Neither duplicate rows nor repeats within a document increase a line's document frequency.
    extra_rows = [rows[-1], (len(rows), "\n".join(f"No.\nown {n}" for n in range(30)))]
    assert as_multiset(
        dedup_lines(frame(spark, rows + extra_rows)).select("row.doc_id", "text")
    ) == as_multiset(expected + extra_rows)


def test_detects_duplicate_runs_at_different_line_offsets(spark):
    rows = [
        (doc_id, "".join(f"own {doc_id} {n}\n" for n in range(doc_id)) + "shared\nx")
        for doc_id in range(9, 0, -1)
    ]
    rows.append((0, "shared"))
    result_df = dedup_lines(frame(spark, rows, partitions=1), min_chars=5).select(
        "row.doc_id", "text"
    )
    assert dict(result_df.collect()) == reference_line_dedup(rows, 1, 5)


def test_removes_short_trailing_lines_within_duplicate_run(spark):
    banner = random_text(1, 12)
    rows = [
        (1, f"{banner}\nHome"),
        (2, f"{banner}\nShop\nCart\nown"),
        (3, f"{banner}\nShop\nCart\nHome"),
    ]
    result_df = dedup_lines(frame(spark, rows)).select("row.doc_id", "text")
    assert dict(result_df.collect()) == {1: rows[0][1], 2: "Shop\nCart\nown", 3: "Home"}


def test_handles_edge_case_rows(spark):
    banner = random_text(1, 12)
    body = "\n".join(f"line {index}" for index in range(60_000))
    expected = {
        (
            1,
            f"top\n{banner}\n}}\nmiddle\n{banner}\n}}\nend\n}}",
        ): f"top\n{banner}\n}}\nmiddle\nend\n}}",
        (2, f"{body}\n{banner}\n}}"): body,
        (2, "the same id"): "the same id",
        (None, f"{banner}\n}}"): "",
        **{(10 + index, text): text for index, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [*expected, next(iter(expected))]
    actual = dedup_lines(frame(spark, rows, clashing=True)).collect()
    assert as_multiset((*row.row, row.text) for row in actual) == as_multiset(
        (*row, *COLLIDING_COLUMN_NAMES, expected[row]) for row in rows
    )
    assert {tuple(span) for row in actual for span in row.deleted} == {
        (4, 6),
        (60_000, 60_002),
        (0, 2),
    }
    assert dedup_lines(frame(spark, [])).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, data_dir):
    result_df = queries.deduplicated_lines(spark, str(data_dir / "sf0.001"))
    expected = reference_line_dedup(read_sample_rows(data_dir), MIN_LINES, MIN_CHARS)
    assert {row.doc_id: row.text for row in result_df.collect()} == expected
    assert not re.search("Python|Arrow", get_executed_plan(result_df))
