import random
import re
from collections import Counter

from pyspark.sql.functions import col

from orderlake import plain_sql
from orderlake.llm import queries
from orderlake.llm.quality_rules import (
    RULES,
    Rule,
    RuleEstimate,
    sort_by_rejection_per_cost,
    estimate_rules,
    first_rejection,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    as_multiset,
    frame,
    make_edge_case_rows,
    get_executed_plan,
    random_text,
    split_words,
)
from tests.sql_check import assert_matches_sql

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GOOD_TEXT = random_text(1, 80)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 20)} " * 4,
    "symbols": GOOD_TEXT.replace(" ", " | ", 12),
    "repeated_lines": GOOD_TEXT + "\nmore" * 4,
    "long_words": " ".join(word * 4 for word in GOOD_TEXT.split()),
    "short_words": " ".join(word[0] for word in GOOD_TEXT.split()),
    "few_letters": GOOD_TEXT.replace(" ", "2024. "),
    "shouting": GOOD_TEXT.upper(),
    "abusive": f"{GOOD_TEXT} You IDIOT, such morons.",
}


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    noise = ["".join(rng.choices("ab#  \n\r", k=rng.randint(0, 90))) for _ in range(60)]
    rows = make_edge_case_rows(
        [
            f"{random_text(3, 150_000)} {random_text(3, 500)}",
            "a a a a",
            "x y z x y z",
            *noise,
            *EDGE_CASE_TEXTS,
        ]
    )
    actual = evaluate_documents(
        frame(spark, rows, clashing=True), COUNTS, RULES[:1]
    ).collect()
    assert as_multiset(actual) == as_multiset(
        (doc_id, *reference_counts(text), len(split_words(text)) >= 50)
        for doc_id, text in rows
    )


def test_rules_reject_low_quality_text_in_any_order(spark):
    expected_rejections = {
        **{text: name for name, text in LOW_QUALITY_TEXTS.items()},
        GOOD_TEXT: None,
        f"{GOOD_TEXT} Take out the trash; idiotic.": None,
    }
    input_columns = {"text": col("text")}
    verdicts_df = frame(spark, list(enumerate(expected_rejections))).select(
        "text",
        first_rejection(RULES, input_columns),
        first_rejection(RULES[::-1], input_columns).isNull(),
    )
    assert as_multiset(verdicts_df) == as_multiset(
        (text, name, name is None) for text, name in expected_rejections.items()
    )


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("explosive", ("text",), lambda text: text.cast("int") > 0)
    verdict = first_rejection([RULES[0], raising_rule], {"text": col("text")})
    assert frame(spark, [(1, "no number")]).select(verdict).first()[0] == "too_short"


def test_rules_are_ordered_by_rejection_per_cost(spark):
    expensive = RuleEstimate(RULES[0], 0.9, 10)
    cheap = RuleEstimate(RULES[1], 0.2, 1)
    nonselective = RuleEstimate(RULES[2], 0, 0.1)
    assert sort_by_rejection_per_cost([nonselective, expensive, cheap]) == [
        cheap,
        expensive,
        nonselective,
    ]
    docs_df = frame(
        spark, list(enumerate([GOOD_TEXT, *[LOW_QUALITY_TEXTS["symbols"]] * 3]))
    )
    estimates = estimate_rules(docs_df, [RULES[0], RULES[2]])
    assert [(estimate.rule.name, estimate.selectivity) for estimate in estimates] == [
        ("symbols", 0.75),
        ("too_short", 0),
    ]


def test_filter_preserves_all_columns(spark):
    rows = [
        (1, GOOD_TEXT),
        (1, GOOD_TEXT),
        (None, GOOD_TEXT),
        (2, None),
        (3, ""),
        (4, LOW_QUALITY_TEXTS["repeated_phrases"]),
    ]
    filtered_df = filter_by_quality(frame(spark, rows, clashing=True), RULES[:2])
    assert as_multiset(filtered_df) == as_multiset(
        (*row, *COLLIDING_COLUMN_NAMES) for row in rows[:3]
    )
    assert filter_by_quality(frame(spark, []), RULES[:2]).collect() == []


def test_query_matches_sql_without_python_udfs_or_shuffles(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, str(data_dir / "sf0.01"))
    assert_matches_sql(
        verdicts_df.toArrow(),
        plain_sql.load_statements()["quality_verdicts"],
        data_dir / "sf0.01",
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(verdicts_df))
