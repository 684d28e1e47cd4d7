"""Heuristic quality rules, run as a short-circuit cascade ordered by rejection rate per unit cost.

Every rule is a row-level Spark SQL expression, so applying it needs no Python on the executors and no shuffle.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.documents import WHITE_SPACE, doc_id, let, text_or_empty
from orderlake.operators.frames import sample_rows, with_column_evaluated_once
from orderlake.storage.scratch import Scratch

# Common English insults. A single match is a weak signal, so the rule requires multiple distinct matches.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


def _words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _char_counter(character_class: str) -> Callable[[Column], Column]:
    return lambda text: length(text) - length(
        regexp_replace(text, f"{character_class}+", "")
    )


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _filter_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(values: Column) -> Column:
        return F.filter(
            values,
            lambda value, index: (key(value) == key(get(values, index + 1)))
            | (key(value) == key(get(values, index - 1))),
        )

    return let(sorted_values, keep_duplicates)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram's hash and index are packed into one integer and sorted to find candidate duplicates. Only those few
    candidates are then compared by text, which rules out hash collisions.
    """

    def get_trigram(index: Column) -> list[Column]:
        return [get(words, index), get(words, index + 1), get(words, index + 2)]

    def pack_hash_and_index(index: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(index)), 32).bitwiseOR(index)

    def unpack_trigram(packed: Column) -> Column:
        index = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(index)).alias("window"), index.alias("place")
        )

    sorted_hashes = sort_array(
        transform(sequence(lit(0), size(words) - 3), pack_hash_and_index)
    )
    candidates = _filter_adjacent_duplicates(
        sorted_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_adjacent_duplicates(
        sort_array(transform(candidates, unpack_trigram)), lambda x: x["window"]
    )
    covered_indices = flatten(
        transform(repeated, lambda x: sequence(x["place"], x["place"] + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered_indices))).otherwise(0)


def _distinct_insults(text: Column) -> Column:
    """Count distinct insults. A substring check runs first to skip the slower word-boundary regex for most words."""

    def count_matches(lowered: Column) -> Column:
        matches = (
            lowered.contains(word) & lowered.rlike(rf"(?<!\p{{L}}){word}s?(?!\p{{L}})")
            for word in INSULTS
        )
        return sum(is_match.cast("int") for is_match in matches)

    return let(lower(text), count_matches)


# Maps each measure to the name of its input and the function that computes it.
MEASURES: Mapping[str, tuple[str, Callable[[Column], Column]]] = {
    "words": ("text", _words),
    "lines": (
        "text",
        lambda text: F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        ),
    ),
    "n_words": ("words", size),
    "n_lines": ("lines", size),
    "word_chars": ("words", lambda words: length(concat_ws("", words))),
    "n_symbols": ("text", _char_counter("[#*$%&|<>]")),
    "n_non_letters": ("text", _char_counter(rf"[^\p{{L}}{WHITE_SPACE}\p{{M}}]")),
    "n_capitals": ("text", _char_counter(r"\p{Lu}")),
    "n_dup_lines": ("lines", _count_duplicates),
    "n_repeat_words": ("words", _words_in_repeated_windows),
    "n_insults": ("text", _distinct_insults),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``rejects`` predicate takes the named measures (or ``text``) and is true on failure."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured by running it alone on a sample."""

    rule: Rule
    selectivity: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.selectivity / self.seconds


def percent_threshold_rule(
    name: str, numerator: str, denominator: str, percent: int
) -> Rule:
    return Rule(
        name,
        (numerator, denominator),
        lambda n, total: 100 * n.cast("long") > percent * total.cast("long"),
    )


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda n_words: n_words < 50),
    percent_threshold_rule("repeated_phrases", "n_repeat_words", "n_words", 50),
)
RULES = (
    *BASE_RULES,
    percent_threshold_rule("symbols", "n_symbols", "n_words", 10),
    percent_threshold_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    percent_threshold_rule("long_words", "word_chars", "n_words", 1200),
    percent_threshold_rule("short_words", "n_words", "word_chars", 50),
    percent_threshold_rule("few_letters", "n_non_letters", "word_chars", 40),
    percent_threshold_rule("shouting", "n_capitals", "word_chars", 60),
    Rule("abusive", ("n_insults",), lambda n_insults: n_insults >= 2),
)


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> list[RuleEstimate]:
    """Profile each rule on a random sample and return the estimates, most cost-effective first (stable sort)."""
    with Scratch(docs.sparkSession) as scratch:
        sampled_docs, _ = sample_rows(docs.select(text_or_empty()), sample_size)
        sample = scratch.materialize(sampled_docs.repartition(1)).coalesce(1)

        def profile_rule(rule: Rule) -> tuple[float, float]:
            rate_df = sample.agg(
                avg(
                    first_rejection([rule], {"text": col("text")})
                    .isNotNull()
                    .cast("int")
                )
            )
            start_time = time.perf_counter()
            return rate_df.collect()[0][0] or 0.0, time.perf_counter() - start_time

        baseline_rule = Rule("reading", ("text",), lambda text: octet_length(text) < 0)
        profile_rule(baseline_rule)
        profiles = [profile_rule(rule) for rule in rules]
        overhead = min(
            seconds for _, seconds in [profile_rule(baseline_rule), *profiles]
        )
    estimates = [
        RuleEstimate(rule, selectivity, max(seconds - overhead, 0.001))
        for rule, (selectivity, seconds) in zip(rules, profiles, strict=True)
    ]
    return sort_by_rejection_per_cost(estimates)


def sort_by_rejection_per_cost(estimates: Sequence[RuleEstimate]) -> list[RuleEstimate]:
    return sorted(
        estimates, key=lambda estimate: (-estimate.rejection_per_cost, estimate.seconds)
    )


def first_rejection(rules: Sequence[Rule], computed: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that rejects the row, or null if it passes every rule.

    ``computed`` holds ``text`` and any precomputed measures. Other measures are computed lazily, when the first rule
    that needs them is reached, and reused by later rules.
    """
    if not rules:
        return lit(None).cast("string")
    rule = rules[0]

    def apply_rule(values: Mapping[str, Column]) -> Column:
        is_rejected = rule.rejects(*(values[name] for name in rule.measures))
        return when(is_rejected, rule.name).otherwise(
            first_rejection(rules[1:], values)
        )

    return _with_measures(rule.measures, computed, apply_rule)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 1000
) -> DataFrame:
    """Return the rows whose full text passes every rule, preserving all columns.

    Sampling only determines the rule order and never changes the result. Null or empty text has no words and is
    rejected as too short. Rows are evaluated independently, so null ids and duplicate rows get no special handling.
    Empty input produces empty output.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_size)
    ]
    return docs.filter(
        first_rejection(ordered_rules, {"text": text_or_empty()}).isNull()
    )


def evaluate_documents(
    docs: DataFrame,
    measures: Sequence[str],
    rules: Sequence[Rule] = RULES,
    sample_size: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, the requested measures and a ``kept`` flag that matches ``filter_by_quality``.

    The requested measures are computed for every row and are 0 for null or empty text. Other columns are ignored.
    """
    ordered_rules = [
        estimate.rule for estimate in estimate_rules(docs, rules, sample_size)
    ]

    def build_report(values: Mapping[str, Column]) -> Column:
        counts = (values[name].cast("long").alias(name) for name in measures)
        return struct(
            *counts, first_rejection(ordered_rules, values).isNull().alias("kept")
        )

    texts = docs.select(doc_id(), text_or_empty())
    reports = with_column_evaluated_once(
        texts, "report", _with_measures(measures, {"text": col("text")}, build_report)
    )
    return reports.select("doc_id", "report.*")


def _with_measures(
    names: Sequence[str],
    computed: Mapping[str, Column],
    body: Callable[[Mapping[str, Column]], Column],
) -> Column:
    missing = next((name for name in names if name not in computed), None)
    if missing is None:
        return body(computed)
    source, measure = MEASURES[missing]
    if source not in computed:
        return _with_measures([source, *names], computed, body)
    return let(
        measure(computed[source]),
        lambda value: _with_measures(names, {**computed, missing: value}, body),
    )
