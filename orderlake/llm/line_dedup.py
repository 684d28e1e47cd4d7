"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping first occurrences. Spark SQL only.

A repeated run cannot contain a unique line, so unique lines split the documents into *spans* of repeated lines.
Identical spans are added to the suffix array only once, so its size does not grow with the number of copies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    explode,
    first,
    flatten,
    greatest,
    lead,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from orderlake.llm.documents import (
    KEY,
    WHITE_SPACE,
    wrap_rows_with_key,
    join_by_key,
    key_columns,
    let,
    text_or_empty,
    scratch_space,
)
from orderlake.llm.prefix_doubling import common_prefixes, suffix_array
from orderlake.operators.salted_join import salted_join
from orderlake.operators.split_window import SplitWindow
from orderlake.storage.scratch import Scratch, materialize

MIN_LINES = 1
MIN_CHARS = 40
MIN_WORDS = 2
MIN_DOCUMENTS = 20
_WORD = rf"[\p{{L}}\p{{N}}][^{WHITE_SPACE}]*"


def dedup_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its deduplicated ``text`` and the ``deleted`` line ranges.

    Lines are split on ``\\n`` and compared exactly. A run of at least ``min_lines`` lines qualifies if it has
    ``min_chars`` characters including newlines, or ``min_words`` words, or a line that contains a word and appears in
    ``min_documents`` documents. Only words with a letter or digit count, so a blank line, a single brace or a word
    repeated by chance is removed only as part of a longer run. A line is deleted if and only if it belongs to a
    qualifying run that also occurs earlier, ordered by id and line number, including within the same document. Later
    occurrences of every maximal repeat are therefore removed in full. Runs are evaluated on the original input, not
    on the text remaining after deletion.

    Null ids sort last, and texts with the same id are ordered by hash. Duplicate rows count as one document and get
    the same result. Null or empty texts are unchanged, and empty input returns no rows. All input columns are
    nested in ``row``.
    """
    with scratch_space(docs.sparkSession) as scratch:
        occurrences = scratch.materialize(
            _find_repeated_spans(docs, scratch, min_chars, min_words, min_documents)
        )
        qualifies = (size("lines") >= min_lines) & (
            (col("chars") >= min_chars) | (col("words") >= min_words)
        )
        spans = scratch.materialize(
            occurrences.filter(qualifies)
            .groupBy("sequence")
            .agg(
                F.min("place").alias("origin"),
                first("lines").alias("lines"),
                count("*").alias("copies"),
            )
        )
        repeated = spans.filter("copies > 1").select("sequence", "origin")
        duplicates = salted_join(
            occurrences, repeated, "sequence", "inner", spread_by="place"
        ).filter("place != origin")
        runs = duplicates.select("place.*", size("lines").alias("n_lines")).unionByName(
            _find_duplicate_runs(
                _line_symbols(spans, min_lines, min_chars, min_words), scratch
            )
        )
        deletions = materialize(_merge_ranges_per_document(runs))
    deleted = coalesce("deleted", array()).alias("deleted")
    text = when(col("deleted").isNull(), col("row.text")).otherwise(
        _remove_line_ranges(col("row.text"), col("deleted"))
    )
    return join_by_key(wrap_rows_with_key(docs), deletions, "left").select(
        "row", text.alias("text"), deleted
    )


def _find_repeated_spans(
    docs: DataFrame,
    scratch: Scratch,
    min_chars: int,
    min_words: int,
    min_documents: int,
) -> DataFrame:
    """Return each maximal run of non-unique lines with its position (``place``), ``lines`` and digest (``sequence``).

    Words are counted only in lines too short to qualify by character count. A line that contains a word and appears
    in at least ``min_documents`` documents counts as ``min_words`` words.
    """
    exploded = docs.select(*key_columns(), text_or_empty()).select(
        *KEY, posexplode(split("text", "\n"))
    )
    chars = length("col") + 1
    lines = scratch.materialize(
        exploded.select(
            *KEY,
            col("pos").alias("line_no"),
            unhex(md5("col")).alias("symbol"),
            chars.alias("chars"),
            when(chars < min_chars, regexp_count("col", lit(_WORD))).alias("words"),
        )
    )
    short_line_docs = (
        lines.filter(col("words").between(1, min_words - 1))
        .select("symbol", *KEY)
        .distinct()
    )
    common = short_line_docs.groupBy("symbol").agg(
        (count("*") >= min_documents).alias("is_common")
    )
    repeated = lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    repeated = scratch.materialize(
        repeated.join(common.hint("shuffle_hash"), "symbol", "left")
    )
    words = coalesce(when(col("is_common"), min_words), "words", lit(0))
    repeated_lines = salted_join(
        lines, repeated, "symbol", "inner", spread_by="doc_key"
    ).withColumn("words", words)
    gaps_before = col("line_no") - dense_rank().over(
        Window.partitionBy(*KEY).orderBy("line_no")
    )
    runs = (
        repeated_lines.withColumn("gaps_before", gaps_before)
        .groupBy(*KEY, "gaps_before")
        .agg(
            sort_array(
                collect_set(struct("line_no", "symbol", "chars", "words"))
            ).alias("lines")
        )
    )
    return runs.select(
        struct(*KEY, col("lines")[0]["line_no"].alias("line_no")).alias("place"),
        "lines",
        aggregate(
            "lines.chars", lit(0).cast("long"), lambda total, chars: total + chars
        ).alias("chars"),
        aggregate(
            "lines.words", lit(0).cast("long"), lambda total, words: total + words
        ).alias("words"),
        unhex(
            md5(array_join(transform("lines.symbol", lambda symbol: F.hex(symbol)), ""))
        ).alias("sequence"),
    )


def _line_symbols(
    spans: DataFrame, min_lines: int, min_chars: int, min_words: int
) -> DataFrame:
    """Explode spans into lines, each with the ``shortest`` and ``longest`` length of the candidate runs starting there.

    Candidates are the runs that would stop qualifying if their first or last line were removed. They cover every
    longer run, and there are at most two per line. ``shortest`` is null if the rest of the span is too short.
    """
    lines = spans.select(
        "sequence",
        "origin",
        size("lines").alias("end"),
        posexplode("lines").alias("offset", "line"),
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    min_length = least("lines_for_chars", "lines_for_words")
    lengths = _with_lines_to_reach(
        _with_lines_to_reach(lines, "chars", min_chars), "words", min_words
    )
    lengths = lengths.withColumn(
        "shortest", when(min_length.isNotNull(), greatest(min_length, lit(min_lines)))
    )
    max_length = least(lead("shortest").over(window), col("end") - col("offset"))
    return lengths.select(
        "sequence",
        "offset",
        "line.symbol",
        "shortest",
        greatest("shortest", max_length).alias("longest"),
        col("origin")
        .withField("line_no", col("origin.line_no") + col("offset"))
        .alias("place"),
    )


def _with_lines_to_reach(lines: DataFrame, metric: str, threshold: int) -> DataFrame:
    """Add ``lines_for_<metric>``: the number of lines, starting at the current one, needed to reach ``threshold``.

    The value is null if the span ends before the threshold is reached.
    """
    span_window = Window.partitionBy("sequence")
    value = col("line")[metric]
    lookahead = span_window.orderBy("before").rangeBetween(0, max(threshold, 1) - 1)
    is_reached = F.sum(value).over(lookahead) >= threshold
    n_lines = (
        when(is_reached, F.max("offset").over(lookahead) - col("offset") + 1)
        if threshold > 0
        else lit(1)
    )
    with_prefix_sum = lines.withColumn(
        "before", F.sum(value).over(span_window.orderBy("offset")) - value
    )
    return with_prefix_sum.withColumn(f"lines_for_{metric}", n_lines).drop("before")


def _find_duplicate_runs(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all but the first occurrence of each repeated run.

    A run's occurrences form an interval of adjacent suffix array entries with a common prefix of at least ``n_lines``.
    """
    suffixes = suffix_array(symbols, scratch)
    starts = suffixes.filter("shortest is not null").join(
        common_prefixes(suffixes, scratch), "rank", "left"
    )
    runs = starts.withColumn(
        "n_lines", explode(sequence("shortest", "longest"))
    ).select(
        "n_lines",
        "rank",
        "place",
        (coalesce("common", lit(0)) < col("n_lines")).alias("opens_interval"),
    )
    window = SplitWindow(scratch.materialize(runs), ["n_lines", "rank"])
    interval = window.running_sum(col("opens_interval").cast("int")).alias("interval")
    members = scratch.materialize(window.select("place", "n_lines", interval))
    repeats = members.groupBy("interval").agg(
        count("*").alias("copies"), F.min("place").alias("first")
    )
    occurrences = salted_join(
        members, repeats.filter("copies > 1"), "interval", "inner", spread_by="place"
    )
    return occurrences.filter("place != first").select("place.*", "n_lines")


def _merge_ranges_per_document(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into ``deleted``, a sorted list of ``[start, end)`` ranges."""
    ranges = runs.select(
        *KEY,
        col("line_no").alias("start"),
        (col("line_no") + col("n_lines")).alias("end"),
    )
    window = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn("opens", col("start") > prev_max_end)
    numbered = flagged.withColumn("run", count_if("opens").over(window))
    merged = numbered.groupBy(*KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("deleted")
    )


def _remove_line_ranges(text: Column, deleted: Column) -> Column:
    def drop_deleted_lines(lines: Column) -> Column:
        starts = array_prepend(deleted["end"], 0)
        ends = array_append(deleted["start"], size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(split(text, "\n"), drop_deleted_lines), "\n")
