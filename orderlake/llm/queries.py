"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    split,
)

from orderlake.llm.decontamination import find_leaks
from orderlake.llm.documents import read_table
from orderlake.llm.jaccard_join import near_duplicate_groups
from orderlake.llm.language_id import identify_languages, train_language_model
from orderlake.llm.line_dedup import dedup_lines
from orderlake.llm.packing import split_into_pieces, pack_pieces
from orderlake.llm.quality_rules import BASE_RULES, first_rejection, evaluate_documents
from orderlake.llm.substring_dedup import remove_repeated_substrings
from orderlake.llm.token_counts import count_tokens
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.tokenizing import tokenizer_path
from orderlake.storage.scratch import Scratch

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS, TOKEN_LIMIT = 1024, 2048
FILE_END_ID, PACKING_END_ID = 0, 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 25% ``held_out`` split from model training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matching item ids and the minimum edit distance."""
    leaks = find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read it back and return each document's location and checksum."""
    path = Scratch(spark).path("tokens")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        path,
        tokenizer_path(TRAINING_TOKENIZER),
        FILE_END_ID,
    )
    return _with_checksum(read_token_files(spark, path))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed, plus removed line and run counts."""
    return dedup_lines(read_table(spark, sf_dir, "documents")).select(
        "row.doc_id",
        "text",
        coalesce(array_size(split("row.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        _total_length("deleted").alias("n_removed_lines"),
        size("deleted").cast("long").alias("n_removed_runs"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails a base rule, and whether it passes all quality rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = first_rejection(
        BASE_RULES, {name: col(name) for name in measures}
    ).isNotNull()
    evaluated = evaluate_documents(read_table(spark, sf_dir, "documents"), measures)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token training sequences and return the position of each piece."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = split_into_pieces(
        docs, tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS, PACKING_END_ID
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components linked by at least 75% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeats of 200 bytes or more and return per-document removal counts and a SHA-256 of the remainder."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _total_length(ranges_col: str) -> Column:
    return aggregate(
        ranges_col,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
