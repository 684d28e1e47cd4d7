"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of the input tables. All but the last
preserve their input columns, whatever their names. Every stage processes texts of any length without truncation,
accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, size, when

from orderlake.llm.decontamination import decontaminate
from orderlake.llm.documents import WHITE_SPACE, read_table
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.line_dedup import dedup_lines
from orderlake.llm.packing import split_into_pieces, pack_pieces
from orderlake.llm.quality_rules import filter_by_quality
from orderlake.llm.queries import PACKING_END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from orderlake.llm.tokenizing import tokenizer_path
from orderlake.storage.scratch import Scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Rows are evaluated independently, so duplicates get the same result. A metric exactly at its threshold passes.
    """
    return filter_by_quality(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of consecutive lines, update ``n_chars``, and drop documents left with no words.

    The document with the smallest id (nulls last) keeps the run. Duplicate rows count as one document and are all
    kept, as are documents whose text was already null or empty.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = size("deleted") == 0
    deduped = dedup_lines(docs).filter(
        is_unchanged | col("text").rlike(f"[^{WHITE_SPACE}]")
    )
    return deduped.select(
        inline(array(when(is_unchanged, col("row")).otherwise(updated_row)))
    )


def drop_near_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null ids sort last, and duplicate rows are reduced to one. Null and empty texts never match and are all kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Rows are evaluated independently. The edit distance threshold is inclusive, and null and empty texts are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, their checksum, and the chunk's position in a training sequence.

    Every row is packed, including duplicates. Null or empty text yields only the end token. Length ties break by id.
    """
    chunks = split_into_pieces(
        docs, tokenizer_path(TRAINING_TOKENIZER), SEQUENCE_TOKENS, PACKING_END_ID
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", delete_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicate_documents),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and deleted once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        current_scratch = Scratch(spark)
        with previous_scratch:
            docs = current_scratch.materialize(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
