"""Shared helpers for document tables, which have an integer ``doc_id`` column and a ``text`` column."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from orderlake.storage.scratch import Scratch

# Words are delimited by ASCII whitespace only.
WHITE_SPACE = r"\x20\x09-\x0D"

# Ids may be null or duplicated, so results are joined back to their rows on the id and a hash of the text.
KEY = ["doc_key", "text_key"]
_LAST_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space for intermediate results. While open, shuffle files are deleted as each query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the ``KEY`` column expressions. The key is never null and sorts by id, with null ids last."""
    return [
        coalesce(doc_id(), lit(_LAST_ID)).alias("doc_key"),
        xxhash64(text_or_empty(), col("doc_id").isNull()).alias("text_key"),
    ]


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def join_by_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Shuffle hash join on ``KEY``. Avoids sorting the texts or broadcasting results, which grow with the corpus."""
    return docs.join(results.hint("shuffle_hash"), KEY, how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
