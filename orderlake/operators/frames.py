"""DataFrame helpers for building and tuning query plans."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

# Session config key for the number of JSON parsing tasks. If unset, the input is not repartitioned.
PARSE_TASKS = "spark.orderlake.parseTasks"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the expression once per row regardless of downstream use.

    Spark inlines a regular column's expression into every filter on it, which would parse a document
    repeatedly. It never inlines the output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition a table by its first column if it has fewer files than the ``PARSE_TASKS`` setting.

    JSON compresses so well that one small file can take many seconds to parse.
    """
    num_tasks = int(documents.sparkSession.conf.get(PARSE_TASKS, "0"))
    if (
        num_tasks
        and not documents.isStreaming
        and 0 < len(documents.inputFiles()) < num_tasks
    ):
        return documents.repartition(num_tasks, documents.columns[0])
    return documents


def sample_rows(rows: DataFrame, sample_size: int) -> tuple[DataFrame, int]:
    """Return a random sample of about ``sample_size`` rows for partition planning, and its expected row count."""
    row_count = rows.count()
    return rows.sample(fraction=min(1.0, sample_size / max(row_count, 1)), seed=1), min(
        sample_size, row_count
    )
