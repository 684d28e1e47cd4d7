"""Read the ERP's cost and inventory table from files or over JDBC."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderlake.schemas import ERP_COSTS


def read_cost_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    return (
        spark.read.schema(ERP_COSTS)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_cost_table(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the cost table over JDBC, using one connection per partition predicate.

    ``predicates`` are conditions in the database's SQL dialect that partition the table without overlap. They should
    depend only on the SKU (see ``hash_partition_predicates``), because update timestamps are not unique and can
    change during the read.
    """
    options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **(properties or {})}
    df = spark.read.jdbc(
        url, table, predicates=list(predicates) or None, properties=options
    )
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in ERP_COSTS)
    )


def hash_partition_predicates(bucket_sql: str, num_partitions: int) -> list[str]:
    """Build one predicate per bucket of a zero-based hash expression such as ``ABS(CHECKSUM(sku) % {count})``."""
    return [
        f"{bucket_sql.format(count=num_partitions)} = {bucket}"
        for bucket in range(num_partitions)
    ]


def filter_changed_after(costs: DataFrame, bookmark: datetime | None) -> DataFrame:
    """Return rows updated strictly after the bookmark, as ``sku, unit_cost, on_hand, erp_updated_at``.

    The filter uses the source column and its native type to allow predicate pushdown to the file scan or database.
    """
    if bookmark is not None:
        bookmark_ntz = bookmark.astimezone(UTC).replace(tzinfo=None).isoformat()
        costs = costs.filter(
            col("updated_at") > lit(bookmark_ntz).cast("timestamp_ntz")
        )
    return costs.select(
        "sku",
        "unit_cost",
        "on_hand",
        col("updated_at").cast("timestamp").alias("erp_updated_at"),
    )
