"""Steps for loading page records into the raw layer: validate, deduplicate, count, quarantine and upsert."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType

from orderlake.functions.json_values import array_literal
from orderlake.ingest.validation import reject_reason_by_entity
from orderlake.operators.frames import with_column_evaluated_once
from orderlake.operators.latest import latest_per_key, drop_older_versions
from orderlake.session import parallelism
from orderlake.sources.api_pages import (
    ARRIVAL_ORDER,
    extract_date,
    extract_dates,
    page_records,
)
from orderlake.storage.scratch import materialize
from orderlake.storage.table import Table
from orderlake.storage.warehouse import Warehouse

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def check_records(records: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to page records, null if valid. Missing records get JSON ``null`` as their payload."""
    validated = with_column_evaluated_once(records, "reason", reject_reason_by_entity())
    return validated.withColumn("payload", coalesce("payload", lit("null")))


def is_valid() -> Column:
    return col("reason").isNull()


def valid_records(pages: DataFrame, entity: str | None = None) -> DataFrame:
    return check_records(page_records(pages, entity)).filter(is_valid())


def get_last_arrived_records(
    records: DataFrame,
    *columns: str,
    per: tuple[str, ...] = ("entity",),
    **aggregations: Column,
) -> DataFrame:
    """Return ``columns`` from the last record to arrive per id, even if an earlier one has a later update time."""
    key = [*per, "gid"]
    return latest_per_key(
        records.select(*key, *ARRIVAL_ORDER, *columns),
        key,
        ARRIVAL_ORDER,
        **aggregations,
    )


def extract_counts(pages: DataFrame) -> DataFrame:
    """Compute record counts by outcome and the high watermark of valid records for each extract and entity."""
    group_cols = [extract_date().alias("extract_date"), "entity"]
    valid_gid, valid_updated_at = (
        when(is_valid(), col(name)) for name in ("gid", "updated_at")
    )
    counts_by_id = (
        check_records(page_records(pages))
        .groupBy(*group_cols, valid_gid.alias("valid_gid"))
        .agg(count("*").alias("records"), F.max(valid_updated_at).alias("newest"))
    )
    zero_counts = pages.select(*group_cols, lit(0).alias("records"))
    return (
        counts_by_id.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("extract_date", "entity")
        .agg(
            F.sum("records").alias("rows_extracted"),
            F.sum(when(col("valid_gid").isNull(), col("records")).otherwise(0)).alias(
                "rows_rejected"
            ),
            count("valid_gid").alias("rows_loaded"),
            F.sum(
                when(col("valid_gid").isNull(), 0).otherwise(col("records") - 1)
            ).alias("rows_superseded"),
            F.max("newest").alias("high_watermark"),
        )
    )


def extracts_as_loads(pages: DataFrame, first_load_id: int) -> DataFrame:
    """Build archive rows with one load per extract: its last valid record per id, plus the load date and id."""
    extract_no = array_position(
        array_literal(extract_dates(pages), DateType()), col("load_date")
    )
    records = valid_records(pages).withColumn("load_date", extract_date())
    deduplicated = get_last_arrived_records(
        records, "payload", per=("entity", "load_date")
    )
    return materialize(
        deduplicated.withColumn("load_id", extract_no + (first_load_id - 1))
    )


def store_rejects(
    warehouse: Warehouse, validated: DataFrame, load_id: int, label: str
) -> None:
    """Append invalid records to the reject table, assigning ids above those used by earlier batch loads."""
    table = warehouse.table("raw_rejects")
    num_partitions = parallelism(warehouse.spark)
    first_id = table.read().agg(greatest(F.max("reject_id"), lit(0)) + 1).scalar()
    # Partition p of n uses id offsets p, p + n, p + 2n, ..., so tasks need no coordination, even on retry.
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    invalid = (
        validated.filter(~is_valid())
        .repartition(num_partitions, *ARRIVAL_ORDER)
        .sortWithinPartitions(*ARRIVAL_ORDER)
    )
    rejects = invalid.withColumns(
        {
            "reject_id": first_id + position * num_partitions + spark_partition_id(),
            "load_id": lit(load_id),
            "rejected_at": col("fetched_at"),
        }
    )
    table.write(rejects, label)


def store_records(
    warehouse: Warehouse, entity: str, validated: DataFrame, load_id: int
) -> DataFrame:
    """Atomically upsert the entity's last valid record per id and return the raw rows written.

    ``validated`` is scanned several times with column pruning, so materialize it first.
    """
    table = warehouse.raw_table(entity)
    entity_records = validated.filter(is_valid() & (col("entity") == entity))
    rows = raw_rows(
        entity_records,
        table,
        load_id,
        "fetched_at",
        ARRIVAL_ORDER,
        latest=drop_older_versions,
    )
    return table.write(rows, f"load-{load_id}")


def raw_rows(
    versions: DataFrame,
    table: Table,
    load_id: int,
    timestamp_col: str,
    arrival_cols: Sequence[str],
    latest: Callable[..., DataFrame] = latest_per_key,
) -> DataFrame:
    """Select the last version to arrive per id using ``latest``, and add lineage columns.

    If the table gives precedence by delivery time, ``timestamp_col`` is the primary sort key and sets ``loaded_at``.
    """
    by_delivery_time = bool(table.spec.precedence)
    candidates = versions.select("gid", "payload", timestamp_col, *arrival_cols)
    return latest(
        candidates,
        ["gid"],
        [timestamp_col, *arrival_cols] if by_delivery_time else arrival_cols,
    ).withColumns(
        {
            "load_id": lit(load_id),
            "extracted_at": col(timestamp_col),
            "loaded_at": (
                col(timestamp_col) if by_delivery_time else current_timestamp()
            ),
        }
    )
