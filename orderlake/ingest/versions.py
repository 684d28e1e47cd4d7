"""Add common metadata to stored, batch and webhook order versions so they can be ranked together.

Each version gets its ``origin``, its delivery timestamp ``written_at``, and its ``arrival`` and ``position``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from orderlake.ingest.records import valid_records
from orderlake.schemas import LONG

# Listed from lowest to highest precedence for breaking ties.
ORIGINS = ("stored", "batch", "webhook")


def stored_versions(raw_orders: DataFrame) -> DataFrame:
    return _with_version_metadata(
        raw_orders, "stored", "loaded_at", lit(0).cast(LONG), lit(0)
    )


def batch_versions(pages: DataFrame) -> DataFrame:
    return _with_version_metadata(
        valid_records(pages, "orders"),
        "batch",
        "fetched_at",
        col("page_id"),
        col("record_pos"),
    )


def webhook_versions(accepted_deliveries: DataFrame) -> DataFrame:
    return _with_version_metadata(
        accepted_deliveries, "webhook", "received_at", col("arrival_seq"), lit(0)
    )


def tie_breakers() -> list[Column]:
    """Return the sort keys for versions with the same timestamp: origin precedence, then arrival order."""
    return [
        array_position(lit(list(ORIGINS)), col("origin")),
        col("arrival"),
        col("position"),
    ]


def _with_version_metadata(
    df: DataFrame, origin: str, timestamp_col: str, arrival: Column, position: Column
) -> DataFrame:
    return df.withColumns(
        {
            "origin": lit(origin),
            "written_at": col(timestamp_col),
            "arrival": arrival,
            "position": position,
        }
    )
