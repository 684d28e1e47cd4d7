"""Replay stored rejects under updated validation rules."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
)

from orderlake.functions.json_values import parse_strict, string_at
from orderlake.ingest.validation import (
    Leniency,
    extract_error_code,
    reject_reason_by_entity,
)
from orderlake.operators.frames import union_all, with_column_evaluated_once
from orderlake.operators.latest import latest_per_key
from orderlake.schemas import ENTITIES, FAILED, SUCCESS
from orderlake.session import run_concurrently
from orderlake.storage.control import AuditEntry
from orderlake.storage.scratch import Scratch, materialize
from orderlake.storage.warehouse import Warehouse

INVALID = "invalid"
SUPERSEDED = "superseded"
REPLACED = "replaced"
INSERTED = "inserted"
_RECORD = ["entity", "gid"]


def replay_rejects(warehouse: Warehouse, leniency: Leniency) -> DataFrame:
    """Revalidate rejects, upsert valid ones in an audited load, and return each ``gid``, ``fault`` and ``outcome``.

    Only the latest valid reject per record is loaded, and it is skipped if the record was written after the rejection.
    This makes the replay idempotent. The rejects table and the bookmarks are not modified.
    """
    warehouse.bootstrap()
    audit = AuditEntry.open(warehouse)
    try:
        with Scratch(warehouse.spark) as scratch:
            outcomes = materialize(_replay(warehouse, leniency, audit.load_id, scratch))
    except Exception as error:
        audit.close(FAILED, error=str(error))
        raise
    loaded_count = count_if(col("outcome").isin(REPLACED, INSERTED))
    audit.close(
        SUCCESS, tuple(outcomes.agg(count("*"), loaded_count, count("fault")).first())
    )
    return outcomes


def raw_records(warehouse: Warehouse) -> DataFrame:
    """Return the union of the three raw tables with an added ``entity`` column."""
    return union_all(
        warehouse.raw_table(entity).read().withColumn("entity", lit(entity))
        for entity in ENTITIES
    )


def _replay(
    warehouse: Warehouse, leniency: Leniency, load_id: int, scratch: Scratch
) -> DataFrame:
    parsed = with_column_evaluated_once(
        warehouse.read("raw_rejects"), "record", parse_strict(col("payload"))
    )
    validated = scratch.materialize(
        parsed.select(
            "reject_id",
            "entity",
            string_at(col("record"), "id").alias("gid"),
            extract_error_code(reject_reason_by_entity(leniency)).alias("fault"),
            "rejected_at",
            "payload",
        )
    )
    latest = latest_per_key(
        validated.filter(col("fault").isNull()), _RECORD, ["rejected_at", "reject_id"]
    )
    joined = latest.join(
        raw_records(warehouse).select(*_RECORD, "loaded_at"), _RECORD, "left"
    )
    action = when(col("loaded_at").isNull(), INSERTED).when(
        col("loaded_at") <= col("rejected_at"), REPLACED
    )
    upserts = scratch.materialize(
        joined.withColumn("action", action).dropna(subset="action")
    )

    def upsert_entity(entity: str) -> None:
        lineage = {
            "load_id": lit(load_id),
            "extracted_at": col("rejected_at"),
            "loaded_at": current_timestamp(),
        }
        rows = upserts.filter(col("entity") == entity).withColumns(lineage)
        warehouse.raw_table(entity).write(rows, f"replay-{load_id}")

    run_concurrently(
        warehouse.spark, [partial(upsert_entity, entity) for entity in ENTITIES]
    )
    outcome = when(col("fault").isNotNull(), INVALID).otherwise(
        coalesce("action", lit(SUPERSEDED))
    )
    return validated.join(
        upserts.select("reject_id", "action"), "reject_id", "left"
    ).select("reject_id", "entity", "gid", "fault", outcome.alias("outcome"))
