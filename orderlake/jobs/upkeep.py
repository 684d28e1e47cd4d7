"""Maintenance jobs: compact the stored tables and restore the raw layer from the archive."""

from functools import partial

from pyspark.sql.functions import col, current_timestamp, from_json

from orderlake.operators.latest import latest_per_key
from orderlake.schemas import ENTITIES, STORED_TABLES, SUCCESS
from orderlake.session import run_concurrently
from orderlake.storage.archive import Archive
from orderlake.storage.control import AuditEntry
from orderlake.storage.warehouse import Warehouse
from orderlake.streaming.live_tables import live_tables


def compact_tables(warehouse: Warehouse, min_pending: int = 1) -> list[str]:
    """Compact the raw, meta and live tables with at least ``min_pending`` pending writes, and return their names.

    This is the only job that rewrites these tables. It is safe to run concurrently with loads and streams. No rows
    change and no files are deleted.
    """
    tables = {
        name: warehouse.table(name) for name in (*STORED_TABLES, "meta_load_log")
    } | live_tables(warehouse)
    to_compact = [
        name
        for name, table in tables.items()
        if table.pending_changes() >= max(min_pending, 1)
    ]
    run_concurrently(warehouse.spark, [tables[name].compact for name in to_compact])
    return to_compact


def restore_from_archive(warehouse: Warehouse, archive: Archive) -> None:
    """Insert the latest archived version of each record that is missing from the raw tables.

    Existing rows are not overwritten, since the order stream may have written a version that was never archived. The
    restore is audited under a load id above all archived ones, so later loads still sort correctly in the archive.
    """
    warehouse.bootstrap()
    archived = archive.read()
    audit = AuditEntry.open(warehouse, min_load_id=archive.last_load_id() + 1)

    def restore_entity(entity: str) -> int:
        table = warehouse.raw_table(entity)
        gid = from_json("payload", "id string")["id"]
        records = archived.filter(col("entity") == entity).withColumn("gid", gid)
        missing = latest_per_key(records, ["gid"], ["load_id"]).join(
            table.read(), "gid", "left_anti"
        )
        lineage = {"extracted_at": col("load_date"), "loaded_at": current_timestamp()}
        return table.write(
            missing.withColumns(lineage), f"restore-{audit.load_id}"
        ).count()

    restored_count = sum(
        run_concurrently(
            warehouse.spark, [partial(restore_entity, entity) for entity in ENTITIES]
        )
    )
    audit.close(SUCCESS, (restored_count, restored_count, 0))
