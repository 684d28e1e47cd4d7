"""Job state persisted between runs: feed bookmarks and batch load audit rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from orderlake.functions.times import from_micros
from orderlake.schemas import COST_FEED, ENTITIES, RUNNING
from orderlake.session import create_local_dataframe
from orderlake.storage.files import new_unique_token
from orderlake.storage.warehouse import Warehouse


def read_bookmarks(watermarks: DataFrame) -> dict[str, datetime]:
    """Return each feed's high-water mark timestamp. Feeds that have never been loaded are omitted."""
    feed_watermarks = watermarks.filter(col("entity").isin(*ENTITIES, COST_FEED))
    rows = feed_watermarks.select("entity", unix_micros("last_updated_at")).collect()
    return {feed: from_micros(micros) for feed, micros in rows}


def update_bookmarks(
    warehouse: Warehouse, bookmarks: Mapping[str, datetime | None]
) -> None:
    """Upsert bookmarks in a single write. They may move forward or backward; ``None`` leaves a bookmark unchanged."""
    rows = [
        (feed, timestamp)
        for feed, timestamp in bookmarks.items()
        if timestamp is not None
    ]
    if rows:
        _write_rows(warehouse, "meta_watermarks", rows, f"move-{new_unique_token()}")


def next_load_id(audit: DataFrame) -> int:
    return (audit.agg(F.max("load_id")).first()[0] or 0) + 1


@dataclass(frozen=True)
class AuditEntry:
    """The audit row for one load. If the application crashes, the row stays ``RUNNING``."""

    warehouse: Warehouse
    load_id: int
    started_at: datetime

    @classmethod
    def open(cls, warehouse: Warehouse, min_load_id: int = 1) -> "AuditEntry":
        """Record the start of a load using the next available load id."""
        entry = cls(
            warehouse,
            max(next_load_id(warehouse.read("meta_load_audit")), min_load_id),
            datetime.now(UTC),
        )
        entry._store(None, RUNNING, (0, 0, 0), None)
        return entry

    def close(
        self,
        status: str,
        counts: tuple[int, int, int] = (0, 0, 0),
        error: str | None = None,
    ) -> None:
        """Record the load's final status and its extracted, loaded and rejected row counts."""
        self._store(datetime.now(UTC), status, counts, error)

    def log_entity(
        self,
        entity: str,
        load_date: date,
        counts: tuple[int, int, int],
        archive_path: str | None,
    ) -> None:
        """Record the load's row counts and archive location for one entity."""
        row = (self.load_id, entity, load_date, *counts, archive_path)
        _write_rows(
            self.warehouse, "meta_load_log", [row], f"load-{self.load_id}-{entity}"
        )

    def _store(
        self,
        finished_at: datetime | None,
        status: str,
        counts: tuple[int, ...],
        error: str | None,
    ) -> None:
        row = (self.load_id, self.started_at, finished_at, status, *counts, error)
        _write_rows(
            self.warehouse,
            "meta_load_audit",
            [row],
            f"load-{self.load_id}-{status.lower()}",
        )


def _write_rows(
    warehouse: Warehouse, table_name: str, rows: list[tuple], label: str
) -> None:
    table = warehouse.table(table_name)
    table.write(
        create_local_dataframe(warehouse.spark, rows, table.spec.schema).coalesce(1),
        label,
    )
