"""Batch load job: ingest API records, publish the star schema, and update the audit table and bookmarks."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_micros, when

from orderlake.errors import DataError
from orderlake.functions.times import from_micros
from orderlake.ingest.records import (
    check_records,
    is_valid,
    store_records,
    store_rejects,
)
from orderlake.jobs.rebuild import rebuild
from orderlake.quality.gates import GATES, QualityGate
from orderlake.schemas import ENTITIES, FAILED, SUCCESS
from orderlake.session import run_concurrently, submit_and_wait
from orderlake.sources.api_pages import filter_since_bookmarks
from orderlake.storage.archive import Archive
from orderlake.storage.control import AuditEntry, update_bookmarks, read_bookmarks
from orderlake.storage.scratch import Scratch
from orderlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Callable that returns the page records for an entity, e.g. ``partial(page_records, pages)``.
RecordSource = Callable[[str], DataFrame]

_BUILD_LABEL_PREFIX = "load-"


class RowCounts(NamedTuple):
    """Row counts for a load. Records neither loaded nor rejected were superseded by a later one with the same ID."""

    extracted: int = 0
    loaded: int = 0
    rejected: int = 0


@dataclass
class LoadResult:
    """Outcome of a load. ``counts`` includes only the entities that were stored successfully."""

    load_id: int
    counts: dict[str, RowCounts] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def status(self) -> str:
        return FAILED if self.error else SUCCESS

    @property
    def totals(self) -> RowCounts:
        return RowCounts(*map(sum, zip(*self.counts.values())))


class LoadFailedError(Exception):
    """Raised when a load fails. Raw writes are not rolled back; bookmarks and the published build are unchanged."""

    def __init__(self, result: LoadResult):
        self.result = result
        super().__init__(f"load {result.load_id} failed: {result.error}")


@dataclass(frozen=True)
class BatchLoader:
    """Stateless batch loader for one warehouse. Each run reads its starting state from storage.

    The date dimension extends one month past ``today``; later order dates fail the load. With ``raw_only``, a load
    stores its records but skips the rebuild and bookmark update, which is useful for the steps of a backfill.
    """

    warehouse: Warehouse
    archive: Archive
    today: date
    gates: Mapping[str, QualityGate] = field(default_factory=lambda: GATES)
    raw_only: bool = False

    def run(
        self, source: RecordSource, *, full: bool = False, load_date: date | None = None
    ) -> LoadResult:
        """Run an incremental load from the bookmarks, or a full load if ``full``. Raises ``LoadFailedError``.

        Bookmarks are updated last, so the next run reprocesses a failed run's records. Reloading a record changes
        only its lineage. ``load_date`` sets the archive partition and defaults to ``today``.
        """
        self.warehouse.bootstrap()
        audit = AuditEntry.open(self.warehouse)
        result = LoadResult(audit.load_id)
        try:
            self._load_and_publish(source, full, load_date or self.today, audit, result)
        except Exception as error:
            result.error = error
        audit.close(
            result.status, result.totals, str(result.error) if result.error else None
        )
        logger.info(
            "load %d ended as %s with %s", result.load_id, result.status, result.totals
        )
        if result.error:
            raise LoadFailedError(result) from result.error
        return result

    def attempt(
        self, source: RecordSource, *, full: bool = False, load_date: date | None = None
    ) -> LoadResult:
        """Like ``run``, but return the failed result on a ``DataError``. Infrastructure failures are still raised."""
        try:
            return self.run(source, full=full, load_date=load_date)
        except LoadFailedError as failure:
            if not isinstance(failure.result.error, DataError):
                raise
            return failure.result

    def _load_and_publish(
        self,
        source: RecordSource,
        full: bool,
        load_date: date,
        audit: AuditEntry,
        result: LoadResult,
    ) -> None:
        bookmarks = (
            {} if full else read_bookmarks(self.warehouse.read("meta_watermarks"))
        )
        spark, new_bookmarks = self.warehouse.spark, {}
        with Scratch(spark) as scratch:
            # Extract entities concurrently, then store them sequentially, stopping at the first failed extraction.
            futures = submit_and_wait(
                spark,
                [
                    partial(_extract, source, entity_name, bookmarks, scratch)
                    for entity_name in ENTITIES
                ],
            )
            for entity, future in zip(ENTITIES, futures):
                validated_df, counts, new_bookmarks[entity] = future.result()
                location = self._store(
                    entity, validated_df, counts, result.load_id, load_date
                )
                result.counts[entity] = counts
                audit.log_entity(entity, load_date, counts, location)
                logger.info(
                    "load %d stored %s: %s, archived at %s",
                    result.load_id,
                    entity,
                    counts,
                    location,
                )
        if not self.raw_only:
            rebuild(
                self.warehouse,
                self.today,
                label=f"{_BUILD_LABEL_PREFIX}{result.load_id}",
                gates=self.gates,
            )
            update_bookmarks(self.warehouse, new_bookmarks)

    def _store(
        self,
        entity: str,
        validated_df: DataFrame,
        counts: RowCounts,
        load_id: int,
        load_date: date,
    ) -> str | None:
        """Quarantine rejects, upsert and archive valid records, and return the archive location, if any."""

        def quarantine_rejects() -> None:
            if counts.rejected:
                store_rejects(
                    self.warehouse, validated_df, load_id, f"load-{load_id}-{entity}"
                )

        def upsert_and_archive() -> str | None:
            if not counts.loaded:
                return None
            written_df = store_records(self.warehouse, entity, validated_df, load_id)
            return self.archive.write(written_df, under=(entity, load_date, load_id))[0]

        return run_concurrently(
            self.warehouse.spark, [quarantine_rejects, upsert_and_archive]
        )[1]


def published_load_id(warehouse: Warehouse) -> int | None:
    """Return the published build's load ID, or ``None`` if there is no build or it was not created by a load."""
    build = warehouse.published()
    if build and build.label.startswith(_BUILD_LABEL_PREFIX):
        return int(build.label.removeprefix(_BUILD_LABEL_PREFIX))
    return None


def _extract(
    source: RecordSource,
    entity: str,
    bookmarks: Mapping[str, datetime],
    scratch: Scratch,
) -> tuple[DataFrame, RowCounts, datetime | None]:
    """Validate and materialize changed records; return them, their counts and the max ``updated_at`` of valid rows."""
    incremental_df = filter_since_bookmarks(source(entity), bookmarks)
    validated_df = scratch.materialize(
        check_records(incremental_df).drop("record"), compact=True
    )
    *counts, max_updated_micros = validated_df.agg(
        count("*"),
        count_distinct(when(is_valid(), col("gid"))),
        count("reason"),
        unix_micros(F.max(when(is_valid(), col("updated_at")))),
    ).first()
    return validated_df, RowCounts(*counts), from_micros(max_updated_micros)
