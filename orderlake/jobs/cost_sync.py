"""Incrementally sync ERP costs to the raw cost table, and estimate cost master entries from selling prices."""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, unix_micros

from orderlake.analytics.margin import DEFAULT_COST_RATIO, estimate_unit_costs
from orderlake.functions.times import from_micros
from orderlake.operators.latest import classify_upsert_actions
from orderlake.schemas import COST_FEED, ERP_COSTS, TableSpec
from orderlake.sources.erp import filter_changed_after
from orderlake.storage.control import update_bookmarks, read_bookmarks
from orderlake.storage.files import new_unique_token
from orderlake.storage.table import Table
from orderlake.storage.warehouse import Warehouse

COST_MASTER = TableSpec(ERP_COSTS, key=("sku",))


class SyncResult(NamedTuple):
    rows_synced: int
    # Latest update timestamp in the cost table, or the previous bookmark if nothing changed.
    bookmark: datetime | None
    synced_skus: DataFrame


def sync_costs(warehouse: Warehouse, erp_costs: DataFrame) -> SyncResult:
    """Upsert ERP rows changed since the bookmark, then advance it. Call ``refresh_costs`` to update margins.

    ``erp_costs`` comes from ``read_cost_table`` or ``read_cost_files``. The upsert is idempotent: if the job
    stops before advancing the bookmark, the next run safely syncs the same rows again.
    """
    warehouse.bootstrap()
    result = store_cost_changes(warehouse, erp_costs)
    if result.rows_synced:
        update_bookmarks(warehouse, {COST_FEED: result.bookmark})
    return result


def store_cost_changes(warehouse: Warehouse, erp_costs: DataFrame) -> SyncResult:
    """Upsert changed ERP rows without advancing the bookmark.

    The ERP can change during the sync, so the result is computed from the rows written. Changes made after the
    read starts are deferred to the next sync. Otherwise, a change seen by a partition read later could advance
    the bookmark past changes missed by a partition read earlier.
    """
    bookmark = read_bookmarks(warehouse.read("meta_watermarks")).get(COST_FEED)
    changes = filter_changed_after(erp_costs, bookmark)
    updated_micros = unix_micros("erp_updated_at")
    cutoff_micros = changes.agg(F.max(updated_micros)).first()[0]
    bounded_changes = changes.filter(updated_micros <= lit(cutoff_micros)).withColumn(
        "loaded_at", current_timestamp()
    )
    if cutoff_micros is None:
        return SyncResult(0, bookmark, bounded_changes.select("sku"))
    written_df = warehouse.table("raw_erp_costs").write(
        bounded_changes, f"sync-{new_unique_token()}"
    )
    row_count, max_updated_micros = written_df.agg(
        count("*"), F.max(updated_micros)
    ).first()
    return SyncResult(
        row_count, from_micros(max_updated_micros) or bookmark, written_df.select("sku")
    )


def merge_cost_estimates(
    cost_master: Table,
    lines: DataFrame,
    now: datetime,
    cost_ratio: Decimal = DEFAULT_COST_RATIO,
) -> DataFrame:
    """Upsert the estimated cost of every SKU with a selling price into a ``COST_MASTER`` table in a single write.

    ``on_hand`` is preserved and defaults to 0 for new SKUs. Returns the merged table with each row's ``merge_action``.
    """
    cost_master.create()
    existing_df = cost_master.read()
    estimates = estimate_unit_costs(lines, cost_ratio).filter(col("priced_lines") > 0)
    changes = estimates.join(
        existing_df.select("sku", "on_hand"), "sku", "left"
    ).fillna(0, ["on_hand"])
    written_df = cost_master.write(
        changes.withColumn("updated_at", lit(now)), f"estimates-{new_unique_token()}"
    )
    actions = classify_upsert_actions(existing_df, written_df, "sku").replace(
        "replaced", "updated", "write_action"
    )
    return (
        cost_master.read()
        .join(actions, "sku")
        .select(
            "sku",
            "unit_cost",
            "on_hand",
            col("updated_at").cast("timestamp"),
            col("write_action").alias("merge_action"),
        )
    )
