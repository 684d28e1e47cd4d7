"""End-to-end dry runs of the jobs on a scratch warehouse initialized from a read-only snapshot folder.

Each function returns a report of the resulting state. Use them to preview a nightly load, a full refresh or a
recovery before running it against the production warehouse.
"""

from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get_json_object, lit, stack, when

from orderlake import demo
from orderlake.errors import DataError, SourceError
from orderlake.functions.times import parse_iso_timestamp, start_of_day
from orderlake.ingest.events import processed
from orderlake.ingest.records import extracts_as_loads, store_records, valid_records
from orderlake.ingest.validation import Leniency
from orderlake.jobs.batch_load import BatchLoader, LoadResult, published_load_id
from orderlake.jobs.cost_sync import (
    COST_MASTER,
    SyncResult,
    merge_cost_estimates,
    store_cost_changes,
    sync_costs,
)
from orderlake.jobs.dashboard import (
    Dashboard,
    chart_control_totals,
    monthly_metrics,
    orders_with_line_totals,
)
from orderlake.jobs.rebuild import (
    REBUILD_INPUTS,
    control_totals,
    rebuild,
    refresh_costs,
)
from orderlake.jobs.reject_replay import raw_records, replay_rejects
from orderlake.jobs.upkeep import restore_from_archive
from orderlake.operators.frames import union_all
from orderlake.operators.salted_join import salted_join
from orderlake.plans import staging, star
from orderlake.plans.layouts import ORDER, keep_as_text
from orderlake.quality.constraints import enforce_unique_keys
from orderlake.schemas import (
    COST_FEED,
    ENTITIES,
    STORED_TABLES,
    STREAM_LOAD_ID,
    raw_table_name,
)
from orderlake.session import run_concurrently, create_local_dataframe
from orderlake.sources.api_pages import (
    extract_dates,
    page_records,
    filter_by_extract_date,
)
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.archive import Archive
from orderlake.storage.control import next_load_id
from orderlake.storage.scratch import Scratch, materialize
from orderlake.storage.table import Table
from orderlake.storage.warehouse import Build, Warehouse

_LOAD_TABLES = (*REBUILD_INPUTS, "raw_rejects", "meta_watermarks", "meta_load_audit")
_COUNTS = ("rows_extracted", "rows_loaded", "rows_rejected")
# Allow missing name and status fields, and accept JSON numbers for the total and subtotal.
_RELAXED_RULES = Leniency(
    may_be_missing=("name", "title", "status", "displayName"),
    may_be_numbers=(
        "totalPriceSet.shopMoney.amount",
        "subtotalPriceSet.shopMoney.amount",
    ),
)


def bootstrap_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a warehouse, import the snapshot's eight tables and bootstrap again; report row counts per stage."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch()
    warehouse.bootstrap()
    initial_tables = {name: warehouse.read(name) for name in STORED_TABLES}
    warehouse.import_tables({name: snapshot.read(name) for name in STORED_TABLES})
    warehouse.bootstrap()
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            lit(len(initial_df.columns)).alias("column_count"),
            _row_count(initial_df).alias("rows_when_created"),
            F.count("*").alias("rows_after_rerun"),
        )
        for name, initial_df in initial_tables.items()
    )


def star_rebuild(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Rebuild all ten tables with key checks but no quality gates, and report their control totals."""
    return control_totals(
        rebuild(Snapshot(spark, folder).branch(*REBUILD_INPUTS), today, gates={})
    )


def batch_load_incremental(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Run an incremental load and report the load counts, raw table row count and bookmark for each entity."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*_LOAD_TABLES)
    result = _loader(warehouse, today).attempt(
        partial(page_records, snapshot.read("api_pages"))
    )
    return _entity_report(warehouse, result)


def batch_load_full_refresh(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Run a full load, ignoring bookmarks, and report the inserted, replaced and unchanged rows per raw table."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*_LOAD_TABLES)
    rows_before = _raw_row_count_for_entity(warehouse)
    result = _loader(warehouse, today).attempt(
        partial(page_records, snapshot.read("api_pages")), full=True
    )
    rows_inserted = col("raw_rows") - rows_before
    return _entity_report(warehouse, result).select(
        "entity",
        "status",
        "rows_extracted",
        "rows_rejected",
        rows_inserted.alias("rows_inserted"),
        (col("rows_loaded") - rows_inserted).alias("rows_replaced"),
        (col("raw_rows") - col("rows_loaded")).alias("rows_kept"),
        "bookmark",
    )


def batch_load_first_backfill(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Backfill an empty warehouse and return the published orders, or an empty DataFrame if the load fails."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch()
    _loader(warehouse, today).attempt(partial(page_records, snapshot.read("api_pages")))
    empty_df = create_local_dataframe(
        spark,
        [],
        """order_gid string, date_key date, customer_key bigint,
        total_amount decimal(12,2), line_count bigint, customer_order_seq bigint, running_revenue decimal(22,2)""",
    )
    build = warehouse.published()
    if build is None:
        return empty_df
    line_counts = (
        build.read("fact_order_items")
        .groupBy("order_gid")
        .agg(F.count("*").alias("line_count"))
    )
    orders = build.read("fact_orders").join(line_counts, "order_gid", "left")
    return orders.fillna(0, ["line_count"]).select(*empty_df.columns)


def batch_load_schedule(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Simulate one scheduled load per extract date, in chronological order, and report the state after each."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*_LOAD_TABLES)
    pages = snapshot.read("api_pages")
    reports = [
        create_local_dataframe(
            spark,
            [],
            """run_date date, load_id bigint, status string, rows_extracted bigint,
        rows_loaded bigint, rows_rejected bigint, raw_order_rows bigint, orders_bookmark timestamp,
        published_load_id bigint""",
        )
    ]
    for extract_date in extract_dates(pages):
        result = _loader(warehouse, today).attempt(
            partial(page_records, filter_by_extract_date(pages, extract_date)),
            load_date=extract_date,
        )
        reports.append(
            _audit_row(warehouse, result).select(
                lit(extract_date).alias("run_date"),
                "load_id",
                "status",
                *_COUNTS,
                _row_count(warehouse.read("raw_orders", without="payload")).alias(
                    "raw_order_rows"
                ),
                _bookmark(warehouse, "orders").alias("orders_bookmark"),
                lit(published_load_id(warehouse)).alias("published_load_id"),
            )
        )
    return union_all(reports)


def batch_load_restart(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Simulate recovery with three loads: one whose source fails on orders, a retry and a rerun."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*_LOAD_TABLES)
    source = partial(page_records, snapshot.read("api_pages"))

    def failing_source(entity: str) -> DataFrame:
        if entity == "orders":
            raise SourceError("the source stopped answering before the orders")
        return source(entity)

    reports = []
    for attempt, attempt_source in enumerate([failing_source, source, source], start=1):
        result = _loader(warehouse, today).attempt(attempt_source)
        raw_ids = union_all(
            warehouse.raw_table(entity).read(without="payload").select("gid")
            for entity in ENTITIES
        )
        reports.append(
            _audit_row(warehouse, result).select(
                lit(attempt).alias("attempt"),
                "status",
                *_COUNTS,
                _row_count(raw_ids).alias("raw_rows"),
                _row_count(warehouse.read("raw_rejects")).alias("reject_rows"),
            )
        )
    return union_all(reports)


def erp_cost_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync ERP changes and return the cost table with a ``synced`` flag and the new bookmark."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch("raw_erp_costs", "meta_watermarks")
    synced_flags = sync_costs(
        warehouse, snapshot.read("erp_product_costs")
    ).synced_skus.withColumn("synced", lit(True))
    costs = (
        warehouse.read("raw_erp_costs")
        .drop("loaded_at")
        .join(synced_flags, "sku", "left")
        .fillna(False, ["synced"])
    )
    return costs.withColumn("bookmark", _bookmark(warehouse, COST_FEED))


def erp_cost_sync_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a sync interrupted before its bookmark update, a retry, a rerun and a sync into an empty warehouse."""
    snapshot = Snapshot(spark, folder)
    erp_costs = snapshot.read("erp_product_costs")
    existing_warehouse = snapshot.branch("raw_erp_costs", "meta_watermarks")
    scenarios = {
        "interrupted": (store_cost_changes, existing_warehouse),
        "resumed": (sync_costs, existing_warehouse),
        "repeated": (sync_costs, existing_warehouse),
        "first": (sync_costs, snapshot.branch()),
    }
    return union_all(
        _sync_report(name, warehouse, job(warehouse, erp_costs))
        for name, (job, warehouse) in scenarios.items()
    )


def erp_sync_to_margin(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Publish a build, sync costs, republish the two cost-dependent tables, and return line items with margins."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(
        "raw_orders", "raw_products", "raw_erp_costs", "meta_watermarks"
    )
    with suppress(DataError):
        rebuild(warehouse, today, gates={})
    sync_costs(warehouse, snapshot.read("erp_product_costs"))
    lines = (refresh_costs(warehouse) or _margin_preview(warehouse)).read(
        "fact_order_items"
    )
    return lines.select(
        "line_item_gid",
        "order_gid",
        "sku",
        "product_key",
        "line_revenue",
        "unit_cost",
        "line_cost",
        "line_margin",
    )


def erp_cost_master_merge(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Merge costs estimated from selling prices into a copy of the ERP's cost master, and return the copy."""
    snapshot = Snapshot(spark, folder)
    cost_master = Table(
        spark,
        Scratch(spark).path("master"),
        COST_MASTER,
        starts_from=snapshot.path("erp_product_costs"),
    )
    lines = ORDER.items(snapshot.read("raw_orders"), "sku", "unit_price")
    return merge_cost_estimates(cost_master, lines, now=start_of_day(today))


def dashboard_refresh(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Run a load, refresh all nine charts and report their control totals. The report is empty if the load fails."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*_LOAD_TABLES)
    _loader(warehouse, today).attempt(partial(page_records, snapshot.read("api_pages")))
    empty_df = create_local_dataframe(
        spark,
        [],
        "table_name string, load_id bigint, row_count bigint, control_total decimal(32,2)",
    )
    if not (charts := Dashboard(warehouse).refresh()):
        return empty_df
    load_id = lit(published_load_id(warehouse)).cast("bigint")
    return (
        chart_control_totals(charts)
        .withColumn("load_id", load_id)
        .select(*empty_df.columns)
    )


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a raw-only load per extract and reconcile the load log against the archive and raw row lineage."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*map(raw_table_name, ENTITIES), "meta_load_audit")
    pages = snapshot.read("api_pages")
    archive = Archive(spark, f"{warehouse.root}/archive")
    join_keys = ["load_id", "entity"]
    for extract_date in extract_dates(pages):
        source = partial(page_records, filter_by_extract_date(pages, extract_date))
        BatchLoader(warehouse, archive, extract_date, raw_only=True).run(
            source, full=True
        )
    load_log = warehouse.read("meta_load_log")
    archived_df = archive.read(
        [row[0] for row in load_log.select("archive_location").dropna().collect()]
    )
    for count_col, df in {
        "archived_lines": archived_df,
        "rows_current": raw_records(warehouse),
    }.items():
        load_log = load_log.join(
            df.groupBy(*join_keys).agg(F.count("*").alias(count_col)), join_keys, "left"
        ).fillna(0, [count_col])
    return load_log.select(
        *join_keys,
        "load_date",
        "rows_extracted",
        "rows_rejected",
        "rows_loaded",
        "archive_location",
        "archived_lines",
        "rows_current",
    )


def reject_replay(
    spark: SparkSession, folder: str, leniency: Leniency = _RELAXED_RULES
) -> DataFrame:
    """Replay stored rejects under relaxed validation rules and report each outcome with its matching raw row."""
    warehouse = Snapshot(spark, folder).branch(
        *map(raw_table_name, ENTITIES), "raw_rejects", "meta_load_audit"
    )
    outcomes = replay_rejects(warehouse, leniency)
    join_keys = ["entity", "gid"]
    matched_raw_df = (
        raw_records(warehouse)
        .join(outcomes.select(*join_keys).distinct(), join_keys, "left_semi")
        .select(
            *join_keys,
            col("load_id").alias("raw_load_id"),
            parse_iso_timestamp(get_json_object("payload", "$.updatedAt")).alias(
                "raw_updated_at"
            ),
        )
    )
    joined_df = salted_join(outcomes, matched_raw_df, join_keys, spread_by="reject_id")
    return joined_df.select(*outcomes.columns, "raw_load_id", "raw_updated_at")


def archive_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate raw layer recovery: archive each extract, restore into an empty warehouse, and return its records."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch()
    archive = Archive(spark, f"{warehouse.root}/archive")
    archive.write(
        extracts_as_loads(
            snapshot.read("api_pages"), next_load_id(snapshot.read("meta_load_audit"))
        )
    )
    restore_from_archive(warehouse, archive)
    updated_at = parse_iso_timestamp(get_json_object("payload", "$.updatedAt")).alias(
        "updated_at"
    )
    return union_all(
        warehouse.raw_table(entity)
        .read()
        .select(lit(entity).alias("entity"), "gid", "load_id", updated_at)
        for entity in ENTITIES
    )


def _loader(warehouse: Warehouse, today: date) -> BatchLoader:
    return BatchLoader(
        warehouse, Archive(warehouse.spark, f"{warehouse.root}/archive"), today
    )


def _margin_preview(warehouse: Warehouse) -> Build:
    """Write the two cost-dependent tables without publishing them.

    Used as a fallback when the order data prevents a full build. Invalid line items still raise an error.
    """
    build = warehouse.new_build("margin-preview")
    lines = enforce_unique_keys(
        "stg_order_items", staging.stg_order_items(warehouse.read("raw_orders"))
    )
    inventory_df = build.write(
        "dim_inventory", star.dim_inventory(warehouse.read("raw_erp_costs"))
    )
    product_keys = star.surrogate_keys(warehouse.read("raw_products"), "product")
    build.write(
        "fact_order_items", star.fact_order_items(lines, product_keys, inventory_df)
    )
    return build


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _bookmark(warehouse: Warehouse, feed: str) -> Column:
    return (
        warehouse.read("meta_watermarks")
        .filter(col("entity") == feed)
        .select("last_updated_at")
        .scalar()
    )


def _value_for_entity(values_by_entity: dict[str, Column]) -> Column:
    """Look up the value for each row's ``entity``."""
    return coalesce(
        *(
            when(col("entity") == entity, value)
            for entity, value in values_by_entity.items()
        )
    )


def _raw_row_count_for_entity(warehouse: Warehouse) -> Column:
    return _value_for_entity(
        {
            entity: _row_count(warehouse.read(raw_table_name(entity)))
            for entity in ENTITIES
        }
    )


def _audit_row(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    return warehouse.read("meta_load_audit").filter(col("load_id") == result.load_id)


def _entity_report(warehouse: Warehouse, result: LoadResult) -> DataFrame:
    counts = stack(
        lit(len(result.counts)),
        *(
            value
            for entity, counts in result.counts.items()
            for value in (lit(entity), *(lit(count).cast("bigint") for count in counts))
        ),
    )
    return (
        _audit_row(warehouse, result)
        .select("load_id", "status", counts.alias("entity", *_COUNTS))
        .select(
            "entity",
            "load_id",
            "status",
            *_COUNTS,
            _raw_row_count_for_entity(warehouse).alias("raw_rows"),
            _value_for_entity(
                {entity: _bookmark(warehouse, entity) for entity in ENTITIES}
            ).alias("bookmark"),
        )
    )


def _sync_report(run_name: str, warehouse: Warehouse, result: SyncResult) -> DataFrame:
    return (
        warehouse.read("raw_erp_costs")
        .agg(
            lit(run_name).alias("run_name"),
            lit(result.rows_synced).cast("bigint").alias("rows_synced"),
            F.count("*").alias("stored_rows"),
            F.sum(col("unit_cost") * col("on_hand"))
            .cast("decimal(32,2)")
            .alias("stock_value"),
        )
        .withColumn("bookmark", _bookmark(warehouse, COST_FEED))
    )
