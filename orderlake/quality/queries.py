"""Data quality checks and operational reports over a snapshot folder."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, split

from orderlake import demo
from orderlake.errors import QualityError
from orderlake.ingest.events import accepted_deliveries
from orderlake.ingest.records import valid_records
from orderlake.jobs.rebuild import (
    REBUILD_INPUTS,
    staging_checks,
    star_checks,
    write_build,
)
from orderlake.operators.frames import union_all
from orderlake.plans.layouts import CUSTOMER, ORDER
from orderlake.plans.star import dim_date, order_day
from orderlake.quality import api_feed, order_versions, store_reports
from orderlake.quality.constraints import (
    profile_column_domains,
    key_profile,
    link_profile,
)
from orderlake.quality.gates import GATES, QualityGate, enforce_checks
from orderlake.schemas import (
    COST_FEED,
    ENTITIES,
    FAILED,
    STORED_TABLES,
    SUCCESS,
    raw_table_name,
)
from orderlake.session import create_local_dataframe
from orderlake.sources.api_pages import filter_since_bookmarks
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.control import AuditEntry
from orderlake.storage.scratch import Scratch, materialize


def quality_gate_report(
    spark: SparkSession,
    folder: str,
    today: date = demo.TODAY,
    gates: Mapping[str, QualityGate] = GATES,
) -> DataFrame:
    """Build the star schema, publish it only if all key constraints and gates pass, and report each gate's result."""
    warehouse = Snapshot(spark, folder).branch(*REBUILD_INPUTS)
    audit = AuditEntry.open(warehouse)
    build = write_build(warehouse, today, "gated")
    try:
        violations = enforce_checks(staging_checks(build), *star_checks(build, gates))
    except QualityError as error:
        violations = error.violations
        audit.close(FAILED, error=str(error))
    else:
        warehouse.publish(build)
        audit.close(SUCCESS)
    report = create_local_dataframe(
        spark,
        [(name, violations[name]) for name in gates],
        "check_name string, violations bigint",
    )
    return report.withColumns(
        {
            "passed": col("violations") == 0,
            "published": lit(warehouse.published() is not None),
        }
    )


def check_revenue_reconciles(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose subtotal differs from the sum of their line items by more than one cent."""
    return store_reports.find_unreconciled_orders(
        Snapshot(spark, folder).read("raw_orders")
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate primary keys in stored and valid incoming records, including line items."""
    snapshot = Snapshot(spark, folder)
    tables_by_origin = {
        "stored": _read_raw_tables(snapshot),
        "incoming": {
            entity: valid_records(snapshot.read("api_pages"), entity)
            for entity in ENTITIES
        },
    }
    keys = {}
    for origin, tables in tables_by_origin.items():
        keys |= {
            f"{origin} {entity}": df.select("gid") for entity, df in tables.items()
        }
        keys[f"{origin} order_items"] = ORDER.items(tables["orders"], "line_item_gid")
    origin, table_name = (split("name", " ")[index] for index in range(2))
    return key_profile(keys).select(
        origin.alias("origin"),
        table_name.alias("table_name"),
        "row_count",
        "null_keys",
        "repeated_keys",
        "surplus_rows",
        (col("null_keys") + col("repeated_keys") == 0).alias("passed"),
    )


def check_foreign_keys(
    spark: SparkSession, folder: str, today: date = demo.TODAY
) -> DataFrame:
    """Count orders and line items that reference a missing date, customer, order, product or cost row."""
    snapshot = Snapshot(spark, folder)
    with Scratch(spark) as scratch:
        orders = scratch.materialize(
            ORDER.records(
                snapshot.read("raw_orders"),
                "order_gid",
                "processed_at",
                "customer_gid",
                items=("product_gid", "sku"),
            )
        )
        lines = orders.select("order_gid", inline("items"))
        return materialize(
            link_profile(
                {
                    "order_date": (
                        orders.select(order_day().alias("day")),
                        dim_date(orders, today).select("date_key"),
                    ),
                    "order_customer": (
                        orders.select("customer_gid"),
                        snapshot.read("raw_customers").select("gid"),
                    ),
                    "item_order": (
                        lines.select("order_gid"),
                        snapshot.read("raw_orders").select("gid"),
                    ),
                    "item_product": (
                        lines.select("product_gid"),
                        snapshot.read("raw_products").select("gid"),
                    ),
                    "item_cost": (
                        lines.select("sku"),
                        snapshot.read("raw_erp_costs").select("sku"),
                    ),
                }
            ).withColumnRenamed("name", "relation_name")
        )


def check_column_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing required values and invalid statuses for each column of the raw and meta tables."""
    snapshot = Snapshot(spark, folder)
    return union_all(
        profile_column_domains(name, snapshot.read(name), spec)
        for name, spec in STORED_TABLES.items()
    )


def rebuild_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming orders that pass validation but contain an unparseable number or an invalid line item id."""
    return api_feed.find_rebuild_blockers(Snapshot(spark, folder).read("api_pages"))


def page_chain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Check each extract for completeness using its pagination cursors."""
    return api_feed.cursor_chain_gaps(Snapshot(spark, folder).read("api_pages"))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields of incoming records, including their JSON types and when they were first seen."""
    return api_feed.field_profile(Snapshot(spark, folder).read("api_pages"))


def stale_overwrites(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Return late-arriving deliveries that overwrote a newer version of their order."""
    snapshot = Snapshot(spark, folder)
    return order_versions.find_stale_overwrites(
        snapshot.read("raw_orders"), _read_accepted_deliveries(snapshot, secret)
    )


def webhook_api_reconciliation(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Report whether each order appears in both the API and webhook feeds, and whether the versions match."""
    snapshot = Snapshot(spark, folder)
    return order_versions.compare_feeds(
        snapshot.read("api_pages"), _read_accepted_deliveries(snapshot, secret)
    )


def order_version_history(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Return every order version found in the raw layer, API pages or accepted webhook deliveries."""
    snapshot = Snapshot(spark, folder)
    return order_versions.version_history(
        snapshot.read("raw_orders"),
        snapshot.read("api_pages"),
        _read_accepted_deliveries(snapshot, secret),
    )


def fact_orders_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order fact rows that the next incremental load would insert or update."""
    snapshot = Snapshot(spark, folder)
    incoming = filter_since_bookmarks(
        valid_records(snapshot.read("api_pages"), "orders"), snapshot.bookmarks()
    )
    return order_versions.order_fact_changes(snapshot.read("raw_orders"), incoming)


def erp_sync_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return SKUs that would still differ from the ERP after the next incremental sync."""
    snapshot = Snapshot(spark, folder)
    return store_reports.find_cost_drift(
        snapshot.read("erp_product_costs"),
        snapshot.read("raw_erp_costs"),
        snapshot.bookmarks().get(COST_FEED),
    )


def bookmark_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid page records not yet in the raw layer that loads skip because they predate their bookmark."""
    snapshot = Snapshot(spark, folder)
    return api_feed.find_skipped_changes(
        snapshot.read("api_pages"), _read_raw_tables(snapshot), snapshot.bookmarks()
    )


def redelivery_conflicts(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Return event ids redelivered with a different body, whose changes are lost to deduplication."""
    return order_versions.find_conflicting_redeliveries(
        Snapshot(spark, folder).read("webhook_deliveries"), secret
    )


def order_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose shop-reported order count differs from their stored order count."""
    snapshot = Snapshot(spark, folder)
    customers = CUSTOMER.records(
        snapshot.read("raw_customers"), "customer_gid", "orders_count"
    )
    return store_reports.find_order_count_mismatches(
        customers, snapshot.orders("customer_gid")
    )


def reject_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Group stored rejects by cause and count the rejected records that have since been loaded."""
    snapshot = Snapshot(spark, folder)
    return store_reports.triage_rejects(
        snapshot.read("raw_rejects"), _read_raw_tables(snapshot)
    )


def raw_lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows, rejects and rows not yet checked by a quality gate for each load."""
    snapshot = Snapshot(spark, folder)
    rejects = snapshot.read("raw_rejects")
    audit = snapshot.read("meta_load_audit")
    return store_reports.summarize_load_lineage(
        _read_raw_tables(snapshot), rejects, audit
    )


def load_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the load audit table by month."""
    return store_reports.loads_by_month(Snapshot(spark, folder).read("meta_load_audit"))


def latest_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest load and the three most recent webhook events."""
    snapshot = Snapshot(spark, folder)
    return store_reports.recent_activity(
        snapshot.read("meta_load_audit"), snapshot.read("meta_webhook_events")
    )


def _read_raw_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {entity: snapshot.read(raw_table_name(entity)) for entity in ENTITIES}


def _read_accepted_deliveries(snapshot: Snapshot, secret: str) -> DataFrame:
    return accepted_deliveries(
        snapshot.read("webhook_deliveries"),
        snapshot.read("meta_webhook_events"),
        secret,
    )
