"""Reports on order versions. The raw layer keeps only the last version written for each order.

Unparseable totals are treated as null because these reports are used to diagnose failed loads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, sha2, size, struct, when

from orderlake.ingest.events import is_authentic, lacks_event_id
from orderlake.ingest.versions import (
    batch_versions,
    stored_versions,
    tie_breakers,
    webhook_versions,
)
from orderlake.operators.frames import union_all
from orderlake.operators.latest import latest_per_key
from orderlake.operators.split_window import SplitWindow
from orderlake.plans.layouts import ORDER, cast_or_null
from orderlake.plans.star import SALE_SORT_KEY
from orderlake.storage.scratch import materialize


def version_history(
    raw_orders: DataFrame, pages: DataFrame, accepted_deliveries: DataFrame
) -> DataFrame:
    """Return one row per order and update time across all feeds, with its version number and validity interval."""
    feeds = (
        stored_versions(raw_orders),
        batch_versions(pages),
        webhook_versions(accepted_deliveries),
    )
    all_versions = union_all(_summarize_versions(feed) for feed in feeds).drop(
        "customer_gid"
    )
    versions = materialize(
        latest_per_key(
            all_versions,
            ["order_gid", "updated_at"],
            tie_breakers(),
            sighting_count=count("*"),
        )
    )
    window = SplitWindow(versions, ["updated_at"], partition_by="order_gid")
    return window.select(
        "order_gid",
        window.row_number().alias("version_no"),
        col("updated_at").alias("valid_from"),
        window.lead(col("updated_at")).alias("valid_to"),
        "origin",
        "total_amount",
        "line_count",
        "sighting_count",
    )


def compare_feeds(pages: DataFrame, accepted_deliveries: DataFrame) -> DataFrame:
    """Reconcile the last API version of each order with its last webhook version."""

    def get_last_version(versions: DataFrame, alias: str) -> DataFrame:
        latest = latest_per_key(
            _summarize_versions(versions).drop("origin"),
            ["order_gid"],
            ["arrival", "position"],
        )
        compared_fields = struct(
            "updated_at", "total_amount", "customer_gid", "line_count"
        )
        return latest.select("order_gid", compared_fields.alias(alias))

    api, webhook = col("api"), col("webhook")
    match_status = (
        when(webhook.isNull(), "api_only")
        .when(api.isNull(), "webhook_only")
        .when(api["updated_at"] > webhook["updated_at"], "api_newer")
        .when(api["updated_at"] < webhook["updated_at"], "webhook_newer")
        .when(api == webhook, "same")
        .otherwise("conflict")
    )
    joined = get_last_version(batch_versions(pages), "api").join(
        get_last_version(webhook_versions(accepted_deliveries), "webhook"),
        "order_gid",
        "full",
    )
    return joined.select(
        "order_gid",
        api["updated_at"].alias("api_updated_at"),
        webhook["updated_at"].alias("webhook_updated_at"),
        api["total_amount"].alias("api_total"),
        webhook["total_amount"].alias("webhook_total"),
        match_status.alias("verdict"),
    )


def find_stale_overwrites(
    raw_orders: DataFrame, accepted_deliveries: DataFrame
) -> DataFrame:
    """Find accepted deliveries that overwrote a newer version, and flag those that are still current."""
    deliveries = materialize(
        ORDER.records(accepted_deliveries, "order_gid", "updated_at", "arrival_seq")
    )
    delivered_ids = deliveries.select("order_gid").distinct()
    stored = ORDER.records(raw_orders, "order_gid", "updated_at").join(
        delivered_ids, "order_gid", "left_semi"
    )
    # Stored versions have a null arrival_seq, so they sort first.
    writes = deliveries.unionByName(materialize(stored), allowMissingColumns=True)
    window = SplitWindow(writes, ["arrival_seq"], partition_by="order_gid")
    return window.select(
        "arrival_seq",
        "order_gid",
        "updated_at",
        window.lag(col("updated_at")).alias("replaced_updated_at"),
        window.lead(col("arrival_seq")).isNull().alias("still_current"),
    ).filter(col("updated_at") < col("replaced_updated_at"))


def find_conflicting_redeliveries(deliveries: DataFrame, secret: str) -> DataFrame:
    """Find event ids with multiple distinct, validly signed bodies. Stream deduplication keeps only the first."""
    valid_deliveries = deliveries.filter(
        is_authentic(deliveries, secret) & ~lacks_event_id()
    )
    body_stats = valid_deliveries.groupBy("event_id", sha2("body", 256)).agg(
        count("*").alias("deliveries"), F.min("arrival_seq").alias("first_seq")
    )
    return (
        body_stats.groupBy("event_id")
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.sum("deliveries").alias("delivery_count"),
            count("*").alias("body_count"),
            (F.sum("deliveries") - min_by("deliveries", "first_seq")).alias(
                "differing_deliveries"
            ),
        )
        .filter(col("body_count") > 1)
    )


def order_fact_changes(raw_orders: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the order fact rows that loading the valid page records in ``incoming`` would insert or update.

    Includes otherwise unchanged orders whose per-customer sequence number shifts. Old and new versions share
    a single sort, with separate running counts for the states before and after the load.
    """
    fact_cols = ("order_gid", "processed_at", "customer_gid", "total_amount")
    incoming_orders = ORDER.records(
        incoming, *fact_cols, "page_id", "record_pos", numbers=cast_or_null
    )
    upserts = materialize(
        latest_per_key(
            incoming_orders, ["order_gid"], ["page_id", "record_pos"]
        ).select(*fact_cols)
    )
    stored = ORDER.records(raw_orders, *fact_cols, numbers=cast_or_null).withColumn(
        "before", lit(1)
    )
    versions = materialize(
        stored.join(
            upserts.select("order_gid", lit(0).alias("after")), "order_gid", "left"
        )
        .fillna(1, ["after"])
        .unionByName(upserts.withColumns({"before": lit(0), "after": lit(1)}))
    )
    window = SplitWindow(
        versions, [*SALE_SORT_KEY, "before"], partition_by="customer_gid"
    )

    def build_state(flag_col: str) -> Column:
        sequence = window.running_sum(col(flag_col)).alias("seq")
        return when(col(flag_col) == 1, struct(*fact_cols[1:], sequence))

    old, new = col("old"), col("new")
    is_changed = ~old.eqNullSafe(new)
    states = window.select(
        "order_gid",
        build_state("before").alias("old"),
        build_state("after").alias("new"),
    ).filter(is_changed)
    orders = (
        states.groupBy("order_gid")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(is_changed)
    )
    return orders.select(
        "order_gid",
        when(old.isNull(), "inserted").otherwise("updated").alias("change_kind"),
        old["total_amount"].alias("old_total"),
        new["total_amount"].alias("new_total"),
        old["seq"].alias("old_seq"),
        new["seq"].alias("new_seq"),
    )


def _summarize_versions(versions: DataFrame) -> DataFrame:
    """Select only the fields needed to compare versions, to avoid shuffling payloads."""
    parsed = ORDER.records(
        versions,
        "order_gid",
        "updated_at",
        "total_amount",
        "customer_gid",
        "origin",
        "arrival",
        "position",
        items=("line_item_gid",),
        numbers=cast_or_null,
    )
    return parsed.withColumn("line_count", size("items")).drop("items")
