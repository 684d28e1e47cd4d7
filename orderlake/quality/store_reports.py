"""Reports on stored data: unreconciled orders, cost drift, rejects and load history."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get_json_object,
    isnull,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    try_parse_json,
    unix_micros,
    when,
)

from orderlake.functions.json_values import string_at
from orderlake.functions.times import parse_iso_timestamp, year_month
from orderlake.ingest.validation import extract_error_code
from orderlake.operators.frames import union_all, with_column_evaluated_once
from orderlake.plans.layouts import ORDER
from orderlake.quality.gates import Tables, is_unreconciled
from orderlake.schemas import FAILED, MONEY_TOTAL, RUNNING, STREAM_LOAD_ID, SUCCESS
from orderlake.sources.erp import filter_changed_after


def find_unreconciled_orders(raw_orders: DataFrame) -> DataFrame:
    """Find orders that fail the revenue gate. Line items are nested in each order, so no shuffle is needed."""
    orders = ORDER.records(
        raw_orders,
        "order_gid",
        "load_id",
        "subtotal_amount",
        items=("quantity", "unit_price"),
    )
    line_revenues = transform(
        "items", lambda line: (line["quantity"] * line["unit_price"]).cast(MONEY_TOTAL)
    )
    item_total = aggregate(
        line_revenues,
        lit(None).cast(MONEY_TOTAL),
        lambda total, revenue: coalesce(
            (total + revenue).cast(MONEY_TOTAL), total, revenue
        ),
    )
    return (
        with_column_evaluated_once(orders, "item_total", item_total)
        .filter(is_unreconciled())
        .select(
            "order_gid",
            "load_id",
            "subtotal_amount",
            "item_total",
            (col("subtotal_amount") - col("item_total"))
            .cast(MONEY_TOTAL)
            .alias("difference"),
            size("items").cast("bigint").alias("line_count"),
        )
    )


def find_order_count_mismatches(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find customers whose shop-reported and stored order counts differ, which can indicate missing orders."""
    stored_counts = orders.groupBy("customer_gid").agg(
        count("*").alias("stored_orders")
    )
    joined = customers.select("customer_gid", "orders_count").join(
        stored_counts, "customer_gid", "left"
    )
    missing_count = col("orders_count") - col("stored_orders")
    return (
        joined.fillna(0, ["stored_orders"])
        .withColumn("missing_orders", missing_count)
        .filter(missing_count != 0)
    )


def find_cost_drift(
    erp_costs: DataFrame, stored_costs: DataFrame, bookmark: datetime | None
) -> DataFrame:
    """Find SKUs that differ from the ERP due to deletions or backdated changes, which incremental syncs miss."""

    def nest_costs(costs: DataFrame, alias: str) -> DataFrame:
        return costs.select("sku", struct("unit_cost", "on_hand").alias(alias))

    erp, stored = col("erp"), col("stored")
    drift_type = (
        when(stored.isNull(), "missing")
        .when(erp.isNull(), "deleted")
        .otherwise("stale")
    )
    mismatches = (
        nest_costs(erp_costs, "erp")
        .join(nest_costs(stored_costs, "stored"), "sku", "full")
        .filter(~erp.eqNullSafe(stored))
    )
    return mismatches.join(
        filter_changed_after(erp_costs, bookmark), "sku", "left_anti"
    ).select(
        "sku",
        drift_type.alias("drift"),
        erp["unit_cost"].alias("erp_unit_cost"),
        erp["on_hand"].alias("erp_on_hand"),
        stored["unit_cost"].alias("stored_unit_cost"),
        stored["on_hand"].alias("stored_on_hand"),
    )


def triage_rejects(rejects: DataFrame, raw_by_entity: Tables) -> DataFrame:
    """Group rejects by entity, origin and error code, and count the rejected ids that have since been loaded."""
    origin = when(col("load_id") == STREAM_LOAD_ID, "webhook").otherwise("batch")
    rejects_by_id = rejects.groupBy(
        "entity",
        origin.alias("origin"),
        extract_error_code("reason").alias("fault"),
        string_at(try_parse_json("payload"), "id").alias("gid"),
    ).agg(
        count("*").alias("rejects"),
        F.min("rejected_at").alias("first"),
        F.max("rejected_at").alias("last"),
    )
    loaded = union_all(
        df.select(lit(entity).alias("entity"), "gid", "loaded_at")
        for entity, df in raw_by_entity.items()
    )
    return (
        rejects_by_id.join(loaded, ["entity", "gid"], "left")
        .groupBy("entity", "origin", "fault")
        .agg(
            F.sum("rejects").alias("reject_count"),
            F.sum(when(col("gid").isNull(), col("rejects")).otherwise(0)).alias(
                "without_id"
            ),
            count("gid").alias("distinct_ids"),
            count_if(col("loaded_at") > col("last")).alias("recovered_ids"),
            F.min("first").alias("first_rejected_at"),
            F.max("last").alias("last_rejected_at"),
        )
    )


def summarize_load_lineage(
    raw_by_entity: Tables, rejects: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return the load status and the raw, rejected and ungated row counts for each entity and load.

    A row is ungated if it was written after the last successful load finished.
    """
    last_success_at = (
        audit.filter(col("status") == SUCCESS).agg(F.max("finished_at")).scalar()
    )
    raw = union_all(
        df.withColumn("entity", lit(entity)) for entity, df in raw_by_entity.items()
    ).select(
        "entity",
        "load_id",
        coalesce(col("loaded_at") > last_success_at, lit(True)).alias("is_ungated"),
        parse_iso_timestamp(get_json_object("payload", "$.updatedAt")).alias(
            "updated_at"
        ),
    )
    all_records = raw.unionByName(
        rejects.select("entity", "load_id"), allowMissingColumns=True
    )
    load_stats = all_records.groupBy("entity", "load_id").agg(
        count("is_ungated").alias("raw_rows"),
        count_if(isnull("is_ungated")).alias("reject_rows"),
        count_if("is_ungated").alias("ungated_rows"),
        F.min("updated_at").alias("oldest_updated_at"),
        F.max("updated_at").alias("newest_updated_at"),
    )
    status = when(col("load_id") == STREAM_LOAD_ID, "WEBHOOK").otherwise(col("status"))
    return load_stats.join(audit.select("load_id", "status"), "load_id", "left").select(
        "entity", "load_id", status.alias("load_status"), *load_stats.columns[2:]
    )


def loads_by_month(audit: DataFrame) -> DataFrame:
    """Aggregate load outcomes, row counts, reject rate and mean duration by start month."""
    outcomes = {"succeeded": SUCCESS, "failed": FAILED, "unfinished": RUNNING}
    duration_seconds = (unix_micros("finished_at") - unix_micros("started_at")) / 1e6
    return audit.groupBy(year_month("started_at").alias("year_month")).agg(
        count("*").alias("load_count"),
        *(
            count_if(col("status") == status).alias(name)
            for name, status in outcomes.items()
        ),
        *(
            F.sum(name).alias(name)
            for name in ("rows_extracted", "rows_loaded", "rows_rejected")
        ),
        try_divide(F.sum("rows_rejected"), F.sum("rows_extracted")).alias(
            "reject_rate"
        ),
        avg(duration_seconds).alias("mean_seconds"),
    )


def recent_activity(
    audit: DataFrame, events: DataFrame, max_loads: int = 1, max_events: int = 3
) -> DataFrame:
    """Return the latest loads and webhook events, ranked separately by ``recency`` (1 is the newest)."""

    def select_latest(
        df: DataFrame, limit: int, order_by: list, kind: str, id_col: str, time_col: str
    ) -> DataFrame:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .select(
                lit(kind).alias("kind"),
                row_number().over(Window.orderBy(*order_by)).alias("recency"),
                col(id_col).cast("string").alias("item_id"),
                "status",
                "topic",
                col(time_col).alias("happened_at"),
            )
        )

    audit = audit.withColumn("topic", lit(None).cast("string"))
    return select_latest(
        audit, max_loads, [desc("load_id")], "load", "load_id", "started_at"
    ).unionByName(
        select_latest(
            events,
            max_events,
            [desc("received_at"), "event_id"],
            "event",
            "event_id",
            "received_at",
        )
    )
