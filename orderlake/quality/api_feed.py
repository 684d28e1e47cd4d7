"""Data quality reports for the API feed: missing pages, schema drift, skipped changes and rebuild blockers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    get_json_object,
    lit,
    map_entries,
    map_from_arrays,
    size,
    sort_array,
    stack,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import DataType

from orderlake.functions.json_values import json_type, object_fields
from orderlake.functions.times import parse_iso_timestamp
from orderlake.ingest.records import valid_records
from orderlake.operators.frames import union_all, with_column_evaluated_once
from orderlake.plans.layouts import ORDER, keep_as_text
from orderlake.quality.gates import Tables
from orderlake.schemas import INT, MONEY
from orderlake.sources.api_pages import (
    ARRIVAL_ORDER,
    extract_date,
    is_due_for_load,
    parse_page_content,
    page_records,
)
from orderlake.storage.scratch import materialize


def cursor_chain_gaps(pages: DataFrame) -> DataFrame:
    """Report, per extract and entity, whether the usable pages form a complete pagination cursor chain."""
    group_cols = ["extract_date", "entity"]
    content = parse_page_content(
        "edges:array<struct<>>,pageInfo:struct<hasNextPage:variant,endCursor:string>"
    )
    links = (
        with_column_evaluated_once(pages, "content", content)
        .groupBy(
            extract_date().alias("extract_date"),
            "entity",
            col("content.edges").isNotNull().alias("usable"),
            "request_cursor",
            col("content.pageInfo.endCursor").alias("end_cursor"),
        )
        .agg(
            count("*").alias("pages"),
            F.max(to_json("content.pageInfo.hasNextPage").eqNullSafe("true")).alias(
                "has_next"
            ),
        )
    )
    links = materialize(links)
    is_usable = col("usable")
    lit_false = lit(False)
    lit_true = lit(True)
    page_counts = links.groupBy(*group_cols).agg(
        F.sum("pages").alias("page_count"),
        F.sum(when(is_usable, 0).otherwise(col("pages"))).alias("unusable_pages"),
        F.sum(when(is_usable, col("pages") - 1).otherwise(0)).alias("repeated_pages"),
        F.max(is_usable & col("request_cursor").isNull()).alias("has_start"),
    )
    cursors = stack(
        lit(2),
        "request_cursor",
        lit_true,
        lit_false,
        lit_false,
        "end_cursor",
        lit_false,
        lit_true,
        "has_next",
    )
    flag_cols = ("requested", "ends_page", "promised")
    gaps = (
        links.filter(is_usable)
        .select(*group_cols, cursors.alias("cursor", *flag_cols))
        .dropna(subset="cursor")
        .groupBy(*group_cols, "cursor")
        .agg(*(F.max(flag).alias(flag) for flag in flag_cols))
        .groupBy(*group_cols)
        .agg(
            count_if(col("promised") & ~col("requested")).alias("missing_next"),
            count_if(col("requested") & ~col("ends_page")).alias("missing_previous"),
        )
    )
    report = page_counts.join(gaps, group_cols, "left").fillna(
        0, ["missing_next", "missing_previous"]
    )
    is_complete = col("has_start") & (
        col("missing_next") + col("missing_previous") == 0
    )
    return report.withColumn("is_complete", is_complete).drop("has_start")


def field_profile(pages: DataFrame) -> DataFrame:
    """Profile record count, share and first/last seen times per entity, top-level field and JSON type."""
    records = with_column_evaluated_once(
        page_records(pages), "fields", object_fields(col("record"))
    )
    field_types = map_entries(
        transform_values("fields", lambda _, value: json_type(value))
    )
    # Append a null sentinel entry to each record to get the total record count in the same pass.
    entries = records.select(
        "entity", "fetched_at", explode(array_append(field_types, None)).alias("field")
    )
    counts = materialize(
        entries.groupBy(
            "entity",
            col("field.key").alias("field_name"),
            col("field.value").alias("json_type"),
        ).agg(
            count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = counts.filter(col("field_name").isNull()).select(
        "entity", col("record_count").alias("records")
    )
    return (
        counts.dropna(subset="field_name")
        .join(totals, "entity")
        .select(
            "entity",
            "field_name",
            "json_type",
            "record_count",
            (col("record_count") / col("records")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def find_rebuild_blockers(pages: DataFrame) -> DataFrame:
    """Find valid incoming orders that would fail every rebuild once loaded, with one row per order and problem."""
    # Parse the payload, as a rebuild does. It preserves the difference between quantity 2.0 (unparseable) and 2.
    orders = ORDER.records(
        valid_records(pages, "orders").drop("record"),
        *ARRIVAL_ORDER,
        "order_gid",
        "total_amount",
        "subtotal_amount",
        items=("line_item_gid", "quantity", "unit_price"),
        numbers=keep_as_text,
    ).withColumn("line_ids", sort_array(array_compact("items.line_item_gid")))
    checks = {
        "bad_total": _count_unparseable(array("total_amount"), MONEY),
        "bad_subtotal": _count_unparseable(array("subtotal_amount"), MONEY),
        "bad_price": _count_unparseable(col("items.unit_price"), MONEY),
        "bad_quantity": _count_unparseable(col("items.quantity"), INT),
        "null_line_id": size("items") - size("line_ids"),
        "repeated_line_id": _count_duplicate_values(col("line_ids")),
    }
    counts = map_from_arrays(
        lit(list(checks)), array(*checks.values()).cast("array<bigint>")
    )
    check_results = orders.select(
        *ARRIVAL_ORDER, "order_gid", explode(counts).alias("problem", "occurrences")
    )
    return check_results.filter(col("occurrences") > 0).select(
        *ARRIVAL_ORDER, "problem", "order_gid", "occurrences"
    )


def find_skipped_changes(
    pages: DataFrame, raw_by_entity: Tables, bookmarks: Mapping[str, datetime]
) -> DataFrame:
    """Find IDs that an incremental load skips as old even though they are missing or stale in the raw layer.

    These include backdated changes and records corrected after being rejected. Only a full load ingests them.
    """
    incoming_df = (
        valid_records(pages)
        .groupBy("entity", "gid")
        .agg(F.max("updated_at").alias("updated_at"))
    )
    skipped_df = materialize(incoming_df.filter(~is_due_for_load(bookmarks)))
    stored_updated_at = parse_iso_timestamp(
        get_json_object("payload", "$.updatedAt")
    ).alias("stored_updated_at")
    stored_df = union_all(
        df.select(lit(entity).alias("entity"), "gid", stored_updated_at)
        for entity, df in raw_by_entity.items()
    )
    is_new_or_updated = coalesce(
        col("updated_at") > col("stored_updated_at"), lit(True)
    )
    return skipped_df.join(stored_df, ["entity", "gid"], "left").filter(
        is_new_or_updated
    )


def _count_unparseable(values: Column, numeric_type: DataType) -> Column:
    return size(
        F.filter(
            values,
            lambda value: value.isNotNull() & value.try_cast(numeric_type).isNull(),
        )
    )


def _count_duplicate_values(sorted_values: Column) -> Column:
    """Count the distinct values that occur more than once in a sorted array, i.e. runs longer than one."""

    def starts_duplicate_run(value: Column, index: Column) -> Column:
        return (get(sorted_values, index + 1) == value) & ~get(
            sorted_values, index - 1
        ).eqNullSafe(value)

    return size(F.filter(sorted_values, starts_duplicate_run))
