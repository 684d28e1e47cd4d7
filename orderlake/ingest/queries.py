"""Standalone queries that run each ingestion step against the feeds in a snapshot folder.

Steps that persist data write it to scratch storage and return the result read back from there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    get_json_object,
    isnull,
    lit,
    octet_length,
    parse_json,
    size,
    split,
    try_parse_json,
)

from orderlake import demo
from orderlake.functions.json_values import object_fields, string_at, text_at
from orderlake.functions.times import parse_iso_timestamp
from orderlake.ingest.events import PARSE_ERROR_CODE, classify_deliveries, is_authentic
from orderlake.ingest.records import (
    check_records,
    extract_counts,
    extracts_as_loads,
    is_valid,
    get_last_arrived_records,
    store_records,
    store_rejects,
    valid_records,
)
from orderlake.ingest.validation import extract_error_code
from orderlake.ingest.webhook_orders import normalized_lines, normalized_orders
from orderlake.operators.frames import repartition_for_parsing, union_all
from orderlake.operators.split_window import SplitWindow
from orderlake.schemas import COST_FEED, ENTITIES, raw_table_name
from orderlake.session import run_concurrently
from orderlake.sources.api_pages import (
    ARRIVAL_ORDER,
    parse_page_content,
    page_records,
    filter_since_bookmarks,
)
from orderlake.sources.erp import filter_changed_after
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.archive import Archive
from orderlake.storage.control import next_load_id
from orderlake.storage.scratch import Scratch, materialize


def scan_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return all records from the landed pages, including invalid ones, numbered per entity in arrival order."""
    pages = Snapshot(spark, folder).read("api_pages")
    page_size = coalesce(
        array_size(parse_page_content("edges:array<struct<>>")["edges"]), lit(0)
    )
    window = SplitWindow(
        materialize(
            repartition_for_parsing(pages).select(
                "page_id", "entity", page_size.alias("size")
            )
        ),
        ["page_id"],
        partition_by="entity",
    )
    offsets = window.select(
        "page_id",
        (window.running_sum(col("size")) - col("size")).alias("records_before"),
    )
    arrival_no = (col("records_before") + col("record_pos") + 1).alias("arrival_no")
    return (
        page_records(pages)
        .join(offsets, "page_id", "left")
        .select(*ARRIVAL_ORDER, "entity", arrival_no, "gid", "updated_at", "payload")
    )


def ordered_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return API and ERP changes since their bookmarks, numbered per feed from oldest to newest."""
    snapshot = Snapshot(spark, folder)
    bookmarks = snapshot.bookmarks()
    records = filter_since_bookmarks(
        page_records(snapshot.read("api_pages")), bookmarks
    ).select("entity", col("gid").alias("source_key"), "updated_at", *ARRIVAL_ORDER)
    costs = filter_changed_after(
        snapshot.read("erp_product_costs"), bookmarks.get(COST_FEED)
    ).select(
        lit(COST_FEED).alias("entity"),
        col("sku").alias("source_key"),
        col("erp_updated_at").alias("updated_at"),
    )
    changes = materialize(records.unionByName(costs, allowMissingColumns=True))
    sort_keys = [
        isnull("updated_at"),
        "updated_at",
        isnull("source_key"),
        "source_key",
        *ARRIVAL_ORDER,
    ]
    window = SplitWindow(changes, sort_keys, partition_by="entity")
    return window.select(
        "entity", window.row_number().alias("change_no"), "source_key", "updated_at"
    )


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each page record and report its first error, if any."""
    validated = check_records(page_records(Snapshot(spark, folder).read("api_pages")))
    return validated.select(
        *ARRIVAL_ORDER,
        "entity",
        is_valid().alias("is_valid"),
        extract_error_code("reason").alias("fault"),
        "reason",
    )


def append_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Append all invalid page records to the reject table under the next load id and return the table's rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch("raw_rejects")
    load_id = next_load_id(snapshot.read("meta_load_audit"))
    store_rejects(
        warehouse,
        check_records(page_records(snapshot.read("api_pages"))),
        load_id,
        f"load-{load_id}",
    )
    return warehouse.read("raw_rejects").select(
        "entity",
        "load_id",
        "rejected_at",
        extract_error_code("reason").alias("fault"),
        string_at(try_parse_json("payload"), "id").alias("gid"),
        "reason",
        "payload",
    )


def dedup_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid records to the last arrival per id, adding the id's record count and latest update time."""
    records = valid_records(Snapshot(spark, folder).read("api_pages"))
    return get_last_arrived_records(
        records,
        "updated_at",
        occurrences=count("*"),
        newest_updated_at=F.max("updated_at"),
    )


def archive_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Archive each extract as a separate load and return the archived records."""
    snapshot = Snapshot(spark, folder)
    archive = Archive(spark, Scratch(spark).path("archive"))
    archive.write(
        extracts_as_loads(
            snapshot.read("api_pages"), next_load_id(snapshot.read("meta_load_audit"))
        )
    )
    record = col("record")
    return (
        archive.read()
        .withColumn("record", parse_json("payload"))
        .select(
            "entity",
            "load_date",
            text_at(record, "id").alias("gid"),
            "load_id",
            parse_iso_timestamp(text_at(record, "updatedAt")).alias("updated_at"),
            size(object_fields(record)).alias("field_count"),
            "payload",
        )
    )


def upsert_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last valid page record per id into the three raw tables and return their combined rows."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.branch(*map(raw_table_name, ENTITIES))
    load_id = next_load_id(snapshot.read("meta_load_audit"))

    def upsert_entity(entity: str) -> DataFrame:
        table = warehouse.raw_table(entity)
        existing_ids = table.read().select("gid", lit("replaced").alias("write_action"))
        records = valid_records(snapshot.read("api_pages"), entity).drop("record")
        with Scratch(spark) as scratch:
            upserted = store_records(
                warehouse, entity, scratch.materialize(records, compact=True), load_id
            )
        actions = (
            upserted.select("gid")
            .join(existing_ids, "gid", "left")
            .fillna("inserted", ["write_action"])
        )
        return (
            table.read()
            .join(actions, "gid", "left")
            .fillna("kept", ["write_action"])
            .select(
                lit(entity).alias("entity"),
                "gid",
                "write_action",
                "load_id",
                "extracted_at",
                parse_iso_timestamp(get_json_object("payload", "$.updatedAt")).alias(
                    "updated_at"
                ),
                "payload",
            )
        )

    return union_all(
        run_concurrently(spark, [partial(upsert_entity, entity) for entity in ENTITIES])
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return extracted, rejected, loaded and superseded counts and the high watermark per extract and entity."""
    return extract_counts(Snapshot(spark, folder).read("api_pages"))


def verify_signatures(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Verify each delivery's signature against its raw body bytes."""
    deliveries = Snapshot(spark, folder).read("webhook_deliveries")
    return deliveries.select(
        "arrival_seq",
        "event_id",
        is_authentic(deliveries, secret).alias("hmac_valid"),
        octet_length("body").alias("body_bytes"),
    )


def parse_failure_causes(
    spark: SparkSession, folder: str, secret: str = demo.SIGNING_SECRET
) -> DataFrame:
    """Return the cause and reject reason for each authentic, non-duplicate delivery that fails to parse."""
    snapshot = Snapshot(spark, folder)
    deliveries = snapshot.read("webhook_deliveries")
    ledger = snapshot.read("meta_webhook_events")
    failures = classify_deliveries(deliveries, ledger, secret, Scratch(spark)).filter(
        extract_error_code("reason") == PARSE_ERROR_CODE
    )
    parts = split("reason", ": (found )?")
    return failures.select(
        "arrival_seq",
        "event_id",
        parts[1].alias("cause"),
        get(parts, 2).alias("found_type"),
        "reason",
    )


def normalize_webhook_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the order in each parseable delivery to the nested schema used by batch loads."""
    return normalized_orders(Snapshot(spark, folder).read("webhook_deliveries"))


def normalize_webhook_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line items of each parseable delivery, in their original order and with global ids."""
    return normalized_lines(Snapshot(spark, folder).read("webhook_deliveries"))
