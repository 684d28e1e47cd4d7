"""Explicit schemas for the three feeds and the raw and meta tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# In load order: products and customers are loaded before the orders that reference them.
ENTITIES = ("products", "customers", "orders")
# Bookmark key for the cost feed.
COST_FEED = "erp_costs"
# The load id of rows written by the order stream. Batch load ids start at 1.
STREAM_LOAD_ID = 0

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def columns(optional: tuple[str, ...] = (), **types: DataType) -> StructType:
    """Build a schema in which only the ``optional`` columns are nullable."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in types.items()
        ]
    )


API_PAGES = columns(
    page_id=LONG,
    entity=TEXT,
    fetched_at=TIME,
    request_cursor=TEXT,
    body=TEXT,
    optional=("request_cursor",),
)
DELIVERIES = columns(
    arrival_seq=LONG,
    received_at=TIME,
    event_id=TEXT,
    topic=TEXT,
    signature=TEXT,
    body=BinaryType(),
    optional=("event_id", "topic", "signature"),
)
# The ERP stores updated_at in UTC, without a time zone.
ERP_COSTS = columns(
    sku=TEXT, unit_cost=MONEY, on_hand=INT, updated_at=TimestampNTZType()
)

FEEDS = {
    "api_pages": API_PAGES,
    "webhook_deliveries": DELIVERIES,
    "erp_product_costs": ERP_COSTS,
}


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table. Writes upsert on ``key``, or append if there is no key.

    If ``precedence`` lists SQL expressions, the row that ranks highest by them is kept for each key instead,
    with ties resolved in favor of the later write.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    precedence: tuple[str, ...] = ()


RAW_RECORDS = TableSpec(
    columns(gid=TEXT, payload=TEXT, load_id=LONG, extracted_at=TIME, loaded_at=TIME),
    ("gid",),
)

# Named <layer>_<table>.
STORED_TABLES = {
    "raw_orders": RAW_RECORDS,
    "raw_products": RAW_RECORDS,
    "raw_customers": RAW_RECORDS,
    "raw_erp_costs": TableSpec(
        columns(
            sku=TEXT,
            unit_cost=MONEY,
            on_hand=INT,
            erp_updated_at=TIME,
            loaded_at=TIME,
            optional=("unit_cost", "on_hand", "erp_updated_at"),
        ),
        key=("sku",),
    ),
    "raw_rejects": TableSpec(
        columns(
            reject_id=LONG,
            entity=TEXT,
            payload=TEXT,
            reason=TEXT,
            load_id=LONG,
            rejected_at=TIME,
        )
    ),
    "meta_webhook_events": TableSpec(
        columns(
            event_id=TEXT,
            topic=TEXT,
            gid=TEXT,
            hmac_valid=BooleanType(),
            status=TEXT,
            received_at=TIME,
            optional=("topic", "gid", "hmac_valid"),
        ),
        allowed_values={"status": ("received", "processed", "rejected")},
    ),
    "meta_load_audit": TableSpec(
        columns(
            load_id=LONG,
            started_at=TIME,
            finished_at=TIME,
            status=TEXT,
            rows_extracted=LONG,
            rows_loaded=LONG,
            rows_rejected=LONG,
            error_text=TEXT,
            optional=("finished_at", "error_text"),
        ),
        key=("load_id",),
        allowed_values={"status": (RUNNING, SUCCESS, FAILED)},
    ),
    "meta_watermarks": TableSpec(
        columns(entity=TEXT, last_updated_at=TIME), key=("entity",)
    ),
}

# Per-entity results of each batch load, stored alongside the audit table.
LOAD_LOG = TableSpec(
    columns(
        load_id=LONG,
        entity=TEXT,
        load_date=DateType(),
        rows_extracted=LONG,
        rows_loaded=LONG,
        rows_rejected=LONG,
        archive_location=TEXT,
        optional=("archive_location",),
    )
)


def validate_entity(entity: str) -> str:
    """Return ``entity`` unchanged, or raise ``ValueError`` if it is unknown."""
    if entity not in ENTITIES:
        raise ValueError(f"{entity!r} is not one of the entities {', '.join(ENTITIES)}")
    return entity


def raw_table_name(entity: str) -> str:
    return f"raw_{validate_entity(entity)}"
