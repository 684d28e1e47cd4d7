"""Test data builders for small Shopify stores. All records, names and secrets are synthetic."""

import base64
import hmac
import json
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.demo import SIGNING_SECRET
from orderlake.schemas import FEEDS, STORED_TABLES
from orderlake.session import create_local_dataframe

SCHEMAS = {**FEEDS, **{name: spec.schema for name, spec in STORED_TABLES.items()}}
JUNE_1 = "2026-06-01T10:00:00Z"


def parse_utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def gid(resource_type: str, number) -> str | None:
    return None if number is None else f"gid://shopify/{resource_type}/{number}"


def money(amount) -> dict:
    return {"shopMoney": {"amount": amount}}


def cents(amount: str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def edges(nodes) -> dict:
    return {"edges": [{"node": node} for node in nodes]}


def line(number, product=1, sku="KETTLE", quantity=1, price="10.00") -> dict:
    return {
        "id": gid("LineItem", number),
        "title": f"Line {number}",
        "quantity": quantity,
        "sku": sku,
        "product": None if product is None else {"id": gid("Product", product)},
        "originalUnitPriceSet": money(price),
    }


def order(number, buyer=1, lines=None, total="10.00", time=JUNE_1, **fields) -> dict:
    """Build an order whose subtotal equals its total. Defaults to one line item at that price."""
    return {
        "id": gid("Order", number),
        "name": f"#{number}",
        "createdAt": time,
        "processedAt": time,
        "updatedAt": time,
        "currencyCode": "EUR",
        "totalPriceSet": money(total),
        "subtotalPriceSet": money(total),
        "customer": None if buyer is None else {"id": gid("Customer", buyer)},
        "lineItems": edges([line(number, price=total)] if lines is None else lines),
        **fields,
    }


def product(number, skus=(), time=JUNE_1, **fields) -> dict:
    variants = [
        {"id": gid("ProductVariant", f"{number}0{i}"), "sku": sku, "price": "19.995"}
        for i, sku in enumerate(skus)
    ]
    return {
        "id": gid("Product", number),
        "title": f"Product {number}",
        "status": "ACTIVE",
        "vendor": "Acme",
        "productType": "Kitchen",
        "createdAt": time,
        "updatedAt": time,
        "variants": edges(variants),
        **fields,
    }


def customer(number, time=JUNE_1, **fields) -> dict:
    return {
        "id": gid("Customer", number),
        "displayName": f"Buyer {number}",
        "numberOfOrders": "1",
        "createdAt": time,
        "updatedAt": time,
        **fields,
    }


def omit_fields(record: dict, *field_names: str) -> dict:
    return {name: value for name, value in record.items() if name not in field_names}


def raw(record: dict, load_id=1, loaded_at="2026-04-01") -> tuple:
    return (
        record["id"],
        json.dumps(record),
        load_id,
        parse_utc(loaded_at),
        parse_utc(loaded_at),
    )


def page(
    page_id: int,
    entity: str,
    records,
    fetched_at="2026-06-10",
    cursor=None,
    end_cursor=None,
    more=False,
) -> tuple:
    """Build an `api_pages` row. If `records` is a string, it is used as the entire response body."""
    connection = {
        **edges(records),
        "pageInfo": {"hasNextPage": more, "endCursor": end_cursor},
    }
    body = (
        records
        if isinstance(records, str)
        else json.dumps({"data": {entity: connection}}, indent=page_id % 2 or None)
    )
    return page_id, entity, parse_utc(fetched_at), cursor, body


def webhook_order(number, total="10.00", time=JUNE_1, **fields) -> dict:
    """Build an order in the webhook payload format."""
    line_item = {
        "id": number,
        "title": "Kettle",
        "quantity": 1,
        "sku": "KETTLE",
        "price": total,
        "product_id": 1,
    }
    return {
        "id": number,
        "name": f"#{number}",
        "created_at": time,
        "processed_at": time,
        "updated_at": time,
        "currency": "EUR",
        "total_price": total,
        "subtotal_price": total,
        "customer": {"id": 1},
        "line_items": [line_item],
        **fields,
    }


def sign(body: bytes, secret: str = SIGNING_SECRET) -> str:
    return base64.b64encode(hmac.digest(secret.encode(), body, "sha256")).decode()


def delivery(
    seq: int,
    body,
    event_id=...,
    topic="orders/updated",
    received_at=JUNE_1,
    signature=...,
) -> tuple:
    """Build a webhook delivery row. Defaults to an event ID derived from `seq` and a valid signature."""
    body_bytes = body if isinstance(body, bytes) else json.dumps(body).encode()
    return (
        seq,
        parse_utc(received_at),
        f"event-{seq}" if event_id is ... else event_id,
        topic,
        sign(body_bytes) if signature is ... else signature,
        body_bytes,
    )


def erp_row(sku: str, cost: str, on_hand: int, updated_at: str) -> tuple:
    return sku, Decimal(cost), on_hand, parse_utc(updated_at).replace(tzinfo=None)


def cost_row(
    sku: str,
    cost: str | None,
    on_hand: int | None,
    updated_at: str | None = "2026-01-01",
) -> tuple:
    return (
        sku,
        cost and Decimal(cost),
        on_hand,
        updated_at and parse_utc(updated_at),
        parse_utc("2026-04-01"),
    )


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table])


def write_snapshot(snapshot_dir: Path, **tables) -> str:
    """Write a Parquet snapshot with the given rows. Unspecified tables are written empty."""
    snapshot_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def read_rows(snapshot_dir, table: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table}.parquet").to_pylist()


def copy_snapshot_with_overrides(source_dir, target_dir: Path, **overrides) -> str:
    """Copy a snapshot directory, replacing the rows of the given tables."""
    source_tables = {
        name: [tuple(row.values()) for row in read_rows(source_dir, name)]
        for name in SCHEMAS
    }
    return write_snapshot(target_dir, **{**source_tables, **overrides})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples (nulls first), with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
