"""A small shop dataset covering edge cases: skewed keys, ties, and many kinds of dirty data.

All data, including the corrupted API pages and webhook bodies, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.shop import (
    parse_utc,
    cents,
    cost_row,
    customer,
    delivery,
    edges,
    erp_row,
    webhook_order,
    gid,
    line,
    money,
    order,
    page,
    product,
    raw,
    sign,
    omit_fields,
    write_snapshot,
)

BOOKMARK = "2026-03-28T06:00:00Z"
EDGE_CASE_SKUS = [None, "", "sku-1", " SKU-1", "SKÜ-1"]


def write_edge_case_snapshot(directory: Path) -> str:
    rng = random.Random(7)
    return write_snapshot(
        directory,
        raw_orders=[
            raw(record, load_id=i % 3) for i, record in enumerate(_orders(rng))
        ],
        raw_products=list(map(raw, _products())),
        raw_customers=list(map(raw, _customers())),
        raw_erp_costs=[
            *(
                cost_row(f"SKU-{n}", f"{n * 3}.25", 40 - n * 4, f"2026-0{n % 6 + 1}-02")
                for n in range(1, 14)
            ),
            cost_row("", "1.00", None, None),
            cost_row("SKU-14", None, 5),
            cost_row("GONE", "-2.00", -3),
            cost_row("KETTLE", "0.00", 9, "2026-06-01T10:00:00"),
        ],
        erp_product_costs=[
            *(
                erp_row(f"SKU-{n}", f"{n * 3}.25", 40 - n * 4, "2026-01-05")
                for n in range(5, 12)
            ),
            erp_row("SKU-1", "99.99", 1, "2026-03-28T06:00:00.000001"),
            erp_row("SKU-2", "0.00", 0, BOOKMARK),
            erp_row("SKU-14", "4.00", 5, "2026-05-01"),
            erp_row("SKU-15", "7.00", -1, "2026-05-01"),
            erp_row("", "1.00", 3, "2025-01-01"),
            erp_row("MISSED", "1.00", 3, "2025-01-01"),
        ],
        api_pages=_pages(),
        webhook_deliveries=_deliveries(rng),
        raw_rejects=[
            (
                5,
                "orders",
                json.dumps({"id": gid("Order", 1)}),
                "name: bad: very",
                3,
                parse_utc("2026-03-01"),
            ),
            (
                9,
                "orders",
                json.dumps({"id": gid("Order", 2)}),
                "name: bad",
                4,
                parse_utc("2026-04-01"),
            ),
            (11, "orders", '{"id": 7}', "name", 4, parse_utc("2026-02-01")),
            (12, "orders", '{"raw": "x"}', "parse: no", 0, parse_utc("2026-02-01")),
            (
                13,
                "invoices",
                json.dumps({"id": gid("Order", 1)}),
                "",
                1,
                parse_utc("2026-02-01"),
            ),
            (14, "products", "[1]", ": no object", 1, parse_utc("2026-02-01")),
        ],
        meta_webhook_events=[
            ("seen", None, None, None, "received", parse_utc("2026-03-01")),
            (
                "Seen ",
                "orders/create",
                gid("Order", 1),
                True,
                "Processed",
                parse_utc("2026-03-02"),
            ),
            ("b", "", None, False, "rejected", parse_utc("2026-03-02")),
            ("", None, None, True, "processed", parse_utc("2026-03-02")),
        ],
        meta_load_audit=[
            (
                3,
                parse_utc("2026-02-28T23:59:59"),
                parse_utc("2026-03-01T00:00:01.5"),
                "SUCCESS",
                10,
                8,
                1,
                None,
            ),
            (7, parse_utc("2026-01-05"), None, "RUNNING", 0, 0, 0, None),
            (
                5,
                parse_utc("2026-02-02"),
                parse_utc("2026-02-02T00:01:00"),
                "failed",
                4,
                0,
                4,
                "",
            ),
        ],
        meta_watermarks=[
            (feed, parse_utc(BOOKMARK)) for feed in ("orders", "products", "erp_costs")
        ],
    )


def _orders(rng: random.Random) -> list[dict]:
    """Build skewed orders: a third share a customer, a third a timestamp, and a third of line items a product and SKU."""
    orders = []
    for order_id in range(1, 241):
        line_items = []
        for position in range(
            40 if order_id % 80 == 0 else rng.choice([0, 1, 1, 2, 3, 5])
        ):
            product_id = rng.choice([1, rng.randint(2, 12), rng.randint(2, 34)])
            sku = (
                rng.choice(EDGE_CASE_SKUS)
                if rng.random() < 0.06
                else f"SKU-{product_id}"
            )
            line_items.append(
                line(
                    order_id * 1000 + position,
                    None if rng.random() < 0.05 else product_id,
                    sku,
                    rng.choice([1, 1, 2, "3", 0, -1, None]),
                    rng.choice(["12.345", "15.0", "0", "7.5", "-0.005", None]),
                )
            )
        quantity_price_pairs = [
            (item["quantity"], item["originalUnitPriceSet"]["shopMoney"]["amount"])
            for item in line_items
        ]
        subtotal = sum(
            int(quantity) * cents(price)
            for quantity, price in quantity_price_pairs
            if quantity and price
        )
        random_time = parse_utc("2024-11-01") + timedelta(
            hours=rng.randint(0, 12_000), microseconds=rng.choice([0, 1])
        )
        order_time = rng.choice(
            [
                "2025-02-28T23:30:00-05:00",
                random_time.isoformat(),
                random_time.isoformat(),
            ]
        )
        orders.append(
            order(
                order_id,
                rng.choice([1, 1, None, *(rng.randint(2, 45) for _ in range(3))]),
                line_items,
                rng.choice(
                    ["10.005", "-3.335", "250", str(rng.randint(1, 9999) / 100)]
                ),
                order_time,
                subtotalPriceSet=money(
                    str(subtotal + rng.choice([0, 0, cents("0.01")]))
                ),
                currencyCode=rng.choice(["EUR", "EUR", "eur", ""]),
            )
        )
    return [
        *orders,
        order(
            241,
            total="10.00",
            time="2026-01-31T23:59:59.999999Z",
            subtotalPriceSet=money("10.02"),
        ),
        omit_fields(
            order(242, time="2026-03-30T00:10:00+05:30"), "lineItems", "customer"
        ),
        order(
            243,
            time="2025-05-05T05:05:05Z",
            lineItems={"edges": {"node": {}}},
            customer={"id": ""},
        ),
        order(
            244,
            lines=[{**line(244), "product": "x", "sku": 5, "title": ["a"]}],
            time="2025-05-05T05:05:05Z",
        ),
        order(
            245,
            time="2025-05-05T05:05:05Z",
            lineItems="none",
            note="line one\nline two \u2028 😀",
        ),
    ]


def _products() -> list[dict]:
    sku_linked_products = [
        product(n, [f"SKU-{n}", f"LINK-{n}", f"LINK-{n + 1}"], title="Same")
        for n in range(20, 30)
    ]
    return [
        *(
            product(
                n, [f"SKU-{n}"], productType=f"Type {n % 3}", vendor=f"Vendor {n % 2}"
            )
            for n in range(1, 12)
        ),
        *sku_linked_products,
        product(
            12,
            ["", None, "TWIN", "TWIN"],
            vendor=None,
            productType="",
            status="ARCHIVED",
            title="Caf\u00e9",
        ),
        product(13, ["", "TWIN"], vendor="", productType=None, title="Café"),
        omit_fields(product(14), "variants", "vendor"),
        product(15, variants={"edges": [7, {"node": {"sku": "SKU-15", "price": 4.5}}]}),
        product("😀"),
        product("\uffff"),
    ]


def _customers() -> list[dict]:
    return [
        *map(customer, range(1, 36)),
        customer(36, numberOfOrders=None, displayName=""),
        customer(37, numberOfOrders=4, displayName=" Zoë "),
        omit_fields(customer(38), "numberOfOrders"),
    ]


def _pages() -> list[tuple]:
    """Build API pages for three extracts: the first fails on a stored order, the second corrects it, the third adds an invalid one."""
    april = "2026-04-02T00:00:00Z"
    may = "2026-05-02T00:00:00+02:00"
    june = "2026-06-02T00:00:00Z"
    invalid_orders = [
        None,
        5,
        "text",
        [],
        {},
        {**order(300), "id": 300},
        order(301, name=None),
        order(302, createdAt="2026-06-01"),
        order(303, updatedAt="2026-02-30T00:00:00Z"),
        order(304, updatedAt=1_780_000_000),
        order(305, processedAt="2026-06-01T10:00:00Z\n"),
        order(306, total=24.5),
        omit_fields(order(307), "totalPriceSet"),
        order(308, subtotalPriceSet={"shopMoney": None}),
        order(309, customer={}),
        order(310, customer="walk-in"),
        order(311, time="2026-01-01T00:00:00Z", currencyCode=978),
        order(312, customer=[]),
    ]
    blocking_orders = [
        order(320, total="N/A", time=april),
        order(321, lines=[line(1, quantity=1.5), line(None, quantity="two")]),
        order(
            322,
            lines=[
                line(7, price="12,50"),
                line(7),
                line(7),
                line(8),
                line(8, price="99999999999"),
            ],
        ),
    ]
    corrected_orders = [
        order(241, time=april),
        order(320, time=may),
        order(321, time=may),
        order(322, time=april),
    ]
    updated_orders = [
        order(5, buyer=2, lines=[], time="2024-12-01T00:00:00Z", updatedAt=BOOKMARK),
        order(6, lines=[], updatedAt="2026-03-28T05:59:59.999999Z"),
        order(330, time=may, tags=["a"], test=True, note=None),
        order(330, total="11.00", time=april, note='é\r\n"\\'),
    ]
    valid_page_json = json.dumps({"data": {"orders": edges([order(399)])}})
    return [
        page(
            1,
            "products",
            [product(1, time=april, title="New"), product(50), product(51, status=1)],
            "2026-04-08",
        ),
        page(
            2,
            "customers",
            [customer(50, time="2020-01-01T00:00:00Z"), customer(51, displayName=7)],
            "2026-04-08",
            end_cursor="c1",
            more=True,
        ),
        page(4, "orders", invalid_orders, "2026-04-08", end_cursor="a", more=True),
        page(5, "orders", blocking_orders, "2026-04-08", cursor="a", end_cursor="b"),
        page(7, "orders", blocking_orders, "2026-04-08", cursor="a", end_cursor="b"),
        page(8, "orders", valid_page_json[:-1], "2026-04-08"),
        page(9, "orders", valid_page_json + " <html>", "2026-04-08"),
        page(10, "orders", valid_page_json.replace('"', "'"), "2026-04-08"),
        page(11, "products", valid_page_json, "2026-05-10"),
        page(
            12,
            "customers",
            '{"errors": [{"message": "slow down"}], "data": null}',
            "2026-05-10",
        ),
        page(13, "customers", [], "2026-05-10"),
        page(
            15,
            "orders",
            corrected_orders + updated_orders,
            "2026-05-10T23:59:59.999999",
            cursor="lost",
            end_cursor="",
            more=True,
        ),
        page(
            16, "orders", '{"data": {"orders": {"edges": [3, {}, null]}}}', "2026-05-10"
        ),
        page(
            20,
            "orders",
            [order(400, time=f"2026-06-01T10:0{n % 7}:00Z") for n in range(30)],
            "2026-06-01T10:00:00",
        ),
        page(
            21,
            "orders",
            [order(340, lines=[line(330)], time=june)],
            "2026-06-01T10:00:00",
        ),
    ]


def _deliveries(rng: random.Random) -> list[tuple]:
    """Build skewed webhook deliveries: a third target one order and a sixth share one event ID."""
    body = json.dumps(webhook_order(500)).encode()
    unparseable = [
        b"",
        b"null",
        b"[1]",
        body[:-1],
        body + b"}",
        body + b',"x"',
        body.replace(b'"', b"'"),
        b"\xef\xbb\xbf" + body,
        body.replace(b"Kettle", b"Ket\xe2\x82"),
        webhook_order(501, line_items=None),
        webhook_order(502, line_items=[None]),
        webhook_order(503, line_items={}),
        webhook_order(504, customer="walk-in"),
        webhook_order(505, customer=[]),
    ]
    edge_case_items = [
        {
            "admin_graphql_api_id": "",
            "id": 999_999_999_999_999_999,
            "product_id": 0,
            "quantity": "2",
            "sku": "SKU-1",
        },
        {
            "admin_graphql_api_id": "custom",
            "id": 1,
            "product_id": None,
            "price": 4.5,
            "quantity": 3,
            "sku": "SKU-1",
        },
        {"id": 77, "sku": "", "quantity": None},
    ]
    parseable = [
        {},
        omit_fields(webhook_order(510), "id"),
        omit_fields(webhook_order(511), "total_price"),
        webhook_order(512, total=24.5),
        webhook_order(513, customer={"locale": "de"}),
        webhook_order(514, updated_at="yesterday"),
        webhook_order(515, customer={}),
        omit_fields(webhook_order(516), "customer", "line_items"),
        webhook_order(
            517, admin_graphql_api_id=gid("Order", 7), time="2020-01-01T00:00:00Z"
        ),
        webhook_order(
            518, line_items=[{"quantity": "two", "sku": "SKU-2"}], total="N/A"
        ),
        webhook_order(518, line_items=edge_case_items),
    ]
    payloads = unparseable + parseable
    deliveries = [delivery(3 * seq, payload) for seq, payload in enumerate(payloads)]
    deliveries += [
        delivery(100, body, "forged-first", signature=None),
        delivery(101, body, "forged-first", signature=""),
        delivery(102, body, signature=sign(body) + " "),
        delivery(103, body, signature=sign(body).rstrip("=")),
        delivery(104, body, "forged-first"),
        delivery(105, webhook_order(520), "seen"),
        delivery(106, webhook_order(521), None),
        delivery(107, b"?", ""),
        delivery(108, webhook_order(522), "unknown"),
    ]
    for seq in range(200, 380):
        order_id = rng.choice([400, rng.randint(1, 12), rng.randint(600, 612)])
        delay = timedelta(
            hours=rng.choice([0, 0, 12, 24, 36]), microseconds=rng.randint(0, 1)
        )
        updated_at = parse_utc("2026-06-01T10:00:00") + delay
        received_at = parse_utc("2026-06-01T10:00:00") + timedelta(
            minutes=5 * rng.randint(0, 110)
        )
        line_items = [
            {
                "id": 10**9 + seq * 10 + n,
                "sku": f"SKU-{rng.randint(1, 6)}",
                "quantity": n,
            }
            for n in range(seq % 4)
        ]
        deliveries.append(
            delivery(
                seq,
                webhook_order(
                    order_id, str(seq), updated_at.isoformat(), line_items=line_items
                ),
                rng.choice([..., ..., ..., "again", None, "event-6"]),
                rng.choice(["orders/create", "orders/updated", "orders/updated", None]),
                received_at.isoformat(),
            )
        )
    return deliveries
