"""Tests for validation and normalization, using synthetic records and hand-written expected results."""

import json

import pytest

from orderlake.demo import SIGNING_SECRET
from orderlake.ingest.events import inspect_deliveries
from orderlake.ingest.records import check_records, store_rejects
from orderlake.ingest.validation import extract_error_code
from orderlake.ingest.webhook_orders import normalized_lines, normalized_orders
from orderlake.quality.api_feed import find_rebuild_blockers
from orderlake.sources.api_pages import page_records, read_pages
from tests.shop import (
    customer,
    delivery,
    webhook_order,
    frame,
    gid,
    line,
    money,
    order,
    page,
    product,
    collect_sorted_rows,
    omit_fields,
)
from tests.sql_check import parse_json_lossless


def test_validation_reports_first_invalid_field(spark):
    cases = [
        (
            "orders",
            order(1, buyer=None, lines=[line(None, price="N/A")], name="", extra=[1]),
            None,
        ),
        ("orders", order(1, name=1, currencyCode=None), "name"),
        ("orders", omit_fields(order(1), "totalPriceSet"), "totalPriceSet"),
        (
            "orders",
            order(1, subtotalPriceSet={"shopMoney": "1"}),
            "subtotalPriceSet.shopMoney",
        ),
        (
            "orders",
            order(1, totalPriceSet=money(1.5)),
            "totalPriceSet.shopMoney.amount",
        ),
        ("orders", order(1, customer={}), "customer.id"),
        ("orders", order(1, customer=""), "customer"),
        ("orders", None, ""),
        ("products", omit_fields(product(1), "vendor", "variants"), None),
        ("products", product(1, createdAt="14/03/2026"), "createdAt"),
        ("customers", customer(1, displayName=None), "displayName"),
        ("in.voices[", order(1), "entity"),
    ]
    pages_df = frame(
        spark,
        "api_pages",
        [page(n, entity, [record]) for n, (entity, record, _) in enumerate(cases)],
    )
    errors_df = check_records(page_records(pages_df)).select(
        "page_id", extract_error_code("reason")
    )
    assert [error_code for _, error_code in collect_sorted_rows(errors_df)] == [
        error_code for _, _, error_code in cases
    ]


def test_page_records_raises_on_unknown_entity(spark):
    with pytest.raises(ValueError, match="invoices"):
        page_records(frame(spark, "api_pages", []), "invoices")


def test_reads_pages_from_json_lines(spark, tmp_path):
    pages = [
        page(1, "orders", [order(1), order(2)]),
        page(2, "orders", "<html>"),
        page(3, "orders", [order(3)]),
    ]
    frame(spark, "api_pages", pages).write.json(str(tmp_path / "pages"))
    records_df = page_records(
        read_pages(spark, str(tmp_path / "pages"), "json"), "orders"
    )
    assert collect_sorted_rows(records_df, "page_id", "record_pos", "gid") == [
        (1, 0, gid("Order", 1)),
        (1, 1, gid("Order", 2)),
        (3, 0, gid("Order", 3)),
    ]


def test_duplicate_rejects_get_unique_ids(spark, warehouse):
    checked_df = check_records(
        page_records(
            frame(spark, "api_pages", [page(n, "orders", [{}] * 5) for n in range(20)])
        )
    )
    for load_id in (1, 2):
        store_rejects(warehouse, checked_df, load_id, f"load-{load_id}")
    rejects = collect_sorted_rows(warehouse.read("raw_rejects"), "reject_id", "load_id")
    assert len(dict(rejects)) == 200 and rejects[0][0] == 1
    assert [load_id for _, load_id in rejects] == [1] * 100 + [2] * 100


def test_webhook_order_is_normalized_to_api_format(spark):
    deliveries_df = frame(
        spark, "webhook_deliveries", [delivery(1, webhook_order(5, note="dropped"))]
    )
    assert json.loads(normalized_orders(deliveries_df).first().payload) == order(
        5, lines=[{**line(5), "title": "Kettle"}]
    )


def test_normalization_preserves_number_formatting(spark):
    body = b"""{"id": 999999999999999999, "total_price": 24.50,
                "line_items": [{"quantity": 2.0, "price": 1E2, "product_id": 0}]}"""
    deliveries_df = frame(spark, "webhook_deliveries", [delivery(1, body)])
    normalized = normalized_orders(deliveries_df).first()
    assert (normalized.order_gid, normalized.total_text) == (
        gid("Order", "9" * 18),
        "24.50",
    )
    assert json.loads(normalized.payload)["totalPriceSet"] == money(24.5)
    assert collect_sorted_rows(normalized_lines(deliveries_df)) == [
        (1, 0, None, gid("Product", 0), None, None, "2.0", "1E2")
    ]


def test_payloads_preserve_numeric_precision(spark):
    numbers = (
        f'[1e400,1.2345678901234567891e3,{"9" * 45},2.0,-0,7,"1.50",{{"n":[0.10]}}]'
    )
    record = f'{{"id":"x [1.0","n":{numbers}}}'
    pages = [
        page(
            1,
            "orders",
            f'{{"data": {{"orders": {{"edges": [{{"node": 1}}, {{"node": {record}}}]}}}}}}',
        )
    ]
    assert collect_sorted_rows(
        page_records(frame(spark, "api_pages", pages)), "payload"
    ) == [("1",), (record,)]

    deliveries_df = frame(
        spark,
        "webhook_deliveries",
        [delivery(1, f'{{"id": 5, "name": {numbers}}}'.encode())],
    )
    for df in (
        normalized_orders(deliveries_df),
        inspect_deliveries(deliveries_df, SIGNING_SECRET),
    ):
        payload = parse_json_lossless(df.first().payload)
        assert (payload["id"], payload["name"]) == (
            gid("Order", 5),
            parse_json_lossless(numbers),
        )


def test_decimal_quantity_is_reported_as_rebuild_blocker(spark):
    pages_df = frame(
        spark,
        "api_pages",
        [page(1, "orders", [order(1, lines=[line(1, quantity=2.0, price=1.5)])])],
    )
    assert collect_sorted_rows(find_rebuild_blockers(pages_df), "problem") == [
        ("bad_quantity",)
    ]


def test_parse_errors_report_cause(spark):
    # Deliberately malformed request bodies.
    causes = {
        b'{"name": "caf\xc3"}': "not_utf8",
        b"": "not_json",
        b"{'id': 1}": "not_json",
        b"{} {}": "not_json",
        b"null": "not_object: found null",
        b"[1]": "not_object: found array",
        b'{"customer": "x", "line_items": 1}': "bad_customer: found string",
        b'{"customer": null, "line_items": null}': "bad_line_items: found null",
        b'{"line_items": {}}': "bad_line_items: found object",
        b'{"line_items": [{}, null, 1]}': "bad_line: found null",
        b'{"line_items": [true]}': "bad_line: found boolean",
    }
    deliveries_df = frame(
        spark,
        "webhook_deliveries",
        [delivery(n, body) for n, body in enumerate(causes)],
    )
    reasons = collect_sorted_rows(
        inspect_deliveries(deliveries_df, SIGNING_SECRET), "arrival_seq", "reason"
    )
    assert [reason for _, reason in reasons] == [
        f"parse: {cause}" for cause in causes.values()
    ]
