"""Check reports on a small synthetic snapshot against hand-computed results rather than a reference query."""

from datetime import date

import pytest

from orderlake.analytics import queries as analytics
from orderlake.quality import queries as quality
from tests.shop import (
    parse_utc,
    cost_row,
    customer,
    delivery,
    erp_row,
    webhook_order,
    gid,
    line,
    order,
    page,
    product,
    raw,
    collect_sorted_rows,
    write_snapshot,
)

JANUARY, MARCH_1, MARCH_5, MARCH_11 = (
    f"2026-{day}T00:00:00Z" for day in ("01-10", "03-01", "03-05", "03-11")
)
MAY_1, MAY_2, MAY_3 = (f"2026-05-0{day}T00:00:00Z" for day in (1, 2, 3))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return spark, write_snapshot(
        tmp_path_factory.mktemp("by_hand"),
        raw_orders=[
            raw(order(1, 1, [line(1, 1, "KETTLE", 2)], "20.00", JANUARY)),
            raw(
                order(
                    2,
                    1,
                    [line(2, 1, "KETTLE"), line(3, 404, "CUP", price="3.00")],
                    "13.00",
                    MARCH_5,
                )
            ),
            raw(order(3, 2, [], "50.00", MARCH_1), load_id=2, loaded_at="2026-04-03"),
            raw(order(4, None, [], "1.00", MARCH_11), load_id=0),
        ],
        raw_products=[raw(product(1))],
        raw_customers=[raw(customer(1)), raw(customer(2))],
        raw_erp_costs=[cost_row("KETTLE", "4.00", 7)],
        raw_rejects=[(1, "orders", "{}", "id: missing", 9, parse_utc("2026-04-01"))],
        erp_product_costs=[
            erp_row("KETTLE", "5.00", 7, "2026-05-01"),
            erp_row("CUP", "1.00", 1, "2026-05-01"),
        ],
        meta_watermarks=[
            ("erp_costs", parse_utc("2026-04-01")),
            ("orders", parse_utc("2026-04-01")),
        ],
        meta_load_audit=[
            (
                1,
                parse_utc("2026-04-01"),
                parse_utc("2026-04-01"),
                "SUCCESS",
                0,
                0,
                0,
                None,
            ),
            (
                2,
                parse_utc("2026-04-03"),
                parse_utc("2026-04-04"),
                "FAILED",
                0,
                0,
                0,
                "made up",
            ),
        ],
        api_pages=[
            page(
                1,
                "orders",
                [order(5, 2, [], "7.00", JANUARY, updatedAt=MAY_1)],
                end_cursor="a",
                more=True,
            ),
            page(
                2,
                "orders",
                [order(1, 1, [], "99.00", JANUARY)],
                end_cursor="a",
                more=True,
            ),
            page(3, "orders", "<html>", cursor="a"),
            page(4, "orders", [], cursor="b", end_cursor="c"),
            page(5, "products", []),
        ],
        webhook_deliveries=[
            delivery(1, webhook_order(5, "9.00", MAY_3)),
            delivery(2, webhook_order(5, "8.00", MAY_1)),
            delivery(3, webhook_order(5, "6.00", MAY_2), signature="forged"),
        ],
    )


def test_sales_cube(shop):
    cube = collect_sorted_rows(analytics.sales_cube(*shop))
    assert len(cube) == 18 and [row for row in cube if row[0] in (0, 3, 5, 7)] == [
        (0, "2026-01", "Acme", "Kitchen", 1, 1, 2, 20, 12),
        (0, "2026-03", None, None, 1, 1, 1, 3, None),
        (0, "2026-03", "Acme", "Kitchen", 1, 1, 1, 10, 6),
        (3, "2026-01", None, None, 1, 1, 2, 20, 12),
        (3, "2026-03", None, None, 2, 1, 2, 13, 6),
        (5, None, None, None, 1, 1, 1, 3, None),
        (5, None, "Acme", None, 2, 2, 3, 30, 18),
        (7, None, None, None, 3, 2, 4, 33, 18),
    ]


def test_customer_value_scores(shop):
    assert collect_sorted_rows(analytics.customer_value_scores(*shop)) == [
        (gid("Customer", 1), 6, 2, 33, 18, 3, 3, 1),
        (gid("Customer", 2), 10, 1, 50, None, 1, 1, 3),
    ]


def test_customer_cohorts(shop):
    assert collect_sorted_rows(analytics.customer_cohorts(*shop)) == [
        ("2026-01", 0, 1, 20, 1),
        ("2026-01", 2, 1, 13, 1),
        ("2026-03", 0, 1, 50, 1),
    ]


def test_margin_restatement(shop):
    assert collect_sorted_rows(analytics.margin_restatement(*shop)) == [
        ("2026-01", 12, 10, -2, 1, 0),
        ("2026-03", 6, 7, 1, 1, 1),
    ]


def test_page_chain_gaps(shop):
    assert collect_sorted_rows(quality.page_chain_gaps(*shop)) == [
        (date(2026, 6, 10), "orders", 4, 1, 1, 1, 1, False),
        (date(2026, 6, 10), "products", 1, 0, 0, 0, 0, True),
    ]


def test_fact_orders_changes(shop):
    """Backdated order 5 increments the sequence number of order 3. The update to order 1 predates the watermark."""
    assert collect_sorted_rows(quality.fact_orders_changes(*shop)) == [
        (gid("Order", 3), "updated", 50, 50, 1, 2),
        (gid("Order", 5), "inserted", None, 7, None, 1),
    ]


def test_order_version_history(shop):
    assert collect_sorted_rows(quality.order_version_history(*shop)) == [
        (gid("Order", 1), 1, parse_utc(JANUARY), None, "batch", 99, 0, 2),
        (gid("Order", 2), 1, parse_utc(MARCH_5), None, "stored", 13, 2, 1),
        (gid("Order", 3), 1, parse_utc(MARCH_1), None, "stored", 50, 0, 1),
        (gid("Order", 4), 1, parse_utc(MARCH_11), None, "stored", 1, 0, 1),
        (gid("Order", 5), 1, parse_utc(MAY_1), parse_utc(MAY_3), "webhook", 8, 1, 2),
        (gid("Order", 5), 2, parse_utc(MAY_3), None, "webhook", 9, 1, 1),
    ]


def test_stale_overwrites(shop):
    assert collect_sorted_rows(quality.stale_overwrites(*shop)) == [
        (2, gid("Order", 5), parse_utc(MAY_1), parse_utc(MAY_3), True)
    ]


def test_raw_lineage_audit(shop):
    assert collect_sorted_rows(
        quality.raw_lineage_audit(*shop).filter("entity = 'orders'").drop("entity")
    ) == [
        (0, "WEBHOOK", 1, 0, 0, parse_utc(MARCH_11), parse_utc(MARCH_11)),
        (1, "SUCCESS", 2, 0, 0, parse_utc(JANUARY), parse_utc(MARCH_5)),
        (2, "FAILED", 1, 0, 1, parse_utc(MARCH_1), parse_utc(MARCH_1)),
        (9, None, 0, 1, 0, None, None),
    ]
