"""Compare sketch estimates with exact results on the largest sample and the edge-case snapshot."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from orderlake.analytics import queries
from orderlake.analytics.sketches import QUANTILES
from orderlake.plain_sql import load_statements
from tests.odd_shop import write_edge_case_snapshot
from tests.sql_check import run_sql


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def folder(request, data_dir, tmp_path_factory):
    return (
        str(data_dir / "sf0.1")
        if request.param == "ordinary"
        else write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))
    )


@pytest.fixture(scope="module")
def orders(folder):
    return run_sql(load_statements()["stg_orders"], folder).to_pylist()


def test_active_customers(spark, folder, orders):
    customers_by_day = defaultdict(list)
    for order in orders:
        customers_by_day[order["processed_at"].date()].append(order["customer_gid"])
    days = [
        min(customers_by_day) + timedelta(days=n)
        for n in range((max(customers_by_day) - min(customers_by_day)).days + 1)
    ]
    rows = sorted(queries.approx_active_customers(spark, folder).collect())
    cumulative_customers = set()
    assert [(row.date_key, row.order_count) for row in rows] == [
        (day, len(customers_by_day[day])) for day in days
    ]
    for day, _, *estimates in rows:
        cumulative_customers.update(customers_by_day[day])
        customers_30d = {
            customer
            for lag in range(30)
            for customer in customers_by_day[day - timedelta(days=lag)]
        }
        for estimate, customers in zip(
            estimates,
            (set(customers_by_day[day]), customers_30d, cumulative_customers),
            strict=True,
        ):
            exact_count = len(customers) - (None in customers)
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_order_value_quantiles(spark, folder, orders):
    totals = defaultdict(list)
    for order in sorted(orders, key=lambda record: record["total_amount"]):
        totals[f"{order['processed_at']:%Y-%m}", order["currency"]].append(
            order["total_amount"]
        )
    rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert len(rows) == len(totals)
    for row in rows:
        group = totals[row.year_month, row.currency]
        assert (row.order_count, row.min_total, row.max_total) == (
            len(group),
            group[0],
            group[-1],
        )
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(group, row[name])
            upper_rank = bisect_right(group, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.002) * len(group) + 1
                and upper_rank >= (quantile - 0.002) * len(group) - 1
            )


def test_heavy_hitter_skus(spark, folder):
    exact_counts = defaultdict(Counter)
    for line in (
        run_sql(load_statements()["sold_lines"], folder)
        .select(["year_month", "sku"])
        .to_pylist()
    ):
        if line["sku"]:
            exact_counts[line["year_month"]][line["sku"]] += 1
    rows = queries.approx_heavy_skus(spark, folder).collect()
    for month, sku, month_lines, estimate in rows:
        assert month_lines == exact_counts[month].total()
        assert (
            exact_counts[month][sku] >= 0.002 * month_lines
            and abs(estimate - exact_counts[month][sku]) <= 0.001 * month_lines
        )
    for month, counts in exact_counts.items():
        threshold = 0.004 * counts.total()
        assert {sku for sku, count in counts.items() if count >= threshold} <= {
            row.sku for row in rows if row[0] == month
        }
