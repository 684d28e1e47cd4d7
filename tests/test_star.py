"""Star schema rebuild tests: hand-computed results for a four-order snapshot, and expected failure modes."""

import random
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error

from orderlake.errors import QualityError, UnreadableNumberError
from orderlake.jobs.dashboard import (
    Dashboard,
    chart_control_totals,
    monthly_metrics,
    standard_charts,
)
from orderlake.jobs.rebuild import (
    REBUILD_INPUTS,
    rebuild,
    refresh_costs,
    star_checks,
    write_build,
)
from orderlake.operators.frames import union_all
from orderlake.plans import queries, star
from orderlake.quality.constraints import measure_foreign_keys, measure_unique_keys
from orderlake.quality.gates import GATES, count_rows, enforce_checks, measure_gates
from orderlake.sources.snapshot import Snapshot
from tests.shop import (
    cost_row,
    customer,
    frame,
    gid,
    line,
    order,
    product,
    raw,
    collect_sorted_rows,
    write_snapshot,
)
from tests.shuffles import capture_shuffle_metrics

TODAY = date(2026, 3, 10)
ORDERS = [
    order(9, 9, [line(1, 9, "KETTLE", 3, "12.345")], "37.05", "2026-03-02T08:00:00Z"),
    order(10, 9, [line(2, 10, "kettle", 1, "5")], "5", "2026-03-02T08:00:00Z"),
    order(11, None, [], "2.5", "2026-02-28T23:30:00-05:00"),
    order(12, 404, [line(3, 404, "KETTLE", 2, "1.00")], "2.01", "2026-03-04T00:00:00Z"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("star"),
        raw_orders=map(raw, ORDERS),
        raw_erp_costs=[cost_row("KETTLE", "4.00", 7)],
        raw_products=[raw(product(9)), raw(product(10))],
        raw_customers=[raw(customer(9)), raw(customer(10))],
    )
    warehouse = Snapshot(spark, snapshot_dir).branch(*REBUILD_INPUTS)
    rebuild(warehouse, TODAY)
    return warehouse


def test_fact_orders(built):
    fact_df = built.published().read("fact_orders")
    assert collect_sorted_rows(
        fact_df,
        "running_revenue",
        "order_gid",
        "date_key",
        "customer_key",
        "customer_order_seq",
    ) == [
        (D("2.50"), gid("Order", 11), date(2026, 3, 1), None, 1),
        (D("7.50"), gid("Order", 10), date(2026, 3, 2), 2, 1),
        (D("44.55"), gid("Order", 9), date(2026, 3, 2), 2, 2),
        (D("46.56"), gid("Order", 12), date(2026, 3, 4), None, 1),
    ]


def test_fact_order_items_via_sql_views(spark, built):
    built.published().create_views()
    assert collect_sorted_rows(
        spark.sql(
            "SELECT line_revenue, product_key, line_cost, line_margin FROM fact_order_items"
        )
    ) == [
        (D("2.00"), None, D("8.00"), D("-6.00")),
        (D("5.00"), 1, None, None),
        (D("37.05"), 2, D("12.00"), D("25.05")),
    ]


def test_dim_date(built):
    days = collect_sorted_rows(built.published().read("dim_date"))
    assert (len(days), days[0]) == (
        47,
        (date(2026, 2, 22), 2026, 2, "2026-02", 7, "Sun"),
    )
    assert star.dim_date(
        built.published().read("stg_orders"), today=date(2020, 1, 1)
    ).isEmpty()


def test_dashboard(built):
    charts = Dashboard(built).refresh()
    assert collect_sorted_rows(charts["sales_kpis"]) == [(D("46.56"), 4, D("11.64"))]
    assert collect_sorted_rows(charts["margin_summary"]) == [
        (2, 1, D("19.05"), D("48.78"))
    ]
    assert collect_sorted_rows(charts["new_vs_repeat"]) == [
        (1, "new", 3, 2),
        (2, "repeat", 1, 1),
    ]
    assert collect_sorted_rows(charts["revenue_by_month"]) == [("2026-03", D("46.56"))]
    assert collect_sorted_rows(charts["top_products"], "revenue", "title") == [
        (2, None),
        (5, "Product 10"),
        (D("37.05"), "Product 9"),
    ]
    assert collect_sorted_rows(
        charts["cumulative_revenue_curve"], "running_revenue"
    ) == [(D("2.5"),), (D("44.55"),), (D("46.56"),)]
    assert collect_sorted_rows(charts["customer_cohorts"]) == [
        ("2026-03", 0, 1, D("42.05"), 1.0)
    ]
    assert collect_sorted_rows(
        charts["margin_by_product"].dropna(subset="cost"),
        "product_key",
        "cost",
        "margin",
    ) == [
        (None, 8, -6),
        (2, 12, D("25.05")),
    ]
    assert (2, "Product 9", 7) in collect_sorted_rows(
        charts["on_hand_by_product"], "product_key", "title", "on_hand"
    )
    assert ("cumulative_revenue_curve", 3, D("93.61")) in collect_sorted_rows(
        chart_control_totals(charts)
    )
    monthly_df = monthly_metrics(built.published(), built.read("raw_orders").limit(0))
    assert collect_sorted_rows(monthly_df) == [
        ("2026-03", 4, D("46.56"), 0, D("44.05"), D("19.05"))
    ]


def test_cost_refresh_publishes_margins_and_failed_dashboard_refresh_keeps_old_charts(
    spark, warehouse
):
    warehouse.import_tables(
        {"raw_orders": frame(spark, "raw_orders", map(raw, ORDERS))}
    )
    assert refresh_costs(warehouse) is None and Dashboard(warehouse).refresh() == {}
    initial_build = rebuild(warehouse, TODAY)
    Dashboard(warehouse).refresh()
    for cost in ("9.00", "1.00"):
        warehouse.table("raw_erp_costs").write(
            frame(spark, "raw_erp_costs", [cost_row("KETTLE", cost, 7)]), cost
        )
        refresh_costs(warehouse)
    refreshed_build = warehouse.published()
    assert collect_sorted_rows(
        refreshed_build.read("fact_order_items"), "line_margin"
    ) == [(None,), (0,), (D("34.05"),)]
    assert sorted(refreshed_build.read("fact_orders").inputFiles()) == sorted(
        initial_build.read("fact_orders").inputFiles()
    )

    def build_charts_with_failure(build):
        return {
            **standard_charts(build),
            "broken": spark.range(1).select(raise_error("made to fail").cast("int")),
        }

    with pytest.raises(Exception, match="made to fail"):
        Dashboard(warehouse, charts_of=build_charts_with_failure).refresh()
    assert collect_sorted_rows(
        Dashboard(warehouse).read()["margin_summary"], "margin"
    ) == [(None,)]


def test_line_items_are_shuffled_once_for_both_lookups(
    spark, large_table_spark, tmp_path
):
    lines = [
        line(n, [9, 10, 404, None][n % 4], ["KETTLE", "POT", None][n % 3])
        for n in range(600)
    ]
    snapshot_dir = write_snapshot(
        tmp_path,
        raw_orders=[raw(order(1, lines=lines))],
        raw_products=[raw(product(9)), raw(product(10))],
        raw_erp_costs=[cost_row("KETTLE", "4.00", 7)],
    )
    fact_df = queries.fact_order_items(large_table_spark, snapshot_dir)
    with capture_shuffle_metrics(large_table_spark) as shuffle_metrics:
        actual_rows = collect_sorted_rows(fact_df)
    assert actual_rows == collect_sorted_rows(
        queries.fact_order_items(spark, snapshot_dir)
    )
    assert len(actual_rows) == len(lines) <= shuffle_metrics.rows < 1.5 * len(lines)


def test_raw_orders_are_merged_once_for_orders_and_line_items(
    small_broadcast_spark, tmp_path
):
    raw_orders = [raw(order(order_id)) for order_id in range(1000)]
    warehouse = Snapshot(
        small_broadcast_spark, write_snapshot(tmp_path, raw_orders=raw_orders)
    ).branch(*REBUILD_INPUTS)
    with capture_shuffle_metrics(small_broadcast_spark) as baseline_metrics:
        write_build(warehouse, TODAY, "unchanged")
    for total in ("1.00", "2.00"):
        # Pad the note with synthetic random data so the write is too large to broadcast.
        updated_order = raw(
            order(0, total=total, note=random.Random(total).randbytes(100_000).hex())
        )
        warehouse.table("raw_orders").write(
            frame(small_broadcast_spark, "raw_orders", [updated_order]), total
        )
    with capture_shuffle_metrics(small_broadcast_spark) as merge_metrics:
        build = write_build(warehouse, TODAY, "merged")
    totals_df = build.read("stg_orders").select("total_amount")
    prices_df = build.read("stg_order_items").select("unit_price")
    assert (
        collect_sorted_rows(totals_df)
        == collect_sorted_rows(prices_df)
        == [(2,)] + [(10,)] * 999
    )
    assert (
        0 < merge_metrics.rows_read - baseline_metrics.rows_read < 1.5 * len(raw_orders)
    )


def test_checks_aggregate_line_revenue_by_order_once(built):
    checks_df = union_all(star_checks(built.published(), GATES))
    checks_df.collect()
    plan = checks_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert plan.count("partial_sum(line_revenue") == 1


def test_quality_error_reports_all_gate_and_key_violations(built):
    tables = built.published().tables()
    tables["fact_orders"] = tables["fact_orders"].filter(col("order_name") != "#10")
    tables["fact_order_items"] = tables["fact_order_items"].withColumn(
        "line_revenue", expr("line_revenue - 0.01")
    )
    tables["dim_product"] = tables["dim_product"].withColumn("product_gid", lit("same"))
    tables["dim_customer"] = tables["dim_customer"].unionAll(tables["dim_customer"])
    gates = {
        **GATES,
        "no_losses": lambda build: count_rows(
            build["fact_order_items"].filter("line_margin < 0")
        ),
    }
    with pytest.raises(QualityError, match="no_losses = 1") as exc_info:
        enforce_checks(
            measure_gates(tables, gates),
            measure_unique_keys(tables),
            measure_foreign_keys(tables),
        )
    assert {
        name: count for name, count in exc_info.value.violations.items() if count
    } == {
        "fact_orders_matches_staging": 1,
        "no_orphan_order_items": 1,
        "no_duplicate_product_gids": 1,
        "no_duplicate_customer_gids": 2,
        "item_revenue_reconciles_per_order": 1,
        "no_losses": 1,
        "unique dim_product.product_gid": 1,
        "unique dim_customer.customer_key": 2,
        "unique dim_customer.customer_gid": 2,
        "fact_order_items.order_gid in fact_orders": 1,
    }


def test_failed_rebuild_preserves_published_build(spark, built):
    published_build_id = built.published().build_id
    duplicate_line_order = order(13, lines=[line(1)], time="2026-04-10T00:00:00Z")
    built.table("raw_orders").write(
        frame(spark, "raw_orders", [raw(duplicate_line_order)]), "bad keys"
    )
    with pytest.raises(QualityError, match="stg_order_items.line_item_gid = 1"):
        rebuild(built, TODAY)
    future_dated_order = order(13, time="2026-04-10T00:00:00Z")
    built.table("raw_orders").write(
        frame(spark, "raw_orders", [raw(future_dated_order)]), "bad date"
    )
    with pytest.raises(QualityError, match="date_key in dim_date = 1"):
        rebuild(built, TODAY)
    built.table("raw_customers").write(
        frame(spark, "raw_customers", [raw(customer(1, numberOfOrders="1.5"))]), "bad"
    )
    with pytest.raises(UnreadableNumberError, match="numberOfOrders: '1.5'"):
        rebuild(built, TODAY)
    assert (
        built.published().build_id == published_build_id
        and built.published().read("fact_orders").count() == 4
    )


@pytest.mark.parametrize(
    "line_list",
    [[{"node": line(None)}], [{"node": line(1)}] * 2, [{"node": line(1)}, 5]],
)
def test_staging_rejects_null_and_duplicate_line_item_ids(spark, tmp_path, line_list):
    snapshot_dir = write_snapshot(
        tmp_path, raw_orders=[raw(order(1, lineItems={"edges": line_list}))]
    )
    with pytest.raises(QualityError, match="line_item_gid"):
        queries.stg_order_items(spark, snapshot_dir)
