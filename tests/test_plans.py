"""Check the physical plan properties that determine performance at scale."""

import re

import pytest

from orderlake.analytics import queries as analytics
from orderlake.ingest import queries as ingest
from orderlake.operators.frames import PARSE_TASKS
from orderlake.plans import queries as plans
from orderlake.quality import queries as quality
from orderlake.sources.erp import filter_changed_after
from orderlake.sources.snapshot import Snapshot
from tests.shop import parse_utc, frame, order, raw


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [plans.fact_orders, plans.fact_order_items, analytics.sales_cube]
)
def test_large_tables_avoid_broadcasts_and_single_partitions(
    large_table_spark, folder, plan_of, query
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian", plan_of(query(large_table_spark, folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.validate_records,
        ingest.verify_signatures,
        ingest.normalize_webhook_lines,
        plans.stg_orders,
        quality.check_revenue_reconciles,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, data_dir, plan_of, query
):
    for scale in ("sf0.001", "sf0.1"):
        assert not re.search(
            "Exchange|Python|Pandas", plan_of(query(spark, str(data_dir / scale)))
        )


def test_parsing_repartitions_when_configured(spark, folder, plan_of):
    session = spark.newSession()
    session.conf.set(PARSE_TASKS, "5")
    assert re.search(
        r"hashpartitioning\(gid#\d+, 5\)", plan_of(plans.stg_orders(session, folder))
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.approx_active_customers,
        analytics.approx_order_value_quantiles,
        analytics.approx_heavy_skus,
    ],
)
def test_sketches_do_not_coalesce_scan_partitions(spark, folder, plan_of, query):
    assert not re.search(r"\) Coalesce", plan_of(query(spark, folder)))


@pytest.mark.parametrize(
    "query",
    [
        analytics.margin_summary,
        analytics.sku_cost_estimates,
        analytics.sales_kpis,
        analytics.daily_revenue_trend,
        analytics.margin_restatement,
        analytics.customer_cohorts,
        quality.check_revenue_reconciles,
    ],
)
def test_orders_are_parsed_once_with_pruned_schema(spark, folder, plan_of, query):
    plan = plan_of(query(spark, folder))
    assert plan.count("from_json(") == 1 and "createdAt" not in plan


def test_pages_are_parsed_once_with_entity_filter_pushdown(spark, folder, plan_of):
    plan = plan_of(quality.rebuild_blockers(spark, folder))
    assert (
        plan.count("parseJson(concat([, body") == 1 and "EqualTo(entity,orders)" in plan
    )
    assert plan_of(ingest.validate_records(spark, folder)).count("parseJson(") == 1


def test_cost_watermark_filter_is_pushed_down(spark, folder, plan_of):
    changes_df = filter_changed_after(
        Snapshot(spark, folder).read("erp_product_costs"), parse_utc("2026-04-01")
    )
    assert "GreaterThan(updated_at,2026-04-01T00:00)" in plan_of(changes_df)


def test_small_upsert_does_not_shuffle_target_table(spark, folder, plan_of):
    warehouse = Snapshot(spark, folder).branch("raw_orders")
    warehouse.table("raw_orders").write(
        frame(spark, "raw_orders", [raw(order(1))]), "small"
    )
    assert "hashpartitioning" not in plan_of(warehouse.read("raw_orders"))
