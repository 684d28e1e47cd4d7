"""Tests for syncing costs from DataFrame and JDBC sources, and for upserting cost estimates."""

from decimal import Decimal
from pathlib import Path

import pytest

from orderlake.jobs.cost_sync import COST_MASTER, merge_cost_estimates, sync_costs
from orderlake.session import create_local_dataframe
from orderlake.sources.erp import (
    filter_changed_after,
    hash_partition_predicates,
    read_cost_table,
)
from orderlake.storage.control import update_bookmarks, read_bookmarks
from orderlake.storage.table import Table
from tests.shop import parse_utc, erp_row, frame, collect_sorted_rows

COSTS = [
    erp_row("A", "1.50", 3, "2026-06-01"),
    erp_row("BB", "-2.00", 0, "2026-06-02T00:00:00.000001"),
]


def test_sync_is_incremental_and_skips_write_without_changes(spark, warehouse):
    update_bookmarks(warehouse, {"orders": parse_utc("2026-01-01")})
    assert (
        sync_costs(warehouse, frame(spark, "erp_product_costs", COSTS)).rows_synced == 2
    )
    updates_df = frame(
        spark,
        "erp_product_costs",
        [
            erp_row("A", "9.00", 1, "2026-06-03"),
            erp_row("ON THE BOOKMARK", "1.00", 1, "2026-06-02T00:00:00.000001"),
        ],
    )
    assert sync_costs(warehouse, updates_df)[:2] == (1, parse_utc("2026-06-03"))

    files_before = sorted(Path(warehouse.root).rglob("*"))
    assert sync_costs(warehouse, updates_df)[:2] == (0, parse_utc("2026-06-03"))
    assert sorted(Path(warehouse.root).rglob("*")) == files_before
    assert collect_sorted_rows(warehouse.read("raw_erp_costs"), "sku", "unit_cost") == [
        ("A", Decimal(9)),
        ("BB", Decimal(-2)),
    ]
    bookmarks = read_bookmarks(warehouse.read("meta_watermarks"))
    assert bookmarks == {
        "orders": parse_utc("2026-01-01"),
        "erp_costs": parse_utc("2026-06-03"),
    }
    assert warehouse.read("meta_load_audit").isEmpty()


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory database with Spark's bundled Derby, embedded in the JVM so it needs no server or port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    writer = frame(spark, "erp_product_costs", COSTS).write.option(
        "createTableColumnTypes", "sku VARCHAR(100)"
    )
    writer.jdbc(url, "product_costs")
    return url


def test_jdbc_read_is_partitioned_and_pushes_down_filter(spark, database, capsys):
    costs_df = read_cost_table(
        spark,
        database,
        "product_costs",
        hash_partition_predicates('MOD(LENGTH("sku"), {count})', 3),
    )
    assert (
        costs_df.rdd.getNumPartitions() == 3 and collect_sorted_rows(costs_df) == COSTS
    )
    changes_df = filter_changed_after(costs_df, parse_utc("2026-06-01"))
    assert collect_sorted_rows(changes_df) == [
        ("BB", Decimal(-2), 0, parse_utc("2026-06-02T00:00:00.000001"))
    ]
    changes_df.explain("formatted")
    assert "*GreaterThan(updated_at" in capsys.readouterr().out


def test_merge_cost_estimates_creates_missing_master_and_is_idempotent(spark, tmp_path):
    master = Table(spark, str(tmp_path / "master"), COST_MASTER)
    prices = [
        ("A", Decimal("0.01")),
        ("A", Decimal("0.09")),
        ("A", None),
        ("UNPRICED", None),
        (None, Decimal(5)),
    ]
    lines_df = create_local_dataframe(
        spark, prices, "sku string, unit_price decimal(12,2)"
    )
    for action in ("inserted", "updated"):
        merged_df = merge_cost_estimates(
            master, lines_df, parse_utc("2026-06-12"), cost_ratio=Decimal("0.5")
        )
        assert collect_sorted_rows(merged_df) == [
            ("A", Decimal("0.03"), 0, parse_utc("2026-06-12"), action)
        ]
