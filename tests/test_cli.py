"""End-to-end CLI tests for initializing a warehouse and running its first jobs."""

from decimal import Decimal

import pytest

from orderlake.cli import SECRET_VARIABLE, main
from orderlake.demo import SIGNING_SECRET
from orderlake.jobs.cost_sync import COST_MASTER
from orderlake.storage.table import Table
from tests.shop import order, raw, collect_sorted_rows, write_snapshot


def test_estimates_costs_from_imported_snapshot(spark, warehouse, tmp_path):
    export_dir = write_snapshot(
        tmp_path / "export", raw_orders=[raw(order(1, total="30.00"))]
    )
    assert (
        main(["init", "--warehouse", warehouse.root, "--import-from", export_dir]) == 0
    )
    assert (
        main(
            [
                "estimate-costs",
                "--warehouse",
                warehouse.root,
                "--master",
                f"{tmp_path}/master",
            ]
        )
        == 0
    )
    master_df = Table(spark, f"{tmp_path}/master", COST_MASTER).read()
    assert collect_sorted_rows(master_df, "sku", "unit_cost") == [
        ("KETTLE", Decimal("16.50"))
    ]


def test_stream_requires_signing_secret(warehouse, monkeypatch):
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=SECRET_VARIABLE):
        main(
            [
                "stream",
                "--warehouse",
                warehouse.root,
                "--landing",
                "unused",
                "--checkpoint",
                "unused",
            ]
        )
