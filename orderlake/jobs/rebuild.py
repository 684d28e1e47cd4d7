"""Rebuild the staging tables and star schema from the raw layer, and publish them if validation passes."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, struct

from orderlake.functions.numbers import translate_number_errors
from orderlake.operators.frames import union_all
from orderlake.plans import staging, star
from orderlake.quality.constraints import measure_foreign_keys, measure_unique_keys
from orderlake.quality.gates import (
    GATES,
    QualityGate,
    Tables,
    enforce_checks,
    measure_gates,
)
from orderlake.schemas import MONEY_TOTAL
from orderlake.session import run_concurrently
from orderlake.storage.scratch import Scratch
from orderlake.storage.warehouse import STAGING_TABLES, Build, Warehouse

# Raw input tables for a build.
REBUILD_INPUTS = ("raw_orders", "raw_products", "raw_customers", "raw_erp_costs")
# Fact tables inherit their keys from these tables via joins on unique keys, so they need no separate uniqueness check.
_KEY_SOURCES = (*STAGING_TABLES, "dim_inventory")
_NUMBERED_DIMENSIONS = ("dim_date", "dim_product", "dim_customer")


def rebuild(
    warehouse: Warehouse,
    today: date,
    *,
    label: str = "rebuild",
    gates: Mapping[str, QualityGate] = GATES
) -> Build:
    """Write a new build, enforce key constraints and quality gates, and publish it.

    Raises ``UnreadableNumberError`` or ``QualityError`` on failure, leaving the published build unchanged. Staging
    keys are validated before the fact tables are written, so an invalid ID fails the build early.
    """
    build = _write_fact_inputs(warehouse, today, label)
    _write_facts(build, staging_checks(build))
    enforce_checks(*star_checks(build, gates))
    warehouse.publish(build)
    return build


def write_build(warehouse: Warehouse, today: date, label: str) -> Build:
    """Write all ten tables without validating or publishing them."""
    build = _write_fact_inputs(warehouse, today, label)
    _write_facts(build)
    return build


@translate_number_errors()
def refresh_costs(warehouse: Warehouse) -> Build | None:
    """Republish the current build with the latest costs, rewriting only ``dim_inventory`` and ``fact_order_items``.

    The line items, keys and revenue that passed the quality gates are unchanged. No-op if no build is published.
    """
    published_build = warehouse.published()
    if published_build is None:
        return None
    build = warehouse.new_cost_revision(published_build)
    build.write("dim_inventory", star.dim_inventory(warehouse.read("raw_erp_costs")))
    enforce_checks(measure_unique_keys(_tables(build, ["dim_inventory"])))
    build.write("fact_order_items", _line_fact(build))
    warehouse.publish(build)
    return build


def staging_checks(build: Build) -> DataFrame:
    return measure_unique_keys(_tables(build, _KEY_SOURCES))


def star_checks(build: Build, gates: Mapping[str, QualityGate]) -> list[DataFrame]:
    gate_reports = [measure_gates(build.tables(), gates)] if gates else []
    dimensions = _tables(build, _NUMBERED_DIMENSIONS)
    return [
        measure_unique_keys(dimensions),
        measure_foreign_keys(build.tables()),
        *gate_reports,
    ]


def control_totals(build: Build) -> DataFrame:
    """Return each written table's row count and, for tables with monetary columns, a reconciliation control total."""
    total_exprs = {
        "stg_orders": F.sum("subtotal_amount"),
        "stg_order_items": F.sum("unit_price"),
        "dim_inventory": F.sum("unit_cost"),
        "fact_orders": max_by("running_revenue", struct(*star.SALE_SORT_KEY)),
        "fact_order_items": F.sum("line_margin"),
    }
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            total_exprs.get(name, lit(None)).cast(MONEY_TOTAL).alias("control_total"),
        )
        for name, df in build.tables().items()
    )


@translate_number_errors()
def _write_fact_inputs(warehouse: Warehouse, today: date, label: str) -> Build:
    """Write the staging and dimension tables.

    Orders and line items use the same snapshot of ``raw_orders``, so they stay consistent under concurrent writes.
    """
    build = warehouse.new_build(label)
    write = build.write
    with Scratch(warehouse.spark) as scratch:
        # Only raw_orders feeds two staging tables, so merge its writes once and reuse the result for both.
        orders = warehouse.read("raw_orders", scratch=scratch)
        products, customers, costs = map(
            warehouse.read, ("raw_products", "raw_customers", "raw_erp_costs")
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: write(
                    "dim_date",
                    star.dim_date(
                        write("stg_orders", staging.stg_orders(orders)), today
                    ),
                ),
                lambda: write("stg_order_items", staging.stg_order_items(orders)),
                lambda: write(
                    "dim_product",
                    star.dim_product(
                        write("stg_products", staging.stg_products(products))
                    ),
                ),
                lambda: write(
                    "dim_customer",
                    star.dim_customer(
                        write("stg_customers", staging.stg_customers(customers))
                    ),
                ),
                lambda: write("dim_inventory", star.dim_inventory(costs)),
            ],
        )
    return build


@translate_number_errors()
def _write_facts(build: Build, *prior_checks: DataFrame) -> None:
    """Write the fact tables only if ``prior_checks`` pass. The checks run concurrently with fact input sampling."""
    _, orders, lines = run_concurrently(
        build.spark,
        [
            partial(enforce_checks, *prior_checks),
            partial(
                star.fact_orders, build.read("stg_orders"), build.read("dim_customer")
            ),
            partial(_line_fact, build),
        ],
    )
    write_tasks = [
        partial(build.write, "fact_orders", orders),
        partial(build.write, "fact_order_items", lines),
    ]
    run_concurrently(build.spark, write_tasks)


def _line_fact(build: Build) -> DataFrame:
    return star.fact_order_items(
        *map(build.read, ("stg_order_items", "dim_product", "dim_inventory"))
    )


def _tables(build: Build, table_names: Iterable[str]) -> Tables:
    return {name: build.read(name) for name in table_names}
