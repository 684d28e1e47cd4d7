"""Data quality gates that a build must pass before it is published."""

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from orderlake.errors import QualityError
from orderlake.operators.frames import union_all

Tables = Mapping[str, DataFrame]
# A gate takes a build's tables by name and returns its violation count as a single-row, single-column DataFrame.
QualityGate = Callable[[Tables], DataFrame]

# An order's subtotal may differ from the sum of its line items by up to one cent.
REVENUE_TOLERANCE = Decimal("0.01")


def is_unreconciled() -> Column:
    """Flag a ``subtotal_amount`` outside the tolerance of ``item_total``. A null total yields null, which passes."""
    return F.abs(col("subtotal_amount") - col("item_total")) > REVENUE_TOLERANCE


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(count("*"))


def _order_count_difference(tables: Tables) -> DataFrame:
    return tables["fact_orders"].agg(
        F.abs(count("*") - count_rows(tables["stg_orders"]).scalar())
    )


def _count_line_violations(tables: Tables, violation_type: str) -> DataFrame:
    """Count violations of the given type using line items aggregated per order.

    All counts are computed in one plan before filtering to one type, so checks that run together reuse its shuffles.
    """
    item_totals = (
        tables["fact_order_items"]
        .groupBy("order_gid")
        .agg(count("*").alias("line_count"), F.sum("line_revenue").alias("item_total"))
    )
    orders = tables["fact_orders"].select(
        "order_gid", "subtotal_amount", lit(True).alias("in_fact")
    )
    violation_counts = item_totals.join(orders, "order_gid", "left").agg(
        create_map(
            lit("orphan lines"),
            coalesce(F.sum(when(col("in_fact").isNull(), col("line_count"))), lit(0)),
            lit("unreconciled orders"),
            count_if(is_unreconciled()),
        ).alias("findings")
    )
    return (
        violation_counts.select(explode("findings"))
        .filter(col("key") == violation_type)
        .select("value")
    )


def count_orphan_lines(tables: Tables) -> DataFrame:
    return _count_line_violations(tables, "orphan lines")


def _count_unreconciled_orders(tables: Tables) -> DataFrame:
    return _count_line_violations(tables, "unreconciled orders")


def _make_uniqueness_gate(table: str, column: str) -> QualityGate:
    return lambda tables: count_rows(
        tables[table].groupBy(column).count().filter(col("count") > 1)
    )


GATES: Mapping[str, QualityGate] = {
    "fact_orders_matches_staging": _order_count_difference,
    "no_orphan_order_items": count_orphan_lines,
    "no_duplicate_product_gids": _make_uniqueness_gate("dim_product", "product_gid"),
    "no_duplicate_customer_gids": _make_uniqueness_gate("dim_customer", "customer_gid"),
    "item_revenue_reconciles_per_order": _count_unreconciled_orders,
}


def measure_gates(
    tables: Tables, gates: Mapping[str, QualityGate] = GATES
) -> DataFrame:
    """Return ``check_name, violations`` for all gates in a single plan, so they run in parallel."""
    violations = coalesce(col("violations").cast("bigint"), lit(0)).alias("violations")
    return union_all(
        gate(tables)
        .toDF("violations")
        .select(lit(name).alias("check_name"), violations)
        for name, gate in gates.items()
    )


def enforce_checks(*reports: DataFrame) -> dict[str, int]:
    """Evaluate all ``check_name, violations`` reports and raise a single error listing any failed checks."""
    violations = dict(union_all(reports).collect()) if reports else {}
    if any(violations.values()):
        raise QualityError(violations)
    return violations
