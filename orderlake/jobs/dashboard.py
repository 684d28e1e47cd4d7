"""Write pre-aggregated chart tables so the dashboard never has to scan the fact tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from orderlake.analytics import customers, inventory, margin, sales
from orderlake.functions.times import year_month
from orderlake.operators.frames import union_all
from orderlake.session import run_concurrently
from orderlake.storage.commits import CommitLog, parse_write_label, new_write_id
from orderlake.storage.files import Folder
from orderlake.storage.warehouse import Build, Warehouse

# Column summed to produce each chart's control total for reconciliation.
CONTROL_COLUMNS = {
    "revenue_by_month": "revenue",
    "top_products": "revenue",
    "sales_kpis": "aov",
    "new_vs_repeat": "identified_order_count",
    "cumulative_revenue_curve": "running_revenue",
    "customer_cohorts": "customers",
    "margin_summary": "margin",
    "margin_by_product": "cost",
    "on_hand_by_product": "on_hand",
}

Charts = Mapping[str, DataFrame]


def orders_with_line_totals(build: Build, streamed_ids: DataFrame) -> DataFrame:
    """Return ``fact_orders`` with ``line_revenue``, ``margin`` and a ``streamed`` flag for GIDs in ``streamed_ids``."""
    lines = build.read("fact_order_items").select(
        "order_gid", "line_revenue", "line_margin"
    )
    streamed_flags = streamed_ids.select(
        col("gid").alias("order_gid"), lit(True).alias("streamed")
    )
    order_totals = (
        lines.unionByName(streamed_flags, allowMissingColumns=True)
        .groupBy("order_gid")
        .agg(
            sales.total("line_revenue").alias("line_revenue"),
            sales.total("line_margin").alias("margin"),
            bool_or("streamed").alias("streamed"),
        )
    )
    return (
        build.read("fact_orders")
        .join(order_totals, "order_gid", "left")
        .fillna(False, ["streamed"])
    )


def monthly_metrics(build: Build, streamed_ids: DataFrame) -> DataFrame:
    """Return the monthly order count, revenue, margin and number of orders last written by the stream."""
    return (
        orders_with_line_totals(build, streamed_ids)
        .groupBy(year_month("date_key").alias("year_month"))
        .agg(
            count("*").alias("order_count"),
            sales.total("total_amount").alias("revenue"),
            count_if("streamed").alias("webhook_orders"),
            sales.total("line_revenue").alias("line_revenue"),
            sales.total("margin").alias("margin"),
        )
    )


def standard_charts(build: Build) -> Charts:
    orders = build.read("stg_orders")
    lines = build.read("stg_order_items")
    products = build.read("dim_product")
    inventory_df = build.read("dim_inventory")
    return {
        "revenue_by_month": sales.monthly_revenue(orders),
        "top_products": sales.best_selling_titles(lines, products),
        "sales_kpis": sales.headline_figures(orders),
        "new_vs_repeat": customers.orders_by_sequence(orders),
        "cumulative_revenue_curve": sales.cumulative_revenue(orders),
        "customer_cohorts": customers.monthly_cohorts(
            orders, build.read("dim_customer")
        ),
        "margin_summary": margin.overall_margin(lines, inventory_df),
        "margin_by_product": margin.product_margins(lines, products, inventory_df),
        "on_hand_by_product": inventory.stock_by_product(lines, products, inventory_df),
    }


class Dashboard:
    """Chart tables stored under ``<name>/``. They share one commit marker, so readers never see a mix of builds."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "dashboard",
        charts_of: Callable[[Build], Charts] = standard_charts,
    ):
        self._warehouse = warehouse
        self._charts_of = charts_of
        self._root = f"{warehouse.root}/{name}"
        self._log = CommitLog(warehouse.spark, self._root)

    def refresh(self) -> Charts:
        """Write charts for the published build, if any, unless already committed. Return the latest charts."""
        build = self._warehouse.published()
        commits = self._log.read()
        if build and build.build_id not in map(parse_write_label, commits):
            write_id = new_write_id(build.build_id, commits)
            run_concurrently(
                self._warehouse.spark,
                [
                    partial(df.write.parquet, f"{self._root}/{write_id}/{name}")
                    for name, df in self._charts_of(build).items()
                ],
            )
            self._log.add(write_id)
        return self.read()

    def read(self) -> Charts:
        """Return the charts from the latest committed refresh, keyed by name."""
        spark = self._warehouse.spark
        folders = [
            Folder(spark, f"{self._root}/{write_id}")
            for write_id in self._log.read()[-1:]
        ]
        return {
            name: spark.read.parquet(f"{folder.uri}/{name}")
            for folder in folders
            for name in folder.names()
        }


def chart_control_totals(charts: Charts) -> DataFrame:
    """Return the ``row_count`` and ``control_total`` of each standard chart."""
    return union_all(
        charts[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(column).cast("decimal(32,2)").alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
