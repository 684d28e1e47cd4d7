"""Dashboard queries that run directly on the raw tables in a snapshot folder.

Each query parses the orders once and decodes only the fields it uses.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from orderlake.analytics import baskets, customers, inventory, margin, sales, sketches
from orderlake.plans.layouts import ORDER, PRODUCT
from orderlake.plans.star import select_natural_keys, with_surrogate_key
from orderlake.schemas import COST_FEED
from orderlake.sources.erp import filter_changed_after
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.scratch import Scratch, materialize

_SALE = ("quantity", "unit_price")


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for each month that has orders."""
    return sales.monthly_revenue(
        Snapshot(spark, folder).orders("processed_at", "total_amount")
    )


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, order count and average order value."""
    return sales.headline_figures(Snapshot(spark, folder).orders("total_amount"))


def cumulative_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue for each day that has orders."""
    return sales.cumulative_revenue(
        Snapshot(spark, folder).orders("processed_at", "total_amount")
    )


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue for every calendar day, with rolling totals and prior-year revenue."""
    return sales.revenue_trend(
        Snapshot(spark, folder).orders("processed_at", "total_amount")
    )


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten product titles by line revenue."""
    snapshot = Snapshot(spark, folder)
    return sales.best_selling_titles(
        snapshot.lines("product_gid", *_SALE), snapshot.products("product_gid", "title")
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products with positive revenue and assign each to class A, B or C."""
    snapshot = Snapshot(spark, folder)
    return sales.abc_classes(
        snapshot.lines("product_gid", *_SALE),
        select_natural_keys(snapshot.read("raw_products"), "product"),
    )


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return line sales and margin for every combination of month, vendor and product type."""
    snapshot = Snapshot(spark, folder)
    products = snapshot.products("product_gid", "vendor", "product_type")
    with Scratch(spark) as scratch:
        lines = scratch.materialize(
            snapshot.lines("order_gid", "processed_at", "product_gid", "sku", *_SALE)
        )
        return materialize(
            sales.build_sales_cube(lines, products, snapshot.read("raw_erp_costs"))
        )


def new_vs_repeat(spark: SparkSession, folder: str) -> DataFrame:
    """Count new and repeat orders by per-customer sequence number."""
    return customers.orders_by_sequence(Snapshot(spark, folder).orders("customer_gid"))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and revenue for each monthly cohort of new customers."""
    snapshot = Snapshot(spark, folder)
    orders = snapshot.orders("customer_gid", "processed_at", "total_amount")
    return customers.monthly_cohorts(
        orders, select_natural_keys(snapshot.read("raw_customers"), "customer")
    )


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores and lifetime margin for each customer with orders."""
    snapshot = Snapshot(spark, folder)
    columns = "order_gid", "customer_gid", "processed_at", "total_amount"
    with Scratch(spark) as scratch:
        orders = scratch.materialize(
            ORDER.records(snapshot.read("raw_orders"), *columns, items=("sku", *_SALE))
        )
        lines = orders.select("order_gid", "customer_gid", inline("items"))
        return materialize(
            customers.value_scores(orders, lines, snapshot.read("raw_erp_costs"))
        )


def margin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return total margin and margin percentage over the lines with a known cost."""
    snapshot = Snapshot(spark, folder)
    return margin.overall_margin(
        snapshot.lines("sku", *_SALE), snapshot.read("raw_erp_costs")
    )


def margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, cost and margin per product."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("product_gid", "sku", *_SALE)
    return margin.product_margins(
        lines, _product_titles_with_keys(snapshot), snapshot.read("raw_erp_costs")
    )


def margin_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how the next cost sync would restate each past month's margin."""
    snapshot = Snapshot(spark, folder)
    pending_costs = filter_changed_after(
        snapshot.read("erp_product_costs"), snapshot.bookmarks().get(COST_FEED)
    )
    lines = snapshot.lines("processed_at", "sku", *_SALE)
    return margin.restated_margins(lines, snapshot.read("raw_erp_costs"), pending_costs)


def sku_cost_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's mean selling price and the unit cost estimated from it."""
    return margin.estimate_unit_costs(
        Snapshot(spark, folder).lines("sku", "unit_price")
    )


def on_hand_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-hand stock per product, mapping SKUs to products through order lines."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("product_gid", "sku")
    return inventory.stock_by_product(
        lines, _product_titles_with_keys(snapshot), snapshot.read("raw_erp_costs")
    )


def inventory_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each SKU's stock value and days of cover."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("processed_at", "sku", "quantity", outer=True)
    return inventory.stock_cover(lines, snapshot.read("raw_erp_costs"))


def variant_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every product variant with its list price, ERP cost and stock."""
    snapshot = Snapshot(spark, folder)
    variants = PRODUCT.items(
        snapshot.read("raw_products"), "product_gid", "item_pos", *PRODUCT.item_fields
    )
    return inventory.priced_variants(
        materialize(variants), snapshot.read("raw_erp_costs")
    )


def sku_product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group relisted products into families by shared SKUs."""
    snapshot = Snapshot(spark, folder)
    raw_products = snapshot.read("raw_products")
    variants = PRODUCT.items(raw_products, "product_gid", "sku")
    lines = snapshot.lines("product_gid", "sku")
    return inventory.product_families(
        select_natural_keys(raw_products, "product"), variants, lines
    )


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    return baskets.product_pairs(
        baskets.order_baskets(Snapshot(spark, folder).read("raw_orders"))
    )


def frequent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Return all frequent itemsets of products bought in the same order."""
    return baskets.product_bundles(
        baskets.order_baskets(Snapshot(spark, folder).read("raw_orders"))
    )


def copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph."""
    return baskets.product_centrality(
        baskets.order_baskets(Snapshot(spark, folder).read("raw_orders"))
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per day, over the trailing 30 days and to date."""
    return sketches.active_customers(
        Snapshot(spark, folder).orders("processed_at", "customer_gid")
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and currency."""
    return sketches.order_value_quantiles(
        Snapshot(spark, folder).orders("processed_at", "currency", "total_amount")
    )


def approx_heavy_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's most frequently ordered SKUs, with estimated counts."""
    return sketches.heavy_skus(Snapshot(spark, folder).lines("processed_at", "sku"))


def _product_titles_with_keys(snapshot: Snapshot) -> DataFrame:
    return with_surrogate_key(
        materialize(snapshot.products("product_gid", "title")), "product"
    )
