"""Inventory analytics and the mapping between ERP SKUs and shop products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    when,
)

from orderlake.operators.components import connected_components
from orderlake.operators.salted_join import salted_join
from orderlake.plans.star import order_day
from orderlake.schemas import MONEY, MONEY_TOTAL
from orderlake.storage.scratch import Scratch, materialize

RECENT_DAYS = 28


def stock_by_product(
    lines: DataFrame, dim_product: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Sum on-hand stock over the SKUs each known product was sold under. Unmatched SKUs share a null key."""
    sku_products = materialize(lines.select("sku", "product_gid").dropna().distinct())
    sku_mapping = materialize(
        salted_join(sku_products, dim_product, "product_gid", "inner", spread_by="sku")
    )
    sku_stock = inventory.select("sku", "on_hand")
    stock = salted_join(
        sku_mapping, sku_stock, "sku", "inner", spread_by="product_gid"
    ).unionByName(
        sku_stock.join(sku_mapping.select("sku").distinct(), "sku", "left_anti"),
        allowMissingColumns=True,
    )
    return stock.groupBy("product_key", "title").agg(
        count("*").alias("sku_count"), F.sum("on_hand").alias("on_hand")
    )


def stock_cover(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each SKU's stock value and days of cover, based on sales in the 28 days up to the latest order.

    ``lines`` must include ``processed_at``, and a row with a null SKU for each order without lines.
    """
    daily = materialize(
        lines.groupBy("sku", order_day().alias("day")).agg(
            F.sum("quantity").alias("units")
        )
    )
    with_days_ago = daily.withColumn(
        "days_ago", datediff(daily.agg(F.max("day")).scalar(), "day")
    )
    sales = with_days_ago.groupBy("sku").agg(
        F.sum(when(col("days_ago") < RECENT_DAYS, col("units"))).alias("units_28d"),
        F.max("day").alias("last_sold_on"),
    )
    on_hand = col("on_hand")
    units = col("units_28d")
    usable_stock = when(on_hand < 0, 0).otherwise(on_hand).cast("double")
    return (
        inventory.join(sales, "sku", "left")
        .fillna(0, ["units_28d"])
        .select(
            "sku",
            "on_hand",
            (on_hand * col("unit_cost")).cast(MONEY_TOTAL).alias("stock_value"),
            "units_28d",
            "last_sold_on",
            when(units > 0, usable_stock * RECENT_DAYS / units).alias("days_of_cover"),
        )
    )


def priced_variants(variants: DataFrame, inventory: DataFrame) -> DataFrame:
    """Enrich materialized product variants with SKU cost, stock and the number of products that share the SKU."""
    product_counts = (
        variants.filter(col("sku") != "")
        .groupBy("sku")
        .agg(count_distinct("product_gid").alias("products_with_sku"))
    )
    per_sku = materialize(
        inventory.select("sku", "unit_cost", "on_hand").join(
            product_counts, "sku", "full"
        )
    )
    return salted_join(variants, per_sku, "sku", spread_by="product_gid").select(
        "product_gid",
        col("item_pos").alias("variant_pos"),
        "variant_gid",
        "sku",
        "list_price",
        "unit_cost",
        "on_hand",
        (col("list_price") - col("unit_cost")).cast(MONEY).alias("list_margin"),
        "products_with_sku",
    )


def product_families(
    products: DataFrame, variants: DataFrame, lines: DataFrame
) -> DataFrame:
    """Assign each product to a family: its connected component in the graph of shared SKUs, listed or sold."""
    products = products.select("product_gid")
    product_skus = variants.select("product_gid", "sku").unionByName(
        lines.select("product_gid", "sku")
    )
    with Scratch(products.sparkSession) as scratch:
        pairs = scratch.materialize(product_skus.filter(col("sku") != "").distinct())
        valid_pairs = scratch.materialize(
            salted_join(pairs, products, "product_gid", "left_semi", spread_by="sku")
        )
        # Linking a SKU's products to one anchor product yields the same components as linking every pair.
        anchors = scratch.materialize(
            valid_pairs.groupBy("sku").agg(F.min("product_gid").alias("anchor"))
        )
        edges = salted_join(valid_pairs, anchors, "sku", spread_by="product_gid")
        components = connected_components(
            edges.select(col("product_gid").alias("a"), col("anchor").alias("b"))
        )

        anchor_sku_counts = anchors.groupBy(col("anchor").alias("product_gid")).agg(
            count("*").alias("skus")
        )
        members = materialize(
            products.join(
                components.withColumnRenamed("node", "product_gid"),
                "product_gid",
                "left",
            )
            .join(anchor_sku_counts, "product_gid", "left")
            .select(
                "product_gid",
                coalesce("component", "product_gid").alias("component"),
                "skus",
            )
        )
    families = members.groupBy("component").agg(
        F.min("product_gid").alias("family_gid"),
        count("*").alias("family_size"),
        coalesce(F.sum("skus"), lit(0)).alias("family_skus"),
    )
    return salted_join(members, families, "component", spread_by="product_gid").drop(
        "component", "skus"
    )
