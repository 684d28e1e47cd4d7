"""Unit cost prediction using a cost-to-price ratio adjusted for shop, product type and vendor effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from orderlake.analytics.margin import DEFAULT_COST_RATIO
from orderlake.operators.latest import latest_per_key
from orderlake.operators.salted_join import salted_join
from orderlake.storage.scratch import Scratch, materialize

FOLDS = 5
# Shrink each group effect towards 0, as if the group had this many extra SKUs with no effect.
SHRINKAGE = 2


def predict_unit_costs(
    lines: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return ``avg_price``, the ERP's ``known_cost`` and a ``predicted_cost`` for each priced SKU.

    Predictions are out-of-fold: each fold's effects are fitted on the other folds only. A SKU's own cost never leaks
    into its prediction, so the error on known costs is a fair estimate of the error on unknown ones.
    Effects are medians of the cost-to-price ratio and are robust to outliers, so every known cost is used as a label,
    including zero and negative ones. The ratio is undefined only for SKUs without a positive price.
    """
    with Scratch(lines.sparkSession) as scratch:
        features = _build_sku_features(lines, products, scratch).join(
            costs.select("sku", "unit_cost"), "sku", "left"
        )
        # One row per SKU and model, with a label unless the SKU is in the model's held-out fold.
        is_training = (col("model") != col("fold")) & (col("avg_price") > 0)
        examples = features.withColumn(
            "model", explode(lit(list(range(FOLDS))))
        ).withColumns(
            {
                "label": when(is_training, col("unit_cost") / col("avg_price")),
                "ratio": lit(float(DEFAULT_COST_RATIO)),
            }
        )
        for key in (["model"], ["model", "product_type"], ["model", "vendor"]):
            examples = _apply_group_effect(key, scratch.materialize(examples), scratch)
        predicted_cost = greatest("avg_price", lit(0.0)) * greatest("ratio", lit(0.0))
        return materialize(
            examples.filter(col("model") == col("fold")).select(
                "sku",
                "avg_price",
                col("unit_cost").alias("known_cost"),
                predicted_cost.alias("predicted_cost"),
            )
        )


def _build_sku_features(
    lines: DataFrame, products: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each SKU's mean price, its fold, and the attributes of the known product it was most often sold as."""
    priced = lines.filter(col("sku") != "").dropna(subset="unit_price")
    sales = priced.groupBy("sku", "product_gid").agg(
        count("*").alias("lines"), F.sum("unit_price").alias("prices")
    )
    attributes = products.select(
        "product_gid", "product_type", "vendor", lit(True).alias("known")
    )
    enriched = salted_join(
        scratch.materialize(sales), attributes, "product_gid", spread_by="sku"
    )
    skus = latest_per_key(
        enriched,
        ["sku"],
        ["known", "lines", "product_gid"],
        avg_price=F.sum("prices").cast("double") / F.sum("lines"),
    )
    fold = pmod(xxhash64("sku"), lit(FOLDS)).cast("int")
    return skus.select(
        "sku", "avg_price", "product_type", "vendor", fold.alias("fold")
    ).fillna("")


def _apply_group_effect(
    key: list[str], examples: DataFrame, scratch: Scratch
) -> DataFrame:
    """Adjust each ``ratio`` by its group's median residual, shrunk towards zero."""
    median_residual = percentile_approx(col("label") - col("ratio"), 0.5)
    label_count = count("label")
    effect = coalesce(
        median_residual * label_count / (label_count + SHRINKAGE), lit(0.0)
    ).alias("step")
    joined = salted_join(
        examples,
        scratch.materialize(examples.groupBy(*key).agg(effect)),
        key,
        spread_by="sku",
    )
    return joined.withColumn("ratio", col("ratio") + col("step")).drop("step")
