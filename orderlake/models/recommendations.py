"""Product recommendations based on clusters of co-purchased products (the ``taste`` column).

The probability that a customer buys a product next is modelled as the cluster's share of the customer's purchases
times the product's share of that cluster, smoothed with global popularity. Within a cluster, and across clusters the
customer has never bought from, the more popular product therefore always scores higher. The exact top products can
thus be found at the head of a few rankings, without cross joining customers with the whole catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_sub,
    desc,
    explode,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    sqrt,
    stack,
    struct,
    to_date,
    when,
    xxhash64,
)

from orderlake.models.history import with_days_from_cutoff
from orderlake.operators.components import connected_components
from orderlake.operators.salted_join import salted_join
from orderlake.operators.split_window import SplitWindow
from orderlake.plans.star import order_day
from orderlake.storage.scratch import Scratch, materialize

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
POPULARITY_WEIGHT = 2.0
_GLOBAL_RANKING_START = 1


def recommend_products(
    lines: DataFrame, products: DataFrame, count: int = 5, held_out_days: int = 0
) -> DataFrame:
    """Return each customer's top ``count`` products among those that only other customers have bought.

    The last ``held_out_days`` are excluded from training for evaluation. ``lines`` must have ``customer_gid`` and
    ``processed_at``, and include a row with a null product for each order without lines.
    """
    first_purchases = lines.groupBy("customer_gid", "product_gid").agg(
        F.min("processed_at").alias("first_bought_at"), F.max(order_day()).alias("day")
    )
    with Scratch(lines.sparkSession) as scratch:
        dated = with_days_from_cutoff(first_purchases, held_out_days, scratch).dropna()
        training = dated.filter(
            to_date("first_bought_at") <= date_sub("day", "day_no")
        ).drop("day", "day_no")
        purchases = scratch.materialize(
            salted_join(
                training,
                products.select("product_gid"),
                "product_gid",
                "left_semi",
                spread_by="customer_gid",
            )
        )
        catalogue = _rank_products(purchases, scratch)
        purchased_ranks = scratch.materialize(
            salted_join(
                purchases, catalogue, "product_gid", "inner", spread_by="customer_gid"
            ).select("customer_gid", "taste_place", "overall_place", "taste_start")
        )
        scored = _score_candidates(
            _candidates(purchased_ranks, catalogue, count, scratch)
        )
        score_window = Window.partitionBy("customer_gid").orderBy(
            desc("score"), "product_gid"
        )
        ranked = scored.withColumn("rank_no", row_number().over(score_window)).filter(
            col("rank_no") <= count
        )
        return materialize(
            ranked.select("customer_gid", "rank_no", "product_gid", "score")
        )


def _cluster_products(
    purchases: DataFrame, buyer_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Cluster products by linking each to its nearest neighbour (Sarfraz et al., CVPR 2019).

    Similarity measures how often, relative to chance, two products are consecutive first purchases of a customer.
    This yields one edge per purchase, even for a customer who has bought every product.
    """
    window = SplitWindow(
        purchases,
        ["first_bought_at", xxhash64("customer_gid", "product_gid"), "product_gid"],
        "customer_gid",
    )
    transitions = window.select(
        "product_gid", window.lag(col("product_gid")).alias("previous")
    ).dropna()
    both_directions = stack(
        lit(2), "product_gid", "previous", "previous", "product_gid"
    ).alias("a", "b")
    edges = scratch.materialize(
        transitions.select(both_directions).groupBy("a", "b").count()
    )
    weighted = salted_join(
        edges,
        buyer_counts.withColumnRenamed("product_gid", "b"),
        "b",
        "inner",
        spread_by="a",
    )
    similarity = col("count") / sqrt("buyers")
    return connected_components(
        weighted.groupBy("a").agg(max_by("b", struct(similarity, "b")).alias("b"))
    )


def _rank_products(purchases: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each purchased product with its cluster, and its share and popularity rank globally and in the cluster.

    All rankings share one position range: the global ranking starts at 1, and the cluster rankings follow in turn.
    """
    buyer_counts = scratch.materialize(
        purchases.groupBy("product_gid").agg(F.count("*").alias("buyers"))
    )
    clusters = _cluster_products(purchases, buyer_counts, scratch).withColumnRenamed(
        "node", "product_gid"
    )
    products = scratch.materialize(
        buyer_counts.join(clusters, "product_gid", "left").withColumn(
            "taste", coalesce("component", "product_gid")
        )
    )
    product_count, purchase_count = products.agg(F.count("*"), F.sum("buyers")).first()
    sort_keys = [-col("buyers"), "product_gid"]
    global_window = SplitWindow(products, sort_keys)
    cluster_window = SplitWindow(products, ["taste", *sort_keys])
    ranked = scratch.materialize(
        global_window.ranged(cluster_window.ranged(products)).select(
            "product_gid",
            "buyers",
            "taste",
            global_window.row_number().alias("overall_place"),
            (cluster_window.row_number() + product_count).alias("taste_place"),
        )
    )
    totals = ranked.groupBy("taste").agg(
        F.sum("buyers").alias("in_taste"), F.min("taste_place").alias("taste_start")
    )
    return scratch.materialize(
        salted_join(ranked, totals, "taste", spread_by="product_gid").withColumns(
            {
                "taste_share": col("buyers") / col("in_taste"),
                "overall_share": col("buyers") / lit(purchase_count),
            }
        )
    )


def _explode_rankings(products: DataFrame, *columns: str) -> DataFrame:
    """Emit a global and a cluster row per input row, with the ranking's ``start`` and the product's ``place`` in it."""
    ranks = stack(
        lit(2),
        lit(_GLOBAL_RANKING_START).cast("bigint"),
        "overall_place",
        "taste_start",
        "taste_place",
    )
    return products.select(*columns, ranks.alias("start", "place"))


def _candidates(
    purchased_ranks: DataFrame, catalogue: DataFrame, count: int, scratch: Scratch
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, globally and in each cluster they bought from.

    Candidates come from the gaps between purchased positions. The gap after the n-th purchased position is capped at
    the first n + ``count`` positions, so a ranking yields at most ``count`` rows regardless of the purchase count.
    """
    position, start = col("place"), col("start")
    ranking_window = Window.partitionBy("customer_gid", "start").orderBy("place")
    unbounded_window = ranking_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = _explode_rankings(purchased_ranks, "customer_gid").withColumns(
        {
            "owned_no": row_number().over(ranking_window),
            "next_place": lead("place").over(ranking_window),
            "bought": F.count(when(start != _GLOBAL_RANKING_START, 1)).over(
                unbounded_window
            ),
        }
    )

    def enumerate_gap(
        first: Column, next_purchased: Column, num_purchased_before: Column
    ) -> Column:
        last = least(next_purchased, start + num_purchased_before + count) - 1
        return when(first <= last, sequence(first, last)).otherwise(array())

    leading_gap = when(
        col("owned_no") == 1, enumerate_gap(start, position, lit(0))
    ).otherwise(array())
    gaps = concat(
        leading_gap, enumerate_gap(position + 1, col("next_place"), col("owned_no"))
    )
    candidates = scratch.materialize(
        numbered.select("customer_gid", "bought", "start", explode(gaps).alias("place"))
    )
    rankings = _explode_rankings(
        catalogue, "product_gid", "taste_share", "overall_share"
    )
    return salted_join(
        candidates, rankings, ["start", "place"], "inner", spread_by="customer_gid"
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    """Score and deduplicate candidates. A product in both rankings keeps the higher score, from its cluster."""
    score = col("bought") * col("taste_share") + POPULARITY_WEIGHT * col(
        "overall_share"
    )
    scores = candidates.select(
        "customer_gid", "product_gid", score.alias("score")
    ).repartition("customer_gid")
    return scores.groupBy("customer_gid", "product_gid").agg(
        F.max("score").alias("score")
    )
