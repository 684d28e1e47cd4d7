"""Exact item co-occurrence in baskets, without enumerating every pair in a large basket."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    collect_list,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from orderlake.operators.frames import union_all
from orderlake.operators.salted_join import HotKeys, salted_join
from orderlake.session import parallelism
from orderlake.storage.scratch import Scratch, materialize

# Baskets up to this size are expanded into pairs within their partition, which is constant work per row.
MAX_SMALL_BASKET_SIZE = 16
# Longer item arrays are split into blocks of this size, and the block pairs are distributed across tasks.
BLOCK_ITEMS = 256


class Baskets:
    """Co-occurrence queries over rows with a unique ``basket`` id and its sorted, distinct ``items``.

    Identical baskets are deduplicated and weighted by ``copies``. Baskets larger than ``MAX_SMALL_BASKET_SIZE`` are
    not fully expanded into pairs: each item has a *primary basket* (``home``), the largest such basket containing it,
    and is excluded from pair generation there. Co-occurrence in that basket is looked up for candidate pairs only.
    A single huge order is the primary basket of all its items, so its cost is linear in its size.
    """

    def __init__(self, baskets: DataFrame):
        self._spark = baskets.sparkSession
        self.rows = materialize(_deduplicate_baskets(baskets))
        self._small = self.rows.filter(F.col("size").between(2, MAX_SMALL_BASKET_SIZE))
        self._large = self.rows.filter(F.col("size") > MAX_SMALL_BASKET_SIZE)

    def count(self, min_size: int = 0) -> int:
        return (
            self.rows.filter(F.col("size") >= min_size).agg(F.sum("copies")).first()[0]
            or 0
        )

    def shared_pairs(self, min_support: int) -> DataFrame:
        """Return materialized ``a, b, baskets`` for items a < b sharing at least ``min_support`` (2 or more) baskets.

        Of the baskets containing a pair, only the largest can be the primary basket of either item. The pair is
        generated from all the others, so it only needs to be looked up in the smaller of the two primary baskets.
        """
        if min_support < 2:
            raise ValueError(
                "pairs that share just one basket are all pairs of every basket"
            )
        with Scratch(self._spark) as scratch:
            return materialize(self._shared_pairs(min_support, scratch))

    def _shared_pairs(self, min_support: int, scratch: Scratch) -> DataFrame:
        primaries = self._homes(scratch)
        secondary_items = scratch.materialize(self._visitors(primaries, self._large))
        pairs = _small_basket_pairs(self._small).unionByName(
            block_pairs(secondary_items, "visitors")
        )
        counts = scratch.materialize(
            _count_baskets(pairs, "a", "b").filter(F.col("baskets") >= min_support - 1)
        )

        joined = counts
        for side, other_side in (("a", "b"), ("b", "a")):
            primary = primaries.select(
                F.col("item").alias(side), F.col("home").alias(f"home_{side}")
            )
            joined = salted_join(
                joined,
                primary,
                side,
                "inner",
                spread_by=other_side,
                hot_keys=HotKeys(counts, side),
            )
        lookups = joined.select(
            "a",
            "b",
            least("home_a", "home_b")["basket"].alias("basket"),
            when(F.col("home_a") <= F.col("home_b"), F.col("b"))
            .otherwise(F.col("a"))
            .alias("item"),
        )
        in_primary = lookups.join(
            _members(self._large), ["basket", "item"], "left_semi"
        )
        combined = counts.unionByName(
            in_primary.select("a", "b", lit(1).alias("baskets"))
        )
        return (
            combined.groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_support)
        )

    def with_item_counts(self, pairs: DataFrame) -> DataFrame:
        """Add ``a_baskets`` and ``b_baskets``, the basket count of each item, to materialized ``pairs``."""
        counts = materialize(_count_baskets(_members(self.rows), "item"))
        joined = pairs
        for side, other_side in (("a", "b"), ("b", "a")):
            support = counts.toDF(side, f"{side}_baskets")
            joined = salted_join(
                joined,
                support,
                side,
                "inner",
                spread_by=other_side,
                hot_keys=HotKeys(pairs, side),
            )
        return joined

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return ``items, baskets`` for every itemset of size 2 or more found in at least ``min_support`` baskets.

        Itemsets are extended level by level along frequent pairs only, from the less to the more frequent item, so a
        best seller that co-occurs with everything generates almost no extensions. MLlib's FP-growth is unsuitable
        because it fails on a basket with a few hundred frequent items.
        """
        pairs = self.with_item_counts(self.shared_pairs(min_support))
        keys = [
            struct(F.col(f"{side}_baskets").alias("baskets"), F.col(side).alias("item"))
            for side in "ab"
        ]
        edges = materialize(
            pairs.select(
                least(*keys)["item"].alias("last"),
                greatest(*keys)["item"].alias("item"),
            )
        )
        itemsets = [pairs.select(array("a", "b").alias("items"), "baskets")]

        def extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
            prefixes = occurrences.withColumn("last", element_at("items", -1))
            candidates = salted_join(
                prefixes, edges, "last", "inner", spread_by="basket"
            )
            valid = candidates.join(
                _members(self.rows.filter(F.col("size") >= size)),
                ["basket", "item"],
                "left_semi",
            )
            return valid.select(
                "basket", "copies", array_append("items", F.col("item")).alias("items")
            )

        with Scratch(self._spark) as scratch:
            size = 3
            singletons = _members(self.rows.filter(F.col("size") >= size)).withColumn(
                "items", array("item")
            )
            occurrences = extend_itemsets(singletons.drop("item"), size)
            while True:
                occurrences = scratch.materialize(
                    extend_itemsets(scratch.materialize(occurrences), size)
                )
                frequent = materialize(
                    _count_baskets(occurrences, "items").filter(
                        F.col("baskets") >= min_support
                    )
                )
                if frequent.isEmpty():
                    return union_all(itemsets).withColumn("items", sort_array("items"))
                itemsets.append(frequent)
                occurrences = salted_join(
                    occurrences, frequent, "items", "left_semi", spread_by="basket"
                )
                size += 1

    def neighbour_counts(self) -> DataFrame:
        """Return ``item, neighbours``, the number of distinct co-occurring items, omitting items with none."""
        with Scratch(self._spark) as scratch:
            primaries = self._homes(scratch)
            unique_large = self._large.filter(~F.col("is_repeat"))
            baskets = self._visitors(primaries, unique_large).join(
                unique_large.select("basket", "items"), "basket"
            )
            split = scratch.materialize(
                baskets.withColumn("items", array_except("items", "visitors"))
            )
            secondary_pairs = block_pairs(split, "visitors")
            cross_pairs = block_pairs(split, "visitors", "items")
            pairs = [_small_basket_pairs(self._small), secondary_pairs, cross_pairs]
            distinct_pairs = scratch.materialize(
                union_all(pairs).select("a", "b").distinct()
            )

            # Neighbours in the primary basket are counted from its size. Subtract their pairs to avoid double counting.
            deltas = [
                primaries.select("item", (F.col("home.size") - 1).alias("change"))
            ]
            members = _members(self._large).select(
                "basket", F.col("item").alias("other")
            )
            for edges in (
                distinct_pairs.toDF("item", "other"),
                distinct_pairs.toDF("other", "item"),
            ):
                joined = salted_join(
                    edges,
                    primaries.select("item", "home.basket"),
                    "item",
                    "inner",
                    spread_by="other",
                )
                overlap = joined.join(members, ["basket", "other"], "left_semi")
                deltas += [
                    rows.select("item", lit(n).alias("change"))
                    for rows, n in ((edges, 1), (overlap, -1))
                ]
            return materialize(
                union_all(deltas)
                .groupBy("item")
                .agg(F.sum("change").alias("neighbours"))
            )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return ``item, score`` from PageRank over the items, with edges weighted by the number of shared baskets.

        The edges are never built. Each item contributes its score per unit of edge weight to all its baskets and
        receives the other members' contributions, so an iteration is linear in the number of basket members.
        """
        weighted_degree = F.sum(F.col("copies") * (F.col("size") - 1)).alias("weight")
        with Scratch(self._spark) as scratch:
            members = scratch.materialize(_members(self.rows.filter(F.col("size") > 1)))
            hot_items = HotKeys(members, "item")
            weights = scratch.materialize(members.groupBy("item").agg(weighted_degree))
            uniform_score = 1 / max(weights.count(), 1)
            scores = weights.withColumn("score", lit(uniform_score))
            for _ in range(iterations):
                contribs = scratch.materialize(
                    scores.select(
                        "item", (F.col("score") / F.col("weight")).alias("offer")
                    )
                )
                joined = salted_join(
                    members,
                    contribs,
                    "item",
                    "inner",
                    spread_by="basket",
                    hot_keys=hot_items,
                )
                received = F.col("copies") * (
                    F.sum("offer").over(Window.partitionBy("basket")) - F.col("offer")
                )
                scores = (
                    joined.withColumn("received", received)
                    .groupBy("item")
                    .agg(
                        weighted_degree,
                        (
                            (1 - damping) * uniform_score + damping * F.sum("received")
                        ).alias("score"),
                    )
                )
            return materialize(scores.select("item", "score"))

    def _homes(self, scratch: Scratch) -> DataFrame:
        largest_basket = F.max(struct("size", "basket")).alias("home")
        return scratch.materialize(
            _members(self._large).groupBy("item").agg(largest_basket)
        )

    def _visitors(self, primaries: DataFrame, large_baskets: DataFrame) -> DataFrame:
        """Return each large basket's secondary items (``visitors``): those with a different primary basket."""
        items = salted_join(
            _members(large_baskets), primaries, "item", "inner", spread_by="basket"
        )
        secondary = items.filter(F.col("basket") != F.col("home.basket")).repartition(
            parallelism(self._spark), "basket"
        )
        return secondary.groupBy("basket", "copies").agg(
            sort_array(collect_list("item")).alias("visitors")
        )


def block_pairs(
    baskets: DataFrame, items: str, other_items: str | None = None
) -> DataFrame:
    """Return ``copies, a, b`` with a < b for each basket's pairs within one sorted array or across two disjoint ones.

    Each block pair expands into at most ``BLOCK_ITEMS`` squared rows, regardless of the array lengths.
    """
    num_tasks = parallelism(baskets.sparkSession)

    def split(col: str, other_col: str, side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            ceil(F.size(name) / BLOCK_ITEMS).cast("int") for name in (col, other_col)
        )
        blocks = transform(
            sequence(lit(0), num_blocks - 1),
            lambda n: F.slice(col, n * BLOCK_ITEMS + 1, BLOCK_ITEMS),
        )
        rows = baskets.filter((num_blocks > 0) & (num_other_blocks > 0)).select(
            "basket",
            "copies",
            num_other_blocks.alias("partners"),
            posexplode(blocks).alias(side, f"{side}_items"),
        )
        other_block_index = explode(sequence(lit(0), F.col("partners") - 1))
        return (
            rows.repartition(num_tasks, "basket", side)
            .withColumn(other_side, other_block_index)
            .drop("partners")
        )

    join_key = ["basket", "copies", "left", "right"]
    sides = split(items, other_items or items, "left", "right"), split(
        other_items or items, items, "right", "left"
    )
    block_filter = "true" if other_items else "left <= right"
    left, right = (
        side.filter(block_filter).repartition(num_tasks, *join_key) for side in sides
    )
    pairs = (
        left.join(right, join_key)
        .withColumn("x", explode("left_items"))
        .withColumn("y", explode("right_items"))
    )
    return pairs.filter("true" if other_items else "x < y").select(
        "copies", least("x", "y").alias("a"), greatest("x", "y").alias("b")
    )


def _small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    items = small_baskets.select(
        "copies", "items", posexplode("items").alias("position", "a")
    )
    return items.select(
        "copies",
        "a",
        explode(F.slice("items", F.col("position") + 2, F.size("items"))).alias("b"),
    )


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets. Duplicates of a large basket get a second row, so a primary basket always has one copy."""
    distinct = (
        baskets.groupBy("items")
        .agg(
            F.max("basket").alias("last"),
            F.min("basket").alias("first"),
            F.count("*").alias("all"),
        )
        .withColumn("size", F.size("items"))
    )
    num_duplicates = when(
        F.col("size") > MAX_SMALL_BASKET_SIZE, F.col("all") - 1
    ).otherwise(0)
    parts = stack(
        lit(2),
        "last",
        F.col("all") - num_duplicates,
        lit(False),
        "first",
        num_duplicates,
        lit(True),
    )
    return distinct.select(
        "items", "size", parts.alias("basket", "copies", "is_repeat")
    ).filter(F.col("copies") > 0)


def _members(baskets: DataFrame) -> DataFrame:
    return baskets.select("basket", "size", "copies", explode("items").alias("item"))


def _count_baskets(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.sum("copies").alias("baskets"))
