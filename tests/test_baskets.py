"""Tests for market basket analysis against brute-force implementations that enumerate every pair."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from orderlake.analytics import queries
from orderlake.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, Baskets, block_pairs
from orderlake.plain_sql import load_statements
from orderlake.session import create_local_dataframe
from tests.shop import line, order, raw, read_rows, collect_sorted_rows, write_snapshot
from tests.sql_check import run_sql


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def shop(request, spark, large_table_spark, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return spark, str(data_dir / "sf0.001")
    rng = random.Random(5)
    small = [
        [
            rng.choice([0, 0, None, rng.randint(1, 6), rng.randint(1, 150)])
            for _ in range(n % 7)
        ]
        for n in range(200)
    ]
    large = [
        [0, 1, 2, 3, *rng.sample(range(150), MAX_SMALL_BASKET_SIZE + n // 2 * 5)]
        for n in range(7)
    ]
    baskets = [
        *small,
        *large,
        large[0],
        large[0],
        large[-1],
        list(range(500, 560)),
        [700],
    ]
    orders = [
        order(n, lines=[line(f"{n}-{i}", item) for i, item in enumerate(items)])
        for n, items in enumerate(baskets)
    ]
    return large_table_spark, write_snapshot(
        tmp_path_factory.mktemp("baskets"), raw_orders=map(raw, orders)
    )


@pytest.fixture(scope="module")
def baskets(shop) -> list[set]:
    products_by_order = defaultdict(set)
    for row in run_sql(load_statements()["stg_order_items"], shop[1]).to_pylist():
        if row["product_gid"] is not None:
            products_by_order[row["order_gid"]].add(row["product_gid"])
    return list(products_by_order.values())


def test_basket_pairs_match_brute_force(shop, baskets):
    counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert collect_sorted_rows(queries.basket_pairs(*shop)) == [
        (
            a,
            b,
            n,
            counts[a],
            counts[b],
            n / counts[a],
            n / counts[b],
            n * len(baskets) / (counts[a] * counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]


def test_frequent_bundles_match_brute_force(shop, baskets):
    def mine_itemsets(bundle, transactions):
        for item in sorted(
            {
                item
                for basket in transactions
                for item in basket
                if not bundle or item > bundle[-1]
            }
        ):
            supporting_baskets = [basket for basket in transactions if item in basket]
            if len(supporting_baskets) >= 5:
                yield [*bundle, item], len(supporting_baskets)
                yield from mine_itemsets([*bundle, item], supporting_baskets)

    order_count = len(read_rows(shop[1], "raw_orders"))
    expected = sorted(
        (",".join(bundle), len(bundle), n, n / order_count)
        for bundle, n in mine_itemsets([], baskets)
        if len(bundle) > 1
    )
    assert max(size for _, size, _, _ in expected) >= 3
    assert collect_sorted_rows(queries.frequent_bundles(*shop)) == expected


def test_copurchase_rank_matches_reference_pagerank(shop, baskets):
    graph = defaultdict(Counter)
    for basket in baskets:
        for a, b in permutations(basket, 2):
            graph[a][b] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(10):
        scores = {
            a: 0.15 / len(graph)
            + 0.85
            * sum(
                scores[b] * weight / graph[b].total() for b, weight in graph[a].items()
            )
            for a in graph
        }
    expected = [
        (a, len(graph[a]), pytest.approx(scores[a], rel=1e-10)) for a in sorted(graph)
    ]
    assert collect_sorted_rows(queries.copurchase_rank(*shop)) == expected


def test_huge_basket_is_not_exploded_into_pairs(spark):
    """Enumerating the basket's five billion pairs would not finish in a reasonable time."""
    rows = [("huge", list(range(100_000))), ("small", [7, 8, 100_000])]
    miner = Baskets(
        create_local_dataframe(spark, rows, "basket string, items array<int>")
    )
    assert collect_sorted_rows(miner.shared_pairs(2)) == [(7, 8, 2)]
    assert collect_sorted_rows(
        miner.neighbour_counts().groupBy("neighbours").count()
    ) == [(2, 1), (99_999, 99_998), (100_000, 2)]


def test_large_baskets_are_deduplicated_before_pairing(spark):
    """Without deduplication, these baskets would generate 4.5 billion pairs."""
    baskets_df = spark.range(100_000).select(
        col("id").alias("basket"), sequence(lit(1), lit(300)).alias("items")
    )
    assert collect_sorted_rows(
        Baskets(baskets_df).shared_pairs(2).groupBy("baskets").count()
    ) == [(100_000, 300 * 299 // 2)]


def test_overlapping_large_baskets_spread_pairs_across_partitions(spark):
    rows = [("one", list(range(1300))), ("two", list(range(100, 1350)))]
    miner = Baskets(
        create_local_dataframe(spark, rows, "basket string, items array<int>")
    )
    counts_df = (
        block_pairs(miner.rows.filter("basket = 'two'"), "items")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in counts_df.collect()]
    assert sum(partition_sizes) == 1250 * 1249 // 2 and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)
    assert collect_sorted_rows(miner.shared_pairs(2).groupBy("baskets").count()) == [
        (2, 1200 * 1199 // 2)
    ]
    assert collect_sorted_rows(
        miner.neighbour_counts().groupBy("neighbours").count()
    ) == [(1249, 50), (1299, 100), (1349, 1200)]
