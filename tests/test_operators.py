"""Compare operators with plain Spark or Python on skewed data, where one key has at least a third of the rows."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from orderlake.operators import key_filter
from orderlake.operators.components import connected_components
from orderlake.operators.latest import (
    latest_per_key,
    bloom_semi_join,
    bloom_anti_join,
    upsert,
    drop_older_versions,
    classify_upsert_actions,
)
from orderlake.operators.salted_join import salted_join
from orderlake.operators.split_window import SplitWindow
from orderlake.session import configure, create_local_dataframe
from orderlake.storage.scratch import Scratch, materialize
from tests.shop import parse_utc, collect_sorted_rows
from tests.shuffles import capture_shuffle_metrics


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcast joins and AQE disabled so partition skew is observable."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", None, "", f"é{rng.randint(1, 50)}"]),
            rng.choice(
                [
                    None,
                    parse_utc("2026-01-01"),
                    parse_utc("2026-01-01")
                    + timedelta(microseconds=rng.randint(1, 999)),
                ]
            ),
            rng.choice([None, Decimal(rng.randint(-999, 9999)) / 100]),
        )
        for row_id in range(6000)
    ]
    return materialize(
        create_local_dataframe(
            cluster, rows, "id bigint, key string, time timestamp, amount decimal(12,2)"
        )
    )


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_split_window_matches_native_window(skewed, partition_by):
    split_window = SplitWindow(skewed, ["time", "id"], partition_by)
    native_window = Window.partitionBy(partition_by or lit(0)).orderBy("time", "id")
    actual_df = split_window.select(
        "id",
        split_window.row_number(),
        split_window.running_sum(col("amount")),
        split_window.lag(col("amount")),
        split_window.lead(col("time")),
    )
    expected_df = skewed.select(
        "id",
        row_number().over(native_window),
        coalesce(F.sum("amount").over(native_window), lit(0)),
        lag("amount").over(native_window),
        lead("time").over(native_window),
    )
    assert collect_sorted_rows(actual_df.toDF(*"abcde")) == collect_sorted_rows(
        expected_df.toDF(*"abcde")
    )


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_split_window_distributes_hot_key_in_one_shuffle(skewed, partition_by, capsys):
    split_window = SplitWindow(skewed, ["time", "id"], partition_by)
    numbered_df = split_window.select(
        split_window.row_number().alias("number"),
        split_window.lead(col("id")).alias("next"),
    )
    assert largest_partition_share(numbered_df) < 0.2
    numbered_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_split_window_shares_shuffle_with_group_join(cluster, skewed, capsys):
    group_rows = [
        ("hot", 1),
        (None, 2),
        ("", 3),
        ("unused", 4),
        *((f"é{number}", number) for number in range(5, 45)),
    ]
    groups_df = create_local_dataframe(cluster, group_rows, "key string, value int")
    split_window = SplitWindow(skewed, ["time", "id"], "key")
    joined_df = split_window.joined(groups_df).select(
        "id", "value", split_window.row_number().alias("number")
    )
    number = (
        row_number()
        .over(Window.partitionBy("key").orderBy("time", "id"))
        .alias("number")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(groups_df, "key", "left").select("id", "value", number)
    )
    assert largest_partition_share(joined_df) < 0.2
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("size", [0, 1, 16, 17])
def test_split_window_row_number_on_small_tables(spark, size):
    descending_window = SplitWindow(spark.range(size), [-col("id")])
    numbered_df = descending_window.select(
        "*", descending_window.row_number().alias("number")
    )
    assert collect_sorted_rows(numbered_df) == [
        (row_id, size - row_id) for row_id in range(size)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(cluster, skewed, how):
    right_df = create_local_dataframe(
        cluster,
        [("hot", 1), ("hot", 2), (None, 3), ("é7", 4), ("unused", 5)],
        "key string, value int",
    )
    assert collect_sorted_rows(
        salted_join(skewed, right_df, "key", how, spread_by="id")
    ) == collect_sorted_rows(skewed.join(right_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys(cluster, skewed):
    right_df = create_local_dataframe(cluster, [("hot", 1)], "key string, value int")
    assert largest_partition_share(skewed.join(right_df, "key", "left")) > 0.35
    assert (
        largest_partition_share(salted_join(skewed, right_df, "key", spread_by="id"))
        < 0.2
    )


def test_salted_join_handles_right_side_skew(cluster, skewed):
    left_df = create_local_dataframe(
        cluster, [("hot", 1), ("hot", 2), ("", 3)], "key string, value int"
    )
    joined_df = salted_join(
        left_df, skewed, "key", "inner", spread_by="value", spread_other_by="id"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(skewed, "key")
    )
    assert largest_partition_share(joined_df) < 0.2


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [("a", 1, "old"), ("a", 2, None), (None, None, "only")]
    df = create_local_dataframe(spark, versions, "key string, seq int, value string")
    latest_df = latest_per_key(df, ["key"], ["seq"], versions=count("*"))
    assert collect_sorted_rows(latest_df) == [
        (None, None, "only", 1),
        ("a", 2, None, 2),
    ]


def test_upsert_merges_rows_and_classifies_actions(spark):
    target_df = create_local_dataframe(
        spark, [("a", 1), ("b", 1)], "key string, value int"
    )
    changes_df = create_local_dataframe(
        spark, [("b", None), ("B", 2)], "key string, value int"
    )
    assert collect_sorted_rows(upsert(target_df, changes_df, ["key"])) == [
        ("B", 2),
        ("a", 1),
        ("b", None),
    ]
    assert collect_sorted_rows(
        classify_upsert_actions(target_df, changes_df, "key")
    ) == [("B", "inserted"), ("a", "kept"), ("b", "replaced")]


@pytest.mark.parametrize("words", [1, 64, key_filter.FILTER_WORDS])
def test_saturated_bloom_filter_does_not_affect_results(cluster, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = create_local_dataframe(
        cluster,
        enumerate([*range(3000), *range(0, 3000, 5), None, None]),
        "seq int, key int",
    )
    keys_df = create_local_dataframe(
        cluster, [(key,) for key in [*range(0, 4000, 3), 3, None]], "key int"
    )
    for right_df in (keys_df, keys_df.withColumn("key", col("key").cast("bigint"))):
        assert collect_sorted_rows(
            bloom_anti_join(df, right_df, ["key"])
        ) == collect_sorted_rows(df.join(right_df, "key", "left_anti"))
        assert collect_sorted_rows(
            bloom_semi_join(df, right_df, ["key"])
        ) == collect_sorted_rows(df.join(right_df, "key", "left_semi"))
    assert collect_sorted_rows(
        drop_older_versions(df, ["key"], ["seq"])
    ) == collect_sorted_rows(latest_per_key(df, ["key"], ["seq"]))


@pytest.mark.parametrize(
    "session_name, words, key_type",
    [
        ("small_broadcast_spark", 1, "int"),
        ("small_broadcast_spark", 64, "int"),
        ("small_broadcast_spark", 64, "bigint"),
        ("small_broadcast_spark", key_filter.FILTER_WORDS, "int"),
        ("large_table_spark", 64, "int"),
    ],
)
def test_materializing_bloom_false_positives_does_not_affect_results(
    request, monkeypatch, session_name, words, key_type
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    session = request.getfixturevalue(session_name)
    df = create_local_dataframe(
        session,
        enumerate([*range(900), *range(0, 900, 5), None, None]),
        "seq int, key int",
    )
    keys_df = create_local_dataframe(
        session, [(key,) for key in [*range(0, 4000, 3), 3, None]], f"key {key_type}"
    )
    with Scratch(session) as scratch:
        unmatched_rows = collect_sorted_rows(
            bloom_anti_join(df, keys_df, ["key"], scratch=scratch), "key", "seq"
        )
    assert unmatched_rows == collect_sorted_rows(
        df.join(keys_df, "key", "left_anti"), "key", "seq"
    )


def test_deduplication_shuffles_full_rows_only_for_ties_when_all_keys_repeat(
    large_table_spark,
):
    key_seq_pairs = [
        *((key, seq) for key in range(60) for seq in (None, 1, 2)),
        (0, 2),
        (1, 1),
        (None, 1),
        (None, 2),
        (60, None),
        (60, None),
    ]
    # Use synthetic random payloads so compression does not hide the shuffle size.
    versions = [
        (*pair, random.Random(str(pair)).randbytes(5_000).hex())
        for pair in key_seq_pairs
    ]
    df = materialize(
        create_local_dataframe(
            large_table_spark, versions, "key int, seq int, value string"
        )
    )
    with capture_shuffle_metrics(large_table_spark) as shuffle_metrics:
        actual_rows = collect_sorted_rows(drop_older_versions(df, ["key"], ["seq"]))
    assert len(actual_rows) == 62 and actual_rows == collect_sorted_rows(
        latest_per_key(df, ["key"], ["seq"])
    )
    assert 0 < shuffle_metrics.size < 0.2 * sum(len(value) for *_, value in actual_rows)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(120)]
    star_edges = [(n, 1500) for n in range(1000, 2000)]
    corner_case_edges = [(-1, -2), (-2, -1), (-2, -3), (-3, -1), (-9, -9), (-8, None)]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_dataframe(
            spark, chain_edges + star_edges + corner_case_edges, "a int, b int"
        )
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2, -3},
        set(range(121)),
        set(range(1000, 2000)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
