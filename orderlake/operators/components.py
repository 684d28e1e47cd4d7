"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from orderlake.operators.salted_join import HotKeys, salted_join
from orderlake.storage.scratch import Scratch, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another node by an undirected edge ``a, b``.

    Each component is labelled with one of its node ids. In each iteration, every node is relabelled to the
    minimum-rank node among itself and its neighbours. The graph shrinks by a constant factor, so the number of
    iterations is logarithmic in the size of the largest component, regardless of its diameter.
    """
    with Scratch(input_edges.sparkSession) as scratch:
        edges = scratch.materialize(_distinct_edges(input_edges, "a", "b"))
        label_maps = []
        while not label_maps or not edges.isEmpty():
            # Use each seed twice: a hub adopts its minimum-rank label, then propagates it to all its neighbours.
            label_map = scratch.materialize(
                _find_min_rank_neighbours(edges, seed=len(label_maps) // 2)
            )
            label_maps.append(label_map)
            edges = scratch.materialize(_relabel_edges(edges, label_map))

        components = label_maps.pop()
        for label_map in reversed(label_maps):
            final_labels = scratch.materialize(components.toDF("name", "final_name"))
            joined = salted_join(label_map, final_labels, "name", spread_by="node")
            components = joined.select("node", coalesce("final_name", "name"))
        return materialize(components.toDF("node", "component"))


def _distinct_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    without_self_loops = edges.filter(col(src) != col(dst))
    return without_self_loops.select(
        least(src, dst).alias("a"), greatest(src, dst).alias("b")
    ).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("name")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(rank("a"), rank("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["name"].alias("name"))


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, opposite in (("a", "b"), ("b", "a")):
        labels = label_map.select(
            col("node").alias(endpoint), col("name").alias(f"new_{endpoint}")
        )
        relabelled = salted_join(
            relabelled,
            labels,
            endpoint,
            spread_by=opposite,
            hot_keys=HotKeys(edges, endpoint),
        )
    return _distinct_edges(relabelled, "new_a", "new_b")
