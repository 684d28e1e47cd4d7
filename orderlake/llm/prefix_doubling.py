"""Generalized suffix array and longest common prefix (LCP) construction using only DataFrame operations."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    inline,
    lag,
    last,
    lead,
    lit,
    rank,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from orderlake.operators.frames import union_all
from orderlake.operators.salted_join import salted_join
from orderlake.operators.split_window import SplitWindow
from orderlake.session import parallelism
from orderlake.storage.scratch import Scratch


def suffix_array(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the zero-based ``rank`` of the suffix starting at each ``sequence, offset, symbol`` row.

    A suffix stops at the end of its sequence and sorts before any longer suffix it is a prefix of. Ties are broken by
    sequence. Suffixes with the same first ``2 ** k`` symbols form a bucket, identified by its lowest rank and stored in
    ``buckets[k]``. Each iteration splits the buckets by the bucket of the suffix ``2 ** k`` positions later. A sequence
    is excluded from further iterations once all its suffixes have unique ranks, so the working set shrinks. The number
    of iterations is logarithmic in the length of the longest repeat.
    """
    sequence_window = Window.partitionBy("sequence")
    materialized = scratch.materialize(symbols)
    max_size = materialized.count()
    rows_per_task = max(1, max_size // parallelism(symbols.sparkSession))
    unsorted = materialized.withColumnRenamed("symbol", "ahead").withColumns(
        {
            "rank": lit(0).cast("long"),
            "size": lit(max_size).cast("long"),
            "buckets": array().cast("array<long>"),
        }
    )
    finished = []
    for step in count():
        ranked = _split_small_buckets(unsorted.filter(col("size") <= rows_per_task))
        if max_size > rows_per_task:
            ranked = ranked.unionByName(
                _split_large_buckets(
                    unsorted.filter(col("size") > rows_per_task), scratch
                )
            )
        lead_rank = lead("rank", 2**step).over(sequence_window.orderBy("offset"))
        refined = scratch.materialize(
            ranked.withColumns(
                {
                    "buckets": array_append("buckets", col("rank")),
                    "ahead": struct(
                        lead_rank.alias("bucket"),
                        when(lead_rank.isNull(), col("sequence")).alias("end_of"),
                    ),
                    "has_ties": F.max("size").over(sequence_window) > 1,
                }
            )
        )
        finished.append(
            refined.filter("not has_ties").drop("ahead", "size", "has_ties")
        )
        unsorted = refined.filter("has_ties").drop("has_ties")
        max_size = unsorted.agg(F.max("size")).first()[0]
        if max_size is None:
            return scratch.materialize(union_all(finished))


def common_prefixes(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each suffix's ``rank`` and its LCP length (``common``) with the previous rank, omitting zero lengths.

    If both suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting at that
    symbol. Only the remaining (irreducible) pairs are compared, and their LCP lengths sum to O(n log n)
    (Karkkainen, Manzini and Puglisi, CPM 2009).
    """
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    columns = ("sequence", "offset", "buckets", "before")
    current = suffixes.withColumn(
        "before", lag(col("buckets")[0]).over(offset_window)
    ).select("rank", *columns)
    previous = current.select(
        (col("rank") + 1).alias("rank"), struct(*columns).alias("other")
    )
    n_shared = array_size(
        F.filter(
            zip_with("buckets", "other.buckets", lambda a, b: a == b),
            lambda equal: equal,
        )
    )
    pairs = scratch.materialize(
        current.join(previous, "rank", "left").select(
            "rank",
            "sequence",
            "offset",
            struct("other.sequence", "other.offset").alias("other"),
            coalesce(n_shared, lit(0)).alias("shared_buckets"),
            coalesce(col("before") == col("other.before"), lit(False)).alias(
                "is_implied"
            ),
        )
    )
    irreducible_lcps = _compute_lcp_lengths(
        pairs.filter("shared_buckets > 1 and not is_implied"), suffixes
    )
    prefix_end = when(
        ~col("is_implied"), col("offset") + coalesce("length", "shared_buckets")
    )
    lcp_length = (
        (last(prefix_end, ignorenulls=True).over(offset_window) - col("offset"))
        .cast("int")
        .alias("common")
    )
    return (
        pairs.join(irreducible_lcps, "rank", "left")
        .select("rank", lcp_length)
        .filter("common > 0")
    )


def _compute_lcp_lengths(pairs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return the ``rank`` and LCP ``length`` of each pair. The length is always less than ``2 ** shared_buckets``."""
    suffix_starts = inline(array(struct("sequence", "offset"), "other"))
    upper_bound = F.pow(2, "shared_buckets").cast("int").alias("bound")
    requests = (
        pairs.select("rank", upper_bound, suffix_starts)
        .groupBy("sequence")
        .agg(collect_list(struct("rank", "offset", "bound")).alias("requests"))
    )
    ordered_symbols = sort_array(
        collect_list(struct("offset", col("buckets")[0].alias("symbol")))
    )
    sequences = suffixes.groupBy("sequence").agg(
        ordered_symbols["symbol"].alias("symbols")
    )
    prefixes = requests.join(sequences, "sequence").select(
        inline(
            transform(
                "requests",
                lambda request: struct(
                    request["rank"].alias("rank"),
                    F.slice("symbols", request["offset"] + 1, request["bound"]).alias(
                        "prefix"
                    ),
                ),
            )
        )
    )
    matches = zip_with(F.min("prefix"), F.max("prefix"), lambda a, b: a.eqNullSafe(b))
    return prefixes.groupBy("rank").agg(
        (array_position(array_append(matches, False), False) - 1).alias("length")
    )


def _split_small_buckets(suffixes: DataFrame) -> DataFrame:
    """Increase each suffix's rank by the number of suffixes in its bucket with a smaller ``ahead`` value."""
    bucket_window = Window.partitionBy("rank").orderBy("ahead")
    ties_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank_offset = rank().over(bucket_window) - 1
    return suffixes.withColumns(
        {"rank": col("rank") + rank_offset, "size": F.count("*").over(ties_window)}
    )


def _split_large_buckets(suffixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Re-rank skewed buckets that are too large for one task, using a distributed running sum of sub-bucket sizes."""
    sub_buckets = scratch.materialize(
        suffixes.groupBy("rank", "ahead").agg(F.count("*").alias("size"))
    )
    bucket_window = SplitWindow(sub_buckets, ["ahead"], partition_by="rank")
    rank_offset = bucket_window.running_sum(col("size")) - col("size")
    rank_updates = bucket_window.select(
        "rank", "ahead", "size", rank_offset.alias("up")
    )
    joined = salted_join(
        suffixes.drop("size"), rank_updates, ["rank", "ahead"], spread_by="sequence"
    )
    return joined.withColumn("rank", col("rank") + col("up")).drop("up")
