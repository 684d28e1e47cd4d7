"""Last-write-wins deduplication and upserts.

Wide rows are kept out of the shuffle at the cost of extra scans. Rows with little more than their key do not
benefit: pass ``narrow`` to scan and shuffle them once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from orderlake.operators.key_filter import split_by_bloom_filter
from orderlake.operators.salted_join import fits_broadcast
from orderlake.storage.scratch import Scratch


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    **summaries: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any named aggregates over all rows of the key.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    aggregates = [summary.alias(name) for name, summary in summaries.items()]
    return (
        rows.groupBy(*key)
        .agg(latest_row, *aggregates)
        .select(*key, "_winner.*", *summaries)
    )


def drop_older_versions(
    stored: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    narrow: bool = False,
    scratch: Scratch | None = None
) -> DataFrame:
    """Deduplicate stored rows like ``latest_per_key``, shuffling little more than ``key`` and ``order_by``.

    A Bloom filter selects each key's latest row. Full rows are shuffled only for ties and false positives.
    This takes four scans, so pass ``scratch`` to materialize a result that will be reused.
    """
    if narrow or fits_broadcast(stored):
        return latest_per_key(stored, key, order_by)
    versioned = stored.withColumn("_place", struct(*order_by))
    latest_versions = versioned.groupBy(*key).agg(F.max("_place").alias("_place"))
    candidates = split_by_bloom_filter(versioned, latest_versions, [*key, "_place"])[
        1
    ].drop("_place")
    duplicate_keys = (
        candidates.groupBy(*key)
        .agg(count("*").alias("_versions"))
        .filter(col("_versions") > 1)
    )
    unique_rows, possible_duplicates = split_by_bloom_filter(
        candidates, duplicate_keys, key
    )
    latest = latest_per_key(possible_duplicates, key, order_by).unionByName(unique_rows)
    return scratch.materialize(latest, compact=True) if scratch else latest


def bloom_semi_join(
    stored: DataFrame, keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join ``stored`` with ``keys``, shuffling little more than the matching rows."""
    candidates = (
        stored if fits_broadcast(keys) else split_by_bloom_filter(stored, keys, key)[1]
    )
    return candidates.join(keys, list(key), "left_semi")


def bloom_anti_join(
    stored: DataFrame,
    keys: DataFrame,
    key: Sequence[str],
    *,
    narrow: bool = False,
    scratch: Scratch | None = None
) -> DataFrame:
    """Anti join ``stored`` with ``keys``, shuffling only keys and the few rows that are Bloom filter false positives.

    With ``scratch``, the false positive keys are materialized eagerly. Each use of the result then scans ``stored``
    once instead of three times, or twice if there are too many false positives to broadcast.
    """
    if narrow or fits_broadcast(keys):
        return stored.join(keys, list(key), "left_anti")
    unmatched, candidates = split_by_bloom_filter(stored, keys, key)
    false_positive_keys = candidates.select(*key).join(keys, list(key), "left_anti")
    if scratch:
        false_positive_keys = scratch.materialize(false_positive_keys.distinct())
        if fits_broadcast(false_positive_keys):
            return split_by_bloom_filter(stored, keys, key, false_positive_keys)[0]
    _, possible_false_positives = split_by_bloom_filter(
        candidates, false_positive_keys, key
    )
    return possible_false_positives.join(keys, list(key), "left_anti").unionByName(
        unmatched
    )


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    changed_keys: DataFrame | None = None,
    *,
    narrow: bool = False,
    scratch: Scratch | None = None
) -> DataFrame:
    """Return ``stored`` with ``changes`` upserted. ``changes`` must have one row per key.

    Pass ``changed_keys`` if the keys are cheaper to compute than the full changes.
    """
    keys = changes.select(*key) if changed_keys is None else changed_keys
    unchanged = bloom_anti_join(stored, keys, key, narrow=narrow, scratch=scratch)
    return unchanged.unionByName(changes).select(*stored.columns)


def classify_upsert_actions(
    stored: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Return each key's upsert action as ``write_action``: ``inserted``, ``replaced`` or ``kept``."""
    joined = stored.select(key, lit(True).alias("stored")).join(
        changes.select(key, lit(True).alias("changed")), key, "full"
    )
    action = (
        when(col("changed").isNull(), "kept")
        .when(col("stored"), "replaced")
        .otherwise("inserted")
    )
    return joined.select(key, action.alias("write_action"))
