"""Salted equi-joins for skewed data, where one join key (possibly null) may cover a large share of the rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from orderlake.functions.json_values import array_literal
from orderlake.operators.frames import estimated_bytes, sample_rows
from orderlake.schemas import INT, LONG
from orderlake.session import parallelism

SAMPLES_PER_TASK = 200
# The hot key threshold and the target salt bucket size, as fractions of the average row count per task.
HOT_KEY_MIN_SHARE = 0.5
SALT_BUCKET_SHARE = 0.25


class HotKeys:
    """Skewed keys, detected lazily by sampling ``rows``, which should be materialized or cheap to compute."""

    def __init__(self, rows: DataFrame, *key: str):
        self._rows = rows
        self._key = key

    @cached_property
    def pieces(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, by key hash. At most about two keys per task can be hot."""
        num_tasks = parallelism(self._rows.sparkSession)
        sample, size = sample_rows(
            self._rows.select(xxhash64(*self._key).alias("hash")),
            num_tasks * SAMPLES_PER_TASK,
        )
        rows_per_task = size / num_tasks
        hot = (
            sample.groupBy("hash")
            .count()
            .filter(col("count") > max(1.0, rows_per_task * HOT_KEY_MIN_SHARE))
        )
        return {
            key_hash: math.ceil(count / (rows_per_task * SALT_BUCKET_SHARE))
            for key_hash, count in hot.collect()
        }

    def add_salt(
        self, salt_col: str, rows: DataFrame, spread_by: str, other: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign a salt to each row of ``rows``, and replicate each row of ``other`` for every salt of its key."""
        bucket_counts = map_from_arrays(
            array_literal(self.pieces, LONG), array_literal(self.pieces.values(), INT)
        )
        num_buckets = coalesce(
            try_element_at(bucket_counts, xxhash64(*self._key)), lit(1)
        )
        return (
            rows.withColumn(salt_col, pmod(xxhash64(spread_by), num_buckets).cast(INT)),
            other.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
        )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    spread_other_by: str | None = None,
    hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return ``rows.join(other, on, how)`` for inner, left, semi and anti joins, salting skewed keys in ``rows``.

    If Spark can broadcast one side within the session's threshold, this is a plain join with no shuffle.
    Otherwise each hot key's rows are distributed across tasks by a hash of ``spread_by``, a column that varies
    within the key, and only the matching rows of ``other`` are replicated to those tasks. The salt is
    deterministic, so a recomputed task sends every row to the same partition.

    For an inner join that is skewed on both sides, also pass ``spread_other_by``. If ``rows`` is expensive to
    sample, pass the ``hot_keys`` of the materialized DataFrame it derives from.
    """
    if spread_other_by and how != "inner":
        raise ValueError("only an inner join can be salted on both sides")
    join_key = [on] if isinstance(on, str) else list(on)
    salt_cols = []
    if not (fits_broadcast(other) or (how == "inner" and fits_broadcast(rows))):
        hot_keys = hot_keys or HotKeys(rows, *join_key)
        other_hot_keys = HotKeys(other, *join_key)
        if hot_keys.pieces:
            salt_cols.append("_salt")
            rows, other = hot_keys.add_salt("_salt", rows, spread_by, other)
        if spread_other_by and other_hot_keys.pieces:
            salt_cols.append("_other_salt")
            other, rows = other_hot_keys.add_salt(
                "_other_salt", other, spread_other_by, rows
            )
    return rows.join(other, join_key + salt_cols, how).drop(*salt_cols)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's own size estimate of the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold
