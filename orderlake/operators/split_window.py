"""Skew-resistant window functions for partitions too large for a single task, including global windows."""

import json
from collections.abc import Sequence
from decimal import Decimal
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    max_by,
    min_by,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DataType

from orderlake.functions.json_values import array_literal, to_exact_json
from orderlake.operators.frames import sample_rows, with_column_evaluated_once
from orderlake.session import parallelism

RANGES_PER_TASK = 4
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 16

_window_id_counter = count()


class SplitWindow:
    """A single-shuffle, skew-resistant equivalent of ``Window.partitionBy(partition_by).orderBy(*order_by)``.

    Sampled boundaries split the sorted table into ranges of roughly equal size, regardless of group sizes. A
    regular window runs within each range. Only the group containing a boundary can span into the next range, so
    one carry-over value per boundary is enough. Boundaries and carry-over values are plan literals, bounded by
    ``MAX_RANGES``, so range assignment stays deterministic when a task is recomputed.

        buyer_window = SplitWindow(orders, ["time", "id"], partition_by="buyer")
        buyer_window.select("id", buyer_window.row_number().alias("number"))

    ``rows`` is scanned several times, with column pruning, and must be materialized. ``order_by`` sorts ascending
    with nulls first and must be unique within a group. Windows over the same rows can reuse one key sample from
    ``build_shared_sample``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str | Column],
        partition_by: str | None = None,
        sample: DataFrame | None = None,
    ):
        order_cols = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        self._partition_by = partition_by
        self._group = col(partition_by) if partition_by else lit(0)
        self._key = struct(
            self._group.alias("group"),
            *(c.alias(f"order_{i}") for i, c in enumerate(order_cols)),
        )
        keys = rows.select(self._key.alias("key"))
        self._key_type = keys.schema["key"].dataType
        self._cuts = _choose_range_boundaries(
            _draw_sample(keys)
            if sample is None
            else sample.select(self._key.alias("key"))
        )
        self._cut_groups = [boundary.get("group") for boundary in self._cuts]
        self._group_by_cut = array_literal(
            self._cut_groups, self._key_type["group"].dataType
        )

        self._range_name = f"_range_{next(_window_id_counter)}"
        # Range n spans from boundary n - 1 (exclusive) to boundary n (inclusive).
        self._upper_cut, self._lower_cut = (
            col(self._range_name),
            col(self._range_name) - 1,
        )
        self._window = Window.partitionBy(self._group, self._range_name).orderBy(
            *order_cols
        )
        self._rows = self.ranged(rows)

    def select(self, *columns: str | Column) -> DataFrame:
        """Select columns from the input, including any number of this window's functions."""
        return self._rows.select(*columns).drop(self._range_name)

    def ranged(self, df: DataFrame) -> DataFrame:
        """Add range IDs so this window works on another DataFrame of the same rows, e.g. after a dimension join."""
        return self._with_range(df, self._key)

    def joined(self, lookup_df: DataFrame) -> DataFrame:
        """Left-join the input to ``lookup_df`` on ``partition_by``, reusing the window's shuffle.

        Each lookup row is replicated to every range its group spans, so large groups do not cause skew.
        """
        group_field, *order_fields = self._key_type.fields
        min_key = struct(
            self._group.cast(group_field.dataType).alias(group_field.name),
            *(
                lit(None).cast(field.dataType).alias(field.name)
                for field in order_fields
            ),
        )
        first_range = col(self._range_name)
        after_last_boundary = (
            len(self._cuts)
            + 1
            - array_position(reverse(self._group_by_cut), self._group)
        )
        last_range = coalesce(
            when(self._in_group_of(first_range), after_last_boundary.cast("int")),
            first_range,
        )
        range_id = explode(sequence(first_range, last_range))
        replicated_df = self._with_range(lookup_df, min_key).withColumn(
            self._range_name, range_id
        )
        return self._rows.join(
            replicated_df, [self._partition_by, self._range_name], "left"
        )

    def row_number(self) -> Column:
        """Return the 1-based row number within the group as a bigint."""
        return F.row_number().over(self._window) + self._total_of_earlier_ranges(lit(1))

    def running_sum(self, value: Column) -> Column:
        """Return the group's exact integer or decimal sum through the current row, treating nulls as 0."""
        cumulative_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(coalesce(value, lit(0))).over(
            cumulative_window
        ) + self._total_of_earlier_ranges(value)

    def lag(self, value: Column) -> Column:
        """Return the value from the group's previous row, or null for the first row."""
        last_values = self._summarize_beside(self._upper_cut, max_by(value, self._key))
        return _unbox_or_default(
            F.lag(array(value)).over(self._window),
            self._carried(self._lower_cut, *last_values),
        )

    def lead(self, value: Column) -> Column:
        """Return the value from the group's next row, or null for the last row."""
        first_values = self._summarize_beside(self._lower_cut, min_by(value, self._key))
        return _unbox_or_default(
            F.lead(array(value)).over(self._window),
            self._carried(self._upper_cut, *first_values),
        )

    def _with_range(self, rows: DataFrame, key: Column) -> DataFrame:
        # Binary search with one projection per bit of the range ID, which keeps it eligible for codegen.
        col_name = self._range_name
        range_id = col(self._range_name)
        rows = rows.withColumns({"_key": key, col_name: lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = array_literal(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], self._key_type
            )
            is_above_pivot = when(get(pivots, range_id) < col("_key"), 1).otherwise(0)
            rows = rows.withColumn(col_name, range_id * 2 + is_above_pivot)
        return with_column_evaluated_once(rows.drop("_key"), col_name, range_id)

    def _total_of_earlier_ranges(self, value: Column) -> Column:
        subtotals, total_type = self._summarize_beside(self._upper_cut, F.sum(value))
        prefix_sums = []
        for boundary_idx, subtotal in enumerate(subtotals):
            is_same_group = (
                boundary_idx > 0
                and self._cut_groups[boundary_idx] == self._cut_groups[boundary_idx - 1]
            )
            prefix_sums.append(
                (subtotal or 0) + (prefix_sums[-1] if is_same_group else 0)
            )
        return coalesce(self._carried(self._lower_cut, prefix_sums, total_type), lit(0))

    def _summarize_beside(
        self, boundary_idx: Column, agg_expr: Column
    ) -> tuple[list[Any], DataType]:
        """For each boundary, aggregate its group's rows in the adjacent range selected by ``boundary_idx``."""
        grouped = self._rows.filter(self._in_group_of(boundary_idx)).groupBy(
            boundary_idx.alias("cut_no")
        )
        agg_df = grouped.agg(agg_expr.alias("summary"))
        json_by_boundary = dict(
            agg_df.select("cut_no", to_exact_json(struct("summary"))).collect()
        )
        values = [
            _from_json(json_by_boundary.get(i, "{}")).get("summary")
            for i in range(len(self._cut_groups))
        ]
        return values, agg_df.schema["summary"].dataType

    def _carried(
        self, boundary_idx: Column, values: list[Any], value_type: DataType
    ) -> Column:
        """Return the boundary's carry-over value if the row is in the boundary's group, otherwise null."""
        return when(
            self._in_group_of(boundary_idx),
            get(array_literal(values, value_type), boundary_idx),
        )

    def _in_group_of(self, boundary_idx: Column) -> Column:
        return get(self._group_by_cut, boundary_idx).eqNullSafe(self._group)


def build_shared_sample(keys: DataFrame) -> DataFrame:
    """Eagerly sample key columns for reuse across windows. The sample size is bounded by ``MAX_RANGES``."""
    return keys.sparkSession.createDataFrame(
        _draw_sample(keys).toArrow(), keys.schema
    ).coalesce(1)


def _draw_sample(rows: DataFrame) -> DataFrame:
    sample_size = (
        min(RANGES_PER_TASK * parallelism(rows.sparkSession), MAX_RANGES)
        * SAMPLES_PER_RANGE
    )
    return sample_rows(rows, sample_size)[0].repartition(1).limit(2 * sample_size)


def _choose_range_boundaries(sample: DataFrame) -> list[dict]:
    """Return the ranges' upper bounds in ascending order. They affect load balancing only, never the result."""
    sorted_keys = sort_array(collect_list("key"))
    boundaries = F.filter(sorted_keys, lambda _, i: (i + 1) % SAMPLES_PER_RANGE == 0)
    return _from_json(sample.agg(to_exact_json(boundaries)).first()[0])


def _unbox_or_default(boxed_value: Column, default: Column) -> Column:
    """Unwrap a one-element array, or return ``default``. The array distinguishes a null value from a missing row."""
    return coalesce(boxed_value, array(default))[0]


def _from_json(text: str) -> Any:
    return json.loads(text, parse_float=Decimal)
