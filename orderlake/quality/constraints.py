"""Checks for primary key, foreign key and column domain constraints, which Parquet does not enforce.

Each check pre-aggregates by key before the shuffle, so a hot or null key contributes only one row per task.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from orderlake.quality.gates import (
    Tables,
    enforce_checks,
    measure_gates,
    count_orphan_lines,
)
from orderlake.schemas import TableSpec
from orderlake.session import create_local_dataframe
from orderlake.storage.scratch import materialize

# Columns of each built table that must be individually unique and non-null.
UNIQUE_KEYS = {
    "stg_orders": ("order_gid",),
    "stg_order_items": ("line_item_gid",),
    "stg_products": ("product_gid",),
    "stg_customers": ("customer_gid",),
    "dim_date": ("date_key",),
    "dim_product": ("product_key", "product_gid"),
    "dim_customer": ("customer_key", "customer_gid"),
    "dim_inventory": ("sku",),
    "fact_orders": ("order_gid",),
    "fact_order_items": ("line_item_gid",),
}
# (table, column, referenced table). Every non-null value must exist in the referenced table.
FOREIGN_KEYS = (
    ("fact_orders", "date_key", "dim_date"),
    ("fact_orders", "customer_key", "dim_customer"),
    ("fact_order_items", "product_key", "dim_product"),
)


def key_profile(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Profile named single-column DataFrames: ``row_count``, ``null_keys``, ``repeated_keys``, ``surplus_rows``."""
    key_counts = _aggregate_by_key(
        (_tag_keys(i, key_df) for i, key_df in enumerate(keys.values())),
        rows=count("*"),
    )
    has_key = col("has_key")
    row_count = col("rows")
    return _sum_by_name(
        key_counts,
        keys,
        row_count=row_count,
        null_keys=when(~has_key, row_count),
        repeated_keys=when(has_key & (row_count > 1), 1),
        surplus_rows=when(has_key, row_count - 1),
    )


def link_profile(relationships: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """For each named (source, target) pair of single-column DataFrames, count source keys missing from the target."""
    tagged_dfs = (
        _tag_keys(i, key_df).withColumn("is_target", lit(is_target))
        for i, pair in enumerate(relationships.values())
        for key_df, is_target in zip(pair, (False, True))
    )
    key_counts = _aggregate_by_key(
        tagged_dfs, rows=count_if(~col("is_target")), found=F.max("is_target")
    )
    is_unmatched = col("has_key") & ~col("found")
    row_count = col("rows")
    return _sum_by_name(
        key_counts,
        relationships,
        rows_checked=row_count,
        null_refs=when(~col("has_key"), row_count),
        unmatched_rows=when(is_unmatched, row_count),
        unmatched_keys=when(is_unmatched, 1),
    )


def measure_unique_keys(tables: Tables) -> DataFrame:
    """Return ``check_name, violations`` for the tables' unique keys, counting null-key rows and duplicated keys."""
    keys = {
        f"unique {name}.{key}": df.select(key)
        for name, df in tables.items()
        for key in UNIQUE_KEYS[name]
    }
    violations = col("null_keys") + col("repeated_keys")
    return key_profile(keys).select(
        col("name").alias("check_name"), violations.alias("violations")
    )


def measure_foreign_keys(tables: Tables) -> DataFrame:
    """Return ``check_name, violations`` for a full build's foreign keys. The orphan check reuses the gates' plan."""
    relationships = {
        f"{table}.{column} in {target}": (
            tables[table].select(column),
            tables[target].select(column),
        )
        for table, column, target in FOREIGN_KEYS
    }
    orphan_report = measure_gates(
        tables, {"fact_order_items.order_gid in fact_orders": count_orphan_lines}
    )
    return orphan_report.union(
        link_profile(relationships).select("name", "unmatched_rows")
    )


def enforce_unique_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Materialize and return a table, raising an error if it violates its unique key constraints."""
    materialized_df = materialize(df)
    enforce_checks(measure_unique_keys({table_name: materialized_df}))
    return materialized_df


def profile_column_domains(
    table_name: str, df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count nulls and disallowed values for each column of a raw or metadata table in a single scan."""

    def build_column_stats(name: str, required: bool) -> Column:
        allowed = spec.allowed_values.get(name)
        nulls = count("*") - count(name)
        bad_values = (
            count_if(~col(name).isin(*allowed)) if allowed else lit(0).cast("bigint")
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(required).alias("is_required"),
            count("*").alias("row_count"),
            nulls.alias("null_count"),
            bad_values.alias("bad_value_count"),
            (bad_values + nulls if required else bad_values).alias("violations"),
        )

    column_stats = array(
        *(build_column_stats(field.name, not field.nullable) for field in spec.schema)
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def _tag_keys(check_idx: int, key_df: DataFrame) -> DataFrame:
    """Tag keys with a check index, using one column per data type so all share a shuffle without string casts."""
    return key_df.toDF(f"key_{key_df.schema[0].dataType.typeName()}").withColumn(
        "number", lit(check_idx)
    )


def _aggregate_by_key(
    tagged_dfs: Iterable[DataFrame], **agg_exprs: Column
) -> DataFrame:
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    key_cols = [name for name in union_df.columns if name.startswith("key_")]
    agg_df = union_df.groupBy("number", *key_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return agg_df.select(
        "number",
        greatest(lit(False), *map(isnotnull, key_cols)).alias("has_key"),
        *agg_exprs,
    )


def _sum_by_name(
    key_counts: DataFrame, names: Mapping[str, object], **metrics: Column
) -> DataFrame:
    """Sum each metric by name, returning zeros for names with no rows."""
    index_df = create_local_dataframe(
        key_counts.sparkSession, [(i,) for i in range(len(names))], "number int"
    ).coalesce(1)
    sum_exprs = (
        coalesce(F.sum(metric), lit(0)).alias(column)
        for column, metric in metrics.items()
    )
    totals = (
        key_counts.unionByName(index_df, allowMissingColumns=True)
        .groupBy("number")
        .agg(*sum_exprs)
    )
    return totals.select(lit(list(names))[col("number")].alias("name"), *metrics)
