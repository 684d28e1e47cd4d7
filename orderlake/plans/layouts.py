"""Mappings from JSON paths to typed columns, with readers that parse only the requested columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    parse_json,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, NumericType

from orderlake.functions.numbers import parse_number_or_fail
from orderlake.operators.frames import (
    repartition_for_parsing,
    with_column_evaluated_once,
)
from orderlake.schemas import INT, MONEY, TEXT, TIME


class Field(NamedTuple):
    path: str
    data_type: DataType = TEXT


NumberParser = Callable[[Column, Field], Column]


def cast_or_fail(text: Column, number: Field) -> Column:
    """Parse a number or fail the job, so malformed amounts never silently become null."""
    return parse_number_or_fail(text, number.data_type, number.path)


def cast_or_null(text: Column, number: Field) -> Column:
    """Parse a number or return null, for monitoring jobs that must tolerate malformed data."""
    return text.try_cast(number.data_type)


def keep_as_text(text: Column, _: Field) -> Column:
    """Leave numbers as strings, for jobs that inspect the raw values."""
    return text


@dataclass(frozen=True)
class EntityLayout:
    """Field mappings for an entity and its nested items at ``<list_field>.edges[].node``.

    The readers accept a DataFrame with a variant ``record`` or a JSON ``payload`` column. Requested names with no
    field mapping are passed through from the input. Only the requested fields are parsed.
    """

    fields: Mapping[str, Field]
    list_field: str = ""
    item_fields: Mapping[str, Field] = field(default_factory=dict)

    def records(
        self,
        df: DataFrame,
        *names: str,
        items: Sequence[str] = (),
        numbers: NumberParser = cast_or_fail,
    ) -> DataFrame:
        """Return one row per record, with the item fields in ``items`` as a non-null array of structs."""

        def to_item_struct(edge: Column) -> Column:
            return struct(*(self._item_column(edge, name, numbers) for name in items))

        columns = [self._record_column(name, numbers) for name in names]
        if items:
            columns.append(
                coalesce(transform(self._edges(), to_item_struct), array()).alias(
                    "items"
                )
            )
        return self._decoded(df, names, items).select(*columns)

    def items(
        self,
        df: DataFrame,
        *names: str,
        numbers: NumberParser = cast_or_fail,
        outer: bool = False,
    ) -> DataFrame:
        """Explode to one row per item, selecting any of the item fields, ``item_pos`` and parent record fields.

        With ``outer``, a record with no items produces one row with null item fields.
        """
        item_names = [name for name in names if name in self.item_fields]
        parent_names = [name for name in names if name not in (*item_names, "item_pos")]
        records = self._decoded(df, parent_names, item_names).select(
            *(self._record_column(name, numbers) for name in parent_names),
            self._edges().alias("_edges"),
        )
        explode = posexplode_outer if outer else posexplode
        return records.select(
            *parent_names, explode("_edges").alias("item_pos", "_edge")
        ).select(
            *(
                (
                    self._item_column(col("_edge"), name, numbers)
                    if name in item_names
                    else name
                )
                for name in names
            )
        )

    def _record_column(self, name: str, numbers: NumberParser) -> Column:
        if name not in self.fields:
            return col(name)
        return _extract_field(col("document"), self.fields[name], numbers).alias(name)

    def _item_column(self, edge: Column, name: str, numbers: NumberParser) -> Column:
        return _extract_field(edge["node"], self.item_fields[name], numbers).alias(name)

    def _edges(self) -> Column:
        return col(f"document.{self.list_field}.edges")

    def _decoded(
        self, df: DataFrame, names: Iterable[str], item_names: Sequence[str]
    ) -> DataFrame:
        field_ddls = [
            _struct_field_ddl(self.fields[name].path)
            for name in names
            if name in self.fields
        ]
        if item_names:
            node_ddl = ",".join(
                _struct_field_ddl(self.item_fields[name].path) for name in item_names
            )
            field_ddls.append(
                f"{self.list_field}:struct<edges:array<struct<node:struct<{node_ddl}>>>>"
            )
        schema = f"struct<{','.join([*field_ddls, '_misfit:string'])}>"
        if "record" in df.columns:
            return with_column_evaluated_once(
                df, "document", try_variant_get("record", "$", schema)
            )
        # from_json is twice as fast as variant parsing, but drops a whole array if one element mismatches the schema.
        # The few payloads it flags as corrupt fall back to the slower, lossless variant path.
        fast_parse = from_json(
            "payload", schema, {"columnNameOfCorruptRecord": "_misfit"}
        )
        fallback_parse = try_variant_get(parse_json("payload"), "$", schema)
        document = when(col("_quick._misfit").isNull(), col("_quick")).otherwise(
            fallback_parse
        )
        return with_column_evaluated_once(
            repartition_for_parsing(df).withColumn("_quick", fast_parse),
            "document",
            document,
        )


def _struct_field_ddl(path: str) -> str:
    """Build the nested struct field DDL for a dotted path, with a string as the leaf type."""
    name, _, rest = path.partition(".")
    return f"{name}:struct<{_struct_field_ddl(rest)}>" if rest else f"{name}:string"


def _extract_field(
    document: Column, field_spec: Field, numbers: NumberParser
) -> Column:
    text = reduce(
        lambda parent, segment: parent[segment], field_spec.path.split("."), document
    )
    if isinstance(field_spec.data_type, NumericType):
        return numbers(text, field_spec)
    return text if field_spec.data_type == TEXT else text.cast(field_spec.data_type)


ORDER = EntityLayout(
    fields={
        "order_gid": Field("id"),
        "order_name": Field("name"),
        "created_at": Field("createdAt", TIME),
        "processed_at": Field("processedAt", TIME),
        "updated_at": Field("updatedAt", TIME),
        "currency": Field("currencyCode"),
        "total_amount": Field("totalPriceSet.shopMoney.amount", MONEY),
        "subtotal_amount": Field("subtotalPriceSet.shopMoney.amount", MONEY),
        "customer_gid": Field("customer.id"),
    },
    list_field="lineItems",
    item_fields={
        "line_item_gid": Field("id"),
        "title": Field("title"),
        "quantity": Field("quantity", INT),
        "sku": Field("sku"),
        "product_gid": Field("product.id"),
        "unit_price": Field("originalUnitPriceSet.shopMoney.amount", MONEY),
    },
)

PRODUCT = EntityLayout(
    fields={
        "product_gid": Field("id"),
        "title": Field("title"),
        "status": Field("status"),
        "vendor": Field("vendor"),
        "product_type": Field("productType"),
        "created_at": Field("createdAt", TIME),
        "updated_at": Field("updatedAt", TIME),
    },
    list_field="variants",
    item_fields={
        "variant_gid": Field("id"),
        "sku": Field("sku"),
        "list_price": Field("price", MONEY),
    },
)

CUSTOMER = EntityLayout(
    fields={
        "customer_gid": Field("id"),
        "display_name": Field("displayName"),
        "orders_count": Field("numberOfOrders", INT),
        "created_at": Field("createdAt", TIME),
        "updated_at": Field("updatedAt", TIME),
    },
)
