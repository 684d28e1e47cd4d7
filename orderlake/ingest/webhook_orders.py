"""Parse flat webhook order bodies and normalize them to the nested API record schema."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    forall,
    get,
    lit,
    posexplode,
    size,
    struct,
    to_variant_object,
    transform,
    try_validate_utf8,
    try_variant_get,
    variant_get,
    when,
)

from orderlake.functions.json_values import (
    to_json_preserving_numbers,
    is_object,
    json_type,
    object_fields,
    parse_strict,
    escape_numbers,
    text_at,
    type_at,
    strip_number_markers,
)
from orderlake.operators.frames import (
    repartition_for_parsing,
    with_column_evaluated_once,
)

# Shopify global IDs (GIDs) have the form <prefix><resource type>/<numeric ID>.
GID_PREFIX = "gid://shopify/"
# Body field containing the GID supplied by the sender.
GID_FIELD = "admin_graphql_api_id"

# Map each body field to its path in the record. JSON types are preserved.
ORDER_FIELD_MAPPING = {
    "name": "name",
    "created_at": "createdAt",
    "processed_at": "processedAt",
    "updated_at": "updatedAt",
    "currency": "currencyCode",
    "total_price": "totalPriceSet.shopMoney.amount",
    "subtotal_price": "subtotalPriceSet.shopMoney.amount",
}
LINE_FIELD_MAPPING = {
    "title": "title",
    "quantity": "quantity",
    "sku": "sku",
    "price": "originalUnitPriceSet.shopMoney.amount",
}


def _struct_type_with_ids(*fields: str) -> str:
    return (
        f"struct<{','.join(f'{name}:variant' for name in ('id', GID_FIELD, *fields))}>"
    )


_BODY_TYPE = _struct_type_with_ids(*ORDER_FIELD_MAPPING, "customer", "line_items")
_LINES_TYPE = f"array<{_struct_type_with_ids(*LINE_FIELD_MAPPING, 'product_id')}>"


def with_order_record(
    deliveries: DataFrame, only_if: Column | None = None, output_col: str = "record"
) -> DataFrame:
    """Add a variant column with the nested order record parsed from ``body``, or null if parsing fails.

    A valid body is a UTF-8 JSON object in which ``line_items`` is missing or an array of objects and
    ``customer`` is missing, null or an object. Parsing is skipped for rows where ``only_if`` is false.
    """
    body_text = try_validate_utf8(col("body").cast("string"))
    return _with_record(
        deliveries,
        body_text if only_if is None else when(only_if, body_text),
        output_col,
    )


def with_payload(parsed_df: DataFrame) -> DataFrame:
    """Add ``record`` as a JSON ``payload`` and a ``verbatim`` variant, preserving the body's number formatting."""
    escaped_body = when(
        col("record").isNotNull(), escape_numbers(col("body").cast("string"))
    )
    return _with_record(parsed_df, escaped_body, "verbatim").withColumns(
        {
            "payload": to_json_preserving_numbers(col("record"), col("verbatim")),
            "verbatim": coalesce("verbatim", "record"),
        }
    )


def verbatim_text(path: str, column: str = "verbatim") -> Column:
    return strip_number_markers(text_at(col(column), path))


@cache
def parse_failure_reason() -> Column:
    """Return the failure reason for an unparseable ``body``, as ``<cause>`` or ``<cause>: found <JSON type>``."""

    def check_type(cause: str, actual_type: Column, allowed_types: list[str]) -> Column:
        return when(
            ~actual_type.isin(allowed_types),
            concat(lit(f"{cause}: found "), actual_type),
        )

    def classify_json_failure(body: Column) -> Column:
        line_types = transform(
            try_variant_get(body, "$.line_items", "array<variant>"), json_type
        )
        return coalesce(
            when(body.isNull(), "not_json"),
            check_type("not_object", json_type(body), ["object"]),
            check_type("bad_customer", type_at(body, "customer"), ["null", "object"]),
            check_type("bad_line_items", type_at(body, "line_items"), ["array"]),
            check_type(
                "bad_line", get(array_remove(line_types, "object"), 0), ["object"]
            ),
            lit("not_json"),
        )

    body_text = try_validate_utf8(col("body").cast("string"))
    return when(body_text.isNull(), "not_utf8").otherwise(
        transform(array(parse_strict(body_text)), classify_json_failure)[0]
    )


def normalized_orders(deliveries: DataFrame) -> DataFrame:
    """Return one row per parseable delivery, with its original field values as text and its record as JSON."""
    column_paths = {
        "order_gid": "id",
        "order_name": "name",
        "created_text": "createdAt",
        "processed_text": "processedAt",
        "updated_text": "updatedAt",
        "currency": "currencyCode",
        "total_text": ORDER_FIELD_MAPPING["total_price"],
        "subtotal_text": ORDER_FIELD_MAPPING["subtotal_price"],
        "customer_gid": "customer.id",
    }
    return _parse_deliveries(deliveries).select(
        "arrival_seq",
        *(verbatim_text(path).alias(name) for name, path in column_paths.items()),
        size(variant_get("record", "$.lineItems.edges", "array<struct<>>")).alias(
            "line_count"
        ),
        "payload",
    )


def normalized_lines(deliveries: DataFrame) -> DataFrame:
    """Return one row per line item of each parseable delivery, with its original field values as text."""
    column_paths = {
        "line_item_gid": "id",
        "product_gid": "product.id",
        "title": "title",
        "sku": "sku",
        "quantity_text": "quantity",
        "price_text": LINE_FIELD_MAPPING["price"],
    }
    edges = variant_get("verbatim", "$.lineItems.edges", "array<struct<node:variant>>")
    lines = _parse_deliveries(deliveries).select(
        "arrival_seq", posexplode(edges).alias("line_pos", "edge")
    )
    return lines.select(
        "arrival_seq",
        "line_pos",
        *(
            verbatim_text(path, "edge.node").alias(name)
            for name, path in column_paths.items()
        ),
    )


def _parse_deliveries(deliveries: DataFrame) -> DataFrame:
    return with_payload(
        with_order_record(repartition_for_parsing(deliveries)).filter(
            col("record").isNotNull()
        )
    )


def _with_record(df: DataFrame, body_text: Column, output_col: str) -> DataFrame:
    parsed_df = with_column_evaluated_once(
        df, "_body", parse_strict(body_text, _BODY_TYPE)
    )
    lines = try_variant_get("_body.line_items", "$", _LINES_TYPE)
    return with_column_evaluated_once(
        with_column_evaluated_once(parsed_df, "_lines", lines), output_col, _record()
    ).drop("_body", "_lines")


@cache
def _record() -> Column:
    body, lines = col("_body"), col("_lines")
    customer = body["customer"]
    lines_are_valid = body["line_items"].isNull() | forall(
        lines, lambda line: line.isNotNull()
    )
    customer_is_valid = is_object(customer) | text_at(customer).isNull()
    customer_gid = _gid(
        "Customer", try_variant_get(customer, "$", _struct_type_with_ids())
    )
    record = struct(
        _gid("Order", body).alias("id"),
        *_map_fields(body, ORDER_FIELD_MAPPING),
        when(size(object_fields(customer)) > 0, struct(customer_gid.alias("id"))).alias(
            "customer"
        ),
        _nest_at_path(
            "lineItems.edges", coalesce(transform(lines, _line_edge), array())
        ),
    )
    return when(
        body.isNotNull() & lines_are_valid & customer_is_valid,
        to_variant_object(record),
    )


def _line_edge(line: Column) -> Column:
    product_gid = _build_gid("Product", line["product_id"])
    product = when(product_gid.isNotNull(), struct(product_gid.alias("id")))
    node = struct(
        _gid("LineItem", line).alias("id"),
        product.alias("product"),
        *_map_fields(line, LINE_FIELD_MAPPING),
    )
    return struct(node.alias("node"))


def _gid(resource_type: str, resource: Column) -> Column:
    """Return the supplied GID, falling back to one built from the numeric ID, or null if both are missing."""
    supplied_gid = resource[GID_FIELD]
    return when(text_at(supplied_gid) != "", supplied_gid).otherwise(
        _build_gid(resource_type, resource["id"]).cast("variant")
    )


def _build_gid(resource_type: str, numeric_id: Column) -> Column:
    return concat(lit(f"{GID_PREFIX}{resource_type}/"), text_at(numeric_id))


def _map_fields(source: Column, field_mapping: Mapping[str, str]) -> list[Column]:
    return [_nest_at_path(path, source[field]) for field, path in field_mapping.items()]


def _nest_at_path(path: str, value: Column) -> Column:
    """Build a struct field with ``value`` nested at the dot-separated path."""
    name, _, remaining_path = path.partition(".")
    return (
        struct(_nest_at_path(remaining_path, value)) if remaining_path else value
    ).alias(name)
