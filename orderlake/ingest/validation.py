"""Record validation for the raw layer.

Validation is intentionally shallow: it checks a record's identifying fields and timestamps and passes the rest through.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring_index, when

from orderlake.functions.json_values import is_object, is_string, text_at, type_at
from orderlake.functions.times import parse_iso_timestamp

# Required fields per entity, in validation order. All of them must be JSON strings.
REQUIRED_FIELDS = {
    "orders": (
        "id",
        "name",
        "createdAt",
        "processedAt",
        "updatedAt",
        "currencyCode",
        "totalPriceSet.shopMoney.amount",
        "subtotalPriceSet.shopMoney.amount",
        "customer.id",
    ),
    "products": ("id", "title", "status", "createdAt", "updatedAt"),
    "customers": ("id", "displayName", "createdAt", "updatedAt"),
}
# Required fields that must be ISO-8601 timestamps.
TIME_FIELDS = ("createdAt", "processedAt", "updatedAt")
# Objects that may be null or missing, in which case their nested fields are not required.
OPTIONAL_OBJECTS = ("customer",)


class Leniency(NamedTuple):
    """Validation overrides: dotted paths of required fields that may be null or missing, or may be JSON numbers."""

    may_be_missing: tuple[str, ...] = ()
    may_be_numbers: tuple[str, ...] = ()


@cache
def reject_reason(entity: str, leniency: Leniency = Leniency()) -> Column:
    """Validate the ``record`` column for the entity, returning ``<error code>: <message>`` or null if it is valid.

    The error code is the dotted path of the first invalid field, truncated after the first non-object segment.
    """
    if {"id", *TIME_FIELDS} & {*leniency.may_be_missing, *leniency.may_be_numbers}:
        raise ValueError("the rules for a record's id and times cannot be relaxed")
    record = col("record")
    reason = when(~is_object(record), ": the record is not a JSON object")
    for path in REQUIRED_FIELDS[entity]:
        for is_invalid, message in _required_field_checks(record, path, leniency):
            reason = reason.when(is_invalid, message)
    return reason


def reject_reason_by_entity(leniency: Leniency = Leniency()) -> Column:
    """Return the ``reject_reason`` for each row's entity. Records with an unknown entity are invalid."""
    reason = when(
        ~col("entity").isin(*REQUIRED_FIELDS) | col("entity").isNull(),
        "entity: not known",
    )
    for entity in REQUIRED_FIELDS:
        reason = reason.when(col("entity") == entity, reject_reason(entity, leniency))
    return reason


def extract_error_code(reason: Column | str) -> Column:
    return substring_index(reason, ":", 1)


def _required_field_checks(
    record: Column, path: str, leniency: Leniency
) -> Iterator[tuple[Column, str]]:
    """Yield ``(failure condition, reason)`` pairs for a required field, starting with its outermost parent."""
    segments = path.split(".")
    should_validate = (
        text_at(record, segments[0]).isNotNull()
        if segments[0] in OPTIONAL_OBJECTS
        else lit(True)
    )
    for depth in range(1, len(segments)):
        parent = ".".join(segments[:depth])
        yield should_validate & ~is_object(
            record, parent
        ), f"{parent}: expected an object"
    if path in leniency.may_be_missing:
        should_validate &= text_at(record, path).isNotNull()
    if path in leniency.may_be_numbers:
        should_validate &= ~type_at(record, path).eqNullSafe("number")
    if path in TIME_FIELDS:
        yield should_validate & parse_iso_timestamp(
            text_at(record, path)
        ).isNull(), f"{path}: expected an ISO time with a zone"
    else:
        yield should_validate & ~is_string(record, path), f"{path}: expected a string"
