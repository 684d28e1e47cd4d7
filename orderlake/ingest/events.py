"""Webhook delivery classification. The same rules apply to micro-batches and full tables of recorded deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    when,
)

from orderlake.functions.signatures import has_valid_signature
from orderlake.ingest.validation import reject_reason
from orderlake.ingest.webhook_orders import (
    parse_failure_reason,
    verbatim_text,
    with_order_record,
    with_payload,
)
from orderlake.operators.frames import (
    repartition_for_parsing,
    with_column_evaluated_once,
)
from orderlake.operators.salted_join import salted_join
from orderlake.storage.scratch import Scratch

UNAUTHORIZED = "unauthorized"
DUPLICATE = "duplicate"
REJECTED = "rejected"
PROCESSED = "processed"
# Ledger id shared by all deliveries without an event id.
UNKNOWN_EVENT_ID = "unknown"
# Error code for a body that cannot be parsed into a record.
PARSE_ERROR_CODE = "parse"


def is_authentic(deliveries: DataFrame, secret: str) -> Column:
    return has_valid_signature(
        deliveries.sparkSession, col("body"), col("signature"), secret
    )


def lacks_event_id() -> Column:
    return coalesce("event_id", lit("")) == ""


def ledger_id() -> Column:
    return when(lacks_event_id(), UNKNOWN_EVENT_ID).otherwise(col("event_id"))


def inspect_deliveries(deliveries: DataFrame, secret: str) -> DataFrame:
    """Flag deliveries with a valid signature as ``authentic`` and derive their ``gid``, ``reason`` and ``payload``.

    The signature is verified first, so a forged body is never parsed.
    """
    authentic = col("authentic")
    verified = with_column_evaluated_once(
        repartition_for_parsing(deliveries),
        "authentic",
        is_authentic(deliveries, secret),
    )
    reason = when(col("record").isNotNull(), reject_reason("orders")).when(
        authentic, concat(lit(f"{PARSE_ERROR_CODE}: "), parse_failure_reason())
    )
    raw_payload = to_json(
        struct(make_valid_utf8(col("body").cast("string")).alias("raw"))
    )
    return with_payload(with_order_record(verified, only_if=authentic)).select(
        "arrival_seq",
        "received_at",
        "event_id",
        "topic",
        "authentic",
        verbatim_text("id").alias("gid"),
        reason.alias("reason"),
        when(authentic, coalesce("payload", raw_payload)).alias("payload"),
    )


def find_duplicate_ids(ledger_ids: DataFrame) -> DataFrame:
    """Return each ``ledger_id`` that occurs more than once, with its occurrence count in ``sightings``."""
    return (
        ledger_ids.groupBy("ledger_id")
        .agg(count("*").alias("sightings"))
        .filter(col("sightings") > 1)
    )


def with_outcomes(
    inspected: DataFrame, duplicate_ids: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each delivery the first ``outcome`` that applies: unauthorized, duplicate, rejected or processed.

    ``inspected`` must be materialized. ``duplicate_ids`` is the result of ``find_duplicate_ids`` over current and
    earlier authentic deliveries, so a rejected delivery marks its event id as seen but a forged one does not.
    Deliveries without an event id are never duplicates. ``opens_ledger`` flags the first occurrence of a ledger id.
    Duplicates have a null ``gid``, ``reason`` and ``payload``.
    """
    keyed = inspected.withColumn("ledger_id", when(col("authentic"), ledger_id()))
    batch_stats = keyed.groupBy("ledger_id").agg(
        count("*").alias("here"), F.min("arrival_seq").alias("first_here")
    )
    first_occurrences = scratch.materialize(
        duplicate_ids.join(batch_stats, "ledger_id").select(
            "ledger_id",
            "sightings",
            when(col("here") == col("sightings"), col("first_here")).alias("opener"),
        )
    )
    is_first = col("sightings").isNull() | col("opener").eqNullSafe(col("arrival_seq"))
    is_new = col("authentic") & (is_first | lacks_event_id())
    outcome = (
        when(~col("authentic"), UNAUTHORIZED)
        .when(~is_new, DUPLICATE)
        .when(col("reason").isNotNull(), REJECTED)
        .otherwise(PROCESSED)
    )
    return salted_join(
        keyed, first_occurrences, "ledger_id", spread_by="arrival_seq"
    ).select(
        "arrival_seq",
        "received_at",
        "event_id",
        "topic",
        (col("authentic") & is_first).alias("opens_ledger"),
        outcome.alias("outcome"),
        *(when(is_new, col(name)).alias(name) for name in ("gid", "reason", "payload")),
    )


def classify_deliveries(
    deliveries: DataFrame, ledger: DataFrame, secret: str, scratch: Scratch
) -> DataFrame:
    """Classify recorded deliveries using ``with_outcomes``, checking the ledger for previously seen ids."""
    inspected = scratch.materialize(inspect_deliveries(deliveries, secret))
    batch_ids = inspected.filter("authentic").select(ledger_id().alias("ledger_id"))
    # Filter the ledger to this batch's ids so that a small batch can scan it without a shuffle.
    seen_ids = ledger.select(col("event_id").alias("ledger_id")).join(
        batch_ids.distinct(), "ledger_id", "left_semi"
    )
    return with_outcomes(
        inspected, find_duplicate_ids(batch_ids.unionByName(seen_ids)), scratch
    )


def processed(events: DataFrame) -> DataFrame:
    """Filter classified deliveries to those that were accepted."""
    return events.filter(col("outcome") == PROCESSED)


def accepted_deliveries(
    deliveries: DataFrame, ledger: DataFrame, secret: str
) -> DataFrame:
    """Return the recorded deliveries that the order stream would accept."""
    return processed(
        classify_deliveries(
            deliveries, ledger, secret, Scratch(deliveries.sparkSession)
        )
    )
