"""Read landed responses from the shop's paginated API and extract their records."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    to_date,
    try_element_at,
    when,
)

from orderlake.functions.json_values import (
    to_json_preserving_numbers,
    parse_strict,
    escape_numbers,
    string_at,
    text_at,
)
from orderlake.functions.times import parse_iso_timestamp, start_of_day
from orderlake.operators.frames import repartition_for_parsing
from orderlake.schemas import API_PAGES, validate_entity

# Records are ordered by page, then by position within the page.
ARRIVAL_ORDER = ("page_id", "record_pos")


def read_pages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed pages, one row per page, from Parquet, JSON Lines or any other file format Spark supports."""
    return spark.read.schema(API_PAGES).format(file_format).load(path)


def parse_page_content(fields_ddl: str, body: Column | None = None) -> Column:
    """Parse the given fields of ``data.<entity>`` in a page body. Returns null for errors, HTML and truncated JSON."""
    data = parse_strict(
        col("body") if body is None else body,
        f"map<string,struct<{fields_ddl}>>",
        "data",
    )
    return try_element_at(data, col("entity"))


def page_records(pages: DataFrame, entity: str | None = None) -> DataFrame:
    """Explode parseable pages into one row per record, optionally filtered to one entity.

    ``record`` is the document as a variant, and ``payload`` is single-line JSON that preserves the original number
    formatting. ``gid`` and ``updated_at`` are null if missing or malformed.
    """
    if entity is not None:
        pages = pages.filter(col("entity") == validate_entity(entity)).withColumn(
            "entity", lit(entity)
        )
    nodes, escaped_nodes = (
        parse_page_content("edges:array<struct<node:variant>>", body)["edges"]["node"]
        for body in (col("body"), escape_numbers(col("body")))
    )
    records = (
        repartition_for_parsing(pages)
        .withColumn("shielded", escaped_nodes)
        .select(
            "page_id",
            "entity",
            "fetched_at",
            "shielded",
            posexplode(nodes).alias("record_pos", "record"),
        )
    )
    record = col("record")
    return records.withColumns(
        {
            "gid": string_at(record, "id"),
            "updated_at": parse_iso_timestamp(text_at(record, "updatedAt")),
            "payload": to_json_preserving_numbers(
                record, get("shielded", "record_pos")
            ),
        }
    ).drop("shielded")


def is_due_for_load(bookmarks: Mapping[str, datetime]) -> Column:
    """Check whether a record was updated at or after its entity's bookmark.

    Records without a timestamp also pass, so that validation can reject them.
    """
    entity_bookmark = lit(None).cast("timestamp")
    for entity, bookmark in bookmarks.items():
        entity_bookmark = when(col("entity") == entity, bookmark).otherwise(
            entity_bookmark
        )
    return coalesce(col("updated_at") >= entity_bookmark, lit(True))


def filter_since_bookmarks(
    records: DataFrame, bookmarks: Mapping[str, datetime]
) -> DataFrame:
    return records.filter(is_due_for_load(bookmarks))


def extract_date() -> Column:
    """Return a page's extract date. An extract consists of all pages fetched on the same date."""
    return to_date("fetched_at")


def extract_dates(pages: DataFrame) -> list[date]:
    """Return the distinct extract dates, oldest first."""
    return sorted(row[0] for row in pages.select(extract_date()).distinct().collect())


def filter_by_extract_date(pages: DataFrame, day: date) -> DataFrame:
    start = start_of_day(day)
    return pages.filter(
        (col("fetched_at") >= lit(start))
        & (col("fetched_at") < lit(start + timedelta(days=1)))
    )
