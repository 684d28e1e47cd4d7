"""Tests for batch load sequences against an in-memory reference model, and for the state a load persists."""

import json
import random
from datetime import UTC, date
from functools import partial

import pytest
from pyspark.sql.functions import col

from orderlake.ingest.validation import Leniency
from orderlake.jobs import queries
from orderlake.jobs.batch_load import (
    BatchLoader,
    LoadFailedError,
    RowCounts,
    published_load_id,
)
from orderlake.jobs.reject_replay import replay_rejects
from orderlake.plain_sql import with_dependencies
from orderlake.quality.queries import quality_gate_report
from orderlake.schemas import ENTITIES
from orderlake.sources.api_pages import page_records
from orderlake.storage.archive import Archive
from orderlake.storage.control import read_bookmarks
from orderlake.storage.warehouse import Warehouse
from tests.odd_shop import write_edge_case_snapshot
from tests.shop import (
    JUNE_1,
    copy_snapshot_with_overrides,
    parse_utc,
    customer,
    frame,
    gid,
    line,
    money,
    order,
    page,
    product,
    raw,
    read_rows,
    collect_sorted_rows,
    omit_fields,
    write_snapshot,
)
from tests.shuffles import capture_shuffle_metrics
from tests.sql_check import run_sql

RECORDS_SQL = """-- uses: all_records, record_blockers
SELECT origin, entity, every.gid, every.updated_at, every.written_at::DATE AS day, every.fault, fails_load, line_ids
FROM all_records every LEFT JOIN record_blockers USING (origin, entity, arrival, record_pos, record)
ORDER BY arrival, record_pos
"""


class ReferenceWarehouse:
    def __init__(self, snapshot_dir: str):
        records = run_sql(with_dependencies(RECORDS_SQL), snapshot_dir).to_pylist()
        self.incoming = [record for record in records if record["origin"] == "batch"]
        self.raw = {
            (record["entity"], record["gid"]): record
            for record in records
            if record["origin"] == "stored"
        }
        self.bookmarks = {
            row["entity"]: row["last_updated_at"]
            for row in read_rows(snapshot_dir, "meta_watermarks")
        }
        self.rejects = len(read_rows(snapshot_dir, "raw_rejects"))
        self.load_id = max(
            row["load_id"] for row in read_rows(snapshot_dir, "meta_load_audit")
        )
        self.published = None

    def load(
        self, records: list[dict], breaks: bool = False
    ) -> tuple[str, int, int, int]:
        extracted = 0
        rejected = 0
        loaded = {}
        new_bookmarks = {}
        for record in records:
            entity = record["entity"]
            updated_at = record["updated_at"] and record["updated_at"].replace(
                tzinfo=UTC
            )
            if updated_at and updated_at < self.bookmarks.get(entity, updated_at):
                continue
            extracted += 1
            if record["fault"] is None:
                loaded[entity, record["gid"]] = record
                new_bookmarks[entity] = max(
                    updated_at, new_bookmarks.get(entity, updated_at)
                )
            else:
                rejected += 1
        self.raw |= loaded
        self.rejects += rejected
        self.load_id += 1
        line_ids = [
            line_id for record in self.raw.values() for line_id in record["line_ids"]
        ]
        if (
            breaks
            or len(set(line_ids)) < len(line_ids)
            or any(record["fails_load"] for record in self.raw.values())
        ):
            return "FAILED", extracted, len(loaded), rejected
        self.bookmarks |= new_bookmarks
        self.published = self.load_id
        return "SUCCESS", extracted, len(loaded), rejected


def test_scheduled_loads_preserve_state_across_failures(spark, tmp_path):
    snapshot_dir = write_edge_case_snapshot(tmp_path)
    model = ReferenceWarehouse(snapshot_dir)
    expected = []
    for day in sorted({record["day"] for record in model.incoming}):
        outcome = model.load(
            [record for record in model.incoming if record["day"] == day]
        )
        order_count = sum(entity == "orders" for entity, _ in model.raw)
        expected.append(
            (
                day,
                model.load_id,
                *outcome,
                order_count,
                model.bookmarks.get("orders"),
                model.published,
            )
        )
    assert [row[2] for row in expected] == ["FAILED", "SUCCESS", "FAILED"]
    assert (
        collect_sorted_rows(queries.batch_load_schedule(spark, snapshot_dir))
        == expected
    )


def test_failed_load_can_be_recovered_and_rerun(spark, tmp_path):
    edge_case_dir = write_edge_case_snapshot(tmp_path / "odd")
    *loadable_pages, _blocking_page = (
        tuple(row.values()) for row in read_rows(edge_case_dir, "api_pages")
    )
    snapshot_dir = copy_snapshot_with_overrides(
        edge_case_dir, tmp_path / "sound", api_pages=loadable_pages
    )
    model = ReferenceWarehouse(snapshot_dir)
    expected = []
    for attempt in (1, 2, 3):
        records = [
            record
            for record in model.incoming
            if attempt > 1 or record["entity"] != "orders"
        ]
        expected.append(
            (
                attempt,
                *model.load(records, breaks=attempt == 1),
                len(model.raw),
                model.rejects,
            )
        )
    assert [row[1] for row in expected] == ["FAILED", "SUCCESS", "SUCCESS"]
    assert (
        collect_sorted_rows(queries.batch_load_restart(spark, snapshot_dir)) == expected
    )


def test_recovery_does_not_shuffle_stored_payloads(large_table_spark, tmp_path):
    # Synthetic notes: random hex strings that compress poorly and are not included in any star schema table.
    notes = [random.Random(seed).randbytes(10_000).hex() for seed in range(100)]
    stored_rows = [
        raw(order(order_id, note=note)) for order_id, note in enumerate(notes)
    ]
    pages = [page(1, "orders", [order(1), order(100)])]
    snapshot_dir = write_snapshot(tmp_path, raw_orders=stored_rows, api_pages=pages)
    with capture_shuffle_metrics(large_table_spark) as metrics:
        attempts = collect_sorted_rows(
            queries.batch_load_restart(large_table_spark, snapshot_dir),
            "attempt",
            "status",
            "raw_rows",
        )
    assert attempts == [(1, "FAILED", 100), (2, "SUCCESS", 101), (3, "SUCCESS", 101)]
    assert 0 < metrics.size < 0.5 * sum(map(len, notes))


@pytest.mark.parametrize(
    "query, column, counts, scans",
    [
        # The failed attempt writes no orders, so it counts the stored orders directly, in a separate scan.
        (queries.batch_load_restart, "raw_rows", [1000, 1001, 1001], 2),
        (queries.batch_load_schedule, "raw_order_rows", [1000, 1001], 1),
    ],
)
def test_report_merges_share_one_scan_of_stored_ids(
    large_table_spark, tmp_path, query, column, counts, scans
):
    # The total is deliberately unparseable: each load fails early, after its raw rows have been written.
    pages = [
        page(1, "orders", [order(1, total="N/A")]),
        page(2, "orders", [order(2), order(1000)], "2026-06-11"),
    ]
    stored_rows = [raw(order(order_id)) for order_id in range(1000)]
    report_df = query(
        large_table_spark,
        write_snapshot(tmp_path, raw_orders=stored_rows, api_pages=pages),
    )
    with capture_shuffle_metrics(large_table_spark) as metrics:
        assert collect_sorted_rows(report_df, column) == [(count,) for count in counts]
    assert metrics.rows_read // len(stored_rows) == scans


@pytest.fixture
def loader(spark, warehouse, tmp_path):
    return BatchLoader(
        warehouse, Archive(spark, str(tmp_path / "archive")), date(2026, 6, 12)
    )


def make_record_source(spark, **records_by_entity):
    pages = [
        page(page_id, entity, records)
        for page_id, (entity, records) in enumerate(records_by_entity.items())
    ]
    return partial(page_records, frame(spark, "api_pages", pages))


def test_repeated_loads_do_not_shuffle_incoming_payloads(large_table_spark, tmp_path):
    # Synthetic notes: random hex strings that compress poorly.
    notes = [random.Random(seed).randbytes(5_000).hex() for seed in range(100)]
    source = make_record_source(
        large_table_spark,
        products=[product(n % 50, note=note) for n, note in enumerate(notes)],
    )
    warehouse = Warehouse(large_table_spark, str(tmp_path / "warehouse"))
    archive = Archive(large_table_spark, str(tmp_path / "archive"))
    with capture_shuffle_metrics(large_table_spark) as metrics:
        for _ in range(3):
            BatchLoader(warehouse, archive, date(2026, 6, 12), raw_only=True).run(
                source
            )
        rows = collect_sorted_rows(warehouse.read("raw_products"), "load_id", "payload")
    assert sorted(
        (load_id, json.loads(payload)["note"]) for load_id, payload in rows
    ) == sorted((3, n) for n in notes[50:])
    assert 0 < metrics.size < 0.2 * sum(map(len, notes))


def test_load_persists_bookmarks_rejects_archive_and_audit(spark, warehouse, loader):
    newer = order(1, time="2026-06-05T00:00:00Z")
    older = order(1, total="7.00", unknown_field={"kept": [None]})
    result = loader.run(
        make_record_source(
            spark, products=[product(1)], orders=[newer, {"id": "x"}, older]
        )
    )

    assert result.counts == {
        "products": (1, 1, 0),
        "customers": (0, 0, 0),
        "orders": (3, 1, 1),
    }
    assert read_bookmarks(warehouse.read("meta_watermarks")) == {
        "products": parse_utc(JUNE_1),
        "orders": parse_utc("2026-06-05"),
    }
    assert collect_sorted_rows(
        warehouse.read("raw_rejects"), "payload", "reason", "load_id"
    ) == [('{"id":"x"}', "name: expected a string", 1)]
    archived = [
        (entity, day, load_id, json.loads(payload))
        for entity, day, load_id, payload in collect_sorted_rows(loader.archive.read())
    ]
    assert archived == [
        ("orders", loader.today, 1, older),
        ("products", loader.today, 1, product(1)),
    ]
    audit_df = warehouse.read("meta_load_audit").filter(
        col("finished_at") > col("started_at")
    )
    assert collect_sorted_rows(audit_df.drop("started_at", "finished_at")) == [
        (1, "SUCCESS", 4, 2, 1, None)
    ]
    assert published_load_id(warehouse) == 1


def test_load_failure_is_audited_and_raised(spark, warehouse, loader):
    source = make_record_source(spark, customers=[customer(1)])
    statuses_during_load = []

    def failing_source(entity):
        if entity == ENTITIES[-1]:
            statuses_during_load.extend(
                collect_sorted_rows(warehouse.read("meta_load_audit"), "status")
            )
            raise MemoryError("out of room")
        return source(entity)

    with pytest.raises(LoadFailedError) as exc_info:
        loader.attempt(failing_source)
    assert exc_info.value.result.totals == RowCounts(
        1, 1, 0
    ) and statuses_during_load == [("RUNNING",)]
    audit_df = warehouse.read("meta_load_audit")
    assert collect_sorted_rows(audit_df, "status", "rows_loaded", "error_text") == [
        ("FAILED", 1, "out of room")
    ]
    assert warehouse.read("raw_customers").count() == 1
    assert warehouse.read("meta_watermarks").isEmpty() and warehouse.published() is None
    log_rows = collect_sorted_rows(
        warehouse.read("meta_load_log"), "entity", "rows_loaded", "archive_location"
    )
    assert [row[:2] for row in log_rows] == [
        ("customers", 1),
        ("products", 0),
    ] and log_rows[1][2] is None
    assert loader.archive.read([log_rows[0][2]]).count() == 1


def test_dashboard_refreshes_only_after_successful_load(spark, tmp_path):
    valid_pages = [
        page(1, "customers", [customer(1)]),
        page(2, "orders", [order(1), order(2, total="5.01")]),
    ]
    dashboard_df = queries.dashboard_refresh(
        spark, write_snapshot(tmp_path / "good", api_pages=valid_pages)
    )
    actual = {
        name: (load_id, row_count, total and float(total))
        for name, load_id, row_count, total in collect_sorted_rows(dashboard_df)
    }
    assert (
        len(actual) == 9
        and actual["sales_kpis"] == (1, 1, 7.51)
        and actual["new_vs_repeat"] == (1, 2, 2)
    )
    assert actual["margin_summary"] == (1, 1, None) and actual["customer_cohorts"] == (
        1,
        1,
        1,
    )
    invalid_snapshot_dir = write_snapshot(
        tmp_path / "bad", api_pages=[page(1, "orders", [order(1, total="N/A")])]
    )
    assert (
        collect_sorted_rows(queries.dashboard_refresh(spark, invalid_snapshot_dir))
        == []
    )


def test_duplicate_line_id_blocks_publish_even_when_quality_gates_pass(spark, tmp_path):
    snapshot_dir = write_snapshot(
        tmp_path, raw_orders=[raw(order(n, lines=[line(1)])) for n in (1, 2)]
    )
    assert (
        collect_sorted_rows(
            quality_gate_report(spark, snapshot_dir), "passed", "published"
        )
        == [(True, False)] * 5
    )


def test_rejects_are_replayed_without_overwriting_newer_rows(
    spark, warehouse, tmp_path
):
    cases = [
        ("orders", omit_fields(order(1), "name"), "2026-03-01", None, "superseded", 1),
        (
            "orders",
            order(2, totalPriceSet=money(1.5)),
            "2026-04-01",
            None,
            "replaced",
            8,
        ),
        ("products", product(3, title=None), "2026-03-02", None, "superseded", 8),
        ("products", product(3, status=None), "2026-03-02", None, "inserted", 8),
        ("products", product(3), "2026-03-01", None, "superseded", 8),
        ("products", product(3, title=5), "2026-03-09", "title", "invalid", 8),
        ("orders", {"raw": "<html>"}, "2026-03-01", "id", "invalid", None),
        ("invoices", order(2), "2026-05-01", "entity", "invalid", None),
    ]
    rejects = [
        (n, entity, json.dumps(record), "x: y", 0, parse_utc(day))
        for n, (entity, record, day, *_) in enumerate(cases)
    ]
    snapshot_dir = write_snapshot(
        tmp_path / "shop",
        raw_orders=[raw(order(1)), raw(order(2))],
        raw_rejects=rejects,
        meta_load_audit=[(7, parse_utc("2026-04-01"), None, "RUNNING", 0, 0, 0, None)],
    )
    replayed = collect_sorted_rows(
        queries.reject_replay(spark, snapshot_dir),
        "reject_id",
        "fault",
        "outcome",
        "raw_load_id",
    )
    assert replayed == [(n, *case[3:]) for n, case in enumerate(cases)]

    warehouse.import_tables({"raw_rejects": frame(spark, "raw_rejects", rejects)})
    for _ in range(2):
        replay_rejects(warehouse, Leniency())
    products_df = warehouse.read("raw_products")
    audit_df = warehouse.read("meta_load_audit")
    assert collect_sorted_rows(products_df, "gid", "payload", "load_id") == [
        (gid("Product", 3), rejects[4][2], 1)
    ]
    assert collect_sorted_rows(audit_df, "load_id", "status", "rows_loaded") == [
        (1, "SUCCESS", 1),
        (2, "SUCCESS", 0),
    ]
