"""Tests for Table, Archive and Scratch. Write failures and the partially written file are simulated."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, raise_error, sha2

from orderlake.jobs.upkeep import compact_tables
from orderlake.schemas import INT, STORED_TABLES, TEXT, TableSpec, columns
from orderlake.session import run_concurrently, create_local_dataframe
from orderlake.storage import table as table_module
from orderlake.storage.archive import Archive
from orderlake.storage.commits import CommitLog, parse_write_label
from orderlake.storage.control import update_bookmarks, read_bookmarks
from orderlake.storage.scratch import Scratch
from orderlake.storage.table import Table
from tests.shop import parse_utc, collect_sorted_rows
from tests.shuffles import capture_shuffle_metrics

SPEC = TableSpec(columns(key=TEXT, value=INT, optional=("value",)), key=("key",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SPEC)


@pytest.fixture
def pairs(spark):
    return lambda **values: create_local_dataframe(spark, values.items(), SPEC.schema)


def with_injected_failure(df):
    last_field = df.schema[-1]
    return df.repartition(2).withColumn(
        last_field.name, raise_error("the disk is on fire").cast(last_field.dataType)
    )


def test_last_write_wins_and_earlier_reads_keep_their_snapshot(table, pairs):
    table.write(pairs(a=1, b=1, c=1), "z")
    snapshot_df = table.read()
    table.write(pairs(b=2, c=2), "y")
    table.write(pairs(c=None, d=3), "x")
    assert collect_sorted_rows(table.read()) == [
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("d", 3),
    ]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_non_broadcast_merge_does_not_shuffle_unchanged_rows(
    large_table_spark, tmp_path, precedence
):
    spec = replace(
        SPEC, schema=columns(key=TEXT, value=INT, payload=TEXT), precedence=precedence
    )
    table = Table(large_table_spark, str(tmp_path / "table"), spec)
    expected = {}
    payload = concat(*(sha2(concat_ws(".", "id", lit(part)), 512) for part in range(8)))
    for value, keys in enumerate([range(3000), range(2950, 3050), range(3040, 3100)]):
        df = large_table_spark.range(keys.start, keys.stop)
        table.write(
            df.withColumns({"key": col("id"), "value": lit(value), "payload": payload}),
            f"w{value}",
        )
        expected |= dict.fromkeys(map(str, keys), value)
    with capture_shuffle_metrics(large_table_spark) as metrics:
        merged = table.read().collect()
    assert sorted((row.key, row.value) for row in merged) == sorted(expected.items())
    assert 0 < metrics.size < 0.2 * sum(len(row.payload) for row in merged)


@pytest.fixture(scope="module")
def odd_table(large_table_spark, tmp_path_factory):
    """Return a table with null, empty and duplicate keys in its initial and later writes, plus one empty write."""
    table = Table(
        large_table_spark, str(tmp_path_factory.mktemp("odd") / "table"), SPEC
    )
    for write_index, rows in enumerate(
        [
            [
                ("a", 1),
                ("a", 1),
                ("b", 1),
                ("b", 1),
                ("c", 1),
                ("", 1),
                (None, 1),
                (None, 1),
            ],
            [("b", 2), ("c", 2), ("d", 2), ("d", 2), (None, 2)],
            [],
            [("c", None), ("", 3), (None, 3)],
        ]
    ):
        table.write(
            create_local_dataframe(large_table_spark, rows, "key string, value int"),
            f"w{write_index}",
        )
    return table


def test_merge_materialized_in_scratch_matches_direct_read(
    large_table_spark, odd_table
):
    expected = [
        (None, 1),
        (None, 1),
        (None, 3),
        ("", 3),
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("c", None),
        ("d", 2),
    ]
    with Scratch(large_table_spark) as scratch:
        assert (
            collect_sorted_rows(odd_table.read(scratch=scratch))
            == collect_sorted_rows(odd_table.read())
            == expected
        )


def test_column_pruned_read_returns_same_keys(odd_table):
    assert collect_sorted_rows(odd_table.read(without="value")) == collect_sorted_rows(
        odd_table.read(), "key"
    )


@pytest.mark.parametrize("precedence", [(), ("value",)])
def test_column_pruned_read_selects_same_row_versions(
    large_table_spark, tmp_path, precedence
):
    spec = replace(
        SPEC, schema=columns(key=TEXT, value=INT, payload=TEXT), precedence=precedence
    )
    table = Table(large_table_spark, str(tmp_path / "table"), spec)
    assert collect_sorted_rows(table.read(without="payload")) == []
    for value, keys in [(2, "abc"), (3, "bd"), (1, "cd")]:
        table.write(
            create_local_dataframe(
                large_table_spark, [(key, value, "{}") for key in keys], spec.schema
            ),
            keys,
        )
    assert collect_sorted_rows(table.read(without="payload")) == collect_sorted_rows(
        table.read(), "key", "value"
    )


def test_write_is_idempotent_per_label(table, pairs):
    table.write(pairs(a=1), "load-1")
    assert (
        collect_sorted_rows(table.write(pairs(a=2), "load-1"))
        == collect_sorted_rows(table.read())
        == [("a", 1)]
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, pairs):
    table.write(pairs(a=1), "first")
    with pytest.raises(Exception, match="on fire"):
        table.write(with_injected_failure(pairs(a=2, b=2)), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.write(pairs(b=2), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_concurrent_writes_preserve_all_rows(spark, table, pairs):
    run_concurrently(
        spark, [lambda key=key: table.write(pairs(**{key: 1}), key) for key in "abcd"]
    )
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in "abcd"]


def test_table_seeded_from_existing_files_leaves_them_unchanged(spark, tmp_path, pairs):
    source_dir = tmp_path / "origin"
    pairs(a=1, b=1).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    table = Table(spark, str(tmp_path / "table"), SPEC, starts_from=str(source_dir))
    table.write(pairs(b=2), "change")
    table.compact()
    assert (collect_sorted_rows(table.read()), table.pending_changes()) == (
        [("a", 1), ("b", 2)],
        0,
    )
    assert sorted(source_dir.iterdir()) == source_files


def test_compaction_preserves_concurrent_write(table, pairs, monkeypatch):
    table.write(pairs(a=1), "first")
    table.write(pairs(b=1), "second")
    original_new_write_id = table_module.new_write_id

    def inject_concurrent_write(label, previous_writes):
        monkeypatch.undo()
        table.write(pairs(a=9), "meanwhile")
        return original_new_write_id(label, previous_writes)

    monkeypatch.setattr(table_module, "new_write_id", inject_concurrent_write)
    table.compact()
    assert (collect_sorted_rows(table.read()), table.pending_changes()) == (
        [("a", 9), ("b", 1)],
        1,
    )


def test_commit_delayed_past_other_writes_and_compactions_preserves_all_rows(
    table, pairs, monkeypatch
):
    table.write(pairs(a=1), "first")

    def add_delayed_commit(commit_log, write_id):
        monkeypatch.undo()
        for key in "cd":
            table.write(pairs(**{key: 1}), key)
            table.compact()
        commit_log.add(write_id)

    monkeypatch.setattr(CommitLog, "add", add_delayed_commit)
    table.write(pairs(b=1), "slow")
    assert collect_sorted_rows(table.read()) == [(key, 1) for key in "abcd"]


def test_compaction_prunes_commit_log_but_retains_label_history(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "it's a log"), TableSpec(SPEC.schema))
    for label in "vwxyzvz":
        table.write(pairs(a=1), label)
        table.compact()
    assert (table.read().count(), table.pending_changes(), table.labels()) == (
        5,
        0,
        ["z"],
    )
    assert all(map(table.has_write, "vwxyz")) and not table.has_write("u")
    assert parse_write_label(Path(table.superseded()[-1]).name) == "z"
    assert not any(
        Path(folder).name in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_bootstrap_stores_schemas_and_keeps_data(spark, warehouse):
    warehouse.bootstrap()
    schema_df = spark.read.parquet(f"{warehouse.root}/raw/erp_costs/write=schema")
    assert (
        schema_df.schema.simpleString()
        == STORED_TABLES["raw_erp_costs"].schema.simpleString()
    )
    update_bookmarks(
        warehouse,
        {
            "orders": parse_utc("2026-06-01T00:00:00.000001"),
            "products": parse_utc("2026-06-02"),
        },
    )
    update_bookmarks(warehouse, {"orders": None, "products": parse_utc("2026-01-01")})
    warehouse.bootstrap()
    assert compact_tables(warehouse) == ["meta_watermarks"]
    assert read_bookmarks(warehouse.read("meta_watermarks")) == {
        "orders": parse_utc("2026-06-01T00:00:00.000001"),
        "products": parse_utc("2026-01-01"),
    }


def test_raw_table_raises_for_unknown_entity(warehouse):
    with pytest.raises(ValueError, match="rejects"):
        warehouse.raw_table("rejects")


def test_archive_stores_each_load_exactly_once(spark, tmp_path):
    def create_records(*rows):
        return create_local_dataframe(
            spark, rows, "entity string, load_date date, load_id bigint, payload string"
        )

    archive = Archive(spark, (tmp_path / "archive").as_uri())
    load_date = date(2026, 6, 1)
    order_row = ("orders", load_date, 1, '{"note":"é\\n 😀"}')
    product_row = ("products", load_date, 2, "{}")
    archive.write(create_records())
    assert collect_sorted_rows(archive.read()) == [] and not list(
        tmp_path.glob("archive/entity=*")
    )
    archive.write(create_records(order_row))
    with pytest.raises(Exception, match="on fire"):
        archive.write(with_injected_failure(create_records(product_row)))
    failed_attempt_dir = (
        tmp_path
        / "archive/entity=products/load_date=2026-06-01/load_id=2/attempt=crashed"
    )
    failed_attempt_dir.mkdir(parents=True)
    (failed_attempt_dir / "part-0.txt").write_text('{"half": ')
    locations = archive.write(create_records(order_row, product_row))
    assert (
        collect_sorted_rows(archive.read(locations[:1])) == [order_row]
        and archive.write(create_records()) == []
    )
    assert collect_sorted_rows(archive.read()) == [order_row, product_row]


def test_archive_write_with_explicit_partition_scans_input_once(spark, tmp_path):
    partition = ("orders", date(2026, 6, 1), 7)
    payloads = ["", "{}", "{}", None]
    schema = "entity string, load_date date, load_id bigint, payload string"
    records_df = Scratch(spark).materialize(
        create_local_dataframe(
            spark, [(*partition, payload) for payload in payloads], schema
        )
    )
    explicit_archive = Archive(spark, str(tmp_path / "told"))
    inferred_archive = Archive(spark, str(tmp_path / "untold"))
    with capture_shuffle_metrics(spark) as metrics:
        locations = explicit_archive.write(records_df, under=partition)
        assert explicit_archive.write(records_df, under=partition) == locations
    assert metrics.rows_read == len(payloads) and metrics.rows == 0
    assert explicit_archive.write(records_df) == locations
    assert collect_sorted_rows(explicit_archive.read()) == collect_sorted_rows(
        inferred_archive.read(inferred_archive.write(records_df))
    ) and explicit_archive.read().count() == len(payloads)


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, pairs):
    other_scratch_df = Scratch(spark).materialize(pairs(a=1))
    with Scratch(spark) as scratch:
        scratch.materialize(pairs(b=1))
        scratch_dir = Path(scratch.path("").removeprefix("file:"))
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert scratch_dir.is_dir() and scratch_dir.parent == Path(
            checkpoint_dir.removeprefix("file:")
        )
    assert not scratch_dir.exists() and collect_sorted_rows(other_scratch_df) == [
        ("a", 1)
    ]
