"""Compare each query with its reference SQL, where defined, on sample, edge-case and empty snapshots."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.plain_sql import load_statements
from tests.odd_shop import write_edge_case_snapshot
from tests.shop import write_snapshot
from tests.sql_check import assert_matches_sql

PACKAGES = ("jobs", "streaming", "ingest", "plans", "quality", "analytics")
STATEMENTS = load_statements()
QUERIES = {
    name: function
    for package in PACKAGES
    for name, function in vars(
        importlib.import_module(f"orderlake.{package}.queries")
    ).items()
    if name in STATEMENTS and function.__module__ == f"orderlake.{package}.queries"
}


@pytest.fixture(scope="module")
def shops(spark, large_table_spark, data_dir, tmp_path_factory):
    """Map each snapshot to its session and directory. The edge-case snapshot uses the large-table salted joins."""
    return {
        "ordinary": (spark, str(data_dir / "sf0.001")),
        "odd": (
            large_table_spark,
            write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        ),
        "empty": (spark, write_snapshot(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def results(request, shops):
    """Run the selected cases in a thread pool, since each spends most of its time waiting on small Spark jobs."""

    def run_query(name: str, shop: str):
        return QUERIES[name](*shops[shop]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["shop"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, shops, name, shop):
    assert_matches_sql(results[name, shop].result(), STATEMENTS[name], shops[shop][1])
