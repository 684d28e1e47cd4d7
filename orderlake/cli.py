"""Command-line entry points for ``spark-submit`` or a scheduler. Exit status 1 indicates a data error."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from orderlake.analytics.margin import DEFAULT_COST_RATIO
from orderlake.errors import DataError
from orderlake.ingest.validation import Leniency
from orderlake.jobs.batch_load import BatchLoader
from orderlake.jobs.cost_sync import COST_MASTER, merge_cost_estimates, sync_costs
from orderlake.jobs.dashboard import Dashboard
from orderlake.jobs.rebuild import rebuild, refresh_costs
from orderlake.jobs.reject_replay import replay_rejects
from orderlake.jobs.upkeep import compact_tables, restore_from_archive
from orderlake.plans.layouts import ORDER
from orderlake.schemas import STORED_TABLES
from orderlake.session import start_session
from orderlake.sources import erp
from orderlake.sources.api_pages import page_records, filter_by_extract_date, read_pages
from orderlake.sources.deliveries import read_delivery_stream
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.archive import Archive
from orderlake.storage.table import Table
from orderlake.storage.warehouse import Warehouse
from orderlake.streaming.live_views import (
    DailyRevenue,
    EarlyEdits,
    OutcomeLog,
    StockDepletion,
)
from orderlake.streaming.monitors import DeliveryHealth, UpdateBursts
from orderlake.streaming.order_ingest import OrderIngest, warehouse_consumers
from orderlake.streaming.runs import StreamJob

logger = logging.getLogger(__name__)

# Read secrets from the environment to keep them out of process lists and the Spark configuration.
SECRET_VARIABLE = "ORDERLAKE_SIGNING_SECRET"
ERP_LOGIN_VARIABLES = {
    "user": "ORDERLAKE_ERP_USER",
    "password": "ORDERLAKE_ERP_PASSWORD",
}

LIVE_VIEWS = {
    "outcomes": OutcomeLog,
    "revenue": DailyRevenue,
    "stock": StockDepletion,
    "edits": EarlyEdits,
}
MONITORS = {"health": DeliveryHealth, "bursts": UpdateBursts}


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    warehouse = Warehouse(
        start_session(f"orderlake {options.command}"), options.warehouse
    )
    try:
        options.job(warehouse, options)
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create missing layers and tables, and optionally populate them from a snapshot."""
    warehouse.bootstrap()
    if options.by_delivery_time:
        warehouse.order_by_delivery_time()
    if options.import_from:
        snapshot = Snapshot(warehouse.spark, options.import_from)
        warehouse.import_tables({name: snapshot.read(name) for name in STORED_TABLES})


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load landed API pages and publish a new build."""
    pages = read_pages(warehouse.spark, options.pages, options.format)
    if options.extract:
        pages = filter_by_extract_date(pages, options.extract)
    loader = BatchLoader(warehouse, _archive(warehouse, options), options.today)
    result = loader.attempt(
        partial(page_records, pages), full=options.full, load_date=options.extract
    )
    if result.error:
        raise result.error


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish a new build from the current raw layer."""
    logger.info("published %s", rebuild(warehouse, options.today).build_id)


def _sync_costs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Sync changed cost and stock rows from the ERP and publish the recalculated margins."""
    result = sync_costs(warehouse, _erp_costs(warehouse, options))
    logger.info("synced %d rows, up to %s", result.rows_synced, result.bookmark)
    if not options.no_publish and (build := refresh_costs(warehouse)):
        logger.info("published %s", build.build_id)


def _replay_rejects(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load previously rejected records that pass relaxed validation rules."""
    outcomes = replay_rejects(
        warehouse,
        Leniency(tuple(options.may_be_missing), tuple(options.may_be_numbers)),
    )
    logger.info("outcomes: %s", dict(outcomes.groupBy("outcome").count().collect()))


def _estimate_costs(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge costs estimated from selling prices into a cost master."""
    cost_master = Table(
        warehouse.spark, options.master, COST_MASTER, starts_from=options.starts_from
    )
    line_items = ORDER.items(warehouse.read("raw_orders"), "sku", "unit_price")
    merge_cost_estimates(cost_master, line_items, datetime.now(UTC), options.cost_ratio)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest landed webhook deliveries."""
    secret = _signing_secret()
    view_updaters = [LIVE_VIEWS[name](warehouse).update for name in options.views]
    ingest = OrderIngest(
        warehouse,
        secret,
        [*warehouse_consumers(warehouse), *view_updaters],
        options.allow_late_files,
    )
    _run_stream(ingest, warehouse, options)


def _monitor(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Monitor landed webhook deliveries without ingesting them."""
    _run_stream(
        MONITORS[options.monitor](warehouse, _signing_secret()), warehouse, options
    )


def _dashboard(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Refresh the dashboard tables from the published build."""
    logger.info(
        "wrote %s",
        ", ".join(Dashboard(warehouse).refresh())
        or "nothing, as no build is published",
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact pending writes in the raw, meta and live tables."""
    logger.info(
        "compacted %s",
        ", ".join(compact_tables(warehouse, options.min_pending)) or "nothing",
    )


def _restore(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restore archived records that are missing from the raw layer."""
    restore_from_archive(warehouse, _archive(warehouse, options))


def _archive(warehouse: Warehouse, options: argparse.Namespace) -> Archive:
    return Archive(warehouse.spark, options.archive or f"{warehouse.root}/archive")


def _erp_costs(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if not options.source.startswith("jdbc:"):
        return erp.read_cost_files(warehouse.spark, options.source, options.format)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in ERP_LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    predicates = (
        erp.hash_partition_predicates(options.slice_by, options.slices)
        if options.slice_by
        else ()
    )
    return erp.read_cost_table(
        warehouse.spark, options.source, options.table, predicates, credentials
    )


def _signing_secret() -> str:
    if not os.environ.get(SECRET_VARIABLE):
        raise SystemExit(
            f"{SECRET_VARIABLE} is not set; every delivery would be dropped as unauthorized"
        )
    return os.environ[SECRET_VARIABLE]


def _run_stream(
    job: StreamJob, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    deliveries = read_delivery_stream(
        warehouse.spark, options.landing, options.max_files
    )
    job.start(deliveries, options.checkpoint, options.every).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.add_argument(
            "--warehouse", required=True, help="root URI of the warehouse"
        )
        command_parser.set_defaults(job=job)
        return command_parser

    init = add_command("init", _init)
    init.add_argument(
        "--import-from", help="snapshot folder to fill a new warehouse from"
    )
    init.add_argument(
        "--by-delivery-time",
        action="store_true",
        help="let the order version delivered last win",
    )

    replay = add_command("replay-rejects", _replay_rejects)
    replay.add_argument(
        "--may-be-missing",
        nargs="*",
        default=[],
        help="required fields that may be null or missing",
    )
    replay.add_argument(
        "--may-be-numbers",
        nargs="*",
        default=[],
        help="required fields that may be JSON numbers",
    )

    add_command("dashboard", _dashboard)
    add_command("compact", _compact).add_argument(
        "--min-pending", type=int, default=1, help="fewest writes worth folding"
    )
    build = add_command("rebuild", _rebuild)
    restore = add_command("restore", _restore)

    load = add_command("load", _load)
    load.add_argument("--pages", required=True, help="URI of the landed pages")
    load.add_argument(
        "--extract",
        type=date.fromisoformat,
        help="load only the pages fetched on this date",
    )
    load.add_argument(
        "--full", action="store_true", help="load every record, whatever the bookmarks"
    )

    sync = add_command("sync-costs", _sync_costs)
    sync.add_argument(
        "--source", required=True, help="a JDBC URL, or the URI of exported files"
    )
    sync.add_argument(
        "--table", default="product_costs", help="the database's cost table"
    )
    sync.add_argument(
        "--slice-by", help="SQL that maps a row to a number from 0 to {count} - 1"
    )
    sync.add_argument(
        "--slices",
        type=int,
        default=8,
        help="connections to read over, with --slice-by",
    )
    sync.add_argument(
        "--no-publish", action="store_true", help="leave the margins to the next build"
    )

    estimate = add_command("estimate-costs", _estimate_costs)
    estimate.add_argument(
        "--master", required=True, help="URI of the cost master to write"
    )
    estimate.add_argument(
        "--starts-from", help="Parquet export of the ERP that the master continues"
    )
    estimate.add_argument(
        "--cost-ratio",
        type=Decimal,
        default=DEFAULT_COST_RATIO,
        help="cost as a share of price",
    )

    stream = add_command("stream", _stream)
    monitor = add_command("monitor", _monitor)
    stream.add_argument(
        "--views",
        nargs="*",
        choices=LIVE_VIEWS,
        default=[],
        help="live views to keep as well",
    )
    stream.add_argument(
        "--allow-late-files",
        action="store_true",
        help="go on when files land out of order",
    )
    monitor.add_argument("monitor", choices=MONITORS)

    for command in (load, build):
        command.add_argument(
            "--today",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="as YYYY-MM-DD",
        )
    for command in (load, restore):
        command.add_argument(
            "--archive", help="root URI of the archive; by default inside the warehouse"
        )
    for command in (load, sync):
        command.add_argument(
            "--format", default="parquet", help="format of the source's files"
        )
    for command in (stream, monitor):
        command.add_argument(
            "--landing",
            required=True,
            help="URI under which deliveries land as Parquet",
        )
        command.add_argument(
            "--checkpoint",
            required=True,
            help="URI at which this stream keeps its progress",
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        command.add_argument(
            "--max-files", type=int, help="the most files to take into one micro-batch"
        )
    return parser
