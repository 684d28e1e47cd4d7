"""The warehouse: four layers of Parquet tables under one root.

``raw`` holds the last record written per ID, and ``meta`` holds the audit log, bookmarks and event ledger.
``staging`` and ``curated`` are rebuilt from ``raw``; readers see a build only once it has been published.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import LOAD_LOG, STORED_TABLES, STREAM_LOAD_ID, raw_table_name
from orderlake.session import run_concurrently, configure
from orderlake.storage.commits import CommitLog, parse_write_label, new_write_id
from orderlake.storage.files import Folder, write_parquet
from orderlake.storage.table import Table

LAYERS = ("raw", "staging", "curated", "meta")
STAGING_TABLES = ("stg_orders", "stg_order_items", "stg_products", "stg_customers")
STAR_TABLES = (
    "dim_date",
    "dim_product",
    "dim_customer",
    "dim_inventory",
    "fact_orders",
    "fact_order_items",
)
COST_TABLES = ("dim_inventory", "fact_order_items")

_BY_DELIVERY_TIME = "_orders_by_delivery_time"
# On timestamp ties, streaming writes take precedence over batch loads, and both over the warehouse's initial data.
_DELIVERY_PRECEDENCE = (
    "loaded_at",
    f"write is not null and load_id = {STREAM_LOAD_ID}",
)


class Build:
    """One version of the staging and star schema tables, each in its own directory.

    A build named ``<full build>+<revision>`` has its own ``COST_TABLES`` and shares the rest with the full build.
    """

    def __init__(self, spark: SparkSession, root: str, build_id: str):
        self.build_id = build_id
        self.whole_build_id = build_id.partition("+")[0]
        self.label = parse_write_label(self.whole_build_id)
        self.spark = spark
        self._root = root
        self._tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return a DataFrame that reads it back from storage."""
        write_parquet(df, self._path(name))
        self._tables[name] = self.spark.read.schema(df.schema).parquet(self._path(name))
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(self._path(name))
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in STAGING_TABLES + STAR_TABLES}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def _path(self, name: str) -> str:
        layer = "staging" if name in STAGING_TABLES else "curated"
        return f"{self._root}/{layer}/{name}/{self.build_id if name in COST_TABLES else self.whole_build_id}"


class Warehouse:
    """The tables under ``root``. One batch load, one cost sync and one order stream may write concurrently.

    ``starts_from`` maps table names to existing Parquet data, which is used as initial data without being copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        starts_from: Mapping[str, str] | None = None,
    ):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._starts_from = dict(starts_from or {})
        self._publications = CommitLog(spark, f"{self.root}/curated")
        self._raw_layer = Folder(spark, f"{self.root}/raw")

    def bootstrap(self) -> None:
        """Create any missing layers and raw and meta tables, leaving existing data unchanged."""
        for layer in LAYERS:
            Folder(self.spark, f"{self.root}/{layer}").create()
        run_concurrently(
            self.spark,
            [
                table.create
                for table in map(self.table, STORED_TABLES)
                if not table.exists()
            ],
        )

    def import_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Import tables from a previous data store. This is idempotent: each table is imported only once."""
        import_tasks = [
            partial(self.table(name).write, df, "import") for name, df in tables.items()
        ]
        run_concurrently(self.spark, import_tasks)

    def order_by_delivery_time(self) -> None:
        """Switch raw orders from last-write-wins to keeping the version with the latest source delivery time.

        Concurrent writers, such as a backfill and a stream that is catching up, then produce the same table
        regardless of which finishes first. The setting is persisted, so it applies to every job.
        """
        self._raw_layer.write_text(_BY_DELIVERY_TIME, "")

    def table(self, name: str) -> Table:
        layer, _, short_name = name.partition("_")
        spec = LOAD_LOG if name == "meta_load_log" else STORED_TABLES[name]
        if name == "raw_orders" and self._raw_layer.has(_BY_DELIVERY_TIME):
            spec = replace(spec, precedence=_DELIVERY_PRECEDENCE)
        return Table(
            self.spark,
            f"{self.root}/{layer}/{short_name}",
            spec,
            starts_from=self._starts_from.get(name),
        )

    def raw_table(self, entity: str) -> Table:
        return self.table(raw_table_name(entity))

    def read(self, name: str, **options) -> DataFrame:
        """Return a table's current snapshot, passing ``options`` to ``Table.read``."""
        return self.table(name).read(**options)

    def new_build(self, label: str) -> Build:
        return Build(
            self.spark, self.root, new_write_id(label, self._publications.read())
        )

    def new_cost_revision(self, build: Build) -> Build:
        """Return a revision that sorts after ``build`` but before any later full build, which it must not supersede."""
        revision = build.build_id.partition("+")[2]
        revision_id = new_write_id("costs", [revision] if revision else [])
        return Build(self.spark, self.root, f"{build.whole_build_id}+{revision_id}")

    def publish(self, build: Build) -> None:
        """Atomically switch readers to all tables of the build."""
        self._publications.add(build.build_id)

    def published(self) -> Build | None:
        """Return the latest published build, or ``None`` if there is none."""
        build_ids = self._publications.read()
        return Build(self.spark, self.root, build_ids[-1]) if build_ids else None
