"""JSON Lines archive of the records written by each load, used to replay the raw layer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from orderlake.session import create_local_dataframe
from orderlake.storage.files import Folder, new_unique_token

_PARTITION_COLUMNS = ["entity", "load_date", "load_id"]
_PARTITION_SCHEMA = "entity string, load_date date, load_id bigint"
_PARTITION_PATH_TEMPLATE = "entity={}/load_date={}/load_id={}/attempt={}"


class Archive:
    """UTF-8 files with one record per line, partitioned as ``entity=/load_date=/load_id=/attempt=`` under any URI.

    A partition is visible only once its commit marker exists, so files from a failed attempt are never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._spark = spark
        self._markers = Folder(spark, f"{self.root}/_finished")

    def write(
        self, records: DataFrame, *, under: tuple[str, date, int] | None = None
    ) -> list[str]:
        """Archive each record's single-line ``payload``, partitioned by ``entity``, ``load_date`` and ``load_id``.

        Returns the records' partition paths. Committed partitions are left unchanged, and empty input creates none.
        If the input is non-empty and belongs to a single partition, pass its entity, date and load id as ``under``
        to skip the scan for distinct partition values.
        """
        partition_key = concat_ws(".", *_PARTITION_COLUMNS)
        if under:
            records = records.withColumns(
                {
                    name: lit(str(value))
                    for name, value in zip(_PARTITION_COLUMNS, under)
                }
            )
            partitions = {".".join(map(str, under))}
        else:
            partitions = {
                row[0] for row in records.select(partition_key).distinct().collect()
            }
        if new_partitions := partitions - self._locations().keys():
            attempt_id = new_unique_token()
            lines = records.filter(partition_key.isin(new_partitions)).select(
                *_PARTITION_COLUMNS, lit(attempt_id).alias("attempt"), "payload"
            )
            lines.write.mode("append").partitionBy(*_PARTITION_COLUMNS, "attempt").text(
                self.root
            )
            for partition in new_partitions:
                self._markers.touch(f"{partition}.{attempt_id}")
        return [
            location for key, location in self._locations().items() if key in partitions
        ]

    def read(self, locations: Sequence[str] | None = None) -> DataFrame:
        """Read the given locations, or all committed partitions, as ``entity, load_date, load_id, payload``.

        Filters on the first three columns use partition pruning.
        """
        paths = list(self._locations().values() if locations is None else locations)
        if not paths:
            return create_local_dataframe(
                self._spark, [], f"{_PARTITION_SCHEMA}, payload string"
            )
        reader = self._spark.read.schema(
            f"payload string, {_PARTITION_SCHEMA}, attempt string"
        )
        return (
            reader.option("basePath", self.root)
            .text(paths)
            .select(*_PARTITION_COLUMNS, "payload")
        )

    def last_load_id(self) -> int:
        """Return the highest load id in the archive, or 0 if it is empty."""
        return max((int(load_id) for _, _, load_id, _ in self._finished()), default=0)

    def _locations(self) -> dict[str, str]:
        return {
            ".".join(
                parts[:-1]
            ): f"{self.root}/{_PARTITION_PATH_TEMPLATE.format(*parts)}"
            for parts in self._finished()
        }

    def _finished(self) -> list[list[str]]:
        """Return the entity, date, load id and attempt id of every committed partition."""
        return [name.rsplit(".", 3) for name in self._markers.names()]
