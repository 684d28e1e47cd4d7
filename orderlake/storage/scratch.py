"""Intermediate results, written under the cluster's shared ``spark.checkpoint.dir``.

A written result outlives any executor, cuts the lineage, can be read by column, and tells Spark its true size.
"""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.storage.files import Folder, new_unique_token, write_parquet


class Scratch:
    """A per-run temporary directory, deleted when its ``with`` block exits or, failing that, on application exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(
            spark, f"{_shared_root(spark)}/orderlake-{new_unique_token()}"
        )
        self._folder.create()
        self._folder.file_system.deleteOnExit(self._folder.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.file_system.delete(self._folder.path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.path)

    def path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def materialize(self, df: DataFrame, *, compact: bool = False) -> DataFrame:
        """Write the DataFrame to Parquet and read it back. ``compact`` uses the warehouse compression and encoding."""
        path = self.path(new_unique_token())
        if compact:
            write_parquet(df, path)
        else:
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame to scratch storage that lasts until the application exits."""
    return Scratch(df.sparkSession).materialize(df)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_mode_root()


@cache
def _local_mode_root() -> str:
    """Return a fallback for ``spark.checkpoint.dir`` when Spark runs in local mode, as in tests."""
    return tempfile.mkdtemp(prefix="orderlake-")
