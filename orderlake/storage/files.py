"""File operations that DataFrame readers and writers do not provide.

They use the session's Hadoop file systems, so they support any URI that Spark can write to.
"""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def new_unique_token() -> str:
    """Return a random token for building names that are unique across writes and applications."""
    return uuid.uuid4().hex[:16]


def write_parquet(df: DataFrame, uri: str) -> None:
    """Write a new warehouse table directory. Parquet v2 delta-encodes the common prefixes of consecutive IDs."""
    df.write.options(**{"compression": "zstd", "parquet.writer.version": "v2"}).parquet(
        uri
    )


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._to_path(uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._to_path(self.path, name))

    def create(self) -> None:
        self.file_system.mkdirs(self.path)

    def touch(self, name: str) -> None:
        """Create an empty file. Unlike a directory rename, this is also atomic on object stores."""
        self.file_system.create(self._to_path(self.path, name), False).close()

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self.file_system.create(self._to_path(self.path, name), True)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self.file_system.open(self._to_path(self.path, name))) as stream:
            return stream.readAllBytes().decode()

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        self.file_system.rename(
            self._to_path(self.path, name), self._to_path(target.path, new_name)
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        # Fetch the listing as a single string: one JVM call per entry takes seconds for thousands of entries.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.path)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        delimiter = f",{self.file_system.getUri().getScheme()}:"
        return sorted(
            path.rpartition("/")[2] for path in listing.split(delimiter) if path
        )
