"""Commit markers that record completed writes.

Data is always written to a new folder and becomes visible only once its marker exists, making writes atomic.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from orderlake.storage.files import Folder, new_unique_token


def new_write_id(label: str, earlier: list[str]) -> str:
    """Generate a unique write attempt id for ``label`` (e.g. ``load-7``) that sorts after the ids in ``earlier``."""
    sequence_number = int(earlier[-1].partition(".")[0]) + 1 if earlier else 1
    return f"{sequence_number:012d}.{label}.{new_unique_token()}"


def parse_write_label(write_id: str) -> str:
    return write_id.partition(".")[2].rpartition(".")[0]


class CommitLog:
    """Log of committed writes, stored as marker files under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = Folder(spark, f"{base_path}/_commits")
        self._retired = Folder(spark, f"{base_path}/_retired")

    def read(self) -> list[str]:
        """Return the ids of committed writes in start order, excluding retired ones."""
        return self._folder.names()

    def add(self, write_id: str) -> None:
        self._folder.touch(write_id)

    def retire(self, write_ids: Iterable[str]) -> None:
        """Move markers from the active log to ``_retired``, where they can still be looked up by label."""
        self._retired.create()
        for write_id in write_ids:
            self._folder.move(write_id, self._retired, parse_write_label(write_id))

    def is_retired(self, label: str) -> bool:
        return self._retired.has(label)
