"""A merge-on-read Parquet table that supports upserts without rewriting or deleting existing data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from orderlake.operators.latest import (
    latest_per_key,
    bloom_semi_join,
    upsert,
    drop_older_versions,
)
from orderlake.schemas import TEXT, TableSpec
from orderlake.session import create_local_dataframe
from orderlake.storage.commits import CommitLog, parse_write_label, new_write_id
from orderlake.storage.files import Folder, new_unique_token, write_parquet
from orderlake.storage.scratch import Scratch

_COMPACTION = "compaction-"
_FOLDED_LIST = "_folded"
_EMPTY_WRITE = "schema"


class _TableState(NamedTuple):
    """The writes ``listed`` in the commit log, the ``base`` write, and the ``pending`` writes to merge into it."""

    listed: list[str]
    base: str | None
    pending: list[str]

    @property
    def superseded(self) -> list[str]:
        return sorted(set(self.listed) - {self.base, *self.pending})


class Table:
    """A merge-on-read table with one directory per write, so write cost depends only on the rows written.

    Every write has a label. Already committed labels are skipped, which makes a retried load or micro-batch
    idempotent. ``read`` returns a snapshot of the table that later writes do not affect.

    ``starts_from`` is the path of existing Parquet data to use as the table's initial rows. It is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        *,
        starts_from: str | None = None,
    ):
        self._home = Folder(spark, path)
        self.path = self._home.uri
        self.spec = spec
        self._spark = spark
        self._starts_from = starts_from
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._starts_from) or self._home.exists()

    def create(self) -> None:
        """Store the table's schema as an empty Parquet file, unless the table exists."""
        if not self.exists():
            self.read().write.mode("ignore").parquet(self._folder(_EMPTY_WRITE))

    def read(
        self, *, without: str | None = None, scratch: Scratch | None = None
    ) -> DataFrame:
        """Return the current snapshot. Each action on it recomputes the merge.

        For multiple actions, pass a ``scratch`` that outlives them: the expensive merge steps then run once, eagerly.
        If the table's one large column is not needed, exclude it via ``without``: the rest merges in fewer scans.
        """
        return self._merged(self._state(), without, scratch)

    def labels(self) -> list[str]:
        """Return the labels of the writes since the second-to-last compaction, oldest first."""
        return [
            parse_write_label(write_id)
            for write_id in self._log.read()
            if not _is_compaction(write_id)
        ]

    def has_write(self, label: str) -> bool:
        return label in self.labels() or self._log.is_retired(label)

    def write(self, rows: DataFrame, label: str) -> DataFrame:
        """Upsert ``rows``, which must contain at most one row per key.

        Return the rows as stored, or the input cast to the table schema when retrying an already compacted write.
        """
        state = self._state()
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.spec.schema)
        )
        write_id = next(
            (commit for commit in state.listed if parse_write_label(commit) == label),
            None,
        )
        if write_id in state.superseded or self._log.is_retired(label):
            return typed_df
        if write_id is None:
            write_id = new_write_id(label, state.listed)
            write_parquet(typed_df, self._folder(write_id))
            self._log.add(write_id)
        return self._scan([write_id]).drop("write")

    def pending_changes(self) -> int:
        """Return the number of writes that a read has to merge into the base."""
        return len(self._state().pending)

    def compact(self) -> None:
        """Compact the table into one directory with a manifest of its writes. Other writes are still merged on read."""
        state = self._state()
        if not state.pending:
            return
        write_id = new_write_id(f"{_COMPACTION}{new_unique_token()}", state.listed)
        write_parquet(self._merged(state), self._folder(write_id))
        Folder(self._spark, self._folder(write_id)).write_text(
            _FOLDED_LIST, "\n".join(state.listed)
        )
        self._log.add(write_id)
        # Retire only writes superseded by the previous compaction: a reader may not have seen this commit marker yet.
        self._log.retire(state.superseded)

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by the last compaction, for external cleanup."""
        return [self._folder(write_id) for write_id in self._state().superseded]

    def _state(self) -> _TableState:
        commits = self._log.read()
        writes = [write_id for write_id in commits if not _is_compaction(write_id)]
        if compaction_id := next(filter(_is_compaction, reversed(commits)), None):
            compacted = set(
                Folder(self._spark, self._folder(compaction_id))
                .read_text(_FOLDED_LIST)
                .split("\n")
            )
            return _TableState(
                commits,
                compaction_id,
                [write_id for write_id in writes if write_id not in compacted],
            )
        if self._starts_from or not writes:
            return _TableState(commits, None, writes)
        return _TableState(commits, writes[0], writes[1:])

    def _merged(
        self,
        state: _TableState,
        without: str | None = None,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        key = list(self.spec.key)
        narrow = without is not None
        excluded_cols = [without] if narrow else []
        base = (self._scan([state.base]) if state.base else self._first_rows()).drop(
            *excluded_cols
        )
        if not state.pending:
            return base.drop("write")
        changes = pending = self._scan(state.pending).drop(*excluded_cols)
        if not key:
            return base.unionByName(pending).drop("write")
        if self.spec.precedence:
            candidates = pending.unionByName(
                bloom_semi_join(base, pending.select(*key), key)
            )
            changes = latest_per_key(
                candidates, key, [*map(expr, self.spec.precedence), "write"]
            )
        elif len(state.pending) > 1:
            changes = drop_older_versions(
                pending, key, ["write"], narrow=narrow, scratch=scratch
            )
        merged = upsert(
            base,
            changes,
            key,
            changed_keys=pending.select(*key),
            narrow=narrow,
            scratch=scratch,
        )
        return merged.drop("write")

    def _first_rows(self) -> DataFrame:
        if self._starts_from:
            df = self._spark.read.schema(self.spec.schema).parquet(self._starts_from)
        elif self._home.has(f"write={_EMPTY_WRITE}"):
            df = self._scan([_EMPTY_WRITE])
        else:
            df = create_local_dataframe(self._spark, [], self.spec.schema)
        return df.withColumn("write", lit(None).cast(TEXT))

    def _scan(self, write_ids: list[str]) -> DataFrame:
        schema = StructType([*self.spec.schema, StructField("write", TEXT)])
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, write_ids))
        )

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/write={write_id}"


def _is_compaction(write_id: str) -> bool:
    return parse_write_label(write_id).startswith(_COMPACTION)
