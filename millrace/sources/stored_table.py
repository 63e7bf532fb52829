"""Versioned Parquet tables with atomic commits.

Plain Parquet doesn't support updates, and readers may see a partial append. Here each change is
written to its own folder and committed by publishing a small version file that lists the table's
folders. The cost of a change is therefore proportional to the rows it touches, a job that fails
before committing leaves the table unchanged, and published files are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.scratch import materialize
from millrace.sizing import broadcast_if_small, is_small
from millrace.sources.folders import Folder, UniqueFolder

Mode = Literal["append", "upsert", "replace"]
RowFilter = Callable[[DataFrame], DataFrame]

# Size-tiered compaction: merge the newest folders once this many are of similar size. This keeps
# both the folder count and write amplification logarithmic.
FOLD_AT = 8


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer has committed since this writer read the table."""


class ChangeId(NamedTuple):
    """Idempotency key for a change. Sequence numbers increase monotonically per writer."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    last_changes: dict[str, tuple[int, str | None]] = field(default_factory=dict)

    def after(
        self, mode: Mode, folder: str | None, change_id: ChangeId | None
    ) -> _Version:
        folders, upserts = {
            "append": (self.folders + _as_list(folder), self.upserts),
            "upsert": (self.folders, self.upserts + _as_list(folder)),
            "replace": (_as_list(folder), []),
        }[mode]
        change_entry = (
            {change_id.writer: (change_id.sequence, folder)} if change_id else {}
        )
        return _Version(
            self.number + 1, folders, upserts, self.last_changes | change_entry
        )


class StoredTable:
    """A snapshot of a table taken when opened, plus changes committed through this instance."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self._versions = Folder(spark, f"{self.path}/versions")
        latest = self._versions.last_name("[0-9]*.json")
        self._version = (
            _Version(**self._versions.read_json(latest)) if latest else _Version()
        )

    def reopen(self) -> StoredTable:
        """Return a new instance at the latest committed version."""
        return StoredTable(self.spark, self.path, self.schema, self.key)

    def start_from(self, parquet_path: str) -> StoredTable:
        """Create the table as a shallow clone of existing Parquet data, unless it already exists.

        The source files are referenced rather than copied, and are never modified. Call
        ``compact`` to remove the dependency on them.
        """
        if self._version.number == 0:
            source_path = Folder(self.spark, parquet_path).path
            self._publish(self._version.after("replace", source_path, None))
        return self

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return an immutable snapshot of the current rows, empty if the table doesn't exist.

        ``row_filter`` runs before folders are merged, and may filter by key or transform
        non-key columns.
        """
        return self._rows(self._version, row_filter)

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose keys occur in ``lookup_df``, or all rows if the table is small.

        A range filter on the first key column enables file skipping, and a small key set is
        broadcast, so the data shuffled per batch doesn't grow with the table.
        """
        if is_small(table_df := self.read()):
            return table_df
        keys = materialize(
            lookup_df.select(F.struct(*self.key).alias("_wanted")).distinct()
        )
        key_col = F.col(self.key[0])
        lookup_col = F.col("_wanted")[self.key[0]]
        in_range = (
            key_col.between(*keys.agg(F.min(lookup_col), F.max(lookup_col)).first())
            | key_col.isNull()
        )
        keys, join_condition = broadcast_if_small(keys), F.struct(*self.key) == F.col(
            "_wanted"
        )
        return self.read(
            lambda rows: rows.filter(in_range).join(keys, join_condition, "left_semi")
        )

    def is_absent(self) -> bool:
        """Return whether the table has no committed version."""
        return self._version.number == 0

    def written_by(self, change_id: ChangeId | None) -> DataFrame | None:
        """Return the rows written by a change, or ``None`` if it has not been committed."""
        if change_id is None or change_id.writer not in self._version.last_changes:
            return None
        sequence, folder = self._version.last_changes[change_id.writer]
        if change_id.sequence < sequence:
            raise ValueError(
                f"{change_id} is older than change {sequence} of the same writer."
            )
        return self._scan(_as_list(folder)) if change_id.sequence == sequence else None

    def append(self, rows: DataFrame, change_id: ChangeId | None = None) -> DataFrame:
        """Append rows and return them as written. Their keys must not already be in the table."""
        return self._apply(rows, "append", change_id)

    def append_missing(self, rows: DataFrame) -> DataFrame:
        """Append only rows whose key is not in the table. The input must have one row per key."""
        if not self.is_absent():
            rows = materialize(rows)
            stored_keys = self.read_for(rows).select(
                F.struct(*self.key).alias("_stored_key")
            )
            rows = rows.join(
                stored_keys, F.struct(*self.key) == F.col("_stored_key"), "left_anti"
            )
        return self.append(rows)

    def upsert(self, rows: DataFrame, change_id: ChangeId | None = None) -> DataFrame:
        """Insert or replace rows by key. Input keys must be unique and non-null."""
        return self._apply(rows, "upsert", change_id)

    def replace(self, rows: DataFrame, change_id: ChangeId | None = None) -> DataFrame:
        """Overwrite the table's contents with the given rows."""
        return self._apply(rows, "replace", change_id)

    def compact(self) -> None:
        """Rewrite the table into one folder sorted by key, so that key filters skip most files."""
        self.replace(self.read().orderBy(*self.key) if self.key else self.read())

    def folders_in_use(self) -> list[str]:
        """List the folders this version references. Other data folders may be cleaned up."""
        replay_folders = [
            folder for _, folder in self._version.last_changes.values() if folder
        ]
        return sorted({*self._version.folders, *self._version.upserts, *replay_folders})

    def stage(
        self, rows: DataFrame, mode: Mode, change_id: ChangeId | None = None
    ) -> PendingChange:
        """Write a change that stays invisible to readers until it is committed."""
        version = self._version
        if mode == "upsert" and not self.key:
            raise ValueError("Only a table with a key takes upserts.")
        if mode == "upsert":
            version = replace(
                version, upserts=self._folded(version.upserts, self._newest_rows)
            )
        elif mode == "append":
            version = replace(
                version, folders=self._folded(version.folders, self._scan)
            )
        folder = self._write(rows)
        return PendingChange(
            self, version.after(mode, folder, change_id), self._scan(_as_list(folder))
        )

    def _folded(
        self, folders: list[str], merge_fn: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        """Compact the newest folders, stopping at one over twice the total size of newer ones."""
        if len(folders) < FOLD_AT:
            return folders
        sizes = [Folder(self.spark, folder).size() for folder in folders]
        start = len(folders) - 1
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if len(folders) - start < FOLD_AT:
            return folders
        return folders[:start] + _as_list(
            self._write(merge_fn(folders[start:]).hint("rebalance"))
        )

    def _apply(
        self, rows: DataFrame, mode: Mode, change_id: ChangeId | None
    ) -> DataFrame:
        committed_df = self.written_by(change_id)
        if committed_df is not None:
            return committed_df
        pending = self.stage(rows, mode, change_id)
        pending.commit()
        return pending.rows

    def _write(self, rows: DataFrame) -> str | None:
        """Write rows to a new folder and return its path. If empty, delete it and return None."""
        folder = UniqueFolder(self.spark, f"{self.path}/data")
        rows.select(*self.columns).to(StructType.fromDDL(self.schema)).write.parquet(
            folder.path
        )
        if self._scan([folder.path]).isEmpty():
            folder.remove()
            return None
        return folder.path

    def _publish(self, version: _Version) -> None:
        try:
            self._versions.publish_json(f"{version.number:012}.json", asdict(version))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.path} has changed; run the job again."
            ) from error
        self._version = version

    def _scan(
        self, folders: Sequence[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df if row_filter is None else row_filter(df)

    def _rows(
        self, version: _Version, row_filter: RowFilter | None = None
    ) -> DataFrame:
        if not version.upserts:
            return self._scan(version.folders, row_filter)
        upserted_df = self._newest_rows(version.upserts, row_filter)
        if not version.folders:
            return upserted_df
        unchanged_df = self._scan(version.folders, row_filter).join(
            self._scan(version.upserts, row_filter).select(*self.key),
            self.key,
            "left_anti",
        )
        return upserted_df.unionByName(unchanged_df)

    def _newest_rows(
        self, upserts: Sequence[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        scans = [self._scan([folder], row_filter) for folder in upserts]
        if len(scans) == 1:
            return scans[0]
        layers = [
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(scans)
        ]
        latest = F.max_by(F.struct(*scans[0].columns), "_layer").alias("newest")
        return (
            reduce(DataFrame.union, layers)
            .groupBy(*self.key)
            .agg(latest)
            .select("newest.*")
        )


class PendingChange:
    """A staged change awaiting ``commit`` or ``rollback``. ``rows`` holds the staged data."""

    def __init__(self, table: StoredTable, version: _Version, rows: DataFrame):
        self.rows = rows
        self._table = table
        self._version = version
        self._open = True

    def read(self) -> DataFrame:
        """Return the full table with the staged change applied."""
        return self._table._rows(self._version)

    def commit(self) -> None:
        """Atomically make the change visible to subsequent readers."""
        self._end()
        self._table._publish(self._version)

    def rollback(self) -> None:
        """Discard the change. No version references its folder, so readers never see it."""
        self._end()

    def _end(self) -> None:
        if not self._open:
            raise RuntimeError("This change has already been committed or rolled back.")
        self._open = False


def _as_list(folder: str | None) -> list[str]:
    return [] if folder is None else [folder]
