"""Versioned Parquet tables with time travel.

Spark writes every change to a new folder under ``data``. A small JSON entry under ``log`` then lists the folders
that make up the new snapshot. Readers rely only on the log, so partial writes are never visible, and unchanged
partitions are shared with the previous snapshot. A table supports one writer at a time.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tellerhouse.session import get_shuffle_partitions
from tellerhouse.sources import files

Note = Mapping[str, Any]
PartitionValue = date | int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# With fewer buckets, several dates would hash to the same one and skew the write tasks.
_MIN_REBALANCE_BUCKETS = 256


class UnknownSnapshot(LookupError):
    """Raised when the requested snapshot is not in the table's history."""


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. ``note`` holds custom commit metadata, such as the source batch ID."""

    snapshot_id: int
    committed_at: str
    operation: str
    schema: dict
    folders: list[str]
    note: Note

    @property
    def layout(self) -> StructType:
        """The snapshot's schema as a ``StructType``."""
        return StructType.fromJson(self.schema)


def _get_balanced_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that produces a few evenly sized files per partition, splitting skewed ones across tasks."""
    if not partition_by:
        return df.write
    num_buckets = max(get_shuffle_partitions(df.sparkSession), _MIN_REBALANCE_BUCKETS)
    return df.hint("rebalance", num_buckets, *partition_by).write.partitionBy(
        *partition_by
    )


def _generate_write_id() -> str:
    """Return a unique write ID, prefixed with a letter so that Spark never infers a numeric type."""
    return f"w{uuid4().hex}"


def _format_partition_value(value: PartitionValue) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by one date or integer column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def snapshot_ids(self) -> list[int]:
        """Return the snapshot IDs in commit order, starting at 1."""
        return [
            int(name.removesuffix(".json"))
            for name in files.list_names(self.spark, f"{self.path}/log")
        ]

    def exists(self) -> bool:
        """Whether anything has been committed."""
        return bool(self.snapshot_ids())

    def snapshot(self, snapshot_id: int | None = None) -> Snapshot:
        """Return the log entry of a snapshot, by default the latest."""
        snapshot_ids = self.snapshot_ids()
        if not snapshot_ids:
            raise UnknownSnapshot(f"Nothing has been committed to {self.path}")
        if snapshot_id is not None and snapshot_id not in snapshot_ids:
            raise UnknownSnapshot(
                f"{self.path} has no snapshot {snapshot_id}; its latest is {snapshot_ids[-1]}"
            )
        return self._entry(snapshot_ids[-1] if snapshot_id is None else snapshot_id)

    def history(self) -> DataFrame:
        """Return the ``snapshot_id``, ``committed_at`` and ``operation`` of every snapshot."""
        schema = "snapshot_id bigint, committed_at timestamp, operation string"
        return self.spark.read.schema(schema).json(f"{self.path}/log")

    def notes(self, key: str) -> Iterator[Any]:
        """Iterate over the commit metadata values stored under ``key``, newest first."""
        entries = (
            self._entry(snapshot_id) for snapshot_id in reversed(self.snapshot_ids())
        )
        return (entry.note[key] for entry in entries if key in entry.note)

    def read(
        self,
        snapshot_id: int | None = None,
        partitions: Iterable[PartitionValue] | None = None,
    ) -> DataFrame:
        """Read a snapshot, by default the latest, optionally pruned to the given partitions."""
        snapshot = self.snapshot(snapshot_id)
        if partitions is None:
            return self._scan(snapshot.layout, snapshot.folders)
        partition_values = set(map(_format_partition_value, partitions))
        return self._scan(
            snapshot.layout,
            [
                folder
                for folder in snapshot.folders
                if _parse_partition_value(folder) in partition_values
            ],
        )

    def read_written_by(self, snapshot_id: int) -> DataFrame:
        """Read the rows written by one commit; for an append, only the appended rows."""
        snapshot = self.snapshot(snapshot_id)
        previous_folders = (
            self._entry(snapshot_id - 1).folders if snapshot_id > 1 else []
        )
        return self._scan(
            snapshot.layout, sorted(set(snapshot.folders) - set(previous_folders))
        )

    def overwrite(self, df: DataFrame, note: Note | None = None) -> Snapshot:
        """Commit a snapshot that replaces the table's contents with ``df``."""
        return self._commit(self._latest(), "overwrite", df, [], note)

    @contextmanager
    def overwrite_where(
        self,
        df: DataFrame,
        condition: Column,
        columns: Sequence[str],
        rebalance: bool = True,
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Overwrite the table with ``columns`` of the rows matching ``condition``.

        Yields the matching and the rejected rows, each with all input columns. One job writes both, so ``df`` is
        computed only once. The rejected rows' folder is deleted when the context exits. Without ``rebalance`` there
        is no shuffle, and each task writes one file for every partition it has rows for.
        """
        base = self._latest()
        matched_id = _generate_write_id()
        rejected_id = _generate_write_id()
        routed = df.withColumn(
            "write_id", F.when(condition, matched_id).otherwise(rejected_id)
        )
        partition_cols = ["write_id", *self._partitioning(df)]
        writer = (
            _get_balanced_writer(routed, *partition_cols)
            if rebalance
            else routed.write.partitionBy(*partition_cols)
        )
        try:
            writer.parquet(f"{self.path}/data", mode="append")
            matched_folders = self._folders_of(matched_id)
            rejected_folders = self._folders_of(rejected_id)
            self._log(
                base, "overwrite", df.select(*columns).schema, matched_folders, None
            )
            yield self._scan(df.schema, matched_folders), self._scan(
                df.schema, rejected_folders
            )
        finally:
            file_system, rejected_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/data/write_id={rejected_id}"
            )
            file_system.delete(rejected_path, True)

    def append(self, df: DataFrame, note: Note | None = None) -> Snapshot:
        """Commit a snapshot that appends ``df`` to the table."""
        base = self._latest()
        return self._commit(base, "append", df, base.folders if base else [], note)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        note: Note | None = None,
    ) -> Snapshot:
        """Drop the given partitions and append ``df`` in a single commit."""
        base = self.snapshot()
        replaced_values = set(map(_format_partition_value, partitions))
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_value(folder) not in replaced_values
        ]
        return self._commit(base, "merge", df, retained_folders, note)

    def merge(
        self, df: DataFrame, delete_keys: DataFrame, note: Note | None = None
    ) -> Snapshot:
        """Delete the rows matching ``delete_keys`` on all of its columns and insert ``df`` in a single commit.

        The affected partitions are found by scanning only the key columns. No other partitions are rewritten.
        """
        if not self.exists() or delete_keys.isEmpty():
            return self.append(df, note)
        if self.partition_by is None:
            return self._commit(
                self.snapshot(),
                "merge",
                null_safe_anti_join(self.read(), delete_keys).unionByName(df),
                [],
                note,
            )
        affected_partitions = [
            value
            for (value,) in null_safe_semi_join(self.read(), delete_keys)
            .select(self.partition_by)
            .distinct()
            .collect()
        ]
        retained_rows = null_safe_anti_join(
            self.read(partitions=affected_partitions), delete_keys
        )
        return self.replace_partitions(
            retained_rows.unionByName(df), affected_partitions, note
        )

    def consolidate(self, num_writes: int) -> None:
        """Compact the latest snapshot's last ``num_writes`` writes into one to reduce the number of folders."""
        base = self.snapshot()
        recent_write_ids = list(dict.fromkeys(map(_parse_write_id, base.folders)))[
            -num_writes:
        ]
        if len(recent_write_ids) > 1:
            df = self._scan(
                base.layout,
                [
                    folder
                    for folder in base.folders
                    if _parse_write_id(folder) in recent_write_ids
                ],
            )
            self._commit(
                base,
                "replace",
                df,
                [
                    name
                    for name in base.folders
                    if _parse_write_id(name) not in recent_write_ids
                ],
                None,
            )

    def _entry(self, snapshot_id: int) -> Snapshot:
        return Snapshot(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/log/{snapshot_id:010d}.json")
            )
        )

    def _latest(self) -> Snapshot | None:
        snapshot_ids = self.snapshot_ids()
        return self._entry(snapshot_ids[-1]) if snapshot_ids else None

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *[f"{self.path}/data/{folder}" for folder in folders]
        ).select(*schema.names)

    def _partitioning(self, df: DataFrame) -> list[str]:
        if self.partition_by is None:
            return []
        if dict(df.dtypes)[self.partition_by] not in ("date", "int", "bigint"):
            raise TypeError(
                f"Partition column {self.partition_by} must hold dates or integers"
            )
        return [self.partition_by]

    def _folders_of(self, write_id: str) -> list[str]:
        folder = f"write_id={write_id}"
        if self.partition_by is None:
            return (
                [folder]
                if files.exists(self.spark, f"{self.path}/data/{folder}")
                else []
            )
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data/{folder}")
        ]

    def _commit(
        self,
        base: Snapshot | None,
        operation: str,
        df: DataFrame,
        retained_folders: list[str],
        note: Note | None,
    ) -> Snapshot:
        if retained_folders and df.schema.simpleString() != base.layout.simpleString():
            raise ValueError(
                f"The rows do not have the columns of {self.path}; only an overwrite may change them"
            )
        write_id = _generate_write_id()
        _get_balanced_writer(df, *self._partitioning(df)).parquet(
            f"{self.path}/data/write_id={write_id}"
        )
        return self._log(
            base,
            operation,
            df.schema,
            retained_folders + self._folders_of(write_id),
            note,
        )

    def _log(
        self,
        base: Snapshot | None,
        operation: str,
        schema: StructType,
        folders: list[str],
        note: Note | None,
    ) -> Snapshot:
        """Write the log entry for the snapshot after ``base``. Fails if a concurrent writer committed it first."""
        now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        snapshot = Snapshot(
            snapshot_id=base.snapshot_id + 1 if base else 1,
            committed_at=max(now, base.committed_at) if base else now,
            operation=operation,
            schema=schema.jsonValue(),
            folders=folders,
            note=dict(note or {}),
        )
        name = f"{snapshot.snapshot_id:010d}.json"
        files.write_text_atomically(
            self.spark, f"{self.path}/log", name, json.dumps(asdict(snapshot))
        )
        return snapshot
