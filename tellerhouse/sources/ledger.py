"""The published transaction table, which retains every version of its rows.

Each row version records the snapshot that added it and, once updated or deleted, the snapshot that removed it.
A second table holds the snapshot log. Time travel is a filter that is pushed down to the Parquet scan.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.sources.tables import read_table, read_tables
from tellerhouse.sources.versioned import UnknownSnapshot

HISTORY_COLUMNS = ("added_snapshot_id", "removed_snapshot_id")


def get_current_rows(row_versions: DataFrame) -> DataFrame:
    """Return the row versions that have not been removed, without the history columns."""
    return row_versions.filter(F.col("removed_snapshot_id").isNull()).drop(
        *HISTORY_COLUMNS
    )


def read_current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the published table in ``data_dir``."""
    return get_current_rows(read_table(spark, data_dir, "ledger_txns"))


def change_feed(row_versions: DataFrame) -> DataFrame:
    """Return the change data feed: ``sign`` is 1 where ``snapshot_id`` added the row and -1 where it removed it."""
    change_events = F.stack(
        F.lit(2), "added_snapshot_id", F.lit(1), "removed_snapshot_id", F.lit(-1)
    )
    changes = row_versions.select("*", change_events.alias("snapshot_id", "sign"))
    return changes.dropna(subset="snapshot_id").drop(*HISTORY_COLUMNS)


@dataclass(frozen=True)
class Ledger:
    """The row versions and snapshot log of a published table. Commits missing from the log are ignored."""

    row_versions: DataFrame
    snapshots: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Ledger":
        """Load the published table from ``data_dir``."""
        return cls(*read_tables(spark, data_dir, "ledger_txns", "ledger_snapshots"))

    @cached_property
    def snapshot_ids(self) -> list[int]:
        """The retained snapshot ids in commit order, oldest first. Ids are not monotonically increasing."""
        commits = self.snapshots.select(
            F.unix_micros("committed_at"), "snapshot_id"
        ).collect()
        return [snapshot_id for _, snapshot_id in sorted(commits)]

    @property
    def oldest(self) -> int:
        """The id of the oldest retained snapshot."""
        return self._kept_ids()[0]

    @property
    def latest(self) -> int:
        """The id of the latest snapshot."""
        return self._kept_ids()[-1]

    def commit_no(self, id_column: str) -> Column:
        """Return the 1-based commit number of the snapshot in ``id_column``, or null if it is not in the log."""
        position = F.array_position(
            F.lit(self.snapshot_ids).cast("array<bigint>"), F.col(id_column)
        )
        return F.nullif(position, F.lit(0)).cast("int")

    def held_by(self, snapshot_id: int) -> Column:
        """Return a predicate for the row versions that are visible in the given snapshot."""
        if snapshot_id not in self.snapshot_ids:
            raise UnknownSnapshot(
                f"Snapshot {snapshot_id} is not among the {len(self.snapshot_ids)} that are kept"
            )
        applied_ids = self.snapshot_ids[: self.snapshot_ids.index(snapshot_id) + 1]
        removed_by = F.col("removed_snapshot_id")
        return F.col("added_snapshot_id").isin(applied_ids) & (
            removed_by.isNull() | ~removed_by.isin(applied_ids)
        )

    def as_of(self, snapshot_id: int) -> DataFrame:
        """Read the table as of the given snapshot."""
        return self.row_versions.filter(self.held_by(snapshot_id)).drop(
            *HISTORY_COLUMNS
        )

    def _kept_ids(self) -> list[int]:
        if not self.snapshot_ids:
            raise UnknownSnapshot("The published table has no snapshots")
        return self.snapshot_ids
