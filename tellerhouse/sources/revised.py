"""Merge-on-read updates, which replace rows in a large table by writing only the changed rows.

A revision appends its new rows with ``sign`` 1 and, in the same commit, a tombstone (a copy with ``sign`` -1) for
each deleted row. Readers filter out deleted rows, and downstream tables can consume the signed rows as a change feed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.figures import compute_scalar
from tellerhouse.operators.joins import (
    null_safe_semi_join,
    bloom_prefilter,
    union_all,
    null_safe_anti_join,
)
from tellerhouse.operators.skew import get_broadcast_threshold
from tellerhouse.sources.scratch import materialize, delete_materialized
from tellerhouse.sources.versioned import Note, VersionedTable

_METADATA_COLUMNS = ("revision", "sign")
_ROW_OVERHEAD_BYTES = 48
_COMPACTION_DELETE_RATIO = 0.25


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read view of ``table``. Rows inserted by one revision with the same ``keys`` are deleted together."""

    table: VersionedTable
    keys: tuple[str, ...]

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Shuffles only if the tombstones are too large to broadcast."""
        inserts, tombstones = self._by_sign(self.table.read(snapshot_id))
        size_bytes = compute_scalar(
            tombstones,
            F.sum(F.octet_length(F.concat_ws("", *self.keys)) + _ROW_OVERHEAD_BYTES),
        )
        if size_bytes:
            inserts = null_safe_anti_join(
                inserts,
                (
                    F.broadcast(tombstones)
                    if size_bytes <= get_broadcast_threshold(self.table.spark)
                    else tombstones
                ),
            )
        return inserts.drop(*_METADATA_COLUMNS)

    def rows_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_keys``, without shuffling the rest of the table."""
        return self._stored_matching(lookup_keys).drop(*_METADATA_COLUMNS)

    def changes(self, from_id: int, to_id: int) -> DataFrame:
        """Return the inserts and deletes, with their ``sign``, in the snapshot range ``(from_id, to_id]``."""
        revisions = [
            n
            for n in range(from_id + 1, to_id + 1)
            if self.table.snapshot(n).operation == "append"
        ]
        return union_all(
            [self.table.read(to_id, []), *map(self.table.read_written_by, revisions)]
        ).drop("revision")

    def overwrite(self, df: DataFrame) -> None:
        """Commit a snapshot that contains only ``df``. Overwrites do not appear in :meth:`changes`."""
        self.table.overwrite(self._added(df))

    def revise(
        self, df: DataFrame, delete_keys: DataFrame, commit_metadata: Note | None = None
    ) -> None:
        """Delete the current rows that match ``delete_keys`` and insert ``df``, in a single commit."""
        if not self.table.exists() or delete_keys.isEmpty():
            self.table.append(self._added(df), commit_metadata)
            return
        tombstones = materialize(
            self._stored_matching(delete_keys).withColumn("sign", F.lit(-1))
        )
        self.table.append(self._added(df).unionByName(tombstones), commit_metadata)
        delete_materialized(tombstones)

    def compact(self, withdrawn_share: float = _COMPACTION_DELETE_RATIO) -> None:
        """Rewrite the table without its deleted rows if the ratio of deletes to inserts exceeds ``withdrawn_share``.

        Read results are unchanged. The threshold amortizes each rewrite over a comparable volume of changes,
        however often this is called.
        """
        if self.table.exists():
            insert_count, delete_count = (
                self.table.read()
                .agg(*[F.count_if(F.col("sign") == sign) for sign in (1, -1)])
                .first()
            )
            if delete_count > withdrawn_share * insert_count:
                self.overwrite(self.read())

    def _added(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"revision": F.lit(len(self.table.snapshot_ids()) + 1), "sign": F.lit(1)}
        )

    def _by_sign(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into inserts and tombstones, keeping only the keys and revision of each tombstone."""
        return df.filter("sign = 1"), df.filter("sign = -1").select(
            *self.keys, "revision"
        )

    def _stored_matching(self, lookup_keys: DataFrame) -> DataFrame:
        return null_safe_semi_join(
            null_safe_anti_join(
                *self._by_sign(bloom_prefilter(self.table.read(), lookup_keys))
            ),
            lookup_keys,
        )
