"""Upsert correction files into a persisted table of raw transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.plans.silver import (
    CORRECTION,
    ORIGINAL,
    VERSION_KEY,
    get_corrected_ids,
    first_copies,
    tag_record_source,
)
from tellerhouse.sources.revised import MergeOnReadTable
from tellerhouse.sources.versioned import Note, VersionedTable


@dataclass(frozen=True)
class TransactionStore:
    """A merge-on-read store of uncleaned transactions tagged with ``record_source``.

    A merge writes only the corrections and the rows they replace, regardless of table size.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedTable:
        """The underlying table, with its snapshot history."""
        return VersionedTable(self.spark, self.path)

    @property
    def rows(self) -> MergeOnReadTable:
        """The merge-on-read view of the table, which excludes superseded transactions."""
        return MergeOnReadTable(self.table, VERSION_KEY)

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read a snapshot, defaulting to the latest."""
        return self.rows.read(snapshot_id)

    def load_originals(self, raw_txns: DataFrame) -> None:
        """Commit a snapshot of the deduplicated transactions, keeping the earliest delivered row per id."""
        self.rows.overwrite(tag_record_source(first_copies(raw_txns), ORIGINAL))

    def upsert(self, corrections: DataFrame, delivery_id: str) -> bool:
        """Replace the stored rows of each matching id with its corrections, and insert unmatched corrections.

        Idempotent per ``delivery_id``, such as the file name. Replaying a delivery is a no-op that returns ``False``,
        even for null ids or after newer corrections.
        """
        is_new = delivery_id not in self.table.notes("corrections")
        if is_new:
            self.rows.revise(
                tag_record_source(corrections, CORRECTION),
                get_corrected_ids(corrections),
                {"corrections": delivery_id},
            )
            self.rows.compact()
        return is_new

    def supersede_originals(
        self, corrections: DataFrame, commit_note: Note | None = None
    ) -> None:
        """Apply one batch from an unordered set of corrections. They replace originals, but never each other."""
        original_keys = get_corrected_ids(corrections).withColumn(
            "record_source", F.lit(ORIGINAL)
        )
        self.rows.revise(
            tag_record_source(corrections, CORRECTION), original_keys, commit_note
        )
