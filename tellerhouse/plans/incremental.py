"""Incremental loading of silver and the fraud mart, producing the same rows as a full rebuild.

Each batch is validated once, staged, and then committed to a journal of file names. Silver, the quarantine and a
narrow ID index replay the journal and checkpoint their own progress, so an interrupted run resumes where it stopped.
Shuffle and write volume scale with the batch size, not the table size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.operators.joins import (
    join_dimension,
    bloom_prefilter,
    full_outer_join_all,
)
from tellerhouse.plans import gold, silver
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.silver import (
    CORRECTION,
    ORIGINAL,
    SILVER_COLUMNS,
    VALIDATION_RESULT_COLUMNS,
    VERSION_KEY,
)
from tellerhouse.schemas import TRANSACTIONS
from tellerhouse.session import run_concurrently
from tellerhouse.sources.feeds import list_feed_files, read_feed, with_source_file
from tellerhouse.sources.revised import MergeOnReadTable
from tellerhouse.sources.scratch import (
    get_materialized_path,
    materialize,
    delete_materialized,
)
from tellerhouse.sources.versioned import Note, VersionedTable

_STAGED_COLUMNS = (
    *SILVER_COLUMNS,
    *VALIDATION_RESULT_COLUMNS,
    "file_name",
    "displaces",
)
_FILES_PER_DELIVERY = 10_000


@dataclass(frozen=True)
class IncrementalLoad:
    """Incremental loader for the tables under ``root``. Validates each batch against the given master data."""

    root: str
    accounts: DataFrame
    fraud_labels: DataFrame

    @property
    def silver(self) -> MergeOnReadTable:
        """The silver transactions."""
        return MergeOnReadTable(self._table("silver", "posting_date"), VERSION_KEY)

    @property
    def quarantine(self) -> MergeOnReadTable:
        """The rejected transactions. They keep their ``record_source``, since only originals can be superseded."""
        return MergeOnReadTable(self._table("quarantine"), VERSION_KEY)

    @property
    def fraud_totals(self) -> VersionedTable:
        """The aggregates backing the fraud mart, as of the last :meth:`refresh_fraud_mart`."""
        return self._table("channel_fraud_daily", "posting_date")

    def not_loaded(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` is not in the journal yet."""
        return (
            join_dimension(df, self._journal.read(), "file_name", "left_anti")
            if self._journal.exists()
            else df
        )

    def add_transactions(self, raw_txns: DataFrame) -> int:
        """Ingest the new files in ``raw_txns`` and return the file count.

        Files may arrive in any order, but each must be complete.
        """
        new_txns = self.not_loaded(raw_txns)
        file_names = materialize(new_txns.select("file_name").distinct())
        new_file_count = file_names.count()
        self.catch_up()
        if new_file_count or not self._journal.exists():
            deduplicated = self._not_outranked(
                silver.first_copies(new_txns, up_to="status"), new_txns.select("txn_id")
            )
            self._commit(
                self._checked(deduplicated, ORIGINAL, delivered_rows=new_txns),
                file_names,
            )
        delete_materialized(file_names)
        return new_file_count

    def add_corrections(self, txn_updates: DataFrame, file_name: str) -> bool:
        """Ingest a corrections file and return whether it was new. Corrections may arrive before their originals."""
        file_df = self._spark.range(1, numPartitions=1).select(
            F.lit(file_name).alias("file_name")
        )
        is_new = not self.not_loaded(file_df).isEmpty()
        self.catch_up()
        if is_new:
            metadata = {
                "file_name": F.lit(file_name),
                "displaces": F.col("txn_id").isNotNull(),
            }
            self._commit(
                self._checked(
                    txn_updates.withColumns(metadata),
                    CORRECTION,
                    delivered_rows=txn_updates,
                ),
                file_df,
            )
        return is_new

    def catch_up(self) -> None:
        """Apply pending journal batches to each table."""
        select_rejected = partial(
            silver.rejected, columns=(*silver.QUARANTINE_COLUMNS, "record_source")
        )
        consumers = {
            self.silver.table: partial(_apply_revision, self.silver, silver.accepted),
            self.quarantine.table: partial(
                _apply_revision, self.quarantine, select_rejected
            ),
            self._holders: self._index,
        }
        run_concurrently(
            self._spark,
            [
                partial(self._follow_journal, *consumer)
                for consumer in consumers.items()
            ],
        )

    def refresh_fraud_mart(self) -> DataFrame:
        """Refresh the stored fraud mart to the latest silver snapshot and return it.

        Only date partitions with changes are overwritten, by subtracting deleted rows and adding inserted rows.
        """
        totals = self.fraud_totals
        latest_id = self.silver.table.snapshot().snapshot_id
        last_applied_id = next(totals.notes("silver_snapshot"), None)
        note = {"silver_snapshot": latest_id}
        if last_applied_id is None:
            totals.overwrite(gold.fraud_totals(self.silver.read(latest_id)), note)
        elif last_applied_id != latest_id:
            deltas = materialize(
                gold.fraud_totals(self.silver.changes(last_applied_id, latest_id))
            )
            dates = [
                day for (day,) in deltas.select("posting_date").distinct().collect()
            ]
            totals.replace_partitions(
                gold.merge_fraud_totals(totals.read(partitions=dates), deltas),
                dates,
                note,
            )
            delete_materialized(deltas)
        return gold.format_fraud_mart(totals.read())

    @property
    def _spark(self) -> SparkSession:
        return self.accounts.sparkSession

    def _table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self._spark, f"{self.root}/{name}", partition_by)

    @property
    def _journal(self) -> VersionedTable:
        return self._table("journal")

    @property
    def _holders(self) -> VersionedTable:
        """Index of IDs to source files. Corrections use an empty file name, which sorts first and takes precedence."""
        return self._table("holders")

    def _not_outranked(self, candidates: DataFrame, batch_ids: DataFrame) -> DataFrame:
        """Drop rows superseded by a correction or an earlier file.

        ``displaces`` flags the rows that supersede a record already loaded from a later file.
        """
        if not self._holders.exists():
            return candidates.withColumn("displaces", F.lit(False))
        existing = (
            bloom_prefilter(self._holders.read(), batch_ids)
            .groupBy("txn_id")
            .agg(F.min("held_by").alias("held_by"))
        )
        # Look up the null ID separately so a plain equi-join can reuse the partitioning of both sides.
        null_id_file = (
            self._holders.read()
            .filter(F.col("txn_id").isNull())
            .agg(F.min("held_by"))
            .scalar()
        )
        return (
            candidates.join(existing, "txn_id", "left")
            .withColumn(
                "held_by",
                F.when(F.col("txn_id").isNull(), null_id_file).otherwise(
                    F.col("held_by")
                ),
            )
            .withColumn("displaces", F.col("held_by").isNotNull())
            .filter(~F.col("displaces") | (F.col("file_name") < F.col("held_by")))
        )

    def _checked(
        self, txns: DataFrame, record_source: str, delivered_rows: DataFrame
    ) -> DataFrame:
        projected = txns.select(
            *[name for name in txns.columns if name in _STAGED_COLUMNS]
        )
        labelled = silver.attach_fraud_labels(
            projected, self.fraud_labels, deduplicated=record_source == ORIGINAL
        )
        validated = silver.validate(labelled, self.accounts, keys_like=delivered_rows)
        return validated.withColumn("record_source", F.lit(record_source)).select(
            *_STAGED_COLUMNS
        )

    def _commit(self, validated: DataFrame, file_names: DataFrame) -> None:
        staged = materialize(validated, f"{self.root}/staged")
        self._journal.append(file_names, {"staged": get_materialized_path(staged)})
        self.catch_up()
        delete_materialized(staged)

    def _follow_journal(
        self, table: VersionedTable, apply: Callable[[DataFrame, Note], None]
    ) -> None:
        for batch_id in self._journal.snapshot_ids()[
            next(table.notes("delivery"), 0) :
        ]:
            apply(
                self._spark.read.parquet(
                    self._journal.snapshot(batch_id).note["staged"]
                ),
                {"delivery": batch_id},
            )

    def _index(self, staged: DataFrame, note: Note) -> None:
        sort_key = F.when(F.col("record_source") == ORIGINAL, F.col("file_name")).when(
            F.col("txn_id").isNotNull(), ""
        )
        self._holders.append(staged.select("txn_id", sort_key.alias("held_by")), note)


def _apply_revision(
    table: MergeOnReadTable,
    select_rows: Callable[[DataFrame], DataFrame],
    staged: DataFrame,
    note: Note,
) -> None:
    superseded_keys = staged.filter("displaces").select(
        "txn_id", F.lit(ORIGINAL).alias("record_source")
    )
    table.revise(select_rows(staged), superseded_keys, note)


def load_new_files(spark: SparkSession, raw: RawFolder, root: str) -> DataFrame:
    """Ingest new transaction and correction files from the raw folder and return the updated fraud mart.

    Previously loaded files are listed but not read again. A large backlog is split into multiple batches.
    """
    loader = IncrementalLoad(
        root,
        *[materialize(raw.read(spark, feed)) for feed in ("accounts", "fraud_labels")],
    )

    def iter_batches(feed: str, max_files: int) -> Iterator[tuple[DataFrame, str]]:
        if not raw.has(spark, feed):
            return
        feed_files = list_feed_files(spark, raw.location(feed), raw.pattern)
        while uris := [
            uri
            for (uri,) in loader.not_loaded(feed_files)
            .orderBy("file_name")
            .take(max_files)
        ]:
            paths = [unquote(uri) for uri in uris]
            raw_df = with_source_file(
                read_feed(spark, paths, TRANSACTIONS, raw.multiline, raw.pattern)
            )
            batch_df = materialize(raw_df.withColumnRenamed("source_file", "file_name"))
            yield batch_df, uris[0]
            delete_materialized(batch_df)
            feed_files = feed_files.filter(F.col("file_name") > uris[-1])

    for raw_txns, _ in iter_batches("raw_txns", _FILES_PER_DELIVERY):
        loader.add_transactions(raw_txns)
    for corrections, uri in iter_batches("txn_updates", 1):
        loader.add_corrections(corrections, uri)
    loader.catch_up()
    mart = loader.refresh_fraud_mart()
    run_concurrently(spark, [loader.silver.compact, loader.quarantine.compact])
    delete_materialized(loader.accounts, loader.fraud_labels)
    return mart


def diff_fraud_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return the groups whose volume, amount or fraud count differs between two marts, or that exist in only one."""
    metrics = ("txn_count", "txn_amount", "fraud_count")
    marts = {"old": old_mart, "new": new_mart}
    joined = full_outer_join_all(
        gold.FRAUD_MART_KEY,
        *[
            mart.select(*gold.FRAUD_MART_KEY, F.struct(*metrics).alias(side))
            for side, mart in marts.items()
        ],
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *gold.FRAUD_MART_KEY,
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in metrics
            for side in marts
        ],
    )
