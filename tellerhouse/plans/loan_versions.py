"""Versioned silver loans: each monthly extract overwrites the table, and earlier snapshots remain readable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import sum_or_zero
from tellerhouse.operators.joins import union_all
from tellerhouse.plans.silver import with_asset_class
from tellerhouse.sources.versioned import VersionedTable

_SUMMARY_SCHEMA = (
    "version_no int, extract_date date, row_count bigint, npa_rows bigint, outstanding decimal(28,2), "
    "committed_at timestamp"
)


def load_extracts(extracts: DataFrame, table: VersionedTable) -> None:
    """Overwrite the table with each extract newer than the last one loaded, oldest first."""
    last_loaded_date = next(table.notes("extract_date"), "")
    for (extract_date,) in sorted(extracts.select("extract_date").distinct().collect()):
        if extract_date.isoformat() > last_loaded_date:
            loans = extracts.filter(F.col("extract_date") == extract_date).drop(
                "extract_date"
            )
            table.overwrite(
                with_asset_class(loans), {"extract_date": extract_date.isoformat()}
            )


def summarize_versions(table: VersionedTable) -> DataFrame:
    """Return each version's extract date, row count, NPA count, outstanding balance and commit time."""
    summaries = [
        _summarize_snapshot(table, snapshot_id) for snapshot_id in table.snapshot_ids()
    ]
    return (
        union_all(summaries)
        if summaries
        else table.spark.createDataFrame([], _SUMMARY_SCHEMA)
    )


def _summarize_snapshot(table: VersionedTable, snapshot_id: int) -> DataFrame:
    snapshot = table.snapshot(snapshot_id)
    return table.read(snapshot_id).select(
        F.lit(snapshot_id).alias("version_no"),
        F.lit(snapshot.note.get("extract_date")).cast("date").alias("extract_date"),
        F.count("*").alias("row_count"),
        F.count_if(F.col("asset_class") == rules.NPA).alias("npa_rows"),
        sum_or_zero("outstanding").alias("outstanding"),
        F.lit(snapshot.committed_at).cast("timestamp").alias("committed_at"),
    )
