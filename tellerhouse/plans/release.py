"""Reprocess quarantined transactions against late-arriving accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.operators.joins import join_dimension
from tellerhouse.plans import silver
from tellerhouse.plans.silver import (
    QUARANTINE_DETAIL_COLUMNS,
    QUARANTINE_COLUMNS,
    SILVER_COLUMNS,
    SilverTransactions,
)
from tellerhouse.plans.warehouse import Warehouse


def revalidate_quarantined(
    quarantined: DataFrame, new_accounts: DataFrame
) -> DataFrame:
    """Left join quarantined rows that matched no account to ``new_accounts`` and revalidate them.

    Multiple matching account rows produce one row each. All other quarantined rows are returned unchanged.
    """
    is_unmatched = F.col("customer_id").isNull() & F.col("branch_code").isNull()
    owners = new_accounts.select("account_id", "customer_id", "branch_code")
    joined = join_dimension(
        quarantined.filter(is_unmatched).drop("customer_id", "branch_code"),
        owners,
        "account_id",
    )
    return quarantined.filter(~is_unmatched).unionByName(
        joined.withColumn("bad_reason", rules.rejection_reason())
    )


def release_quarantine(
    warehouse: Warehouse,
    new_accounts: DataFrame,
    fraud_labels: DataFrame,
    delivery_id: str,
) -> SilverTransactions:
    """Append quarantined transactions that are now valid to silver; return them and the remaining quarantine.

    ``new_accounts`` must contain all rows for accounts absent from both the load and earlier deliveries. The silver
    and quarantine detail tables each record the delivery in the commit that applies it, so a retry skips completed
    steps. An interrupted release must be completed before another starts.
    """
    detail_table = warehouse.held
    silver_table = warehouse.silver("transactions")
    detail_snapshot = detail_table.snapshot()
    applied_releases = dict(detail_snapshot.note.get("released_as", {}))
    if delivery_id not in applied_releases:
        revalidated = revalidate_quarantined(detail_table.read(), new_accounts)
        commit_note = {"release": delivery_id, "from_held": detail_snapshot.snapshot_id}
        silver_snapshot = silver_table.snapshot()
        if silver_snapshot.note.get("from_held") != detail_snapshot.snapshot_id:
            labelled = silver.attach_fraud_labels(
                revalidated.filter(silver.is_valid()), fraud_labels, deduplicated=False
            )
            silver_snapshot = silver_table.append(
                labelled.select(*SILVER_COLUMNS), commit_note
            )
        elif silver_snapshot.note != commit_note:
            raise ValueError(
                f"Finish the release of {silver_snapshot.note['release']} first"
            )
        applied_releases[delivery_id] = silver_snapshot.snapshot_id
        detail_table.overwrite(
            revalidated.filter(~silver.is_valid()).select(*QUARANTINE_DETAIL_COLUMNS),
            {"released_as": applied_releases},
        )
    quarantine = silver.load_quarantine(
        detail_table.read().select(*QUARANTINE_COLUMNS), warehouse
    )
    return SilverTransactions(
        silver_table.read_written_by(applied_releases[delivery_id]), quarantine
    )
