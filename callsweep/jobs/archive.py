"""Reversible purge that moves expired rows to an archive table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.jobs.survivors import stage_without_shuffle, stage_survivors
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_skewed
from callsweep.operators.purge import Purge
from callsweep.plans.retention import CUTOFF_COLUMN, Policy, RetentionPlan
from callsweep.sinks.store import TableStore, open_store
from callsweep.sources.dataset import Dataset, LatestTables, TableSource
from callsweep.sources.schemas import CDR, DAY_COLUMN, RecordTable


def archive_table_name(table: RecordTable) -> str:
    """Return the name of the archive table for ``table``."""
    return f"{table.name}_archive"


def archive_expired(
    source: TableSource, store: TableStore, table: RecordTable, plan: RetentionPlan
) -> None:
    """Move expired rows from the live table to its archive, preserving all columns.

    Previously restored rows are still in the archive and are not appended again.
    """
    purge = Purge(LatestTables(store, source), plan)
    expired_df = purge.purged(table)
    if store.parts(_restored_keys_table_name(table)):
        expired_df = _anti_join_on_key(
            expired_df, store.table(_restored_keys_table_name(table)), table
        )
    archive_part = stage_without_shuffle(store, archive_table_name(table), expired_df)
    store.publish(replace=stage_survivors(purge, table, store), append=[archive_part])


def restore_archived(
    store: TableStore, table: RecordTable, plan: RetentionPlan
) -> None:
    """Restore the archived rows that ``plan`` covers but would not have purged.

    Restored rows remain in the archive. Rows already in the live table are skipped, making the
    restore idempotent. The rest are appended, so the live table is not rewritten.
    """

    def read_within_retention(table_name: str) -> DataFrame:
        df = store.table(table_name)
        unexpired_df = plan.attach_cutoff(df, "inner").filter(
            table.time() > col(CUTOFF_COLUMN)
        )
        return unexpired_df.select(df["*"])

    missing_df = _anti_join_on_key(
        read_within_retention(archive_table_name(table)),
        read_within_retention(table.name),
        table,
    )
    if DAY_COLUMN in missing_df.columns:
        missing_df = missing_df.hint("rebalance", DAY_COLUMN)
    restored_part = stage_without_shuffle(store, table.name, missing_df)
    keys_df = store.read(restored_part).select(table.key)
    if not keys_df.isEmpty():
        store.publish(
            append=[
                restored_part,
                store.stage(_restored_keys_table_name(table), keys_df),
            ]
        )


def archive_and_restore_cdr(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    correction: Policy = presets.HALF_YEAR_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Archive expired call records, restore those ``correction`` retains, and count per tenant.

    The restore runs twice to simulate a retry. ``restored_rows`` counts the rows present in both
    the live table and the archive.
    """
    dataset = Dataset(spark, data_dir, whole_rows=True)
    store = open_store(spark, output)
    domains_df = dataset.table("domains")
    archive_expired(dataset, store, CDR, policy.plan(domains_df, as_of))
    for _ in range(2):
        restore_archived(store, CDR, correction.plan(domains_df, as_of))

    def read_keys(table_name: str, is_live: bool) -> DataFrame:
        return store.table(table_name).select(
            "domain_uuid", CDR.key, lit(is_live).alias("is_live")
        )

    return (
        union_all(
            [read_keys(CDR.name, True), read_keys(archive_table_name(CDR), False)]
        )
        .groupBy("domain_uuid", CDR.key)
        .agg(
            count_if("is_live").alias("live"),
            count_if(~col("is_live")).alias("archived"),
        )
        .groupBy("domain_uuid")
        .agg(
            total("archived").alias("archived_rows"),
            total("live").alias("live_rows"),
            total("live", where=col("archived") > 0).alias("restored_rows"),
        )
    )


def _restored_keys_table_name(table: RecordTable) -> str:
    return f"{table.name}_restored_keys"


def _anti_join_on_key(
    left_df: DataFrame, right_df: DataFrame, table: RecordTable
) -> DataFrame:
    """Return the rows of ``left_df`` whose key is not in ``right_df``, preserving duplicates."""
    keys_df = right_df.select(table.key).distinct()
    return join_skewed(left_df, keys_df, [table.key], "left_anti").select(left_df["*"])
