"""Daily purge that runs on the rows retained by the previous run and maintains a ledger."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callsweep import presets
from callsweep.functions.times import instant
from callsweep.jobs.survivors import stage_survivors
from callsweep.operators.frames import union_all
from callsweep.operators.manifests import build_manifests
from callsweep.operators.purge import Purge, is_from_table
from callsweep.parallel import run_in_parallel
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, open_store
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import (
    Dataset,
    DataFrameSource,
    LatestTables,
    TableSource,
)
from callsweep.sources.schemas import (
    AUDIO_TABLES,
    DEFAULT_LAYOUT,
    RECORD_TABLES_BY_NAME,
    RecordTable,
    StorageLayout,
)

LEDGER = "ledger"
_OWNER_COLUMNS = ("domain_uuid", "voicemail_uuid")

logger = logging.getLogger(__name__)


def purge_survivors(
    source: TableSource,
    store: TableStore,
    policy: Policy,
    as_of: datetime,
    tables: Sequence[RecordTable] = AUDIO_TABLES,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> None:
    """Purge the retained rows in ``store``, or the ``source`` tables on the first run.

    The retained rows, new manifests and merged ``ledger`` are published atomically, so a day can
    safely be rerun or skipped. Tables with no newly expired rows are not rewritten. Rows added to
    ``source`` after the first run are ignored; use ``daily_load`` to ingest new rows.
    """
    purge = Purge.by_policy(LatestTables(store, source), policy, as_of)
    previously_purged = [
        table for table in tables if store.parts(LEDGER) and store.parts(table.name)
    ]
    with Workspace(store.spark, "expired") as workspace:
        newly_expired = _find_newly_expired(purge, previously_purged, workspace)
        changed_tables = [
            table
            for table in tables
            if table not in previously_purged or table.name in newly_expired
        ]
        if not changed_tables:
            return
        incremental_purge = Purge(
            DataFrameSource(newly_expired, purge.source), purge.plan
        )
        ledger_df = _merge_ledger(
            store, incremental_purge.expired_records(changed_tables), as_of
        )
        outputs = {
            LEDGER: ledger_df,
            **build_manifests(incremental_purge, changed_tables, layout),
        }
        ledger_part, *manifest_parts = store.stage_all(outputs)
    retained_parts = run_in_parallel(
        store.spark, lambda table: stage_survivors(purge, table, store), changed_tables
    )
    store.publish(replace=[ledger_part, *chain(*retained_parts)], append=manifest_parts)


def consecutive_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    day_offsets: Sequence[int] = (0, 1, 1, 5),
    table_names: Sequence[str] = tuple(table.name for table in AUDIO_TABLES),
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Purge the given record tables on a series of days and return the ledger.

    ``day_offsets`` are relative to ``as_of``. The default repeats one day and skips three.
    """
    dataset = Dataset(spark, data_dir, whole_rows=True)
    store = open_store(spark, output)
    tables = [RECORD_TABLES_BY_NAME[name] for name in table_names]
    if store.root != data_dir.rstrip("/") and any(map(store.parts, table_names)):
        logger.warning(
            "purging the stored survivors only; 'daily' takes in new rows as well"
        )
    for offset in day_offsets:
        purge_survivors(
            dataset, store, policy, as_of + timedelta(days=offset), tables, layout
        )
    return store.table(LEDGER)


def _find_newly_expired(
    purge: Purge, tables: Sequence[RecordTable], workspace: Workspace
) -> dict[str, DataFrame]:
    """Return the rows that have expired since the last purge, for each table that has any.

    These are a small fraction of the data, so they are materialised once with only the columns the
    ledger and manifests need. An initial purge may remove most of a table, so it skips this copy.
    """
    if not tables:
        return {}

    def select_expired(table: RecordTable) -> DataFrame:
        df = purge.at_risk(table)
        required_columns = {
            table.key,
            table.time_column,
            table.caller_column,
            *table.file_columns,
            *_OWNER_COLUMNS,
        }
        columns = [name for name in df.columns if name in required_columns]
        return df.select(lit(table.name).alias("table_name"), *columns)

    expired_df = workspace.keep(union_all(map(select_expired, tables)))
    affected_tables = {
        name for (name,) in expired_df.select("table_name").distinct().collect()
    }
    return {
        table.name: expired_df.filter(is_from_table(table))
        for table in tables
        if table.name in affected_tables
    }


def _merge_ledger(
    store: TableStore, expired_df: DataFrame, as_of: datetime
) -> DataFrame:
    entries_df = expired_df.select(
        instant(as_of).cast("date").alias("run_date"),
        "table_name",
        "domain_uuid",
        lit(1).alias("rows_purged"),
        col("row_time").alias("newest_purged"),
    )
    return (
        store.with_published(LEDGER, entries_df)
        .groupBy("run_date", "table_name", "domain_uuid")
        .agg(
            F.sum("rows_purged").alias("rows_purged"),
            F.max("newest_purged").alias("newest_purged"),
        )
    )
