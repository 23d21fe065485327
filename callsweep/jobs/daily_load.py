"""Incremental daily load for large deployments: ingest rows, apply the schedule, update a ledger.

Record tables are partitioned by day. Every stored row was retained by the previous run, so a run
reads only the new rows and the few partitions between any tenant's previous and current cutoffs.
The cost scales with daily volume rather than table size.
"""

import hashlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, row_number

from callsweep.functions.times import UTC, as_utc
from callsweep.jobs.schedule import stage_schedule
from callsweep.jobs.survivors import (
    count_expired_by_day,
    is_partitioned_by_day,
    stage_by_day,
)
from callsweep.operators.frames import count_each, create_local_df, union_all
from callsweep.operators.logs import (
    expired_logs,
    is_old_file,
    is_rotated_log,
    log_manifest,
)
from callsweep.operators.manifests import (
    LOG_MANIFEST,
    VOICEMAIL_FILE_MANIFEST,
    VOICEMAIL_MANIFEST,
    build_manifests,
)
from callsweep.operators.purge import Purge
from callsweep.operators.voicemail import match_files
from callsweep.parallel import run_in_parallel
from callsweep.plans.retention import RetentionPlan
from callsweep.sinks.store import Part, TableStore, WrongOutput, exclude_partitions
from callsweep.sources.dataset import DataFrameSource, TableSource
from callsweep.sources.schemas import (
    DAY_COLUMN,
    DEFAULT_LAYOUT,
    LOG_FILES,
    RECORD_TABLE_NAMES,
    RECORD_TABLES,
    RECORD_TABLES_BY_NAME,
    VOICEMAIL_FILES,
    RecordTable,
    StorageLayout,
    get_schema,
)

LOADED_TABLES = (*RECORD_TABLE_NAMES, LOG_FILES)
RUN_LEDGER = "run_ledger"
_LEDGER_SCHEMA = "run_date date, table_name string, rows_loaded bigint, rows_purged bigint, rows_stored bigint"
_LAST_RUN_KEY = "last_daily_run"
_TENANT_DAYS_TABLE = "daily_tenant_days"


class _TableChange(NamedTuple):
    """Partitions with expired rows (``days``), all their ``stored`` rows, and the ``new`` rows."""

    days: Collection[str]
    stored: DataFrame
    new: DataFrame


class _ChangeCounts(NamedTuple):
    """Row counts for a ``_TableChange``, by outcome."""

    loaded: int
    purged: int
    expired_on_arrival: int
    kept_by_day: dict[str | None, int]


class _LoadResult(NamedTuple):
    parts: list[Part]
    loaded: int
    purged: int


def run_daily_load(
    source: TableSource,
    new_rows: Mapping[str, DataFrame],
    schedule: str,
    as_of: datetime,
    store: TableStore,
    *,
    zone: str = UTC,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Append ``new_rows`` to the stored ``LOADED_TABLES``, purge them, and return ``RUN_LEDGER``.

    ``source`` provides the tenants, policies, mailboxes and voicemail listing. New rows may be of
    any age; those that have already expired are included in the manifests but never stored. Invalid
    policies are skipped and reported in ``policies``.

    Manifests, tables and the ledger are published atomically. A run is identified by ``as_of``: it
    can be retried after a crash, repeating it once complete is a no-op, and an earlier ``as_of`` is
    rejected.
    """
    as_of = as_utc(as_of)
    last_run = store.notes.get(_LAST_RUN_KEY)
    if last_run and as_of <= datetime.fromisoformat(last_run["as_of"]):
        if as_of.isoformat() != last_run["as_of"]:
            raise WrongOutput(
                f"{store.root} already holds a later run, of {last_run['as_of']}"
            )
        return store.table(RUN_LEDGER)

    plan, log_days, policies_part = stage_schedule(source, schedule, as_of, store, zone)
    tenant_days_part = store.stage(_TENANT_DAYS_TABLE, plan.tenant_days)
    tenant_days_df = store.read(tenant_days_part)
    plan = replace(plan, tenant_days=tenant_days_df, sized_by=tenant_days_df)
    expired_ranges = _find_newly_expired_ranges(store, plan)
    new_dfs = {
        name: _align_new_rows(store, name, new_rows.get(name)) for name in LOADED_TABLES
    }
    candidate_dfs = {
        table.name: _read_purge_candidates(store, table, expired_ranges, new_dfs)
        for table in RECORD_TABLES
    }

    def build_change(table: RecordTable) -> tuple[str, _TableChange]:
        return table.name, _build_table_change(
            store, table, candidate_dfs[table.name], new_dfs[table.name], plan
        )

    changes = dict(run_in_parallel(store.spark, build_change, RECORD_TABLES))
    counts = _count_rows(changes, plan)
    manifest_inputs = {
        name: (
            union_all([stored_df, new_df])
            if counts[name].expired_on_arrival
            else stored_df
        )
        for name, (_, stored_df, new_df) in changes.items()
    }
    logs_df = store.with_published(LOG_FILES, new_dfs[LOG_FILES])
    expired_logs_df = expired_logs(logs_df, log_days, as_of, layout)
    manifest_parts = _stage_manifests(
        Purge(DataFrameSource(manifest_inputs, source), plan),
        expired_logs_df,
        layout,
        store,
    )

    def stage_table(table: RecordTable) -> _LoadResult:
        return _stage_records(
            store, table, changes[table.name], counts[table.name], plan
        )

    results = run_in_parallel(store.spark, stage_table, RECORD_TABLES)
    is_expired_log = is_rotated_log(layout) & is_old_file(log_days, as_of)
    retained_logs_part = store.stage(
        LOG_FILES, logs_df.filter(~is_expired_log.eqNullSafe(True))
    )
    results.append(
        _LoadResult(
            [retained_logs_part], *count_each([new_dfs[LOG_FILES], expired_logs_df])
        )
    )

    entries, table_notes = [], {}
    for name, (parts, rows_loaded, rows_purged) in zip(
        LOADED_TABLES, results, strict=True
    ):
        rows_stored = _count_stored_rows(store, name) + rows_loaded - rows_purged
        entries.append((as_of.date(), name, rows_loaded, rows_purged, rows_stored))
        table_notes[name] = {"parts": _hash_parts(parts), "rows": rows_stored}
    ledger_part = store.stage(RUN_LEDGER, _merge_ledger(store, entries))
    store.publish(
        replace=[
            policies_part,
            tenant_days_part,
            ledger_part,
            *chain(*(result.parts for result in results)),
        ],
        append=manifest_parts,
        notes={_LAST_RUN_KEY: {"as_of": as_of.isoformat(), "tables": table_notes}},
    )
    return store.table(RUN_LEDGER)


def build_notes_for_moved_rows(
    store: TableStore, parts_by_table: Mapping[str, Sequence[Part]]
) -> dict:
    """Build the run metadata to publish for tables whose rows have only moved between parts.

    Without it, the next run would treat these tables as modified and scan them in full. A table
    that another job has modified since the last run is still treated as modified.
    """
    if _LAST_RUN_KEY not in store.notes:
        return {}
    last_run = store.notes[_LAST_RUN_KEY]
    table_notes = dict(last_run["tables"])
    for name, parts in parts_by_table.items():
        if notes := _get_notes_if_unchanged(store, name):
            table_notes[name] = {**notes, "parts": _hash_parts(parts)}
    return {_LAST_RUN_KEY: {**last_run, "tables": table_notes}}


def _align_new_rows(store: TableStore, name: str, df: DataFrame | None) -> DataFrame:
    """Add the partition column to new records and validate them against the stored schema."""
    parts = store.parts(name)
    if df is None:
        df = create_local_df(
            store.spark, [], parts[0].fields() if parts else get_schema(name)
        )
    if name != LOG_FILES:
        df = df.withColumn(DAY_COLUMN, RECORD_TABLES_BY_NAME[name].day())
        if parts and not is_partitioned_by_day(parts):
            raise WrongOutput(f"{store.root} holds {name}, but not by day")
    stored_types = {
        field.name: field.dataType
        for field in (parts[0].fields() if parts else df.schema)
    }
    if {field.name: field.dataType for field in df.schema} != stored_types:
        raise WrongOutput(
            f"the new rows of {name} do not have its stored columns, {stored_types}"
        )
    return df


def _find_newly_expired_ranges(
    store: TableStore, plan: RetentionPlan
) -> list[tuple[str, str]]:
    """Return the inclusive partition ranges between tenants' previous and current cutoffs."""
    if _LAST_RUN_KEY not in store.notes:
        return []
    previous_retention_df = store.table(_TENANT_DAYS_TABLE).select(
        "domain_uuid", col("retention_days").alias("was")
    )
    # One row per retention period in the schedule. A tenant that was not previously covered is
    # treated as having had unlimited retention.
    periods_df = (
        plan.tenant_days.filter(col("retention_days").isNotNull())
        .join(previous_retention_df, "domain_uuid", "left")
        .groupBy("retention_days")
        .agg(F.max(coalesce("was", lit(date.max.toordinal()))))
    )
    previous_as_of = datetime.fromisoformat(store.notes[_LAST_RUN_KEY]["as_of"])

    def format_partition(time: datetime, days_back: int) -> str:
        return f"{DAY_COLUMN}={time.date() - timedelta(days=min(days_back, time.toordinal() - 1))}"

    # Pad each range by a day on both sides to cover calendar-day cutoffs in any time zone.
    return [
        (
            format_partition(previous_as_of, previous_days + 1),
            format_partition(plan.as_of, current_days - 1),
        )
        for current_days, previous_days in periods_df.collect()
    ]


def _read_purge_candidates(
    store: TableStore,
    table: RecordTable,
    expired_ranges: Sequence[tuple[str, str]],
    new_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Read the stored rows that may have expired, or the full table if another job modified it."""
    parts = store.parts(table.name)
    if not parts:
        return new_dfs[table.name].limit(0)
    if _get_notes_if_unchanged(store, table.name) is None:
        return store.table(table.name)
    stored_days = {day for part in parts for day in part.partitions}
    candidate_days = {
        day
        for day in stored_days
        if any(_is_day_in_range(day, *bounds) for bounds in expired_ranges)
    }
    return store.read(*(part.only(candidate_days) for part in parts))


def _is_day_in_range(day: str, start: str, end: str) -> bool:
    """Check the inclusive range lexicographically. Signed years before year 1 sort first."""
    return max(day, f"{DAY_COLUMN}={date.min}") >= start and day <= end


def _build_table_change(
    store: TableStore,
    table: RecordTable,
    candidate_df: DataFrame,
    new_df: DataFrame,
    plan: RetentionPlan,
) -> _TableChange:
    parts = store.parts(table.name)
    affected_days = (
        count_expired_by_day(
            Purge(DataFrameSource({table.name: candidate_df}), plan), table
        )
        if parts
        else {}
    )
    stored_df = (
        store.read(*(part.only(affected_days) for part in parts))
        if affected_days
        else new_df.limit(0)
    )
    return _TableChange(affected_days, stored_df, new_df)


def _count_rows(
    changes: Mapping[str, _TableChange], plan: RetentionPlan
) -> dict[str, _ChangeCounts]:
    """Compute counts for all record tables in one pass over the tenant and time columns."""
    is_new = col("is_new")
    is_purged = col("purged")
    # A tenant listed under two names duplicates its rows in the join. Count each as loaded once.
    tenant_window = Window.partitionBy("domain_uuid").orderBy("domain_name")
    tenants_df = plan.tenant_days.withColumn(
        "is_repeat", row_number().over(tenant_window) > 1
    )

    def flag_purged_rows(table: RecordTable) -> DataFrame:
        _, stored_df, new_df = changes[table.name]
        combined_df = union_all(
            df.select(
                "domain_uuid",
                table.time_column,
                DAY_COLUMN,
                lit(is_incoming).alias("is_new"),
            )
            for df, is_incoming in ((stored_df, False), (new_df, True))
        )
        purge = Purge(
            DataFrameSource({table.name: combined_df}),
            replace(plan, tenant_days=tenants_df),
        )
        return purge.judged(table).withColumn("table_name", lit(table.name))

    daily_counts = (
        union_all(map(flag_purged_rows, RECORD_TABLES))
        .groupBy("table_name", DAY_COLUMN)
        .agg(
            count_if(is_new & ~col("is_repeat").eqNullSafe(True)).alias("loaded"),
            count_if(is_purged).alias("purged"),
            count_if(is_new & is_purged).alias("expired_on_arrival"),
            count_if(~is_purged).alias("kept"),
        )
        .withColumn(DAY_COLUMN, col(DAY_COLUMN).cast("string"))
        .collect()
    )

    def sum_table_counts(name: str) -> _ChangeCounts:
        rows = [row for row in daily_counts if row.table_name == name]
        return _ChangeCounts(
            loaded=sum(row.loaded for row in rows),
            purged=sum(row.purged for row in rows),
            expired_on_arrival=sum(row.expired_on_arrival for row in rows),
            kept_by_day={row[DAY_COLUMN]: row.kept for row in rows},
        )

    return {name: sum_table_counts(name) for name in changes}


def _stage_manifests(
    purge: Purge, expired_logs_df: DataFrame, layout: StorageLayout, store: TableStore
) -> list[Part]:
    manifests = {
        **build_manifests(purge, RECORD_TABLES, layout),
        LOG_MANIFEST: log_manifest(expired_logs_df),
    }
    parts = dict(zip(manifests, store.stage_all(manifests), strict=True))
    files_df = match_files(
        store.read(parts[VOICEMAIL_MANIFEST]), purge.source.table(VOICEMAIL_FILES)
    )
    return [*parts.values(), store.stage(VOICEMAIL_FILE_MANIFEST, files_df)]


def _stage_records(
    store: TableStore,
    table: RecordTable,
    change: _TableChange,
    counts: _ChangeCounts,
    plan: RetentionPlan,
) -> _LoadResult:
    """Stage the retained rows from the new data and from partitions containing expired rows."""
    purge = Purge(
        DataFrameSource({table.name: union_all([change.stored, change.new])}), plan
    )
    staged_part = stage_by_day(store, table, purge.survivors(table), counts.kept_by_day)
    unchanged_parts = exclude_partitions(store.parts(table.name), change.days)
    return _LoadResult([*unchanged_parts, staged_part], counts.loaded, counts.purged)


def _get_notes_if_unchanged(store: TableStore, name: str) -> Mapping | None:
    """Return the last run's metadata for a table, or None if absent or the table has changed."""
    notes = store.notes.get(_LAST_RUN_KEY, {}).get("tables", {}).get(name)
    return notes if notes and notes["parts"] == _hash_parts(store.parts(name)) else None


def _count_stored_rows(store: TableStore, name: str) -> int:
    if notes := _get_notes_if_unchanged(store, name):
        return notes["rows"]
    return store.table(name).count() if store.parts(name) else 0


def _hash_parts(parts: Sequence[Part]) -> str:
    locations = [(part.folder, part.partitions) for part in parts]
    return hashlib.sha256(repr(locations).encode()).hexdigest()


def _merge_ledger(store: TableStore, entries: Sequence[tuple]) -> DataFrame:
    """Merge ``entries`` into the ledger by date and table, keeping the latest ``rows_stored``."""
    new_df = create_local_df(store.spark, entries, _LEDGER_SCHEMA).withColumn(
        "is_new", lit(True)
    )
    existing_dfs = [store.table(RUN_LEDGER)] if store.parts(RUN_LEDGER) else []
    return (
        union_all([new_df, *existing_dfs])
        .groupBy("run_date", "table_name")
        .agg(
            F.sum("rows_loaded").alias("rows_loaded"),
            F.sum("rows_purged").alias("rows_purged"),
            max_by("rows_stored", col("is_new").isNotNull()).alias("rows_stored"),
        )
    )
