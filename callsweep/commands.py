"""CLI command handlers. Their docstrings are used as help text."""

import inspect
import os
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from callsweep.audits.removal import removal_findings, derive_removal_outcomes
from callsweep.audits.verification import audit_run
from callsweep.catalog import NAMED_JOBS
from callsweep.functions.arguments import ALL_KEYWORD
from callsweep.jobs.archive import archive_expired, restore_archived
from callsweep.jobs.compaction import compact_day_partitions
from callsweep.jobs.daily_load import LOADED_TABLES, run_daily_load
from callsweep.jobs.dump import (
    DUMP_QUARANTINE,
    DUMP_REPORT,
    DUMPED_TABLES,
    Dump,
    get_retained_dump,
    purge_dump,
)
from callsweep.jobs.live_database import holds_database_purge, purge_database
from callsweep.jobs.policy import run_typed_policy
from callsweep.jobs.run import ExitStatus, PurgeRun
from callsweep.jobs.schedule import start_schedule_run, write_policy_report
from callsweep.jobs.survivors import is_partitioned_by_day, stage_by_day
from callsweep.jobs.work_orders import (
    WORK_ORDERS,
    get_order_lists_dir,
    publish_work_orders,
    record_outcomes,
    exclude_confirmed_removals,
)
from callsweep.operators.listings import read_all_listings
from callsweep.plans.requests import parse_policy
from callsweep.plans.retention import Policy
from callsweep.plans.schedules import build_schedule_plan
from callsweep.sinks.store import Part, TableStore, WrongOutput
from callsweep.sinks.workspace import Workspace
from callsweep.sources.database import Database
from callsweep.sources.dataset import (
    Dataset,
    DataFrameSource,
    LatestTables,
    TableSource,
)
from callsweep.sources.schemas import (
    CDR,
    RECORD_TABLES_BY_NAME,
    RECORDINGS,
    StorageLayout,
    get_schema,
)
from callsweep.sources.storage_tree import Mounts, scan_storage
from callsweep.sources.text_export import load_export
from callsweep.streaming import records, requests
from callsweep.streaming.runner import read_file_stream

PASSWORD_ENV_VAR = "CALLSWEEP_DB_PASSWORD"

STREAMS = {
    "cdr_manifest": (records.follow_cdr_manifest, [CDR.name]),
    "expiry_ledger": (records.follow_expiry_ledger, [CDR.name]),
    "file_references": (records.follow_file_references, [RECORDINGS.name, CDR.name]),
    "request_cutoffs": (requests.follow_request_cutoffs, ["purge_requests"]),
}


def run(options: Namespace, store: TableStore) -> ExitStatus:
    """Purge all record tables and the rotated logs under one policy."""
    status = run_typed_policy(
        Dataset(store.spark, options.data),
        store,
        options.days,
        options.domains,
        options.exclude,
        as_of=options.as_of,
        zone=options.zone,
        layout=_build_layout(options),
    )
    if status != ExitStatus.REJECTED:
        store.table("report").show(truncate=False)
    return status


def schedule(options: Namespace, store: TableStore) -> ExitStatus:
    """Purge under all valid policies of a schedule."""
    dataset = Dataset(store.spark, options.data)
    settings = {"zone": options.zone, "layout": _build_layout(options)}
    return _finish_run(
        start_schedule_run(dataset, options.schedule, options.as_of, store, **settings)
    )


def resume(options: Namespace, store: TableStore) -> ExitStatus:
    """Resume a failed or interrupted run with its original settings."""
    return _finish_run(PurgeRun(store))


def verify(options: Namespace, store: TableStore) -> ExitStatus:
    """Verify a finished run's retained rows against its input; any finding is a failure."""
    store.save(findings=audit_run(PurgeRun(store)))
    return _exit_status_from_faults(store.table("findings"), "table_name", "finding")


def daily(options: Namespace, store: TableStore) -> ExitStatus:
    """Load a day's new rows into the day-partitioned tables in OUTPUT and apply a schedule."""
    incoming = Dataset(store.spark, options.new_rows, whole_rows=True)
    new_rows = {
        name: incoming.table(name) for name in LOADED_TABLES if incoming.has(name)
    }
    dataset = Dataset(store.spark, options.data)
    settings = {"zone": options.zone, "layout": _build_layout(options)}
    ledger = run_daily_load(
        dataset, new_rows, options.schedule, options.as_of, store, **settings
    )
    ledger.filter(col("run_date") == options.as_of.date()).show()
    return ExitStatus.OK


def compact(options: Namespace, store: TableStore) -> ExitStatus:
    """Compact the small folders left by late-arriving rows in OUTPUT's day-partitioned tables."""
    compact_day_partitions(store, options.small_rows).groupBy("table_name").sum().show()
    return ExitStatus.OK


def dump(options: Namespace, store: TableStore) -> ExitStatus:
    """Write a purged copy of a bulk-copy database text dump, after listing the files to remove."""
    source = Dump(store.spark, options.dump)
    settings = {"zone": options.zone, "layout": _build_layout(options)}
    with Workspace(store.spark, "dump-lines") as workspace:
        purge_dump(
            source,
            _build_policy(options, source),
            options.as_of,
            store,
            workspace,
            **settings,
        )
    store.table(DUMP_REPORT).show()
    print(get_retained_dump(store).folder)
    return _exit_status_from_faults(store.table(DUMP_QUARANTINE), "table_name")


def orders(options: Namespace, store: TableStore) -> ExitStatus:
    """Validate the unconfirmed files in OUTPUT's manifests and list those safe to remove."""
    layout = PurgeRun(store).layout if "run" in store.notes else _build_layout(options)
    work_orders = publish_work_orders(
        store, _get_live_source(options, store), options.as_of, layout
    )
    work_orders.groupBy("file_kind", "decision").count().show()
    print(get_order_lists_dir(store))
    return ExitStatus.OK


def confirm(options: Namespace, store: TableStore) -> ExitStatus:
    """Check work orders against a later scan and record the outcomes; any finding is a failure."""
    if not store.parts(WORK_ORDERS):
        raise WrongOutput(f"{store.root} holds no orders")
    rescan = Dataset(store.spark, options.later_scan)
    work_orders = store.table(WORK_ORDERS)
    errors = rescan.table("scan_errors") if rescan.has("scan_errors") else None
    before = exclude_confirmed_removals(
        store, read_all_listings(_get_input_source(options, store))
    )
    store.save(
        removal_findings=removal_findings(
            work_orders, before, read_all_listings(rescan), errors
        )
    )
    findings = store.table("removal_findings")
    record_outcomes(
        store, derive_removal_outcomes(work_orders, findings), options.as_of.date()
    )
    return _exit_status_from_faults(findings, "file_kind", "finding")


def job(options: Namespace, store: TableStore) -> ExitStatus:
    """Run a named job or report, and publish its result under that name."""
    named_job = NAMED_JOBS[options.name]
    params = inspect.signature(named_job).parameters.keys()
    cli_args = {
        "as_of": options.as_of,
        "day_offsets": [0],
        "layout": _build_layout(options),
        "output": options.output,
        "schedule": options.schedule,
    }
    if params & {"policy", "days"}:
        scope = (
            options.domains if params & {"policy", "domains", "names"} else ALL_KEYWORD
        )
        tenants = Dataset(store.spark, options.data).table("domains")
        policy = parse_policy(tenants, options.days, scope, options.exclude)
        cli_args |= {"policy": policy, "days": policy.days, "names": policy.names}
        cli_args |= {"domains": scope, "exclude": options.exclude}
    settings = {name: cli_args[name] for name in params & cli_args.keys()} | dict(
        options.settings
    )
    result = named_job(store.spark, options.data, **settings)
    reopened_store = TableStore(store.spark, store.root)
    reopened_store.save(**{options.name: result})
    reopened_store.table(options.name).show(truncate=False)
    return ExitStatus.OK


def archive(options: Namespace, store: TableStore) -> ExitStatus:
    """Move a table's expired rows to an archive, from which they can be restored."""
    dataset = Dataset(store.spark, options.data, whole_rows=True)
    plan = _build_policy(options, dataset).plan(
        dataset.table("domains"), options.as_of, options.zone
    )
    archive_expired(dataset, store, RECORD_TABLES_BY_NAME[options.table], plan)
    return ExitStatus.OK


def restore(options: Namespace, store: TableStore) -> ExitStatus:
    """Restore the archived rows that the given policy's longer retention period would have kept."""
    dataset = Dataset(store.spark, options.data)
    plan = _build_policy(options, dataset).plan(
        dataset.table("domains"), options.as_of, options.zone
    )
    restore_archived(store, RECORD_TABLES_BY_NAME[options.table], plan)
    return ExitStatus.OK


def database(options: Namespace, store: TableStore) -> ExitStatus:
    """Delete the expired rows from the live database, after listing their files."""
    db = _build_database(options, store)
    settings = {"zone": options.zone, "layout": _build_layout(options)}
    purge_database(
        db, _build_policy(options, db), options.as_of, store, **settings
    ).show()
    return ExitStatus.OK


def follow(options: Namespace, store: TableStore) -> ExitStatus:
    """Stream the files that arrive in INBOX/<table>, applying the policies of a schedule."""
    spark = store.spark
    dataset = Dataset(store.spark, options.data)
    start_query, tables = STREAMS[options.name]
    streams = [
        read_file_stream(
            spark, table, f"{options.inbox}/{table}", options.files_per_batch
        )
        for table in tables
    ]
    if start_query is requests.follow_request_cutoffs:
        tenants_or_plan = dataset.table("domains")
    else:
        tenants_or_plan = build_schedule_plan(dataset, options.schedule, options.as_of)
    start_query(*streams, tenants_or_plan, store, options.every).awaitTermination()
    return ExitStatus.OK


def scan(options: Namespace, store: TableStore) -> ExitStatus:
    """Scan the mounted storage and publish the three file listings; any error is a failure."""
    mounts = Mounts(options.shared_mount.rstrip("/"), options.nodes_mount.rstrip("/"))
    scan_storage(store, mounts, _build_layout(options))
    return _exit_status_from_faults(store.table("scan_errors"), "error")


def load(options: Namespace, store: TableStore) -> ExitStatus:
    """Append a delimited text export to a typed table, quarantining malformed records."""

    def match_partitioning(part: Part) -> Part:
        if not is_partitioned_by_day(store.parts(part.table)):
            return part
        return stage_by_day(store, RECORD_TABLES_BY_NAME[part.table], store.read(part))

    result = load_export(
        options.export,
        get_schema(options.table),
        store,
        options.table,
        match_partitioning,
    )
    result.groupBy("status").count().show()
    return ExitStatus.OK


def folders(options: Namespace, store: TableStore) -> ExitStatus:
    """Print the folders of each published table, and those that are no longer in use."""
    for table in store.table_names():
        for part in store.parts(table):
            for folder in store.folders_of(part):
                print(f"{table}\t{folder}")
    if store.parts(WORK_ORDERS):
        print(f"(order lists)\t{get_order_lists_dir(store)}")
    if store.parts(DUMP_REPORT):
        print(f"(kept dump)\t{get_retained_dump(store).folder}")
    for folder in store.unused_folders():
        print(f"(unused)\t{folder}")
    return ExitStatus.OK


def _finish_run(purge_run: PurgeRun) -> ExitStatus:
    status = purge_run.finish()
    if status == ExitStatus.OK:
        write_policy_report(purge_run)
    purge_run.store.table("report").show(truncate=False)
    return status


def _build_database(options: Namespace, store: TableStore) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    properties = {} if password is None else {"password": password}
    return Database(
        store.spark, options.url, properties, options.table_prefix, options.slices
    )


def _get_input_source(options: Namespace, store: TableStore) -> TableSource:
    if options.data:
        return Dataset(store.spark, options.data)
    if "run" not in store.notes:
        raise WrongOutput(
            f"{store.root} does not record its input: name it with --data"
        )
    return PurgeRun(store).purge.source


def _get_live_source(options: Namespace, store: TableStore) -> TableSource:
    """Return the source of the remaining records: the database, retained dump or latest tables."""
    if "run" in store.notes and PurgeRun(store).unfinished_jobs():
        raise PurgeRun(store).failure()
    if holds_database_purge(store) and not options.url:
        raise WrongOutput(f"{store.root} comes from a database: name that with --url")
    tables = LatestTables(store, _get_input_source(options, store))
    if not options.url and not store.parts(DUMP_REPORT):
        return tables
    record_source = (
        _build_database(options, store) if options.url else get_retained_dump(store)
    )
    return DataFrameSource(
        {name: record_source.table(name) for name in DUMPED_TABLES}, tables
    )


def _exit_status_from_faults(faults: DataFrame, *group_columns: str) -> ExitStatus:
    faults.groupBy(*group_columns).count().show(truncate=False)
    return ExitStatus.OK if faults.isEmpty() else ExitStatus.JOB_FAILED


def _build_policy(options: Namespace, source: TableSource) -> Policy:
    return parse_policy(
        source.table("domains"), options.days, options.domains, options.exclude
    )


def _build_layout(options: Namespace) -> StorageLayout:
    return StorageLayout(
        *(getattr(options, field.name) for field in fields(StorageLayout))
    )
