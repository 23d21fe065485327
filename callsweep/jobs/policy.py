"""Run a single retention policy on all tables or on one record type."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from callsweep import presets
from callsweep.functions.arguments import ALL_KEYWORD
from callsweep.functions.times import UTC
from callsweep.jobs.run import (
    ALL_JOBS,
    REPORT_SCHEMA,
    ExitStatus,
    PurgeRun,
    TableCounts,
)
from callsweep.operators.frames import count_each, create_local_df
from callsweep.operators.logs import expired_logs, log_manifest
from callsweep.operators.manifests import (
    LOG_MANIFEST,
    VOICEMAIL_FILE_MANIFEST,
    VOICEMAIL_MANIFEST,
)
from callsweep.plans.requests import PolicyRejected, parse_policy
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, open_store
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import (
    AUDIO_TABLES,
    DEFAULT_LAYOUT,
    FAX_FILES,
    FAX_LOGS,
    LOG_FILES,
    MESSAGES,
    RECORD_TABLE_NAMES,
    StorageLayout,
)

logger = logging.getLogger(__name__)


def start_policy_run(
    dataset: Dataset,
    policy: Policy,
    as_of: datetime,
    store: TableStore,
    *,
    jobs: Mapping[str, Sequence[str]] = ALL_JOBS,
    zone: str = UTC,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> PurgeRun:
    """Create and save a run of ``policy``. Its retention period applies to logs regardless of scope."""
    plan = policy.plan(dataset.table("domains"), as_of, zone)
    return PurgeRun.start(
        dataset,
        plan,
        store,
        reason=repr(policy),
        jobs=jobs,
        log_days=policy.days,
        layout=layout,
    )


def run_typed_policy(
    dataset: Dataset,
    store: TableStore,
    days: int | str | None,
    domains: str | None,
    exclude: str | None = None,
    *,
    as_of: datetime,
    zone: str = UTC,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> ExitStatus:
    """Parse a policy from raw user input and, if it is valid, run all jobs under it."""
    try:
        policy = parse_policy(dataset.table("domains"), days, domains, exclude)
    except PolicyRejected as error:
        logger.error("policy rejected, so nothing is written: %s", error)
        return ExitStatus.REJECTED
    return start_policy_run(
        dataset, policy, as_of, store, zone=zone, layout=layout
    ).finish()


def retention_run(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int | str = presets.STANDARD_POLICY.days,
    domains: str = ALL_KEYWORD,
    exclude: str | None = presets.STANDARD_EXCLUSIONS,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Validate a policy, run all jobs under it, and report row counts per table.

    If the policy is rejected, nothing is written and the report shows that nothing was purged.
    """
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    status = run_typed_policy(
        dataset, store, days, domains, exclude, as_of=as_of, layout=layout
    )
    if status == ExitStatus.REJECTED:
        names = [*RECORD_TABLE_NAMES, LOG_FILES]
        row_counts = dict(
            zip(names, count_each([dataset.table(name) for name in names]), strict=True)
        )
        report_rows = [
            TableCounts(name, count, 0, count, 0) for name, count in row_counts.items()
        ]
        return create_local_df(spark, report_rows, REPORT_SCHEMA)
    if status == ExitStatus.JOB_FAILED:
        raise PurgeRun(store).failure()
    return store.table("report")


def clean_recordings_and_cdr(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.STANDARD_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Purge expired recordings and call records, and return each purged row with its audio path."""
    run = _run_one_job(
        "recordings_and_cdr", Dataset(spark, data_dir), policy, as_of, output
    )
    return run.purge.expired_records(AUDIO_TABLES).select(
        "table_name", "row_uuid", "domain_name", "row_time", "file_path"
    )


def clean_fax(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.FULL_YEAR_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Purge expired faxes and fax logs, and return them with their file paths (null for logs)."""
    run = _run_one_job("fax", Dataset(spark, data_dir), policy, as_of, output)
    return run.purge.expired_records([FAX_FILES, FAX_LOGS]).select(
        "table_name",
        "row_uuid",
        "domain_name",
        col("row_time").alias("fax_date"),
        "file_path",
    )


def clean_voicemail_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Purge expired voicemail, and return each purged message with its directory and file count.

    A message whose mailbox is missing or has no number is still purged, but ``in_manifest`` is false.
    """
    run = _run_one_job(
        "voicemail", Dataset(spark, data_dir), policy, as_of, output, layout
    )
    manifest_df = run.store.table(VOICEMAIL_MANIFEST).withColumn(
        "in_manifest", lit(True)
    )
    file_counts_df = (
        run.store.table(VOICEMAIL_FILE_MANIFEST)
        .groupBy(MESSAGES.key)
        .agg(F.count("*").alias("files_matched"))
    )
    return (
        run.purge.expired(MESSAGES)
        .join(manifest_df, MESSAGES.key, "left")
        .join(file_counts_df, MESSAGES.key, "left")
        .select(
            MESSAGES.key,
            "domain_uuid",
            "created_epoch",
            col("in_manifest").isNotNull().alias("in_manifest"),
            "mailbox_dir",
            coalesce("files_matched", lit(0)).alias("files_matched"),
        )
    )


def clean_rotated_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = presets.STANDARD_POLICY.days,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Write and return the manifest of rotated logs at least ``days`` old, across all servers.

    ``layout`` specifies the log directory and the file name prefix of rotated logs.
    """
    listing_df = Dataset(spark, data_dir).table(LOG_FILES)
    store = open_store(spark, output)
    store.save(log_manifest=log_manifest(expired_logs(listing_df, days, as_of, layout)))
    return store.table(LOG_MANIFEST)


def _run_one_job(
    job: str,
    dataset: Dataset,
    policy: Policy,
    as_of: datetime,
    output: str | None,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> PurgeRun:
    store = open_store(dataset.spark, output)
    run = start_policy_run(
        dataset, policy, as_of, store, jobs={job: ALL_JOBS[job]}, layout=layout
    )
    return run.finish_or_raise()
