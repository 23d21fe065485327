"""A restartable retention run.

A run first saves its settings and each tenant's retention period, then runs its jobs in parallel.
Each job stages its file manifests, then its retained rows, and publishes them atomically with its
completion status. A failed or interrupted job publishes no tables, and a restart reruns only
unfinished jobs. The input is never modified.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from enum import IntEnum
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from callsweep.jobs.survivors import (
    count_expired_by_day,
    stage_without_shuffle,
    stage_changed_days,
)
from callsweep.operators.frames import count_each, create_local_df
from callsweep.operators.logs import expired_logs, log_manifest
from callsweep.operators.manifests import (
    LOG_MANIFEST,
    MEDIA_MANIFEST,
    VOICEMAIL_FILE_MANIFEST,
    VOICEMAIL_MANIFEST,
    build_manifests,
)
from callsweep.operators.purge import Purge, is_from_table
from callsweep.operators.voicemail import match_files
from callsweep.parallel import run_in_parallel
from callsweep.plans.retention import RetentionPlan
from callsweep.sinks.store import Part, TableStore, WrongOutput
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import (
    CDR,
    DEFAULT_LAYOUT,
    FAX_FILES,
    FAX_LOGS,
    LOG_FILES,
    MESSAGES,
    RECORD_TABLES_BY_NAME,
    RECORDINGS,
    VOICEMAIL_FILES,
    RecordTable,
    StorageLayout,
)

logger = logging.getLogger(__name__)

# Map each job to the tables it processes. The record jobs do not need a storage listing.
RECORD_JOBS = {
    "recordings_and_cdr": (RECORDINGS.name, CDR.name),
    "fax": (FAX_FILES.name, FAX_LOGS.name),
    "voicemail": (MESSAGES.name,),
}
ALL_JOBS = {
    **RECORD_JOBS,
    "voicemail": (MESSAGES.name, VOICEMAIL_FILES),
    "logs": (LOG_FILES,),
}

REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_purged bigint, rows_kept bigint, "
    "manifest_rows bigint"
)
_OUTCOME_SCHEMA = (
    "job_name string, status string, rows_purged bigint, exit_status int, error string"
)


class ExitStatus(IntEnum):
    """Exit code of a run."""

    OK = 0
    BAD_USAGE = 2
    REJECTED = 3
    JOB_FAILED = 4


class JobFailed(RuntimeError):
    """Raised when at least one job in a run did not complete."""


class TableCounts(NamedTuple):
    """Row counts for one table in the report."""

    table_name: str
    rows_before: int
    rows_purged: int
    rows_kept: int
    manifest_rows: int


class StagedJob(NamedTuple):
    """A job's outputs, written but not yet published."""

    parts: list[Part]
    counts: list[TableCounts]


class PurgeRun:
    """A retention run, restored entirely from the state saved in ``store``.

    A run publishes the retained rows under their original table names, along with:

    - ``media_manifest``: the recording or fax file of each purged row;
    - ``voicemail_manifest``: the mailbox directory of each purged message;
    - ``voicemail_file_manifest``: the listed files that belong to those messages;
    - ``log_manifest``: the rotated logs to remove, by server;
    - ``report`` and ``job_outcomes``: counts per table, and status and error per job.
    """

    def __init__(self, store: TableStore) -> None:
        if "run" not in store.notes:
            raise WrongOutput(f"{store.root} holds no retention run")
        settings = store.notes["run"]
        retention_df = store.table("tenant_days")
        as_of = datetime.fromisoformat(settings["as_of"])
        plan = RetentionPlan(
            retention_df, retention_df, as_of, settings["zone"], settings["least_days"]
        )
        dataset = Dataset(
            store.spark, settings["folder"], settings["locations"], whole_rows=True
        )
        self.store = store
        self.purge = Purge(dataset, plan)
        self.jobs: Mapping[str, Sequence[str]] = settings["jobs"]
        self.log_days: int | None = settings["log_days"]
        self.layout = StorageLayout(**settings["layout"])

    @classmethod
    def start(
        cls,
        dataset: Dataset,
        plan: RetentionPlan,
        store: TableStore,
        *,
        reason: str,
        jobs: Mapping[str, Sequence[str]] = ALL_JOBS,
        log_days: int | None = None,
        layout: StorageLayout = DEFAULT_LAYOUT,
        attachments: Sequence[Part] = (),
    ) -> "PurgeRun":
        """Create and save a run without executing any jobs.

        ``reason`` records the policy or schedule that produced ``plan``, and ``attachments`` are
        published with the run settings. Logs are retained if ``log_days`` is None.
        """
        if "run" in store.notes:
            raise WrongOutput(
                f"{store.root} already holds a run: resume it or use another folder"
            )
        if store.table_names():
            raise WrongOutput(
                f"{store.root} holds other tables: a run needs a folder of its own"
            )
        settings = {
            "reason": reason,
            "folder": dataset.folder,
            "locations": dict(dataset.locations),
            "as_of": plan.as_of.isoformat(),
            "zone": plan.zone,
            "least_days": plan.least_days,
            "log_days": log_days,
            "layout": asdict(layout),
            "jobs": dict(jobs),
        }
        retention_part = store.stage("tenant_days", plan.tenant_days)
        store.publish(replace=[retention_part, *attachments], notes={"run": settings})
        return cls(store)

    def finish(self) -> ExitStatus:
        """Run all unfinished jobs and write the reports."""
        run_in_parallel(self.store.spark, self.run_job, self.unfinished_jobs())
        status = ExitStatus.JOB_FAILED if self.unfinished_jobs() else ExitStatus.OK
        if self.store.notes.get("exit_status") != ExitStatus.OK:
            reports = {"report": self._report(), "job_outcomes": self._outcomes(status)}
            self.store.publish(
                replace=self.store.stage_all(reports), notes={"exit_status": status}
            )
        return status

    def finish_or_raise(self) -> "PurgeRun":
        """Call ``finish`` and raise ``JobFailed`` if any job did not complete."""
        if self.finish() != ExitStatus.OK:
            raise self.failure()
        return self

    def failure(self) -> JobFailed:
        """Build an exception listing the unfinished jobs and their errors."""
        errors = {job: self._note(job).get("error") for job in self.unfinished_jobs()}
        return JobFailed(f"the run in {self.store.root} has unfinished jobs: {errors}")

    def unfinished_jobs(self) -> list[str]:
        """Return the jobs that failed or never completed."""
        return [job for job in self.jobs if self._note(job).get("status") != "ok"]

    def run_job(self, job: str) -> None:
        """Stage and publish one job. If it fails, record the error and publish no tables."""
        if job not in self.unfinished_jobs():
            return
        try:
            staged = self.stage_job(job)
        except Exception as error:
            logger.error("job %s failed: %s", job, error)
            self.store.publish(
                notes={f"job:{job}": {"status": "failed", "error": str(error)}}
            )
        else:
            job_state = {
                "status": "ok",
                "counts": [counts._asdict() for counts in staged.counts],
            }
            self.store.publish(append=staged.parts, notes={f"job:{job}": job_state})

    def stage_job(self, job: str) -> StagedJob:
        """Write one job's manifests and then its retained rows, without publishing them."""
        table_names, store = self.jobs[job], self.store
        tables = [
            RECORD_TABLES_BY_NAME[name]
            for name in table_names
            if name in RECORD_TABLES_BY_NAME
        ]
        manifests = build_manifests(self.purge, tables, self.layout)
        if LOG_FILES in table_names:
            manifests[LOG_MANIFEST] = log_manifest(self.expired_logs())
        parts = {part.table: part for part in store.stage_all(manifests)}
        if VOICEMAIL_FILES in table_names:
            listing_df = self.purge.source.table(VOICEMAIL_FILES)
            matched_df = match_files(store.read(parts[VOICEMAIL_MANIFEST]), listing_df)
            parts[VOICEMAIL_FILE_MANIFEST] = store.stage(
                VOICEMAIL_FILE_MANIFEST, matched_df
            )
        results = run_in_parallel(
            store.spark, lambda table: self._stage_survivors(table, parts), tables
        )
        counts = [table_counts for _, table_counts in results]
        if LOG_FILES in table_names:
            counts.append(self._count_logs())
        return StagedJob(
            [*parts.values(), *chain(*(retained for retained, _ in results))], counts
        )

    def expired_logs(self) -> DataFrame:
        """Return the rows of the log listing that this run purges."""
        listing_df = self.purge.source.table(LOG_FILES)
        return expired_logs(
            listing_df, self.log_days, self.purge.plan.as_of, self.layout
        )

    def _stage_survivors(
        self, table: RecordTable, manifest_parts: Mapping[str, Part]
    ) -> tuple[list[Part], TableCounts]:
        """Stage a table's retained rows and compute counts from the written output.

        For a table partitioned by day, partitions with no expired rows are referenced, not copied.
        """
        source, store = self.purge.source, self.store
        if day_parts := source.day_parts(table.name):
            expired_counts = count_expired_by_day(self.purge, table)
            retained_parts = stage_changed_days(
                day_parts, expired_counts, self.purge.plan, store
            )
        else:
            retained_parts = [
                stage_without_shuffle(store, table.name, self.purge.survivors(table))
            ]
        dfs = [source.table(table.name), store.read(*retained_parts)]
        if table.file_columns:
            dfs.append(
                store.read(manifest_parts[MEDIA_MANIFEST]).filter(is_from_table(table))
            )
        elif table == MESSAGES:
            dfs.append(store.read(manifest_parts[VOICEMAIL_MANIFEST]))
        total, kept, *manifest_counts = count_each(dfs)
        return retained_parts, TableCounts(
            table.name, total, total - kept, kept, sum(manifest_counts)
        )

    def _count_logs(self) -> TableCounts:
        total, purged = count_each(
            [self.purge.source.table(LOG_FILES), self.expired_logs()]
        )
        return TableCounts(LOG_FILES, total, purged, total - purged, purged)

    def _note(self, job: str) -> Mapping:
        return self.store.notes.get(f"job:{job}", {})

    def _counts(self, job: str) -> list[TableCounts]:
        return [TableCounts(**counts) for counts in self._note(job).get("counts", [])]

    def _report(self) -> DataFrame:
        report_rows = [counts for job in self.jobs for counts in self._counts(job)]
        return create_local_df(self.store.spark, report_rows, REPORT_SCHEMA).coalesce(1)

    def _outcomes(self, status: ExitStatus) -> DataFrame:
        outcome_rows = []
        for job in self.jobs:
            job_state = self._note(job)
            purged = sum(counts.rows_purged for counts in self._counts(job))
            outcome_rows.append(
                (job, job_state["status"], purged, int(status), job_state.get("error"))
            )
        return create_local_df(
            self.store.spark, outcome_rows, _OUTCOME_SCHEMA
        ).coalesce(1)
