"""Drills that simulate a failed job and an interrupted run, to test a new cluster or storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from callsweep import presets
from callsweep.jobs.policy import start_policy_run
from callsweep.jobs.run import ALL_JOBS, RECORD_JOBS, PurgeRun
from callsweep.operators.manifests import MEDIA_MANIFEST
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, open_store
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, MEDIA_TABLES, RECORDINGS


def run_with_failed_job(
    spark: SparkSession,
    data_dir: str,
    *,
    failing_job: str = "fax",
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run all jobs with the tables of ``failing_job`` unavailable, and return each outcome."""
    store = open_store(spark, output)
    jobs = {**RECORD_JOBS, "logs": ALL_JOBS["logs"]}
    missing_paths = {
        name: f"{store.root}/unreachable/{name}" for name in jobs[failing_job]
    }
    dataset = Dataset(spark, data_dir, missing_paths)
    start_policy_run(dataset, policy, as_of, store, jobs=jobs).finish()
    return store.table("job_outcomes").drop("error")


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Interrupt a run, resume it from its output folder, and return the final output counts.

    The run has one job per table. It stops with the recordings published and the call records
    staged but unpublished. No ``as_of`` is passed on resume, so the original cutoff applies
    regardless of when the run resumes.
    """
    jobs = {table.name: [table.name] for table in MEDIA_TABLES}
    interrupted_run = start_policy_run(
        Dataset(spark, data_dir), policy, as_of, open_store(spark, output), jobs=jobs
    )
    interrupted_run.run_job(RECORDINGS.name)
    interrupted_run.stage_job(CDR.name)

    store = (
        PurgeRun(TableStore(spark, interrupted_run.store.root)).finish_or_raise().store
    )
    file_counts_df = (
        store.table(MEDIA_MANIFEST)
        .groupBy("table_name")
        .agg(count_distinct("file_path").alias("files_listed"))
    )
    row_counts_df = store.table("report").select(
        "table_name", "rows_purged", "rows_kept"
    )
    return row_counts_df.join(file_counts_df, "table_name", "left").fillna(0)
