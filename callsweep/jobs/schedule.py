"""Run retention schedules and resolve them into per-tenant cutoffs."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.times import (
    SECONDS_PER_DAY,
    UTC,
    calendar_age_days,
    epoch_seconds,
    instant,
)
from callsweep.jobs.run import PurgeRun
from callsweep.operators.frames import explode_literals, union_all
from callsweep.plans.retention import RetentionPlan
from callsweep.plans.schedules import (
    validate_policies,
    governing_policy,
    is_valid,
    min_valid_retention_days,
    build_retention_plan,
    get_valid_policy_coverage,
)
from callsweep.plans.scope import ALL, get_covered_tenants
from callsweep.sinks.store import Part, TableStore, open_store
from callsweep.sources.dataset import Dataset, TableSource
from callsweep.sources.schemas import (
    DEFAULT_LAYOUT,
    LOG_FILES,
    RECORD_TABLE_NAMES,
    StorageLayout,
)

logger = logging.getLogger(__name__)


def start_schedule_run(
    dataset: Dataset,
    schedule: str,
    as_of: datetime,
    store: TableStore,
    *,
    zone: str = UTC,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> PurgeRun:
    """Create and save a run of all valid policies in ``schedule``.

    The run also publishes ``policies``, a snapshot of the schedule with the ``problem`` of each
    invalid policy. Every policy applies to logs, so they use the shortest retention period.
    """
    plan, log_days, policies_part = stage_schedule(
        dataset, schedule, as_of, store, zone
    )
    return PurgeRun.start(
        dataset,
        plan,
        store,
        reason=f"schedule {schedule}",
        log_days=log_days,
        layout=layout,
        attachments=[policies_part],
    )


def stage_schedule(
    source: TableSource, schedule: str, as_of: datetime, store: TableStore, zone: str
) -> tuple[RetentionPlan, int | None, Part]:
    """Validate a schedule and return its plan, log retention period and staged ``policies``."""
    policies_part = store.stage("policies", validate_policies(source, schedule))
    policies_df = store.read(policies_part)
    min_days, invalid_count = policies_df.agg(
        min_valid_retention_days(), count_if(~is_valid())
    ).first()
    if invalid_count:
        logger.warning(
            "skipping %d invalid policies; the table 'policies' says why", invalid_count
        )
    if min_days is None:
        logger.warning(
            "schedule %s has no valid policy, so nothing is purged", schedule
        )
    plan = build_retention_plan(policies_df, source.table("domains"), as_of, zone)
    return replace(plan, least_days=min_days or 0), min_days, policies_part


def write_policy_report(run: PurgeRun) -> None:
    """Write purged row counts per policy to ``policy_report`` for a finished schedule run."""
    store = run.store
    if store.parts("policies") and not store.parts("policy_report"):
        store.save(policy_report=_count_purged_by_policy(run, store.table("policies")))


def daily_schedule_run(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Run a schedule on all tables, and report purged row counts per policy.

    The tables are rewritten once, not once per policy. The counts are the same as if the
    policies ran sequentially in ``policy_id`` order, each on the output of the previous one.
    """
    store = open_store(spark, output)
    run = start_schedule_run(
        Dataset(spark, data_dir), schedule, as_of, store, layout=layout
    )
    write_policy_report(run.finish_or_raise())
    return run.store.table("policy_report")


def resolve_tenant_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write and return the governing policy and cutoff for each schedule and tenant.

    Both are null for tenants that the schedule does not cover. ``log_days`` is the schedule's
    shortest retention period. Invalid policies are written separately to ``invalid_policies``.
    """
    dataset = Dataset(spark, data_dir)
    policies_df = validate_policies(dataset)
    # A placeholder policy per schedule gives every tenant a row and holds the log retention period.
    placeholders_df = policies_df.groupBy("schedule_name").agg(
        min_valid_retention_days().alias("log_days"), lit(ALL).alias("scope_mode")
    )
    candidates_df = union_all([policies_df.filter(is_valid()), placeholders_df])
    retention_seconds = col("governing.retention_days").cast("bigint") * SECONDS_PER_DAY
    cutoffs_df = (
        get_covered_tenants(candidates_df, dataset.table("domains"))
        .groupBy("schedule_name", "domain_uuid", "domain_name")
        .agg(governing_policy().alias("governing"), F.max("log_days").alias("log_days"))
        .select(
            "schedule_name",
            "domain_uuid",
            "domain_name",
            "governing.policy_id",
            "governing.retention_days",
            (epoch_seconds(instant(as_of)) - retention_seconds).alias("cutoff_epoch"),
            "log_days",
        )
    )
    store = open_store(spark, output)
    store.save(
        tenant_cutoffs=cutoffs_df,
        invalid_policies=policies_df.filter(~is_valid()).drop("names"),
    )
    return store.table("tenant_cutoffs")


def _count_purged_by_policy(run: PurgeRun, policies_df: DataFrame) -> DataFrame:
    """Count purged rows, attributing each to the first of its tenant's policies that expires it.

    Rows are pre-aggregated by tenant and age, so each window partition has one entry per table and
    day regardless of row count. Logs are treated as a null tenant covered by every policy.
    """
    purge, plan = run.purge, run.purge.plan
    age = calendar_age_days(col("row_time"), instant(plan.as_of), plan.zone)
    records_df = purge.expired_records().select(
        "table_name", "domain_uuid", age.alias("age_days")
    )
    logs_df = run.expired_logs().select(lit(LOG_FILES).alias("table_name"), "age_days")
    age_counts_df = (
        union_all([records_df, logs_df])
        .groupBy("table_name", "domain_uuid", "age_days")
        .count()
    )
    thresholds_df = union_all(
        [
            get_valid_policy_coverage(policies_df, plan.tenant_days),
            policies_df.filter(is_valid()),
        ]
    ).select("domain_uuid", "policy_id", col("retention_days").alias("age_days"))
    age_window = Window.partitionBy("domain_uuid").orderBy("age_days")
    attributed_df = (
        union_all([age_counts_df, thresholds_df])
        .select(
            F.min("policy_id").over(age_window).alias("policy_id"),
            "table_name",
            "count",
        )
        .filter(col("table_name").isNotNull())
    )
    policy_tables_df = policies_df.select(
        "policy_id",
        explode_literals([*RECORD_TABLE_NAMES, LOG_FILES]).alias("table_name"),
        is_valid().alias("is_valid"),
    )
    return (
        union_all([policy_tables_df, attributed_df])
        .groupBy("policy_id", "table_name")
        .agg(F.max("is_valid").alias("is_valid"), total("count").alias("rows_purged"))
    )
