"""Reports on retention schedules: tenant coverage, policy conflicts and the impact of changes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.arguments import ALL_KEYWORD, is_tenant_name
from callsweep.functions.text import ascii_lower, trimmed
from callsweep.operators.frames import union_all
from callsweep.operators.purge import union_record_tables
from callsweep.plans.schedules import (
    validate_policies,
    governing_policy,
    is_valid,
    min_valid_retention_days,
    get_valid_policy_coverage,
)
from callsweep.plans.scope import ALL, INCLUDE, SCOPE_MODES, get_covered_tenants
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, RECORD_TABLE_NAMES


def policy_problems(
    spark: SparkSession, data_dir: str, *, as_of: datetime = presets.AS_OF
) -> DataFrame:
    """Return the invalid policies that a run skips, each with its first error, ranked by impact.

    ``tenants_meant`` counts the tenants the policy would cover. ``records_staying`` counts their
    rows that have expired under it but that no valid policy in its schedule purges. ``priority``
    ranks a schedule's policies by these two counts, so the most important can be fixed first.

    Scope modes are matched ignoring case and surrounding whitespace. An unrecognised mode falls
    back to ``include`` if there is a tenant list, otherwise to ``all``. Invalid retention days are
    treated as 0, which gives the worst-case impact.
    """
    dataset = Dataset(spark, data_dir)
    normalized_mode = ascii_lower(trimmed(col("scope_mode")))
    normalized_columns = {
        "scope_mode": when(normalized_mode.isin(*SCOPE_MODES), normalized_mode)
        .when(col("domain_list").isNull(), ALL)
        .otherwise(INCLUDE),
        "names": coalesce("names", array()),
        "retention_days": greatest("retention_days", lit(0)),
    }
    policies = validate_policies(dataset).withColumns(normalized_columns)
    effective_days = min_valid_retention_days().over(
        Window.partitionBy("schedule_name", "domain_uuid")
    )
    counts_by_age = (
        union_record_tables(dataset, as_of).groupBy("domain_uuid", "age_days").count()
    )
    impact_by_tenant = (
        get_covered_tenants(policies, dataset.table("domains"))
        .withColumn("days_in_force", effective_days)
        .filter(~is_valid())
        .join(counts_by_age, "domain_uuid", "left")
        .groupBy("policy_id", "domain_uuid")
        .agg(
            _count_exclusively_purged("count", "retention_days", "days_in_force").alias(
                "records"
            )
        )
    )
    priority_window = Window.partitionBy("schedule_name").orderBy(
        desc("records_staying"), desc("tenants_meant"), "policy_id"
    )
    return (
        policies.filter(~is_valid())
        .join(impact_by_tenant, "policy_id", "left")
        .groupBy("policy_id", "schedule_name", "problem")
        .agg(
            count("domain_uuid").alias("tenants_meant"),
            total("records").alias("records_staying"),
        )
        .withColumn("priority", row_number().over(priority_window))
    )


def policy_tenant_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid policy and covered tenant, across all schedules."""
    dataset = Dataset(spark, data_dir)
    return get_valid_policy_coverage(
        validate_policies(dataset), dataset.table("domains")
    )


def overridden_policies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = presets.AS_OF
) -> DataFrame:
    """Find tenants whose policy is overridden by a shorter one, and count the call records lost.

    The usual cause is a tenant that has its own policy but is not excluded from the general one.
    """
    dataset = Dataset(spark, data_dir)
    effective_policy = governing_policy().over(
        Window.partitionBy("schedule_name", "domain_uuid")
    )
    overridden = (
        get_covered_tenants(
            validate_policies(dataset).filter(is_valid()), dataset.table("domains")
        )
        .withColumn("governing", effective_policy)
        .filter(col("scope_mode") == INCLUDE)
        .filter(col("governing.retention_days") < col("retention_days"))
        .select(
            "policy_id",
            "domain_uuid",
            "schedule_name",
            col("retention_days").alias("granted_days"),
            col("governing.policy_id").alias("governing_policy_id"),
            col("governing.retention_days").alias("governing_days"),
        )
    )
    return (
        overridden.join(_count_legs_by_age(dataset, as_of), "domain_uuid", "left")
        .groupBy(*overridden.columns)
        .agg(
            _count_exclusively_purged("legs", "governing_days", "granted_days").alias(
                "cdr_rows_lost"
            )
        )
    )


def schedule_change_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    proposed: str = presets.PROPOSED_SCHEDULE,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find tenants whose retention changes under ``proposed``, and count affected call records."""
    dataset = Dataset(spark, data_dir)

    def min_retention_days(name: str) -> Column:
        return F.min(when(col("schedule_name") == name, col("retention_days")))

    changed_tenants = (
        get_valid_policy_coverage(
            validate_policies(dataset, schedule, proposed), dataset.table("domains")
        )
        .groupBy("domain_uuid", "domain_name")
        .agg(
            min_retention_days(schedule).alias("daily_days"),
            min_retention_days(proposed).alias("proposed_days"),
        )
        .filter(~col("daily_days").eqNullSafe(col("proposed_days")))
    )
    return (
        changed_tenants.join(_count_legs_by_age(dataset, as_of), "domain_uuid", "left")
        .groupBy(*changed_tenants.columns)
        .agg(
            _count_exclusively_purged("legs", "proposed_days", "daily_days").alias(
                "rows_newly_purged"
            ),
            _count_exclusively_purged("legs", "daily_days", "proposed_days").alias(
                "rows_spared"
            ),
        )
    )


def unaddressable_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenants that no include list can uniquely identify, with the reason and record count."""
    dataset = Dataset(spark, data_dir)
    domains = dataset.table("domains")
    name = col("domain_name")
    duplicate_names = domains.groupBy("domain_name").count().filter(col("count") > 1)
    problem = (
        when(name.isNull(), "no_name")
        .when(~is_tenant_name(name), "bad_characters")
        .when(name == ALL_KEYWORD, "keyword")
        .when(col("count").isNotNull(), "shared_name")
    )
    return (
        domains.join(duplicate_names, "domain_name", "left")
        .select("domain_uuid", "domain_name", problem.alias("problem"))
        .filter(col("problem").isNotNull())
        .join(_count_records_by_tenant(dataset), "domain_uuid", "left")
        .fillna(0)
    )


def _count_records_by_tenant(dataset: Dataset) -> DataFrame:
    tenant_ids = union_all(
        dataset.table(name).select("domain_uuid") for name in RECORD_TABLE_NAMES
    )
    return tenant_ids.groupBy("domain_uuid").agg(count("*").alias("records_held"))


def _count_legs_by_age(dataset: Dataset, as_of: datetime) -> DataFrame:
    """Count call records by tenant and age in days, the granularity of retention periods."""
    return (
        union_record_tables(dataset, as_of, [CDR])
        .filter(col("age_days") >= 0)
        .groupBy("domain_uuid", "age_days")
        .agg(count("*").alias("legs"))
    )


def _count_exclusively_purged(
    count_col: str, days_col: str, other_days_col: str
) -> Column:
    """Sum ``count_col`` over the rows purged under ``days_col`` but not ``other_days_col``.

    A null retention period purges nothing.
    """
    is_purged, is_purged_by_other = (
        col("age_days") >= col(name) for name in (days_col, other_days_col)
    )
    return total(count_col, where=is_purged & ~is_purged_by_other.eqNullSafe(True))
