"""Validate and plan schedules, which are lists of policies that run in sequence.

Successive purges delete the union of what each would delete, so a schedule reduces to the minimum
retention period per tenant and needs only one pass over the records.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from callsweep.functions import arguments
from callsweep.functions.times import UTC
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_tenants
from callsweep.plans.retention import RetentionPlan
from callsweep.plans.scope import ALL, SCOPE_MODES, get_covered_tenants
from callsweep.sources.dataset import TableSource


def validate_policies(source: TableSource, *schedules: str) -> DataFrame:
    """Load the policies in ``schedules`` (default: all), adding parsed ``names`` and ``problem``.

    ``problem`` is null for a valid policy, otherwise the first applicable error of ``bad_days``,
    ``bad_mode``, ``bad_list`` and ``unknown_domain``. Mode ``all`` ignores the tenant list.
    """
    policies = source.table("retention_policies")
    if schedules:
        policies = policies.filter(col("schedule_name").isin(*schedules))
    has_list = ~col("scope_mode").eqNullSafe(ALL)
    policies = policies.withColumn(
        "names", when(has_list, arguments.split_comma_list(col("domain_list")))
    )
    listed_names = policies.select("policy_id", explode("names").alias("domain_name"))
    known_names = source.table("domains").select("domain_name")
    unknown_tenant_flags = (
        join_tenants(listed_names, known_names, "left_anti", on="domain_name")
        .select("policy_id", lit(True).alias("lists_unknown"))
        .distinct()
    )
    problem = (
        when(col("retention_days").isNull() | (col("retention_days") < 0), "bad_days")
        .when(
            col("scope_mode").isNull() | ~col("scope_mode").isin(*SCOPE_MODES),
            "bad_mode",
        )
        .when(has_list & ~arguments.is_tenant_list(col("domain_list")), "bad_list")
        .when(col("lists_unknown"), "unknown_domain")
    )
    return policies.join(unknown_tenant_flags, "policy_id", "left").select(
        *policies.columns, problem.alias("problem")
    )


def is_valid() -> Column:
    """Return whether a row from ``validate_policies`` passed validation."""
    return col("problem").isNull()


def get_valid_policy_coverage(policies: DataFrame, domains: DataFrame) -> DataFrame:
    """Return one row per valid policy and covered tenant, given ``validate_policies`` output."""
    return get_covered_tenants(policies.filter(is_valid()), domains).select(
        "policy_id", "domain_uuid", "schedule_name", "domain_name", "retention_days"
    )


def min_valid_retention_days() -> Column:
    """Aggregate to the minimum retention days of the valid policies, or null if there are none."""
    return F.min(when(is_valid(), col("retention_days")))


def governing_policy() -> Column:
    """Aggregate to the ``retention_days`` and ``policy_id`` of the shortest-retention policy.

    Ties are broken by the lowest ``policy_id``.
    """
    return F.min(
        when(col("policy_id").isNotNull(), struct("retention_days", "policy_id"))
    )


def build_retention_plan(
    policies: DataFrame, domains: DataFrame, as_of: datetime, time_zone: str = UTC
) -> RetentionPlan:
    """Build the plan for running all valid policies from ``validate_policies`` at ``as_of``.

    ``least_days`` is left at 0, so the plan does not prune scans until it is set.
    """
    tenant_days = (
        union_all([get_valid_policy_coverage(policies, domains), domains])
        .groupBy("domain_uuid", "domain_name")
        .agg(F.min("retention_days").alias("retention_days"))
    )
    return RetentionPlan(tenant_days, domains, as_of, time_zone)


def build_schedule_plan(
    source: TableSource, schedule: str, as_of: datetime
) -> RetentionPlan:
    """Build the plan for ``schedule`` at ``as_of``, pruning scans by its minimum retention."""
    policies = validate_policies(source, schedule)
    (min_days,) = policies.agg(min_valid_retention_days()).first()
    plan = build_retention_plan(policies, source.table("domains"), as_of)
    return replace(plan, least_days=min_days or 0)
