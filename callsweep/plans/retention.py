"""Retention policies and the plans they resolve to, with one cutoff per tenant."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from callsweep.functions.times import UTC, calendar_days_before, instant
from callsweep.operators.joins import join_tenants
from callsweep.plans.scope import ALL, SCOPE_MODES, is_in_scope

MAX_RETENTION_DAYS = 2**31 - 1
CUTOFF_COLUMN = "_cutoff"


@dataclass(frozen=True)
class Policy:
    """A rule that purges records at least ``days`` old for the tenants in its scope.

    The scope is all tenants, only ``names``, or all except ``names``. Names are not checked against
    the tenant table; use ``parse_policy`` to validate that they exist.
    """

    days: int
    scope_mode: str = ALL
    names: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.days <= MAX_RETENTION_DAYS:
            raise ValueError(
                f"days must be from 0 to {MAX_RETENTION_DAYS}, not {self.days}"
            )
        if self.scope_mode not in SCOPE_MODES:
            raise ValueError(
                f"scope_mode must be one of {SCOPE_MODES}, not {self.scope_mode!r}"
            )
        if isinstance(self.names, str):
            raise ValueError(
                f"names must be a tuple of names, not the text {self.names!r}"
            )
        if self.scope_mode == ALL and self.names:
            raise ValueError("a policy for all tenants takes no names")

    def covers_tenant(self) -> Column:
        """Return whether the policy covers the tenant in the ``domain_name`` column."""
        names = array(*map(lit, self.names)).cast("array<string>")
        return is_in_scope(lit(self.scope_mode), names, col("domain_name"))

    def plan(
        self, domains: DataFrame, as_of: datetime, time_zone: str = UTC
    ) -> "RetentionPlan":
        """Build the retention plan for running this policy at ``as_of``."""
        return RetentionPlan.uniform(
            domains, self.covers_tenant(), self.days, as_of, time_zone
        )


@dataclass(frozen=True)
class RetentionPlan:
    """Per-tenant retention periods, measured back from a fixed ``as_of`` time.

    ``tenant_days`` has one row per tenant: ``domain_uuid``, ``domain_name`` and
    ``retention_days`` (null if no policy covers the tenant). ``sized_by`` is the stored table
    that bounds its size. ``least_days`` is a lower bound on all retention periods, so scans can
    prune newer rows. Days are calendar days in ``zone``.
    """

    tenant_days: DataFrame
    sized_by: DataFrame
    as_of: datetime
    zone: str = UTC
    least_days: int = 0

    @classmethod
    def uniform(
        cls,
        domains: DataFrame,
        condition: Column,
        days: int,
        as_of: datetime,
        time_zone: str = UTC,
    ) -> "RetentionPlan":
        """Build a plan that applies the same ``days`` to every tenant matching ``condition``."""
        tenant_days = domains.select(
            "domain_uuid", "domain_name", when(condition, days).alias("retention_days")
        )
        return cls(tenant_days, domains, as_of, time_zone, days)

    def cutoff(self, days: Column) -> Column:
        """Return the latest expired timestamp for a retention period of ``days``."""
        return calendar_days_before(instant(self.as_of), days, self.zone)

    def latest_cutoff(self) -> Column:
        """Return a constant upper bound on all tenant cutoffs."""
        return self.cutoff(lit(self.least_days))

    def attach(self, df: DataFrame, how: str) -> DataFrame:
        """Join the tenant name, retention days, ``CUTOFF_COLUMN`` and ``tenant_known`` to ``df``.

        Existing columns of ``df`` with the same names are replaced.
        """
        tenants = self._cutoffs().withColumn("tenant_known", lit(True))
        records = df.drop("domain_name", "retention_days", "tenant_known")
        return join_tenants(records, tenants, how, sized_by=self.sized_by)

    def attach_cutoff(self, df: DataFrame, how: str) -> DataFrame:
        """Join each tenant's ``CUTOFF_COLUMN`` to ``df``, preserving all existing columns."""
        cutoffs = self._cutoffs().select("domain_uuid", CUTOFF_COLUMN)
        return join_tenants(df, cutoffs, how, sized_by=self.sized_by)

    def _cutoffs(self) -> DataFrame:
        return self.tenant_days.withColumn(
            CUTOFF_COLUMN, self.cutoff(col("retention_days"))
        )
