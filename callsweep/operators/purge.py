"""Core purge logic: determines which rows of the record tables are purged or retained.

A row is purged if its tenant is known and covered by the plan, and its timestamp is at or before
the tenant's cutoff. Rows without a timestamp or a known tenant are always retained. The records are
not shuffled as long as the tenant table is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, lit

from callsweep.functions.times import instant
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_tenants
from callsweep.plans.retention import CUTOFF_COLUMN, Policy, RetentionPlan
from callsweep.plans.schedules import build_schedule_plan
from callsweep.sources.dataset import TableSource
from callsweep.sources.schemas import DAY_COLUMN, RECORD_TABLES, RecordTable


def to_record_schema(df: DataFrame, table: RecordTable, as_of: datetime) -> DataFrame:
    """Project rows of ``table`` onto the common record schema. Unused columns are pruned."""
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_uuid"),
        "domain_uuid",
        table.time().alias("row_time"),
        table.age_days(instant(as_of)).alias("age_days"),
        table.file_path().alias("file_path"),
        table.caller_number().alias("caller_number"),
    )


def union_record_tables(
    source: TableSource, as_of: datetime, tables: Sequence[RecordTable] = RECORD_TABLES
) -> DataFrame:
    """Union several record tables after normalizing them with ``to_record_schema``."""
    return union_all(
        to_record_schema(source.table(table.name), table, as_of) for table in tables
    )


def is_from_table(table: RecordTable) -> Column:
    """Check whether a record comes from ``table``."""
    return col("table_name") == table.name


@dataclass(frozen=True)
class Purge:
    """Lazy views of the result of applying ``plan`` to the tables of ``source``."""

    source: TableSource
    plan: RetentionPlan

    @classmethod
    def by_policy(cls, source: TableSource, policy: Policy, as_of: datetime) -> "Purge":
        """Create a purge that applies a single policy at ``as_of``."""
        return cls(source, policy.plan(source.table("domains"), as_of))

    @classmethod
    def by_schedule(
        cls, source: TableSource, schedule: str, as_of: datetime
    ) -> "Purge":
        """Create a purge that applies all valid policies of a schedule at ``as_of``."""
        return cls(source, build_schedule_plan(source, schedule, as_of))

    def judged(self, table: RecordTable) -> DataFrame:
        """Return every row with the plan's tenant columns and a non-null ``purged`` flag."""
        return self._judge(self.source.table(table.name), table.time())

    def expired(self, table: RecordTable) -> DataFrame:
        """Return the rows to purge, with the plan's tenant columns."""
        return self._keep_expired(self._candidates(table), table.time())

    def purged(self, table: RecordTable) -> DataFrame:
        """Return the rows to purge, in the source schema."""
        df = self._candidates(table)
        expired_df = self.plan.attach_cutoff(df, "inner").filter(
            table.time() <= col(CUTOFF_COLUMN)
        )
        return expired_df.select(df["*"])

    def at_risk(self, table: RecordTable) -> DataFrame:
        """Return the covered tenants' rows at or before the latest cutoff, in the source schema.

        Under a single policy these are the rows to purge. Duplicate tenants do not duplicate rows.
        """
        covered_tenants_df = self.plan.tenant_days.dropna(
            subset="retention_days"
        ).select("domain_uuid")
        df = self._candidates(table)
        return join_tenants(
            df, covered_tenants_df, "left_semi", sized_by=self.plan.sized_by
        )

    def survivors(
        self, table: RecordTable, observation: Observation | None = None
    ) -> DataFrame:
        """Return the retained rows, in the source schema.

        During the write, ``observation`` counts the purged rows as ``rows_purged``. Avoid another
        shuffle before writing: Spark counts a retried task exactly once only in the final stage.
        """
        df = self.source.table(table.name)
        is_expired = _has_expired(table.time())
        with_cutoff_df = self.plan.attach_cutoff(df, "left")
        if observation is not None:
            with_cutoff_df = with_cutoff_df.observe(
                observation, count_if(is_expired).alias("rows_purged")
            )
        return with_cutoff_df.filter(~is_expired).select(df["*"])

    def judged_records(
        self, tables: Sequence[RecordTable] = RECORD_TABLES
    ) -> DataFrame:
        """Return the ``judged`` rows of several tables, normalized with ``to_record_schema``."""
        return self._judge(
            union_record_tables(self.source, self.plan.as_of, tables), col("row_time")
        )

    def expired_records(
        self, tables: Sequence[RecordTable] = RECORD_TABLES
    ) -> DataFrame:
        """Return the ``expired`` rows of several tables, normalized with ``to_record_schema``."""
        candidates_df = union_all(
            to_record_schema(self._candidates(table), table, self.plan.as_of)
            for table in tables
        )
        return self._keep_expired(candidates_df, col("row_time"))

    def _candidates(self, table: RecordTable) -> DataFrame:
        """Return rows at or before the latest cutoff of any tenant, pruning newer day partitions."""
        df = self.source.table(table.name)
        latest_cutoff = self.plan.latest_cutoff()
        if DAY_COLUMN in df.columns:
            df = df.filter(col(DAY_COLUMN) <= latest_cutoff.cast("date"))
        return df.filter(table.at_or_before(latest_cutoff))

    def _keep_expired(self, df: DataFrame, row_time: Column) -> DataFrame:
        return self.plan.attach(df, "inner").filter(row_time <= col(CUTOFF_COLUMN))

    def _judge(self, df: DataFrame, row_time: Column) -> DataFrame:
        return self.plan.attach(df, "left").withColumns(
            {
                "tenant_known": col("tenant_known").isNotNull(),
                "purged": _has_expired(row_time),
            }
        )


def _has_expired(row_time: Column) -> Column:
    """Check for expiry. A null timestamp or cutoff yields false, so negating it retains the row."""
    return coalesce(row_time <= col(CUTOFF_COLUMN), lit(False))
