"""Verify a purged table against the original table and the retention policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from callsweep.jobs.run import PurgeRun
from callsweep.operators.frames import union_all
from callsweep.operators.purge import Purge
from callsweep.plans.retention import RetentionPlan
from callsweep.sources.dataset import DataFrameSource
from callsweep.sources.schemas import RECORD_TABLES, RecordTable


def audit_purge(
    before: DataFrame, after: DataFrame, table: RecordTable, plan: RetentionPlan
) -> DataFrame:
    """Return the keys for which ``after`` differs from the rows ``plan`` retains from ``before``.

    ``finding`` is ``missing`` or ``left_over`` if ``found_copies`` is below or above
    ``expected_copies``, and ``altered`` if they are equal but some column differs. Rows are
    compared by a 64-bit hash of all columns, so only keys and hashes are shuffled.
    """
    if dict(before.dtypes) != dict(after.dtypes):
        raise ValueError(
            f"the tables differ in their columns: {before.dtypes}, {after.dtypes}"
        )
    retained_records = Purge(DataFrameSource({table.name: before}), plan).survivors(
        table
    )
    row_hash = _row_hash(before.columns)

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            table.key, lit(sign).alias("sign"), (row_hash * sign).alias("hash")
        )

    expected_count = col("expected_copies")
    actual_count = col("found_copies")
    finding = (
        when(actual_count < expected_count, "missing")
        .when(actual_count > expected_count, "left_over")
        .when(col("imbalance") != 0, "altered")
    )
    return (
        union_all(
            [select_signed_hashes(retained_records, 1), select_signed_hashes(after, -1)]
        )
        .groupBy(table.key)
        .agg(
            count_if(col("sign") > 0).alias("expected_copies"),
            count_if(col("sign") < 0).alias("found_copies"),
            F.sum("hash").alias("imbalance"),
        )
        .select(table.key, expected_count, actual_count, finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def audit_run(run: PurgeRun) -> DataFrame:
    """Return ``audit_purge`` findings for a finished run, by record table and ``row_uuid``."""
    source, plan = run.purge.source, run.purge.plan
    purged_tables = {name for table_names in run.jobs.values() for name in table_names}
    return union_all(
        audit_purge(source.table(table.name), run.store.table(table.name), table, plan)
        .withColumnRenamed(table.key, "row_uuid")
        .select(lit(table.name).alias("table_name"), "*")
        for table in RECORD_TABLES
        if table.name in purged_tables
    )


def _row_hash(column_names: list[str]) -> Column:
    """Hash the row and cast the result to a decimal so that it can be summed without overflow.

    ``xxhash64`` skips nulls, so each column's null flag is hashed too; otherwise a value that
    moved into an adjacent null column would go undetected.
    """
    columns = [col(f"`{name}`") for name in column_names]
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
