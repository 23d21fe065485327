"""Purge a table partitioned by day, rewriting only the affected partitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from callsweep import presets
from callsweep.jobs.survivors import stage_by_day, stage_survivors
from callsweep.operators.frames import union_all
from callsweep.operators.manifests import MEDIA_MANIFEST
from callsweep.operators.media import media_manifest
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sinks.store import open_store
from callsweep.sinks.workspace import Workspace
from callsweep.sources.dataset import Dataset, LatestTables
from callsweep.sources.schemas import CDR, DAY_COLUMN


def purge_partitioned_cdr(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Purge the day-partitioned call records in ``output``, and report each partition's outcome.

    The partitioned table is created first if missing, and the purged rows' files are appended to the
    media manifest. Without ``output`` the table is private to this run, so dropped and replaced
    folders are deleted immediately; otherwise they remain and ``TableStore.unused_folders`` lists them.
    """
    workspace = None if output else Workspace(spark, "cdr-by-day")
    store = open_store(spark, output or workspace.path)
    tables = LatestTables(store, Dataset(spark, data_dir, whole_rows=True))
    before_df = tables.table(CDR.name)
    if not store.parts(CDR.name) or DAY_COLUMN not in before_df.columns:
        store.publish(replace=[stage_by_day(store, CDR, before_df)])
    purge = Purge.by_policy(tables, policy, as_of)
    manifest_part = store.stage(MEDIA_MANIFEST, media_manifest(purge, [CDR]))
    store.publish(replace=stage_survivors(purge, CDR, store), append=[manifest_part])
    if workspace:
        workspace.discard(store.unused_folders())
    return _outcomes(
        before_df.withColumn(DAY_COLUMN, CDR.time().cast("date")), store.table(CDR.name)
    )


def _outcomes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    outcome = (
        when(col("rows_after") == 0, "dropped")
        .when(col("rows_after") == col("rows_before"), "untouched")
        .otherwise("rewritten")
    )
    return (
        union_all(
            df.select(DAY_COLUMN, lit(1).alias(column_name))
            for column_name, df in {
                "rows_before": before_df,
                "rows_after": after_df,
            }.items()
        )
        .groupBy(DAY_COLUMN)
        .agg(
            count("rows_before").alias("rows_before"),
            count("rows_after").alias("rows_after"),
        )
        .withColumn("outcome", outcome)
    )
