"""Offboard disabled tenants by purging their records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from callsweep import presets
from callsweep.jobs.run import RECORD_JOBS, PurgeRun
from callsweep.operators.frames import explode_literals
from callsweep.plans.retention import RetentionPlan
from callsweep.sinks.store import open_store
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import DEFAULT_LAYOUT, RECORD_TABLE_NAMES, StorageLayout


def offboard_disabled_tenants(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Purge disabled tenants' records with zero-day retention, and report counts per tenant and table.

    Tenants are selected by key, so unusual or duplicate names have no effect. Logs are not
    purged. Rows with a null timestamp and rows dated after ``as_of`` are still retained.
    """
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    domains_df = dataset.table("domains")
    is_disabled = ~col("domain_enabled")
    plan = RetentionPlan.uniform(domains_df, is_disabled, 0, as_of)
    run = PurgeRun.start(
        dataset, plan, store, reason="offboarding", jobs=RECORD_JOBS, layout=layout
    ).finish_or_raise()
    counts_df = (
        run.purge.judged_records()
        .filter(col("retention_days").isNotNull())
        .groupBy("domain_uuid", "table_name")
        .agg(
            count_if("purged").alias("rows_purged"),
            count_if(col("row_time").isNull()).alias("rows_undated"),
            count_if(col("age_days") < 0).alias("rows_future"),
        )
    )
    tenant_tables_df = domains_df.filter(is_disabled).select(
        "domain_uuid",
        explode_literals(RECORD_TABLE_NAMES).alias("table_name"),
        "domain_name",
    )
    return tenant_tables_df.join(
        counts_df, ["domain_uuid", "table_name"], "left"
    ).fillna(0)
