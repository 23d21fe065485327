"""Samples and volume spike reports for manual review before call records are purged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    row_number,
    sort_array,
    unix_date,
    xxhash64,
)

from callsweep import presets
from callsweep.functions.times import due_date
from callsweep.operators.joins import join_tenants
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR


def purge_audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 0,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` expired call records per tenant.

    The legs with the lowest key hashes are selected, so the sample is independent of row order.
    For sizes up to 1,000, Spark applies the limit within each task before the shuffle, which
    avoids sorting all of a large tenant's rows in a single partition.
    """
    legs = (
        Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
        .expired(CDR)
        .select(CDR.key, "domain_uuid", "start_stamp")
        .distinct()
    )
    window = Window.partitionBy("domain_uuid").orderBy(
        xxhash64(lit(seed), CDR.key), CDR.key
    )
    tenant_counts = legs.groupBy("domain_uuid").agg(count("*").alias("population"))
    return (
        legs.withColumn("place", row_number().over(window))
        .filter(col("place") <= size)
        .join(tenant_counts, "domain_uuid")
        .select(*legs.columns, "population")
    )


def purge_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 28,
    factor: float = 4.0,
    least_rows: int = 5,
    policy: Policy = presets.ALL_TENANTS_POLICY,
) -> DataFrame:
    """Find days when a midnight purge removes over ``factor`` times a tenant's usual CDR count.

    ``usual_rows`` is the rolling median over the preceding ``lookback_days``, counting days with
    no records due as 0.
    """
    dataset = Dataset(spark, data_dir)
    tenants_in_scope = dataset.table("domains").filter(policy.covers_tenant())
    daily_counts = (
        join_tenants(dataset.table(CDR.name), tenants_in_scope, "left_semi")
        .select("domain_uuid", due_date(CDR.time(), lit(policy.days)).alias("due_date"))
        .filter(col("due_date").isNotNull())
        .groupBy("domain_uuid", "due_date")
        .agg(count("*").alias("rows_due"))
    )
    lookback_window = (
        Window.partitionBy("domain_uuid")
        .orderBy(unix_date("due_date"))
        .rangeBetween(-lookback_days, -1)
    )
    # Sort descending so that days with no records fall past the end of the array and default to 0.
    sorted_counts = sort_array(
        collect_list("rows_due").over(lookback_window), asc=False
    )
    median_high, median_low = (
        coalesce(get("busiest_first", index), lit(0))
        for index in ((lookback_days - 1) // 2, lookback_days // 2)
    )
    return (
        daily_counts.withColumn("busiest_first", sorted_counts)
        .select(
            *daily_counts.columns, ((median_high + median_low) / 2).alias("usual_rows")
        )
        .filter(col("rows_due") >= least_rows)
        .filter(col("rows_due") > factor * col("usual_rows"))
    )
