"""Single-pass aggregations that shuffle only counters and sketches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
)

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.operators.frames import create_local_df, union_all
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CALLER_TABLES, RECORD_TABLE_NAMES

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_purge_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[int] = presets.COMMON_RETENTION_DAYS,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count the rows that each retention period in ``periods`` would purge from each table.

    The cost is dominated by scanning two columns, which row sampling would not avoid. All rows
    are therefore counted, and the result is exact.
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), Policy(0), as_of)
    records_df = purge.judged_records().select("table_name", "purged", "row_time")
    table_names_df = create_local_df(
        spark, zip(RECORD_TABLE_NAMES), "table_name string"
    )

    def build_period_counts(days: int) -> Column:
        is_expired = col("purged") & (col("row_time") <= purge.plan.cutoff(lit(days)))
        return struct(
            lit(days).alias("retention_days"),
            count("purged").alias("table_rows"),
            count_if(is_expired).alias("estimated_purged"),
        )

    return (
        union_all([records_df, table_names_df])
        .groupBy("table_name")
        .agg(array(*map(build_period_counts, periods)).alias("lines"))
        .select("table_name", inline("lines"))
    )


def approx_purged_callers(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Estimate the distinct callers affected by a purge, per tenant and overall (null tenant).

    The overall estimate merges the per-tenant HyperLogLog sketches, so a caller shared by several
    tenants is counted once and the records are scanned only once.
    """
    per_tenant_df = (
        Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
        .expired_records(CALLER_TABLES)
        .groupBy("domain_uuid")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("caller_number", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("domain_uuid", explode(array("domain_uuid", lit(None))))
    )
    overall_df = create_local_df(spark, [[None]], "domain_uuid string")
    return (
        union_all([per_tenant_df, overall_df])
        .groupBy("domain_uuid")
        .agg(
            total("rows").alias("rows_purged"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_callers"),
        )
    )


def approx_age_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Compute percentiles of record age, in whole days, per table and tenant.

    A histogram of ages in days is exact, and smaller and faster to build than a quantile sketch.
    """
    tenant_window = Window.partitionBy("table_name", "domain_uuid")

    def build_percentile(percent: int) -> Column:
        meets_percentile = col("up_to_here") * 100 >= col("row_count") * percent
        return F.min(when(meets_percentile, col("age_days"))).alias(f"p{percent}_days")

    return (
        Purge.by_policy(Dataset(spark, data_dir), Policy(0), as_of)
        .expired_records()
        .groupBy("table_name", "domain_uuid", "age_days")
        .count()
        .withColumns(
            {
                "row_count": F.sum("count").over(tenant_window),
                "up_to_here": F.sum("count").over(tenant_window.orderBy("age_days")),
            }
        )
        .groupBy("table_name", "domain_uuid", "row_count")
        .agg(*map(build_percentile, percents))
    )
