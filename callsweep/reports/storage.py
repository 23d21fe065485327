"""Storage usage and reclaimable space reports by tenant, directory and server."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
)

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.paths import directory_and_ancestors, parent_directory
from callsweep.operators.frames import union_all
from callsweep.operators.logs import is_old_file, is_rotated_log
from callsweep.operators.media import has_file, get_listed_sizes, media_manifest
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import (
    DEFAULT_LAYOUT,
    LOG_FILES,
    MEDIA_TABLES,
    RECORDINGS,
    StorageLayout,
)


def reclaimable_bytes_by_tenant(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Report the count and size of each tenant's stored and reclaimable recording and fax files.

    A file counts once per tenant that references it, and is reclaimable if any of that tenant's
    referencing rows is purged.
    """
    dataset = Dataset(spark, data_dir)
    return (
        Purge.by_policy(dataset, policy, as_of)
        .judged_records(MEDIA_TABLES)
        .filter(col("tenant_known") & has_file())
        .groupBy("domain_uuid", "domain_name", "file_path")
        .agg(F.max("purged").alias("freed"))
        .join(get_listed_sizes(dataset), "file_path")
        .groupBy("domain_uuid", "domain_name")
        .agg(
            count("*").alias("files_held"),
            total("size_bytes").alias("bytes_held"),
            count_if("freed").alias("files_freed"),
            total("size_bytes", where=col("freed")).alias("bytes_freed"),
        )
    )


def retention_days_for_budget(
    spark: SparkSession,
    data_dir: str,
    *,
    shrink_by: int = 2,
    longest_days: int = 3650,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find each tenant's longest retention that cuts recording storage by the factor ``shrink_by``.

    A file's age is that of the oldest row referencing it. Retained bytes only change at a file's
    age, so those ages are the only candidate periods. The period is null if even 0 days exceeds
    the budget, which can happen with undated or future-dated rows.
    """
    dataset = Dataset(spark, data_dir)
    file_age = least(greatest(F.max("age_days"), lit(-1)), lit(longest_days))
    bytes_by_age_df = (
        Purge.by_policy(dataset, Policy(0), as_of)
        .judged_records([RECORDINGS])
        .filter(col("tenant_known") & has_file())
        .groupBy("domain_uuid", "file_path")
        .agg(file_age.cast("int").alias("days"))
        .join(get_listed_sizes(dataset).filter(col("size_bytes") > 0), "file_path")
        .groupBy("domain_uuid", "days")
        .agg(F.sum("size_bytes").alias("bytes"))
    )
    tenant_window = Window.partitionBy("domain_uuid")
    within_budget = (col("days") >= 0) & (
        col("younger") * shrink_by <= col("bytes_held")
    )
    return (
        bytes_by_age_df.withColumns(
            {
                "bytes_held": F.sum("bytes").over(tenant_window),
                "younger": F.sum("bytes").over(tenant_window.orderBy("days"))
                - col("bytes"),
            }
        )
        .groupBy("domain_uuid", "bytes_held")
        .agg(
            F.max(when(within_budget, col("days"))).alias("retention_days"),
            F.max(when(within_budget, col("younger"))).alias("bytes_kept"),
        )
    )


def directory_space_after_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Report the media file count and bytes under each directory, before and after a purge.

    Files are pre-aggregated by parent directory, so only those totals are rolled up to ancestors.
    """
    dataset = Dataset(spark, data_dir)
    removed_df = media_manifest(Purge.by_policy(dataset, policy, as_of)).select(
        "file_path", lit(True).alias("removed")
    )
    listed_df = dataset.table("media_files").select(
        "file_path", "size_bytes", lit(True).alias("listed")
    )
    is_retained = col("removed").isNull()
    metrics = {
        "files_before": count("*"),
        "bytes_before": total("size_bytes"),
        "files_after": count_if(is_retained),
        "bytes_after": total("size_bytes", where=is_retained),
    }
    return (
        union_all([listed_df, removed_df])
        .groupBy("file_path")
        .agg(*(F.max(name).alias(name) for name in ("size_bytes", "listed", "removed")))
        .filter("listed")
        .groupBy(parent_directory(col("file_path")).alias("directory"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("dir_path", explode(directory_and_ancestors(col("directory"))))
        .groupBy("dir_path")
        .agg(*(total(name).alias(name) for name in metrics))
        .withColumn("emptied", col("files_after") == 0)
    )


def log_space_by_node(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = presets.STANDARD_POLICY.days,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Report each server's log space by category: ``expired``, or the reason it is retained."""
    category = (
        when(col("dir_path") != layout.log_dir, "other_directory")
        .when(~col("is_file").eqNullSafe(True), "not_a_file")
        .when(col("file_name") == layout.live_log_name, "live")
        .when(~is_rotated_log(layout), "other_name")
        .when(is_old_file(days, as_of), "expired")
        .otherwise("retained")
    )
    return (
        Dataset(spark, data_dir)
        .table(LOG_FILES)
        .distinct()
        .groupBy("node_name", category.alias("category"))
        .agg(
            count("*").alias("entry_count"),
            total("size_bytes").alias("total_bytes"),
            F.min("mtime").alias("oldest_mtime"),
        )
    )
