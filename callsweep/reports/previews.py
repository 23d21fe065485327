"""Preview what a purge deletes and retains, by row, tenant, day, mailbox and caller."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.text import ascii_lower
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CALLER_TABLES, CDR, MESSAGES


def cdr_survivors(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Return the call records that a schedule retains, with the reason for each."""
    purge = Purge.by_schedule(Dataset(spark, data_dir), schedule, as_of)
    reason = _unpurgeable_reason(CDR.time()).otherwise("too_young")
    return (
        purge.judged(CDR)
        .filter(~col("purged"))
        .select(CDR.key, "domain_uuid", "start_stamp", reason.alias("kept_because"))
    )


def never_purged_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count the records that a schedule never purges or purges late, by table, tenant and cause."""
    purge = Purge.by_schedule(Dataset(spark, data_dir), schedule, as_of)
    cause = _unpurgeable_reason(col("row_time")).when(
        col("age_days") < 0, "future_time"
    )
    return (
        purge.judged_records()
        .select("table_name", "domain_uuid", cause.alias("cause"))
        .filter(col("cause").isNotNull())
        .groupBy("table_name", "domain_uuid", "cause")
        .agg(count("*").alias("row_count"))
    )


def purge_preview_by_tenant(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count the rows that a schedule would purge and retain, by tenant and record table."""
    purge = Purge.by_schedule(Dataset(spark, data_dir), schedule, as_of)
    return (
        purge.judged_records()
        .filter("tenant_known")
        .groupBy("domain_uuid", "table_name", "domain_name", "retention_days")
        .agg(
            count_if("purged").alias("rows_purged"),
            count_if(~col("purged")).alias("rows_kept"),
            (count_if("purged") / count("*")).alias("purged_share"),
        )
    )


def expiry_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count the existing records that each daily run will purge. Run 0 is the run at ``as_of``."""
    purge = Purge.by_schedule(Dataset(spark, data_dir), schedule, as_of)
    return (
        purge.judged_records()
        .filter(col("retention_days").isNotNull() & col("row_time").isNotNull())
        .groupBy("table_name", _first_purge_run_number().alias("run_number"))
        .agg(
            count("*").alias("rows_purged"),
            count_distinct("domain_uuid").alias("tenants_hit"),
        )
    )


def caller_erasure_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find the daily run that deletes each caller number's last call, fax or voicemail record.

    ``last_run_number`` is null if any of the records can never be purged (``records_stuck``).
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
    unpurgeable_count = count_if(col("run_number").isNull())
    return (
        purge.judged_records(CALLER_TABLES)
        .filter(col("caller_number").isNotNull())
        .select(
            "caller_number",
            "table_name",
            "row_uuid",
            _first_purge_run_number().alias("run_number"),
        )
        .distinct()
        .groupBy("caller_number")
        .agg(
            count("*").alias("records_held"),
            unpurgeable_count.alias("records_stuck"),
            when(unpurgeable_count == 0, F.max("run_number")).alias("last_run_number"),
        )
    )


def mailbox_purge_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count the purged and retained messages in each mailbox affected by a purge.

    Also counts the purged messages that were saved and those that belong to another tenant.
    Messages are aggregated before the join, so even a large mailbox adds only one row per tenant.
    """
    dataset = Dataset(spark, data_dir)
    is_saved = ascii_lower(col("message_status")) == "saved"
    purging_tenant = when(col("purged"), col("domain_uuid"))
    message_counts = (
        Purge.by_policy(dataset, policy, as_of)
        .judged(MESSAGES)
        .groupBy("voicemail_uuid", purging_tenant.alias("message_tenant"))
        .agg(
            count_if("purged").alias("gone"),
            count_if(~col("purged")).alias("kept"),
            count_if(col("purged") & is_saved).alias("saved"),
        )
    )
    is_cross_tenant = ~col("message_tenant").eqNullSafe(col("domain_uuid"))
    return (
        message_counts.join(dataset.table("voicemails"), "voicemail_uuid")
        .groupBy("voicemail_uuid", "domain_uuid", "voicemail_id")
        .agg(
            total("gone").alias("messages_purged"),
            total("kept").alias("messages_kept"),
            total("saved").alias("saved_purged"),
            total("gone", where=is_cross_tenant).alias("foreign_purged"),
        )
        .filter(col("messages_purged") > 0)
    )


def _unpurgeable_reason(timestamp: Column) -> Column:
    """Return why an evaluated row can never be purged, as a ``when`` chain callers can extend."""
    return (
        when(col("domain_uuid").isNull(), "no_tenant")
        .when(~col("tenant_known"), "unknown_tenant")
        .when(col("retention_days").isNull(), "not_covered")
        .when(timestamp.isNull(), "no_time")
    )


def _first_purge_run_number() -> Column:
    """Return the first daily run that purges an evaluated record, or null if none does."""
    days_left = col("retention_days") - col("age_days")
    return when(days_left < 0, 0).otherwise(days_left)
