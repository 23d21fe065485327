"""Single-pass what-if reports for alternative scopes, retention periods and time zones."""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from callsweep import presets
from callsweep.functions.aggregates import total
from callsweep.functions.times import calendar_days_before, days_before, instant
from callsweep.operators.frames import create_local_df, union_all
from callsweep.operators.logs import is_rotated_log
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.plans.scope import ALL, EXCLUDE, INCLUDE
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import (
    CDR,
    DEFAULT_LAYOUT,
    LOG_FILES,
    MESSAGES,
    RECORD_TABLE_NAMES,
    StorageLayout,
)


def scope_mode_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = presets.STANDARD_POLICY.days,
    names: Sequence[str] = presets.STANDARD_POLICY.names,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count purged rows per table and scope: include or exclude ``names``, all tenants or none.

    ``all`` purges more than ``include`` and ``exclude`` combined if a tenant has no name.
    """
    policies_by_mode = {
        INCLUDE: Policy(days, INCLUDE, tuple(names)),
        EXCLUDE: Policy(days, EXCLUDE, tuple(names)),
        ALL: Policy(days),
        "none": Policy(days, INCLUDE),
    }
    tenant_counts_df = (
        Purge.by_policy(Dataset(spark, data_dir), policies_by_mode[ALL], as_of)
        .judged_records()
        .groupBy("table_name", "domain_uuid", "domain_name")
        .agg(count("*").alias("held"), count_if("purged").alias("old"))
    )
    all_tables_df = create_local_df(spark, zip(RECORD_TABLE_NAMES), "table_name string")
    scope_structs = [
        struct(lit(mode).alias("scope_mode"), policy.covers_tenant().alias("chosen"))
        for mode, policy in policies_by_mode.items()
    ]
    rows_purged = total("old", where=col("chosen"))
    return (
        union_all([tenant_counts_df, all_tables_df])
        .select("table_name", "held", "old", inline(array(*scope_structs)))
        .groupBy("table_name", "scope_mode")
        .agg(
            rows_purged.alias("rows_purged"),
            (total("held") - rows_purged).alias("rows_kept"),
            count_if(col("chosen") & (col("old") > 0)).alias("tenants_hit"),
        )
    )


def retention_what_if(
    spark: SparkSession,
    data_dir: str,
    *,
    longest_days: int = 730,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Count purged rows per table for every retention period from 0 to ``longest_days``.

    Rows are counted by tenant and age, then summed cumulatively in descending age order. A tenant
    is affected by every period up to the age of its oldest row. Rows that no period would purge
    are assigned age -1.
    """
    age = when(col("purged"), least("age_days", lit(longest_days))).otherwise(-1)
    max_age = F.max("retention_days").over(
        Window.partitionBy("table_name", "domain_uuid")
    )
    age_counts_df = (
        Purge.by_policy(Dataset(spark, data_dir), Policy(0), as_of)
        .judged_records()
        .groupBy("table_name", "domain_uuid", age.cast("int").alias("retention_days"))
        .count()
        .withColumn("is_oldest", col("retention_days") == max_age)
    )
    periods_df = create_local_df(
        spark, zip(RECORD_TABLE_NAMES), "table_name string"
    ).withColumn("retention_days", explode(sequence(lit(0), lit(longest_days))))
    running_window = Window.partitionBy("table_name").orderBy(desc("retention_days"))
    table_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_purged = F.sum("rows").over(running_window)
    return (
        union_all([age_counts_df, periods_df])
        .groupBy("table_name", "retention_days")
        .agg(total("count").alias("rows"), count_if("is_oldest").alias("tenants"))
        .select(
            "table_name",
            "retention_days",
            rows_purged.alias("rows_purged"),
            (F.sum("rows").over(table_window) - rows_purged).alias("rows_kept"),
            F.sum("tenants").over(running_window).alias("tenants_hit"),
        )
        .filter(col("retention_days") >= 0)
    )


def local_time_cutoffs(
    spark: SparkSession,
    data_dir: str,
    *,
    zones: Sequence[str] = presets.SERVER_ZONES,
    periods: Sequence[int] = presets.COMMON_RETENTION_DAYS,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Report cutoffs and expired call, message and log counts per time zone and retention period.

    Record cutoffs use the zone's calendar days while log file cutoffs use exact 24-hour days, so
    they differ by an hour across a daylight saving time transition.
    """
    dataset = Dataset(spark, data_dir)
    records_df = Purge.by_policy(dataset, Policy(0), as_of).expired_records(
        [CDR, MESSAGES]
    )
    logs_df = dataset.table(LOG_FILES).filter(is_rotated_log(layout))
    row_times_df = union_all(
        [
            records_df.select("table_name", "row_time"),
            logs_df.select(
                lit(LOG_FILES).alias("table_name"), col("mtime").alias("row_time")
            ),
        ]
    )

    def count_expired(table_name: str, cutoff: Column) -> Column:
        return count_if((col("table_name") == table_name) & (col("row_time") <= cutoff))

    def build_report_row(zone: str, days: int) -> Column:
        record_cutoff = calendar_days_before(instant(as_of), lit(days), zone)
        file_cutoff = days_before(instant(as_of), lit(days))
        return struct(
            lit(zone).alias("zone_name"),
            lit(days).alias("retention_days"),
            record_cutoff.alias("record_cutoff"),
            file_cutoff.alias("file_cutoff"),
            count_expired(CDR.name, record_cutoff).alias("cdr_purged"),
            count_expired(MESSAGES.name, record_cutoff).alias("messages_purged"),
            count_expired(LOG_FILES, file_cutoff).alias("logs_purged"),
        )

    report_rows = array(
        *(build_report_row(zone, days) for zone, days in product(zones, periods))
    )
    return row_times_df.agg(report_rows.alias("lines")).select(inline("lines"))
