"""Find related records that are only partially purged because each is evaluated independently."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from callsweep import presets
from callsweep.operators.chains import label_chains
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_skewed
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import CDR, FAX_FILES, FAX_LOGS, RECORDINGS, RecordTable


def recording_cdr_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Reconcile recordings with call legs by UUID.

    Report missing counterparts and pairs that differ in purge status, tenant or file path.
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), policy, as_of)

    def select_prefixed(table: RecordTable, prefix: str) -> DataFrame:
        return purge.judged(table).select(
            col(table.key).alias("call_uuid"),
            col("purged").alias(f"{prefix}_purged"),
            col("domain_uuid").alias(f"{prefix}_tenant"),
            table.file_path().alias(f"{prefix}_file"),
        )

    def differs(field: str) -> Column:
        return ~col(f"recording_{field}").eqNullSafe(col(f"call_{field}"))

    finding = (
        when(col("call_purged").isNull(), "no_call")
        .when(col("recording_purged").isNull(), when(differs("file"), "no_recording"))
        .when(differs("purged"), "split_by_purge")
        .when(differs("tenant"), "tenant_differs")
        .when(differs("file"), "file_differs")
    )
    return (
        select_prefixed(RECORDINGS, "recording")
        .join(
            select_prefixed(CDR, "call").dropDuplicates(["call_uuid"]),
            "call_uuid",
            "full",
        )
        .select(
            "call_uuid", finding.alias("finding"), "recording_purged", "call_purged"
        )
        .filter(col("finding").isNotNull())
    )


def fax_history_split_by_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find fax documents whose stored copies and delivery attempts are only partially purged.

    ``proof_lost`` flags documents that lose every record of a successful delivery.
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
    faxes = purge.judged(FAX_FILES).select(
        FAX_FILES.file_path().alias("file_path"), "purged", lit(True).alias("is_fax")
    )
    attempts = (
        purge.judged(FAX_LOGS)
        .select(
            FAX_LOGS.key, col("fax_file").alias("file_path"), "purged", "fax_success"
        )
        .distinct()
        .withColumn("is_fax", lit(False))
    )
    is_fax = col("is_fax")
    purged = col("purged")
    delivered = col("fax_success")
    proof_lost = (count_if(delivered & purged) > 0) & (
        count_if(delivered & ~purged) == 0
    )
    return (
        union_all([faxes, attempts])
        .filter(col("file_path") != "")
        .groupBy("file_path")
        .agg(
            count_if(is_fax & purged).alias("faxes_purged"),
            count_if(is_fax & ~purged).alias("faxes_kept"),
            count_if(~is_fax & purged).alias("attempts_purged"),
            count_if(~is_fax & ~purged).alias("attempts_kept"),
            proof_lost.alias("proof_lost"),
        )
        .filter(col("faxes_purged") + col("faxes_kept") > 0)
        .filter(col("faxes_purged") + col("attempts_purged") > 0)
        .filter(col("faxes_kept") + col("attempts_kept") > 0)
    )


def call_chains_split_by_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find call chains (legs connected by transfer links) that are only partially purged.

    A call is identified by its minimum leg UUID. Links may cross tenants and form cycles; links
    to missing legs are ignored. Unlinked legs cannot be split and are excluded from the grouping.
    """
    dataset = Dataset(spark, data_dir)
    call_records = dataset.table(CDR.name)
    candidate_links = call_records.select(
        col(CDR.key).alias("node"), col("originating_leg_uuid").alias("parent")
    ).filter(col("parent").isNotNull())
    existing_keys = call_records.select(col(CDR.key).alias("parent")).distinct()
    links = join_skewed(
        candidate_links, existing_keys, ["parent"], "left_semi"
    ).distinct()
    legs = (
        Purge.by_policy(dataset, policy, as_of)
        .judged(CDR)
        .select(col(CDR.key).alias("node"), "domain_uuid", "start_stamp", "purged")
        .dropDuplicates(["node"])
    )
    return (
        legs.join(label_chains(links), "node")
        .groupBy("chain")
        .agg(
            F.min("node").alias("call_uuid"),
            count_if("purged").alias("legs_purged"),
            count_if(~col("purged")).alias("legs_kept"),
            count_distinct("domain_uuid").alias("tenant_count"),
            F.min("start_stamp").alias("first_start"),
            F.max("start_stamp").alias("last_start"),
        )
        .filter((col("legs_purged") > 0) & (col("legs_kept") > 0))
        .drop("chain")
    )
