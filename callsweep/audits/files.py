"""Reconcile records with storage listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when

from callsweep import presets
from callsweep.functions.text import ascii_lower
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_skewed, join_tenants
from callsweep.operators.logs import is_old_file
from callsweep.operators.media import has_file, get_listed_sizes
from callsweep.operators.purge import Purge, union_record_tables
from callsweep.operators.voicemail import UUID_PATTERN, with_mailbox_dir, match_files
from callsweep.plans.retention import Policy
from callsweep.sources.dataset import Dataset
from callsweep.sources.schemas import (
    DEFAULT_LAYOUT,
    MEDIA_TABLES,
    MESSAGES,
    StorageLayout,
)


def orphan_media_files(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = presets.STANDARD_POLICY.days,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find recording and fax files that no record references, so no purge will remove them."""
    dataset = Dataset(spark, data_dir)
    media_records = union_record_tables(dataset, as_of, MEDIA_TABLES).filter(has_file())
    referenced_paths = media_records.select("file_path", lit(True).alias("owned"))
    is_old = is_old_file(days, as_of).eqNullSafe(True)
    return (
        union_all([dataset.table("media_files"), referenced_paths])
        .groupBy("file_path")
        .agg(*(F.max(name).alias(name) for name in ("size_bytes", "mtime", "owned")))
        .filter(col("owned").isNull())
        .select("file_path", "size_bytes", "mtime", is_old.alias("is_old"))
    )


def missing_media_files(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
) -> DataFrame:
    """Find retained records whose recording or fax file is ``absent`` or ``empty``."""
    dataset = Dataset(spark, data_dir)
    retained_records = (
        Purge.by_policy(dataset, policy, as_of)
        .judged_records(MEDIA_TABLES)
        .filter(~col("purged") & has_file())
        .select("table_name", "row_uuid", "domain_uuid", "file_path")
    )
    problem = when(col("listed").isNull(), "absent").when(
        col("size_bytes") == 0, "empty"
    )
    return (
        join_skewed(retained_records, get_listed_sizes(dataset), ["file_path"], "left")
        .select(*retained_records.columns, problem.alias("problem"))
        .filter(col("problem").isNotNull())
        .distinct()
    )


def stranded_voicemail_files(
    spark: SparkSession, data_dir: str, *, layout: StorageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find voicemail files with a UUID in their name that no purge can match to a message.

    ``cause`` is ``no_message`` if no message has the UUID, ``hidden`` if the name starts with a
    dot, and ``unreachable`` if the message resolves to another directory or to none, for example
    after a tenant was renamed or a mailbox deleted.
    """
    dataset = Dataset(spark, data_dir)
    messages = dataset.table(MESSAGES.name)
    listing = dataset.table("voicemail_files")
    message_dirs = with_mailbox_dir(
        join_tenants(messages, dataset.table("domains")),
        dataset.table("voicemails"),
        layout,
    )
    file_uuid = ascii_lower(regexp_extract("file_name", UUID_PATTERN, 0))
    unmatched_files = (
        listing.select(
            "dir_path", "file_name", "size_bytes", file_uuid.alias("found_uuid")
        )
        .filter(col("found_uuid") != "")
        .distinct()
        .join(
            match_files(message_dirs, listing), ["dir_path", "file_name"], "left_anti"
        )
    )
    cause = (
        when(col(MESSAGES.key).isNull(), "no_message")
        .when(col("file_name").startswith("."), "hidden")
        .otherwise("unreachable")
    )
    return unmatched_files.join(
        messages.select(MESSAGES.key), col("found_uuid") == col(MESSAGES.key), "left"
    ).select(*unmatched_files.columns, cause.alias("cause"))
