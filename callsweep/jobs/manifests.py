"""Build and validate file removal manifests, and apply them to the storage listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from callsweep import presets
from callsweep.functions.paths import path_problem
from callsweep.operators.joins import join_skewed
from callsweep.operators.media import (
    count_file_references,
    get_listed_sizes,
    media_manifest,
)
from callsweep.operators.purge import Purge, is_from_table
from callsweep.operators.voicemail import match_files, voicemail_manifest
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, open_store
from callsweep.sources.dataset import Dataset, LatestTables, TableSource
from callsweep.sources.schemas import (
    CDR,
    DEFAULT_LAYOUT,
    FAX_FILES,
    RECORDINGS,
    StorageLayout,
)


def file_removal_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: str = presets.ACTIVE_SCHEDULE,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write and return the media files that a schedule removes, with reference counts per table."""
    purge = Purge.by_schedule(Dataset(spark, data_dir), schedule, as_of)
    manifest_df = (
        media_manifest(purge)
        .groupBy("file_path")
        .agg(
            count_if(is_from_table(RECORDINGS)).alias("recording_rows"),
            count_if(is_from_table(CDR)).alias("cdr_rows"),
            count_if(is_from_table(FAX_FILES)).alias("fax_rows"),
        )
    )
    store = open_store(spark, output)
    store.save(removal_manifest=manifest_df)
    return store.table("removal_manifest")


def voicemail_files_to_remove(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.STANDARD_POLICY,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return listed voicemail files matching a purged message, even if a retained one also matches."""
    dataset = Dataset(spark, data_dir)
    manifest_df = voicemail_manifest(Purge.by_policy(dataset, policy, as_of), layout)
    return (
        match_files(manifest_df, dataset.table("voicemail_files"))
        .groupBy("dir_path", "file_name", "size_bytes")
        .agg(count("*").alias("messages_matched"))
    )


def shared_file_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write files referenced by both purged and retained rows to ``held_back``, and return them.

    Files referenced only by purged rows are written to ``safe_manifest``.
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
    store = open_store(spark, output)
    parts = store.stage_split(
        count_file_references(purge).filter(col("purged_rows") > 0),
        passes=col("kept_rows") == 0,
        passed="safe_manifest",
        set_aside="held_back",
        why=["kept_rows", "newest_kept"],
    )
    store.publish(replace=parts)
    return store.table("held_back")


def unsafe_manifest_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    layout: StorageLayout = DEFAULT_LAYOUT,
    output: str | None = None,
) -> DataFrame:
    """Quarantine and return the manifest paths that could cause unintended deletions.

    The remaining paths are written to ``screened_manifest``.
    """
    purge = Purge.by_policy(Dataset(spark, data_dir), policy, as_of)
    path_error = path_problem(col("file_path"), layout.media_root).alias("problem")
    store = open_store(spark, output)
    parts = store.stage_split(
        media_manifest(purge)
        .groupBy("file_path")
        .agg(path_error, count("*").alias("purged_rows")),
        passes=col("problem").isNull(),
        passed="screened_manifest",
        set_aside="quarantine",
        why=["problem"],
    )
    store.publish(replace=parts)
    return store.table("quarantine")


def apply_manifest(
    source: TableSource, store: TableStore, manifest_df: DataFrame
) -> None:
    """Remove the manifest's distinct paths from the media listing and write a receipt for each.

    An unlisted path is recorded as ``absent`` rather than treated as an error, so reapplying a
    manifest leaves the listing unchanged. The files in storage are not deleted.
    """
    tables = LatestTables(store, source)
    paths_df = manifest_df.select("file_path")
    store.save(
        media_files=join_skewed(
            tables.table("media_files"), paths_df, ["file_path"], "left_anti"
        ),
        receipts=paths_df.join(get_listed_sizes(tables), "file_path", "left").select(
            "file_path",
            when(col("listed"), "removed").otherwise("absent").alias("outcome"),
            coalesce("size_bytes", lit(0)).alias("bytes_freed"),
        ),
    )


def apply_removal_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write a policy's media manifest, apply it to the listing, and return the receipts."""
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    purge = Purge.by_policy(dataset, policy, as_of)
    store.save(removal_manifest=media_manifest(purge).select("file_path").distinct())
    apply_manifest(dataset, store, store.table("removal_manifest"))
    return store.table("receipts")
