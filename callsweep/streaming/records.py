"""Streaming jobs for call records and recordings.

Exports overlap, so a row may reappear in any later batch. Each stream deduplicates against the keys
it has already seen, so a row is counted once no matter how late its duplicate arrives. A row keeps
the retention period that its tenant had when it arrived.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from callsweep.functions.times import days_before, due_date, instant
from callsweep.operators.manifests import CDR_MANIFEST
from callsweep.operators.media import has_file
from callsweep.operators.purge import Purge, is_from_table
from callsweep.plans.retention import RetentionPlan
from callsweep.sinks.store import MergeRule, TableStore
from callsweep.sources.dataset import DataFrameSource
from callsweep.sources.schemas import AUDIO_TABLES, CDR, RECORDINGS
from callsweep.streaming.runner import (
    StagedBatch,
    start_deduplicated_stream,
    get_partition_period,
    stage_append,
    stage_upsert,
)

EXPIRY_LEDGER = "expiry_ledger"
FILE_REFERENCES = "file_references"

_LEDGER_MERGE_RULE = MergeRule(
    ("domain_uuid", "due_date"),
    {"legs_due": "sum", "recorded_legs": "sum", "arrived_overdue": "sum"},
)
_REFERENCE_MERGE_RULE = MergeRule(
    ("file_path",),
    {
        "recording_rows": "sum",
        "cdr_rows": "sum",
        "last_reference": "max",
        "last_expiry": "max",
        "all_expire": "bool_and",
    },
)


def follow_cdr_manifest(
    legs: DataFrame, plan: RetentionPlan, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends each expired call record's file to ``CDR_MANIFEST`` exactly once."""
    manifest_df = (
        Purge(DataFrameSource({CDR.name: legs}), _materialize_plan(plan, store))
        .expired(CDR)
        .select(
            CDR.key, "domain_uuid", "start_stamp", CDR.file_path().alias("file_path")
        )
        .filter(has_file())
    )

    def stage_batch(batch_df: DataFrame) -> StagedBatch:
        return stage_append(store, store.stage(CDR_MANIFEST, batch_df))

    return start_deduplicated_stream(
        CDR_MANIFEST, manifest_df, [CDR.key], "start_stamp", stage_batch, store, every
    )


def follow_expiry_ledger(
    legs: DataFrame, plan: RetentionPlan, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts call records per tenant and due date in ``EXPIRY_LEDGER``.

    ``arrived_overdue`` counts records inserted after the midnight purge at which they were due. The
    ledger is partitioned by due date, and each batch upserts its counts into the affected partitions.
    """
    is_overdue = col("insert_date") > col("due_date").cast("timestamp_ntz")
    entries_df = (
        _materialize_plan(plan, store)
        .attach(legs, "inner")
        .withColumn("due_date", due_date(CDR.time(), col("retention_days")))
        .filter(col("due_date").isNotNull())
        .select(
            CDR.key,
            "start_stamp",
            *_LEDGER_MERGE_RULE.key,
            lit(1).alias("legs_due"),
            CDR.file_path().isNotNull().cast("int").alias("recorded_legs"),
            when(is_overdue, 1).otherwise(0).alias("arrived_overdue"),
        )
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return _LEDGER_MERGE_RULE.apply(df).select(
            "*", get_partition_period(store, col("due_date"))
        )

    def stage_batch(batch_df: DataFrame) -> StagedBatch:
        return stage_upsert(
            store, EXPIRY_LEDGER, aggregate_totals(batch_df), aggregate_totals
        )

    return start_deduplicated_stream(
        EXPIRY_LEDGER, entries_df, [CDR.key], "start_stamp", stage_batch, store, every
    )


def follow_file_references(
    recordings: DataFrame,
    legs: DataFrame,
    plan: RetentionPlan,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks the references to each audio file in ``FILE_REFERENCES``.

    A batch's files are scattered under any partitioning scheme, so an upsert would rewrite the
    whole table each time. Instead, the store records the merge rule and merges on read, returning
    one row per file. Compaction applies the same rule.
    """
    expiry = days_before(col("row_time"), -col("retention_days"))
    references_df = (
        Purge(
            DataFrameSource({RECORDINGS.name: recordings, CDR.name: legs}),
            _materialize_plan(plan, store),
        )
        .judged_records(AUDIO_TABLES)
        .filter(has_file())
        .select(
            "table_name",
            "row_uuid",
            "file_path",
            is_from_table(RECORDINGS).cast("int").alias("recording_rows"),
            is_from_table(CDR).cast("int").alias("cdr_rows"),
            col("row_time").alias("last_reference"),
            expiry.alias("last_expiry"),
            expiry.isNotNull().alias("all_expire"),
        )
    )

    def stage_batch(batch_df: DataFrame) -> StagedBatch:
        totals_part = store.stage(
            FILE_REFERENCES, _REFERENCE_MERGE_RULE.apply(batch_df)
        )
        rule_metadata = StagedBatch(
            notes=_REFERENCE_MERGE_RULE.note_for(FILE_REFERENCES)
        )
        return (
            stage_append(store, totals_part, _REFERENCE_MERGE_RULE.apply)
            + rule_metadata
        )

    return start_deduplicated_stream(
        FILE_REFERENCES,
        references_df,
        ["table_name", "row_uuid"],
        "last_reference",
        stage_batch,
        store,
        every,
    )


def read_file_references(store: TableStore, as_of: datetime) -> DataFrame:
    """Return each tracked file's reference counts and whether it is ``removable`` at ``as_of``.

    A file is removable once all rows that reference it have expired, so a late-arriving unexpired
    row resets the flag.
    """
    is_removable = col("all_expire") & (col("last_expiry") <= instant(as_of))
    files_df = store.table(FILE_REFERENCES)
    return files_df.withColumn("removable", is_removable).drop(
        "all_expire", "last_expiry"
    )


def _materialize_plan(plan: RetentionPlan, store: TableStore) -> RetentionPlan:
    """Return ``plan`` with its tenant table materialized, to avoid resolving policies per batch."""
    store.save(stream_tenant_days=plan.tenant_days)
    tenant_days_df = store.table("stream_tenant_days")
    return replace(plan, tenant_days=tenant_days_df, sized_by=tenant_days_df)
