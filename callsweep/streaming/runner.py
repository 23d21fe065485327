"""Streaming helpers for file ingestion, deduplication and exactly-once micro-batch writes.

Rows may arrive arbitrarily late, so there is no watermark to expire Spark's built-in state. Each
stream keeps its state in time-partitioned tables instead, published together with each batch's
results. A batch reads and rewrites only the partitions that its rows belong to.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery

from callsweep.parallel import run_in_parallel
from callsweep.sinks.store import (
    Part,
    TableStore,
    collect_partition_names,
    exclude_partitions,
)
from callsweep.sinks.workspace import Workspace
from callsweep.sources.schemas import SCHEMAS

PARTITION_DAYS_SETTING = "spark.callsweep.streamPartitionDays"
PERIOD_COLUMN = "period"
PARTS_PER_TIER = 8


@dataclass(frozen=True)
class StagedBatch:
    """The staged output of one batch: parts that overwrite their table and parts to append."""

    replace: Sequence[Part] = ()
    append: Sequence[Part] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __add__(self, other: "StagedBatch") -> "StagedBatch":
        return StagedBatch(
            [*self.replace, *other.replace],
            [*self.append, *other.append],
            {**self.notes, **other.notes},
        )


def stage_append(
    store: TableStore,
    part: Part,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StagedBatch:
    """Stage an append of ``part``, periodically compacting the newest parts with ``merge_fn``.

    Compaction is tiered: parts holding the same number of batches are merged, cascading into the
    next tier. Both the part count and the write amplification therefore grow logarithmically.
    """
    parts, writes, num_to_compact = [*store.parts(part.table), part], 1, 1
    while (
        sum(older_part.writes == writes for older_part in parts[:-num_to_compact])
        >= PARTS_PER_TIER - 1
    ):
        writes, num_to_compact = (
            writes * PARTS_PER_TIER,
            num_to_compact + PARTS_PER_TIER - 1,
        )
    if num_to_compact == 1:
        return StagedBatch(append=[part])
    compacted_part = store.stage(
        part.table, merge_fn(store.read(*parts[-num_to_compact:]))
    )
    return StagedBatch(
        [*parts[:-num_to_compact], replace(compacted_part, writes=writes)]
    )


def get_partition_period(store: TableStore, date_col: Column) -> Column:
    """Return the start date of the partition containing ``date_col``, aliased as ``PERIOD_COLUMN``."""
    partition_days = lit(_resolve_partition_days(store))
    return date_sub(date_col, pmod(unix_date(date_col), partition_days)).alias(
        PERIOD_COLUMN
    )


def stage_upsert(
    store: TableStore,
    table: str,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StagedBatch:
    """Stage an upsert, rewriting each affected ``PERIOD_COLUMN`` partition with ``merge_fn``."""
    affected_partitions = collect_partition_names(updates_df, PERIOD_COLUMN)
    merged_df = merge_fn(
        updates_df.unionByName(
            _read_partitions(store, table, affected_partitions, like=updates_df)
        )
    )
    staged_part = store.stage(
        table, merged_df.hint("rebalance", PERIOD_COLUMN), partition_by=PERIOD_COLUMN
    )
    return StagedBatch(
        [*exclude_partitions(store.parts(table), affected_partitions), staged_part]
    )


def read_file_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the schema of ``table``.

    Files are read regardless of modification time; by default Spark skips those over a week behind.
    """
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        .parquet(input_dir)
    )


def start_stream(
    name: str,
    stream_df: DataFrame,
    stage_batch: Callable[[DataFrame], StagedBatch],
    store: TableStore,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that publishes each batch's ``stage_batch`` output, checkpointing in ``store``.

    The batch ID is published with the results, under the stream's ``name``, so replaying a batch
    after a crash is idempotent. The stream polls for new files every ``trigger_interval``, such as
    ``"5 minutes"``. Without an interval, it processes the available files and stops.
    """
    last_batch_key = f"last_batch:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(last_batch_key, -1):
            staged = stage_batch(batch_df)
            notes = {**staged.notes, last_batch_key: batch_id}
            store.publish(staged.replace, staged.append, notes=notes)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def start_deduplicated_stream(
    name: str,
    stream_df: DataFrame,
    key_cols: Sequence[str],
    event_time_col: str,
    stage_batch: Callable[[DataFrame], StagedBatch],
    store: TableStore,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``start_stream``, keeping each key only in the first batch that contains it.

    The state table ``<name>_seen`` stores only the keys. Duplicates of a row have the same
    ``event_time_col`` value, so only that partition needs to be checked.
    """
    state_table = f"{name}_seen"

    def deduplicate_and_stage(batch_df: DataFrame) -> StagedBatch:
        with_period_df = batch_df.select(
            "*", get_partition_period(store, col(event_time_col).cast("date"))
        )
        seen_df = _read_partitions(
            store,
            state_table,
            collect_partition_names(with_period_df, PERIOD_COLUMN),
            like=with_period_df,
        ).select(*key_cols)
        with Workspace(store.spark, "batch") as workspace:
            new_df = workspace.keep(
                with_period_df.distinct().join(seen_df, list(key_cols), "left_anti")
            )
            steps = (
                lambda: stage_upsert(
                    store, state_table, new_df.select(*key_cols, PERIOD_COLUMN)
                ),
                lambda: stage_batch(new_df.select(batch_df.columns)),
            )
            settings = StagedBatch(
                notes={PARTITION_DAYS_SETTING: _resolve_partition_days(store)}
            )
            return sum(
                run_in_parallel(store.spark, lambda step: step(), steps), settings
            )

    return start_stream(name, stream_df, deduplicate_and_stage, store, trigger_interval)


def _resolve_partition_days(store: TableStore) -> int:
    """Return the days per partition, taken from the session for a new store and fixed thereafter."""
    session_value = store.spark.conf.get(PARTITION_DAYS_SETTING, "1")
    return int(store.notes.get(PARTITION_DAYS_SETTING, session_value))


def _read_partitions(
    store: TableStore, table: str, partitions: set[str], like: DataFrame
) -> DataFrame:
    parts = store.parts(table)
    return (
        store.read(*(part.only(partitions) for part in parts))
        if parts
        else like.limit(0)
    )
