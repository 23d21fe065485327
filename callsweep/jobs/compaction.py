"""Compaction of the small files that late-arriving rows create in old day partitions.

Every load adds a folder to each day partition it writes to, so over time scans spend longer
opening files than reading them. Only the small folders within a partition are merged. Large ones
are left in place, so the cost scales with the volume of late data rather than the table size.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from callsweep.jobs.daily_load import build_notes_for_moved_rows
from callsweep.jobs.survivors import is_partitioned_by_day, stage_by_day
from callsweep.operators.frames import create_local_df, union_all
from callsweep.parallel import run_in_parallel
from callsweep.sinks.store import (
    Part,
    TableStore,
    WrongOutput,
    partition_name,
    exclude_partitions,
)
from callsweep.sources.schemas import DAY_COLUMN, RECORD_TABLES, RecordTable

SMALL_FOLDER_ROW_THRESHOLD = 1_000_000
_REPORT_SCHEMA = (
    f"table_name string, {DAY_COLUMN} string, folders_before bigint, folders_after bigint, "
    "rows_moved bigint"
)


class _CompactionResult(NamedTuple):
    parts: list[Part]
    report: list[tuple]


def compact_day_partitions(
    store: TableStore, small_rows: int = SMALL_FOLDER_ROW_THRESHOLD
) -> DataFrame:
    """Merge folders with fewer than ``small_rows`` rows, per record table and day partition.

    Returns one row per compacted partition, with its folder counts before and after and the number
    of rows moved. Rows with a null timestamp form one partition. No row is modified, dropped or
    deduplicated. All tables are published atomically, and nothing is published if there is nothing
    to merge. Replaced folders are not deleted; ``TableStore.unused_folders`` lists them.
    """
    tables = [
        table
        for table in RECORD_TABLES
        if is_partitioned_by_day(store.parts(table.name))
    ]
    if not tables:
        raise WrongOutput(f"{store.root} holds no table by day")
    results = run_in_parallel(
        store.spark, lambda table: _stage_compaction(store, table, small_rows), tables
    )
    compacted_tables = {
        table.name: result.parts
        for table, result in zip(tables, results, strict=True)
        if result.report
    }
    if compacted_tables:
        notes = build_notes_for_moved_rows(store, compacted_tables)
        store.publish(replace=list(chain(*compacted_tables.values())), notes=notes)
    report_rows = chain(*(result.report for result in results))
    return create_local_df(store.spark, report_rows, _REPORT_SCHEMA).withColumn(
        DAY_COLUMN, col(DAY_COLUMN).cast("date")
    )


def _stage_compaction(
    store: TableStore, table: RecordTable, small_rows: int
) -> _CompactionResult:
    parts = store.parts(table.name)
    folder_counts = Counter(
        partition for part in parts for partition in part.partitions
    )
    fragmented_partitions = {
        partition for partition, count in folder_counts.items() if count > 1
    }
    candidates = [part.only(fragmented_partitions) for part in parts]
    days_to_compact: list[set[str]] = [set() for _ in parts]
    report_rows = []
    for day, row_counts in _find_small_folders(store, candidates, small_rows).items():
        if len(row_counts) > 1:
            partition = partition_name(DAY_COLUMN, day)
            for part_index in row_counts:
                days_to_compact[part_index].add(partition)
            folders_after = folder_counts[partition] - len(row_counts) + 1
            report_rows.append(
                (
                    table.name,
                    day,
                    folder_counts[partition],
                    folders_after,
                    sum(row_counts.values()),
                )
            )
    if not report_rows:
        return _CompactionResult(parts, report_rows)
    df = store.read(
        *(part.only(days) for part, days in zip(parts, days_to_compact, strict=True))
    )
    unchanged_parts = (
        exclude_partitions([part], days)
        for part, days in zip(parts, days_to_compact, strict=True)
    )
    return _CompactionResult(
        [*chain(*unchanged_parts), stage_by_day(store, table, df)], report_rows
    )


def _find_small_folders(
    store: TableStore, parts: Sequence[Part], small_rows: int
) -> dict[str | None, dict[int, int]]:
    """Return the row counts of small folders, keyed by day and then by part index.

    No data columns are read. The collected result is no larger than the store's own folder list.
    """
    day_col = col(DAY_COLUMN).cast("string").alias("day")
    indexed_df = union_all(
        store.read(part).select(day_col, lit(part_index).alias("part"))
        for part_index, part in enumerate(parts)
    )
    counts_df = (
        indexed_df.groupBy("day", "part").count().filter(col("count") < small_rows)
    )
    row_counts_by_day: dict[str | None, dict[int, int]] = defaultdict(dict)
    for day, part_index, row_count in counts_df.collect():
        row_counts_by_day[day][part_index] = row_count
    return row_counts_by_day
