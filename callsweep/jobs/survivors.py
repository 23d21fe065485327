"""Write the rows retained by a purge, rewriting only affected partitions of day-partitioned tables."""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from callsweep.operators.frames import create_local_df, get_shuffle_partitions
from callsweep.operators.purge import Purge
from callsweep.plans.retention import RetentionPlan
from callsweep.sinks.store import Part, TableStore, exclude_partitions
from callsweep.sources.dataset import DataFrameSource
from callsweep.sources.schemas import DAY_COLUMN, RECORD_TABLES_BY_NAME, RecordTable


def stage_by_day(
    store: TableStore,
    table: RecordTable,
    df: DataFrame,
    counts_by_day: Mapping[str | None, int] | None = None,
) -> Part:
    """Stage rows of ``table`` partitioned by their UTC date, which is added as ``DAY_COLUMN``.

    Range partitioning on day and key writes one file for a small day and splits a large day across
    tasks. The partition count is fixed because many small days are slow to write regardless of size.

    Spark scans ``df`` an extra time to find the range boundaries. Pass precomputed row counts as
    ``counts_by_day`` to skip that scan; they only affect which task writes each row.
    """
    dated_df = df.withColumn(DAY_COLUMN, table.day())
    if counts_by_day is None:
        repartitioned_df = dated_df.repartitionByRange(
            get_shuffle_partitions(df), DAY_COLUMN, table.key
        )
    else:
        repartitioned_df = _repartition_evenly(dated_df, table.key, counts_by_day)
    return store.stage(table.name, repartitioned_df, partition_by=DAY_COLUMN)


def stage_without_shuffle(store: TableStore, table_name: str, df: DataFrame) -> Part:
    """Stage rows of a record table without a shuffle, preserving any day partitioning."""
    return store.stage(
        table_name, df, partition_by=DAY_COLUMN if DAY_COLUMN in df.columns else None
    )


def stage_survivors(purge: Purge, table: RecordTable, store: TableStore) -> list[Part]:
    """Stage the rows retained by ``purge`` and return the parts that replace ``table`` in ``store``.

    If the table is partitioned by day, partitions after the cutoff are pruned from the scan.
    Partitions with no expired rows keep their files, fully expired ones are dropped, and the rest
    are rewritten to a new folder. Any other table is rewritten in full. Nothing changes until the
    parts are published, so an interrupted purge loses no data.
    """
    parts = store.parts(table.name)
    if not is_partitioned_by_day(parts):
        return [stage_without_shuffle(store, table.name, purge.survivors(table))]
    return stage_changed_days(
        parts, count_expired_by_day(purge, table), purge.plan, store
    )


def is_partitioned_by_day(parts: Sequence[Part]) -> bool:
    """Return whether ``parts`` belong to a table partitioned by day."""
    return bool(parts) and DAY_COLUMN in parts[0].fields().names


def count_expired_by_day(purge: Purge, table: RecordTable) -> dict[str, int]:
    """Count expired rows per affected day partition, collecting at most one row per day."""
    counts_df = (
        purge.expired(table)
        .groupBy(DAY_COLUMN)
        .count()
        .withColumn(DAY_COLUMN, col(DAY_COLUMN).cast("string"))
    )
    return {f"{DAY_COLUMN}={day}": count for day, count in counts_df.collect()}


def stage_changed_days(
    parts: Sequence[Part],
    changed_partitions: Collection[str],
    plan: RetentionPlan,
    store: TableStore,
) -> list[Part]:
    """Rewrite ``changed_partitions`` with only their retained rows, and return the updated parts."""
    if not changed_partitions:
        return list(parts)
    table = RECORD_TABLES_BY_NAME[parts[0].table]
    changed_df = store.read(*(part.only(changed_partitions) for part in parts))
    retained_df = Purge(DataFrameSource({table.name: changed_df}), plan).survivors(
        table
    )
    rewritten = stage_without_shuffle(store, table.name, retained_df)
    unchanged = exclude_partitions(parts, changed_partitions)
    return (
        [*unchanged, rewritten] if rewritten.partitions or not unchanged else unchanged
    )


def _repartition_evenly(
    df: DataFrame, key: str, counts_by_day: Mapping[str | None, int]
) -> DataFrame:
    """Repartition rows into roughly equal, day-ordered ranges using cumulative row counts."""
    days = sorted((day for day, count in counts_by_day.items() if count), key=str)
    row_counts = [counts_by_day[day] for day in days]
    day_offsets_df = create_local_df(
        df.sparkSession,
        zip(days, row_counts, accumulate(row_counts, initial=0)),
        "_day string, _size bigint, _rows_before bigint",
    )
    # Join on hashes so that rows with a null date also match.
    join_condition = xxhash64(DAY_COLUMN) == xxhash64(col("_day").try_cast("date"))
    row_offset = col("_rows_before") + pmod(xxhash64(key), "_size")
    num_partitions = get_shuffle_partitions(df)
    partition_id = coalesce(
        (row_offset * num_partitions / max(sum(row_counts), 1)).cast("int"), lit(0)
    )
    return (
        df.join(broadcast(day_offsets_df), join_condition, "left")
        .select(df["*"], partition_id.alias("_task"))
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
