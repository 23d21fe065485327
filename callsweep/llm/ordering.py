"""Global ordering without a global window, using deterministic ranges and two-level row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace

MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges of a sort key with roughly equal row counts.

    Unlike Spark's built-in range partitioning, the boundaries depend only on the keys, not on the
    physical row layout. ``ends`` holds the inclusive upper bound of every range except the last.
    """

    key: Column
    ends: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str], num_ranges: int) -> "Ranges":
        """Compute up to ``num_ranges`` ranges of ``columns``, nulls first. Equal keys share a range."""
        num_ranges = min(num_ranges, MAX_RANGES)
        key = struct(*columns)
        target_samples = num_ranges * _SAMPLES_PER_RANGE
        keys = df.select(key.alias("key"))
        key_hash = xxhash64("key")
        stride = max(1, keys.count() // target_samples)
        sample = (
            keys.filter(key_hash % stride == 0)
            .distinct()
            .orderBy(key_hash, "key")
            .limit(2 * target_samples)
        )
        sample_size = size("keys").cast("bigint")
        bounds = F.filter(
            "keys",
            lambda _, i: (i + 1 < sample_size)
            & ((i + 1).cast("bigint") * num_ranges % sample_size < num_ranges),
        )
        sorted_keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
        bounds_json, num_bounds = sorted_keys.select(
            to_json(bounds), size(bounds)
        ).first()
        return cls(
            key,
            from_json(lit(bounds_json), ArrayType(keys.schema[0].dataType)),
            num_bounds + 1,
        )

    def number(self) -> Column:
        """Return each row's zero-based range index, found by binary search."""
        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            exceeds_bound = get(self.ends, index + step - 1) < self.key
            return when(exceeds_bound, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)


def with_row_number(
    df: DataFrame,
    group_col: str,
    block_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per ``group_col``, ordered by ``block_col`` then ``order_cols``.

    A window partition holds at most one block's rows or one group's block counts. ``df`` is read
    twice, and its group and block columns must not contain nulls.
    """
    group_window = Window.partitionBy(group_col).orderBy(block_col)
    block_offsets = (
        df.groupBy(group_col, block_col)
        .count()
        .select(
            group_col,
            block_col,
            (F.sum("count").over(group_window) - col("count")).alias(output_col),
        )
    )
    stored_offsets = Workspace(df.sparkSession, "block-starts").keep(block_offsets)
    row_in_block = row_number().over(
        Window.partitionBy(group_col, block_col).orderBy(*order_cols)
    )
    return join_lookup(df, stored_offsets, [group_col, block_col]).withColumn(
        output_col, col(output_col) + row_in_block - 1
    )
