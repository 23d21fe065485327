"""As-of aggregation without materializing the row pairs of a range join."""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from callsweep.operators.frames import get_shuffle_partitions, union_all
from callsweep.operators.joins import salt_keys

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 4_096


def aggregate_as_of(
    probes_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``value`` to each probe: the aggregate of its key's points at or before its position.

    Both DataFrames must have the ``keys`` and a non-null, numeric ``position``; ``points_df`` also
    has ``value``. ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. A probe with no matching
    points gets null.

    A window partitioned by key alone would send a hot key to one task, so positions are bucketed
    into blocks with similar row counts. One window runs over a key's block totals and carries them
    forward to later blocks; another runs within each block. Points at the same position are
    pre-aggregated, and probes at a hot position are salted.
    """
    positions_df = union_all(df.select("position") for df in (probes_df, points_df))
    bucketizer, salts_by_block = build_quantile_blocks(positions_df)
    block_keys = [*keys, "block"]
    value_agg = agg_func("value").alias("value")
    probes_df = bucketizer.transform(probes_df).withColumn("is_probe", lit(True))
    points_df = bucketizer.transform(
        points_df.groupBy(*keys, "position").agg(value_agg)
    )

    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        union_all(
            [
                points_df.select(*block_keys, "value"),
                probes_df.select(*block_keys, "is_probe"),
            ]
        )
        .groupBy(*block_keys)
        .agg(value_agg, F.max("is_probe").alias("probed"))
        .withColumn("value", agg_func("value").over(prior_blocks_window))
        .filter(col("probed") & col("value").isNotNull())
        .drop("probed")
    )

    probes_df, values_df, salt_cols = salt_keys(
        probes_df,
        union_all([points_df, carry_forward_df]),
        col("block").cast("bigint"),
        salts_by_block,
    )
    # Nulls sort first, so the carry-forward row leads its block and points precede probes on ties.
    running_window = (
        Window.partitionBy(*block_keys, *salt_cols)
        .orderBy("position", "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([probes_df, values_df])
        .withColumn("value", agg_func("value").over(running_window))
        .filter("is_probe")
        .drop("is_probe", "block", *salt_cols)
    )


def build_quantile_blocks(df: DataFrame) -> tuple[Bucketizer, dict[int, int]]:
    """Return a bucketizer for evenly sized ``position`` blocks, and salt counts for hot blocks.

    The splits are approximate quantiles. A position that spans several quantiles cannot be split,
    so it gets its own block with one salt per quantile.
    """
    num_blocks = min(_BLOCKS_PER_PARTITION * get_shuffle_partitions(df), _MAX_BLOCKS)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    quantiles = Counter(
        df.approxQuantile("position", probabilities, 0.5 / num_blocks) or [0.0]
    )
    hot_positions = {
        position: count for position, count in quantiles.items() if count > 1
    }
    hot_upper_bounds = (
        math.nextafter(position, math.inf) for position in hot_positions
    )
    splits = sorted({-math.inf, *quantiles, *hot_upper_bounds, math.inf})
    salts_by_block = {
        block: hot_positions[split]
        for block, split in enumerate(splits)
        if split in hot_positions
    }
    return (
        Bucketizer(splits=splits, inputCol="position", outputCol="block"),
        salts_by_block,
    )
