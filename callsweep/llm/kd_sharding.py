"""Equal-sized shards clustered by metadata, using only built-in Spark functions.

A k-d tree is built level by level. Each node is split along its widest dimension at the weighted
median or, for an odd number of leaves, at the nearest quantile that gives all leaves equal bytes.
Each level takes two aggregations over a narrow table, regardless of node count: a histogram of the
coordinates finds the split value, and a histogram of a tie-breaking hash divides the rows with that
value. Skewed values, such as a source holding a third of the corpus, need no special handling.

Window functions run over a node's histogram (at most a few thousand buckets), never its rows.
Only the splits, which number fewer than the shards, are collected and broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from callsweep.llm.ordering import with_row_number
from callsweep.operators.frames import create_local_df
from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace

MAX_SHARDS = 1 << 20
_CELLS_PER_DIMENSION = 1024
_TIE_BITS = 40
_TIE_BUCKET_BITS = 12
_MAX_UNSPLIT_GROUP_FRACTION = 0.02


def shard_by_kd_tree(
    items_df: DataFrame,
    dimensions: Sequence[Column],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each item a ``shard`` and a ``slot`` within that shard, both zero-based.

    ``items_df`` has ``doc_id``, ``size`` in bytes and the metadata, but should not include the text.
    The tree is split into leaves of ``target_bytes`` each, or into ``shards`` leaves if specified.
    Numeric ``dimensions`` keep their order; other types are hashed.

    Items with the same ``group`` are co-located, unless the group is larger than both the largest
    item and 2% of a shard, in which case balance takes priority. Duplicate rows share a shard but
    get distinct slots. Null and non-finite coordinates sort first, and null or negative sizes count
    as 0. With fewer items than shards, some shards are empty. Existing ``shard`` and ``slot``
    columns are overwritten.
    """
    spark = items_df.sparkSession
    with Workspace(spark, "shard-items") as workspace:
        encoded_df = workspace.keep(
            items_df.select(
                struct(items_df["*"]).dropFields("shard", "slot").alias("item"),
                greatest(col("size").cast("bigint"), lit(0)).alias("weight"),
                array(
                    *(_encode_dimension(items_df, column) for column in dimensions)
                ).alias("position"),
                xxhash64("doc_id" if group is None else group).alias("group"),
            )
        )
        axes = [col("position")[axis] for axis in range(len(dimensions))]
        num_rows, total_bytes, max_item_bytes, axis_mins, axis_maxes = encoded_df.agg(
            count("*"),
            coalesce(F.sum("weight"), lit(0)),
            coalesce(F.max("weight"), lit(0)),
            array(*map(F.min, axes)),
            array(*map(F.max, axes)),
        ).first()
        num_leaves = (
            max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
        )
        if not 1 <= num_leaves <= MAX_SHARDS:
            raise ValueError(f"{num_leaves} shards are not between 1 and {MAX_SHARDS}")
        cells_df = encoded_df.withColumn(
            "cells", array(*map(_quantize_position, axes, axis_mins, axis_maxes))
        )
        max_group_bytes = max(
            max_item_bytes, _MAX_UNSPLIT_GROUP_FRACTION * total_bytes / num_leaves
        )
        # A node is identified by its first shard and its leaf count.
        root_columns = {"shard": lit(0), "leaves": lit(num_leaves)}
        points_df = _build_points(cells_df, max_group_bytes, workspace).withColumns(
            root_columns
        )
        assigned_df = Workspace(spark, "shard-points").keep(points_df)

    for _ in range((num_leaves - 1).bit_length()):
        assigned_df = _assign_to_children(
            assigned_df, _compute_splits(assigned_df.filter(col("leaves") > 1))
        )
    block_bits = (num_rows // num_leaves).bit_length() // 2
    bucketed_df = assigned_df.select(
        "item", "shard", "tie", shiftright("tie", _TIE_BITS - block_bits).alias("block")
    )
    numbered_df = with_row_number(
        bucketed_df, "shard", "block", ["tie", "item.doc_id"], "slot"
    )
    return numbered_df.select("item.*", "shard", "slot")


def _encode_dimension(items_df: DataFrame, dimension: Column) -> Column:
    if isinstance(items_df.select(dimension).schema[0].dataType, NumericType):
        value = dimension.cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(dimension.isNotNull(), xxhash64(dimension).cast("double"))


def _quantize_position(
    position: Column, low: float | None, high: float | None
) -> Column:
    """Map a position to a grid cell using min-max scaling, with -1 for null."""
    scaled = (position - low) / (high - low) if low != high else position * 0
    return coalesce(floor(scaled * _CELLS_PER_DIMENSION).cast("int"), lit(-1))


def _build_points(
    cells_df: DataFrame, max_group_bytes: float, workspace: Workspace
) -> DataFrame:
    """Add a tie-breaking hash to each item, and map all members of a small group to one point."""
    small_groups_df = workspace.keep(
        cells_df.groupBy("group")
        .agg(
            count("*").alias("members"),
            F.sum("weight").alias("sum"),
            F.min("cells").alias("at"),
        )
        .filter((col("members") > 1) & (col("sum") <= max_group_bytes))
        .select("group", "at")
    )
    tie_hash = xxhash64("group", when(col("at").isNull(), col("item.doc_id")))
    return join_lookup(cells_df, small_groups_df, ["group"], "left").select(
        "item",
        "weight",
        coalesce("at", "cells").alias("cells"),
        shiftrightunsigned(tie_hash, 64 - _TIE_BITS).alias("tie"),
    )


def _compute_splits(assigned_df: DataFrame) -> DataFrame:
    """Return the ``axis``, ``cut_cell`` and ``cut_tie`` at which each node's right child begins."""
    axis_window = Window.partitionBy("shard", "axis")
    histograms_df = (
        assigned_df.select(
            "shard", "leaves", "weight", posexplode("cells").alias("axis", "cut_cell")
        )
        .groupBy("shard", "leaves", "axis", "cut_cell")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "wanted": F.sum("weight").over(axis_window)
                * (_left_leaf_count() / col("leaves")),
                "width": F.max("cut_cell").over(axis_window)
                - F.min("cut_cell").over(axis_window),
            }
        )
    )
    widest_axis_split = max_by(
        struct("axis", "cut_cell", "wanted"), struct("width", -col("axis"))
    )
    split_cells_df = _materialize_node_table(
        _find_median_bucket(histograms_df, ["shard", "axis"], "cut_cell")
        .groupBy("shard")
        .agg(widest_axis_split.alias("widest"))
        .select("shard", "widest.*")
    )
    bucket = shiftright("tie", _TIE_BITS - _TIE_BUCKET_BITS).alias("bucket")
    tie_histograms_df = (
        assigned_df.join(split_cells_df, "shard")
        .filter(col("cells")[col("axis")] == col("cut_cell"))
        .groupBy("shard", "axis", "cut_cell", "wanted", bucket)
        .agg(
            F.sum("weight").alias("weight"),
            F.min("tie").alias("low"),
            F.max("tie").alias("high"),
        )
    )
    # Hashes are uniformly distributed, so the split point within a large bucket can be interpolated.
    offset = col("wanted") / col("weight") * (col("high") - col("low") + 1)
    cut_tie = (col("low") + F.round(offset).cast("bigint")).alias("cut_tie")
    return _materialize_node_table(
        _find_median_bucket(tie_histograms_df, ["shard"], "bucket").select(
            "shard", "axis", "cut_cell", cut_tie
        )
    )


def _find_median_bucket(
    histograms_df: DataFrame, partition_cols: Sequence[str], bucket_col: str
) -> DataFrame:
    """Find the bucket where cumulative weight exceeds ``wanted``; set ``wanted`` to the remainder."""
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*partition_cols).orderBy(bucket_col)
    ) - col("weight")
    remaining_df = histograms_df.withColumn("wanted", col("wanted") - preceding_weight)
    return remaining_df.filter((col("wanted") >= 0) & (col("wanted") < col("weight")))


def _assign_to_children(assigned_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Assign each item to a child of its node. Items in unsplit nodes keep their shard."""
    cell = col("cells")[col("axis")]
    cut_cell = col("cut_cell")
    is_right = (cell > cut_cell) | ((cell == cut_cell) & (col("tie") >= col("cut_tie")))
    shard = col("shard")
    leaves = col("leaves")
    left_leaves = _left_leaf_count()
    child_columns = {
        "shard": when(is_right, shard + left_leaves).otherwise(shard),
        "leaves": when(is_right, leaves - left_leaves)
        .when(~is_right, left_leaves)
        .otherwise(1),
    }
    return (
        assigned_df.join(splits_df, "shard", "left")
        .withColumns(child_columns)
        .select(*assigned_df.columns)
    )


def _left_leaf_count() -> Column:
    return shiftright("leaves", 1)


def _materialize_node_table(df: DataFrame) -> DataFrame:
    """Collect and broadcast a table with one row per node so later levels do not recompute it."""
    return broadcast(create_local_df(df.sparkSession, df.collect(), df.schema))
