"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace


def connected_components(input_edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum nodes.

    ``input_edges_df`` has two columns, the endpoints of each edge. Each iteration redirects a
    node's edge to its minimum neighbour to that neighbour's own minimum neighbour (pointer
    jumping), and reconnects its other edges to the minimum neighbours of both endpoints. Paths
    shrink by a constant factor and the edge count never grows. An iteration uses a partial
    aggregation and two skew-resistant joins, so a high-degree node does not overload one task.
    """
    edges_df = workspace.keep(
        _canonicalize_edges(
            input_edges_df, *map(col, input_edges_df.columns), moved=lit(True)
        )
    )
    while not edges_df.filter("moved").isEmpty():
        min_neighbours_df = workspace.keep(
            edges_df.groupBy("high").agg(F.min("low").alias("least"))
        )
        joined_df = join_lookup(
            edges_df, min_neighbours_df.toDF("high", "above_high"), ["high"]
        )
        joined_df = join_lookup(
            joined_df, min_neighbours_df.toDF("low", "above_low"), ["low"], "left"
        )
        is_min_neighbour = col("low") == col("above_high")
        edges_df = workspace.keep(
            _canonicalize_edges(
                joined_df,
                when(is_min_neighbour, col("high")).otherwise(col("above_high")),
                coalesce("above_low", "low"),
                moved=~is_min_neighbour | col("above_low").isNotNull(),
            )
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges_df = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return edges_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
