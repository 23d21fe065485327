"""Connected components of a graph where every node has at most one parent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, struct, when

from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_lookup
from callsweep.sinks.workspace import Workspace


def label_chains(edges_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` at either end of an edge, with its component id as ``chain``.

    ``edges_df`` has one row per ``node`` that has a ``parent``. Following parents leads either to a
    root or into a cycle. The component id is that root, or the cycle's minimum node.

    Uses pointer jumping: each unresolved node tracks an ancestor (``ahead``) and the minimum node
    on the path to it (``least``). Each iteration doubles the jump distance, so a depth of n takes
    about log2(n) iterations. An iteration reads only the previous one's output, so a few deep
    chains do not force a shuffle of all nodes each time.
    """
    with Workspace(edges_df.sparkSession, "chain-passes") as temp_workspace:
        return Workspace(edges_df.sparkSession, "chains").keep(
            _resolve_chains(edges_df, temp_workspace)
        )


def _resolve_chains(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    null_id = lit(None).cast(edges_df.schema["node"].dataType)
    nodes_df = workspace.keep(
        edges_df.select(
            "node",
            col("parent").alias("ahead"),
            col("node").alias("least"),
            null_id.alias("chain"),
        )
    )
    is_unresolved = col("chain").isNull()
    resolved_dfs, targets_df = [], nodes_df
    while not resolved_dfs or not nodes_df.filter(is_unresolved).isEmpty():
        nodes_df = workspace.keep(
            _advance_pointers(nodes_df.filter(is_unresolved), targets_df)
        )
        resolved_dfs.append(nodes_df.filter(~is_unresolved))
        # A previously resolved node can only still be a target if its label was just inherited.
        label_sources_df = nodes_df.select(
            col("inherited_from").alias("node"), "chain"
        ).dropna()
        targets_df = union_all([nodes_df, label_sources_df.distinct()])
    # Roots have no outgoing edge, so they appear only as component ids.
    members = explode(array("node", "chain")).alias("node")
    return union_all(resolved_dfs).select(members, "chain").dropDuplicates(["node"])


def _advance_pointers(unresolved_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Run one pointer-jumping step and label the nodes whose component is now known."""
    lookup_df = targets_df.select(
        col("node").alias("ahead"), struct("ahead", "least", "chain").alias("target")
    )
    is_target_resolved = col("target.chain").isNotNull()
    # If two consecutive path segments have the same minimum, that node was visited twice. The
    # segments then cover the whole cycle, so it is also the cycle's minimum.
    chain = (
        when(col("target").isNull(), col("ahead"))
        .when(is_target_resolved, col("target.chain"))
        .when(col("target.least") == col("least"), col("least"))
    )
    return join_lookup(unresolved_df, lookup_df, ["ahead"], "left").select(
        "node",
        col("target.ahead").alias("ahead"),
        least("least", "target.least").alias("least"),
        chain.alias("chain"),
        when(is_target_resolved, col("ahead")).alias("inherited_from"),
    )
