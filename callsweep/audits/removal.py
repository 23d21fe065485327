"""Verify that the storage removal tool deleted exactly the files marked for removal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, explode, lit, rtrim, when

from callsweep.functions.paths import directory_and_ancestors
from callsweep.jobs.work_orders import CONFIRMED, FAILED, REMOVE, UNVERIFIED
from callsweep.operators.frames import union_all
from callsweep.operators.joins import join_lookup
from callsweep.operators.listings import FILE_KEY

NOT_REMOVED = "not_removed"


def removal_findings(
    orders: DataFrame,
    before: DataFrame,
    after: DataFrame,
    scan_errors: DataFrame | None = None,
) -> DataFrame:
    """Reconcile work ``orders`` with the file listings from ``before`` and ``after`` a removal.

    ``finding`` is ``not_removed`` if a file marked for removal is still listed,
    ``removed_despite_hold`` if a file on hold was deleted, and ``removed_unasked`` if a file
    without an order was deleted. New files and files absent from both listings are not reported.
    A file missing at or under a path in the later scan's ``scan_errors`` is ``unverified``,
    because its deletion cannot be confirmed.
    """
    file_flags = union_all(
        [
            orders.select(*FILE_KEY, (col("decision") == REMOVE).alias("ordered")),
            before.select(*FILE_KEY, lit(True).alias("was_there")),
        ]
    )
    unscanned = (
        file_flags.limit(0)
        if scan_errors is None
        else _filter_unscanned_files(file_flags, scan_errors)
    )
    file_flags = union_all(
        [
            file_flags,
            after.select(*FILE_KEY, lit(True).alias("is_there")),
            unscanned.select(*FILE_KEY, lit(True).alias("unseen")),
        ]
    )
    ordered = col("ordered")
    was_listed = col("was_there")
    absent = col("is_there").isNull()
    finding = (
        when(ordered & ~absent, NOT_REMOVED)
        .when(absent & col("unseen") & (ordered | was_listed), UNVERIFIED)
        .when(absent & was_listed & ~ordered, "removed_despite_hold")
        .when(absent & was_listed & ordered.isNull(), "removed_unasked")
    )
    return (
        file_flags.groupBy(*FILE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ordered", "was_there", "is_there", "unseen")
            )
        )
        .select(*FILE_KEY, finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def derive_removal_outcomes(orders: DataFrame, findings: DataFrame) -> DataFrame:
    """Build the input for ``record_outcomes``: a removal is confirmed unless it has a finding."""
    outcome = when(col("finding") == NOT_REMOVED, FAILED).otherwise(UNVERIFIED)
    defaults = orders.filter(col("decision") == REMOVE).withColumn(
        "outcome", lit(CONFIRMED)
    )
    return union_all([defaults, findings.withColumn("outcome", outcome)]).select(
        *FILE_KEY, "outcome"
    )


def _filter_unscanned_files(files: DataFrame, scan_errors: DataFrame) -> DataFrame:
    """Return the ``files`` at or under a path that the scan could not read."""
    storage_prefix = coalesce(concat(lit("/nodes/"), "node_name"), lit("/shared"))
    full_path = concat(storage_prefix, "file_path")
    unreadable_paths = scan_errors.select(rtrim(full_path, lit("/")).alias("place"))
    ancestors = files.withColumn("place", explode(directory_and_ancestors(full_path)))
    return join_lookup(ancestors, unreadable_paths, ["place"], "left_semi")
