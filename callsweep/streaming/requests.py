"""Streaming job that maintains each tenant's latest cutoff from incoming purge requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from callsweep.functions.times import UNIX_EPOCH, instant
from callsweep.jobs.intake import stage_validated_requests
from callsweep.plans.requests import requests_to_policies
from callsweep.plans.scope import TenantGroupTree
from callsweep.sinks.store import TableStore
from callsweep.streaming.runner import StagedBatch, start_stream, stage_append

CUTOFFS_TABLE = "requested_cutoffs"


def follow_request_cutoffs(
    requests: DataFrame, domains: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a stream that validates requests and merges the accepted ones into ``CUTOFFS_TABLE``.

    For each tenant, the table holds ``request_count``, the latest cutoff as ``purged_through``
    (which therefore never decreases), and the lowest ``request_id`` with that cutoff. Requests with
    a cutoff before 1970 are excluded. Invalid requests are quarantined in ``rejected_requests``.
    """
    tenant_groups = TenantGroupTree(domains)
    members_df = tenant_groups.members().drop("domain_name")

    def stage_batch(batch_df: DataFrame) -> StagedBatch:
        accepted, rejected = stage_validated_requests(batch_df, domains, store)
        policies_df = requests_to_policies(store.read(accepted)).filter(
            col("cutoff") >= instant(UNIX_EPOCH)
        )
        group_cutoffs_df = tenant_groups.covered_by(policies_df).withColumns(
            {"request_count": lit(1), "purged_through": col("cutoff")}
        )
        updates_df = (
            _aggregate_latest_cutoffs(group_cutoffs_df, "audience")
            .join(members_df, "audience")
            .drop("audience")
        )
        cutoffs_df = _aggregate_latest_cutoffs(
            store.with_published(CUTOFFS_TABLE, updates_df), "domain_uuid"
        )
        staged_requests = stage_append(store, accepted) + stage_append(store, rejected)
        return StagedBatch([store.stage(CUTOFFS_TABLE, cutoffs_df)]) + staged_requests

    return start_stream(CUTOFFS_TABLE, requests, stage_batch, store, every)


def _aggregate_latest_cutoffs(cutoffs_df: DataFrame, key_col: str) -> DataFrame:
    latest_cutoff_then_lowest_id = struct("purged_through", bitwise_not("request_id"))
    return cutoffs_df.groupBy(key_col).agg(
        F.sum("request_count").alias("request_count"),
        F.max("purged_through").alias("purged_through"),
        max_by("request_id", latest_cutoff_then_lowest_id).alias("request_id"),
    )
