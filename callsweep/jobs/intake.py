"""Validate incoming purge requests before anything is deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsweep.operators.frames import union_all
from callsweep.plans.requests import STATUS_OK, validate_requests
from callsweep.sinks.store import Part, TableStore, open_store
from callsweep.sources.dataset import Dataset


def stage_validated_requests(
    requests_df: DataFrame, domains_df: DataFrame, store: TableStore
) -> list[Part]:
    """Stage requests with their status, split into ``accepted_requests`` and ``rejected_requests``."""
    return store.stage_split(
        validate_requests(requests_df, domains_df),
        passes=col("status") == STATUS_OK,
        passed="accepted_requests",
        set_aside="rejected_requests",
        why=["first_unknown"],
    )


def validate_purge_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each request's syntax, tenant names and consistency, and return its status.

    The full request rows are written to ``accepted_requests`` or ``rejected_requests``.
    """
    dataset = Dataset(spark, data_dir)
    store = open_store(spark, output)
    parts = stage_validated_requests(
        dataset.table("purge_requests"), dataset.table("domains"), store
    )
    store.publish(replace=parts)
    return union_all(map(store.read, parts)).select(
        "request_id", "status", "first_unknown"
    )
