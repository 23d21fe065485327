"""Aggregate call records into monthly usage totals that are retained after the records are purged."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, trunc

from callsweep import presets
from callsweep.jobs.survivors import stage_survivors
from callsweep.operators.manifests import MEDIA_MANIFEST
from callsweep.operators.media import media_manifest
from callsweep.operators.purge import Purge
from callsweep.plans.retention import Policy
from callsweep.sinks.store import TableStore, open_store
from callsweep.sources.dataset import Dataset, LatestTables, TableSource
from callsweep.sources.schemas import CDR

TOTALS = "usage_totals"
_GROUP_KEYS = ("domain_uuid", "call_month", "direction")
_MEASURES = ("legs", "billed_seconds", "recorded_legs")


def roll_up_and_purge(
    source: TableSource, store: TableStore, policy: Policy, as_of: datetime
) -> None:
    """Merge expired call records into the totals, add their files to the manifest, and purge them.

    The changes are published atomically, so each call leg is either in the CDR table or in the
    totals, and the purge is idempotent. Duplicates of a leg expire together and are counted once.
    """
    purge = Purge.by_policy(LatestTables(store, source), policy, as_of)
    expired_df = purge.expired(CDR)
    if store.parts(TOTALS) and expired_df.isEmpty():
        return
    legs_df = expired_df.select(
        CDR.key,
        "domain_uuid",
        trunc(CDR.time().cast("date"), "month").alias("call_month"),
        "direction",
        lit(1).alias("legs"),
        greatest("billsec", lit(0)).alias("billed_seconds"),
        CDR.file_path().isNotNull().cast("int").alias("recorded_legs"),
    ).distinct()
    merged_df = (
        store.with_published(TOTALS, legs_df.drop(CDR.key))
        .groupBy(*_GROUP_KEYS)
        .agg(*(F.sum(measure).alias(measure) for measure in _MEASURES))
    )
    totals_part, manifest_part = store.stage_all(
        {TOTALS: merged_df, MEDIA_MANIFEST: media_manifest(purge, [CDR])}
    )
    store.publish(
        replace=[totals_part, *stage_survivors(purge, CDR, store)],
        append=[manifest_part],
    )


def usage_totals_before_purge(
    spark: SparkSession,
    data_dir: str,
    *,
    day_offsets: Sequence[int] = (-17, 0, 0),
    policy: Policy = presets.ALL_TENANTS_POLICY,
    as_of: datetime = presets.AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Purge call records as of a series of dates, and return the resulting monthly totals.

    ``day_offsets`` are relative to ``as_of``. By default, the first purge covers part of a month,
    the second adds to that month's totals, and the third repeats the second.
    """
    dataset = Dataset(spark, data_dir, whole_rows=True)
    store = open_store(spark, output)
    for offset in day_offsets:
        roll_up_and_purge(dataset, store, policy, as_of + timedelta(days=offset))
    return store.table(TOTALS)
